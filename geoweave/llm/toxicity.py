"""Score texts for toxicity from the character n-grams of their words.

Every character n-gram has a vector, and a word the average of its n-grams' vectors.
A text is the average of its distinct words' vectors, each weighed by how telling the
word is, which its vector says too: a few insults stand out from a long text, while
words that say nothing hardly count, however many there are.  The text's vector goes
through a linear softmax.  Vectors, weights and softmax are trained together, so a
misspelt or inflected word that no training text holds still shares most of its
vectors with the words that it resembles.

Only the text is an input.  The model learns from at most ``LEARN_FROM``
labelled texts of either class, picked by a hash of their id; with no labelled
text of one class it has nothing to tell apart and scores the share of label 1.
A null or empty text has no words and gets the low score that texts start from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.arrays import LOWER, binary_column, crc32_mod, find_words, flat_bytes, map_text, spans_of
from geoweave.sources.tables import read_table

#: Labelled texts of each class that the model learns from, at most.
LEARN_FROM = 1500

#: Lengths of the n-grams, in bytes of the word between its end marks.
SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 18
WIDTH = 8
STEPS = 40

#: Chance with which labels are taken to be wrong.  A model that is sure of them would also be sure of words that
#: merely resemble an insult.
DOUBT = 0.07

IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of a column; then for each row the numbers of its own distinct words, row by row."""
    raw, rows = flat_bytes(texts)
    raw = LOWER[raw]
    starts, ends, first = find_words(raw, rows, IN_WORD)
    words = binary_column(raw, starts, ends).dictionary_encode()
    n = max(1, len(words.dictionary))
    pairs = np.repeat(np.arange(len(rows) - 1), np.diff(first)) * n + words.indices.to_numpy()
    pairs = np.unique(pairs)
    return words.dictionary, pairs % n, np.searchsorted(pairs, np.arange(len(rows)) * n)


def ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of each word, and each word's first; every word has at least one."""
    raw, rows = flat_bytes(words)
    lengths = np.diff(rows) + 2
    ends = np.cumsum(lengths)
    starts = ends - lengths
    marked = np.zeros(int(lengths.sum()) + max(SIZES), np.uint64)
    marked[spans_of(starts + 1, lengths - 2)] = raw
    marked[starts], marked[ends - 1] = 60, 62
    buckets, owner = [], []
    for size in SIZES:
        counts = np.maximum(lengths - size + 1, int(size == SIZES[0]))
        at = spans_of(starts, counts)
        packed = np.zeros(len(at), np.uint64)
        for k in range(size):
            packed = packed << np.uint64(8) | marked[at + k]
        packed += np.uint64(size << 56)
        buckets.append((packed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 18)).astype(np.int32))
        owner.append(np.repeat(np.arange(len(words)), counts))
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(buckets)[order], np.searchsorted(owner[order], np.arange(len(words) + 1))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each row; an empty row gives 0."""
    out = np.zeros(len(first) - 1)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        out[filled] = np.add.reduceat(values, first[filled])
    return out


def _of_words(values: np.ndarray, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Average over the n-grams of each word."""
    return np.add.reduceat(values[buckets], first[:-1], dtype=np.float64) / np.diff(first) if len(first) > 1 else np.zeros(0)


def _telling(weights: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(weights, -30, 30))


@dataclass
class Model:
    """What remains of a trained model for scoring: both softmax and weights are linear in a
    vector, so products with the n-grams' vectors can be averaged in place of the vectors."""

    toxic: np.ndarray  # per bucket
    telling: np.ndarray
    bias: float

    def texts(self, texts: pa.Array) -> np.ndarray:
        """Chance of each text to be toxic."""
        words, codes, first = distinct_words(texts)
        buckets, starts = ngrams(words)
        weight = _telling(_of_words(self.telling, buckets, starts))
        total = _sums((weight * _of_words(self.toxic, buckets, starts))[codes], first)
        return np.exp(-np.logaddexp(0, -(total / np.maximum(_sums(weight[codes], first), 1e-30) + self.bias)))


def train(texts: list[str], labels: list[int], steps: int = STEPS, seed: int = 0) -> Model:
    """Fit n-gram vectors, weights and softmax by gradient steps over all texts (Adagrad)."""
    y = np.array(labels, float)
    if not len(y) or y.min() == y.max():
        share = float(y.mean()) if len(y) else 0.0
        return Model(np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32), -30.0 if share == 0 else 30.0)
    words, codes, first = distinct_words(pa.array(texts, pa.large_string()))
    buckets, starts = ngrams(words)
    used, buckets = np.unique(buckets, return_inverse=True)
    counts = np.diff(starts)
    word_of, text_of = np.repeat(np.arange(len(words)), counts), np.repeat(np.arange(len(y)), np.diff(first))

    def by_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(codes, values, len(words))

    def by_bucket(values: np.ndarray) -> np.ndarray:
        return np.bincount(buckets, (values / counts)[word_of], len(used))

    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.05, (len(used), WIDTH)).astype(np.float32)
    softmax = rng.normal(0, 1, WIDTH)
    telling, bias = softmax.copy(), np.array(-2.0)
    seen = [np.full(np.shape(x), 1e-10, np.float32) for x in (vectors, softmax, telling, bias)]
    weight_of_text = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    target = DOUBT + (1 - 2 * DOUBT) * y
    for _ in range(steps):
        toxic = _of_words(vectors @ softmax, buckets, starts)
        weight = _telling(_of_words(vectors @ telling, buckets, starts))
        total = np.maximum(_sums(weight[codes], first), 1e-30)
        average = _sums((weight * toxic)[codes], first) / total
        slope = weight_of_text * (1 / (1 + np.exp(-(average + bias))) - target)
        per_word = (slope / total)[text_of]
        by_toxic = by_bucket(by_word(per_word) * weight)
        by_telling = by_bucket(weight * (by_word(per_word) * toxic - by_word(per_word * average[text_of])))
        gradients = (np.outer(by_toxic, softmax) + np.outer(by_telling, telling), by_toxic @ vectors, by_telling @ vectors, slope.sum())
        for values, gradient, past in zip((vectors, softmax, telling, bias), gradients, seen):
            past += gradient ** 2
            values -= 0.2 * gradient / np.sqrt(past)
    model = Model(np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32), float(bias))
    model.toxic[used], model.telling[used] = vectors @ softmax, vectors @ telling
    return model


#: Of a text of more characters, the model learns from so many of its distinct words, picked by hash.  Scoring has no limit.
LEARN_CHARS, LEARN_WORDS = 200_000, 20_000


def _bounded(text: Column) -> Column:
    """A text to learn from; which words it has is all that matters."""
    hashed = F.transform(F.array_distinct(F.split(text, r"\s+")), lambda w: F.struct(F.xxhash64(w).alias("h"), F.substring(w, 1, 100).alias("w")))
    some = F.array_join(F.transform(F.slice(F.array_sort(hashed), 1, LEARN_WORDS), lambda x: x["w"]), " ")
    return F.when(F.length(text) > LEARN_CHARS, some).otherwise(text)


def fit(documents: DataFrame, labels: DataFrame, *, text: str = "text", key: str = "doc_id", label: str = "toxic",
        most: int = LEARN_FROM) -> Model:
    """Train on the labelled rows of ``documents``, at most ``most`` of either class.

    A key with several labels takes the highest; one with several texts, any of them.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.max(label).cast("int").alias("label"))
    texts = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # First the ids alone, so that only the texts of the sample travel.
    there = known.join(texts.select("key"), "key", "left_semi")
    sample = [r for value in (0, 1) for r in
              there.filter(F.col("label") == value).orderBy(F.xxhash64("key"), "key").limit(most).collect()]
    if not sample:
        return train([], [])
    picked = documents.sparkSession.createDataFrame(sample, there.schema)
    rows = texts.join(F.broadcast(picked), "key").groupBy("key").agg(
        F.first("text").alias("text"), F.first("label").alias("label")).withColumn("text", _bounded(F.col("text"))).collect()
    rows.sort(key=lambda r: r["key"])
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def score(documents: DataFrame, model: Model, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the model's chance that a text is toxic, to each row."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> dict:
        return {"score": sent.value.texts(batch.column(text))}

    return map_text(documents, text, compute, "score double", documents.columns if keep is None else keep)


def _learnt_from(documents: DataFrame, labels: DataFrame) -> Model:
    return fit(documents.filter(crc32_mod("doc_id", 5) != 0), labels)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its toxicity score, and whether its label was held out of training."""
    documents = read_table(spark, base, "documents")
    scored = score(documents, _learnt_from(documents, read_table(spark, base, "labels")), keep=["doc_id"])
    return scored.select("doc_id", (crc32_mod("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def remove_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score is below one half, with their own columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    scored = score(documents.select(row, "text"), _learnt_from(documents, labels), keep=["row"])
    return scored.filter(F.col("score") < 0.5).select("row.*")
