"""Score texts with a hidden Markov model of their words.

The model has a few latent states.  Training runs over all training texts:
tasks count how often each state is expected to write each word and to follow
each other (Baum-Welch), Spark adds the counts up, and the next pass starts from
them.  Every pass reads all training texts, each with the same weight.  A text's
score is the exact log10 probability of its words and its end, from the scaled
forward recursion.

The states write the ``FREQUENT`` most frequent words and classes of all others.
A class stands for words with the same ending; within it, words share the
probability by their counts, one more than they have, and what is left belongs to
words that no training text holds.

Words are split at ASCII white space, and A-Z are made lower case.  A null or
empty text has only its end.  Rows that repeat are each scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.arrays import LOWER, NOT_SPACE, binary_column, crc32_mod, find_words, flat_bytes, map_text, slices
from geoweave.session import stored
from geoweave.sources.tables import read_table

STATES, PASSES, FREQUENT, CLASSES = 8, 4, 40_000, 256

#: Numbers of the end of a text, and of the first class and frequent word.
END, CLASS, WORD = 0, 1, 1 + CLASSES

#: Bytes of numbered words that a training step handles at once.
STEP_BYTES = 2_000_000

STATE_COLUMNS = [f"s{k}" for k in range(STATES)]


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of all rows, and each row's first."""
    raw, rows = flat_bytes(texts)
    raw = LOWER[raw]
    starts, ends, first = find_words(raw, rows, NOT_SPACE)
    return binary_column(raw, starts, ends).dictionary_encode(), first


def class_of(words: pa.Array) -> np.ndarray:
    """Each word's class, from its last two bytes."""
    raw, rows = flat_bytes(words)
    last = raw[rows[1:] - 1].astype(np.uint32) if len(words) else np.zeros(0, np.uint32)
    before = np.where(np.diff(rows) > 1, raw[np.maximum(rows[1:] - 2, 0)] if len(words) else 0, 0).astype(np.uint32)
    return ((before << 8 | last) * np.uint32(2654435761) >> np.uint32(24)).astype(np.int64)


def count_words(documents: DataFrame, text: str) -> DataFrame:
    """(word, class, n) over all rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, _ = split_words(part.column("text"))
                n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                yield pa.RecordBatch.from_arrays([words.dictionary.cast(pa.large_string()).cast(pa.string()),
                                                  pa.array(class_of(words.dictionary)), pa.array(n)],
                                                 names=["word", "class", "n"])

    found = documents.select(F.col(text).alias("text")).mapInArrow(run, "word string, class bigint, n bigint")
    return found.groupBy("word", "class").agg(F.sum("n").alias("n"))


def time_major(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols by their place in the text, longest texts first; where each place begins; each symbol's row."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty(len(lengths), np.int64)
    rank[order] = np.arange(len(lengths))
    place = np.arange(len(symbols)) - np.repeat(first[:-1], lengths)
    steps = np.concatenate([[0], np.cumsum(np.bincount(place))])
    at = steps[place] + np.repeat(rank, lengths)
    out, row = np.empty(len(symbols), np.int64), np.empty(len(symbols), np.int64)
    out[at], row[at] = symbols, np.repeat(np.arange(len(lengths)), lengths)
    return out, steps, row


@dataclass
class Markov:
    """Start, transition and emission probabilities; emissions by symbol, then state."""

    start: np.ndarray
    move: np.ndarray
    write: np.ndarray

    def forward(self, symbols: np.ndarray, steps: np.ndarray, keep: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each symbol's probability given those before it; with ``keep`` also the states' probabilities there."""
        scale = np.empty(len(symbols), self.write.dtype)
        kept = np.empty((len(symbols), STATES), self.write.dtype) if keep else None
        bounds, ones = steps.tolist(), np.ones(STATES, self.write.dtype)
        state = np.tile(self.start, (bounds[1], 1)) if len(bounds) > 1 else None
        for t, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            state = (state[:b - a] @ self.move if t else state) * self.write[symbols[a:b]]
            total = state @ ones
            state /= total[:, None]
            scale[a:b] = total
            if keep:
                kept[a:b] = state
        return scale, kept

    def expected(self, symbols: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected numbers of starts, moves and written symbols by state."""
        scale, ahead = self.forward(symbols, steps, keep=True)
        seen = self.write[symbols] / scale[:, None]  # becomes the weight of each state by what follows
        back = np.ones((len(symbols), STATES), self.write.dtype)
        bounds = steps.tolist()
        for a, b, c in zip(bounds[-3::-1], bounds[-2::-1], bounds[:0:-1]):
            seen[b:c] *= back[b:c]
            back[a:a + c - b] = seen[b:c] @ self.move.T
        sizes = np.diff(steps)
        before = np.arange(bounds[1], len(symbols)) - np.repeat(sizes[:-1], sizes[1:])
        moves = self.move * (ahead[before].T @ seen[bounds[1]:])
        own = ahead * back
        written = np.stack([np.bincount(symbols, own[:, k], len(self.write)) for k in range(STATES)], axis=1)
        return own[:bounds[1]].sum(0), moves, written

    def short(self) -> Markov:
        """The same model in single precision, which is enough for expected counts and takes half the time."""
        return Markov(*(x.astype(np.float32) for x in (self.start, self.move, self.write)))


def _symbols(words: pa.DictionaryArray, first: np.ndarray, frequent: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each row's symbols with its end, row by row, and each row's first."""
    known = pc.index_in(words.dictionary, frequent)
    known = pc.fill_null(known, -1).to_numpy()
    number = np.where(known >= 0, WORD + known, CLASS + class_of(words.dictionary))
    with_end = first + np.arange(len(first))
    out = np.full(with_end[-1], END, np.int64)
    out[np.arange(len(words)) + np.repeat(np.arange(len(first) - 1), np.diff(first))] = number[words.indices.to_numpy()]
    return out, with_end


def _numbered(documents: DataFrame, text: str, frequent: pa.Array) -> DataFrame:
    """Each text's symbols with its end, as the bytes of an array of ``_number_type``."""
    sent = documents.sparkSession.sparkContext.broadcast(frequent)

    def compute(batch: pa.RecordBatch) -> dict:
        symbols, first = _symbols(*split_words(batch.column(text)), sent.value)
        kind = _number_type(sent.value)
        raw = pa.py_buffer(symbols.astype(kind))
        return {"symbols": pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(first * kind.itemsize), raw])}

    return map_text(documents, text, compute, "symbols binary", [])


def _number_type(frequent: pa.Array) -> np.dtype:
    """The smallest type that holds all symbols."""
    return np.min_scalar_type(WORD + len(frequent))


def _counted(numbered: DataFrame, frequent: pa.Array, model: Markov) -> np.ndarray:
    """Expected counts over all numbered texts, summed over all tasks: symbols, then moves, then starts."""
    kind = _number_type(frequent)
    sent = numbered.sparkSession.sparkContext.broadcast(model.short())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        total = np.zeros((len(model.write) + STATES + 1, STATES))
        for batch in batches:
            for part in slices(batch, "symbols", STEP_BYTES):
                raw, rows = flat_bytes(part.column("symbols"))
                symbols, steps, _ = time_major(raw.view(kind), rows // kind.itemsize)
                start, moves, written = model.expected(symbols, steps)
                total += np.concatenate([written, moves, start[None]])
        used = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T)], names=["row", *STATE_COLUMNS])

    found = numbered.mapInArrow(
        run, "row bigint, " + ", ".join(f"{c} double" for c in STATE_COLUMNS))
    rows = np.array(found.groupBy("row").agg(*[F.sum(c) for c in STATE_COLUMNS]).collect(), float).reshape(-1, STATES + 1)
    total = np.zeros((len(model.write) + STATES + 1, STATES))  # bounded by FREQUENT
    total[rows[:, 0].astype(int)] = rows[:, 1:]
    return total


def _normalised(total: np.ndarray, share: np.ndarray) -> Markov:
    """Probabilities from counts; every state gives each symbol some of its overall share."""
    written, moves, start = total[:-STATES - 1], total[-STATES - 1:-1], total[-1]
    written = written + share[:, None] * (1 + 0.001 * written.sum(0))
    return Markov((start + 0.1) / (start + 0.1).sum(), (moves + 0.1) / (moves + 0.1).sum(1, keepdims=True),
                  written / written.sum(0))


def train(documents: DataFrame, frequent: pa.Array, share: np.ndarray, *, text: str, seed: int = 0) -> Markov:
    """Fit the model in PASSES passes over all texts."""
    rng = np.random.default_rng(seed)
    write = share[:, None] * rng.uniform(0.5, 1.5, (len(share), STATES))
    stay = np.full((STATES, STATES), 0.1 / (STATES - 1))
    np.fill_diagonal(stay, 0.9)
    model = Markov(np.full(STATES, 1 / STATES), stay, write / write.sum(0))
    numbered = stored(_numbered(documents, text, frequent), "numbered-texts")
    for _ in range(PASSES):
        model = _normalised(_counted(numbered, frequent, model), share)
    return model


def score(documents: DataFrame, training: DataFrame, *, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each text's score, and for comparison that of single words with one added to all counts.

    Returns the key, ``n_tokens`` (words and end), ``n_known`` (tokens that
    training texts hold), ``train_tokens``, ``base_score`` and ``score``.
    """
    spark = documents.sparkSession
    counts = stored(count_words(training, text), "word-counts")
    texts = training.count()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    frequent = pa.array([r["word"].encode() for r in top], pa.large_binary())
    top_n = np.array([r["n"] for r in top], np.int64)
    totals = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()  # CLASSES rows
    tokens, distinct = texts + sum(r["n"] for r in totals), (texts > 0) + sum(r["words"] for r in totals)
    per_word = np.log10(tokens + distinct + 1)

    # What a class's rare words share: their counts, one for each word, and one for all unknown words.
    rare = np.ones(CLASSES)
    for r in totals:
        rare[r["class"]] += r["n"] + r["words"]
    np.subtract.at(rare, class_of(frequent), top_n + 1)
    share = np.concatenate([[texts + 1], rare, top_n + 1]).astype(float)
    model = train(training, frequent, share / share.sum(), text=text)
    in_base = np.log10(np.concatenate([[texts + 1], np.ones(CLASSES), top_n + 1]))
    in_class = np.concatenate([[0], np.log10(rare), np.zeros(len(top_n))])
    sent = spark.sparkContext.broadcast((frequent, model, in_base, in_class))

    def compute(batch: pa.RecordBatch) -> dict:
        known, model, in_base, in_class = sent.value
        words, first = split_words(batch.column(text))
        symbols, with_end = _symbols(words, first, known)
        by_time, steps, row = time_major(symbols, with_end)
        scale, _ = model.forward(by_time, steps)
        starts, rows = with_end[:-1], len(first) - 1
        is_rare = (symbols >= CLASS) & (symbols < WORD)
        owner = np.repeat(np.arange(rows), np.diff(with_end))[is_rare]
        inner = np.ones(len(symbols), bool)
        inner[with_end[1:] - 1] = False
        size = max(1, len(words.dictionary))
        pairs, n = np.unique(owner * size + words.indices.to_numpy()[is_rare[inner]], return_counts=True)
        lists = pa.StructArray.from_arrays([pc.take(words.dictionary, pa.array(pairs % size)).cast(pa.large_string()).cast(pa.string()),
                                            pa.array(n)], ["word", "times"])
        at = np.searchsorted(pairs, np.arange(rows + 1) * size)
        return {"n_tokens": np.diff(with_end), "n_frequent": np.diff(with_end) - np.bincount(owner, minlength=rows),
                "base_score": np.add.reduceat(in_base[symbols], starts) - per_word * np.diff(with_end),
                "score": np.bincount(row, np.log10(scale), rows) - np.add.reduceat(in_class[symbols], starts),
                "rare": pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), lists)}

    scored = map_text(documents, text, compute, "n_tokens bigint, n_frequent bigint, base_score double, score double, "
                      "rare array<struct<word:string,times:bigint>>", [key])
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")

    # Rare words meet their counts; no such word is frequent, so no key is hot.
    uses = scored.select("row", F.inline("rare")).join(counts.select("word", "n"), "word")
    known = uses.groupBy("row").agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    # With training texts, their end is a known token.
    n_known = F.col("n_frequent") + F.coalesce("known", F.lit(0)) if texts else F.lit(0).cast("bigint")
    return scored.join(known, "row", "left").select(
        key, "n_tokens", n_known.alias("n_known"), F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))


def text_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its log10 probability under the model and under single-word counts."""
    documents = read_table(spark, base, "documents")
    scored = score(documents, documents.filter(crc32_mod("doc_id", 7) != 2))
    return scored.select("doc_id", (crc32_mod("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
