"""Find the phrases of each language whose words keep together (Toivonen mining).

A phrase is frequent only if the phrases inside it are.  A sample of the texts
therefore proposes phrases, and one pass over all texts counts exactly those whose
first part (all words but the last) and second part (all but the first) were both
proposed.  These are the proposals and their negative border: phrases that were
not proposed although all parts were.  If a phrase of the border turns out to be
frequent, longer phrases may have been missed.  It joins the proposals, and another
pass counts what that adds, until no failure is left.  So that one such pass mostly
does, it asks only whether the pairs of neighbours in a phrase are proposed.  The
counts are complete in the end, whatever the sample held.

Which phrases are proposed is kept as one bit per hash value in ``FILTER_BITS``
bits, so its size doesn't grow with the texts.  Two phrases that share a bit only
make a pass count more; what is counted is told apart by its words.  Far larger
texts are counted faster with a larger table.

Phrases lie within a piece of text without punctuation marks or line ends.  A null
text has no words, a null language is ``und``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.llm.arrays import LOWER, binary_column, find_words, flat_bytes, map_text
from geoweave.session import stored
from geoweave.sources.tables import read_table

#: Bytes of text counted at once.
SLICE_BYTES = 3_000_000

#: Share of the texts that proposes phrases.
SAMPLE = 1 / 8

#: Size of the table of proposed phrases, as a power of two: 4 MB.
FILTER_BITS = 25

BREAKS = np.zeros(256, bool)
BREAKS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
IN_WORD = ~BREAKS
IN_WORD[[9, 32]] = False


class Words:
    """The words of a slice of texts, numbered apart by language, and hashes of the phrases they form."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        raw, rows = flat_bytes(texts)
        raw = LOWER[raw]
        starts, ends, first = find_words(raw, rows, IN_WORD)
        self.first = first
        words = binary_column(raw, starts, ends).dictionary_encode()
        languages = languages.dictionary_encode()
        self.languages, self.words = languages.dictionary, words.dictionary.cast(pa.large_string())
        self.language = np.repeat(languages.indices.to_numpy(), np.diff(first)).astype(np.int64)
        self.word = words.indices.to_numpy().astype(np.int64)
        self.code = self.language * max(1, len(self.words)) + self.word
        # Words that the next one follows in the same piece.
        piece = np.cumsum(BREAKS[raw])[starts] if len(starts) else starts
        self.followed = np.zeros(len(starts), bool)
        self.followed[:-1] = piece[1:] == piece[:-1]
        self.followed[first[1:][first[1:] > 0] - 1] = False
        own = _hash(self.languages)[self.language] * np.uint64(0x9E3779B97F4A7C15)
        self.hashes = [own ^ _hash(self.words)[self.word]]

    def phrases(self, size: int) -> np.ndarray:
        """Where phrases of ``size`` words start."""
        at = np.arange(len(self.word) - size + 1) if size <= len(self.word) else np.zeros(0, np.int64)
        for k in range(size - 1):
            at = at[self.followed[at + k]]
        return at

    def hash(self, size: int) -> np.ndarray:
        """A hash of the ``size`` words from each word on, whether or not they form a phrase."""
        while len(self.hashes) < size:
            before, next_word = self.hashes[-1], np.roll(self.hashes[0], -len(self.hashes))
            mixed = (before ^ before >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9) + next_word
            self.hashes.append((mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB))
        return self.hashes[size - 1]

    def count(self, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """One start of each different phrase among those that start ``at``, and how often it occurs."""
        number = self.code[at]
        for k in range(1, size):
            number = np.unique(number, return_inverse=True)[1] * (len(self.words) + 1) + self.word[at + k]
        _, one, counts = np.unique(number, return_index=True, return_counts=True)
        return at[one], counts

    def written(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases that start ``at``, their words joined by spaces."""
        parts = [self.words.take(pa.array(self.word[at + k])) for k in range(size)]
        return pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if size > 1 else parts[0]


def _hash(values: pa.Array) -> np.ndarray:
    """A number for each text, from its bytes and their places."""
    raw, first = flat_bytes(values)
    sizes = np.diff(first)
    powers = np.multiply.accumulate(np.full(sizes.max(initial=0), 0x9E3779B97F4A7C15, np.uint64))
    weighed = (raw + np.uint64(1)) * powers[np.arange(len(raw)) - np.repeat(first[:-1], sizes)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighed)])
    return sums[first[1:]] - sums[first[:-1]]


class Proposed:
    """A bit for each hash value of a proposed phrase."""

    def __init__(self, bits: np.ndarray | None = None):
        self.bits = np.zeros(1 << FILTER_BITS - 6, np.uint64) if bits is None else bits

    def has(self, hashes: np.ndarray) -> np.ndarray:
        bit = hashes >> np.uint64(64 - FILTER_BITS)
        return (self.bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)

    def holds_parts(self, words: Words, at: np.ndarray, size: int, part: int) -> np.ndarray:
        """Phrases of ``size`` words of which all stretches of ``part`` words are proposed, or of one less if it is shorter."""
        part = min(part, size - 1)
        known = self.has(words.hash(part))
        return np.logical_and.reduce([known[at + k] for k in range(size - part + 1)])

    def with_phrases(self, phrases: DataFrame) -> Proposed:
        """These and the phrases of a table with their hashes in ``code``."""
        bit = F.shiftrightunsigned("code", 64 - FILTER_BITS)
        rows = phrases.groupBy(F.shiftright(bit, 6).alias("at")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (bit % 64).cast("int"))).alias("bits")).toArrow()
        bits = self.bits.copy()
        bits[rows["at"].to_numpy()] |= rows["bits"].to_numpy().view(np.uint64)
        return Proposed(bits)


def _sampled_hashes(texts: DataFrame, longest: int, support: int) -> DataFrame:
    """Hashes (``code``) of the words of a sample, and of longer phrases that occur ``support`` times in it."""
    def compute(batch: pa.RecordBatch) -> dict:
        words = Words(batch.column("text"), batch.column("lang"))
        found = [np.unique(words.hash(size)[words.phrases(size)], return_counts=True) for size in range(1, longest)]
        found[0] = found[0][0], np.full(len(found[0][0]), support)
        code, n = (np.concatenate(part) for part in zip(*found))
        return {"code": code.view(np.int64), "n": n}

    compute.reads = ("lang",)
    return map_text(texts, "text", compute, "code bigint, n bigint", [], SLICE_BYTES).groupBy("code").agg(F.sum("n").alias("n")).filter(
        F.col("n") >= support)


def _counted(texts: DataFrame, longest: int, sent: Broadcast[list[tuple[Proposed, int]]]) -> DataFrame:
    """(lang, phrase, n): exact counts of the phrases whose parts the last of the passes sent has, and none before it had.

    A pass is what it took as proposed, and the size of the parts that it asked
    for.  The first one counts all single words as well, and under the empty phrase
    how many words each language has.
    """
    def compute(batch: pa.RecordBatch) -> dict:
        *before, (proposed, part) = sent.value
        words = Words(batch.column("text"), batch.column("lang"))
        found = []
        if not before:
            n = np.bincount(words.language, minlength=len(words.languages))
            found.append((words.languages, pa.array([""] * len(n), pa.large_string()), n))
        for size in range(2 if before else 1, longest + 1):
            at = words.phrases(size)
            if size > 1:
                at = at[proposed.holds_parts(words, at, size, part)]
                for known, asked in before:
                    at = at[~known.holds_parts(words, at, size, asked)]
            at, n = words.count(at, size)
            found.append((words.languages.take(pa.array(words.language[at])), words.written(at, size), n))
        languages, phrases, n = zip(*found)
        return {"lang": pa.concat_arrays(languages), "phrase": pa.concat_arrays(phrases), "n": np.concatenate(n)}

    compute.reads = ("lang",)
    # Each slice has a phrase once, and few phrases lie in many slices: adding up before the shuffle would cost more than it saves.
    counts = map_text(texts, "text", compute, "lang string, phrase string, n bigint", [], SLICE_BYTES)
    return counts.repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _with_hashes(phrases: DataFrame, sent: Broadcast[list[tuple[Proposed, int]]]) -> DataFrame:
    """Add the number of words, their hash, and whether the last pass had the phrase as proposed."""
    def compute(batch: pa.RecordBatch) -> dict:
        words = Words(batch.column("phrase"), batch.column("lang"))
        sizes, code = np.diff(words.first), np.zeros(batch.num_rows, np.uint64)
        for size in np.unique(sizes[sizes > 0]):
            code[sizes == size] = words.hash(size)[words.first[:-1][sizes == size]]
        return {"words": sizes, "code": code.view(np.int64), "proposed": sent.value[-1][0].has(code)}

    return map_text(phrases, "phrase", compute, "words int, code bigint, proposed boolean", ["lang", "phrase", "n"])


def frequent_phrases(documents: DataFrame, *, text: str = "text", language: str = "lang", longest: int = 4,
                     support: int = 30, sample: float = SAMPLE) -> DataFrame:
    """(lang, phrase, words, n): all phrases of up to ``longest`` words that occur ``support`` times or more.

    The empty phrase, of 0 words, has the number of all words of its language.
    """
    texts = documents.select(F.col(text).alias("text"), F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("lang"))
    likely = max(2, int(sample * support / 2))
    proposed = Proposed().with_phrases(_sampled_hashes(texts.sample(sample, seed=0), longest, likely))
    passes, results = [(proposed, longest)], []
    while True:
        sent = documents.sparkSession.sparkContext.broadcast(passes)
        counted = _counted(texts, longest, sent).filter((F.col("n") >= support) | (F.col("phrase") == ""))
        results.append(stored(_with_hashes(counted, sent), "phrases"))
        sent.unpersist()
        # Phrases that later passes count need no more than known pairs.
        failures = results[-1].filter(~F.col("proposed") & F.col("words").between(1, 2 if results[1:] else longest - 1))
        if failures.isEmpty():
            break
        proposed = proposed.with_phrases(failures)
        passes.append((proposed, 2))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.select("lang", "phrase", "words", "n")


def collocations(phrases: DataFrame, *, top: int = 2000, scale: int = 2_000_000, inside: int = 80) -> DataFrame:
    """The ``top`` phrases of each language by how strongly their words attract each other.

    ``phrases`` are those of ``frequent_phrases``.  A phrase of two words or more
    that occurs a times is cut in two wherever possible, into parts that occur l and
    r times; the lowest ``scale * a / (l + r)``, rounded down, is its score, and the
    cut after the fewest words counts among equals.  A phrase goes if a longer one
    that holds it has ``inside`` percent of its occurrences or more.
    """
    a = F.col("n").alias("a")
    longer = phrases.filter("words >= 2").select("lang", "phrase", "words", a, F.split("phrase", " ").alias("w"))
    cuts = longer.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), "w").select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr(f"cast({scale} as decimal(18,0)) * cast(a as decimal(20,0)) div (l + r)")
    scored = cuts.select("lang", "phrase", F.struct(score.alias("score"), "k", "a", "l", "r").alias("cut"), F.lit(None).cast("bigint").alias("held"))

    # All phrases of two words or more inside longer ones, with how often those occur.
    held = longer.filter("words >= 3").select("lang", "a", "w", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    held = held.select("lang", "a", "w", "size", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("size") + 1)).alias("start")).select(
        "lang", F.array_join(F.slice("w", F.col("start"), F.col("size")), " ").alias("phrase"),
        F.lit(None).cast(scored.schema["cut"].dataType).alias("cut"), F.col("a").alias("held"))
    kept = scored.unionByName(held).groupBy("lang", "phrase").agg(F.min("cut").alias("cut"), F.max("held").alias("held")).filter(
        F.col("held").isNull() | (F.col("held").cast("decimal(20,0)") * 100 < F.col("cut.a").cast("decimal(20,0)") * inside))

    # Each language's best are first picked in 64 shares, so that no task sorts all its phrases.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    ranked = kept.select("lang", "phrase", "cut.*").withColumn("rank", F.row_number().over(share)).filter(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).filter(F.col("rank") <= top)
    totals = phrases.filter("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of each language, of two to four words that occur 30 times or more."""
    return collocations(frequent_phrases(read_table(spark, base, "documents")))
