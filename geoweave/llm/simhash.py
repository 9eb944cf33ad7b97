"""Group near-duplicate texts by SimHash fingerprints of 64 bits.

A text's shingles are hashed, and a bit of its fingerprint is 1 if it is 1 in
more than half of the hashes.  Texts whose fingerprints differ in at most
``most`` bits are linked; groups are what links connect.

Linked fingerprints are found by a generalised pigeonhole rule.  The bits are
split into parts, each with its own threshold t (-1: unused), such that the sum
of all t + 1 is ``most`` + 1.  Two linked fingerprints then differ in at most t
bits of at least one part, so only such pairs are candidates.  Correlated bits
go to the same part, and dynamic programming picks the thresholds with the
fewest expected probes and candidates, both from bit statistics of all
fingerprints.  Every candidate is verified.

Fingerprints of one bucket would form pairs without limit.  Those of buckets
over ``MOST_IN_BUCKET`` are therefore linked through midpoints instead: two
fingerprints within ``most`` bits share a value that is at most half as far from
either, and each such value links its fingerprints to one of them.  This finds
the same groups with a fixed number of rows per fingerprint.

A text with fewer words than a shingle is one shingle; one without words, or
null, has fingerprint 0 and is linked like any other.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.arrays import LOWER, NOT_SPACE, find_words, flat_bytes, map_text, spans_of
from geoweave.operators.components import connected_components
from geoweave.session import stored
from geoweave.sources.tables import read_table

WORDS, MOST, SEED = 3, 2, 42

#: Larger buckets are linked through midpoints.
MOST_IN_BUCKET = 32

P1, P2, P3, P4, P5 = (np.uint64(p) for p in (  # the primes of XXH64
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

#: Longer byte ranges are hashed one by one.
LONG = 256


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return x << np.uint64(by) | x >> np.uint64(64 - by)


def _mix(lane: np.ndarray) -> np.ndarray:
    return _turn(lane * P2, 31) * P1


def hash_ranges(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = SEED) -> np.ndarray:
    """XXH64 of each byte range of ``raw``; ranges of one length are hashed together."""
    out = np.empty(len(starts), np.uint64)
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(raw) + 1, "<u8", padded, strides=(1,))
    four = np.ndarray(len(raw) + 1, "<u4", padded, strides=(1,))
    lengths = ends - starts
    order = np.argsort(np.minimum(lengths, LONG + 1).astype(np.uint16), kind="stable")
    begin = int((lengths <= LONG).sum())
    sizes, first = np.unique(lengths[order[:begin]], return_index=True)
    for i in order[begin:].tolist():
        out[i] = xxhash.xxh64_intdigest(raw[starts[i]:ends[i]].tobytes(), seed)
    for size, a, b in zip(sizes.tolist(), first, [*first[1:], begin]):
        at, seeded, done = starts[order[a:b]], np.uint64(seed), 0
        if size >= 32:
            lanes = [np.full(len(at), s) for s in (seeded + P1 + P2, seeded + P2, seeded, seeded - P1)]
            while done + 32 <= size:
                lanes = [_turn(v + eight[at + done + 8 * k] * P2, 31) * P1 for k, v in enumerate(lanes)]
                done += 32
            h = sum(_turn(v, by) for v, by in zip(lanes, (1, 7, 12, 18)))
            for v in lanes:
                h = (h ^ _mix(v)) * P1 + P4
        else:
            h = np.full(len(at), seeded + P5)
        h += np.uint64(size)
        while done + 8 <= size:
            h = _turn(h ^ _mix(eight[at + done]), 27) * P1 + P4
            done += 8
        if done + 4 <= size:
            h = _turn(h ^ four[at + done].astype(np.uint64) * P1, 23) * P2 + P3
            done += 4
        for k in range(done, size):
            h = _turn(h ^ raw[at + k].astype(np.uint64) * P5, 11) * P1
        h = (h ^ h >> np.uint64(33)) * P2
        h = (h ^ h >> np.uint64(29)) * P3
        out[order[a:b]] = h ^ h >> np.uint64(32)
    return out


def fingerprints_of(texts: pa.Array, words: int = WORDS) -> np.ndarray:
    """The fingerprint of each row."""
    raw, rows = flat_bytes(texts)
    starts, ends, first = find_words(raw, rows, NOT_SPACE)
    lengths = ends - starts
    joined = np.full(int(lengths.sum()) + len(lengths), 32, np.uint8)
    to = np.cumsum(lengths + 1) - lengths - 1
    joined[spans_of(to, lengths)] = LOWER[raw[spans_of(starts, lengths)]]
    held = np.diff(first)
    counts = np.where(held > 0, np.maximum(held - words + 1, 1), 0)
    begin = spans_of(first[:-1], counts)
    last = np.minimum(begin + words, np.repeat(first[1:], counts)) - 1
    with np.errstate(over="ignore"):
        hashes = hash_ranges(joined, to[begin], to[last] + lengths[last])
    parts = hashes.astype("<u8").view(np.uint8)
    bits = np.zeros((len(held), 64), bool)
    reached = np.concatenate([[0], np.cumsum(counts)]).tolist()
    for row in np.flatnonzero(counts).tolist():
        a, b = reached[row], reached[row + 1]
        ones = np.unpackbits(parts[8 * a:8 * b], bitorder="little").reshape(-1, 64).sum(0, dtype=np.uint32)
        bits[row] = 2 * ones > b - a
    return np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel() if len(bits) else np.zeros(0, np.uint64)


def add_fingerprints(documents: DataFrame, *, text: str = "text", words: int = WORDS,
                     keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` to each row, as a signed 64-bit integer."""
    def compute(batch: pa.RecordBatch) -> dict:
        return {"fingerprint": fingerprints_of(batch.column(text), words).view(np.int64)}

    return map_text(documents, text, compute, "fingerprint bigint", documents.columns if keep is None else keep)


def _together(prints: DataFrame) -> tuple[np.ndarray, int]:
    """In how many fingerprints each two bits are both 1 (diagonal: each bit), and the number of fingerprints."""
    def count(batches):
        total = np.zeros((64, 64), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy().astype("<i8")
            ones = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64).astype(np.float32)
            total += (ones.T @ ones).astype(np.int64)
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(i * 64 + j), pa.array(total[i, j])], names=["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    both = np.zeros(64 * 64)
    for row in cells.collect():  # 4096 rows at most
        both[row["cell"]] = row["n"]
    return both.reshape(64, 64), prints.count()


def _parts(likeness: np.ndarray, count: int) -> list[list[int]]:
    """Split the bits into parts of about equal size; each grows by the bit most like its last one."""
    left, parts = set(range(64)), []
    for k in range(count):
        size = 64 // count + (k < 64 % count)
        part = [max(left, key=lambda i: (likeness[i, list(left)].sum(), -i))]
        left.remove(part[0])
        while len(part) < size:
            part.append(max(left, key=lambda i: (likeness[part[-1], i], -i)))
            left.remove(part[-1])
        parts.append(part)
    return parts


def _near(part: list[int], one: np.ndarray, both: np.ndarray, most: int) -> np.ndarray:
    """Chance that two fingerprints differ in at most 0, 1, ..., ``most`` bits of a part,
    if each bit depends on the one before it alone."""
    def differ(i: int, j: int) -> np.ndarray:  # [bit i differs, bit j differs]
        p11, p10, p01 = both[i, j], one[i] - both[i, j], one[j] - both[i, j]
        p00 = max(0.0, 1 - p11 - p10 - p01)
        return np.array([[p00**2 + p01**2 + p10**2 + p11**2, 2 * (p00 * p01 + p10 * p11)],
                         [2 * (p00 * p10 + p01 * p11), 2 * (p00 * p11 + p01 * p10)]])

    state = np.zeros((most + 2, 2))  # [bits that differ so far, whether the last one does]
    apart = 2 * one[part[0]] * (1 - one[part[0]])
    state[0, 0], state[1, 1] = 1 - apart, apart
    for i, j in zip(part[:-1], part[1:]):
        step = differ(i, j)
        step = step / np.maximum(step.sum(1, keepdims=True), 1e-12)
        moved = state @ step
        state = np.stack([moved[:, 0], np.concatenate([[0], moved[:-1, 1]])], axis=1)
    return np.cumsum(state.sum(1))[:most + 1]


def plan_parts(both: np.ndarray, n: int, most: int) -> list[tuple[list[int], int]]:
    """Parts and thresholds with the least expected work: (bits, t) for each part that is used."""
    both = both / max(n, 1)
    one = np.diag(both)
    spread = np.sqrt(np.maximum(one * (1 - one), 1e-9))
    likeness = np.abs((both - np.outer(one, one)) / np.outer(spread, spread))
    best = (np.inf, [])
    for count in range(1, most + 3):
        table = {0: (0.0, [])}  # by the sum of t + 1 so far
        for part in _parts(likeness, count):
            near = _near(part, one, both, most)
            new = {}
            for used, (cost, chosen) in table.items():
                for t in range(-1, most - used + 1):
                    more = n * comb(len(part), t) + n * n / 2 * near[t] if t >= 0 else 0.0
                    option = (cost + more, chosen + [(part, t)] * (t >= 0))
                    if used + t + 1 not in new or option[0] < new[used + t + 1][0]:
                        new[used + t + 1] = option
            table = new
        best = min(best, table.get(most + 1, best), key=lambda x: x[0])
    return best[1]


def _mask(bits) -> int:
    """The bits as a signed 64-bit integer."""
    return int(np.uint64(sum(1 << int(b) for b in bits)).astype(np.int64))


def _probes(value: Column, plan: list[tuple[list[int], int]]) -> Column:
    """Keys that two values share if they differ in at most t bits of a part: the part without any t of its bits."""
    masks = [_mask(set(part) - set(out)) for part, t in plan for out in combinations(part, t)]
    return F.transform(F.array(*[F.lit(m) for m in masks]), lambda m: F.xxhash64(m, value.bitwiseAND(m)))


def _ball(value: Column, radius: int) -> Column:
    """All values at most ``radius`` bits away, each with its distance."""
    flips = [F.struct(F.lit(_mask(bits)).alias("flip"), F.lit(r).alias("away"))
             for r in range(radius + 1) for bits in combinations(range(64), r)]
    return F.transform(F.array(*flips), lambda f: F.struct(value.bitwiseXOR(f["flip"]).alias("at"), f["away"].alias("away")))


def find_links(prints: DataFrame, most: int = MOST) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints within ``most`` bits of each other, and no others."""
    both, n = _together(prints)
    keys = stored(prints.select("fingerprint", F.explode(_probes(F.col("fingerprint"), plan_parts(both, n, most))).alias("key")),
                  "simhash-keys")
    sizes = keys.groupBy("key").count().filter("count > 1")
    shared = stored(keys.join(sizes, "key"), "simhash-shared")
    small = shared.filter(F.col("count") <= MOST_IN_BUCKET).select("key", F.col("fingerprint").alias("a"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = small.join(small.withColumnRenamed("a", "b"), "key").filter((F.col("a") < F.col("b")) & (apart <= most))

    crowded = shared.filter(F.col("count") > MOST_IN_BUCKET).select("fingerprint").distinct()
    around = crowded.select("fingerprint", F.explode(_ball(F.col("fingerprint"), (most + 1) // 2)).alias("z"))
    around = around.select("fingerprint", "z.at", "z.away")
    heads = around.groupBy("at").agg(F.min(F.when(F.col("away") <= most // 2, F.col("fingerprint"))).alias("b"),
                                     F.count("*").alias("n")).filter("n > 1 and b is not null").drop("n")
    stars = around.join(heads, "at").filter(F.col("fingerprint") != F.col("b")).select(F.col("fingerprint").alias("a"), "b")
    return pairs.select("a", "b").unionByName(stars)


def group_near_duplicates(prints: DataFrame, *, key: str = "doc_id", most: int = MOST) -> DataFrame:
    """(fingerprint, component_id) for each distinct fingerprint: the smallest key of its group.

    Rows without a key are grouped but never name a group, unless all are without.
    """
    heads = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("head")), "simhash-heads")
    groups = connected_components(find_links(heads, most), "a", "b").withColumnRenamed("id", "fingerprint")
    grouped = stored(heads.join(groups, "fingerprint", "left"), "simhash-groups")
    least = grouped.filter("component is not null").groupBy("component").agg(F.min("head").alias("least"))
    return grouped.join(least, "component", "left").select("fingerprint", F.coalesce("least", "head").alias("component_id"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id among its near duplicates."""
    prints = stored(add_fingerprints(read_table(spark, base, "documents"), keep=["doc_id"]), "simhash-prints")
    return prints.join(group_near_duplicates(prints), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame, *, text: str = "text", key: str = "doc_id", words: int = WORDS,
                     most: int = MOST) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest key, one text and row if several share it."""
    body = F.xxhash64(F.col(text)).alias("body")
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    prints = stored(add_fingerprints(documents.select(F.col(key).alias("key"), body, F.col(text).alias("text")),
                                     words=words, keep=["key", "body"]), "simhash-prints")
    groups = group_near_duplicates(prints, key="key", most=most)
    first = prints.join(groups, "fingerprint").filter(F.col("key").eqNullSafe(F.col("component_id")))
    # Groups without any key have no common name but their texts.
    first = first.groupBy("key", F.when(F.col("key").isNull(), F.col("fingerprint")).alias("print")).agg(F.min("body").alias("body"))
    rows = documents.select(F.xxhash64(F.col(key)).alias("at"), body, row)
    wanted = first.select(F.xxhash64("key").alias("at"), "body")
    return rows.join(wanted, ["at", "body"], "left_semi").dropDuplicates(["at", "body"]).select("row.*")
