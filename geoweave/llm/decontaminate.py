"""Find and remove documents that contain benchmark passages.

Each slice of the training text gets a suffix array: all word positions, in
the order of the text that starts there.  Every suffix of every benchmark item
is then located in it by binary search, one word deeper at a time, until its
longest verbatim match is known.  Positions where at least a window of words
matches are the leaks.  Nothing is shuffled: a slice is searched where it lies.

Words are runs of letters A-Z (lower-cased), digits and non-ASCII characters.
A window is ``window`` consecutive words of an item; a shorter item is one
window.  A null or empty text has no words; an item without words has no
window.  Items that share an id are one item; an item without an id marks the
words it covers but is not listed.  Documents that repeat are each judged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.arrays import LOWER, binary_column, find_words, flat_bytes, map_text, spans_of
from geoweave.sources.tables import read_table

WINDOW = 10

#: Characters of benchmark text sent to the executors at once; a larger
#: benchmark is searched in several passes.
BLOCK_CHARS = 8_000_000

IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True


def word_column(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all rows, and each row's first word."""
    raw, rows = flat_bytes(texts)
    raw = LOWER[raw]
    starts, ends, first = find_words(raw, rows, IN_WORD)
    return binary_column(raw, starts, ends), first


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``codes`` ordered by the sequence that starts there.

    The order is exact to ``depth`` codes.  The first sort packs as many codes
    as fit into one integer; each further sort doubles the length that is
    compared, among positions still tied.
    """
    n = len(codes)
    bits = max(1, int(codes.max(initial=0)).bit_length())
    known = 62 // bits
    padded = np.concatenate([codes, np.zeros(known, codes.dtype)]).astype(np.int64)
    key = np.zeros(n, np.int64)
    for k in range(known):
        key = key << bits | padded[k:k + n]
    order = np.argsort(key)
    new = np.ones(n, bool)
    new[1:] = key[order][1:] != key[order][:-1]
    rank = np.zeros(n + 1, np.int64)  # the slot of the first position of the same group; past the end: 0
    slots = np.arange(n)
    while known < depth:
        group = np.maximum.accumulate(np.where(new, slots, 0))
        rank[order] = group + 1
        tied = ~new
        tied[:-1] |= ~new[1:]
        tied = np.flatnonzero(tied)
        if not len(tied):
            break
        at = order[tied]
        key = rank[at] << 32 | rank[np.minimum(at + known, n)]
        sort = np.argsort(key)
        order[tied], key = at[sort], key[sort]
        new[tied[1:]] = key[1:] != key[:-1]
        known *= 2
    return order


def _bound(codes: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int,
           target: np.ndarray) -> np.ndarray:
    """First slot in [low, high) whose code at ``depth`` is not below the target."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        below = open_ & (codes[order[np.minimum(middle, len(order) - 1)] + depth] < target)
        low = np.where(below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


class Passages:
    """The benchmark items of one block, as suffixes to look for."""

    def __init__(self, ids: list, texts: list, window: int):
        self.words, first = word_column(pa.array(texts, pa.large_string()))
        lengths = np.diff(first)
        self.need = np.minimum(lengths, window)
        # A suffix shorter than its item's window cannot hold one.
        counts = np.where(lengths > 0, lengths - self.need + 1, 0)
        self.starts = spans_of(first[:-1], counts)
        self.item = np.repeat(np.arange(len(ids)), counts)
        self.left = first[1:][self.item] - self.starts
        self.need = self.need[self.item]
        self.ids = np.array([0 if i is None else i for i in ids], np.int64)
        self.known = np.array([i is not None for i in ids], bool)

    def search(self, words: pa.Array, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Longest match at each word, the windows' extents and (row, item) pairs found in a slice."""
        n, rows = len(words), len(first) - 1
        longest, cover = np.zeros(n, np.int64), np.zeros(n + 1, np.int64)
        none = np.zeros(0, np.int64)
        if not n or not len(self.starts):
            return longest, cover, none, none
        words = words.dictionary_encode()
        codes = words.indices.to_numpy().astype(np.int64) + 1
        wanted = pc.fill_null(pc.index_in(self.words, words.dictionary), -1).to_numpy() + 1
        # A zero after each row, so that no match runs into the next.
        place = np.arange(n) + np.repeat(np.arange(rows), np.diff(first))
        depth = int(self.left.max())
        sequence = np.zeros(n + rows + depth + 1, np.int64)
        sequence[place] = codes
        order = suffix_array(sequence[:n + rows], depth)
        word_at = np.zeros(n + rows, np.int64)
        word_at[place] = np.arange(n)

        alive = np.flatnonzero(wanted[self.starts] > 0)
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), n + rows)
        pairs = []
        for d in range(depth):
            go = self.left[alive] > d
            alive, low, high = alive[go], low[go], high[go]
            target = wanted[self.starts[alive] + d]
            low = _bound(sequence, order, low, high, d, target)
            high = _bound(sequence, order, low, high, d, target + 1)
            found = (low < high) & (target > 0)
            alive, low, high = alive[found], low[found], high[found]
            if not len(alive):
                break
            reached = self.need[alive] <= d + 1
            if reached.any():  # intervals of one depth are equal or apart: each slot is visited once
                at, where = np.unique(low[reached], return_index=True)
                slots = spans_of(at, high[reached][where] - at)
                longest[word_at[order[slots]]] = d + 1
            full = self.need[alive] == d + 1
            if full.any():
                at, where, group = np.unique(low[full], return_index=True, return_inverse=True)
                sizes = high[full][where] - at
                hits = word_at[order[spans_of(at, sizes)]]
                np.add.at(cover, hits, 1)
                np.add.at(cover, hits + d + 1, -1)
                row = np.searchsorted(first, hits, "right") - 1
                seen = np.unique(np.repeat(np.arange(len(at)), sizes) * rows + row)
                pairs.append(self._items(seen // rows, seen % rows, group, self.item[alive[full]], rows))
        pairs = np.unique(np.concatenate(pairs)) if pairs else none
        return longest, cover, pairs % rows, pairs // rows

    @staticmethod
    def _items(window: np.ndarray, row: np.ndarray, group: np.ndarray, item: np.ndarray, rows: int) -> np.ndarray:
        """item * rows + row of each item that has a window found in a row."""
        both = np.unique(group * (item.max() + 1) + item)
        group, item = both // (item.max() + 1), both % (item.max() + 1)
        begin, end = np.searchsorted(group, window), np.searchsorted(group, window, "right")
        return np.unique(item[spans_of(begin, end - begin)] * rows + np.repeat(row, end - begin))


def _runs(covered: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of covered words as offsets in their rows, and each row's first run."""
    edge = np.zeros(len(covered), np.uint8)
    edge[:] = covered
    starts, ends, run_rows = find_words(edge, first, np.array([False, True] + [False] * 254))
    shift = first[:-1][np.searchsorted(first, starts, "right") - 1]
    return starts - shift, ends - shift, run_rows


def _lists(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def _blocks(benchmark: DataFrame, item_id: str, text: str, most: int) -> Iterator[tuple[list, list]]:
    """The items, block by block; the Spark driver holds one partition and one block at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col(item_id).cast("bigint"), F.col(text)).toLocalIterator():
        if ids and size + len(row[1] or "") > most:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
    yield ids, texts


def find_passages(documents: DataFrame, benchmark: DataFrame, *, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", keep: list[str] | None = None, window: int = WINDOW,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Each document's benchmark passages.

    Adds ``n_words``, ``hits`` (runs of words inside passages, as word offsets),
    ``longest`` (words in the longest verbatim match, 0 if there is none) and
    ``items`` (ids of the items found, distinct).  Keeps the columns in ``keep``,
    by default all.
    """
    keep = documents.columns if keep is None else keep
    blocks = list(_sent(documents.sparkSession, benchmark, item_id, item_text, window, block_chars))
    out = documents
    for k, sent in enumerate(blocks):
        last = k == len(blocks) - 1
        out = map_text(out, text, _marker(sent, text, k > 0), _FOUND, keep if last else [*dict.fromkeys([*keep, text])])
    return out


_FOUND = "n_words bigint, hits array<struct<start:int,end:int>>, longest bigint, items array<bigint>"


def _sent(spark, benchmark, item_id, item_text, window, block_chars):
    for ids, texts in _blocks(benchmark, item_id, item_text, block_chars):
        yield spark.sparkContext.broadcast(Passages(ids, texts, window))


def _marker(sent, text: str, again: bool):
    """What one block of items finds in a slice, added to what earlier blocks found."""
    def mark(batch: pa.RecordBatch) -> dict:
        passages = sent.value
        words, first = word_column(batch.column(text))
        rows = len(first) - 1
        longest, cover, row, item = passages.search(words, first)
        most = np.zeros(rows, np.int64)
        filled = np.flatnonzero(np.diff(first))
        if len(filled):
            most[filled] = np.maximum.reduceat(longest, first[filled])
        known = passages.known[item]
        row, ids = row[known], passages.ids[item[known]]
        if again:
            runs, lists = batch.column("hits"), batch.column("items")
            base = first[:-1][pc.list_parent_indices(runs).to_numpy()]
            np.add.at(cover, base + runs.flatten().field("start").to_numpy(), 1)
            np.add.at(cover, base + runs.flatten().field("end").to_numpy(), -1)
            most = np.maximum(most, batch.column("longest").to_numpy())
            row = np.concatenate([row, pc.list_parent_indices(lists).to_numpy()])
            ids = np.concatenate([ids, lists.flatten().to_numpy()])
        if len(row):
            row, ids = np.unique(np.stack([row, ids]), axis=1)
        start, end, run_rows = _runs(np.cumsum(cover[:-1]) > 0, first)
        runs = pa.StructArray.from_arrays([pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], ["start", "end"])
        return {"n_words": np.diff(first), "hits": _lists(runs, run_rows), "longest": most,
                "items": _lists(pa.array(ids, pa.int64()), np.searchsorted(row, np.arange(rows + 1)))}

    mark.reads = ("hits", "longest", "items") if again else ()
    return mark


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    text = options.pop("text", "text")
    found = find_passages(documents.select(row, F.col(text).alias("text")), benchmark, keep=["row"], **options)
    return found.filter(F.size("hits") == 0).select("row.*")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many words lie in benchmark passages, and a digest of the items found."""
    found = find_passages(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, run: n + run["end"] - run["start"])
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"), "longest")
