"""Align the tokens that two vocabularies cut the same text into.

Each side's tokens are known by the bytes at which they end.  Where both sides
end together, a group closes: the tokens since the last such place stand for the
same bytes.  Most groups hold one token of either side, so while they do, the two
lists of ends agree at a constant shift between their indices.  Such a stretch is
crossed by comparing ends at that shift in widths that double until they differ.
There the side that lies behind steps on until both end together again, and the
shift is taken anew.  The texts of a slice lie end to end, and several hundred
places in them move on at once.

The tokens that close a group are linked.  How often the whole corpus links two
ids tells which id of one vocabulary stands for which of the other.

A null or empty text has no tokens, nor has one that a vocabulary can't spell
exactly: its tokens would not stand for the same bytes.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm import pieces, token_files
from geoweave.llm.arrays import flat_bytes, map_text, spans_of
from geoweave.session import stored
from geoweave.sources.tables import read_table

#: Bytes of text aligned at once, and rows of links weighed at once.
SLICE_BYTES, ROWS = 500_000, 500

#: Tokens from one starting place to the next.
STRIDE = 512


def _catch_up(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """From tokens i and j on, move to the first that end together; both lists end with the same value."""
    apart = np.flatnonzero(a[i] != b[j])
    while len(apart):
        behind = a[i[apart]] < b[j[apart]]
        i[apart] += behind
        j[apart] += ~behind
        apart = apart[a[i[apart]] != b[j[apart]]]


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the tokens of either side that end together, in order.

    ``a`` and ``b`` hold the bytes at which tokens end, ascending and with the
    same last value.
    """
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    i = np.arange(0, len(a), STRIDE)
    j = np.searchsorted(b, a[i])
    _catch_up(a, b, i, j)
    i, first = np.unique(i, return_index=True)
    j, stop = j[first], np.append(i[1:], len(a))
    found = []
    while len(i):
        run = np.ones(len(i), np.int64)
        probing, width = np.arange(len(i)), 1
        while len(probing):
            ahead = run[probing, None] + np.arange(width)
            x, y = i[probing, None] + ahead, j[probing, None] + ahead
            agree = (x < stop[probing, None]) & (y < len(b))
            agree &= a[np.minimum(x, len(a) - 1)] == b[np.minimum(y, len(b) - 1)]
            agree = np.logical_and.accumulate(agree, axis=1)
            run[probing] += agree.sum(axis=1)
            probing, width = probing[agree[:, -1]], 2 * width
        found.append((spans_of(i, run), spans_of(j, run)))
        i, j = i + run, j + run
        on = i < stop
        i, j, stop = i[on], j[on], stop[on]
        _catch_up(a, b, i, j)
        on = i < stop
        i, j, stop = i[on], j[on], stop[on]
    i, j = (np.concatenate(side) for side in zip(*found))
    order = np.argsort(i)
    return i[order], j[order]


@lru_cache(maxsize=1)
def _byte_tokens(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all entries of a byte-level vocabulary, end to end, and each entry's first.

    Such a vocabulary writes visible Latin-1 characters as themselves, and the
    other bytes, in order, as the characters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    vocabulary = token_files.load(path).get_vocab()
    entries = [b""] * (max(vocabulary.values()) + 1)
    for entry, k in vocabulary.items():
        entries[k] = bytes(byte[c] for c in entry) if all(c in byte for c in entry) else entry.encode()
    return flat_bytes(pa.array(entries, pa.large_binary()))


@dataclass
class Side:
    """One vocabulary's tokens of several texts: ids, each text's first, and the bytes they stand for."""

    ids: np.ndarray
    first: np.ndarray
    sizes: np.ndarray
    raw: bytes
    rows: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, first: np.ndarray, entries: np.ndarray, entry_from: np.ndarray) -> Side:
        sizes = np.diff(entry_from)[ids]
        raw = entries[spans_of(entry_from[ids], sizes)].tobytes()
        return cls(ids, first, sizes, raw, np.concatenate([[0], np.cumsum(sizes)])[first])

    def spells(self, texts: bytes, rows: np.ndarray) -> np.ndarray:
        """Texts that the tokens spell exactly."""
        own, given = self.rows.tolist(), rows.tolist()
        return np.array([self.raw[a:b] == texts[c:d] for a, b, c, d in zip(own, own[1:], given, given[1:])], bool)

    def only(self, rows: np.ndarray) -> Side:
        """Without the tokens of the other texts."""
        counts = np.diff(self.first)
        stay = np.repeat(rows, counts)
        first = np.concatenate([[0], np.cumsum(counts * rows)])
        return Side(self.ids[stay], first, self.sizes[stay], b"", first)


@dataclass
class Aligned:
    """Tokens of both sides; the groups close at tokens ``a_last`` and ``b_last``; text k has groups ``groups[k]`` on."""

    a: Side
    b: Side
    a_last: np.ndarray
    b_last: np.ndarray
    groups: np.ndarray


def align(texts: pa.Array, byte_model: str, piece_model: str) -> Aligned:
    """Align the tokens of each text, a space put before it, in both vocabularies."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    filled = pc.not_equal(texts, "")
    spaced = pc.if_else(filled, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())), texts)
    raw, rows = flat_bytes(spaced)
    raw = raw.tobytes()

    ids, first = token_files.encode(token_files.load(byte_model), spaced, token_files.END)
    own = np.ones(len(ids), bool)
    own[first[1:] - 1] = False  # without end ids
    a = Side.of(ids[own], first - np.arange(len(first)), *_byte_tokens(byte_model))

    model = pieces.load(piece_model)
    ids, first = model.encode(texts)
    own = np.ones(len(ids), bool)
    own[first[:-1]] = own[first[1:] - 1] = False
    b = Side.of(ids[own], first - 2 * np.arange(len(first)), model.bytes, model.bytes_from)

    good = a.spells(raw, rows) & b.spells(raw, rows)
    a, b = a.only(good), b.only(good)
    a_last, b_last = common_ends(np.cumsum(a.sizes), np.cumsum(b.sizes))
    return Aligned(a, b, a_last, b_last, np.searchsorted(a_last, a.first))


def align_tokens(documents: DataFrame, byte_model: str, piece_model: str, *, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Add the ids of both vocabularies and where their groups end.

    ``a_ids`` and ``b_ids`` are the ids; group k takes those before ``a_ends[k]``
    and ``b_ends[k]`` that no earlier group took.  The models are paths that
    every executor has.
    """
    def compute(batch: pa.RecordBatch) -> dict:
        found = align(batch.column(text), byte_model, piece_model)

        def lists(first: np.ndarray, values: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.astype(np.int32)))

        counts = np.diff(found.groups)
        return {"a_ids": lists(found.a.first, found.a.ids), "b_ids": lists(found.b.first, found.b.ids),
                "a_ends": lists(found.groups, found.a_last + 1 - np.repeat(found.a.first[:-1], counts)),
                "b_ends": lists(found.groups, found.b_last + 1 - np.repeat(found.b.first[:-1], counts))}

    return map_text(documents, text, compute, "a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>",
                    documents.columns if keep is None else keep, SLICE_BYTES)


# ---------------------------------------------------------------- links over the corpus


def link_counts(links: DataFrame, column: str) -> DataFrame:
    """(link, n): how often each link occurs in the lists of ``column``.

    Of two linked tokens one ends with the other's bytes, so there are no more
    different links than the two vocabularies have bytes, however large the corpus.
    """
    return links.select(F.explode(column).alias("link")).groupBy("link").agg(F.count("*").alias("n"))


def weigh_links(links: DataFrame, column: str) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` for the links of each row, a link being (a << 32) + b.

    ``count_sum`` adds up how often the corpus holds each link; ``n_best`` counts
    the links that no other link of the same b outnumbers.
    """
    counts = link_counts(links, column).toArrow().sort_by("link")
    link, n = counts["link"].to_numpy(), counts["n"].to_numpy()
    of_b, b = np.unique(link & 0xFFFFFFFF, return_inverse=True)
    highest = np.zeros(len(of_b), np.int64)
    np.maximum.at(highest, b, n)
    sent = links.sparkSession.sparkContext.broadcast((link, n, n == highest[b]))
    kept = [f for f in links.schema if f.name not in (column, "n_best", "count_sum")]

    def run(batches):
        link, n, best = sent.value
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                lists = pc.fill_null(part.column(column), [])
                at = np.searchsorted(link, lists.flatten().to_numpy())
                first = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
                sums = [np.diff(np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)])[first]) for values in (best, n)]
                yield pa.RecordBatch.from_arrays([*[part.column(f.name) for f in kept], *map(pa.array, sums)],
                                                 names=[*[f.name for f in kept], "n_best", "count_sum"])

    schema = links.select(*[f.name for f in kept]).schema.add("n_best", "long").add("count_sum", "long")
    return links.mapInArrow(run, schema)


@lru_cache(maxsize=1)
def _numbers(most: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal numbers up to ``most``, each with room for a mark after it."""
    return flat_bytes(pa.array([b"%d," % k for k in range(most + 1)], pa.large_binary()))


def written_groups(found: Aligned) -> list[str]:
    """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``; '' without tokens."""
    n_a, n_b = len(found.a.ids), len(found.b.ids)
    a_size, b_size = np.diff(found.a_last, prepend=-1), np.diff(found.b_last, prepend=-1)
    a_at = np.arange(n_a) + np.repeat(np.cumsum(b_size) - b_size, a_size)
    b_at = np.arange(n_b) + np.repeat(np.cumsum(a_size), b_size)
    ids, mark = np.empty(n_a + n_b, np.int64), np.full(n_a + n_b, ord(","), np.uint8)
    ids[a_at], ids[b_at] = found.a.ids, found.b.ids
    mark[a_at[found.a_last]], mark[b_at[found.b_last]] = ord("|"), ord(";")
    numbers, first = _numbers(1 << 17 if not len(ids) else max(1 << 17, 1 << int(ids.max()).bit_length()))
    out = []
    for start, end in zip((found.a.first + found.b.first)[:-1].tolist(), (found.a.first + found.b.first)[1:].tolist()):
        digest = sha256()
        for at in range(start, end, 1_000_000):
            some = ids[at:min(at + 1_000_000, end)]
            sizes = first[some + 1] - first[some]
            text = numbers[spans_of(first[some], sizes)]
            text[np.cumsum(sizes) - 1] = mark[at:at + len(some)]
            digest.update(text[:-1] if at + len(some) == end else text)
        out.append(digest.hexdigest() if end > start else "")
    return out


def alignment_digests(spark: SparkSession, base: str, byte_model: str | None = None, piece_model: str | None = None) -> DataFrame:
    """Per document: tokens in both vocabularies, their groups and links, and how usual the links are.

    ``groups_sha256`` is a digest of the groups.  The models default to the
    byte-level and the SentencePiece one in the folder that TOKENIZER_DIR names.
    """
    byte_model = byte_model or os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    piece_model = piece_model or os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)

    def compute(batch: pa.RecordBatch) -> dict:
        found = align(batch.column("text"), byte_model, piece_model)
        links = found.a.ids[found.a_last] << 32 | found.b.ids[found.b_last]
        n_groups = np.diff(found.groups)
        return {"n_a": np.diff(found.a.first), "n_b": np.diff(found.b.first), "n_groups": n_groups, "n_links": n_groups,
                "groups_sha256": written_groups(found),
                "links": pa.ListArray.from_arrays(pa.array(found.groups.astype(np.int32)), pa.array(links))}

    fields = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, links array<bigint>"
    aligned = stored(map_text(read_table(spark, base, "documents"), "text", compute, fields, ["doc_id"], SLICE_BYTES), "token-links")
    return weigh_links(aligned, "links").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
