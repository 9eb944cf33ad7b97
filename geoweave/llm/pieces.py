"""Encode texts to the ids of a SentencePiece byte-pair model, and decode them.

All words of a slice are merged at once.  Their symbols lie in one flat array;
each round finds the best-ranked pair of every word, the leftmost among equals,
merges these pairs together and closes the gaps, until no word has a pair that
forms a piece.  Words that are done leave the array.  Each distinct word of a
slice is merged once.

The ids are those of the sentencepiece library for models without their own
text normalisation: a space is put before the text, spaces become part of the
word that follows, and characters without a piece become bytes.  A null or
empty text has only its begin and end ids.
"""

from __future__ import annotations

import heapq
import os
from functools import cached_property, lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from geoweave.llm.arrays import binary_column, flat_bytes, map_text, spans_of
from geoweave.sources.tables import read_table

MODEL = "piece_bpe_32k.model"

#: Bytes of text encoded at once.
SLICE_BYTES = 3_000_000

#: A word of more symbols is merged on its own with a heap: a round costs as
#: much as the word is long, and a long word needs as many rounds.
LONG_WORD = 128

SPACE = "▁"
NO_PAIR = np.int64(1) << 62


class Pieces:
    """A model's pieces and the pairs that merge into them."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(n)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in range(n)]
        ids = {name: i for i, name in enumerate(names) if not special[i]}
        if any(SPACE in name.lstrip(SPACE) for name in ids):
            raise ValueError("a piece runs over a space, so words can't be merged apart")
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.of_byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)

        # Characters by code point; those without a piece stay apart as negative numbers.
        self.of_char = -1 - np.arange(0x110000, dtype=np.int64)
        for name, i in ids.items():
            if len(name) == 1:
                self.of_char[ord(name)] = i

        # Pieces with equal scores have equal ranks.
        scores = np.array([model.get_score(i) for i in range(n)])
        rank = np.unique(-scores, return_inverse=True)[1]
        pairs = sorted((ids[name[:k]] << 32 | ids[name[k:]], int(rank[i]), i) for name, i in ids.items()
                       for k in range(1, len(name)) if name[:k] in ids and name[k:] in ids)
        self.pairs, self.ranks, self.merged = np.array(pairs, np.int64).reshape(-1, 3).T.copy()

        written = [b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i)
                   else bytes([int(names[i][3:5], 16)]) if model.is_byte(i) else names[i].replace(SPACE, " ").encode()
                   for i in range(n)]
        self.bytes, self.bytes_from = flat_bytes(pa.array(written, pa.large_binary()))
        self.control = np.array([model.is_control(i) for i in range(n)])
        self.spaced = np.array([name.startswith(SPACE) for name in names])

    @cached_property
    def by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Each pair's place among the pairs, or -1."""
        key = np.where((left >= 0) & (right >= 0), left << 32 | right, -1)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, at, -1)

    def merge(self, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each word until no pair is left; returns symbols and each word's first."""
        lengths = np.diff(first)
        long = np.flatnonzero(lengths > LONG_WORD)
        done = [(np.full(len(s), w), s) for w in long for s in [self._merge_long(symbols[first[w]:first[w + 1]])]]
        word = np.flatnonzero(lengths <= LONG_WORD)
        lengths = lengths[word]
        symbols = symbols[spans_of(first[word], lengths)]
        pair = self._pairs_within(symbols, lengths)
        while len(word):
            ends = np.cumsum(lengths)
            starts = ends - lengths
            place = np.arange(len(symbols))
            key = np.where(pair >= 0, self.ranks[pair] << 32 | place, NO_PAIR)
            best = np.minimum.reduceat(key, starts)
            go = best < NO_PAIR
            if not go.all():
                over = np.repeat(~go, lengths)
                done.append((np.repeat(word[~go], lengths[~go]), symbols[over]))
            at = best[go] & 0xFFFFFFFF
            symbols[at] = self.merged[pair[at]]
            stay = np.repeat(go, lengths)
            stay[at + 1] = False
            moved = np.cumsum(stay)[at] - 1
            # The merged symbol's right neighbour was that of the symbol it took in.
            pair[at] = np.where(at + 2 < ends[go], 0, -1)
            symbols, pair = symbols[stay], pair[stay]
            word, lengths = word[go], lengths[go] - 1
            right = moved[pair[moved] == 0]
            pair[right] = self.find(symbols[right], symbols[right + 1])
            left = moved[moved > np.cumsum(lengths) - lengths] - 1
            pair[left] = self.find(symbols[left], symbols[left + 1])
        if not done:
            return symbols, np.zeros(len(first), np.int64)
        owner = np.concatenate([w for w, _ in done])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([s for _, s in done])[order], np.searchsorted(owner[order], np.arange(len(first)))

    def _pairs_within(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each symbol, the pair it forms with the next of its word, or -1."""
        pair = np.full(len(symbols), -1, np.int64)
        if len(symbols):
            pair[:-1] = self.find(symbols[:-1], symbols[1:])
            pair[np.cumsum(lengths) - 1] = -1
        return pair

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """The same merges for one word, in n log n."""
        symbol = symbols.tolist()
        after, before = list(range(1, len(symbol) + 1)), list(range(-1, len(symbol) - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(symbol) and symbol[i] >= 0 and symbol[j] >= 0:
                found = self.by_pair.get(symbol[i] << 32 | symbol[j])
                if found:
                    heapq.heappush(heap, (found[0], i, symbol[i], symbol[j], found[1]))

        for i in range(len(symbol) - 1):
            offer(i, i + 1)
        gone = [False] * len(symbol)
        while heap:
            _, i, left, right, merged = heapq.heappop(heap)
            j = after[i]
            if gone[i] or j >= len(symbol) or symbol[i] != left or symbol[j] != right:
                continue
            symbol[i], gone[j], after[i] = merged, True, after[j]
            if after[j] < len(symbol):
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return np.array([s for s, dead in zip(symbol, gone) if not dead], np.int64)

    def _bytes_for_unknown(self, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put byte ids in place of characters without a piece."""
        at = np.flatnonzero(symbols < 0)
        if not len(at):
            return symbols, first
        code = -1 - symbols[at]
        sizes = np.ones(len(symbols), np.int64)
        sizes[at] = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        reached = np.concatenate([[0], np.cumsum(sizes)])
        out = np.repeat(symbols, sizes)
        raw = code.astype("<u4").tobytes().decode("utf-32-le").encode()
        out[spans_of(reached[at], sizes[at])] = self.of_byte[np.frombuffer(raw, np.uint8)]
        return out, reached[first]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows with begin and end, and each row's first."""
        raw, rows = flat_bytes(pc.replace_substring(pc.fill_null(texts, ""), SPACE, " "))
        filled = rows[:-1] < rows[1:]
        shift = np.concatenate([[0], np.cumsum(filled)])
        spaced = np.full(len(raw) + shift[-1], 32, np.uint8)
        spaced[np.arange(len(raw)) + np.repeat(shift[1:], np.diff(rows))] = raw
        rows = rows + shift

        # A word is a run of spaces and what follows up to the next space.
        space = spaced == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[rows[:-1][filled]] = True
        starts = np.flatnonzero(begins)
        words = binary_column(spaced, starts, np.append(starts[1:], len(spaced))).dictionary_encode()
        codes = words.indices.to_numpy()

        flat, first = flat_bytes(words.dictionary)
        reached = np.concatenate([[0], np.cumsum(flat & 0xC0 != 0x80)])
        chars = np.frombuffer(flat.tobytes().decode().replace(" ", SPACE).encode("utf-32-le"), "<u4")
        symbols, first = self._bytes_for_unknown(*self.merge(self.of_char[chars], reached[first]))

        counts = np.diff(first)[codes]
        of_row = np.searchsorted(starts, rows)
        reached = np.concatenate([[0], np.cumsum(counts)])[of_row] + 2 * np.arange(len(rows))
        ids = np.empty(reached[-1], np.int64)
        inner = np.ones(len(ids), bool)
        inner[reached[:-1]] = inner[reached[1:] - 1] = False
        ids[inner] = symbols[spans_of(first[codes], counts)]
        ids[reached[:-1]], ids[reached[1:] - 1] = self.begin, self.end
        return ids, reached

    def decode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all rows, and each row's first; the space before a text is taken off."""
        sizes = np.diff(self.bytes_from)[ids]
        out = self.bytes[spans_of(self.bytes_from[ids], sizes)]
        reached = np.concatenate([[0], np.cumsum(sizes)])[first]
        said = np.flatnonzero(~self.control[ids])
        lead = np.searchsorted(said, first)
        lead = said[lead[:-1][lead[:-1] < lead[1:]]]  # the first written id of each row that has one
        lead = lead[self.spaced[ids[lead]]]
        row = np.searchsorted(first, lead, "right") - 1
        stay = np.ones(len(out), bool)
        stay[reached[row]] = False
        return out[stay], reached - np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(first) - 1))])


@lru_cache(maxsize=1)
def load(path: str) -> Pieces:
    """A model's pieces, read once in each Python worker."""
    return Pieces(path)


def encode(documents: DataFrame, model: str, *, text: str = "text", keep: list[str] | None = None, decoded: bool = False) -> DataFrame:
    """Add ``ids``, the ids of each text with begin and end; ``model`` is a path that every executor has.

    With ``decoded`` also that column: the text that ``decode`` makes of the ids.
    """
    def compute(batch: pa.RecordBatch) -> dict:
        ids, first = load(model).encode(batch.column(text))
        made = {"ids": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int32)))}
        return made | {"decoded": _texts(*load(model).decode(ids, first))} if decoded else made

    return map_text(documents, text, compute, "ids array<int>" + ", decoded string" * decoded,
                    documents.columns if keep is None else keep, SLICE_BYTES)


def _texts(raw: np.ndarray, rows: np.ndarray) -> pa.Array:
    """UTF-8 bytes as a column of texts; bytes that form no character become U+FFFD."""
    raw = raw.tobytes()
    return pa.array([raw[a:b].decode(errors="replace") for a, b in zip(rows[:-1].tolist(), rows[1:].tolist())], pa.string())


def decode(tokens: DataFrame, model: str, *, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each row's ids; bytes that form no character become U+FFFD, null ids no text."""
    schema = tokens.drop("decoded").schema.add("decoded", "string")
    kept = schema.names[:-1]

    def run(batches):
        for batch in batches:
            lists = pc.fill_null(batch.column(ids), [])
            first = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
            texts = _texts(*load(model).decode(lists.flatten().to_numpy().astype(np.int64), first))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], texts],
                                             names=schema.names)

    return tokens.select(*kept).mapInArrow(run, schema)


def _digests(values: np.ndarray, first: np.ndarray) -> list[str]:
    view = memoryview(np.ascontiguousarray(values)).cast("B")
    at = (first * values.itemsize).tolist()
    return [sha256(view[a:b]).hexdigest() for a, b in zip(at[:-1], at[1:])] if len(view) else [sha256().hexdigest()] * (len(at) - 1)


def piece_digests(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Per document: its number of ids, and digests of the ids and of the text decoded from them.

    ``model`` defaults to the byte-pair model in the folder that TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)

    def compute(batch: pa.RecordBatch) -> dict:
        ids, first = load(model).encode(batch.column("text"))
        texts, rows = load(model).decode(ids, first)
        return {"n_tokens": np.diff(first), "ids_sha256": _digests(ids.astype("<u4"), first),
                "decoded_sha256": _digests(texts, rows)}

    return map_text(read_table(spark, base, "documents"), "text", compute,
                    "n_tokens bigint, ids_sha256 string, decoded_sha256 string", ["doc_id"], SLICE_BYTES)
