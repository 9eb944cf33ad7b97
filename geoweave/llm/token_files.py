"""Write token ids as flat binary files that a training loop can memory-map.

A dataset is a folder of parts.  Of each part there are three files:

``part-N.ids``      the ids of its documents, end to end, as little-endian unsigned
                    integers of 16 bits, or 32 if the vocabulary needs them
``part-N.offsets``  where each document starts, and where the last one ends, in ids
                    from the start of the part, as unsigned 64-bit integers
``part-N.keys``     the documents' keys, as signed 64-bit integers

Documents are in ascending order of their keys, within a part and over parts;
rows without a key come first, and rows that share a key are ordered by a hash
of their text.  The running sum of the parts' sizes gives each part its place in
the whole dataset.  Every document ends with an end id, so null and empty texts
have one id.  A part's files appear under their names only once they are
complete, so a task that is repeated or run twice does no harm.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geoweave.llm.arrays import binary_column, flat_bytes, slices, spans_of
from geoweave.session import new_folder
from geoweave.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
END = 0

#: Stands for a missing key.
NO_KEY = -(1 << 63)

#: Bytes of text that are tokenised at once.
SLICE_BYTES = 4_000_000


def mounted(folder: str) -> str:
    """A folder's path in the file system; memory-mapped files can't lie in an object store."""
    path = folder.removeprefix("file:")
    if "://" in path:
        raise ValueError(f"{folder} is not a mounted folder, so its files can't be memory-mapped")
    return "/" + path.lstrip("/")


@lru_cache(maxsize=1)
def load(path: str) -> Tokenizer:
    """A tokenizer, read once in each Python worker; special tokens written in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many tasks as there are cores
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


#: Bytes after which a space starts a new token: visible ASCII characters.
BEFORE_CUT = np.zeros(256, bool)
BEFORE_CUT[33:127] = True


def _encode_stretches(tokenizer: Tokenizer, parts: pa.Array, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all stretches, and how many each has.

    Stretches that start with a space and end visibly are encoded many at a time,
    end to end, which changes none of their ids; the lengths of the ids' strings
    then tell the stretches apart.  Those marked ``apart`` are encoded alone.
    """
    together = np.flatnonzero(~apart)
    groups = [parts.take(pa.array(together[k:k + 2000])) for k in range(0, len(together), 2000)]
    alone = parts.filter(pa.array(apart))
    texts = [b"".join(g.to_pylist()).decode() for g in groups] + [p.decode() for p in alone.to_pylist()]
    found = np.fromiter(chain.from_iterable(e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)), np.int64)
    order = np.concatenate([together, np.flatnonzero(apart)])
    ends = np.cumsum(pc.binary_length(parts).to_numpy()[order])
    stop = np.searchsorted(np.cumsum(_widths(tokenizer)[found]), ends) + 1
    sizes, start = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    start[order] = np.concatenate([[0], stop[:-1]])[:len(order)]
    sizes[order] = np.diff(stop, prepend=0)
    return found[spans_of(start, sizes)], sizes


class Known:
    """Ids of the stretches that a worker met lately: rare words cost far more to encode than to find again."""

    #: Bytes of stretches and ids after which a worker starts anew.
    MOST = 16_000_000

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.parts, self.flat, self.sizes = pa.array([], pa.large_binary()), np.zeros(0, np.int32), np.zeros(0, np.int64)

    def look_up(self, parts: pa.Array, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A flat array of ids; where each part's begin in it, and how many they are."""
        if self.parts.nbytes + self.flat.nbytes > self.MOST:
            self.__init__(self.tokenizer)
        at = pc.fill_null(pc.index_in(parts, self.parts), -1).to_numpy().astype(np.int64)
        new = at < 0
        flat, sizes = _encode_stretches(self.tokenizer, parts.filter(pa.array(new)), apart[new])
        at[new] = len(self.parts) + np.arange(len(sizes))
        self.parts = pa.concat_arrays([self.parts, parts.filter(pa.array(new))])
        self.flat = np.concatenate([self.flat, flat.astype(np.int32)])
        self.sizes = np.concatenate([self.sizes, sizes])
        return self.flat, (np.cumsum(self.sizes) - self.sizes)[at], self.sizes[at]


_known = lru_cache(maxsize=1)(Known)


@lru_cache(maxsize=1)
def _widths(tokenizer: Tokenizer) -> np.ndarray:
    """Bytes that each id stands for; a byte-level vocabulary writes one character for each."""
    widths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for piece, k in tokenizer.get_vocab().items():
        widths[k] = len(piece)
    return widths


def encode(tokenizer: Tokenizer, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows, each with its end id, and each row's first.

    The tokenizer splits every text before a space that follows a visible
    character, so each distinct stretch between such places is encoded once.
    Of other characters only those of two bytes from U+00C0 count as visible here;
    none of them is a kind of space.
    """
    raw, rows = flat_bytes(texts)
    visible = BEFORE_CUT[raw]
    visible[1:] |= (raw[:-1] >= 0xC3) & (raw[:-1] < 0xE0)
    cut = np.zeros(len(raw), bool)
    cut[1:] = (raw[1:] == 32) & visible[:-1]
    cut[rows[:-1][rows[:-1] < rows[1:]]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(raw))
    parts = binary_column(raw, starts, ends).dictionary_encode()
    codes = parts.indices.to_numpy()
    apart = np.ones(len(parts.dictionary), bool)
    apart[codes] = ~visible[ends - 1] | (raw[starts] != 32)
    flat, start, sizes = _known(tokenizer).look_up(parts.dictionary, apart)
    counts = sizes[codes]
    first = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, rows)] + np.arange(len(rows))
    ids = np.full(first[-1], end, np.int64)
    own = np.ones(len(ids), bool)
    own[first[1:] - 1] = False
    ids[own] = flat[spans_of(start[codes], counts)]
    return ids, first


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, *, key: str = "doc_id", text: str = "text",
                 end: int = END) -> DataFrame:
    """Tokenise texts and write them below ``folder``, which all executors have mounted.

    Returns a row per part: its path, ``documents``, ``tokens`` and ``start``, the
    number of ids in all parts before it.
    """
    folder = mounted(folder)
    os.makedirs(folder, exist_ok=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(tokenizer)
        kind = "<u2" if encoder.get_vocab_size() <= 1 << 16 else "<u4"
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}"
        own = f"{path}.{uuid.uuid4().hex}"
        total, rows = 0, 0
        with open(f"{own}.ids", "wb") as ids, open(f"{own}.offsets", "wb") as offsets, open(f"{own}.keys", "wb") as keys:
            offsets.write(np.zeros(1, "<u8").tobytes())
            for batch in batches:
                for piece in slices(batch, "text", SLICE_BYTES):
                    found, first = encode(encoder, piece.column("text"), end)
                    ids.write(found.astype(kind).tobytes())
                    offsets.write((first[1:] + total).astype("<u8").tobytes())
                    keys.write(pc.fill_null(piece.column("key"), NO_KEY).to_numpy().astype("<i8").tobytes())
                    total, rows = total + len(found), rows + piece.num_rows
        for name in ("ids", "offsets", "keys"):
            os.replace(f"{own}.{name}", f"{path}.{name}")
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "width": [int(kind[2])], "documents": [rows],
                                          "tokens": [total]})

    rows = documents.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"),
                            F.xxhash64(F.col(text)).alias("hash"))
    ordered = rows.repartitionByRange("key", "hash").sortWithinPartitions("key", "hash").drop("hash")
    parts = ordered.mapInArrow(write, "part bigint, path string, width bigint, documents bigint, tokens bigint").collect()
    start, placed = 0, []
    for part in sorted(parts):
        placed.append((*part, start))
        start += part["tokens"]
    return documents.sparkSession.createDataFrame(
        placed, "part bigint, path string, width bigint, documents bigint, tokens bigint, start bigint")


def _documents(path: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A part's keys, offsets and ids, mapped from its files."""
    keys, offsets = np.fromfile(f"{path}.keys", "<i8"), np.fromfile(f"{path}.offsets", "<u8").astype(np.int64)
    return keys, offsets, np.memmap(f"{path}.ids", f"<u{width}", "r") if offsets[-1] else np.zeros(0, f"<u{width}")


def _read(parts: DataFrame, column: str, kind: str, value) -> DataFrame:
    """(doc_id, start, n_tokens, column) of every document, with ``value`` of its ids; a task reads one part at a time."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                keys, offsets, ids = _documents(part["path"], part["width"])
                for at in range(0, len(keys), 1000):
                    own = keys[at:at + 1000]
                    bounds = offsets[at:at + 1001].tolist()
                    yield pa.RecordBatch.from_arrays([
                        pa.array(own, pa.int64(), mask=own == NO_KEY), pa.array(offsets[at:at + len(own)] + part["start"]),
                        pa.array(np.diff(bounds)), value([ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])])],
                        names=["doc_id", "start", "n_tokens", column])

    spread = parts.repartition(max(1, min(parts.count(), 10_000)), "part")
    return spread.mapInArrow(read, f"doc_id bigint, start bigint, n_tokens bigint, {column} {kind}")


def read_tokens(parts: DataFrame) -> DataFrame:
    """The documents of the parts, with their ids and their place in the dataset."""
    return _read(parts, "ids", "array<int>", lambda found: pa.array([x.astype(np.int32) for x in found], pa.list_(pa.int32())))


def token_file_digests(spark: SparkSession, base: str, tokenizer: str | None = None, folder: str | None = None) -> DataFrame:
    """Write the documents' ids to token files; per document read back: place, length and checksum.

    ``tokenizer`` defaults to the byte-level model in the folder that
    TOKENIZER_DIR names, ``folder`` to a new one in the session's shared folder.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    parts = write_tokens(read_table(spark, base, "documents"), folder or new_folder(spark, "token-files"), tokenizer)
    return _read(parts, "ids_crc32", "bigint", lambda found: pa.array([crc32(x.astype("<u4")) for x in found], pa.int64()))
