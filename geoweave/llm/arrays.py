"""Text columns as flat NumPy arrays, and the steps that share them.

A column's UTF-8 bytes lie end to end in one array, so that words, hashes and
symbols of a whole batch are found with a few array operations instead of one
Python call per word.  Every array made here belongs to one slice of a batch,
whose size is bounded, however many rows or long texts the table holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 6_000_000

#: Each byte with A-Z made lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows, end to end, and where each row starts; a null row is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or starts[0] == starts[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def find_words(raw: np.ndarray, rows: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of word bytes, and each row's first word.

    ``in_word`` says for each byte value whether it belongs to a word.  A word
    ends where its row ends.
    """
    inside = in_word[raw]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = rows[:-1] < rows[1:]
    before[rows[:-1][filled]] = False
    after[rows[1:][filled] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, rows)


def spans_of(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions start, start + 1, ..., start + length - 1 of every span, in order."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def binary_column(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges [start, end) as a binary Arrow column."""
    lengths = ends - starts
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    data = raw[spans_of(starts, lengths)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most ``most`` bytes of text each, or a single row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    reached = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(reached, reached[at] + most, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def map_text(df: DataFrame, text: str, compute: Callable[[pa.RecordBatch], dict], fields: str,
             keep: list[str], most: int = SLICE_BYTES) -> DataFrame:
    """Add to each row the columns that ``compute`` derives from slices of its batch.

    ``fields`` names the new columns and their types; ``keep`` names those that
    stay.  A kept column with the name of a new one is replaced.  Rows stay in
    their partitions.
    """
    new = StructType.fromDDL(fields)
    keep = [c for c in keep if c not in new.names]
    schema = StructType([df.schema[c] for c in keep] + new.fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, most):
                made = compute(part)
                columns = [part.column(c) for c in keep] + [made[c] for c in new.names]
                columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
                yield pa.RecordBatch.from_arrays(
                    [c if c.type == f.type else c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.select(*dict.fromkeys([*keep, text, *_inputs(compute)])).mapInArrow(run, schema)


def _inputs(compute: Callable) -> tuple[str, ...]:
    """Further columns that a function reads, named in its attribute ``reads``."""
    return getattr(compute, "reads", ())


def crc32_mod(column: str, divisor: int) -> F.Column:
    """crc32 of a column's text form, modulo ``divisor``; a null column gives 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % divisor, F.lit(0))
