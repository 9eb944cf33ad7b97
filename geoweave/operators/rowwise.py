"""Run a per-row Python helper over Arrow batches on the executors.

Used only where built-in expressions cannot state the work (parsing and
printing geometry text, hulls, triangulations).  Rows stay in the partitions
Spark gave them; nothing passes through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows held as Python objects at once; these take many times the room of the columns.
SLICE_ROWS = 64


def map_rows(df: DataFrame, fn: Callable[[dict], dict | None], schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to each row (a dict of column values); ``None`` drops the row."""
    spark_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                out = [r for r in map(fn, batch.slice(start, SLICE_ROWS).to_pylist()) if r is not None]
                yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return df.mapInArrow(run, spark_schema)


def map_groups(df: DataFrame, keys: list[str], fn: Callable[[list[dict]], list[dict]],
               schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to the rows of each group of ``keys`` (whole numbers or texts); it returns output rows.

    One group is handled by one task, so callers bound a group's size first
    (for example by a partial step keyed on a finer key).  Rows come sorted by
    key, many groups to an Arrow batch: ``applyInArrow`` sends each group by
    itself, which costs more than the work on a small one.
    """
    spark_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches):
        rows = (row for batch in batches for start in range(0, batch.num_rows, SLICE_ROWS)
                for row in batch.slice(start, SLICE_ROWS).to_pylist())
        out = (row for _, group in groupby(rows, itemgetter(*keys)) for row in fn(list(group)))
        for part in batched(out, SLICE_ROWS):
            yield pa.RecordBatch.from_pylist(list(part), schema=arrow_schema)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, spark_schema)
