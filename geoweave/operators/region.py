"""Regions within a distance of surfaces, built row by row inside Arrow batches."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from geoweave.functions.buffers import buffer
from geoweave.functions.edges import chains
from geoweave.functions.geometry import GEOM_DDL
from geoweave.functions.shape_arrays import Shapes, shape_column


def with_buffer(df: DataFrame, geom: str, radius: float, quad_segs: int) -> DataFrame:
    """Add ``buffer_area`` and ``buffer``: the region within ``radius`` of each surface, in plan view.

    Round corners are drawn with ``quad_segs`` chords to the quarter circle.
    Null where ``geom`` is null, empty or without a surface.
    """
    schema = StructType.fromDDL(f"area double, geom {GEOM_DDL}")
    result = to_arrow_type(schema)

    @arrow_udf(schema)
    def run(column: pa.Array) -> pa.Array:
        shapes = Shapes(column, dims=(2,))
        areas, geoms = [], []
        for k in range(len(column)):
            e = shapes.edges(k)
            area, found = buffer(chains(e.p, e.q, shapes.lines(k)), radius, quad_segs) if len(e) else (None, None)
            areas.append(area)
            geoms.append(found and ("POLYGON" if len(found) == 1 else "MULTIPOLYGON", [(2, rings) for rings in found]))
        return pa.StructArray.from_arrays([pa.array(areas, pa.float64()), shape_column(geoms, result.field("geom").type)],
                                          fields=list(result))

    df = df.withColumn("_region", run(col(geom)))
    return df.withColumns({"buffer_area": col("_region.area"), "buffer": col("_region.geom")}).drop("_region")
