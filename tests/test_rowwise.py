"""Memory of the helpers that call Python for each row, and how they cut rows into groups."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from geoweave.operators.rowwise import map_groups, map_rows


class Batches:
    """Stands in for a table: runs the work of one task in this process."""

    def mapInArrow(self, run, schema):
        rows = pa.record_batch({"k": pa.array(range(2000))})
        return sum(batch.num_rows for batch in run(iter([rows])))


def test_results_of_a_batch_are_not_held_all_at_once(spark):
    tracemalloc.start()
    assert map_rows(Batches(), lambda row: {"v": [row["k"] + n / 7 for n in range(1000)]}, "v array<double>") == 2000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20_000_000  # 2 million numbers take more than 60 MB as Python objects


def test_groups_cut_by_batches_stay_whole(spark):
    """Batches of 7 rows hold several groups, or part of one; null keys and repeated rows count too."""
    rows = [(k, b, n) for k in (1, 2, None) for b in ("a", "b") for n in range(5)] + [(3, None, n % 2) for n in range(200)]
    df = spark.createDataFrame(rows, "k bigint, b string, n bigint").repartition(3)

    def summed(group):
        return [{"k": group[0]["k"], "rows": len(group), "total": sum(r["n"] for r in group)}] if group[0]["b"] != "b" else []

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = map_groups(df, ["k", "b"], summed, "k bigint, rows bigint, total bigint")
        assert {tuple(r) for r in found.collect()} == {(1, 5, 10), (2, 5, 10), (None, 5, 10), (3, 200, 100)} and found.count() == 4
        assert map_groups(df.limit(0), ["k"], summed, "k bigint, rows bigint, total bigint").count() == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert "FlatMapGroups" not in found._jdf.queryExecution().toString()  # that one calls Python for each group alone
