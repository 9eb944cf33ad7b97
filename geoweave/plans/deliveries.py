"""Comparing and merging two deliveries of one geometry layer.

Both deliveries are keyed by ``shape_key``.  The comparison is one full outer
join on the key (both sides shuffle once, by key) followed by a per-row label;
the merge is an anti-join plus a union, stored as a new version of the layer
so a reader never sees a half-written table and a rerun gives the same rows.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.operators.rowwise import map_rows
from geoweave.session import complete_folders, output_dir, run_dir
from geoweave.sources.tables import read_table

# Coordinates closer than this count as equal up to rounding.
ROUNDING_TOL = 1e-9
# Labels in the order they are tried.
LABELS = ("missing", "new", "equal", "rounding", "vertex_order", "kind", "z_dropped", "different")
SINGLE_OF_MULTI = {"MULTIPOINT": "POINT", "MULTILINESTRING": "LINESTRING", "MULTIPOLYGON": "POLYGON"}


def _shape(g):
    return [(p["dim"], [len(r) for r in p["rings"]]) for p in g["parts"]]


def _verts(g):
    return [v for p in g["parts"] for r in p["rings"] for v in r]


def _close(a, b, tol: float) -> bool:
    if abs(a["x"] - b["x"]) > tol or abs(a["y"] - b["y"]) > tol:
        return False
    if (a["z"] is None) != (b["z"] is None):
        return False
    return a["z"] is None or abs(a["z"] - b["z"]) <= tol


def _ring_same_up_to_order(dim: int, a, b) -> bool:
    if len(a) != len(b):
        return False
    if a == b:
        return True
    if dim == 1:
        return a == b[::-1]
    if dim == 2 and len(a) > 1 and a[0] == a[-1] and b[0] == b[-1]:
        core_a, core_b = a[:-1], b[:-1]
        n = len(core_a)
        for s in range(n):
            if core_a[s:] + core_a[:s] == core_b:
                return True
    return False


def _drop_z(g):
    return [[[(v["x"], v["y"]) for v in r] for r in p["rings"]] for p in g["parts"]]


def label(base, cand) -> str:
    """How candidate geometry ``cand`` differs from baseline ``base`` (first rule that applies)."""
    if cand is None:
        return "missing"
    if base is None:
        return "new"
    if base == cand:
        return "equal"
    same_frame = base["kind"] == cand["kind"] and base["has_z"] == cand["has_z"]
    if same_frame and _shape(base) == _shape(cand):
        if all(_close(a, b, ROUNDING_TOL) for a, b in zip(_verts(base), _verts(cand))):
            return "rounding"
    if same_frame and len(base["parts"]) == len(cand["parts"]):
        if all(pa["dim"] == pb["dim"] and len(pa["rings"]) == len(pb["rings"])
               and all(_ring_same_up_to_order(pa["dim"], ra, rb) for ra, rb in zip(pa["rings"], pb["rings"]))
               for pa, pb in zip(base["parts"], cand["parts"])):
            return "vertex_order"
    kinds = {base["kind"], cand["kind"]}
    if (len(kinds) == 2 and any(SINGLE_OF_MULTI.get(k) in kinds for k in kinds)
            and len(base["parts"]) == 1 and base["parts"] == cand["parts"] and base["has_z"] == cand["has_z"]):
        return "kind"
    if base["has_z"] and not cand["has_z"] and base["kind"] == cand["kind"] and _drop_z(base) == _drop_z(cand):
        return "z_dropped"
    return "different"


def label_deliveries(baseline: DataFrame, candidate: DataFrame, key: str = "shape_key") -> DataFrame:
    """(key, label) for every key in either delivery; candidate copies count once."""
    cand = candidate.dropDuplicates([key]).select(key, F.col("geom").alias("cand"))
    joined = baseline.select(key, F.col("geom").alias("base")).join(cand, key, "full_outer")
    return map_rows(joined, lambda r: {key: r[key], "label": label(r["base"], r["cand"])},
                    f"{key} bigint, label string")


def reconcile_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Label each shape_key by how candidate_shapes differs from baseline_shapes; the table is stored."""
    labels = label_deliveries(read_table(spark, base, "baseline_shapes"), read_table(spark, base, "candidate_shapes"))
    path = out or run_dir(spark, "reconcile_labels", base)
    labels.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reconcile_label_counts(spark: SparkSession, base: str) -> DataFrame:
    """Keys per difference label."""
    return reconcile_tables(spark, base).groupBy("label").agg(F.count("*").alias("keys"))


# ---------------------------------------------------------------- upsert


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(name.split("=", 1)[1]) for name in complete_folders(spark, path, "version="))


def merge_by_key(stored: DataFrame, delivery: DataFrame, key: str = "shape_key") -> DataFrame:
    """Rows of ``delivery`` replace or add to ``stored`` by key; other stored rows stay."""
    new = delivery.dropDuplicates([key])
    kept = stored.join(new.select(key), key, "left_anti")
    return kept.unionByName(new.select(*stored.columns))


def upsert_layer(spark: SparkSession, initial: DataFrame, delivery: DataFrame, path: str,
                 key: str = "shape_key") -> DataFrame:
    """Merge ``delivery`` into the layer stored at ``path`` and return the new version.

    The layer starts as ``initial``.  Each merge writes ``version=<n+1>``
    beside the earlier versions; only completed versions are read.
    """
    versions = _versions(spark, path)
    if not versions:
        initial.dropDuplicates([key]).write.mode("overwrite").parquet(f"{path}/version=0")
        versions = [0]
    current = spark.read.parquet(f"{path}/version={versions[-1]}")
    nxt = f"{path}/version={versions[-1] + 1}"
    merge_by_key(current, delivery, key).write.mode("overwrite").parquet(nxt)
    return spark.read.parquet(nxt)


def upsert_shape_delivery(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Merge candidate_shapes into the stored layer that starts as baseline_shapes."""
    layer = path or output_dir(spark, "shape_layer", base)
    return upsert_layer(spark, read_table(spark, base, "baseline_shapes"),
                        read_table(spark, base, "candidate_shapes"), layer)
