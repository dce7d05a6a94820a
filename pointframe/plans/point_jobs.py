"""Jobs over the decoded point table, one function per job.

Every job takes the SparkSession and the folder holding the point-cloud tables,
reads ``cloud_points`` with its declared schema, keeps each exact repeated
record once, and applies the point operators.  Chunks are
``point_index div points_per_chunk`` within a file, fixed at the source, so
per-chunk results never depend on how Spark partitions the data.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import points as ops
from ..operators.numbering import number_globally
from ..operators.pipeline import run_pipeline
from ..session import materialize
from ..sources.files import names_in
from ..sources.las_sink import output_root
from ..sources.tables import (
    chunk_of,
    check_chunk_size,
    dealt,
    defective,
    distinct_points,
    distinct_points_by_chunk,
    read_points,
)

KEY = ["file_id", "point_index"]
XYZ = ["x", "y", "z"]


def chunked_points(spark: SparkSession, folder: str, points_per_chunk: int) -> DataFrame:
    """Distinct points with their chunk, partitioned by chunk."""
    return distinct_points_by_chunk(read_points(spark, folder), points_per_chunk)


def from_table_job(spark: SparkSession, folder: str, points_per_chunk: int = 1000) -> DataFrame:
    """The point table as a chunked cloud: one row per distinct point."""
    check_chunk_size(points_per_chunk)
    pts = distinct_points(read_points(spark, folder))
    return ops.from_table(pts, points_per_chunk, keep=["classification"])


def filter_box_job(
    spark: SparkSession, folder: str,
    min_x=400_000.0, min_y=3_700_000.0, min_z=900.0, max_x=650_000.0, max_y=3_900_000.0, max_z=1_200.0,
) -> DataFrame:
    """Points inside a closed box in each file's own coordinates."""
    pts = read_points(spark, folder).select(*KEY, *XYZ)
    # Filtering before de-duplication is exact (copies are identical) and
    # lets the box reach the Parquet scan as pushed filters.
    return distinct_points(ops.filter_box(pts, min_x, min_y, min_z, max_x, max_y, max_z))


def translate_job(spark: SparkSession, folder: str, x=2.0, y=0.5, z=2.0) -> DataFrame:
    pts = distinct_points(read_points(spark, folder).select(*KEY, *XYZ))
    return ops.translate(pts, x, y, z)


def scale_job(spark: SparkSession, folder: str, x=2.0, y=1.0, z=3.0) -> DataFrame:
    pts = distinct_points(read_points(spark, folder).select(*KEY, *XYZ))
    return ops.scale(pts, x, y, z)


def decimate_job(spark: SparkSession, folder: str, n: int = 3, points_per_chunk: int = 1000) -> DataFrame:
    """Every n-th point of each chunk, the stride restarting per chunk."""
    pts = chunked_points(spark, folder, points_per_chunk).select(*KEY, "chunk_id", *XYZ)
    return ops.decimate(pts, n).select(*KEY, *XYZ)


def take_chunks_job(spark: SparkSession, folder: str, n: int = 2, points_per_chunk: int = 1000) -> DataFrame:
    """The first n chunks of every file, by chunk number."""
    pts = read_points(spark, folder).select(*KEY, *XYZ).withColumn("chunk_id", chunk_of("point_index", points_per_chunk))
    # chunk_id < n is point_index < n * points_per_chunk: a range the scan can skip by.
    pts = pts.where(F.col("point_index") < F.lit(n * points_per_chunk))
    return distinct_points(ops.take_chunks(pts, n)).select(*KEY, "chunk_id", *XYZ)


def filter_then_take_chunks_job(
    spark: SparkSession, folder: str, min_z: float = 1500.0, n: int = 2, points_per_chunk: int = 1000
) -> DataFrame:
    """Height filter, then the first n chunks; emptied chunks still count."""
    pts = read_points(spark, folder).select(*KEY, *XYZ).withColumn("chunk_id", chunk_of("point_index", points_per_chunk))
    pts = ops.take_chunks(ops.filter_box(pts, min_z=min_z), n)
    return distinct_points(pts).select(*KEY, *XYZ)


def head_points_job(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first n points of each file in source order.

    Copies of a record share its position, so a dense rank keeps every copy
    of the first n positions; Spark applies that limit in each map task
    before any shuffle, and only those few rows are then de-duplicated.
    """
    raw = read_points(spark, folder).select(*KEY, *XYZ)
    first = raw.withColumn("_dr", F.dense_rank().over(Window.partitionBy("file_id").orderBy("point_index")))
    first = distinct_points(first.where(F.col("_dr") <= F.lit(n)).drop("_dr"))
    return ops.head_points(first, n).select(*KEY, "rank", *XYZ)


def collect_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole cloud in source order, each point with its array position."""
    pts = distinct_points(read_points(spark, folder).select(*KEY, *XYZ))
    return number_globally(pts, out="seq").select("seq", *KEY, *XYZ)


def number_points_globally_job(spark: SparkSession, folder: str, points_per_chunk: int = 1_000_000) -> DataFrame:
    """One gap-free number per distinct point, by file then position."""
    pts = distinct_points(read_points(spark, folder).select(*KEY))
    numbered = number_globally(pts, out="global_id")
    return numbered.select(*KEY, "global_id", chunk_of("global_id", points_per_chunk).alias("chunk_id"))


def swap_xy(arr: np.ndarray) -> np.ndarray:
    """Example pointwise function: exchange the x and y columns."""
    return arr[:, [1, 0, 2]]


def subtract_chunk_min_z(arr: np.ndarray) -> np.ndarray:
    """Example chunk function: lower each chunk so its lowest z is 0."""
    out = arr.copy()
    z = out[:, 2]
    present = ~np.isnan(z)
    if present.any():
        out[:, 2] = z - z[present].min()
    return out


def map_points_job(spark: SparkSession, folder: str, f=swap_xy) -> DataFrame:
    pts = distinct_points(read_points(spark, folder).select(*KEY, *XYZ, "classification"))
    return ops.map_points(pts, f).select(*KEY, *XYZ, "classification")


def map_chunks_job(spark: SparkSession, folder: str, f=subtract_chunk_min_z, points_per_chunk: int = 1000) -> DataFrame:
    pts = chunked_points(spark, folder, points_per_chunk).select(*KEY, "chunk_id", *XYZ)
    return ops.map_chunks(pts, f).select("file_id", "chunk_id", "pos", *XYZ)


def run_stage_list_job(
    spark: SparkSession,
    folder: str,
    stages=(("translate", (2, 0.5, 2)), ("filter", ("-inf", "-inf", 3)), ("decimate", (3,))),
    points_per_chunk: int = 1000,
) -> DataFrame:
    """Named stages left to right over the chunked cloud."""
    pts = chunked_points(spark, folder, points_per_chunk).select(*KEY, "chunk_id", *XYZ)
    return run_pipeline(pts, list(stages)).select(*KEY, *XYZ)


def height_key(z: str = "z") -> F.Column:
    zc = F.col(z)
    return (
        F.when(zc.isNull() | F.isnan(zc), F.lit(None))
        .when(zc < 800, "low")
        .when(zc < 1200, "mid")
        .otherwise("high")
    )


def class_key(c: str = "classification") -> F.Column:
    cc = F.col(c)
    return (
        F.when(cc == 2, "ground")
        .when(cc.isin(3, 4, 5), "vegetation")
        .when(cc == 6, "building")
        .when(cc == 9, "water")
        .otherwise("other")
    )


def split_by_height_job(
    spark: SparkSession, folder: str, keys=("low", "mid", "high"), out_dir: str | None = None
) -> DataFrame:
    """Height branches, each written to its own folder in one pass and read back."""
    pts = distinct_points(read_points(spark, folder).select(*KEY, *XYZ))
    labelled = ops.split(pts, height_key(), keys)
    out = os.path.join(output_root(spark, "split_by_height", out_dir), "branches")
    write_branches(labelled, out, keys)
    return spark.read.parquet(out).select("branch", *KEY, *XYZ)


def split_by_class_job(
    spark: SparkSession, folder: str, keys=("ground", "vegetation", "building"), out_dir: str | None = None
) -> DataFrame:
    """Class branches, each written to its own folder in one pass and read back."""
    pts = distinct_points(read_points(spark, folder).select(*KEY, *XYZ, "classification"))
    labelled = ops.split(pts, class_key(), keys)
    out = os.path.join(output_root(spark, "split_by_class", out_dir), "branches")
    write_branches(labelled, out, keys)
    return spark.read.parquet(out).select("branch", *KEY, *XYZ, "classification")


def height_in_chunk(chunk: np.ndarray) -> np.ndarray:
    """x, y, z and the height of z above the chunk's lowest."""
    z = chunk[:, 2]
    low = np.min(z[~np.isnan(z)], initial=np.inf)
    return np.column_stack([chunk, z - low])


def height_bands(chunk: np.ndarray, middle: float, upper: float) -> list[str | None]:
    """Which of three bands each point's height is in, none where it has no height."""
    names = np.array(["lower", "middle", "upper", None], dtype=object)
    height = chunk[:, 3]
    return names[np.where(np.isnan(height), 3, (height >= middle).astype(int) + (height >= upper))].tolist()


def chunk_functions_then_split_job(
    spark: SparkSession, folder: str, points_per_chunk: int = 1000, keys=("lower", "middle"), out_dir: str | None = None
) -> DataFrame:
    """Heights above each chunk's lowest point, then one branch for each requested band, written and read back."""
    raw = read_points(spark, folder).select(*KEY, *XYZ)
    high = ops.map_chunks(distinct_points_by_chunk(raw, points_per_chunk), height_in_chunk, out_cols=[*XYZ, "height"])
    high = dealt(high, "file_id", "chunk_id", like=raw)
    labelled = ops.split_chunks(high, height_bands, keys, f_args=(50,), f_kwargs={"upper": 200}, order="pos", cols=[*XYZ, "height"])
    out = os.path.join(output_root(spark, "chunk_functions_then_split", out_dir), "branches")
    write_branches(labelled, out, keys)
    return spark.read.parquet(out).select("branch", "file_id", "chunk_id", "pos", *XYZ, "height")


def write_branches(labelled: DataFrame, out_dir: str, keys, branch_col: str = "branch") -> None:
    """Write every branch to its own folder in one pass; empty branches too.

    ``partitionBy`` routes each row to ``<out_dir>/branch=<key>`` during a
    single scan of the input.  Requested keys without rows still get a
    folder holding an empty Parquet file with the branch schema.
    """
    labelled.write.partitionBy(branch_col).parquet(out_dir)
    schema = labelled.drop(branch_col).schema
    spark = labelled.sparkSession
    written = names_in(spark, out_dir)
    for k in keys:
        if f"{branch_col}={k}" not in written:
            spark.createDataFrame([], schema).coalesce(1).write.parquet(os.path.join(out_dir, f"{branch_col}={k}"))


def demo_chain_collect_job(spark: SparkSession, folder: str, points_per_chunk: int = 100) -> DataFrame:
    """Decimate by 2 per chunk, box filter, translate, scale, swap x and y, collect."""
    pts = chunked_points(spark, folder, points_per_chunk).select(*KEY, "chunk_id", *XYZ)
    out = (
        pts.transform(lambda d: ops.decimate(d, 2))
        .transform(lambda d: ops.filter_box(d, min_x=-1, max_y=2))
        .transform(lambda d: ops.translate(d, -1, 1, 0.5))
        .transform(lambda d: ops.scale(d, 2, 1, 3))
        .select(*KEY, F.col("y").alias("x"), F.col("x").alias("y"), "z")
    )
    return number_globally(out, out="seq").select("seq", *KEY, *XYZ)


def chunk_summary_job(spark: SparkSession, folder: str, points_per_chunk: int = 1_000_000) -> DataFrame:
    """Per chunk: points, index range, height range and defective points."""
    pts = distinct_points(read_points(spark, folder).select(*KEY, *XYZ))
    z = F.col("z")
    good_z = F.when(~F.isnan(z), z)
    return (
        pts.withColumn("chunk_id", chunk_of("point_index", points_per_chunk))
        .groupBy("file_id", "chunk_id")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.min("point_index").alias("first_index"),
            F.max("point_index").alias("last_index"),
            F.min(good_z).alias("min_z"),
            F.max(good_z).alias("max_z"),
            F.sum(defective("x", "y", "z").cast("long")).alias("bad"),
        )
    )


def _smallest_step(sizes: pd.Series, target: pd.Series) -> pd.Series:
    """Smallest n >= 1 with sum(ceil(m / n)) <= target, by bisection."""
    out = []
    for arr, t in zip(sizes, target):
        m = np.asarray(arr, dtype=np.int64)
        if m.sum() <= t:
            out.append(1)
            continue
        if len(m) > t:
            out.append(None)
            continue
        lo, hi = 1, int(m.max())
        while lo < hi:
            mid = (lo + hi) // 2
            if int(((m + mid - 1) // mid).sum()) <= t:
                hi = mid
            else:
                lo = mid + 1
        out.append(lo)
    return pd.Series(out, dtype="Int64")


def thin_to_target_count_job(
    spark: SparkSession, folder: str, target: int = 10_000, points_per_chunk: int = 1_000_000
) -> DataFrame:
    """Per file, the smallest decimation step that keeps at most ``target`` points.

    Chunk sizes are counted with an aggregate; the search runs per file on
    its short list of chunk sizes (one entry per chunk), never on points.
    """
    pts = distinct_points(read_points(spark, folder).select(*KEY))
    sizes = (
        pts.withColumn("chunk_id", chunk_of("point_index", points_per_chunk))
        .groupBy("file_id", "chunk_id")
        .agg(F.count(F.lit(1)).alias("m"))
        .groupBy("file_id")
        .agg(F.collect_list("m").alias("sizes"), F.sum("m").alias("points"))
    )
    step_udf = F.pandas_udf(_smallest_step, T.LongType())
    with_step = sizes.withColumn("step", step_udf("sizes", F.lit(target)))
    kept = F.expr("aggregate(sizes, 0L, (acc, m) -> acc + (m + step - 1) div step)")
    return with_step.select("file_id", "points", "step", kept.alias("kept"))


def thin_to_target_count_write(
    spark: SparkSession, folder: str, target: int = 10_000, points_per_chunk: int = 1_000_000, out_dir: str | None = None
) -> DataFrame:
    """Find each file's step, write every file's thinned points (one folder per file), return the steps."""
    steps = materialize(thin_to_target_count_job(spark, folder, target, points_per_chunk))
    out = output_root(spark, "thin_to_target_count", out_dir)
    thin_points(spark, folder, steps.where(F.col("step").isNotNull()), points_per_chunk).write.partitionBy(
        "file_id"
    ).parquet(os.path.join(out, "thinned"))
    return steps


def thin_points(spark: SparkSession, folder: str, steps: DataFrame, points_per_chunk: int = 1_000_000) -> DataFrame:
    """Each file's points decimated by its own step (``steps``: file_id, step)."""
    pts = chunked_points(spark, folder, points_per_chunk).select(*KEY, "chunk_id", *XYZ)
    pos = ops.chunk_position()
    return (
        pts.join(steps.select("file_id", "step"), "file_id")
        .withColumn("_pos", pos)
        .where(F.col("_pos") % F.col("step") == 0)
        .drop("_pos", "step")
    )


def _clip_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
    z = pdf["z"].to_numpy(dtype=np.float64)
    present = np.ones(len(z), dtype=bool)
    removed_round = np.zeros(len(z), dtype=np.int32)
    r = 0
    while present.any():
        r += 1
        vals = z[present]
        m = vals.mean()
        s = vals.std()
        drop = present & (np.abs(z - m) > 3.0 * s)
        if not drop.any():
            break
        removed_round[drop] = r
        present &= ~drop
    sel = removed_round > 0
    return pd.DataFrame(
        {
            "file_id": pdf["file_id"].to_numpy()[sel],
            "point_index": pdf["point_index"].to_numpy()[sel],
            "z": z[sel],
            "round": removed_round[sel],
        }
    )


def sigma_clip_noise_write(
    spark: SparkSession, folder: str, points_per_chunk: int = 10_000, out_dir: str | None = None
) -> DataFrame:
    """Clip height outliers, write the remaining points as a cleaned cloud, return the removed ones."""
    removed = materialize(sigma_clip_noise_job(spark, folder, points_per_chunk))
    out = output_root(spark, "sigma_clip_noise", out_dir)
    pts = distinct_points(read_points(spark, folder)).where(F.col("z").isNotNull() & ~F.isnan("z"))
    pts.join(removed.select(*KEY), KEY, "left_anti").write.parquet(os.path.join(out, "cleaned"))
    return removed


def sigma_clip_noise_job(spark: SparkSession, folder: str, points_per_chunk: int = 10_000) -> DataFrame:
    """Points removed by repeated three-sigma clipping of z, per chunk, with the round.

    Each chunk (at most ``points_per_chunk`` points) is one group: the loop
    needs the whole chunk at every round, and a chunk is small.
    """
    pts = chunked_points(spark, folder, points_per_chunk).select(*KEY, "chunk_id", "z")
    pts = pts.where(F.col("z").isNotNull() & ~F.isnan("z"))
    schema = "file_id long, point_index long, z double, round int"
    return pts.groupBy("file_id", "chunk_id").applyInPandas(_clip_chunk, schema)


# SQL (DuckDB dialect, tables as views under their names) stating
# what each job returns, for testing the jobs against an independent engine.

DISTINCT_POINTS_SQL = "SELECT DISTINCT ON (file_id, point_index) * FROM cloud_points"

FROM_TABLE_SQL = f"""
SELECT file_id, point_index AS point_id, point_index // 1000 AS chunk_id, x, y, z, classification
FROM ({DISTINCT_POINTS_SQL})
"""

FILTER_BOX_SQL = f"""
SELECT file_id, point_index, x, y, z FROM ({DISTINCT_POINTS_SQL})
WHERE x >= 400000 AND x <= 650000 AND y >= 3700000 AND y <= 3900000 AND z >= 900 AND z <= 1200
"""

TRANSLATE_SQL = f"SELECT file_id, point_index, x + 2e0 AS x, y + 0.5e0 AS y, z + 2e0 AS z FROM ({DISTINCT_POINTS_SQL})"

SCALE_SQL = f"SELECT file_id, point_index, x * 2e0 AS x, y * 1e0 AS y, z * 3e0 AS z FROM ({DISTINCT_POINTS_SQL})"

DECIMATE_SQL = f"""
SELECT file_id, point_index, x, y, z FROM ({DISTINCT_POINTS_SQL})
QUALIFY (row_number() OVER (PARTITION BY file_id, point_index // 1000 ORDER BY point_index) - 1) % 3 = 0
"""

TAKE_CHUNKS_SQL = f"""
SELECT file_id, point_index, point_index // 1000 AS chunk_id, x, y, z FROM ({DISTINCT_POINTS_SQL})
WHERE point_index // 1000 < 2
"""

# DuckDB folds "v <= inf" to true, so NaN must be excluded explicitly.
NO_NAN = "NOT isnan(x) AND NOT isnan(y) AND NOT isnan(z)"

FILTER_THEN_TAKE_CHUNKS_SQL = f"""
SELECT file_id, point_index, x, y, z FROM ({DISTINCT_POINTS_SQL})
WHERE {NO_NAN} AND z >= 1500 AND point_index // 1000 < 2
"""

HEAD_POINTS_SQL = f"""
SELECT file_id, point_index, (row_number() OVER (PARTITION BY file_id ORDER BY point_index) - 1)::int AS rank, x, y, z
FROM ({DISTINCT_POINTS_SQL})
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY point_index) <= 100
"""

COLLECT_POINTS_SQL = f"""
SELECT row_number() OVER (ORDER BY file_id, point_index) - 1 AS seq, file_id, point_index, x, y, z
FROM ({DISTINCT_POINTS_SQL})
"""

NUMBER_POINTS_GLOBALLY_SQL = f"""
SELECT file_id, point_index, g AS global_id, g // 1000000 AS chunk_id FROM (
  SELECT file_id, point_index, row_number() OVER (ORDER BY file_id, point_index) - 1 AS g FROM ({DISTINCT_POINTS_SQL}))
"""

MAP_POINTS_SQL = f"SELECT file_id, point_index, y AS x, x AS y, z, classification FROM ({DISTINCT_POINTS_SQL})"

MAP_CHUNKS_SQL = f"""
SELECT file_id, point_index // 1000 AS chunk_id,
       row_number() OVER (PARTITION BY file_id, point_index // 1000 ORDER BY point_index) - 1 AS pos, x, y,
       CASE WHEN m IS NULL THEN z ELSE z - m END AS z
FROM (SELECT *, min(CASE WHEN NOT isnan(z) THEN z END) OVER (PARTITION BY file_id, point_index // 1000) AS m
      FROM ({DISTINCT_POINTS_SQL}))
"""

RUN_STAGE_LIST_SQL = f"""
SELECT file_id, point_index, x, y, z FROM (
  SELECT file_id, point_index, x + 2e0 AS x, y + 0.5e0 AS y, z + 2e0 AS z FROM ({DISTINCT_POINTS_SQL}))
WHERE {NO_NAN} AND z >= 3
QUALIFY (row_number() OVER (PARTITION BY file_id, point_index // 1000 ORDER BY point_index) - 1) % 3 = 0
"""

SPLIT_BY_HEIGHT_SQL = f"""
SELECT CASE WHEN z < 800 THEN 'low' WHEN z < 1200 THEN 'mid' ELSE 'high' END AS branch, file_id, point_index, x, y, z
FROM ({DISTINCT_POINTS_SQL}) WHERE z IS NOT NULL AND NOT isnan(z)
"""

SPLIT_BY_CLASS_SQL = f"""
SELECT CASE WHEN classification = 2 THEN 'ground' WHEN classification IN (3, 4, 5) THEN 'vegetation' ELSE 'building' END
       AS branch, file_id, point_index, x, y, z, classification
FROM ({DISTINCT_POINTS_SQL}) WHERE classification IN (2, 3, 4, 5, 6)
"""

DEMO_CHAIN_COLLECT_SQL = f"""
WITH d AS (SELECT * FROM ({DISTINCT_POINTS_SQL})
           QUALIFY (row_number() OVER (PARTITION BY file_id, point_index // 100 ORDER BY point_index) - 1) % 2 = 0),
f AS (SELECT * FROM d WHERE {NO_NAN} AND x >= -1 AND y <= 2),
t AS (SELECT file_id, point_index, (x + -1e0) * 2e0 AS x, (y + 1e0) * 1e0 AS y, (z + 0.5e0) * 3e0 AS z FROM f)
SELECT row_number() OVER (ORDER BY file_id, point_index) - 1 AS seq, file_id, point_index, y AS x, x AS y, z FROM t
"""

CHUNK_SUMMARY_SQL = f"""
SELECT file_id, point_index // 1000000 AS chunk_id, count(*) AS points, min(point_index) AS first_index,
       max(point_index) AS last_index, min(CASE WHEN NOT isnan(z) THEN z END) AS min_z,
       max(CASE WHEN NOT isnan(z) THEN z END) AS max_z,
       sum(CASE WHEN x IS NULL OR y IS NULL OR z IS NULL OR isnan(x) OR isnan(y) OR isnan(z) THEN 1 ELSE 0 END) AS bad
FROM ({DISTINCT_POINTS_SQL}) GROUP BY ALL
"""

