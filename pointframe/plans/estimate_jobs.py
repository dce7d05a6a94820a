"""One-pass estimates per file, with stated error bounds.

Both are ordinary aggregates with mergeable sketches (a quantile summary and
HyperLogLog++), so they combine map-side and cost one shuffle of small
partial states, whatever the size or skew of the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import distinct_points, read_points

KEY = ["file_id", "point_index"]


def approx_height_percentiles_job(
    spark: SparkSession, folder: str, percentiles=(0.05, 0.5, 0.95), accuracy: int = 10_000
) -> DataFrame:
    """5th, 50th and 95th height percentiles per file within a rank error of n / accuracy."""
    pts = distinct_points(read_points(spark, folder).select(*KEY, "z"))
    pts = pts.where(F.col("z").isNotNull() & ~F.isnan("z"))
    agg = pts.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.percentile_approx("z", list(percentiles), accuracy).alias("_q"),
    )
    names = [f"z_p{int(round(p * 100)):02d}" for p in percentiles]
    return agg.select("file_id", "points", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_positions_job(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Distinct (x, y) positions per file, estimated with HyperLogLog++ (relative sd ``rsd``)."""
    pts = distinct_points(read_points(spark, folder).select(*KEY, "x", "y"))
    ok = F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y")
    agg = pts.where(ok).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.approx_count_distinct(F.struct("x", "y"), rsd).alias("_est"),
    )
    return agg.select("file_id", "points", F.least("_est", "points").alias("positions"))
