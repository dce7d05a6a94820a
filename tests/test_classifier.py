"""The ground classifier labels held-out points well above the all-negative rate."""

from __future__ import annotations

from pyspark.sql import functions as F

from pointframe.plans.classify_jobs import BINNED, FEATURES, MAX_BINS, feature_bins, ground_classifier_job
from pointframe.sources.tables import distinct_points, read_points

from .conftest import folder


def test_ground_classifier_accuracy(spark):
    f = folder("sf0.01")
    pred = ground_classifier_job(spark, f)
    truth = distinct_points(read_points(spark, f)).select(
        "file_id", "point_index", (F.col("classification") == 2).alias("truth")
    )
    row = pred.join(truth, ["file_id", "point_index"]).agg(
        F.avg((F.col("is_ground") == F.col("truth")).cast("double")).alias("acc"),
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("point_index") % 10 != 0).cast("long")).alias("not_held"),
    ).first()
    assert row.not_held == 0
    assert row.n > 0 and row.acc >= 0.85


def test_points_that_agree_in_all_bins_are_one_row(spark):
    """Far fewer rows than points reach the model, and a missing value has a bin of its own."""
    values = [F.when(F.col("id") % 10 > 0, F.col("id") % 1000).otherwise(float("nan")).cast("double").alias(c) for c in FEATURES]
    points = spark.range(20_000).select(*values)
    binned = feature_bins(points).transform(points).select("*", F.isnan(FEATURES[0]).alias("missing"))
    found = binned.groupBy(*BINNED, "missing").count().collect()
    assert 25 <= len(found) <= MAX_BINS and sum(r["count"] for r in found) == 20_000
    assert [r["count"] for r in found if r.missing] == [2000]
