"""Ground classification: learn ground from the points' own class labels.

Features describe a point against its neighbourhood: the point's height
above a robust local ground level (a low percentile of z in its grid
cell), above the cell's median and lowest point, the spread of heights in
the cell, and the pulse attributes (return number, number of returns,
whether it is the last return, intensity).  Cells are square in metres on the common UTM grid; files whose
system is unknown are taken as metric in their own coordinates.  Cell
statistics are mergeable aggregates, so a dense area costs no more than a
sparse one.  A gradient-boosted tree model from Spark ML is trained on the
labelled points and labels the held-out points, whose classes are never
used for training or features.  Trees only see which bin a feature falls
into, so points that agree in all bins are trained on as one weighted row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.crs import reproject_by_column
from ..session import materialize
from ..sources.tables import SUPPORTED_CRS, dealt, distinct_points, file_systems, finite, read_files, read_points

KEY = ["file_id", "point_index"]
FEATURES = ["dz_low", "dz_mid", "cell_spread", "dz_min", "return_number", "number_of_returns", "last_return", "intensity"]
BINNED = [f"{c}_bin" for c in FEATURES]
#: Bins of each feature that the model tells apart, one of them for missing values.
MAX_BINS = 32


def ground_features(points: DataFrame, cell: float = 10.0) -> DataFrame:
    """Neighbourhood features per point (x, y in metres)."""
    at = {f"_c{a}": F.floor(F.col(a) / cell).cast("long") for a in "xy"}
    # One shuffle serves both the statistics and the join.
    cells = dealt(points.withColumns(at), "file_id", *at, like=points)
    stats = cells.groupBy("file_id", *at).agg(
        F.percentile_approx("z", [0.05, 0.5, 0.95], 1000).alias("_q"),
        F.min("z").alias("_zmin"),
    )
    joined = cells.join(stats, ["file_id", *at])
    return joined.withColumns(
        {
            "dz_low": F.col("z") - F.col("_q")[0],
            "dz_mid": F.col("z") - F.col("_q")[1],
            "cell_spread": F.col("_q")[2] - F.col("_q")[0],
            "dz_min": F.col("z") - F.col("_zmin"),
            "last_return": (F.col("return_number") == F.col("number_of_returns")).cast("double"),
        }
    ).drop("_cx", "_cy", "_q", "_zmin")


def metric_points(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct finite points with x, y in metres: the common grid where the system is known."""
    pts = distinct_points(read_points(spark, folder)).where(finite("x", "y", "z"))
    systems = file_systems(read_files(spark, folder))
    joined = pts.join(systems, "file_id", "left")
    known = joined.where(F.col("crs").isin(*SUPPORTED_CRS))
    other = joined.where(~F.coalesce(F.col("crs").isin(*SUPPORTED_CRS), F.lit(False)))
    return reproject_by_column(known, "crs", "epsg:26911").unionByName(other).drop("crs")


def feature_bins(train: DataFrame) -> Bucketizer:
    """Cuts every feature at its quantiles in ``train``, and at 0; missing values have a bin of their own."""
    parts = MAX_BINS - 2
    cuts = train.approxQuantile(FEATURES, [i / parts for i in range(1, parts)], 0.001)
    splits = [sorted({float("-inf"), 0.0, *c, float("inf")}) for c in cuts]
    return Bucketizer(inputCols=FEATURES, outputCols=BINNED, splitsArray=splits, handleInvalid="keep")


def ground_classifier(spark: SparkSession, folder: str, holdout_mod: int = 10, seed: int = 7) -> DataFrame:
    """Train on labelled points, predict held-out ones."""
    values = [F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(c) for c in FEATURES]
    label = (F.col("classification") == 2).cast("double").alias("label")
    feats = materialize(ground_features(materialize(metric_points(spark, folder))).select(*KEY, *values, label))
    held = F.col("point_index") % holdout_mod == 0
    train = feats.where(~held)
    bins = feature_bins(train)
    alike = bins.transform(train).groupBy(*BINNED, "label").agg(F.count("*").cast("double").alias("weight"))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=BINNED, outputCol="features", handleInvalid="keep"),
            GBTClassifier(
                labelCol="label", featuresCol="features", weightCol="weight", maxIter=30, maxDepth=5, maxBins=MAX_BINS, seed=seed
            ),
        ]
    ).fit(materialize(alike))
    test = bins.transform(feats.where(held).drop("label"))
    return model.transform(test).select(*KEY, (F.col("prediction") == 1.0).alias("is_ground"))


def ground_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    return ground_classifier(spark, folder)
