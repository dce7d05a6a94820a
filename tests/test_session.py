"""Intermediate results are kept without the shuffle files that led to them."""

from pyspark.sql import functions as F

from pointframe.session import materialize


def test_checkpoints_leave_no_shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    listed = lambda: {f for f in manager.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    before = listed()
    kept = materialize(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count())
    assert not listed() - before
    assert kept.count() == 100
