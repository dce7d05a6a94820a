"""Session helpers shared by the jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

#: Whether Spark deletes a query's shuffle files as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a checkpoint folder configured (``spark.checkpoint.dir``, a shared
    folder on a cluster) the rows are written there, so a lost executor
    costs a re-read rather than a recomputation of the whole plan.  Shuffle files
    that led to them are of no more use then and are deleted at once.  Without
    a folder the rows are persisted in memory and on disk instead.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        conf = df.sparkSession.conf
        before = conf.get(SHUFFLE_CLEANUP, None)
        conf.set(SHUFFLE_CLEANUP, "true")
        try:
            # The setting holds for results defined under it, so ``df`` itself keeps its files.
            return df.select("*").checkpoint(eager=True)
        finally:
            if before is None:
                conf.unset(SHUFFLE_CLEANUP)
            else:
                conf.set(SHUFFLE_CLEANUP, before)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
