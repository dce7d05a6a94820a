"""Exact, partitioning-independent row numbering without one-task windows.

``row_number()`` over a window partitioned by file would put a whole file in
one task, and one file may hold a large share of all rows.  Here positions
are built in two levels instead: rows are cut into buckets of at most
``bucket_size`` consecutive order values, each bucket's size is counted with
an ordinary (map-side combined) aggregate, a running sum over the small table
of bucket counts gives every bucket its first position, and a row_number
inside each bucket adds the rest.  Every window therefore covers at most
``bucket_size`` rows, whatever the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources import tables

DEFAULT_BUCKET = 1 << 20

#: A table of first positions with up to this many rows is sent to every task.
BROADCAST_BUCKETS = 200_000


def number_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: str | Sequence[str],
    out: str = "pos",
    bucket_size: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row in its group by ``order_cols``.

    The order must be unique within a group, and its last column a
    non-negative integer; buckets are that column's runs of ``bucket_size``
    values under the leading order columns.
    """
    return _number(df, list(group_cols), order_cols, out, bucket_size)


def number_globally(
    df: DataFrame,
    key_col: str = "file_id",
    order_col: str = "point_index",
    out: str = "global_id",
    bucket_size: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``out``: a gap-free 0-based number over all rows by (key_col, order_col).

    Positions within each key are those of :func:`number_within`; each key's
    first number is a running sum over the per-key totals, a table with one
    row per key (per file), which is far smaller than the rows themselves.
    """
    return _number(df, [key_col], order_col, out, bucket_size, across=True)


def _number(
    df: DataFrame, group_cols: list[str], order_cols: str | Sequence[str], out: str, bucket_size: int, across: bool = False
) -> DataFrame:
    """Number the rows of each group, or with ``across`` all rows, one group after the other."""
    order_cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    lead, last = order_cols[:-1], order_cols[-1]
    tagged = df.withColumn("_bucket", F.expr(f"`{last}` div {int(bucket_size)}"))
    buckets = [*lead, "_bucket"]
    # Counted once: for the first positions, for the groups' totals and for the number of tasks.
    counts = materialize(tagged.groupBy(*group_cols, *buckets).agg(F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy(*group_cols).orderBy(*buckets).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group_cols, *buckets, F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long").alias("_first")
    )
    if across:
        totals = counts.groupBy(*group_cols).agg(F.sum("_n").alias("_n"))
        earlier = Window.orderBy(*group_cols).rowsBetween(Window.unboundedPreceding, -1)
        starts = totals.select(*group_cols, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("long").alias("_start"))
        offsets = offsets.join(starts, group_cols).withColumn("_first", F.col("_first") + F.col("_start")).drop("_start")
    size = counts.agg(F.count(F.lit(1)).alias("buckets"), F.coalesce(F.sum("_n"), F.lit(0)).alias("rows")).first()
    tasks = size["rows"] // tables.ROWS_PER_TASK
    if tasks > df.sparkSession.sparkContext.defaultParallelism:
        # The window below keeps this partitioning, so no task's share grows with the input.
        tagged = tagged.repartition(tasks, *group_cols, *buckets)
    if size["buckets"] <= BROADCAST_BUCKETS:
        offsets = F.broadcast(offsets)
    inside = Window.partitionBy(*group_cols, *buckets).orderBy(last)
    return (
        tagged.join(offsets, [*group_cols, *buckets])
        .withColumn(out, F.col("_first") + F.row_number().over(inside) - F.lit(1))
        .drop("_bucket", "_first")
    )
