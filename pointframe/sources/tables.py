"""Readers for the point-cloud tables, with declared schemas.

The data arrives as four Parquet tables: header scans of point-cloud files
(``cloud_files``), decoded point records (``cloud_points``), areas of interest
(``clip_boxes``) and submitted command-line runs (``run_requests``).  Every
reader here takes the folder that holds them and declares the schema instead
of inferring it, so a drifted file fails at planning time rather than
producing silently retyped columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("point_index", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
        T.StructField("intensity", T.IntegerType()),
        T.StructField("return_number", T.IntegerType()),
        T.StructField("number_of_returns", T.IntegerType()),
        T.StructField("classification", T.IntegerType()),
        T.StructField("gps_time", T.DoubleType()),
        T.StructField("point_source_id", T.IntegerType()),
    ]
)

FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("scanned_at", T.TimestampType()),
        T.StructField("signature", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("point_format", T.IntegerType()),
        T.StructField("record_length", T.IntegerType()),
        T.StructField("compressed", T.BooleanType()),
        T.StructField("point_count", T.LongType()),
        T.StructField("legacy_point_count", T.LongType()),
        T.StructField("point_data_offset", T.IntegerType()),
        T.StructField("file_bytes", T.LongType()),
        T.StructField("crs", T.StringType()),
    ]
    + [T.StructField(f"{k}_{a}", T.DoubleType()) for k in ("scale", "offset") for a in "xyz"]
    + [T.StructField(f"{k}_{a}", T.DoubleType()) for a in "xyz" for k in ("min", "max")]
)

BOX_SCHEMA = T.StructType(
    [
        T.StructField("box_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("crs", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
    + [T.StructField(f"{k}_{a}", T.DoubleType()) for a in "xyz" for k in ("min", "max")]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("outfile", T.StringType()),
        T.StructField("overwrite", T.BooleanType()),
        T.StructField("points_per_chunk", T.LongType()),
        T.StructField("stages", T.StringType()),
    ]
)

STRIP_SCHEMA = "strip_id bigint, path string, received_at timestamp, crs string"
STRIP_POINT_SCHEMA = (
    "strip_id bigint, point_index bigint, x double, y double, z double, classification int, gps_time double"
)
UPLOAD_SCHEMA = "upload_id bigint, name string, uploaded_at timestamp, content binary"

SCHEMAS = {
    "strip_files": STRIP_SCHEMA,
    "strip_points": STRIP_POINT_SCHEMA,
    "las_uploads": UPLOAD_SCHEMA,
    "cloud_points": POINT_SCHEMA,
    "cloud_files": FILE_SCHEMA,
    "clip_boxes": BOX_SCHEMA,
    "run_requests": REQUEST_SCHEMA,
}

# Coordinate systems the native reprojection understands, in normalised form.
SUPPORTED_CRS = ("epsg:26911", "epsg:32611", "epsg:3857", "epsg:4326")


#: Rows that each task of a large shuffle gets, on average.
ROWS_PER_TASK = 500_000


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cloud_points")


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cloud_files")


def read_boxes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "clip_boxes")


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_requests")


def dealt(df: DataFrame, *keys: str, like: DataFrame | None = None, rows: int | None = None) -> DataFrame:
    """``df`` with the rows of each key in one task, and as many tasks as its rows need.

    A shuffle has a fixed number of tasks unless told otherwise, so that each would take memory in proportion
    to the whole input.  Small inputs are left to Spark, which joins tasks that have little to do.  ``like`` has about
    as many rows and is counted instead, where ``df`` takes long to compute; ``rows`` is their number, if known.
    """
    tasks = ((df if like is None else like).count() if rows is None else rows) // ROWS_PER_TASK
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df.repartition(*keys)


def dealt_in_order(df: DataFrame, *keys: str, like: DataFrame) -> DataFrame:
    """``df`` sorted by ``keys`` across tasks and within each, with as many tasks as ``dealt`` takes."""
    tasks = like.count() // ROWS_PER_TASK
    many = tasks > df.sparkSession.sparkContext.defaultParallelism
    ranges = df.repartitionByRange(tasks, *keys) if many else df.repartitionByRange(*keys)
    return ranges.sortWithinPartitions(*keys)


def without_copies(points: DataFrame, key: list[str]) -> DataFrame:
    """One row per ``key``, from rows that are in one task if their keys are equal.

    The rows are sorted, so that copies are neighbours, and later steps by chunk or key need no other sort.
    """
    copy = F.row_number().over(Window.partitionBy(*key).orderBy(key[-1]))
    return points.withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def distinct_points(points: DataFrame) -> DataFrame:
    """One row per (file_id, point_index).

    Rows equal in those two columns are exact copies, so keeping any one of
    them is exact.  The shuffle key includes point_index, so a file holding a
    large share of the rows is still spread over every task.
    """
    return without_copies(dealt(points, "file_id", "point_index"), ["file_id", "point_index"])


def distinct_points_by_chunk(points: DataFrame, points_per_chunk: int) -> DataFrame:
    """Distinct points with ``chunk_id = point_index div points_per_chunk``.

    The rows are hash-partitioned on (file_id, chunk_id) before copies are
    dropped.  That one exchange, and the sort by point_index, serve any later per-chunk window or grouped
    function too.  A chunk never holds more
    than ``points_per_chunk`` distinct points, so even the largest file is cut
    into bounded pieces.
    """
    check_chunk_size(points_per_chunk)
    chunked = points.withColumn("chunk_id", chunk_of("point_index", points_per_chunk))
    return without_copies(dealt(chunked, "file_id", "chunk_id"), ["file_id", "chunk_id", "point_index"])


def chunk_of(col: str, points_per_chunk: int) -> Column:
    """Integer chunk number of a 0-based position: ``col div points_per_chunk``."""
    return F.expr(f"`{col}` div {int(points_per_chunk)}")


def check_chunk_size(points_per_chunk) -> int:
    if isinstance(points_per_chunk, bool) or not isinstance(points_per_chunk, int):
        raise TypeError(f"points_per_chunk must be an integer, got {points_per_chunk!r}")
    if points_per_chunk < 1:
        raise ValueError(f"points_per_chunk must be at least 1, got {points_per_chunk}")
    return points_per_chunk


def normalized_crs(col: Column | str) -> Column:
    """Trim surrounding white space and lower-case; blank becomes null."""
    c = F.lower(F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", ""))
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def latest_scans(files: DataFrame, cols=None) -> DataFrame:
    """Each file's header scan with the latest ``scanned_at``.

    Rows equal in (file_id, scanned_at) are copies, so the latest scan is
    unique.  ``max_by`` over a struct is an ordinary aggregate: it combines
    map-side, so a file that is rescanned very often costs no more than any
    other, and no per-file sort is needed.  ``cols`` limits the columns
    carried (and read from the scan); by default all of them.
    """
    cols = [c for c in (cols or files.columns) if c != "file_id"]
    latest = files.groupBy("file_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("scanned_at")).alias("_scan")
    )
    return latest.select("file_id", *[F.col(f"_scan.{c}").alias(c) for c in cols])


def file_systems(files: DataFrame) -> DataFrame:
    """(file_id, crs) of each file's latest scan, crs normalised."""
    return latest_scans(files, ["crs"]).select("file_id", normalized_crs("crs").alias("crs"))


def readable_files(files: DataFrame) -> DataFrame:
    """Latest scans whose signature marks a readable LAS file."""
    return latest_scans(files).where(F.col("signature") == "LASF")


def finite(*cols: str) -> Column:
    """True when every named column is non-null and finite (not NaN or infinite)."""
    cond = F.lit(True)
    for c in cols:
        v = F.col(c)
        cond = cond & v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return cond


def defective(*cols: str) -> Column:
    """True when any named column is null or NaN."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull() | F.isnan(F.col(c))
    return cond
