"""Jobs that write LAS files: per file, per tile, merged, and the benchmark job.

Each job builds its cloud with the point operators, hands it to the
parallel LAS writer (``write_las_files``) and returns a DataFrame: the
written points, or the per-file report the writer produced.  Output goes to
``out_dir``, by default a fresh folder for the run under the cluster's
shared checkpoint folder.  Targets that already exist are refused unless
``overwrite`` is set; files are published only once complete.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.crs import reproject_by_column
from ..operators import points as ops
from ..operators.numbering import number_globally
from ..session import materialize
from ..sources.las import read_las_headers
from ..sources.las_sink import output_root, quantize, results_frame, write_las_files
from ..sources.tables import (
    SUPPORTED_CRS,
    check_chunk_size,
    chunk_of,
    distinct_points,
    distinct_points_by_chunk,
    file_systems,
    finite,
    latest_scans,
    read_files,
    read_points,
)

KEY = ["file_id", "point_index"]
XYZ = ["x", "y", "z"]
#: Consecutive points of a file that one task takes together.
RUN = 1 << 19
HEADER_COLS = ["version", "point_format", "record_length", "scale_x", "scale_y", "scale_z", "offset_x", "offset_y", "offset_z"]


def las_quantize_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored integers of every point under its file's scale and offset."""
    scale_offset = [f"{k}_{a}" for k in ("scale", "offset") for a in "xyz"]
    files = latest_scans(read_files(spark, folder), ["signature", *scale_offset]).where(F.col("signature") == "LASF")
    pts = distinct_points(read_points(spark, folder).select(*KEY, *XYZ))
    q = pts.join(files.select("file_id", *[f"{k}_{a}" for k in ("scale", "offset") for a in "xyz"]), "file_id")
    return quantize(q).select(*KEY, "ix", "iy", "iz", "storable")


def _file_headers(spark: SparkSession, folder: str, file_ids: DataFrame) -> DataFrame:
    latest = latest_scans(read_files(spark, folder), HEADER_COLS).select("file_id", *HEADER_COLS)
    return file_ids.join(latest, "file_id", "left").withColumn("target", F.concat(F.col("file_id").cast("string"), F.lit(".las")))


def _report(spark: SparkSession, results, key_col: str = "file_id") -> DataFrame:
    frame = results_frame(spark, results)
    return frame.select(F.col("key").cast("long").alias(key_col), *[c for c in frame.columns if c != "key"])


def las_write_report(spark: SparkSession, folder: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write each file's distinct points to ``<file_id>.las``; one report row per file."""
    out = output_root(spark, "las_write", out_dir)
    pts = distinct_points(read_points(spark, folder).select(*KEY, *XYZ)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ids = pts.select("file_id").distinct()
        results = write_las_files(
            spark, pts, _file_headers(spark, folder, ids), out, overwrite=overwrite, cache_input=False, derive_offsets=False
        )
    finally:
        pts.unpersist()
    return _report(spark, results)


def las_write_job(spark: SparkSession, folder: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    rep = las_write_report(spark, folder, out_dir, overwrite)
    return rep.select("file_id", "status", "point_count", "quarantined", *[f"{n}_{a}" for a in "xyz" for n in ("min", "max")])


def translate_write(
    spark: SparkSession, folder: str, shift=(2.0, 1.0, 4.0), out_dir: str | None = None, overwrite: bool = False
):
    """Translate every file and write it to its own LAS file.

    Returns ``(points, report)``: the translated points that were written,
    and per file the input points, the points written and the points
    quarantined for a null or non-finite coordinate.
    """
    out = output_root(spark, "translate_write", out_dir)
    pts = distinct_points(read_points(spark, folder).select(*KEY, *XYZ))
    moved = ops.translate(pts, *shift).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ids = moved.select("file_id").distinct()
        results = write_las_files(
            spark, moved, _file_headers(spark, folder, ids), out, overwrite=overwrite, cache_input=False
        )
        inputs = {r.file_id: r.n for r in moved.groupBy("file_id").agg(F.count(F.lit(1)).alias("n")).collect()}
        report = spark.createDataFrame(
            [(int(r["key"]), r["target"], r["status"], inputs.get(int(r["key"]), 0), r["point_count"], r["quarantined"])
             for r in results],
            "file_id long, target string, status string, input_points long, output_points long, quarantined long",
        )
        written = spark.createDataFrame([(int(r["key"]),) for r in results if r["status"] == "written"], "file_id long")
        kept = moved.where(finite(*XYZ)).join(written, "file_id", "left_semi").select(*KEY, *XYZ)
        return materialize(kept), report
    finally:
        moved.unpersist()


def cli_translate_write_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return translate_write(spark, folder, (2.0, 1.0, 4.0), out_dir)[0]


def common_grid_points(
    spark: SparkSession, folder: str, points_per_chunk: int | None = None, target: str = "epsg:26911", per_part=None,
    points: DataFrame | None = None,
) -> DataFrame:
    """Distinct points of supported files, reprojected to ``target``, with their system.

    ``per_part`` is applied to each source-system part before they are
    combined (see ``reproject_by_column``); ``points`` may hold the distinct
    points already.
    """
    crs = file_systems(read_files(spark, folder)).where(F.col("crs").isin(*SUPPORTED_CRS))
    if points is None:
        raw = read_points(spark, folder).select(*KEY, *XYZ)
        points = distinct_points_by_chunk(raw, points_per_chunk) if points_per_chunk else distinct_points(raw)
    return reproject_by_column(points.join(crs, "file_id"), "crs", target, per_part=per_part)


def reproject_shift_thin_write(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    points_per_chunk: int = 10_000_000,
    shift=(2.0, 0.5, 2.0),
    min_z: float = 3.0,
    step: int = 3,
    resume: bool = False,
    overwrite: bool = False,
):
    """The benchmark pipeline: reproject to epsg:26911, shift, keep z >= min_z, decimate, write.

    Returns ``(points, report)``.  The report has one row per file: written
    (with input and output counts), already present (when resuming), or
    skipped for a missing or unsupported coordinate system.  Each file is
    published atomically, so with ``resume`` a rerun after a stop keeps the
    files already published and writes the rest: no point is lost or
    written twice.
    """
    out = output_root(spark, "reproject_shift_thin_write", out_dir)
    systems = file_systems(read_files(spark, folder))
    raw = read_points(spark, folder).select(*KEY, *XYZ)
    check_chunk_size(points_per_chunk)
    # Distinct points, partitioned by runs, as a chunk may be too large for one task; kept for the input counts too.
    cloud = (
        distinct_points_by_chunk(raw, RUN)
        .withColumnRenamed("chunk_id", "run")
        .withColumn("chunk_id", chunk_of("point_index", points_per_chunk))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )

    in_run = Window.partitionBy("file_id", "chunk_id", "run")
    ordered = in_run.orderBy("point_index")

    def shift_filter_thin(part: DataFrame) -> DataFrame:
        # Decimation by window position; the same window then ranks the kept
        # points that can be stored, which gives each its place in its run.
        thinned = (
            part.transform(lambda d: ops.translate(d, *shift))
            .transform(lambda d: ops.filter_box(d, min_z=min_z))
            .transform(lambda d: ops.decimate(d, step, run_col="run"))
        )
        storable = finite(*XYZ).cast("long")
        return thinned.select(*KEY, *XYZ, "chunk_id", "run", storable.alias("_ok")).withColumns(
            {
                "_k": F.sum("_ok").over(ordered.rowsBetween(Window.unboundedPreceding, -1)),
                "_kc": F.sum("_ok").over(in_run),
            }
        )

    kept = common_grid_points(spark, folder, points_per_chunk, per_part=shift_filter_thin, points=cloud).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    # A file's storable points are numbered run after run: each run starts
    # after the storable points of the runs before it (a running sum over one
    # row per run, which is sent to every task, so that the points stay put).
    run = ["file_id", "chunk_id", "run"]
    runs = kept.groupBy(*run).agg(F.max("_kc").alias("_kc"))
    before = Window.partitionBy("file_id").orderBy("chunk_id", "run").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(*run, F.coalesce(F.sum("_kc").over(before), F.lit(0)).alias("_start"))
    placed = kept.join(F.broadcast(starts), run).withColumn(
        "_fpos", F.when(F.col("_ok") == 1, F.col("_start") + F.coalesce("_k", F.lit(0)))
    )
    try:
        # One row per file: which files can be converted and which are skipped.
        declared = systems.collect()
        skipped = [r.file_id for r in declared if r.crs not in SUPPORTED_CRS]
        ids = spark.createDataFrame([(r.file_id,) for r in declared if r.crs in SUPPORTED_CRS], "file_id long")
        headers = _file_headers(spark, folder, ids).withColumns(
            {**{f"scale_{a}": F.lit(0.001) for a in "xyz"}, **{f"offset_{a}": F.lit(None).cast("double") for a in "xyz"},
             "crs": F.lit("epsg:26911")}
        )
        results = write_las_files(
            spark, placed, headers, out, overwrite=overwrite, on_exists="skip" if resume else "error",
            cache_input=False, position_col="_fpos",
        )
        # The report has one row per file: build it from the writer's results
        # and the per-file input counts, both small.
        inputs = {r.file_id: r.n for r in cloud.groupBy("file_id").agg(F.count(F.lit(1)).alias("n")).collect()}
        rows = [
            (int(r["key"]), r["target"], "already_written" if r["status"] == "target_exists" else r["status"],
             inputs.get(int(r["key"]), 0), r["point_count"])
            for r in results
        ]
        rows += [(f, None, "skipped_crs", None, None) for f in skipped]
        report = spark.createDataFrame(
            rows, "file_id long, target string, status string, input_points long, output_points long"
        )
        kept_out = materialize(kept.select(*KEY, *XYZ))
    finally:
        kept.unpersist()
        cloud.unpersist()
    return kept_out, report


def reproject_shift_thin_write_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return reproject_shift_thin_write(spark, folder, out_dir)[0]


def merge_files_single_las_job(spark: SparkSession, folder: str, out_dir: str | None = None, name: str = "merged.las") -> DataFrame:
    """All supported files on epsg:26911 in one LAS file; its header's count and bounds."""
    out = output_root(spark, "merge_files_single_las", out_dir)
    # Kept, as the points are counted before they are numbered.
    pts = common_grid_points(spark, folder).where(finite(*XYZ)).select(*KEY, *XYZ).persist(StorageLevel.MEMORY_AND_DISK)
    header = spark.createDataFrame(
        [("merged", name, "1.2", 0, 20, 0.01, 0.01, 0.01, 500_000.0, 3_800_000.0, 0.0, "epsg:26911")],
        "_one string, target string, version string, point_format int, record_length int, scale_x double, "
        "scale_y double, scale_z double, offset_x double, offset_y double, offset_z double, crs string",
    )
    try:
        numbered = number_globally(pts, out="_pos").withColumn("_one", F.lit("merged"))
        write_las_files(spark, numbered, header, out, key_col="_one", position_col="_pos")
    finally:
        pts.unpersist()
    back = read_las_headers(spark, os.path.join(out, name))
    return back.select("point_count", "min_x", "max_x", "min_y", "max_y", "min_z", "max_z")


def retile_write(spark: SparkSession, folder: str, out_dir: str | None = None, tile: float = 1000.0):
    """Cut the common-grid cloud into square tiles and write one LAS file per tile.

    Returns ``(tiles, report)``: per tile its point count and bounds, and the
    writer's per-file report.
    """
    out = output_root(spark, "retile_write", out_dir)
    pts = common_grid_points(spark, folder).where(finite(*XYZ)).select(*KEY, *XYZ)
    tiled = pts.withColumns(
        {"tile_x": F.floor(F.col("x") / tile).cast("long"), "tile_y": F.floor(F.col("y") / tile).cast("long")}
    ).withColumn("tile", F.concat_ws("_", "tile_x", "tile_y")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tiles = tiled.groupBy("tile_x", "tile_y").agg(
            F.count(F.lit(1)).alias("points"),
            *[f(a).alias(f"{n}_{a}") for a in "xyz" for n, f in (("min", F.min), ("max", F.max))],
        )
        headers = tiles.select(
            F.concat_ws("_", "tile_x", "tile_y").alias("tile"),
            F.concat(F.lit("tile_"), F.concat_ws("_", "tile_x", "tile_y"), F.lit(".las")).alias("target"),
            F.lit("1.2").alias("version"),
            F.lit(0).alias("point_format"),
            *[F.lit(0.001).alias(f"scale_{a}") for a in "xyz"],
            (F.col("tile_x") * tile).cast("double").alias("offset_x"),
            (F.col("tile_y") * tile).cast("double").alias("offset_y"),
            F.lit(0.0).alias("offset_z"),
            F.lit("epsg:26911").alias("crs"),
        )
        results = write_las_files(spark, tiled, headers, out, key_col="tile", order_col=["file_id", "point_index"])
        return tiles, results_frame(spark, results)
    finally:
        tiled.unpersist()


def retile_write_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return retile_write(spark, folder, out_dir)[0]
