"""Jobs over uploaded LAS files: import them whole, and find the systems they declare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.las_records import copy_files, read_records, reference_systems, with_layout
from ..sources.las_sink import output_root
from ..sources.tables import read_table


def import_las_uploads(spark: SparkSession, folder: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Keep a copy of every readable upload, set the others aside, and return all point records.

    Copies go to ``<out_dir>/files``, the list of unreadable and truncated uploads with their reasons to
    ``<out_dir>/quarantine``.
    """
    uploads = read_table(spark, folder, "las_uploads")
    out = output_root(spark, "las_uploads", out_dir)
    copy_files(uploads, "upload_id", f"{out}/files", overwrite=overwrite)
    refused = with_layout(uploads).where("reason is not null")
    refused = refused.select("upload_id", "name", "uploaded_at", F.length("content").alias("bytes"), "reason")
    mode = "overwrite" if overwrite else "error"
    refused.dropDuplicates(["upload_id"]).write.mode(mode).parquet(f"{out}/quarantine")
    return read_records(uploads, "upload_id")


def import_las_uploads_job(spark: SparkSession, folder: str) -> DataFrame:
    return import_las_uploads(spark, folder)


def upload_reference_systems_job(spark: SparkSession, folder: str) -> DataFrame:
    """The coordinate system each uploaded LAS file declares, and how it is stored."""
    return reference_systems(read_table(spark, folder, "las_uploads"), "upload_id")
