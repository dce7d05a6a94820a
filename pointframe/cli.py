"""Command line: read a LAS file, apply a stage list, write a LAS file.

    python -m pointframe.cli --file a.las --outfile b.las [--overwrite]
        [--points-per-chunk N] translate=2,1,4 filter=-inf,-inf,3 decimate=3

Stages are ``name`` or ``name=a,b,...``: translate and scale (up to three
numbers), filter (up to six bounds: min_x, min_y, min_z, max_x, max_y,
max_z), decimate (one integer, per chunk) and reproject (two systems).
The output keeps the input's version, point format, scale, offset and
system; the point counts of input and output are printed at the end.
"""

from __future__ import annotations

import argparse
import os
import sys
import time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from .functions.crs import parse_crs
from .operators.pipeline import parse_stage_list, resolve
from .sources.las import read_las, read_las_headers
from .sources.las_sink import write_las_files


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="pointframe", description="Apply a stage list to a LAS file on Spark.")
    p.add_argument("--file", "-f", required=True, help="input LAS file")
    p.add_argument("--outfile", default="out_pipeline.las", help="output LAS file")
    p.add_argument("--overwrite", action="store_true", help="replace an existing output file")
    p.add_argument("--points-per-chunk", "--points_per_chunk", "--ppc", type=int, default=1_000_000, dest="ppc")
    p.add_argument("stages", nargs="*", help="stages, e.g. translate=2,1,4")
    return p


def run(spark: SparkSession, infile: str, outfile: str, stages: list[str], points_per_chunk: int = 1_000_000,
        overwrite: bool = False) -> dict:
    """Run the stage list from ``infile`` to ``outfile``; returns the counts and seconds taken."""
    parsed = parse_stage_list(" ".join(stages))
    steps = resolve(parsed)
    # The output is in the system of the last reprojection; degrees need far finer steps than metres.
    target = next((parse_crs(args[1]) for name, args in reversed(parsed) if name == "reproject"), None)
    if os.path.exists(outfile) and not overwrite:
        raise FileExistsError(f"target already exists (pass --overwrite to replace it): {outfile}")
    start = time.perf_counter()
    header = read_las_headers(spark, infile).where(F.col("error").isNull())
    cloud = read_las(spark, infile, points_per_chunk=points_per_chunk).withColumn("file_id", F.lit(0))
    cloud = cloud.withColumnRenamed("point_id", "point_index")
    for step in steps:
        cloud = cloud.transform(step)
    spec = header.select(
        F.lit(0).alias("file_id"), F.lit(os.path.basename(outfile)).alias("target"), "version", "point_format",
        "record_length", "crs", *[f"{k}_{a}" for k in ("scale", "offset") for a in "xyz"],
    )
    if target:
        step = 1e-7 if target.kind == "geographic" else 0.001
        spec = spec.withColumns({
            "crs": F.lit(target.name),
            **{f"scale_{a}": F.lit(step) for a in "xy"},
            **{f"offset_{a}": F.lit(None).cast("double") for a in "xy"},
        })
    results = write_las_files(spark, cloud, spec, os.path.dirname(os.path.abspath(outfile)), overwrite=overwrite)
    seconds = time.perf_counter() - start
    before = header.agg(F.sum("point_count")).first()[0] or 0
    after = read_las_headers(spark, outfile).agg(F.sum("point_count")).first()[0] or 0
    return {"seconds": seconds, "input_points": before, "output_points": after, "status": results[0]["status"]}


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("pointframe").getOrCreate()
    print("Stages:", *(args.stages or ["(none)"]), sep="\n  ")
    out = run(spark, args.file, args.outfile, args.stages, args.ppc, args.overwrite)
    print(f"time: {out['seconds']:.3f}")
    print(f"{args.file} pointcount: {out['input_points']}")
    print(f"{args.outfile} pointcount: {out['output_points']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
