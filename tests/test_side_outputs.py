"""Jobs that also write tables or folders: the outputs exist and hold what the jobs return."""

from __future__ import annotations

import os

from pointframe.plans import box_jobs, point_jobs

from .conftest import folder


def test_split_writes_every_branch_even_empty_ones(spark, scratch):
    out = os.path.join(scratch, "split-h")
    got = point_jobs.split_by_height_job(spark, folder("sf0.01"), keys=("low", "mid", "high", "none"), out_dir=out)
    branches = os.path.join(out, "branches")
    assert sorted(n for n in os.listdir(branches) if n.startswith("branch=")) == [
        "branch=high", "branch=low", "branch=mid", "branch=none"]
    assert spark.read.parquet(os.path.join(branches, "branch=none")).count() == 0
    assert got.where("branch = 'none'").count() == 0 and got.count() > 0


def test_box_clouds_and_cleaned_cloud_are_written(spark, scratch):
    out = os.path.join(scratch, "boxes")
    pairs = box_jobs.clip_to_boxes_job(spark, folder("sf0.01"), out_dir=out)
    assert spark.read.parquet(os.path.join(out, "boxes")).count() == pairs.count()
    out2 = os.path.join(scratch, "clean")
    removed = point_jobs.sigma_clip_noise_write(spark, folder("sf0.01"), out_dir=out2)
    cleaned = spark.read.parquet(os.path.join(out2, "cleaned"))
    assert cleaned.join(removed, ["file_id", "point_index"]).count() == 0
    assert cleaned.count() > 0
