"""Boxes served from indexed files give what a scan of the whole cloud gives, and read only what they touch."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pointframe.sources import las


def test_only_the_asked_records_are_read(spark, scratch):
    from pointframe.sources.las_sink import write_las

    out = os.path.join(scratch, "ranges")
    os.makedirs(out)
    rows = spark.range(100).selectExpr("0L file_id", "id point_index", "double(id) x", "1.0D y", "2.0D z")
    write_las(spark, rows, f"{out}/a.las")
    with open(f"{out}/a.las", "r+b") as f:  # cut off what must not be needed, so that reading it would fail
        f.truncate(las.read_las_headers(spark, out).first().point_data_offset + 20 * 60)
    ranges = spark.createDataFrame([("a.las", 10, 3), ("a.las", 57, 2), ("a.las", 0, 0)], "name string, first long, count long")
    got = {(r.chunk_id, r.point_id, r.x) for r in las.read_las_ranges(spark, out, ranges).collect()}
    assert got == {(10, 10, 10.0), (10, 11, 11.0), (10, 12, 12.0), (57, 57, 57.0), (57, 58, 58.0)}
