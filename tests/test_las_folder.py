"""A folder of LAS files written through Spark's writer, all or nothing."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pointframe.sources.las import read_las
from pointframe.sources.las_source import register_las_source

from .conftest import folder


def test_failed_write_leaves_nothing(spark, scratch):
    register_las_source(spark)
    out = os.path.join(scratch, "failed")
    os.makedirs(out)
    rows = spark.range(1000).repartition(4).selectExpr("double(id) x", "double(id) y", "if(id = 700, null, 1.0D) z")
    with pytest.raises(Exception, match="position is missing"):
        rows.write.format("las").mode("append").save(f"{out}/cloud")
    assert os.listdir(out) == []
    rows.where("z is not null and x < 0").write.format("las").mode("append").save(f"{out}/empty")
    assert read_las(spark, f"{out}/empty").count() == 0
