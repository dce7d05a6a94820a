"""Chunk functions that add columns, and splits by a function of the chunk."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from pointframe.operators import points as ops
from pointframe.plans import point_jobs

from .conftest import folder


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_heights_then_branches(spark, scratch, name):
    out = os.path.join(scratch, f"bands-{name}")
    got = point_jobs.chunk_functions_then_split_job(spark, folder(name), keys=("lower", "middle", "nothing"), out_dir=out).toPandas()
    pts = pd.read_parquet(f"{folder(name)}/cloud_points.parquet").drop_duplicates(["file_id", "point_index"])
    pts = pts.sort_values(["file_id", "point_index"]).assign(chunk_id=lambda d: d.point_index // 1000)
    chunks = pts.groupby(["file_id", "chunk_id"])
    pts = pts.assign(pos=chunks.cumcount(), height=pts.z - chunks.z.transform("min"))
    want = pts[pts.height < 200].set_index(["file_id", "chunk_id", "pos"])
    got = got.set_index(["file_id", "chunk_id", "pos"]).sort_index()
    assert got.index.equals(want.index)
    assert (got.branch == np.where(want.height < 50, "lower", "middle")).all()
    for c in ("x", "y", "z", "height"):
        assert np.array_equal(got[c].to_numpy(), want[c].to_numpy(), equal_nan=True)
    assert spark.read.parquet(f"{out}/branches/branch=nothing").count() == 0


def test_nulls_and_arguments(spark):
    rows = [(1, 0, i, None if i == 1 else float(i), 2.0, float("nan") if i == 2 else None if i == 3 else float(i)) for i in range(6)]
    df = spark.createDataFrame(rows, "file_id long, chunk_id long, point_index long, x double, y double, z double")
    wider = ops.map_chunks(df, lambda c, by: np.column_stack([c, c[:, 2] * by]), f_kwargs={"by": 2}, out_cols=["x", "y", "z", "twice"])
    got = {r.pos: r for r in wider.collect()}
    assert got[1].x is None and got[3].z is None and got[3].twice is None and np.isnan(got[2].twice) and got[5].twice == 10.0
    parity = lambda c, odd, even=0: [None if np.isnan(v) else odd if v % 2 else even for v in c[:, 0]]
    cut = ops.split_chunks(df, parity, [7, 0, 9], f_args=(7,))
    assert {r.point_index: r.branch for r in cut.collect()} == {0: 0, 2: 0, 3: 7, 4: 0, 5: 7}
    assert {k: d.count() for k, d in ops.branches(cut, [7, 0, 9]).items()} == {7: 2, 0: 3, 9: 0}
    with pytest.raises(Exception, match="must return 6 keys"):
        ops.split_chunks(df, lambda c: ["a"], ["a"]).collect()
