"""Water flow, levels of detail and delivered files against plain loops over the same rows."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from pointframe.functions.crs import transform_arrays
from pointframe.operators.flow import trace_paths
from .test_jobs_brute_force import SUPPORTED, distinct, latest

SIZES = ["sf0.001", "odd"]


def moved(name: str, target: str) -> pd.DataFrame:
    """Distinct points of files with a known system, in ``target``, where all coordinates are finite."""
    systems, parts = latest(name)["ncrs"], []
    for file_id, rows in distinct(name).groupby("file_id"):
        if systems.get(file_id) in SUPPORTED:
            x, y = transform_arrays(systems[file_id], target, rows.x.to_numpy(), rows.y.to_numpy())
            parts.append(rows.assign(x=x, y=y))
    found = pd.concat(parts)
    return found[np.isfinite(found[["x", "y", "z"]]).all(axis=1)]


def test_trace_paths(spark):
    """A long path, many nodes that meet in one, and nodes on their own."""
    rnd = random.Random(2)
    after = {i: i + 1 for i in range(70)} | {i: rnd.randrange(i) for i in range(100, 160)} | {i: 3 for i in range(200, 240)}
    nodes = set(after) | set(after.values()) | {500, 501}
    passed, outlet = Counter(), {}
    for node in nodes:
        at = node
        passed[at] += 1
        while at in after:
            at = after[at]
            passed[at] += 1
        outlet[node] = at
    rows = spark.createDataFrame([(n, after.get(n)) for n in nodes], "node long, next long")
    assert {r.node: (r.outlet, r.upstream) for r in trace_paths(rows).collect()} == {n: (outlet[n], passed[n]) for n in nodes}
    assert trace_paths(rows.limit(0)).count() == 0
