"""Point operators on a small edge cloud built here: inclusive bounds, NaN,
infinities, empty chunks, stride restarts, chunk previews and branches."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointframe.operators import points as ops
from pointframe.operators.numbering import number_globally, number_within

NAN, INF = float("nan"), float("inf")

# point_id, chunk_id (chunks of 4), x, y, z
EDGE = [
    (0, 0, 0.0, 0.0, 0.0),
    (1, 0, 1.0, 2.0, 3.0),
    (2, 0, -1.0, 2.0, 3.0),
    (3, 0, NAN, 0.0, 5.0),
    (4, 1, 2.0, 2.0, 2.999),
    (5, 1, INF, 0.0, 4.0),
    (6, 1, 1.0, 2.0, 3.0),
    (7, 1, 5.0, -5.0, 10.0),
    (8, 2, 3.0, 3.0, -1.0),
    (9, 2, 4.0, 4.0, -INF),
]


@pytest.fixture(scope="module")
def edge(spark):
    df = spark.createDataFrame(EDGE, "point_index long, chunk_id long, x double, y double, z double")
    return df.withColumn("file_id", F.lit(1).cast("long"))


def ids(df):
    return sorted(r.point_index for r in df.select("point_index").collect())


def test_filter_box_defaults_drop_nan_keep_infinities(edge):
    assert ids(ops.filter_box(edge)) == [0, 1, 2, 4, 5, 6, 7, 8, 9]


def test_filter_box_inclusive_bound(edge):
    assert ids(ops.filter_box(edge, min_z=3)) == [1, 2, 5, 6, 7]


def test_filter_box_demo_bounds(edge):
    assert ids(ops.filter_box(edge, min_x=-1, max_y=2)) == [0, 1, 2, 4, 5, 6, 7]


def test_filter_box_inverted_is_empty(edge):
    assert ids(ops.filter_box(edge, min_x=2, max_x=1)) == []


def test_filter_box_twice_is_once(edge):
    once = ids(ops.filter_box(edge, min_z=3))
    assert ids(ops.filter_box(ops.filter_box(edge, min_z=3), min_z=3)) == once


def test_filter_box_rejects_nan_bound(edge):
    with pytest.raises(ValueError):
        ops.filter_box(edge, min_x=NAN)


def test_decimate_restarts_per_chunk(edge):
    assert ids(ops.decimate(edge, 3)) == [0, 3, 4, 7, 8]


def test_decimate_counts_survivors(edge):
    assert ids(ops.decimate(ops.filter_box(edge, min_z=3), 2)) == [1, 5, 7]


def test_decimate_rejects_bad_step(edge):
    with pytest.raises(ValueError):
        ops.decimate(edge, 0)
    with pytest.raises(TypeError):
        ops.decimate(edge, 1.5)


def test_take_chunks_counts_chunks(edge):
    assert ids(ops.take_chunks(edge, 2)) == [0, 1, 2, 3, 4, 5, 6, 7]
    assert ids(ops.take_chunks(ops.filter_box(edge, max_z=-1), 2)) == []
    assert ids(ops.take_chunks(edge, 0)) == []


def test_head_points_cross_chunk_edge(edge):
    head = ops.head_points(edge, 5)
    assert ids(head) == [0, 1, 2, 3, 4]
    assert sorted(r["rank"] for r in head.collect()) == [0, 1, 2, 3, 4]


def test_split_drops_unlisted_keys(edge):
    key = F.when(F.col("z") >= 3, "hi").when(F.col("z") < 0, "neg").otherwise("lo")
    labelled = ops.split(edge, key, ["hi", "lo", "other"])
    parts = ops.branches(labelled, ["hi", "lo", "other"])
    assert ids(parts["hi"]) == [1, 2, 3, 5, 6, 7]
    assert ids(parts["lo"]) == [0, 4]
    assert ids(parts["other"]) == []


def test_translate_and_scale_leave_unnamed_axes(edge):
    moved = ops.scale(ops.translate(edge, x=1.0), z=2.0).orderBy("point_index").collect()
    for src, row in zip(EDGE, moved):
        assert (math.isnan(src[2]) and math.isnan(row.x)) or row.x == src[2] + 1.0
        assert row.y == src[3]
        assert row.z == src[4] * 2.0


def test_map_points_swap_keeps_nulls_and_nans(spark):
    df = spark.createDataFrame(
        [(0, 1.0, None, NAN), (1, NAN, 2.0, 3.0)], "point_index long, x double, y double, z double"
    )
    out = {r.point_index: r for r in ops.map_points(df, lambda a: a[:, [1, 0, 2]]).collect()}
    assert out[0].x is None and out[0].y == 1.0 and math.isnan(out[0].z)
    assert out[1].x == 2.0 and math.isnan(out[1].y) and out[1].z == 3.0


def test_map_chunks_sees_whole_ordered_chunks(edge):
    def first_minus(a):
        return a - a[0]

    out = ops.map_chunks(edge, first_minus).orderBy("chunk_id", "pos").collect()
    assert [r.pos for r in out if r.chunk_id == 0] == [0, 1, 2, 3]
    assert out[0].x == 0.0 and out[1].z == 3.0 and out[4].z == 0.0


def test_to_numpy_is_ordered_and_empty_safe(edge):
    arr = ops.to_numpy(edge)
    assert arr.shape == (10, 3) and arr[1, 2] == 3.0
    assert ops.to_numpy(edge.where("false")).shape == (0, 3)


def test_numbering_is_dense_and_ordered(spark):
    rng = np.random.default_rng(3)
    rows = [(int(f), int(p)) for f in range(3) for p in rng.choice(10_000, 300, replace=False)]
    df = spark.createDataFrame(rows, "file_id long, point_index long").repartition(7)
    got = sorted((r.file_id, r.point_index, r.global_id) for r in number_globally(df, bucket_size=64).collect())
    assert [g for *_, g in got] == list(range(len(rows)))
    local = number_within(df, ["file_id"], "point_index", bucket_size=50).collect()
    for f in range(3):
        ps = sorted((r.point_index, r.pos) for r in local if r.file_id == f)
        assert [p for _, p in ps] == list(range(len(ps)))


def test_from_array_chunks_consecutive_rows(spark):
    arr = np.random.default_rng(42).standard_normal((1000, 3))
    cloud = ops.from_array(spark, arr, points_per_chunk=100)
    assert ops.count_points(cloud) == 1000
    rows = cloud.orderBy("point_index").collect()
    assert [r.chunk_id for r in rows[:101:50]] == [0, 0, 1]
    assert np.array_equal(ops.to_numpy(cloud), arr)


def test_demo_chain_matches_numpy_model(spark):
    """Decimate by 2 per chunk of 100, box filter, translate, scale, swap x and y."""
    arr = np.random.default_rng(42).standard_normal((1000, 3))
    model = np.concatenate([arr[i:i + 100][::2] for i in range(0, 1000, 100)])
    keep = (model[:, 0] >= -1) & (model[:, 1] <= 2)
    model = (model[keep] + [-1, 1, 0.5]) * [2, 1, 3]
    model = model[:, [1, 0, 2]]
    cloud = ops.from_array(spark, arr, points_per_chunk=100)
    out = (cloud.transform(lambda d: ops.decimate(d, 2))
           .transform(lambda d: ops.filter_box(d, min_x=-1, max_y=2))
           .transform(lambda d: ops.translate(d, -1, 1, 0.5))
           .transform(lambda d: ops.scale(d, 2, 1, 3)))
    out = ops.map_points(out, lambda a: a[:, [1, 0, 2]])
    assert np.allclose(ops.to_numpy(out), model, rtol=0, atol=1e-12)
