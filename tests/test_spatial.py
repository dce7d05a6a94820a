"""Groups, nearest points, strip corrections and overlaps against plain comparisons of all pairs."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pandas as pd
import pytest

from pointframe.functions.crs import transform_arrays
from pointframe.operators.components import components
from pointframe.operators.tiles import mean_around
from pointframe.plans import strip_jobs

from .conftest import folder

GRID = ("epsg:26911", "epsg:32611")


def group_numbers(n: int, links) -> list[int]:
    """The smallest member of each item's group."""
    above = list(range(n))

    def top(i):
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    for a, b in links:
        a, b = top(a), top(b)
        above[max(a, b)] = min(a, b)
    return [top(i) for i in range(n)]


def test_components(spark):
    rnd = random.Random(4)
    chain = [(i, i + 1) for i in range(300, 340)] + [(i, 341 + i % 7) for i in range(350, 380)]
    links = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(120)] + chain + [(5, 5)]
    want = group_numbers(400, links)
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {i: want[i] for i in {i for a, b in links if a != b for i in (a, b)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def nearest(asked, known):
    """(order, value) of the nearest, by trying all."""
    found = {}
    for f, i, x, y in asked:
        away = [((round(x * 1000) - round(a * 1000)) ** 2 + (round(y * 1000) - round(b * 1000)) ** 2, k, v) for g, k, a, b, v in known if g == f]
        found[f, i] = min(away)[1:] if away else (None, None)
    return found


def strips(name, systems=GRID):
    files = pd.read_parquet(f"{folder(name)}/strip_files.parquet").drop_duplicates("strip_id")
    files = files[files.crs.str.strip().str.lower().isin(systems)]
    return pd.read_parquet(f"{folder(name)}/strip_points.parquet").drop_duplicates(["strip_id", "point_index"]).merge(files[["strip_id", "crs"]])


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_building_groups(spark, scratch, name):
    pts = strips(name)
    pts = pts[(pts.classification == 6) & np.isfinite(pts[["x", "y", "z"]]).all(axis=1)].sort_values(["strip_id", "point_index"])
    mm = np.rint(pts[["x", "y"]].to_numpy() * 1000)
    links = [(i, j) for i in range(len(mm)) for j in np.flatnonzero(((mm[i + 1 :] - mm[i]) ** 2).sum(1) <= 5000**2) + i + 1]
    want = {}
    for _, p in pts.groupby(group_numbers(len(pts), links)):
        want[p.strip_id.iloc[0], p.point_index.iloc[0]] = (
            len(p), p.strip_id.nunique(), p.x.min(), p.x.max(), p.y.min(), p.y.max(), p.z.max()
        )
    out = os.path.join(scratch, f"buildings-{name}")
    got = strip_jobs.building_groups(spark, folder(name), out_dir=out).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want
    written = spark.read.parquet(f"{out}/points").join(spark.read.parquet(f"{out}/buildings").select("building"), "building")
    assert written.count() == len(pts)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_strip_corrections(spark, scratch, name):
    pts = strips(name)
    good = pts[(pts.classification == 2) & np.isfinite(pts[["x", "y", "z"]]).all(axis=1)]
    cells = good.groupby(["strip_id", np.floor(good.x / 20), np.floor(good.y / 20)]).z.mean().rename_axis(["s", "cx", "cy"]).reset_index()
    pairs = cells.merge(cells, on=["cx", "cy"]).query("s_x < s_y")
    ids = sorted(cells.s.unique())
    number = {s: i for i, s in enumerate(ids)}
    group = np.array(group_numbers(len(ids), {(number[a], number[b]) for a, b in zip(pairs.s_x, pairs.s_y)}))
    # One equation per mismatch, and one per group that its corrections add up to nothing.
    system, right = np.zeros((len(pairs) + len(ids), len(ids))), np.zeros(len(pairs) + len(ids))
    for row, (a, b, za, zb) in enumerate(zip(pairs.s_x, pairs.s_y, pairs.z_x, pairs.z_y)):
        system[row, number[a]], system[row, number[b]], right[row] = 1, -1, zb - za
    for i, g in enumerate(np.unique(group)):
        system[len(pairs) + i, group == g] = 1
    want = dict(zip(ids, np.linalg.lstsq(system, right, rcond=None)[0]))
    shared = pd.concat([pairs[["s_x", "cx", "cy"]].set_axis(["s", "cx", "cy"], axis=1), pairs[["s_y", "cx", "cy"]].set_axis(["s", "cx", "cy"], axis=1)])
    shared = shared.drop_duplicates().groupby("s").size()
    out = os.path.join(scratch, f"heights-{name}")
    got = {r.strip_id: r for r in strip_jobs.strip_height_adjustment(spark, folder(name), out).collect()}
    assert set(got) == set(ids) and any(r.correction for r in got.values())
    for s, r in got.items():
        assert abs(r.correction - want[s]) < 1e-8 and r.shared_cells == shared.get(s, 0)
    written = spark.read.parquet(f"{out}/points").toPandas().merge(pts, on=["strip_id", "point_index"])
    moved = (written.z_x - written.z_y - written.strip_id.map({s: r.correction for s, r in got.items()}).fillna(0)).dropna()
    assert len(written) == len(pts) and moved.abs().max() < 1e-9


def test_long_chain_of_strips_is_solved_exactly():
    """Strips that each overlap only the next two are the slowest to converge."""
    rnd = np.random.default_rng(1)
    rows = [(i, i + d, rnd.integers(1, 500), rnd.normal()) for i in range(600) for d in (1, 2) if i + d < 600]
    pairs = pd.DataFrame(rows, columns=["a", "b", "cells", "rise"])
    matrix, right = np.zeros((600, 600)), np.zeros(600)
    for a, b, n, rise in rows:
        matrix[[a, b], [a, b]] += n
        matrix[[a, b], [b, a]] -= n
        right[a] += rise
        right[b] -= rise
    want = np.linalg.solve(matrix + 1, right)
    assert np.abs(strip_jobs.agree(pairs).correction - (want - want.mean())).max() < 1e-8


def test_overlapping_rectangles(spark):
    """Rectangles of very different sizes, touching ones, copies and flat ones."""
    rnd = random.Random(9)
    made = []
    for i in range(120):
        x, y, w, h = rnd.randrange(-50, 50), rnd.randrange(-50, 50), *(rnd.choice([0, 1, 3, 10, 400]) for _ in "xy")
        made.append((i, float(x), float(x + w), float(y), float(y + h)))
    made += [(200, *made[0][1:]), (201, 5e8, 5e8 + 1, 5e8, 5e8 + 1), (202, -1e9, 1e9, -1e9, 1e9)]
    want = {}
    for a, b in itertools.combinations(made, 2):
        box = (max(a[1], b[1]), min(a[2], b[2]), max(a[3], b[3]), min(a[4], b[4]))
        if box[1] > box[0] and box[3] > box[2]:
            want[a[0], b[0]] = box
    table = spark.createDataFrame(made, "id int, min_x double, max_x double, min_y double, max_y double")
    got = strip_jobs.overlapping(table, "id").collect()
    assert {(r.a, r.b): (r.min_x, r.max_x, r.min_y, r.max_y) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_overlap_between_files(spark, name):
    parts = []
    for (s, crs), p in strips(name, (*GRID, "epsg:3857", "epsg:4326")).groupby(["strip_id", "crs"]):
        x, y = transform_arrays(crs, "epsg:26911", p.x.to_numpy(float), p.y.to_numpy(float))
        ok = np.isfinite(x) & np.isfinite(y)
        parts.append((s, x[ok], y[ok]))
    want = {}
    for (s, x, y), (t, u, v) in itertools.combinations(sorted(parts, key=lambda p: p[0]), 2):
        x0, x1, y0, y1 = max(x.min(), u.min()), min(x.max(), u.max()), max(y.min(), v.min()), min(y.max(), v.max())
        if x1 > x0 and y1 > y0:
            inside = lambda a, b: int(((a >= x0) & (a <= x1) & (b >= y0) & (b <= y1)).sum())
            want[s, t] = ((x1 - x0) * (y1 - y0), inside(x, y), inside(u, v))
    got = {(r.strip_a, r.strip_b): tuple(r)[2:] for r in strip_jobs.overlap_between_files_job(spark, folder(name)).collect()}
    assert set(got) == set(want) and want
    for k, (area, a, b) in got.items():
        assert area == pytest.approx(want[k][0], abs=1) and abs(a - want[k][1]) <= 2 and abs(b - want[k][2]) <= 2


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_smoothing_is_the_same_for_any_tiles(spark, name):
    rows = {}
    for tile, origin in ((200.0, (0.0, 0.0)), (37.0, (11.0, -5.0)), (5000.0, (1.0, 1.0))):
        got = strip_jobs.smooth_ground_by_tiles_job(spark, folder(name), tile=tile, origin=origin).collect()
        rows[tile] = {tuple(r)[:2]: tuple(r)[2:] for r in got}
        assert len(rows[tile]) == len(got)
    assert rows[200.0] == rows[37.0] == rows[5000.0]
    pts = strips(name, (*GRID, "epsg:3857", "epsg:4326"))
    pts = pts[(pts.classification == 2) & np.isfinite(pts[["x", "y", "z"]]).all(axis=1)].reset_index(drop=True)
    mm = np.zeros((len(pts), 2))
    for crs, p in pts.groupby("crs"):
        mm[p.index] = np.rint(np.column_stack(transform_arrays(crs, "epsg:26911", p.x.to_numpy(), p.y.to_numpy())) * 1000)
    assert set(rows[200.0]) == set(zip(pts.strip_id, pts.point_index))
    same = 0
    for key, spot in zip(zip(pts.strip_id, pts.point_index), mm):
        near = ((mm - spot) ** 2).sum(1) <= 25_000**2
        if rows[200.0][key][0] == near.sum():  # else a point lies within a millimetre of the border
            assert rows[200.0][key][1] == pytest.approx(pts.z[near].mean(), abs=1e-9)
            same += 1
    assert same > 0.99 * len(pts)


def test_mean_around():
    rnd = np.random.default_rng(3)
    points = np.column_stack([rnd.integers(-40, 40, 500), rnd.integers(-40, 40, 500), rnd.integers(0, 9, 500)]).astype(float)
    own = rnd.random(500) < 0.5
    for at_once in (7, 1 << 20):
        got = mean_around(points, own, 5.0, at_once)
        for row, spot in zip(got, points[own]):
            near = ((points[:, :2] - spot[:2]) ** 2).sum(1) <= 25
            assert row[0] == near.sum() and row[1] == pytest.approx(points[near, 2].mean())


def in_millimetres(pts: pd.DataFrame) -> np.ndarray:
    mm = np.zeros((len(pts), 2))
    for crs, p in pts.groupby("crs"):
        mm[p.index] = np.rint(np.column_stack(transform_arrays(crs, "epsg:26911", p.x.to_numpy(), p.y.to_numpy())) * 1000)
    return mm


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_tree_inventory(spark, scratch, name):
    pts = strips(name, (*GRID, "epsg:3857", "epsg:4326")).sort_values(["strip_id", "point_index"])
    pts = pts[np.isfinite(pts[["x", "y", "z"]]).all(axis=1)].reset_index(drop=True)
    mm, z = in_millimetres(pts), pts.z.to_numpy()
    high, ground = np.flatnonzero(pts.classification == 5), np.flatnonzero(pts.classification == 2)
    lead = {}
    for i in high:
        near = high[((mm[high] - mm[i]) ** 2).sum(1) <= 10_000**2]
        lead[i] = near[np.argmax(z[near])]  # the first of equals
    want = {}
    for i in high:
        while lead[i] != i:
            i = lead[i]
        want[i] = want.get(i, 0) + 1
    out = os.path.join(scratch, f"trees-{name}")
    got = {(r.strip_id, r.point_index): r for r in strip_jobs.tree_inventory(spark, folder(name), out_dir=out).collect()}
    assert set(got) == {(pts.strip_id[i], pts.point_index[i]) for i in want}
    for i, n in want.items():
        r = got[pts.strip_id[i], pts.point_index[i]]
        below = ground[((mm[ground] - mm[i]) ** 2).sum(1) <= 25_000**2]
        assert r.points == n and r.z == z[i] and abs(r.x * 1000 - mm[i][0]) <= 1
        assert r.height == (pytest.approx(z[i] - z[below].mean(), abs=1e-9) if len(below) else None)
    assert spark.read.parquet(f"{out}/points").count() == len(high)
