"""Jobs without SQL of their own, checked against straightforward pandas/NumPy
versions over the same tables, exact round trips, or stated error bounds."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from pointframe.functions.crs import transform_arrays
from pointframe.plans import box_jobs, estimate_jobs, point_jobs, write_jobs
from pointframe.sources.las import read_las_headers

from .conftest import folder

SUPPORTED = ("epsg:26911", "epsg:32611", "epsg:3857", "epsg:4326")


def load(sf: str, table: str) -> pd.DataFrame:
    t = pq.read_table(os.path.join(folder(sf), f"{table}.parquet"))
    df = t.to_pandas()
    if table == "cloud_points":
        for a in "xyz":
            df[f"{a}_null"] = pc.is_null(t.column(a)).to_numpy(zero_copy_only=False)
    return df


def distinct(sf):
    return load(sf, "cloud_points").drop_duplicates(["file_id", "point_index"]).sort_values(["file_id", "point_index"])


def latest(sf):
    f = load(sf, "cloud_files").sort_values("scanned_at")
    f = f.drop_duplicates("file_id", keep="last").copy()
    f["ncrs"] = f["crs"].map(lambda c: None if c is None or c.strip() == "" else c.strip().lower())
    return f.set_index("file_id")


def frame(df) -> pd.DataFrame:
    return df.toPandas()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request):
    return request.param


def test_benchmark_pipeline_matches_numpy(spark, sf, scratch):
    pts, files = distinct(sf), latest(sf)
    want = []
    for fid, grp in pts.groupby("file_id"):
        crs = files["ncrs"].get(fid)
        if crs not in SUPPORTED:
            continue
        x, y = transform_arrays(crs, "epsg:26911", grp.x.to_numpy(), grp.y.to_numpy())
        xyz = np.column_stack([x + 2.0, y + 0.5, grp.z.to_numpy() + 2.0])
        keep = np.all((xyz >= [-np.inf, -np.inf, 3.0]) & (xyz <= np.inf), axis=1)
        sub = grp[keep].assign(x=xyz[keep, 0], y=xyz[keep, 1], z=xyz[keep, 2])
        chunk = sub.point_index // 10_000_000
        pos = sub.groupby(chunk).cumcount()
        want.append(sub[pos % 3 == 0])
    want = pd.concat(want).set_index(["file_id", "point_index"]).sort_index()
    points, report = write_jobs.reproject_shift_thin_write(spark, folder(sf), out_dir=os.path.join(scratch, f"b-{sf}"))
    got = frame(points).set_index(["file_id", "point_index"]).sort_index()
    assert got.index.equals(want.index)
    assert np.max(np.abs(got[["x", "y", "z"]].to_numpy() - want[["x", "y", "z"]].to_numpy())) < 1e-3
    rep = frame(report).set_index("file_id")
    written = rep[rep.status == "written"]
    assert written.output_points.sum() == len(want)
    skipped = rep[rep.status == "skipped_crs"].index
    assert all(files["ncrs"].get(f) not in SUPPORTED for f in skipped)


def test_las_write_statuses_counts_and_bounds(spark, sf, scratch):
    pts, files = distinct(sf), latest(sf)
    got = frame(write_jobs.las_write_job(spark, folder(sf), out_dir=os.path.join(scratch, f"w-{sf}"))).set_index("file_id")
    for fid, grp in pts.groupby("file_id"):
        row = got.loc[fid]
        h = files.loc[fid] if fid in files.index else None
        def axis(name, a, default):
            v = None if h is None else h[f"{name}_{a}"]
            return default if v is None or pd.isna(v) or (name == "scale" and v == 0) else v

        scale = [axis("scale", a, 0.01) for a in "xyz"]
        offset = [axis("offset", a, 0.0) for a in "xyz"]
        xyz = grp[["x", "y", "z"]].to_numpy()
        good = np.isfinite(xyz).all(axis=1)
        ints = np.rint((xyz[good] - offset) / scale)
        assert row.quarantined == (~good).sum()
        if ((ints < -(2**31)) | (ints > 2**31 - 1)).any():
            assert row.status == "rejected"
            continue
        assert row.status == "written" and row.point_count == good.sum()
        if good.any():
            dec = ints * scale + offset
            assert abs(row.min_x - dec[:, 0].min()) < 1e-6 and abs(row.max_z - dec[:, 2].max()) < 1e-6


def test_translate_write_points_and_counts(spark, sf, scratch):
    pts = distinct(sf)
    points, report = write_jobs.translate_write(spark, folder(sf), out_dir=os.path.join(scratch, f"t-{sf}"))
    got = frame(points)
    moved = pts[["x", "y", "z"]].to_numpy() + [2.0, 1.0, 4.0]
    good = np.isfinite(moved).all(axis=1)
    assert len(got) == good.sum()
    rep = frame(report)
    assert (rep.input_points == rep.output_points + rep.quarantined).all()
    back = got.sort_values(["file_id", "point_index"])[["x", "y", "z"]].to_numpy() - [2.0, 1.0, 4.0]
    assert np.max(np.abs(back - pts[good][["x", "y", "z"]].to_numpy())) < 1e-6


def test_merge_and_retile_cover_the_same_points(spark, sf, scratch):
    pts, files = distinct(sf), latest(sf)
    xs = []
    for fid, grp in pts.groupby("file_id"):
        crs = files["ncrs"].get(fid)
        if crs in SUPPORTED:
            x, y = transform_arrays(crs, "epsg:26911", grp.x.to_numpy(), grp.y.to_numpy())
            xs.append(np.column_stack([x, y, grp.z.to_numpy()]))
    allxyz = np.concatenate(xs)
    allxyz = allxyz[np.isfinite(allxyz).all(axis=1)]
    merged = frame(write_jobs.merge_files_single_las_job(spark, folder(sf), out_dir=os.path.join(scratch, f"m-{sf}")))
    assert merged.point_count[0] == len(allxyz)
    assert abs(merged.min_x[0] - allxyz[:, 0].min()) < 0.006 and abs(merged.max_y[0] - allxyz[:, 1].max()) < 0.006
    tiles = frame(write_jobs.retile_write_job(spark, folder(sf), out_dir=os.path.join(scratch, f"r-{sf}")))
    assert tiles.points.sum() == len(allxyz)
    keys = pd.Series(list(zip(np.floor(allxyz[:, 0] / 1000).astype(int), np.floor(allxyz[:, 1] / 1000).astype(int))))
    assert len(tiles) == keys.nunique()


def test_box_clipping_matches_all_pairs(spark, sf):
    pts, files = distinct(sf), latest(sf)
    grid = [f for f in files.index if files.ncrs.get(f) in ("epsg:26911", "epsg:32611")]
    pts = pts[pts.file_id.isin(grid) & ~(pts.x_null | pts.y_null | pts.z_null)]
    boxes = load(sf, "clip_boxes")
    want = set()
    for b in boxes.itertuples():
        m = np.ones(len(pts), dtype=bool)
        for a in "xyz":
            lo, hi = getattr(b, f"min_{a}"), getattr(b, f"max_{a}")
            v = pts[a].to_numpy()
            m &= ~np.isnan(v)
            if not pd.isna(lo):
                m &= v >= lo
            if not pd.isna(hi):
                m &= v <= hi
        want |= {(b.box_id, f, p) for f, p in zip(pts.file_id[m], pts.point_index[m])}
    got = {(r.box_id, r.file_id, r.point_index) for r in box_jobs.clip_to_boxes_job(spark, folder(sf)).collect()}
    assert got == want
    counts = {r.box_id: r.points for r in box_jobs.box_point_counts_job(spark, folder(sf)).collect()}
    assert len(counts) == len(boxes) and sum(counts.values()) == len(want)


def _tokens(stages):
    return [] if stages is None or not stages.strip() else stages.split()


def _number(a, allow_inf=False):
    import re

    if allow_inf and a.lower() in ("inf", "-inf"):
        return True
    return re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", a) is not None


def _valid(tok):
    name, eq, rest = tok.partition("=")
    name = name.lower()
    args = [a.strip() for a in rest.split(",")] if eq else []
    if name in ("translate", "scale"):
        return len(args) <= 3 and all(_number(a) for a in args)
    if name == "filter":
        return len(args) <= 6 and all(_number(a, True) for a in args)
    if name == "decimate":
        return len(args) == 1 and _number(args[0]) and float(args[0]) >= 1 and float(args[0]).is_integer()
    if name == "reproject":
        return len(args) == 2 and all(a.lower() in SUPPORTED for a in args)
    return False


def _run_plan(xyz, tokens):
    """A plain loop over the stages of one chunk."""
    keep = list(range(len(xyz)))
    pts = {i: list(xyz[i]) for i in keep}
    for tok in tokens:
        name, eq, rest = tok.partition("=")
        name = name.lower()
        args = [a.strip() for a in rest.split(",")] if eq else []
        if name == "translate":
            for i in keep:
                for k, a in enumerate(args):
                    pts[i][k] += float(a)
        elif name == "scale":
            for i in keep:
                for k, a in enumerate(args):
                    pts[i][k] *= float(a)
        elif name == "filter":
            b = [float(a) for a in args] + [-math.inf] * 3 + [math.inf] * 3
            b = b[:len(args)] + [-math.inf, -math.inf, -math.inf, math.inf, math.inf, math.inf][len(args):]
            keep = [i for i in keep if all(b[k] <= pts[i][k] <= b[k + 3] for k in range(3))]
        elif name == "decimate":
            keep = keep[:: int(float(args[0]))]
        elif name == "reproject":
            if keep:
                arr = np.array([pts[i] for i in keep])
                x, y = transform_arrays(args[0], args[1], arr[:, 0], arr[:, 1])
                for j, i in enumerate(keep):
                    pts[i][0], pts[i][1] = x[j], y[j]
    return [pts[i] for i in keep]


def test_thin_to_target_count(spark, sf):
    pts = distinct(sf)
    got = {r.file_id: (r.points, r.step, r.kept) for r in point_jobs.thin_to_target_count_job(spark, folder(sf), target=1000).collect()}
    for fid, grp in pts.groupby("file_id"):
        sizes = grp.groupby(grp.point_index // 1_000_000).size().to_numpy()
        n = 1
        while ((sizes + n - 1) // n).sum() > 1000:
            n += 1
        assert got[fid] == (len(grp), n, int(((sizes + n - 1) // n).sum()))


def test_sigma_clip_noise(spark, sf):
    pts = distinct(sf)
    pts = pts[~pts.z.isna()]
    want = {}
    for (fid, _), grp in pts.groupby([pts.file_id, pts.point_index // 10_000]):
        z = grp.z.to_numpy()
        alive = np.ones(len(z), dtype=bool)
        r = 0
        while True:
            r += 1
            m, s = z[alive].mean(), z[alive].std()
            out = alive & (np.abs(z - m) > 3 * s)
            if not out.any():
                break
            for p in grp.point_index.to_numpy()[out]:
                want[(fid, p)] = r
            alive &= ~out
    got = {(r.file_id, r.point_index): r.round for r in point_jobs.sigma_clip_noise_job(spark, folder(sf)).collect()}
    assert got == want


def test_estimates_within_stated_error(spark, sf):
    pts = distinct(sf)
    pcts = {r.file_id: r for r in estimate_jobs.approx_height_percentiles_job(spark, folder(sf)).collect()}
    for fid, grp in pts[~pts.z.isna()].groupby("file_id"):
        z = np.sort(grp.z.to_numpy())
        n = len(z)
        row = pcts[fid]
        assert row.points == n
        for q, v in ((0.05, row.z_p05), (0.5, row.z_p50), (0.95, row.z_p95)):
            rank = math.ceil(q * n)
            lo, hi = np.searchsorted(z, v, "left") + 1, np.searchsorted(z, v, "right")
            assert lo - 0.01 * n - 1 <= rank <= hi + 0.01 * n + 1
    pos = {r.file_id: r for r in estimate_jobs.approx_distinct_positions_job(spark, folder(sf)).collect()}
    ok = pts[~(pts.x.isna() | pts.y.isna())]
    for fid, grp in ok.groupby("file_id"):
        exact = len(set(zip(grp.x, grp.y)))
        assert abs(pos[fid].positions - exact) <= 0.05 * exact and pos[fid].positions <= pos[fid].points


def test_written_headers_read_back(spark, scratch):
    out = os.path.join(scratch, "hdr")
    write_jobs.las_write_job(spark, folder("sf0.01"), out_dir=out)
    heads = read_las_headers(spark, out).collect()
    assert heads and all(h.error is None for h in heads)


def test_benchmark_files_hold_the_points_in_order(spark, scratch):
    from pointframe.sources.las import read_las

    out = os.path.join(scratch, "bench-files")
    points, _ = write_jobs.reproject_shift_thin_write(spark, folder("odd"), out_dir=out)
    pts = frame(points).sort_values(["file_id", "point_index"])
    back = frame(read_las(spark, out))
    back["file_id"] = back.path.str.extract(r"(\d+)\.las$")[0].astype("int64")
    for fid, grp in pts.groupby("file_id"):
        src = grp[["x", "y", "z"]].to_numpy()
        src = src[np.isfinite(src).all(axis=1)]
        got = back[back.file_id == fid].sort_values("point_id")[["x", "y", "z"]].to_numpy()
        assert len(src) == len(got)
        assert np.max(np.abs(src - got)) <= 5e-4 + 1e-9
