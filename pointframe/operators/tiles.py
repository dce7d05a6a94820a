"""Functions that run tile by tile and also see the points around the tile."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_tiles(
    df: DataFrame, f: Callable, tile: float, border: float, order: Sequence[str], out_cols: Sequence[str],
    f_args=(), f_kwargs=None, cols: Sequence[str] = ("x", "y", "z"), origin: tuple[float, float] = (0.0, 0.0),
) -> DataFrame:
    """``order`` of each point and what ``f`` returns for it, as the double columns ``out_cols``.

    ``f(points, own, *f_args, **f_kwargs)`` gets ``cols`` of a tile's own points and of all others at most ``border``
    beyond its edges, sorted by ``order``, and a mask of the own ones; it returns a row for each own point.  The
    first two of ``cols`` are the position; ``tile`` and ``border`` are in their units, and positions must be finite.
    ``order`` identifies a point.  A task holds one tile and its border.
    """
    f_kwargs = f_kwargs or {}
    home = [F.floor((F.col(c) - o) / tile).alias(f"_own{i}") for i, (c, o) in enumerate(zip(cols, origin))]
    reach = lambda c, o: F.sequence(F.floor((F.col(c) - border - o) / tile), F.floor((F.col(c) + border - o) / tile))
    near = (
        df.select(*dict.fromkeys([*order, *cols]), *home)
        .withColumn("_tile0", F.explode(reach(cols[0], origin[0])))
        .withColumn("_tile1", F.explode(reach(cols[1], origin[1])))
    )
    schema = T.StructType([*(df.schema[c] for c in order), *(T.StructField(c, T.DoubleType()) for c in out_cols)])

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in order])
        value = lambda c: table.column(c).to_numpy().astype(np.float64)
        own = np.logical_and(*(value(f"_own{i}") == value(f"_tile{i}") for i in (0, 1)))
        if not own.any():
            return pa.Table.from_arrays([pa.array([], table.schema.field(c).type) for c in order] + [pa.array([], pa.float64())] * len(out_cols), names=schema.names)
        made = np.asarray(f(np.column_stack([value(c) for c in cols]), own, *f_args, **f_kwargs), dtype=np.float64)
        if made.shape != (own.sum(), len(out_cols)):
            raise ValueError(f"tile function must return shape {(int(own.sum()), len(out_cols))}, got {made.shape}")
        kept = table.select(list(order)).filter(pa.array(own))
        return pa.Table.from_arrays([*kept.columns, *(pa.array(made[:, i]) for i in range(len(out_cols)))], names=schema.names)

    return near.groupBy("_tile0", "_tile1").applyInArrow(run, schema)


def near_pairs(
    points: np.ndarray, asked: np.ndarray, among: np.ndarray, radius: float, at_once: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of pairs (position in ``asked``, row of ``points``) that are at most ``radius`` apart.

    ``asked`` and ``among`` are row numbers.  Points are looked up in cells of the radius, which don't depend on the
    tile, so each asked point meets the others in the same order for any tiles.
    """
    cx, cy = (np.floor(points[:, i] / radius) for i in (0, 1))
    order = among[np.lexsort((cy[among], cx[among]))]
    cell = np.rec.fromarrays([cx[order], cy[order]])
    for step in (-1, 0, 1):  # three columns of cells, in each a run of up to three cells
        first, last = (
            np.searchsorted(cell, np.rec.fromarrays([cx[asked] + step, cy[asked] + end], dtype=cell.dtype), side)
            for end, side in ((-1, "left"), (1, "right"))
        )
        done = np.append(0, np.cumsum(last - first))
        start = 0
        while start < len(asked):
            stop = max(start + 1, int(np.searchsorted(done, done[start] + at_once, "right")) - 1)
            n = (last - first)[start:stop]
            who = np.repeat(np.arange(start, stop), n)
            other = order[np.arange(n.sum()) + np.repeat(first[start:stop] - (done[start:stop] - done[start]), n)]
            near = ((points[other, :2] - points[asked[who], :2]) ** 2).sum(1) <= radius**2
            yield who[near], other[near]
            start = stop


def mean_around(points: np.ndarray, own: np.ndarray, radius: float, at_once: int = 1 << 22) -> np.ndarray:
    """For each own point, the number of points at most ``radius`` away and the mean of their third column.

    If there is a fourth column, only points with 0 there are counted; without any the mean is NaN.
    """
    among = np.flatnonzero(points[:, 3] == 0) if points.shape[1] > 3 else np.arange(len(points))
    asked = np.flatnonzero(own)
    count, total = np.zeros(len(asked)), np.zeros(len(asked))
    for who, other in near_pairs(points, asked, among, radius, at_once):
        count += np.bincount(who, minlength=len(asked))
        total += np.bincount(who, points[other, 2], len(asked))
    return np.column_stack([count, np.divide(total, count, out=np.full(len(asked), np.nan), where=count > 0)])


def highest_around(points: np.ndarray, own: np.ndarray, radius: float, at_once: int = 1 << 22) -> np.ndarray:
    """For each own point, the columns after the third of the highest point at most ``radius`` away, the first if tied."""
    asked = np.flatnonzero(own)
    best = asked.copy()
    for who, other in near_pairs(points, asked, np.arange(len(points)), radius, at_once):
        order = np.lexsort((other, -points[other, 2], who))
        who, leading = np.unique(who[order], return_index=True)
        other = other[order][leading]
        now, new = points[best[who], 2], points[other, 2]
        better = (new > now) | ((new == now) & (other < best[who]))
        best[who[better]] = other[better]
    return points[best, 3:]
