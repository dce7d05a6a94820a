"""Point-cloud operators: plain functions from DataFrame to DataFrame.

A cloud is an ordinary DataFrame with one row per point.  Coordinates are the
double columns ``x``, ``y`` and ``z``; a cloud's order is explicit in its key
columns (by default ``file_id`` and ``point_index``), and chunks are a column
(``chunk_id``) rather than a Spark partition, because several operators are
defined per chunk: decimation restarts in every chunk, chunk previews count
chunks, and chunk functions see one whole chunk at a time.

Every operator here is built from Spark expressions, windows and grouped
functions, so operators chain with ``df.transform`` and mix freely with SQL.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from ..sources.tables import check_chunk_size, chunk_of, dealt

XYZ = ("x", "y", "z")
_ARROW = {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(), T.DoubleType: pa.float64()}
_KEY_ARROW = {**_ARROW, T.BooleanType: pa.bool_()}
CHUNK_KEY = ("file_id", "chunk_id")
ORDER = "point_index"

_INF = float("inf")


def from_table(
    df: DataFrame,
    points_per_chunk: int = 1_000_000,
    id_col: str = "point_index",
    group_cols: Sequence[str] = ("file_id",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Turn a table of points into a chunked cloud.

    ``id_col`` must be a unique, 0-based integer position within each group
    (file).  The result has ``point_id`` (the position) and
    ``chunk_id = point_id div points_per_chunk``.  Chunks are fixed by
    position, never rebalanced: where positions are missing a chunk is short.
    """
    check_chunk_size(points_per_chunk)
    return df.select(
        *group_cols,
        F.col(id_col).cast("long").alias("point_id"),
        chunk_of(id_col, points_per_chunk).cast("long").alias("chunk_id"),
        *[F.col(c).cast("double").alias(c) for c in XYZ],
        *keep,
    )


def from_array(spark, array, points_per_chunk: int = 1_000_000, file_id: int = 0) -> DataFrame:
    """A chunked cloud from an in-memory (n, 3) array of x, y, z.

    The array is distributed once with ``createDataFrame``; positions are
    the row numbers, so chunks are consecutive runs of rows.
    """
    check_chunk_size(points_per_chunk)
    arr = np.asarray(array, dtype=np.float64)
    if arr.ndim != 2 or arr.shape[1] != 3:
        raise ValueError(f"expected an (n, 3) array, got shape {arr.shape}")
    table = pa.table(
        {
            "file_id": pa.array(np.full(len(arr), file_id, dtype=np.int64)),
            "point_index": pa.array(np.arange(len(arr), dtype=np.int64)),
            "x": pa.array(arr[:, 0]), "y": pa.array(arr[:, 1]), "z": pa.array(arr[:, 2]),
        }
    )
    df = spark.createDataFrame(table.to_pandas()) if len(arr) else spark.createDataFrame(
        [], "file_id long, point_index long, x double, y double, z double"
    )
    return df.withColumn("chunk_id", chunk_of("point_index", points_per_chunk))


def count_points(df: DataFrame) -> int:
    """Number of points in a cloud."""
    return df.count()


def _bound(value, name: str) -> float:
    v = float(value)
    if math.isnan(v):
        raise ValueError(f"{name} must not be NaN")
    return v


def box_condition(
    min_x=-_INF, min_y=-_INF, min_z=-_INF, max_x=_INF, max_y=_INF, max_z=_INF
) -> Column:
    """The closed-box test on x, y and z, with all six comparisons made.

    Spark orders NaN above every number, so ``NaN >= lo`` holds but
    ``NaN <= hi`` does not: emitting both ends on every axis drops NaN on any
    axis even when that axis is unbounded, while infinities compare as
    numbers.  A null coordinate makes the test null, which a filter drops.
    """
    lo = dict(x=_bound(min_x, "min_x"), y=_bound(min_y, "min_y"), z=_bound(min_z, "min_z"))
    hi = dict(x=_bound(max_x, "max_x"), y=_bound(max_y, "max_y"), z=_bound(max_z, "max_z"))
    cond = None
    for a in XYZ:
        term = (F.col(a) >= F.lit(lo[a])) & (F.col(a) <= F.lit(hi[a]))
        cond = term if cond is None else cond & term
    return cond


def filter_box(
    df: DataFrame, min_x=-_INF, min_y=-_INF, min_z=-_INF, max_x=_INF, max_y=_INF, max_z=_INF
) -> DataFrame:
    """Keep the points inside a closed, axis-aligned box (bounds inclusive)."""
    return df.where(box_condition(min_x, min_y, min_z, max_x, max_y, max_z))


def translate(df: DataFrame, x=None, y=None, z=None) -> DataFrame:
    """Add a constant to each given axis; an axis given no shift is untouched."""
    shifts = {a: float(v) for a, v in zip(XYZ, (x, y, z)) if v is not None}
    return df.withColumns({a: F.col(a) + F.lit(v) for a, v in shifts.items()}) if shifts else df


def scale(df: DataFrame, x=None, y=None, z=None) -> DataFrame:
    """Multiply each given axis by a constant, about the origin."""
    factors = {a: float(v) for a, v in zip(XYZ, (x, y, z)) if v is not None}
    return df.withColumns({a: F.col(a) * F.lit(v) for a, v in factors.items()}) if factors else df


def _check_step(n) -> int:
    if isinstance(n, bool) or not isinstance(n, (int, np.integer)):
        if isinstance(n, float) and n.is_integer():
            n = int(n)
        else:
            raise TypeError(f"decimation step must be an integer, got {n!r}")
    if n < 1:
        raise ValueError(f"decimation step must be at least 1, got {n}")
    return int(n)


def chunk_position(chunk_cols: Sequence[str] = CHUNK_KEY, order: str = ORDER) -> Column:
    """0-based position of a row within its chunk, in ``order``."""
    w = Window.partitionBy(*chunk_cols).orderBy(order)
    return F.row_number().over(w) - F.lit(1)


def decimate(
    df: DataFrame, n: int, chunk_cols: Sequence[str] = CHUNK_KEY, order: str = ORDER, run_col: str | None = None
) -> DataFrame:
    """Keep positions 0, n, 2n, ... of every chunk as it stands.

    The stride restarts in each chunk and counts only the rows present, so a
    chunk of m rows keeps ceil(m / n).  A chunk holds at most
    ``points_per_chunk`` rows, which bounds every window partition.

    For chunks too large for one task, ``run_col`` names a column that cuts
    them into runs, numbered in ``order``.  The rows of each run are counted
    first, so that a window covers a single run; ``df`` is computed twice.
    """
    n = _check_step(n)
    if n == 1:
        return df
    if run_col:
        run = [*chunk_cols, run_col]
        before = Window.partitionBy(*chunk_cols).orderBy(run_col).rowsBetween(Window.unboundedPreceding, -1)
        counts = materialize(df.groupBy(*run).agg(F.count(F.lit(1)).alias("_n")))
        firsts = counts.select(
            *[F.col(c).alias(f"_of_{c}") for c in run], F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")
        )
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in run])
        spread = dealt(df, *run, rows=counts.agg(F.sum("_n")).first()[0] or 0)
        placed = spread.join(F.broadcast(firsts), same).withColumn("_pos", F.col("_first") + chunk_position(run, order))
        return placed.where(F.col("_pos") % F.lit(n) == 0).select(*df.columns)
    return (
        df.withColumn("_pos", chunk_position(chunk_cols, order))
        .where(F.col("_pos") % F.lit(n) == 0)
        .drop("_pos")
    )


def take_chunks(df: DataFrame, n: int = 2, chunk_col: str = "chunk_id") -> DataFrame:
    """The first n chunks by number; chunks a filter emptied still count."""
    if isinstance(n, bool) or not isinstance(n, int) or n < 0:
        raise ValueError(f"number of chunks must be a non-negative integer, got {n!r}")
    return df.where(F.col(chunk_col) < F.lit(n))


def head_points(
    df: DataFrame, n: int = 100, group_cols: Sequence[str] = ("file_id",), order: str = ORDER,
    rank_col: str = "rank",
) -> DataFrame:
    """The first n points of each group in source order (not a sample).

    A row-number filter lets Spark insert a per-partition group limit before
    the shuffle, so at most n rows of each group leave every map task, however
    large the group.
    """
    if isinstance(n, bool) or not isinstance(n, int) or n < 0:
        raise ValueError(f"n must be a non-negative integer, got {n!r}")
    w = Window.partitionBy(*group_cols).orderBy(order)
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= F.lit(n))
        .withColumn(rank_col, (F.col("_rn") - 1).cast("int"))
        .drop("_rn")
    )


def to_numpy(df: DataFrame, order: Sequence[str] = ("file_id", ORDER), max_rows: int | None = None) -> np.ndarray:
    """Collect the cloud in source order as an (N, 3) float64 array.

    This brings every point to the driver, so it is meant for previews and
    small results; ``max_rows`` guards against exhausting the driver.
    """
    ordered = df.select(*order, *XYZ).orderBy(*order)
    if max_rows is not None:
        n = ordered.limit(max_rows + 1).count()
        if n > max_rows:
            raise ValueError(f"cloud has more than {max_rows} points; refusing to collect")
    table = ordered.toArrow()
    if table.num_rows == 0:
        return np.empty((0, 3), dtype=np.float64)
    return np.column_stack([table.column(a).to_numpy(zero_copy_only=False).astype(np.float64) for a in XYZ])


def split(df: DataFrame, key: Column, keys: Iterable, branch_col: str = "branch") -> DataFrame:
    """Label every point with the branch its key names, dropping other keys.

    Points whose key is not requested (or is null) are dropped silently.  The
    result is one DataFrame with a ``branch`` column, so all branches can be
    written in one pass with ``partitionBy``; :func:`branches` gives one
    DataFrame per key.
    """
    keys = list(keys)
    return df.withColumn(branch_col, key).where(F.col(branch_col).isin(keys))


def branches(labelled: DataFrame, keys: Iterable, branch_col: str = "branch") -> dict:
    """One DataFrame per requested key; a key without points gives an empty one."""
    return {k: labelled.where(F.col(branch_col) == F.lit(k)) for k in keys}


def _null_mask(f, f_args, f_kwargs, isnull: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Which output cells come from null inputs.

    Nulls enter ``f`` as NaN.  To tell them from real NaN afterwards, ``f`` is
    also applied to the 0/1 null indicators and to zeros: an output cell is
    null when it is NaN and depends on a null input, so nulls move with their
    values (a swap moves them, a shift keeps them in place).  Where ``f``
    changes the number of rows, NaN stays NaN.
    """
    if len(out) != len(isnull) or not isnull.any():
        return np.zeros(out.shape, dtype=bool)
    ind = isnull.astype(np.float64)
    hit = np.asarray(f(ind, *f_args, **f_kwargs), dtype=np.float64)
    base = np.asarray(f(np.zeros_like(ind), *f_args, **f_kwargs), dtype=np.float64)
    return np.isnan(out) & (hit != base)


def _from_arrow(columns) -> tuple[np.ndarray, np.ndarray]:
    """(values with NaN for nulls, null flags) of Arrow double columns."""
    vals = np.column_stack([pc.fill_null(c, np.nan).to_numpy(zero_copy_only=False) for c in columns]).astype(np.float64)
    isnull = np.column_stack([c.is_null().to_numpy(zero_copy_only=False) for c in columns])
    return vals.copy(), isnull


def _to_arrow(values: np.ndarray, mask: np.ndarray) -> pa.Array:
    return pa.array(values, type=pa.float64(), mask=mask)


def map_points(df: DataFrame, f: Callable, f_args=(), f_kwargs=None, cols: Sequence[str] = XYZ) -> DataFrame:
    """Apply a pointwise array function to every point.

    ``f`` takes an (m, 3) float64 array and returns an array of the same
    shape: one output row per input row.  It runs on Arrow batches inside
    each partition, so ids and every other column stay in place and no
    shuffle is needed.  NaN stays NaN, and nulls move with their values
    (see ``_null_mask``).
    """
    f_kwargs = f_kwargs or {}
    names = list(df.columns)

    def run(batches):
        for batch in batches:
            vals, isnull = _from_arrow([batch.column(c) for c in cols])
            out = np.asarray(f(vals, *f_args, **f_kwargs), dtype=np.float64)
            if out.shape != vals.shape:
                raise ValueError(f"pointwise function must return shape {vals.shape}, got {out.shape}")
            mask = _null_mask(f, f_args, f_kwargs, isnull, out)
            arrays = [batch.column(n) for n in names]
            for i, c in enumerate(cols):
                arrays[names.index(c)] = _to_arrow(out[:, i], mask[:, i])
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.mapInArrow(run, df.schema)


def map_chunks(
    df: DataFrame,
    f: Callable,
    f_args=(),
    f_kwargs=None,
    chunk_cols: Sequence[str] = CHUNK_KEY,
    order: str = ORDER,
    cols: Sequence[str] = XYZ,
    out_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Replace each whole chunk by ``f(chunk_array, *f_args, **f_kwargs)``.

    Every chunk is gathered into one group (one shuffle on the chunk key),
    sorted by ``order`` and passed as a writable (m, 3) float64 array with NaN
    for missing values.  ``f`` may change the number of rows, so the output
    rows carry no source identity: each gets ``pos``, its 0-based position in
    the returned array.  A chunk holds at most ``points_per_chunk`` rows, which
    bounds the memory of every group.  ``out_cols`` names the columns of the
    returned array where they are not those given to ``f``.
    """
    f_kwargs, out_cols = f_kwargs or {}, out_cols or cols
    key_fields = [df.schema[c] for c in chunk_cols]
    out_schema = T.StructType(
        [T.StructField(k.name, k.dataType) for k in key_fields]
        + [T.StructField("pos", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in out_cols]
    )

    def _apply(table: pa.Table) -> pa.Table:
        table = table.sort_by(order)
        vals, isnull = _from_arrow([table.column(c).combine_chunks() for c in cols])
        out = np.asarray(f(vals, *f_args, **f_kwargs), dtype=np.float64)
        if out.ndim != 2 or out.shape[1] != len(out_cols):
            raise ValueError(f"chunk function must return an (m, {len(out_cols)}) array, got {out.shape}")
        m = out.shape[0]
        mask = _null_mask(f, f_args, f_kwargs, isnull, out)
        arrays = [pa.repeat(table.column(k.name)[0], m).cast(_ARROW[type(k.dataType)]) for k in key_fields]
        arrays.append(pa.array(np.arange(m, dtype=np.int64)))
        arrays += [_to_arrow(out[:, i], mask[:, i]) for i in range(len(out_cols))]
        return pa.Table.from_arrays(arrays, names=out_schema.fieldNames())

    return df.select(*chunk_cols, order, *cols).groupBy(*chunk_cols).applyInArrow(_apply, out_schema)


def split_chunks(
    df: DataFrame,
    f: Callable,
    keys: Sequence,
    f_args=(),
    f_kwargs=None,
    chunk_cols: Sequence[str] = CHUNK_KEY,
    order: str = ORDER,
    cols: Sequence[str] = XYZ,
    branch_col: str = "branch",
) -> DataFrame:
    """Label every point with the branch that a function of its whole chunk names.

    ``f(chunk_array, *f_args, **f_kwargs)`` gets ``cols`` of a chunk in ``order``, with NaN for missing values, and
    returns one key for each point, or None.  Points whose key is not among ``keys`` (all strings, all integers or all
    booleans) are dropped.  All columns stay; see :func:`branches` for one DataFrame per key.
    """
    f_kwargs, keys = f_kwargs or {}, list(keys)
    kind = {bool: T.BooleanType(), int: T.LongType()}.get(type(keys[0]) if keys else str, T.StringType())
    kept = [c for c in df.columns if c != branch_col]
    schema = T.StructType([T.StructField(branch_col, kind), *(df.schema[c] for c in kept)])

    def _apply(table: pa.Table) -> pa.Table:
        table = table.sort_by(order)
        vals, _ = _from_arrow([table.column(c).combine_chunks() for c in cols])
        named = [k.item() if isinstance(k, np.generic) else k for k in f(vals, *f_args, **f_kwargs)]
        if len(named) != table.num_rows:
            raise ValueError(f"split function must return {table.num_rows} keys, got {len(named)}")
        known = [k if k in keys else None for k in named]
        labelled = table.select(kept).add_column(0, branch_col, pa.array(known, _KEY_ARROW[type(kind)]))
        return labelled.filter(pc.is_valid(labelled.column(0)))

    return df.groupBy(*chunk_cols).applyInArrow(_apply, schema)
