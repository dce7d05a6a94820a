"""Parallel LAS writer: one file per key, written by many tasks at once.

Every output file is a header followed by fixed-length point records, so a
record's byte offset follows from its position in the file.  The writer
therefore

1. quantises each point to the integers it is stored as,
   ``rint((v - offset) / scale)``, and sets aside points with a null or
   non-finite coordinate (they are counted as quarantined);
2. numbers the remaining points of each file in order with the split-safe
   two-level numbering, so one very large file is spread over many tasks;
3. lets every task write its runs of records straight to their offsets in a
   staging copy of the file; a retried or speculative task rewrites the same
   bytes, so the write is idempotent;
4. gathers counts, integer-range violations and bounds from the tasks, and
   only then writes each header and publishes the finished file under its
   target name with an atomic rename.  A file with an integer outside the
   signed 32-bit range is rejected and never published.

All of that is one Spark job over the data (plus one aggregate when offsets
have to be derived from the points).  Staging files live in a folder
that this run creates next to the targets and removes when it is done, so a
failed or stopped job never leaves a partial file under a target name.
The targets must be on a file system that every executor can write with
positional writes (a local disk in local mode, or a shared POSIX mount).
"""

from __future__ import annotations

import math
import os
import shutil
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.numbering import number_globally, number_within
from .las_format import HEADER_SIZE, LasHeader, MIN_RECORD_LENGTH, _geokey_vlr, pack_header
from .las import local_path
from .tables import finite

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1

VERSIONS = frozenset(f"1.{minor}" for minor in HEADER_SIZE)

#: Files that one writing task keeps open at a time.
OPEN_FILES = 64

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("point_count", T.LongType()),
        T.StructField("quarantined", T.LongType()),
    ]
    + [T.StructField(f"{k}_{a}", T.DoubleType()) for a in "xyz" for k in ("min", "max")]
)

_TASK_SCHEMA = T.StructType(
    [
        T.StructField("fidx", T.LongType()),
        T.StructField("written", T.LongType()),
        T.StructField("quarantined", T.LongType()),
        T.StructField("overflow", T.BooleanType()),
    ]
    + [T.StructField(f"{k}_{a}", T.DoubleType()) for a in "xyz" for k in ("min", "max")]
)


def quantize(df: DataFrame, scale_cols=("scale_x", "scale_y", "scale_z"), offset_cols=("offset_x", "offset_y", "offset_z")) -> DataFrame:
    """Add ``ix``, ``iy``, ``iz``: the stored integers, with halves to even.

    A null, NaN or infinite coordinate gives a null integer; a value beyond
    the 64-bit range also gives null, so the cast can never overflow.
    ``storable`` is true when all three integers exist and fit in 32 bits.
    """
    out = {}
    for a, s, o in zip("xyz", scale_cols, offset_cols):
        q = F.rint((F.col(a) - F.col(o)) / F.col(s))
        ok = finite(a) & (F.abs(q) < F.lit(9.0e18))
        out[f"i{a}"] = F.when(ok, q.cast("long"))
    df = df.withColumns(out)
    fits = F.lit(True)
    for a in "xyz":
        c = F.col(f"i{a}")
        fits = fits & c.isNotNull() & c.between(INT32_MIN, INT32_MAX)
    return df.withColumn("storable", fits)


def header_defaults(headers: DataFrame) -> DataFrame:
    """Fill missing header fields: LAS 1.2, format 0, scale 0.01, offset 0."""
    fixes = {
        "version": F.coalesce(F.col("version"), F.lit("1.2")),
        "point_format": F.coalesce(F.col("point_format"), F.lit(0)),
    }
    for a in "xyz":
        s = F.col(f"scale_{a}")
        fixes[f"scale_{a}"] = F.when(s.isNull() | (s == 0) | F.isnan(s), F.lit(0.01)).otherwise(s)
        fixes[f"offset_{a}"] = F.coalesce(F.col(f"offset_{a}"), F.lit(0.0))
    df = headers.withColumns(fixes)
    min_len = F.get(F.array(*[F.lit(v) for v in MIN_RECORD_LENGTH]), F.col("point_format"))
    rec = F.col("record_length") if "record_length" in headers.columns else F.lit(None)
    df = df.withColumn("record_length", F.greatest(F.coalesce(rec.cast("int"), min_len), min_len))
    if "crs" not in df.columns:
        df = df.withColumn("crs", F.lit(None).cast("string"))
    return df


def _data_offset(version: str, crs: str | None) -> int:
    """Where points begin: there is room for a 1.4 header, which a file gets if its count needs it."""
    return max(HEADER_SIZE.values()) + len(_geokey_vlr(crs))


def _writer_task(staging: str):
    """Task function: write runs of consecutive records; report per-file counts and bounds.

    Every row carries its file's index (``_fidx``), the byte offset of the
    file's first record and the record length, so tasks need nothing but the
    staging folder: file ``i`` is ``<staging>/<i>.las``.
    """

    def run(batches):
        stats: dict = {}
        handles: dict = {}
        try:
            for batch in batches:
                _write_batch(batch, staging, stats, handles)
        finally:
            for fd in handles.values():
                os.close(fd)
        rows = []
        for fidx, st in stats.items():
            row = {"fidx": fidx, "written": st["written"], "quarantined": st["quarantined"], "overflow": st["overflow"]}
            for i, a in enumerate("xyz"):
                row[f"min_{a}"] = None if st["lo"] is None else float(st["lo"][i])
                row[f"max_{a}"] = None if st["hi"] is None else float(st["hi"][i])
            rows.append(row)
        yield pa.RecordBatch.from_pylist(rows, schema=_task_arrow_schema())

    return run


def staging_file(staging: str, fidx: int) -> str:
    return os.path.join(staging, f"{int(fidx):09d}.las")


def _write_batch(batch, staging, stats, handles):
    def col(name, fill=None):
        c = batch.column(name)
        return (pc.fill_null(c, fill) if fill is not None else c).to_numpy(zero_copy_only=False)

    fidx = col("_fidx")
    doff, reclen = col("_doff"), col("_reclen")
    good, ovf = col("_good").astype(bool), col("_ovf").astype(bool)
    pos = col("_pos", -1)
    ints = np.column_stack([col(c) for c in ("ix", "iy", "iz")])
    dec = np.column_stack([col(c, np.nan) for c in ("_dx", "_dy", "_dz")])
    records = batch.column("record") if "record" in batch.schema.names else None
    order = np.lexsort((pos, fidx))
    f_sorted = fidx[order]
    starts = np.flatnonzero(np.r_[True, f_sorted[1:] != f_sorted[:-1]])
    ends = np.r_[starts[1:], len(order)]
    for a, b in zip(starts, ends):
        rows = order[a:b]
        key = int(f_sorted[a])
        st = stats.setdefault(key, {"written": 0, "quarantined": 0, "overflow": False, "lo": None, "hi": None})
        g = rows[good[rows]]
        st["quarantined"] += len(rows) - len(g)
        if len(g) == 0:
            continue
        if ovf[g].any():
            st["overflow"] = True
        lo, hi = dec[g].min(axis=0), dec[g].max(axis=0)
        st["lo"] = lo if st["lo"] is None else np.minimum(st["lo"], lo)
        st["hi"] = hi if st["hi"] is None else np.maximum(st["hi"], hi)
        st["written"] += len(g)
        if st["overflow"]:
            continue
        data_offset, size = int(doff[g[0]]), int(reclen[g[0]])
        fd = handles.get(key)
        if fd is None:
            if len(handles) >= OPEN_FILES:
                os.close(handles.pop(next(iter(handles))))
            fd = handles[key] = os.open(staging_file(staging, key), os.O_RDWR | os.O_CREAT, 0o644)
        p = pos[g]
        # Runs of consecutive positions are written with one call each.
        breaks = np.flatnonzero(np.diff(p) != 1) + 1
        for run in np.split(np.arange(len(g)), breaks):
            if records is None:
                rec = np.zeros((len(run), size), dtype=np.uint8)
            else:
                rec = np.frombuffer(b"".join(records.take(pa.array(g[run])).to_pylist()), np.uint8).reshape(len(run), size).copy()
            rec[:, :12] = ints[g[run]].astype("<i4").view(np.uint8).reshape(len(run), 12)
            os.pwrite(fd, rec.tobytes(), data_offset + int(p[run[0]]) * size)


def _task_arrow_schema():
    fields = [pa.field("fidx", pa.int64()), pa.field("written", pa.int64()), pa.field("quarantined", pa.int64()),
              pa.field("overflow", pa.bool_())]
    fields += [pa.field(f"{k}_{a}", pa.float64()) for a in "xyz" for k in ("min", "max")]
    return pa.schema(fields)


def write_las_files(
    spark: SparkSession,
    points: DataFrame,
    headers: DataFrame,
    out_dir: str,
    key_col: str = "file_id",
    order_col: str | Sequence[str] = "point_index",
    overwrite: bool = False,
    on_exists: str = "error",
    bucket_size: int = 1 << 20,
    position_col: str | None = None,
    publish_order: Sequence[str] | None = None,
    cache_input: bool = True,
    derive_offsets: bool = True,
) -> list[dict]:
    """Write each key's points to its own uncompressed LAS file.

    ``points`` holds ``key_col``, ``order_col`` and ``x``, ``y``, ``z``.  With a binary
    column ``record``, of the file's record length, the other attributes are
    taken from there; without it they are zero.
    ``headers`` holds one row per key with ``target`` (a path relative to
    ``out_dir``) and optionally ``version``, ``point_format``,
    ``record_length``, ``scale_*``, ``offset_*`` and ``crs``.  Returns one
    result per header row: status ``written``, ``rejected`` (a stored integer
    would not fit in 32 bits, or there is no such version or point format;
    nothing is published) or ``target_exists``
    (with ``on_exists="skip"``), the number of points written, the number
    quarantined and the bounds of the stored coordinates.

    Records are written in ``order_col`` order within each key, or at
    ``position_col`` (a dense 0-based position per key) when given.  A header
    row whose offsets are null gets offsets from the data: each axis's
    minimum over the key's finite points, rounded down to a whole multiple of
    1000 scale steps, or 0 if ``derive_offsets`` is False.  A boolean ``overwrite`` column in ``headers``
    overrides the argument per file; ``publish_order`` orders publication
    when several keys share a target, so the last one wins.  Set
    ``cache_input`` to False when ``points`` is already cached.

    An existing target raises ``FileExistsError`` unless ``overwrite`` is set
    (or is reported when ``on_exists="skip"``); the check happens before any
    point is read, and again right before publishing.
    """
    offsets = [f"offset_{a}" for a in "xyz"]
    optional = {"version": "string", "point_format": "int", **{f"scale_{a}": "double" for a in "xyz"}, **dict.fromkeys(offsets, "double")}
    given = headers.withColumns({c: F.lit(None).cast(t) for c, t in optional.items() if c not in headers.columns})
    hdr = header_defaults(given.withColumns({f"_given_{c}": F.col(c) for c in offsets}))
    hdr = hdr.withColumn("_key", F.col(key_col).cast("string"))
    if publish_order:
        hdr = hdr.orderBy(*publish_order)
    meta = [r.asDict() for r in hdr.collect()]
    if derive_offsets:
        _derive_offsets(points, key_col, meta)
    staging = os.path.join(out_dir, f"_staging-{uuid.uuid4().hex}")
    by_key = {}
    results = {}
    for r in meta:
        target = os.path.join(out_dir, r["target"])
        r["_target"] = target
        r["_overwrite"] = bool(r["overwrite"]) if r.get("overwrite") is not None else overwrite
        if r["version"] not in VERSIONS or not 0 <= r["point_format"] < len(MIN_RECORD_LENGTH):
            results[r["_key"]] = _result(r, "rejected", 0)
            continue
        if os.path.exists(target) and not r["_overwrite"]:
            if on_exists == "skip":
                results[r["_key"]] = _result(r, "target_exists")
                continue
            raise FileExistsError(f"target already exists (set overwrite to replace it): {target}")
        r["_fidx"] = len(by_key)
        r["_staging"] = staging_file(staging, r["_fidx"])
        r["_data_offset"] = _data_offset(r["version"], r["crs"])
        by_key[r["_key"]] = r
    os.makedirs(staging, exist_ok=True)
    try:
        if by_key:
            _write_records(spark, points, by_key, key_col, order_col, bucket_size, position_col, cache_input, staging)
        # Publishing is a header write, a flush and a rename per file: I/O
        # bound, so files are published concurrently, in order per target.
        by_target: dict = {}
        for r in by_key.values():
            by_target.setdefault(r["_target"], []).append(r)
        with ThreadPoolExecutor(max_workers=16) as pool:
            list(pool.map(lambda rs: [_publish(r, results, r["_overwrite"]) for r in rs], by_target.values()))
    finally:
        shutil.rmtree(staging, ignore_errors=True)
    return [results[r["_key"]] for r in meta]


def _derive_offsets(points: DataFrame, key_col: str, meta: list[dict]) -> None:
    """Fill offsets the headers left null from each key's minimum over its finite points.

    One aggregate over the points, for the keys that need it; the result is
    one row per such key.
    """
    need = [r for r in meta if any(r[f"_given_offset_{a}"] is None for a in "xyz")]
    if not need:
        return
    wanted = points.sparkSession.createDataFrame([(r["_key"],) for r in need], "_key string")
    mins = (
        points.where(finite("x", "y", "z"))
        .select(F.col(key_col).cast("string").alias("_key"), "x", "y", "z")
        .join(F.broadcast(wanted), "_key", "left_semi")
        .groupBy("_key")
        .agg(*[F.min(a).alias(a) for a in "xyz"])
        .collect()
    )
    lows = {m["_key"]: m for m in mins}
    for r in need:
        low = lows.get(r["_key"])
        for a in "xyz":
            if r[f"_given_offset_{a}"] is None:
                step = r[f"scale_{a}"] * 1000
                r[f"offset_{a}"] = math.floor(low[a] / step) * step if low is not None else 0.0


def _write_records(spark, points, by_key, key_col, order_col, bucket_size, position_col, cache_input, staging):
    cols = ["_key"] + [f"{k}_{a}" for k in ("scale", "offset") for a in "xyz"]
    # One row per file to write.  It comes from here, so its size is no reason to shuffle the points.
    hdr = spark.createDataFrame(
        [(*[r[c] for c in cols], r["_fidx"], int(r["_data_offset"]), int(r["record_length"])) for r in by_key.values()],
        "_key string, " + ", ".join(f"{c} double" for c in cols[1:]) + ", _fidx long, _doff long, _reclen int",
    )
    order_cols = [order_col] if isinstance(order_col, str) else list(order_col)
    whole = [c for c in points.columns if c == "record"]
    carry = [*([position_col] if position_col else order_cols), *whole]
    q = (
        points.select(F.col(key_col).cast("string").alias("_key"), *carry, "x", "y", "z")
        .join(F.broadcast(hdr), "_key")
        .transform(quantize)
        .withColumn("_good", finite("x", "y", "z"))
        .withColumn("_ovf", ~F.col("storable"))
        .withColumns({f"i{a}": F.coalesce(F.col(f"i{a}"), F.lit(0).cast("long")) for a in "xyz"})
        .withColumns({f"_d{a}": F.col(f"i{a}") * F.col(f"scale_{a}") + F.col(f"offset_{a}") for a in "xyz"})
    )
    keep = ["_fidx", "_doff", "_reclen", "_good", "_ovf", "ix", "iy", "iz", "_dx", "_dy", "_dz", "_pos", *whole]
    # Rows to be numbered are read twice (bucket counts, then numbering), so
    # keep them unless the input is cached already.
    if cache_input and not position_col:
        q = q.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if position_col:
            rows = q.withColumn("_pos", F.when(F.col("_good"), F.col(position_col)))
        else:
            # Quarantined rows sort after every storable row of their file, so
            # storable rows get positions 0..n-1; the writer skips the others.
            ranked = q.withColumn("_bad", (~F.col("_good")).cast("int"))
            rows = number_within(ranked, ["_fidx"], ["_bad", *order_cols], out="_pos", bucket_size=bucket_size)
        _run_writer(rows.select(*keep), staging, by_key)
    finally:
        q.unpersist()


def _run_writer(rows: DataFrame, staging: str, by_key: dict) -> None:
    per_task = rows.mapInArrow(_writer_task(staging), _TASK_SCHEMA)
    agg = per_task.groupBy("fidx").agg(
        F.sum("written").alias("written"),
        F.sum("quarantined").alias("quarantined"),
        F.max("overflow").alias("overflow"),
        *[F.min(f"min_{a}").alias(f"min_{a}") for a in "xyz"],
        *[F.max(f"max_{a}").alias(f"max_{a}") for a in "xyz"],
    )
    keys = {r["_fidx"]: k for k, r in by_key.items()}
    for row in agg.collect():
        by_key[keys[row["fidx"]]]["_stats"] = row.asDict()


def _result(r, status, count=None, quarantined=None, bounds=None):
    out = {"key": r["_key"], "target": r["_target"], "status": status, "point_count": count, "quarantined": quarantined}
    for a in "xyz":
        out[f"min_{a}"] = bounds[f"min_{a}"] if bounds else None
        out[f"max_{a}"] = bounds[f"max_{a}"] if bounds else None
    return out


def _publish(r, results, overwrite):
    st = r.get("_stats") or {"written": 0, "quarantined": 0, "overflow": False}
    if st["overflow"]:
        results[r["_key"]] = _result(r, "rejected", 0, st["quarantined"])
        return
    n = int(st["written"])
    has = n > 0
    h = LasHeader(
        version=r["version"],
        point_format=int(r["point_format"]),
        record_length=int(r["record_length"]),
        point_count=n,
        scale=(r["scale_x"], r["scale_y"], r["scale_z"]),
        offset=(r["offset_x"], r["offset_y"], r["offset_z"]),
        mins=tuple(st[f"min_{a}"] if has else 0.0 for a in "xyz"),
        maxs=tuple(st[f"max_{a}"] if has else 0.0 for a in "xyz"),
        crs=r["crs"],
    )
    head = pack_header(h, r["_data_offset"])
    assert len(head) == r["_data_offset"]
    fd = os.open(r["_staging"], os.O_RDWR | os.O_CREAT, 0o644)
    try:
        os.pwrite(fd, head, 0)
        os.ftruncate(fd, len(head) + n * int(r["record_length"]))
        os.fsync(fd)
    finally:
        os.close(fd)
    target = r["_target"]
    os.makedirs(os.path.dirname(target) or ".", exist_ok=True)
    if os.path.exists(target) and not overwrite:
        raise FileExistsError(f"target appeared while writing (set overwrite to replace it): {target}")
    os.replace(r["_staging"], target)
    bounds = {k: st.get(k) for k in [f"{m}_{a}" for a in "xyz" for m in ("min", "max")]} if has else None
    results[r["_key"]] = _result(r, "written", n, int(st["quarantined"]), bounds)


def results_frame(spark: SparkSession, results: Sequence[dict]) -> DataFrame:
    """The writer's per-file report as a DataFrame."""
    return spark.createDataFrame(list(results), RESULT_SCHEMA)


def shared_folder(spark: SparkSession) -> str:
    """The session's shared folder: the checkpoint folder, else the warehouse."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return local_path(base)


def output_root(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Folder for a job's written files.

    Defaults to a fresh folder for this run under the cluster's shared
    checkpoint folder (``spark.checkpoint.dir``), which every executor can
    reach, or else under the session's warehouse folder.
    """
    if out_dir is None:
        out_dir = os.path.join(shared_folder(spark), "pointframe-output", job, uuid.uuid4().hex)
    os.makedirs(out_dir, exist_ok=True)
    return out_dir


def write_las(
    spark: SparkSession,
    points: DataFrame,
    outfile: str,
    version: str = "1.2",
    point_format: int = 0,
    scale=(0.01, 0.01, 0.01),
    offset=None,
    crs: str | None = None,
    overwrite: bool = False,
    order: Sequence[str] = ("file_id", "point_index"),
) -> dict:
    """Write a whole cloud to one LAS file, in ``order``; returns the writer's report.

    Offsets default to the cloud's minimum on each axis (rounded down to
    1000 scale steps).  Many tasks write the records in parallel; the file
    appears under ``outfile`` only once it is complete.
    """
    cols = [c for c in order if c in points.columns]
    pts = points.withColumn("_one", F.lit("cloud"))
    # Storable points are numbered densely in order; the rest are quarantined.
    good, bad = pts.where(finite("x", "y", "z")), pts.where(~finite("x", "y", "z"))
    if len(cols) == 2:
        numbered = number_globally(good, key_col=cols[0], order_col=cols[1], out="_pos")
    else:
        numbered = number_within(good, ["_one"], cols[0], out="_pos")
    rows = numbered.unionByName(bad.withColumn("_pos", F.lit(None).cast("long")))
    off = offset or (None, None, None)
    header = spark.createDataFrame(
        [("cloud", os.path.basename(outfile), version, int(point_format), *map(float, scale),
          *[None if v is None else float(v) for v in off], crs)],
        "_one string, target string, version string, point_format int, scale_x double, scale_y double, "
        "scale_z double, offset_x double, offset_y double, offset_z double, crs string",
    )
    out_dir = os.path.dirname(os.path.abspath(outfile))
    return write_las_files(spark, rows, header, out_dir, key_col="_one", position_col="_pos", overwrite=overwrite)[0]
