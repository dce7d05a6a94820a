"""Parallel LAS scan: headers first, then one task per run of point records.

``read_las_headers`` lists the files with Spark's binary-file source (only
paths and sizes, never contents) and decodes each header in an Arrow-batched
task.  ``read_las`` plans contiguous record ranges from those headers, gives
every range its own partition, and decodes the ranges in parallel: each task
seeks to its first record, reads its bytes in one request and turns the
stored integers into coordinates with NumPy.  Records are always stepped by
the header's record length, so extra bytes per record are skipped.

Point and chunk numbers follow the semantics of a chunked read:
``point_id`` is the 0-based record position and
``chunk_id = point_id div points_per_chunk``.  When a folder is read as one
cloud (``continuous=True``) both numbers continue from file to file in name
order and a chunk never spans two files.

Compressed (LAZ) point data is recognised from the header's point-format
byte, not from the file name.  Decoding it needs the optional ``laspy`` and
``lazrs`` packages; without them the scan fails with an error naming the file.
"""

from __future__ import annotations

import os
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .las_format import MIN_RECORD_LENGTH, LasError, parse_header
from .point_records import ATTRIBUTES, decode_records
from .tables import check_chunk_size

HEADER_PROBE = 4096

#: Records that a task decodes at a time; each takes some hundred bytes as columns.
RECORDS_AT_ONCE = 1 << 16

HEADER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("file_bytes", T.LongType()),
        T.StructField("version", T.StringType()),
        T.StructField("point_format", T.IntegerType()),
        T.StructField("record_length", T.IntegerType()),
        T.StructField("compressed", T.BooleanType()),
        T.StructField("point_count", T.LongType()),
        T.StructField("legacy_point_count", T.LongType()),
        T.StructField("point_data_offset", T.LongType()),
        T.StructField("crs", T.StringType()),
    ]
    + [T.StructField(f"{k}_{a}", T.DoubleType()) for k in ("scale", "offset") for a in "xyz"]
    + [T.StructField(f"{k}_{a}", T.DoubleType()) for a in "xyz" for k in ("min", "max")]
    + [T.StructField("error", T.StringType())]
)

POINT_OUT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("point_id", T.LongType()),
        T.StructField("chunk_id", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]
)


#: What a point has besides its position.
EXTRA = [c.split()[0] for c in ATTRIBUTES.split(", ")[3:]]
EXTRA_TYPES = [T.DoubleType() if c.endswith("double") else T.IntegerType() for c in ATTRIBUTES.split(", ")[3:]]


def local_path(uri: str) -> str:
    """File-system path of a ``file:`` URI (or a plain path)."""
    if uri.startswith("file:"):
        return unquote(urlparse(uri).path)
    return uri


def _open(uri: str):
    if uri.startswith("file:") or "://" not in uri:
        return open(local_path(uri), "rb")
    from pyarrow import fs as pafs

    filesystem, p = pafs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(p)


def _header_row(uri: str, size: int) -> dict:
    row = {f.name: None for f in HEADER_SCHEMA.fields}
    row.update(path=uri, name=os.path.basename(local_path(uri)), file_bytes=size)
    try:
        with _open(uri) as fh:
            buf = fh.read(HEADER_PROBE)
            h = parse_header(buf, uri)
            if h.point_data_offset > len(buf) and h.vlr_count:
                fh.seek(0)
                h = parse_header(fh.read(h.point_data_offset), uri)
    except LasError as exc:
        row["error"] = str(exc)
        return row
    row.update(
        version=h.version,
        point_format=h.point_format,
        record_length=h.record_length,
        compressed=h.compressed,
        point_count=h.point_count,
        legacy_point_count=h.legacy_point_count,
        point_data_offset=h.point_data_offset,
        crs=h.crs,
        scale_x=h.scale[0], scale_y=h.scale[1], scale_z=h.scale[2],
        offset_x=h.offset[0], offset_y=h.offset[1], offset_z=h.offset[2],
        min_x=h.mins[0], max_x=h.maxs[0], min_y=h.mins[1], max_y=h.maxs[1], min_z=h.mins[2], max_z=h.maxs[2],
    )
    if h.point_format > 10:
        row["error"] = f"{uri}: unknown point format {h.point_format}"
    elif h.record_length < MIN_RECORD_LENGTH[h.point_format]:
        row["error"] = f"{uri}: record length {h.record_length} is below the minimum for format {h.point_format}"
    elif not h.compressed and size < h.point_data_offset + h.point_count * h.record_length:
        row["error"] = (
            f"{uri}: truncated file: {size} bytes, header promises "
            f"{h.point_data_offset + h.point_count * h.record_length}"
        )
    return row


def _decode_headers(batches):
    for batch in batches:
        paths = batch.column("path").to_pylist()
        sizes = batch.column("length").to_pylist()
        rows = [_header_row(p, s) for p, s in zip(paths, sizes)]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(_arrow_fields(HEADER_SCHEMA)))


def _arrow_fields(schema: T.StructType):
    kinds = {
        T.StringType: pa.string(), T.LongType: pa.int64(), T.IntegerType: pa.int32(),
        T.DoubleType: pa.float64(), T.BooleanType: pa.bool_(),
    }
    return [pa.field(f.name, kinds[type(f.dataType)]) for f in schema.fields]


def list_las(spark: SparkSession, path: str) -> DataFrame:
    """(path, length) of every LAS/LAZ file at ``path`` (a file or a folder)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[lL][aA][sSzZ]")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
    )


def read_las_headers(spark: SparkSession, path: str) -> DataFrame:
    """One row per LAS/LAZ file under ``path``, decoded from its header only.

    Point records are never read.  Files that cannot be read keep their path
    and size and carry the reason in ``error``.
    """
    return list_las(spark, path).mapInArrow(_decode_headers, HEADER_SCHEMA)


def _plan_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("range_id", T.LongType()),
            T.StructField("path", T.StringType()),
            T.StructField("first", T.LongType()),
            T.StructField("count", T.LongType()),
            T.StructField("point_start", T.LongType()),
            T.StructField("chunk_start", T.LongType()),
            T.StructField("point_data_offset", T.LongType()),
            T.StructField("point_format", T.IntegerType()),
            T.StructField("record_length", T.IntegerType()),
            T.StructField("compressed", T.BooleanType()),
        ]
        + [T.StructField(f"{k}_{a}", T.DoubleType()) for k in ("scale", "offset") for a in "xyz"]
    )


def _decode_ranges(ppc: int, records: bool, attributes: bool = False):
    def run(batches):
        for batch in batches:
            for r in batch.to_pylist():
                yield from _decode_one(r, ppc, records=records, attributes=attributes)

    return run


def _decode_one(r: dict, ppc: int, step: int = RECORDS_AT_ONCE, records: bool = False, attributes: bool = False):
    uri, first, count, reclen = r["path"], r["first"], r["count"], r["record_length"]
    if r["compressed"]:
        yield from _decode_compressed(r, ppc)
        return
    scale = np.array([r["scale_x"], r["scale_y"], r["scale_z"]])
    offset = np.array([r["offset_x"], r["offset_y"], r["offset_z"]])
    with _open(uri) as fh:
        done = 0
        while done < count:
            n = min(step, count - done)
            fh.seek(r["point_data_offset"] + (first + done) * reclen)
            raw = fh.read(n * reclen)
            if len(raw) != n * reclen:
                raise LasError(f"{uri}: truncated point data at record {first + done}")
            ints = np.ndarray((n, 3), dtype="<i4", buffer=raw, strides=(reclen, 4))
            xyz = ints * scale + offset
            local = np.arange(first + done, first + done + n, dtype=np.int64)
            points = _point_batch(uri, local, r, ppc, xyz)
            if attributes:
                for name, column in zip(EXTRA, decode_records(raw, r["point_format"], reclen, scale, offset)[3:]):
                    points = points.append_column(name, column)
            yield points.append_column("record", _cut(raw, n, reclen)) if records else points
            done += n


def _cut(raw: bytes, n: int, size: int) -> pa.Array:
    """``n`` values of ``size`` bytes each, without copying them."""
    ends = np.arange(0, (n + 1) * size, size, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(raw)])


def _point_batch(uri, local, r, ppc, xyz):
    return pa.RecordBatch.from_arrays(
        [
            pa.repeat(uri, len(local)),
            pa.array(local + r["point_start"]),
            pa.array(local // ppc + r["chunk_start"]),
            pa.array(xyz[:, 0]), pa.array(xyz[:, 1]), pa.array(xyz[:, 2]),
        ],
        names=["path", "point_id", "chunk_id", "x", "y", "z"],
    )


def laz_codec():
    """The optional LAZ decoder (laspy with a lazrs or laszip backend), or None."""
    try:
        import laspy

        if laspy.LazBackend.detect_available():
            return laspy
    except Exception:
        return None
    return None


def _decode_compressed(r: dict, ppc: int):
    laspy = laz_codec()
    uri = r["path"]
    if laspy is None:
        raise LasError(
            f"{uri}: point data is LAZ-compressed and no LAZ codec is installed "
            "(install laspy with lazrs or laszip)"
        )
    with laspy.open(local_path(uri)) as reader:
        reader.seek(r["first"])
        pts = reader.read_points(r["count"])
        xyz = np.column_stack([np.asarray(pts.x), np.asarray(pts.y), np.asarray(pts.z)])
    local = np.arange(r["first"], r["first"] + len(xyz), dtype=np.int64)
    yield _point_batch(uri, local, r, ppc, xyz)


def las_point_count(spark: SparkSession, path: str) -> int:
    """Total point count the headers of the LAS files under ``path`` claim (no records read)."""
    return read_las_headers(spark, path).agg(F.coalesce(F.sum("point_count"), F.lit(0))).first()[0]


def head_las(spark: SparkSession, path: str, n: int = 100, points_per_chunk: int = 1_000_000) -> DataFrame:
    """The first ``n`` points of each file, reading only the record ranges that hold them."""
    return read_las(spark, path, points_per_chunk, max_points=n).where(F.col("point_id") < n)


def read_las(
    spark: SparkSession,
    path: str,
    points_per_chunk: int = 1_000_000,
    records_per_task: int = 2_000_000,
    continuous: bool = False,
    max_points: int | None = None,
    records: bool = False,
    attributes: bool = False,
) -> DataFrame:
    """Read the LAS/LAZ files under ``path`` as one row per point record.

    Columns: ``path``, ``point_id``, ``chunk_id``, ``x``, ``y``, ``z``.  From uncompressed
    files ``attributes`` adds intensity, returns, class, source, time and colours,
    and ``records`` the bytes of the whole ``record``.  The
    headers are read first in one parallel job (one small read per file); a
    bad signature, a truncated file, or LAZ data without a codec fails with
    an error that names the file.  The record ranges are then planned from
    that one-row-per-file metadata, as Spark plans file splits, and neighbouring
    small ones share a partition, so the scan's parallelism follows the data,
    not the file count.
    """
    check_chunk_size(points_per_chunk)
    headers = sorted((r.asDict() for r in read_las_headers(spark, path).collect()), key=lambda h: (h["name"], h["path"]))
    for h in headers:
        if h["error"]:
            raise LasError(h["error"])
    if laz_codec() is None or records or attributes:
        for h in headers:
            if h["compressed"]:
                raise LasError(
                    f"{h['path']}: point data is LAZ-compressed and no LAZ codec is installed "
                    "(install laspy with lazrs or laszip)"
                )
    rows = _plan(headers, points_per_chunk, records_per_task, continuous, max_points)
    more = [T.StructField(n, t) for n, t in zip(EXTRA, EXTRA_TYPES)] if attributes else []
    more += [T.StructField("record", T.BinaryType())] if records else []
    schema = T.StructType([*POINT_OUT_SCHEMA, *more])
    if not rows:
        return spark.createDataFrame([], schema)
    # Small files share a task; no task reads more than ``records_per_task``.
    total = sum(r["count"] for r in rows)
    most = min(records_per_task, -(-total // spark.sparkContext.defaultParallelism))
    packs, room = [], 0
    for r in rows:
        if not packs or r["count"] > room:
            packs.append([])
            room = most
        packs[-1].append(r)
        room -= r["count"]
    ranges = spark.sparkContext.parallelize(packs, len(packs)).flatMap(list)
    return spark.createDataFrame(ranges, _plan_schema()).mapInArrow(_decode_ranges(points_per_chunk, records, attributes), schema)


def read_las_ranges(spark: SparkSession, path: str, ranges: DataFrame) -> DataFrame:
    """Only the records ``first`` to ``first + count - 1`` of the files ``name`` under ``path``, for each row of ``ranges``.

    The result is that of ``read_las``, with the range's ``first`` as ``chunk_id``.  Nothing else of the files is read
    but their headers.
    """
    whole = 1 << 62  # one chunk per range
    wanted = ranges.select("name", F.col("first").cast("long").alias("first"), F.col("count").cast("long").alias("count"))
    plan = (
        read_las_headers(spark, path)
        .join(wanted.where("count > 0").repartition("name", "first"), "name")
        .withColumns({"range_id": F.col("first"), "chunk_start": F.col("first"), "point_start": F.lit(0).cast("long")})
    )
    return plan.select(*_plan_schema().names).mapInArrow(_decode_ranges(whole, False), POINT_OUT_SCHEMA)


def _plan(headers: list, points_per_chunk: int, records_per_task: int, continuous: bool, max_points: int | None) -> list:
    """Record ranges of at most ``records_per_task``, aligned to chunks, in file name order.

    With ``continuous`` point and chunk numbers of each file start where the
    previous file ended; a chunk never spans two files.
    """
    if points_per_chunk < records_per_task:
        per = max(1, records_per_task // points_per_chunk) * points_per_chunk
    else:
        per = records_per_task
    out, point_start, chunk_start = [], 0, 0
    for h in headers:
        count = int(h["point_count"] or 0)
        limit = count if max_points is None else min(count, max_points)
        for first in range(0, limit, per):
            out.append(
                {
                    "range_id": len(out), "path": h["path"], "first": first, "count": min(per, limit - first),
                    "point_start": point_start if continuous else 0, "chunk_start": chunk_start if continuous else 0,
                    "point_data_offset": h["point_data_offset"], "record_length": h["record_length"],
                    "point_format": h["point_format"],
                    "compressed": h["compressed"],
                    **{f"{k}_{a}": h[f"{k}_{a}"] for k in ("scale", "offset") for a in "xyz"},
                }
            )
        point_start += count
        chunk_start += -(-count // points_per_chunk)
    return out
