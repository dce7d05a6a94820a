"""Whole LAS files held in a binary column: decode every attribute, copy them, find their coordinate system.

A file's layout is read from its header with column expressions, so that Spark can cut the point data into
pieces of bounded size without handing whole files to Python.  Pieces are shuffled once, which drops repeated
rows and spreads a large file over many tasks, and are decoded with NumPy by the record layouts of formats 0 to 10.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .files import exists, file_system
from .las_crs import declared_system
from .las_format import HEADER_SIZE, MIN_RECORD_LENGTH
from .point_records import ATTRIBUTES, decode_records

#: Point data is cut into pieces of about this many bytes.
PIECE_BYTES = 1 << 20


def unsigned(content: Column, at: int, size: int) -> Column:
    """The little-endian number in ``size`` bytes at position ``at``; null if it is cut off or passes 63 bits."""
    digits = F.hex(F.substring(content, at + 1, size))
    turned = F.concat(*(F.substring(digits, 2 * i + 1, 2) for i in reversed(range(size))))
    return F.when(F.length(digits) == 2 * size, F.conv(turned, 16, 10).try_cast("bigint"))


def with_layout(files: DataFrame, content: str = "content") -> DataFrame:
    """``files`` with ``layout``, read from each header, and ``reason``, why a file can't be read (null if it can)."""
    data, size = F.col(content), F.length(content)
    layout = F.struct(
        unsigned(data, 25, 1).alias("minor"),
        unsigned(data, 96, 4).alias("data_at"),
        unsigned(data, 104, 1).alias("format_byte"),
        unsigned(data, 105, 2).alias("record_length"),
        F.when(unsigned(data, 25, 1) >= 4, unsigned(data, 247, 8)).otherwise(unsigned(data, 107, 4)).alias("count"),
    )
    at = lambda name: F.col(f"layout.{name}")
    smallest = F.get(F.array(*map(F.lit, MIN_RECORD_LENGTH)), at("format_byte").cast("int"))
    header = F.when(at("minor") >= 4, HEADER_SIZE[4]).otherwise(HEADER_SIZE[0])
    reason = (
        F.when(size.isNull() | ~F.coalesce(F.substring(data, 1, 4) == F.lit(b"LASF"), F.lit(False)), "not a LAS file")
        .when(size < header, "header cut short")
        .when(at("format_byte") >= 64, "compressed point data")
        .when(smallest.isNull(), "unknown point format")
        .when(at("record_length") < smallest, "records shorter than their format")
        .when(at("count").isNull() | (at("data_at") > size), "point data cut short")
        .when(at("count") > F.floor((size - at("data_at")) / at("record_length")), "point data cut short")
    )
    return files.withColumn("layout", layout).withColumn("reason", reason)


def read_records(files: DataFrame, key: str, content: str = "content", piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Every point record of the LAS files in ``content``: ``key``, ``point_id`` (its position) and ``ATTRIBUTES``.

    Rows with equal ``key`` are copies and count once.  Files that can't be read (see ``with_layout``) give no rows.
    """
    length, count = F.col("layout.record_length"), F.col("layout.count")
    step = F.greatest(F.lit(1), F.floor(F.lit(piece_bytes) / length)).cast("bigint")
    pieces = (
        with_layout(files.select(key, content), content)
        .where(F.col("reason").isNull() & (count > 0))
        .withColumn("first", F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1, step)))
        .select(
            key,
            "first",
            F.col("layout.format_byte").alias("format"),
            length.alias("length"),
            F.substring(content, F.lit(132), F.lit(48)).alias("grid"),
            F.substring(
                content,
                (F.col("layout.data_at") + F.col("first") * length + 1).cast("int"),
                (F.least(step, count - F.col("first")) * length).cast("int"),
            ).alias("data"),
        )
        .dropDuplicates([key, "first"])
    )
    kind = files.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                first, form, size, grid, data = (batch.column(c)[i].as_py() for c in range(1, 6))
                numbers = struct.unpack("<6d", grid)
                columns = decode_records(data, form, size, numbers[:3], numbers[3:])
                n = len(columns[0])
                keys = pa.repeat(batch.column(0)[i], n)
                ids = pa.array(np.arange(first, first + n))
                yield pa.RecordBatch.from_arrays([keys, ids, *columns], names=names)

    names = [key, "point_id", *(c.split()[0] for c in ATTRIBUTES.split(", "))]
    return pieces.mapInArrow(run, f"`{key}` {kind}, point_id bigint, {ATTRIBUTES}")


def copy_files(files: DataFrame, key: str, out_dir: str, content: str = "content", overwrite: bool = False) -> DataFrame:
    """Write each readable file to ``<out_dir>/<key>.las``, byte for byte, and report ``key, target, bytes``.

    Rows with equal ``key`` are copies and are written once.  An existing target raises ``FileExistsError`` before
    anything is written, unless ``overwrite`` is set.  A file gets its name only once it is complete, so a task that
    is lost and run again leaves the same result.
    """
    kind = files.schema[key].dataType.simpleString()
    target = lambda k: f"{out_dir.rstrip('/')}/{k}.las"
    good = with_layout(files.select(key, content), content).where("reason is null")

    def existing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [t for t in map(target, batch.column(0).to_pylist()) if exists(t)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["target"])

    if not overwrite and (found := good.select(key).mapInArrow(existing, "target string").limit(1).collect()):
        raise FileExistsError(f"target already exists (set overwrite to replace it): {found[0].target}")

    start = F.explode(F.sequence(F.lit(0).cast("bigint"), F.length(content).cast("bigint") - 1, F.lit(PIECE_BYTES).cast("bigint")))
    pieces = (
        good.withColumn("first", start)
        .select(key, "first", F.substring(content, F.col("first").cast("int") + 1, F.lit(PIECE_BYTES)).alias("data"))
        .repartition(key)
        .sortWithinPartitions(key, "first")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, copy, done = None, None, []
        for batch in batches:
            for k, first, data in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if copy is None or k != now:
                    if copy:
                        done.append((now, target(now), copy.close()))
                    now, copy = k, Copy(target(k))
                copy.add(first, data)
        if copy:
            done.append((now, target(now), copy.close()))
        columns = zip(*done) if done else [[], [], []]
        types = [pieces_key, pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[key, "target", "bytes"])

    pieces_key = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    return materialize(pieces.mapInArrow(write, f"`{key}` {kind}, target string, bytes bigint"))


class Copy:
    """A file written in pieces, under another name until it is complete."""

    def __init__(self, target: str):
        self.system, self.target = file_system(target)
        folder, _, name = self.target.rpartition("/")
        self.system.create_dir(folder, recursive=True)
        self.unfinished = f"{folder}/_{uuid.uuid4().hex}-{name}"
        self.out, self.size = self.system.open_output_stream(self.unfinished), 0

    def add(self, first: int, data: bytes) -> None:
        if first == self.size:  # else a repeated row's copy of a piece already written
            self.out.write(data)
            self.size += len(data)

    def close(self) -> int:
        self.out.close()
        self.system.move(self.unfinished, self.target)
        return self.size


def reference_systems(files: DataFrame, key: str, content: str = "content") -> DataFrame:
    """The system that each LAS file declares: ``key, stored_as, epsg, vertical_epsg``; see ``declared_system``.

    Content that doesn't start as a LAS file does is left out; point data may be cut short, and is never looked at.
    """
    data = F.col(content)
    more = F.when(unsigned(data, 25, 1) >= 4, unsigned(data, 235, 8))
    heads = files.where(F.substring(data, 1, 4) == F.lit(b"LASF")).select(
        key,
        F.substring(data, F.lit(1), F.coalesce(unsigned(data, 96, 4), F.lit(0)).cast("int")).alias("head"),
        F.when((more > 0) & (more < F.length(data)), F.substring(data, (more + 1).cast("int"), F.length(data))).alias("tail"),
    )
    kind = files.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [declared_system(h, t or b"") for h, t in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            columns = zip(*found) if found else [[], [], []]
            made = [pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int32(), pa.int32()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=[key, "stored_as", "epsg", "vertical_epsg"])

    return heads.mapInArrow(run, f"`{key}` {kind}, stored_as string, epsg int, vertical_epsg int").dropDuplicates([key])
