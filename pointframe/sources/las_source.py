"""``spark.read.format("las")``: the LAS scan as a Python data source.

    register_las_source(spark)
    cloud = spark.read.format("las").option("points_per_chunk", 1_000_000).load("/data/scans")

The source plans its partitions from the file headers (one small read per
file, in the planning process) and decodes one record range per partition,
exactly like :func:`pointframe.sources.las.read_las`, which reads the
headers with a parallel Spark job instead and suits folders of very many
files.  Filters are not pushed into the source; Spark applies them after
the scan.

Options: ``points_per_chunk`` (default 1,000,000), ``records_per_task``
(default 2,000,000) and ``continuous`` (``true`` to number points and
chunks across the files of a folder in name order).

Writing makes a folder of LAS files, one per Spark partition and in the order of partitions:

    cloud.sort("file_id", "point_index").write.format("las").mode("append").option("crs", "epsg:26911").save(path)

Columns are ``x``, ``y``, ``z`` and any attributes that ``read_las(attributes=True)`` returns.  Tasks write to a folder of
their own beside the target, which gets the target's name only when all are done, so readers see everything or
nothing, and no positional writes are needed.  Mode ``append`` refuses an existing target; ``overwrite`` moves it aside
to a name starting with ``_replaced-``.  Options: ``scale`` (default 0.001) and ``crs``.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from .files import exists, file_system
from .las_format import MIN_RECORD_LENGTH, LasHeader, pack_header
from .point_records import encode_records
from .las import POINT_OUT_SCHEMA, LasError, _decode_one, _header_row, _plan, laz_codec, local_path
from .tables import check_chunk_size

LAS_SUFFIXES = (".las", ".laz")


def _list_files(path: str) -> list[tuple[str, int]]:
    root = local_path(path)
    if os.path.isfile(root):
        return [(f"file:{os.path.abspath(root)}", os.path.getsize(root))]
    found = []
    for folder, _, names in os.walk(root):
        for name in names:
            if name.lower().endswith(LAS_SUFFIXES):
                full = os.path.abspath(os.path.join(folder, name))
                found.append((f"file:{full}", os.path.getsize(full)))
    return found


class LasRange(InputPartition):
    def __init__(self, value: dict):
        super().__init__(value)


class LasReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options.get("path")
        if not self.path:
            raise ValueError("the las source needs a path: spark.read.format('las').load(path)")
        self.ppc = check_chunk_size(int(options.get("points_per_chunk", 1_000_000)))
        self.per_task = int(options.get("records_per_task", 2_000_000))
        self.continuous = str(options.get("continuous", "false")).lower() == "true"

    def partitions(self):
        headers = sorted((_header_row(p, n) for p, n in _list_files(self.path)), key=lambda h: (h["name"], h["path"]))
        for h in headers:
            if h["error"]:
                raise LasError(h["error"])
            if h["compressed"] and laz_codec() is None:
                raise LasError(f"{h['path']}: point data is LAZ-compressed and no LAZ codec is installed")
        ranges = _plan(headers, self.ppc, self.per_task, self.continuous, None)
        return [LasRange(r) for r in ranges] or [LasRange(None)]

    def read(self, partition):
        if partition.value is None:
            return iter(())
        return _decode_one(partition.value, self.ppc)


@dataclass
class Part(WriterCommitMessage):
    """A complete file of one task, and the name it gets."""

    file: str
    name: str


class LasFolderWriter(DataSourceArrowWriter):
    def __init__(self, options: dict, columns: list[str], overwrite: bool):
        self.path = (options.get("path") or "").rstrip("/")
        if not self.path or not {"x", "y", "z"} <= set(columns):
            raise ValueError("the las source needs a path and the columns x, y and z")
        if exists(self.path) and not overwrite:
            raise FileExistsError(f"target already exists (set overwrite to replace it): {self.path}")
        self.scale, self.crs = (float(options.get("scale", 0.001)),) * 3, options.get("crs")
        self.format = 7 if {"red", "green", "blue"} & set(columns) else 6
        self.parent, _, self.name = self.path.rpartition("/")
        self.staging = f"{self.parent}/_unfinished-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Part:
        """One file: its records wait in a scratch file of this task until the header's count and bounds are known."""
        low, high, offset, count = np.full(3, np.inf), np.full(3, -np.inf), None, 0
        with tempfile.TemporaryFile() as records:
            for batch in iterator:
                if not batch.num_rows:
                    continue
                if offset is None:
                    offset = tuple(float(np.floor(batch.column(a)[0].as_py() or 0)) for a in "xyz")
                rows = encode_records(batch, self.format, self.scale, offset)
                records.write(rows.tobytes())
                count += len(rows)
                low, high = np.minimum(low, rows["xyz"].min(0)), np.maximum(high, rows["xyz"].max(0))
            offset = offset or (0.0, 0.0, 0.0)
            ends = [tuple(v * self.scale + np.array(offset)) if count else (0.0,) * 3 for v in (low, high)]
            header = LasHeader(
                version="1.4", point_format=self.format, record_length=MIN_RECORD_LENGTH[self.format], point_count=count,
                scale=self.scale, offset=offset, mins=ends[0], maxs=ends[1], crs=self.crs,
            )
            task = TaskContext.get()
            name = f"part-{task.partitionId():08d}.las"
            part = Part(f"{task.taskAttemptId()}-{name}", name)
            system, folder = file_system(self.staging)
            system.create_dir(folder, recursive=True)
            records.seek(0)
            with system.open_output_stream(f"{folder}/{part.file}") as out:
                out.write(pack_header(header))
                shutil.copyfileobj(records, out, 1 << 22)
        return part

    def commit(self, messages: list[Part | None]) -> None:
        system, staging = file_system(self.staging)
        whole = f"{staging}/whole"
        system.create_dir(whole, recursive=True)
        for part in filter(None, messages):
            system.move(f"{staging}/{part.file}", f"{whole}/{part.name}")
        target = file_system(self.path)[1]
        if exists(self.path):
            system.move(target, f"{file_system(self.parent)[1]}/_replaced-{uuid.uuid4().hex}-{self.name}")
        system.move(whole, target)
        system.delete_dir(staging)  # holds at most files of attempts that were given up

    def abort(self, messages: list[Part | None]) -> None:
        if exists(self.staging):
            system, staging = file_system(self.staging)
            system.delete_dir(staging)


class LasDataSource(DataSource):
    """LAS files as one row per point record: path, point_id, chunk_id, x, y, z."""

    @classmethod
    def name(cls) -> str:
        return "las"

    def schema(self):
        return POINT_OUT_SCHEMA

    def reader(self, schema):
        return LasReader(self.options)

    def writer(self, schema, overwrite: bool):
        return LasFolderWriter(self.options, schema.fieldNames(), overwrite)


def register_las_source(spark: SparkSession) -> None:
    """Make ``spark.read.format("las")`` available in this session."""
    spark.dataSource.register(LasDataSource)
