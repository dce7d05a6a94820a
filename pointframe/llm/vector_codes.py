"""Compression of vectors to short codes, one byte for each of a few parts.

Components become whole numbers.  Every part position has a codebook, found by rounds of assigning each
part to its nearest entry and moving entries to the mean of their parts.  Sums and counts are formed in the tasks
and added up by Spark; only codebooks pass through the driver.

Assigning a part does not try every entry.  Space is cut into a grid, and for a part's cell it is remembered which
entries can be nearest to anything inside: those whose smallest distance to the cell is no more than the least
of all entries' largest distances to it.  Only these are then measured exactly, so the result is that of trying all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointframe.llm.common import fresh, join_per_key, read_table, sha256_hex

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Cells have edges of 2 to this power.
CELL_BITS = 9
REMEMBERED_CELLS = 200_000
#: Squared distances of parts stay below 2 to the 63rd while components are below this.
LARGEST = 1 << 27


class Codebook:
    """The entries for one part position, and the candidates of each cell met so far."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.forget()

    def forget(self) -> None:
        self.cells: dict[bytes, int] = {}
        self.candidates = np.zeros((0, len(self.entries)), bool)

    def look_up(self, parts: np.ndarray) -> np.ndarray:
        """For each part, which entries may be its nearest."""
        corners = np.ascontiguousarray(parts >> CELL_BITS)
        keys = corners.view(f"V{corners.itemsize * corners.shape[1]}").ravel().tolist()
        if len(self.cells) > REMEMBERED_CELLS:
            self.forget()
        if new := list({k for k in keys if k not in self.cells}):
            low = (np.frombuffer(b"".join(new), np.int64).reshape(len(new), 1, -1)) << CELL_BITS
            below, above = low - self.entries, self.entries - (low + (1 << CELL_BITS) - 1)
            least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
            most = (np.maximum(-below, -above) ** 2).sum(2)
            self.cells.update(zip(new, range(len(self.cells), len(self.cells) + len(new))))
            self.candidates = np.concatenate([self.candidates, least <= most.min(1, keepdims=True)])
        return self.candidates[np.fromiter(map(self.cells.__getitem__, keys), np.int64, len(keys))]

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the first of equally near ones, and its squared distance."""
        near = self.look_up(parts)
        code, best = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
        for i, entry in enumerate(self.entries):
            rows = np.flatnonzero(near[:, i])
            distance = ((parts[rows] - entry) ** 2).sum(1)
            closer = distance < best[rows]
            code[rows[closer]], best[rows[closer]] = i, distance[closer]
        return code, best


def usable(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Rows whose vector is finite and as long as most are (if undecided, the shorter ones), and that length."""
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(finite & (F.size(column) > 0))
    sizes = rows.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    size = sizes[0].n if sizes else 0
    return rows.where(F.size(column) == size), size


def whole_numbers(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of whole numbers, rounded down."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(values) and np.abs(values).max() >= LARGEST:
        raise ValueError(f"vector components must be smaller than {LARGEST // SCALE}")
    return values.astype(np.int64).reshape(-1, size)


def cuts(size: int, parts: int) -> list[slice]:
    """Consecutive parts of a vector, equal if its length allows."""
    return [slice(i * size // parts, (i + 1) * size // parts) for i in range(parts)]


def add_up(rows: DataFrame, column: str, size: int, codebooks: list[np.ndarray]) -> dict[tuple[int, int], tuple[int, list[int]]]:
    """Of the parts nearest to each codebook entry, by (part, entry), the number and the sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(b) for b in codebooks]
        counts = [np.zeros(len(b), np.int64) for b in codebooks]
        sums = [np.zeros_like(b) for b in codebooks]
        for batch in batches:
            vectors = whole_numbers(batch.column(0), size)
            for book, count, total, at in zip(books, counts, sums, cuts(size, len(books))):
                code, _ = book.assign(vectors[:, at])
                count += np.bincount(code, minlength=len(count))
                np.add.at(total, code, vectors[:, at])
        out = [
            (part, entry, -1 if i < 0 else i, int(count[entry] if i < 0 else total[entry, i]))
            for part, (count, total) in enumerate(zip(counts, sums))
            for entry in np.flatnonzero(count).tolist()
            for i in range(-1, total.shape[1])
        ]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["part", "entry", "i", "n"])

    found = (
        rows.select(column)
        .mapInArrow(run, "part bigint, entry bigint, i bigint, n bigint")
        .groupBy("part", "entry", "i")
        .agg(F.sum("n").alias("n"))
        .collect()  # a count and a few sums for each codebook entry
    )
    by_key = {(r.part, r.entry, r.i): r.n for r in found}
    return {
        (p, e): (n, [by_key[p, e, i] for i in range(codebooks[p].shape[1])]) for (p, e, i), n in by_key.items() if i < 0
    }


def train(
    vectors: DataFrame, row_id: str, column: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> list[np.ndarray]:
    """The codebooks of ``vectors``, one array of entries for each part position; empty without usable rows.

    They start with the vectors of smallest id (null ids last, ties by the vector).  Entries that no part is
    nearest to stay as they are.  The rows are read once for every round.
    """
    rows, size = usable(vectors.select(row_id, column), column)
    first = rows.orderBy(F.col(row_id).asc_nulls_last(), column).limit(entries).collect()
    if not first:
        return []
    start = whole_numbers(pa.array([r[column] for r in first], pa.list_(pa.float64())), size)
    books = [start[:, at].copy() for at in cuts(size, parts)]
    for _ in range(rounds):
        for (part, entry), (count, total) in add_up(rows, column, size, books).items():
            books[part][entry] = [t // count for t in total]
    return books


def encode(vectors: DataFrame, codebooks: list[np.ndarray], column: str) -> DataFrame:
    """Usable rows of ``vectors`` with ``column`` replaced by ``code`` and ``error``.

    The code has two hex digits for each part, the index of its nearest entry; the error is the sum of squared
    distances to these entries.  Rows whose vector is null, empty, of another length than the codebooks' or holds null
    or non-finite components are left out.  Columns named ``code`` and ``error`` are replaced, others pass through.
    """
    kept = [c for c in vectors.columns if c not in (column, "code", "error")]
    schema = T.StructType([*(vectors.schema[c] for c in kept), *T.StructType.fromDDL("code string, error bigint")])
    size = sum(b.shape[1] for b in codebooks)
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(finite & (F.size(column) == size) & (F.size(column) > 0)).select(*kept, column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(b) for b in codebooks]
        for batch in batches:
            vectors = whole_numbers(batch.column(len(kept)), size)
            found = [book.assign(vectors[:, at]) for book, at in zip(books, cuts(size, len(books)))]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            made = [pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(sum(error for _, error in found), pa.int64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(kept))), *made], names=schema.names)

    return rows.mapInArrow(run, schema)


def decode(codebooks: list[np.ndarray], code: str) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[i] for book, i in zip(codebooks, bytes.fromhex(code))]) / SCALE


def digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components as decimal numbers, joined by commas."""
    return sha256_hex(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode())


def with_group_error(codes: DataFrame, label: str) -> DataFrame:
    """``codes`` with ``label_error``, the sum of ``error`` over all rows of the same label; null is a label, too."""
    total = fresh(codes, "label_error")
    sums = codes.groupBy(label).agg(F.sum("error").alias(total))
    return join_per_key(codes, sums, label).withColumnRenamed(total, "label_error")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A code for every embedding, its error and that of its label, and a digest of the codebooks."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    codebooks = train(vectors, "vec_id", "embedding")
    codes = with_group_error(encode(vectors, codebooks, "embedding"), "label")
    return codes.select("vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256"))
