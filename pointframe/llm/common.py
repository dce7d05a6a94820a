"""Small helpers shared by the text operators."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pointframe.session import materialize

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WORDS = re.compile(WORD)

#: Per-key tables up to this many rows (of short keys and a few numbers) are broadcast.
BROADCAST_ROWS = 50_000
SALTS = 64
#: Texts that a Python worker turns into objects at once; workers keep the memory that they once needed.
TEXTS_AT_ONCE = 256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, even where lambdas in ``body`` use it per element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def fresh(df: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def words(text: Column) -> Column:
    """The words of a text, in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns, each computed once per row.

    They come from a generator, because the optimiser may merge plain projections and then computes
    a column anew for every use of it.
    """
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(n) for n, c in columns.items())))))


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """Left join ``rows`` with ``per_key``, which has one row per value of ``key`` (null is a value).

    The small side is computed first and counted: up to ``BROADCAST_ROWS`` rows it is broadcast.
    Beyond that both sides are shuffled, with ``SALTS`` copies of ``per_key``, so that a key which
    holds a large share of ``rows`` is spread over that many tasks.
    """
    per_key = materialize(per_key)
    other = fresh(rows, "_joined_key")
    per_key = per_key.withColumnRenamed(key, other)
    same = rows[key].eqNullSafe(F.col(other))
    if per_key.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(per_key), same, "left").drop(other)
    salt, copy = fresh(rows, "_salt"), fresh(rows, "_salt_copy")
    salted = rows.withColumn(salt, (F.rand(7) * SALTS).cast("int"))
    copies = per_key.withColumn(copy, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    on = salted[key].eqNullSafe(F.col(other)) & (F.col(salt) == F.col(copy))
    return salted.join(copies, on, "left").drop(other, salt, copy)


def sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def slices(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``TEXTS_AT_ONCE``."""
    for part in parts:
        for start in range(0, part.num_rows, TEXTS_AT_ONCE):
            yield part.slice(start, TEXTS_AT_ONCE)


def map_texts(docs: DataFrame, text: str, others: list[str], new: str, make) -> DataFrame:
    """``others`` of ``docs`` plus the columns ``new`` (a DDL string), which ``make`` gives for each text.

    ``make`` is called once per task and returns a function from a text ("" for null) to a tuple.
    """
    schema = T.StructType([*(docs.schema[c] for c in others), *T.StructType.fromDDL(new)])
    added = to_arrow_schema(T.StructType.fromDDL(new))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = make()
        for part in slices(parts):
            rows = [one(t or "") for t in part.column(part.schema.get_field_index(text)).to_pylist()]
            columns = zip(*rows) if rows else [[] for _ in added]
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.column(i) for i in range(len(others))),
                    *(pa.array(list(c), f.type) for c, f in zip(columns, added)),
                ],
                names=schema.names,
            )

    source = docs.select(*others, F.col(text).alias(fresh(docs.select(*others), "_text")))
    text = source.columns[-1]
    return source.mapInArrow(run, schema)


class WordHashes(dict):
    """A 64-bit hash for each word (bytes), computed once per worker and word."""

    LIMIT = 250_000

    def __missing__(self, word: bytes) -> int:
        self[word] = h = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return h

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.LIMIT:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number's information over all its bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def runs(parts: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[list[dict]]:
    """Rows with equal ``keys`` together, from batches in which such rows are neighbours."""
    run, last = [], None
    for part in parts:
        for row in part.to_pylist():
            key = tuple(row[k] for k in keys)
            if run and key != last:
                yield run
                run = []
            last = key
            run.append(row)
    if run:
        yield run
