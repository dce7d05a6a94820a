"""Near-duplicate documents by MinHash.

A document is the set of its shingles.  Many universal hash functions each keep the smallest value of a
set; runs of these minima (bands) put similar documents into common buckets.  Buckets only say which
documents may be similar: joined up, they give disjoint clusters, and inside a cluster signatures are
compared first and full sets after that, so every link that counts has been confirmed.

Large groups stay affordable.  Equal sets are one text from the start; a bucket adds one link per
member, not one per pair; a large cluster is compared in pairs of bounded blocks, each a group of its own,
which return a spanning forest of the links they find.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointframe.llm.common import WordHashes, map_texts, read_table, runs, scramble
from pointframe.llm.components import components
from pointframe.session import materialize

#: Minima in a band, and how often a pair right at the threshold may share none.
BAND_ROWS, MISSED = 6, 2e-6
#: Minima by which texts of a cluster are compared.
MINIMA = 168
#: Signatures of a linked pair agree in so many places but for one pair in ten million.
MIN_AGREEMENT_BELOW = 0.15
#: Texts of a cluster compared at once.
BLOCK = 256


@functools.cache
def hash_functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    """An odd factor and a shift for each."""
    rng = np.random.default_rng(3)
    factors = (rng.integers(0, 1 << 31, count) * 2 + 1).astype(np.uint32)
    return factors[:, None], rng.integers(0, 1 << 32, count).astype(np.uint32)[:, None]


def band_count(percent: int) -> int:
    """Bands that pairs with a similarity of ``percent`` need; the lower it is, the more."""
    return math.ceil(math.log(MISSED) / math.log(1 - min(percent, 99) ** BAND_ROWS / 100**BAND_ROWS))


def shingle_set(text: str, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the text's shingles: ``size`` words, A-Z in lower case, or all words if there are fewer."""
    h = hashes.of(text.encode("utf-8", "surrogatepass").lower().split())
    if not len(h):
        return h
    width = min(size, len(h))
    rolled = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        rolled = scramble(rolled + h[i : len(h) - width + 1 + i])
    return np.unique(rolled)


def signature(shingles: np.ndarray, count: int = MINIMA) -> np.ndarray:
    """The smallest value of each of ``count`` hash functions over a set."""
    factors, shifts = hash_functions(count)
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(x), 1024):
        np.minimum(least, (factors * x[i : i + 1024] + shifts).min(axis=1), out=least)
    return least


def sketch(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_key`` (null without words) and the signature's ``bands``."""

    bands = band_count(percent)

    def make():
        hashes = WordHashes()

        def one(text: str) -> tuple:
            s = shingle_set(text, shingle_words, hashes)
            if not len(s):
                return 0, None, []
            key = hashlib.blake2b(s.tobytes(), digest_size=16).digest()
            band = np.arange(bands, dtype=np.uint64)
            for column in signature(s, bands * BAND_ROWS).reshape(bands, BAND_ROWS).T.astype(np.uint64):
                band = scramble(band * np.uint64(0x9E3779B97F4A7C15) + column)
            return len(s), key, band.view(np.int64)

        return one

    return map_texts(docs, "text", ["doc_id"], "n_shingles bigint, set_key binary, bands array<bigint>", make)


def links(rows: list[dict], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the linked texts among ``rows``."""
    sides = np.array([r["side"] for r in rows])
    across = len(set(sides)) > 1
    signatures = np.stack([np.frombuffer(r["signature"], np.uint32) for r in rows])
    sets = [np.frombuffer(r["shingles"], np.uint64) for r in rows]
    sizes = np.array([len(s) for s in sets])
    agree = np.zeros((len(rows), len(rows)), np.int16)
    for column in signatures.T:
        agree += column[:, None] == column[None, :]
    maybe = agree >= (percent / 100 - MIN_AGREEMENT_BELOW) * MINIMA
    np.fill_diagonal(maybe, False)
    if across:
        maybe &= sides[:, None] != sides[None, :]
    used = np.flatnonzero(maybe.any(axis=1))
    if not len(used):
        return []
    values, column = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True)
    row = np.repeat(np.arange(len(used)), sizes[used])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(used), len(used)), np.float64)
    for start in range(0, len(values), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((len(used), 4096), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        common += has @ has.T
    union = sizes[used][:, None] + sizes[used][None, :] - common
    linked = maybe[np.ix_(used, used)] & (100 * common >= percent * union)
    np.fill_diagonal(linked, True)
    ids = np.array([rows[i]["text_id"] for i in used])
    order = np.argsort(ids)
    ids, linked = ids[order], linked[np.ix_(order, order)]
    label = np.arange(len(ids))
    while True:
        new = np.where(linked, label[None, :], len(ids)).min(axis=1)
        if (new == label).all():
            return [(int(ids[i]), int(ids[k])) for i, k in enumerate(label) if i != k]
        label = new


def confirmed_links(docs: DataFrame, clusters: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a, b`` between texts of a cluster whose full sets are similar enough."""
    counts = clusters.groupBy("component").agg(F.ceil((F.count(F.lit(1)) + 1) / BLOCK).cast("int").alias("blocks"))
    centres = clusters.select(F.col("component").alias("node"), "component").distinct()
    members = clusters.unionByName(centres).join(counts, "component").withColumnRenamed("node", "doc_id")
    texts = docs.select("doc_id", "text").join(members, "doc_id").dropDuplicates(["doc_id"])

    def make():
        hashes = WordHashes()

        def one(text: str) -> tuple:
            s = shingle_set(text, shingle_words, hashes)
            return signature(s).tobytes(), s.tobytes()

        return one

    sets = map_texts(texts, "text", ["doc_id", "component", "blocks"], "signature binary, shingles binary", make)
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.col("other")
    pairs = sets.withColumn("own", own).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).select(
        "component",
        F.least("own", other).alias("i"),
        F.greatest("own", other).alias("j"),
        F.col("own").alias("side"),
        F.col("doc_id").alias("text_id"),
        "signature",
        "shingles",
    )
    group = ["component", "i", "j"]

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(parts, group):
            if len(rows) > 1 and (found := links(rows, percent)):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    return pairs.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, "a bigint, b bigint")


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (``doc_id, text``).

    Documents are linked when their shingle sets have a Jaccard similarity of ``percent`` or more; a
    component is named after its smallest ``doc_id``, whose rows are kept.  Null and empty texts have no
    shingles and stand alone.  Rows without an id are kept and have no component.
    """
    sketches = materialize(sketch(docs.select("doc_id", "text"), shingle_words, percent))
    named = sketches.where("set_key is not null and doc_id is not null")
    firsts = materialize(named.groupBy("set_key").agg(F.min("doc_id").alias("first")))
    texts = named.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    banded = texts.select("doc_id", F.explode("bands").alias("band"))
    centres = banded.groupBy("band").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last"))
    stars = banded.join(centres.where("centre < last").drop("last"), "band").select("doc_id", "centre")
    clusters = materialize(components(stars))
    joined = components(confirmed_links(docs, clusters, shingle_words, percent))
    groups = firsts.join(joined.withColumnRenamed("node", "first"), "first", "left").select(
        "set_key", F.coalesce("component", "first").alias("group")
    )
    return (
        sketches.drop("bands")
        .join(groups, "set_key", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest ``doc_id``."""
    gone = group_near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return group_near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)
