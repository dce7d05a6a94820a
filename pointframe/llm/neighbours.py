"""Approximate nearest neighbours along shifted Hilbert curves.

Vectors are projected at random to a few dimensions, shifted, and ordered along a Hilbert curve, which
keeps most close vectors close.  Several such orderings make up for what one of them tears apart.  Each
ordering is cut into ranges of equal size; a query is compared with the vectors of its own range
and of those nearby, and the best over all orderings are ranked by their exact distance.

The window is a share of all rows.  Vectors that form clear groups need little; those that are spread
evenly in many dimensions hardly have near neighbours and need the default, which still finds over nine
in ten.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointframe.llm.common import read_table
from pointframe.session import materialize

CURVES = 10
DIMENSIONS, BITS = 8, 7
RANGES = 40
#: Ranges on either side of a query's own that are searched.
WINDOW = 4
#: Vectors compared at once; larger ranges are searched in pieces.
PIECE_ROWS = 4096
SEED = 11


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells``, whole numbers below ``2 ** bits`` (Skilling, 2004)."""
    x = np.ascontiguousarray(cells.T).astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            is_set = (x[i] >> bit) & 1 == 1
            swap = np.where(is_set, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(is_set, low, swap)
            x[i] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    keys = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << 1 | (row >> bit) & 1
    return keys


def curve_keys(vectors: np.ndarray) -> np.ndarray:
    """A key per vector and curve.  Directions are what is projected, so any scale of vectors fits the grid."""
    size = vectors.shape[1]
    dims = min(DIMENSIONS, size)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rng = np.random.default_rng(SEED)
    keys = []
    for _ in range(CURVES):
        axes = np.linalg.qr(rng.standard_normal((size, dims)))[0]
        # Random directions have coordinates of about 1 / sqrt(size); the grid spans four times that.
        spread = min(1.0, 4 / np.sqrt(size))
        shifted = (unit @ axes / spread + 1) / 4 + rng.random(dims) / 2
        keys.append(hilbert_keys(np.clip(shifted * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64), BITS))
    return np.stack(keys, axis=1)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is finite and not zero, and as long as most are."""
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(finite & F.exists(column, lambda x: x != 0))
    sizes = rows.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return rows.where(F.size(column) == (sizes[0].n if sizes else 0))


def nearest(vectors: DataFrame, is_query, k: int = 10, row_id: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for each row that meets ``is_query``: ``query_id, rank, vec_id, score``.

    The score is the Euclidean distance in double precision; ties go to the smaller id.  A row is no
    neighbour of its own id.  Rows that are null, zero, not finite, of an odd length or without an id take no
    part.  Of equal vectors only the ``k + 1`` smallest ids can appear in a result, so no more are searched.
    """
    rows = usable(vectors.select(F.col(row_id).alias("id"), F.col(column).cast("array<double>").alias("v")), "v")
    rows = materialize(rows.where("id is not null").distinct())
    equal = Window.partitionBy("v").orderBy("id")
    kept = rows.withColumn("_n", F.row_number().over(equal)).where(F.col("_n") <= k + 1).drop("_n")
    asked = rows.where(is_query(F.col("id")))
    searched = materialize(asked.groupBy("v").agg(F.min("id").alias("asked")))

    @F.pandas_udf("array<bigint>")
    def keys(v: pd.Series) -> pd.Series:
        return pd.Series(list(curve_keys(np.stack(v.to_numpy())))) if len(v) else pd.Series([], dtype=object)

    placed = materialize(kept.withColumn("keys", keys("v")))
    n = placed.count()
    pieces = max(1, -(-n // (RANGES * PIECE_ROWS)))
    shares = [i / RANGES for i in range(1, RANGES)]
    cuts = (
        placed.select(F.posexplode("keys").alias("curve", "key"))
        .groupBy("curve")
        .agg(F.percentile_approx("key", shares, 10_000).alias("cuts"))
    )
    part = F.size(F.filter("cuts", lambda c: c < F.col("key")))
    cuts = F.broadcast(cuts)  # one row per curve
    left = (
        placed.select("id", "v", F.posexplode("keys").alias("curve", "key"))
        .join(cuts, "curve")
        .select("id", "v", "curve", part.alias("part"), F.pmod(F.xxhash64("id"), F.lit(pieces)).alias("piece"))
    )
    around = F.sequence(F.greatest(part - WINDOW, F.lit(0)), F.least(part + WINDOW, F.lit(RANGES - 1)))
    right = (
        searched.withColumn("keys", keys("v"))
        .select("asked", "v", F.posexplode("keys").alias("curve", "key"))
        .join(cuts, "curve")
        .select("asked", F.col("v").alias("q"), "curve", F.explode(around).alias("part"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pieces - 1).cast("long"))))
    )

    def compare(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(queries):
            rows = rows.sort_values("id")
            x, ids = np.stack(rows.v.to_numpy()), rows.id.to_numpy()
            centre = x.mean(0)  # distances are the same from anywhere, and rounding errors least from here
            near_by = x - centre
            squares = (near_by * near_by).sum(1)
            most = min(k + 1, len(ids))
            for start in range(0, len(queries), 512):
                some = queries.iloc[start : start + 512]
                q = np.stack(some.q.to_numpy())
                moved = q - centre
                rough = squares - 2 * moved @ near_by.T  # enough to choose; the distance itself follows
                # All that may be as near as the last one chosen stay, so that ties are settled by id.
                slack = 8 * x.shape[1] * np.finfo(float).eps * (squares.max() + (moved * moved).sum(1))
                limits = np.partition(rough, most - 1, axis=1)[:, most - 1] + slack
                for a, v, distances, limit in zip(some.asked, q, rough, limits):
                    at = np.flatnonzero(distances <= limit)
                    exact = np.sqrt(((x[at] - v) ** 2).sum(1))
                    best = np.argsort(exact, kind="stable")[: k + 1]
                    out.append(pd.DataFrame({"asked": a, "vec_id": ids[at[best]], "score": exact[best]}))
        return pd.concat(out) if out else pd.DataFrame({"asked": [], "vec_id": [], "score": []})

    group = ["curve", "part", "piece"]
    found = (
        left.groupBy(*group)
        .cogroup(right.groupBy(*group))
        .applyInPandas(compare, "asked bigint, vec_id bigint, score double")
        .groupBy("asked", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    first = lambda by, n: lambda df: df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(by).orderBy("score", "vec_id"))
    ).where(F.col("rank") <= n)
    best = found.transform(first("asked", k + 1)).drop("rank")
    members = asked.join(searched, "v").select(F.col("id").alias("query_id"), "asked")
    return (
        members.join(best, "asked")
        .where(F.col("vec_id") != F.col("query_id"))
        .transform(first("query_id", k))
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return nearest(read_table(spark, folder, "embeddings"), lambda i: i % 100 == 0)
