"""Toxicity from character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its character n-grams, hashed into a fixed number of slots.  Over labelled texts each
slot gets the log ratio of how often toxic and other texts have it; the slots that tell most are kept,
scaled by that ratio, and weighted by logistic regression.  Scores only look at the text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointframe.llm.common import map_texts, read_table

SIZES = (4, 5, 6)
SLOTS = 1 << 20
#: Labelled texts that a model learns from at most; the classes share them evenly where they can.
TRAINING_ROWS = 10_000
#: Slots that the regression weights.
FEATURES = 2048
SMOOTHING = 1.0
RIDGE = 1e-4
STEPS = 300
THRESHOLD = 0.7


def slots(text: str) -> np.ndarray:
    """The slots of the text's n-grams, in no order and without repeats."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    seen = np.zeros(SLOTS, bool)
    rolled = np.zeros(len(codes), np.uint64)
    for n in range(1, max(SIZES) + 1):
        if n > len(codes):
            break
        rolled = rolled[: len(codes) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1 :] + np.uint64(n)
        if n in SIZES:
            seen[((rolled * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(44)).astype(np.int64)] = True
    return np.flatnonzero(seen)


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic") -> tuple[np.ndarray, float]:
    """A weight for every slot and an intercept, learnt from at most ``TRAINING_ROWS`` rows.

    Slots are counted and chosen in Spark.  The driver gets, for the regression, which of the
    ``FEATURES`` kept slots each training text has.  Rows without a label are left out.  With a single
    class, or none, every text gets that class's share.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(text, F.col(label).cast("int").alias("y"))
    sets = map_texts(rows, text, ["y"], "slots array<int>", lambda: lambda t: (slots(t),)).persist()
    totals = {r.y: r["count"] for r in sets.groupBy("y").count().collect()}
    positive, negative = totals.get(1, 0), sum(n for y, n in totals.items() if y != 1)
    prior = np.log((positive + 0.5) / (negative + 0.5))
    if not positive or not negative:
        sets.unpersist()
        return np.zeros(SLOTS), float(prior)
    share = lambda n, of: (F.col(n) + SMOOTHING) / (of + 2 * SMOOTHING)
    best = (
        sets.select("y", F.explode("slots").alias("slot"))
        .groupBy("slot")
        .agg(F.sum((F.col("y") == 1).cast("int")).alias("p"), F.sum((F.col("y") != 1).cast("int")).alias("q"))
        .withColumn("ratio", F.log(share("p", positive) / share("q", negative)))
        .withColumn("tells", F.abs("ratio") * F.sqrt(F.greatest(share("p", positive), share("q", negative))))
        .orderBy(F.desc("tells"), "slot")
        .limit(FEATURES)
        .select("slot", "ratio")
        .toPandas()
    )
    kept, scale = best.slot.to_numpy(), best.ratio.to_numpy()
    place = np.full(SLOTS, -1, np.int32)
    place[kept] = np.arange(len(kept))
    seen = map_texts(
        sets.select("y", F.array_join("slots", " ").alias("t")),
        "t",
        ["y"],
        "features array<int>",
        lambda: lambda t: ((f := place[np.fromstring(t, np.int64, sep=" ")])[f >= 0],),
    ).collect()
    sets.unpersist()
    x = np.zeros((len(seen), len(kept) + 1), np.float32)
    x[:, -1] = 1
    for i, r in enumerate(seen):
        x[i, r.features] = scale[r.features]
    y = np.array([r.y == 1 for r in seen], np.float32)
    weights, intercept = regress(x, y)
    out = np.zeros(SLOTS)
    out[kept] = weights * scale
    return out, intercept


def regress(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps; both classes weigh the same.  The last column is constant."""
    balance = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum()).astype(np.float32)
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # the largest curvature bounds the step
        v = x.T @ (balance * (x @ v))
        top = np.linalg.norm(v)
        v /= top
    step, w, ahead = 1 / (top / 4 + RIDGE), np.zeros_like(v), np.zeros_like(v)
    for k in range(STEPS):
        slope = x.T @ (balance * (1 / (1 + np.exp(-(x @ ahead))) - y)) + RIDGE * ahead
        new = ahead - step * slope
        ahead, w = new + k / (k + 3) * (new - w), new
    return w[:-1], float(w[-1])


def score(docs: DataFrame, weights: np.ndarray, intercept: float, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``score`` from 0 to 1.  Null and empty texts are scored as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def make() -> Callable[[str], tuple[float]]:
        w = shared.value
        return lambda t: (float(1 / (1 + np.exp(-np.clip(w[slots(t)].sum() + intercept, -50, 50)))),)

    return map_texts(docs, text, [c for c in docs.columns if c not in (text, "score")], "score double", make)


def training_sample(labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Up to half of ``rows`` labels of either class, picked by a hash of the document's id."""
    order = F.xxhash64("doc_id", F.lit(5))
    return (
        labels.where("toxic = 1").orderBy(order).limit(rows // 2)
        .unionByName(labels.where("toxic = 0").orderBy(order).limit(rows // 2))
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model that has not seen the labels of the held-out third."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    sample = F.broadcast(training_sample(labels))
    weights, intercept = fit(docs.join(sample, "doc_id"))
    return score(docs, weights, intercept).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
