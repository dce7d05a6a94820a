"""Mix sources to target weights.

A mix takes more words from sources that weigh more and repeats their documents where needed, but
never takes a source, or a document, more than twice.  Documents are taken whole, so a source passes its
target by less than one document.  Targets come from water-filling: the wanted
number of words is shared by weight, sources that would be repeated too often stop at their limit,
and what they leave over is shared again.

Each source is cut into blocks of documents in a pseudo-random order.  The blocks to draw are split
among output shards by a tree: every node halves its shards and draws how many blocks of each source
go left from the multivariate hypergeometric distribution, which is what shuffling all blocks
together would give, without that shuffle.  Shards then take disjoint runs of each source's blocks
and order their own rows at random.  Draws hang on hashes alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointframe.llm.common import computed, join_per_key, let, read_table, words
from pointframe.session import materialize

WEIGHTS = (3, 1, 2)
TIMES_ALL_WORDS = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 100_000
SHARDS = 16
SEED = 20


def source_targets(docs: DataFrame) -> DataFrame:
    """One row per source (by code point, null last): ``source_no``, ``source_size``, ``target``, ``blocks``.

    The windows cover one row per source.
    """
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    limit = MAX_REPEATS * F.col("source_size")
    sources = sources.withColumn("source_no", F.row_number().over(named) - 1).withColumn(
        "weight", F.get(F.array(*map(F.lit, WEIGHTS)), F.col("source_no") % len(WEIGHTS))
    )
    filling = Window.orderBy(limit / F.col("weight"), "source_no")
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (TIMES_ALL_WORDS * F.sum("source_size").over(everything) - full) / open_weight
    return (
        sources.withColumn("_level", level)
        .withColumn("_fits", F.when(F.col("_level") * F.col("weight") <= limit, F.col("_level")))
        .withColumn("_common", F.first("_fits", ignorenulls=True).over(everything))
        .select(
            "source",
            "source_no",
            "source_size",
            F.least(limit.cast("double"), F.col("_common") * F.col("weight")).alias("target"),
            F.greatest(F.ceil(F.col("source_size") / BLOCK_WORDS), F.lit(1)).cast("long").alias("blocks"),
        )
    )


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the words of its text, and ``_order``, its place in its source's order."""
    return computed(
        docs,
        size=F.size(words(F.col("text"))).cast("long"),
        _order=F.xxhash64(F.lit(SEED), "doc_id", "text"),
    )


def hypergeometric(total: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """How many of ``drawn`` items out of ``total`` are ``marked``: the quantile of the uniform ``u``.

    Probabilities follow from each other by their ratio; ten standard deviations around the mean are searched.
    """
    share = marked / F.greatest(total, F.lit(1))
    mean = drawn * share
    reach = 10 * F.sqrt(F.greatest(mean * (1 - share), F.lit(0.0))) + 2
    low = F.greatest(F.lit(0), drawn - (total - marked), F.floor(mean - reach)).cast("long")
    high = F.least(marked, drawn, F.ceil(mean + reach)).cast("long")
    ratio = lambda x: (marked - x) * (drawn - x) / ((x + 1) * (total - marked - drawn + x + 1)).cast("double")
    one, none = F.lit(1.0), F.lit(0.0)

    def quantile(steps: Column) -> Column:
        add = lambda s, x: F.struct((s["p"] * ratio(x)).alias("p"), (s["sum"] + s["p"]).alias("sum"))
        mass = F.aggregate(steps, F.struct(one.alias("p"), none.alias("sum")), add)["sum"]
        pick = lambda goal: F.aggregate(
            steps,
            F.struct(one.alias("p"), none.alias("sum"), F.lit(0).cast("long").alias("past")),
            lambda s, x: F.struct(
                (s["p"] * ratio(x)).alias("p"),
                (s["sum"] + s["p"]).alias("sum"),
                (s["past"] + F.when(s["sum"] + s["p"] < goal, 1).otherwise(0)).alias("past"),
            ),
        )["past"]
        return F.least(let(mass * u, pick) + low, high)

    return let(F.sequence(low, high), quantile)


def split_quotas(quotas: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Split each source's number of blocks among ``shards`` (a power of two).

    ``quotas`` has ``source_no`` and ``quota``; the result has, per source, ``ends``: the running sum of
    its quotas over the shards.  The tree's rows hold one number per source.
    """
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("source_no", "quota"))).alias("quotas")).select(
        F.lit(0).alias("node"), "quotas"
    )
    width = shards
    while width > 1:
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda n, q: n + q["quota"])

        def draw(state: Column, q: Column) -> Column:
            bits = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), F.lit(width), F.col("node"), q["source_no"]), 11)
            u = bits / F.lit(float(1 << 53))
            left = hypergeometric(state["total"], q["quota"], state["drawn"], u)
            return let(
                left,
                lambda x: F.struct(
                    (state["total"] - q["quota"]).alias("total"),
                    (state["drawn"] - x).alias("drawn"),
                    F.concat(state["left"], F.array(x)).alias("left"),
                ),
            )

        start = F.struct(
            F.col("_total").alias("total"),
            F.floor(F.col("_total") / 2).alias("drawn"),
            F.array().cast("array<bigint>").alias("left"),
        )
        nodes = computed(computed(nodes, _total=total), _left=F.aggregate("quotas", start, draw)["left"])
        part = lambda left: F.transform(
            "quotas",
            lambda q, i: F.struct(
                q["source_no"].alias("source_no"),
                (F.get("_left", i) if left else q["quota"] - F.get("_left", i)).alias("quota"),
            ),
        )
        halves = F.array(
            F.struct((2 * F.col("node")).alias("node"), part(True).alias("quotas")),
            F.struct((2 * F.col("node") + 1).alias("node"), part(False).alias("quotas")),
        )
        nodes = nodes.select(F.inline(halves))
        width //= 2
    running = Window.partitionBy("source_no").orderBy("node")
    return (
        nodes.select("node", F.inline("quotas"))
        .withColumn("_end", F.sum("quota").over(running))
        .groupBy("source_no")
        .agg(F.sort_array(F.collect_list("_end")).alias("ends"))
    )


def plan_draws(docs: DataFrame, slim: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Sized documents with their source's columns, ``draws`` and ``shards``.

    ``draws`` has the words taken in each pass over the source, all of the document's or none, ``shards`` the
    output shard of each pass, null where nothing is drawn.  A source's documents are laid out in a fixed
    pseudo-random order, as many times as they may be repeated, and the mix takes every document that starts
    within the first ``target`` words of that.  Null texts and texts without words have size 0 and are not taken.
    ``slim`` is the same documents without their texts, already computed.
    """
    sources = materialize(source_targets(slim))
    wanted, block = F.round("target").cast("long"), F.pmod(F.xxhash64("_order", F.lit(SEED)), F.col("blocks"))
    earlier = Window.partitionBy("source_no").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(
        join_per_key(slim.select("source", "size", "_order"), sources, "source")
        .groupBy("source_no", "source_size", "target", "blocks", block.alias("_block"))
        .agg(F.sum("size").alias("_words"))
        .withColumn("_first", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    )
    drawn = F.greatest(
        *(
            F.when(k * F.col("source_size") + F.col("_first") < wanted, k * F.col("blocks") + F.col("_block") + 1)
            .otherwise(0)
            for k in range(MAX_REPEATS)
        )
    )
    ends = split_quotas(starts.groupBy("source_no").agg(F.max(drawn).alias("quota")), shards)
    placed = join_per_key(docs, sources.join(ends, "source_no"), "source").withColumn("_block", block)
    inside = (
        Window.partitionBy("source_no", "_block").orderBy("_order", "size").rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("_first") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    drawn_words = lambda k: F.when(k * F.col("source_size") + F.col("_start") < wanted, F.col("size")).otherwise(0)
    slot = lambda k: k * F.col("blocks") + F.col("_block")
    shard = lambda k: F.when(F.get("draws", F.lit(k)) > 0, F.size(F.filter("ends", lambda end: end <= slot(k))))
    return (
        placed.join(starts.select("source_no", "_block", "_first"), ["source_no", "_block"])
        .withColumn("_start", start)
        .withColumn("draws", F.array(*(drawn_words(k) for k in range(MAX_REPEATS))))
        .withColumn("shards", F.array(*(shard(k) for k in range(MAX_REPEATS))))
        .drop("_start", "_first", "_block", "ends")
    )


def draw_mix(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The mixed documents: a row for every time one is taken, dealt to shards and shuffled inside them.

    The rows have the columns of ``docs``, and their texts are unchanged.
    """
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "text", "source")
    rows = sized(whole).drop("text")
    dealt = plan_draws(rows, materialize(rows.select("source", "size", "_order")), shards)
    taken = dealt.select("doc", "_order", F.posexplode(F.arrays_zip("draws", "shards")).alias("_pass", "_draw"))
    return (
        taken.where(F.col("_draw.draws") > 0)
        .repartition(shards, F.col("_draw.shards"))
        .sortWithinPartitions("_draw.shards", F.xxhash64("_order", "_pass", F.lit(SEED)))
        .select("doc.*")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much the mix takes of each document, and into which shards it goes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    slim = materialize(sized(docs).drop("text"))
    return plan_draws(slim, slim).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.aggregate("draws", F.lit(0).cast("long"), lambda n, x: n + x).alias("taken"),
        "shards",
    )
