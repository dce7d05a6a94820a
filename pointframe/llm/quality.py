"""Quality rules with a verdict per host.

Every document is measured against a few rules.  Rule failures are then added up by host, over the
documents that pass the base rules, and each host's failure rate is shrunk towards the rate of all hosts
with a beta prior fitted to the hosts themselves, so that a host with three pages is not judged by three
pages.  Hosts that are clearly better than the prior expects are trusted; where hosts differ no more than
by chance, none is.  The host's verdict is joined back: documents of trusted hosts may fail one rule, all
others none.  A document that passes the base rules and fails no other is always kept.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointframe.llm.common import WORD, computed, join_per_key, read_table, words
from pointframe.session import materialize

SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Shares above (or mean word lengths outside) these fail a rule.
MAX_SYMBOLS_PER_WORD = 0.1
MAX_REPEATED_WORDS = 0.3
MAX_REPEATED_LINES = 0.4
WORD_LENGTH = (2.0, 12.0)

#: Hosts are trusted below this share of the common failure rate, or one standard deviation of the prior below it.
TRUSTED_SHARE = 0.5


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``measures``: words, their characters, symbols, repeated lines and repeated words.

    A word is repeated when it lies in a 3-word window that occurs at least twice in the text.  Windows
    are hashed to 64 bits and sorted with their positions, so that equal windows become neighbours.  The
    steps are separate projections, so that each is computed once.
    """
    same = lambda x, y: F.coalesce(x["hash"] == y["hash"], F.lit(False))
    t = F.coalesce(F.col(text), F.lit(""))
    df = computed(docs, _w=words(F.col(text)), _l=F.filter(F.split(t, "\n"), lambda x: x.rlike(WORD)))
    df = computed(
        df,
        _h=F.transform("_w", lambda x: F.xxhash64(x)),
        _chars=F.aggregate("_w", F.lit(0).cast("long"), lambda n, x: n + F.length(x)),
        _dup=F.size("_l") - F.size(F.array_distinct("_l")),
        _lines=F.size("_l"),
    ).drop("_w", "_l")
    window = lambda x, i: F.struct(
        F.xxhash64(x, F.get("_h", i + 1), F.get("_h", i + 2)).alias("hash"), i.cast("long").alias("at")
    )
    df = computed(df, _s=F.sort_array(F.transform(F.slice("_h", F.lit(1), F.greatest(F.size("_h") - 2, F.lit(0))), window)))
    twice = F.filter("_s", lambda x, k: same(x, F.get("_s", k - 1)) | same(x, F.get("_s", k + 1)))
    df = computed(df, _p=F.sort_array(F.transform(twice, lambda x: x["at"])))
    added = F.transform("_p", lambda x, k: F.least(F.lit(3).cast("long"), F.coalesce(F.get("_p", k + 1) - x, F.lit(3))))
    measures = F.struct(
        F.size("_h").cast("long").alias("n_words"),
        F.col("_chars").alias("word_chars"),
        F.regexp_count(t, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.col("_dup").cast("long").alias("n_dup_lines"),
        F.col("_lines").cast("long").alias("n_lines"),
        F.aggregate(added, F.lit(0).cast("long"), lambda n, x: n + x).alias("n_repeat_words"),
    )
    return computed(df, measures=measures).drop("_h", "_s", "_p", "_chars", "_dup", "_lines")


def base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def failed_rules(m: Column) -> Column:
    """How many of the rules a text fails."""
    n = F.greatest(m["n_words"], F.lit(1))
    mean = m["word_chars"] / n
    rules = [
        m["n_symbols"] / n > MAX_SYMBOLS_PER_WORD,
        m["n_repeat_words"] / n > MAX_REPEATED_WORDS,
        m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)) > MAX_REPEATED_LINES,
        (mean < WORD_LENGTH[0]) | (mean > WORD_LENGTH[1]),
    ]
    return sum((r.cast("int") for r in rules), F.lit(0))


def host_rates(docs: DataFrame, host: str, failed: Column) -> DataFrame:
    """One row per host: its share of failing documents, shrunk by a beta prior fitted to all hosts, and ``trusted``.

    Documents with a null in ``failed`` do not count; a host without others has the common rate.  The prior
    matches the mean and the spread of the hosts' rates (method of moments).  Where the spread is no larger
    than chance explains, hosts share the common rate.
    """
    n, bad = F.col("_n"), F.col("_bad")
    hosts = docs.groupBy(host).agg(
        F.count(failed).alias("_n"), F.coalesce(F.sum(failed.cast("long")), F.lit(0)).alias("_bad")
    )
    moments = hosts.agg(
        F.coalesce(F.try_divide(F.sum(bad), F.sum(n)), F.lit(0.0)).alias("_mean"),
        F.var_samp(F.try_divide(bad, n)).alias("_var"),
        F.coalesce(F.avg(F.try_divide(F.lit(1), n)), F.lit(0.0)).alias("_inverse"),
    )
    mean = F.col("_mean")
    between = F.greatest(F.coalesce(F.col("_var"), F.lit(0.0)) - mean * (1 - mean) * F.col("_inverse"), F.lit(1e-6))
    strength = F.greatest(mean * (1 - mean) / between - 1, F.lit(1.0))
    deviation = F.sqrt(mean * (1 - mean) / (strength + 1))
    return (
        hosts.join(F.broadcast(moments))
        .withColumn("host_rate", (bad + strength * mean) / (n + strength))
        .withColumn("trusted", F.col("host_rate") < F.greatest(TRUSTED_SHARE * mean, mean - deviation))
        .select(host, "host_rate", "trusted")
    )


def judge(measured: DataFrame, host: str = "source") -> DataFrame:
    """Measured documents with ``failed_rules``, ``host_rate``, ``trusted``, ``base_failed`` and ``kept``.

    Texts without words fail the base rule; a null host is a host of its own.  Repeated rows are
    judged alike and all returned.
    """
    m = F.col("measures")
    rates = host_rates(measured.select(host, "measures"), host, F.when(~base_failed(m), failed_rules(m) > 0))
    allowed = F.when(F.col("trusted"), 1).otherwise(0)
    return (
        join_per_key(measured, rates, host)
        .withColumn("failed_rules", failed_rules(m))
        .withColumn("base_failed", base_failed(m))
        .withColumn("kept", ~F.col("base_failed") & (F.col("failed_rules") <= allowed))
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    Texts that pass the base rules are kept with their measures while the hosts are rated: measuring them again
    would cost far more than writing them.  The others count neither for a host nor in the result.
    """
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "text", "source")
    measured = materialize(measure(whole).drop("text").where(~base_failed(F.col("measures"))))
    return judge(measured).where("kept").select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures and verdict."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return judge(materialize(measure(docs).drop("text"))).select(
        "doc_id",
        *(F.col("measures")[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed",
        "kept",
        "failed_rules",
        "host_rate",
    )
