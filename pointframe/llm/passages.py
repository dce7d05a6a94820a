"""Remove repeated passages by compacting a de Bruijn graph of the corpus.

Token k-mers chosen by content cut every document into overlapping edges, each a run of 50-word windows.
Edges that several documents share make up the graph.  Where every occurrence of one edge is followed by
the same next edge, and that one always follows it, the two belong to one path; such nonbranching paths
are compacted, so that a passage copied a million times is settled by one decision instead of one per
edge.  Where paths begin, end or branch, windows are compared at their coordinates in the sources.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointframe.llm.common import WordHashes, map_texts, read_table
from pointframe.llm.components import components
from pointframe.llm.windows import Windows, covered, map_with_stretches, seen_before
from pointframe.session import materialize

WIDTH = 50
#: Words of a k-mer.
GRAM = 12


def make_word_symbols():
    hashes = WordHashes()
    return lambda text: hashes.of(text.encode("utf-8", "surrogatepass").split())


def edges(docs: DataFrame) -> DataFrame:
    """``kmer, edge, doc_id, start, count``: runs of windows that share their k-mer, and a hash of all their words."""

    def make():
        symbols = make_word_symbols()

        def one(text: str) -> tuple:
            w = Windows(symbols(text))
            kmer, start, count = w.labelled_runs(WIDTH, GRAM)
            edge = w.stretches(start, count + WIDTH - 1) if len(start) else kmer
            return kmer.view(np.int64), edge.view(np.int64), start, count

        return one

    columns = "kmer array<bigint>, edge array<bigint>, start array<bigint>, count array<bigint>"
    return map_texts(docs.where("doc_id is not null"), "text", ["doc_id"], columns, make).select(
        "doc_id", F.inline(F.arrays_zip("kmer", "edge", "start", "count"))
    )


def shared_edges(docs: DataFrame) -> DataFrame:
    """Edges whose k-mer occurs in several documents, with ``first``: the smallest document that has the edge.

    ``varies`` says that the k-mer stands in different edges.  Both counts are combined before the shuffle.
    """
    found = edges(docs)
    kmers = (
        found.groupBy("kmer")
        .agg(
            F.min("doc_id").alias("least"),
            F.max("doc_id").alias("most"),
            (F.min("edge") < F.max("edge")).alias("varies"),
        )
        .where("least < most")
        .select("kmer", "varies")
    )
    shared = materialize(found.join(kmers, "kmer"))
    firsts = shared.groupBy("kmer", "edge").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return materialize(shared.join(firsts, ["kmer", "edge"]))


def compacted(occurrences: DataFrame) -> DataFrame:
    """``edge, path``: edges on a common nonbranching path.  An edge without such a neighbour is missing.

    ``occurrences`` are all those of edges that several documents have.
    """
    place = Window.partitionBy("doc_id").orderBy("start")
    beside = occurrences.select(
        "edge",
        F.when(F.lead("start").over(place) == F.col("start") + F.col("count"), F.lead("edge").over(place)).alias("after"),
        F.when(
            F.lag("start").over(place) + F.lag("count").over(place) == F.col("start"), F.lag("edge").over(place)
        ).alias("before"),
    )
    only = lambda c: F.when((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c)), F.min(c)).alias(c)
    around = materialize(beside.groupBy("edge").agg(only("after"), only("before")))
    back = around.select(F.col("edge").alias("after"), F.col("before").alias("edge_before"))
    links = around.join(back, "after").where("edge_before = edge").select("edge", "after")
    joined = components(links)
    heads = joined.select(F.col("component").alias("edge"), F.col("component").alias("path")).distinct()
    return joined.select(F.col("node").alias("edge"), F.col("component").alias("path")).unionByName(heads)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Window starts ``doc_id, start, count`` whose words also start in a document with a smaller id."""
    shared = shared_edges(docs)
    repeated = shared.where("first < last")
    placed = repeated.join(compacted(repeated), "edge", "left").withColumn("path", F.coalesce("path", "edge"))
    order = Window.partitionBy("doc_id").orderBy("start")
    goes_on = (F.lag("path").over(order) == F.col("path")) & (
        F.lag("start").over(order) + F.lag("count").over(order) == F.col("start")
    )
    passages = (
        placed.where("first < doc_id")
        .withColumn("begins", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
        .withColumn("passage", F.sum("begins").over(order))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.sum("count").alias("count"))
        .drop("passage")
    )
    ends = shared.where("first = doc_id and varies").select("doc_id", "start", "count")
    return passages.unionByName(seen_before(docs, ends, WIDTH, make_word_symbols))


def remove_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for each text; kept words are joined by one space.

    A word goes when it lies in ``WIDTH`` consecutive words that also start in a document with a smaller id;
    passages are judged on the input.  Null texts have no words.  Rows without an id lose nothing, and rows
    with the same id are the same document.
    """

    def make():
        def one(text: str, starts: np.ndarray, counts: np.ndarray) -> tuple:
            words = text.encode("utf-8", "surrogatepass").split()
            if not len(starts):
                return len(words), 0, b" ".join(words)
            gone = covered(len(words), starts, counts, WIDTH)
            return len(words), int(gone.sum()), b" ".join([w for w, out in zip(words, gone.tolist()) if not out])

        return one

    columns = "n_words bigint, n_removed bigint, kept_text binary"
    cut = map_with_stretches(docs, repeated_passages(docs), columns, make)
    return cut.withColumn("kept_text", F.col("kept_text").cast("string"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each document's words repeat earlier documents, and a digest of the rest."""
    cut = remove_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
