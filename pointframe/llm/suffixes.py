"""Remove long repeated byte strings, by prefix doubling over sampled suffixes.

Sorting suffixes by prefixes of growing length brings equal strings together, and positions whose prefix is
unique drop out long before the full length.  Positions are sampled by content, so that every window of
``WIDTH`` bytes holds a sampled one and equal windows hold the same:

1. positions are sorted by the rank of their ``GRAM`` first bytes; most are unique and leave;
2. the rest are ranked again by longer strings, ``GRAM + STEP`` bytes to either side, and most that met
   by chance leave;
3. what remains is compared over the full length.

Stretches that are equal from end to end are settled in the first sort.  Ranks are 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointframe.llm.common import map_texts, read_table
from pointframe.llm.windows import Windows, covered, map_with_stretches, seen_before
from pointframe.session import materialize

WIDTH, GRAM = 50, 16
#: A window has so many bytes more than a gram on one side of it at least.
STEP = (WIDTH - GRAM) // 2

#: How the bits of ``ranks`` are shared out: the whole stretch, then the longer string to the left and right.
WHOLE_BITS, SIDE_BITS = 44, 10
#: Codes of a side that the text's end leaves no room for, and of one that could be any.
NO_ROOM, OPEN = 0, (1 << SIDE_BITS) - 1
#: Bits of ``place`` that hold the number of windows, which is at most ``LONGEST_RUN``.
COUNT_BITS = 20

BYTES = np.random.default_rng(8).integers(0, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def byte_symbols(text: str) -> np.ndarray:
    return BYTES[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]


def sampled(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First rank, packed further ranks, start and number of windows for each sampled position."""
    w = Windows(byte_symbols(text))
    rank, start, count = w.labelled_runs(WIDTH, GRAM)
    if not len(rank):
        return rank.view(np.int64), rank.view(np.int64), start, count
    grams = w.every(GRAM)
    # The first window of a run holds the gram's first place in it, and the last window its last.
    at, last, end = np.full(len(rank), -1), np.full(len(rank), -1), start + count - 1
    for k in range(WIDTH - GRAM + 1):
        back = WIDTH - GRAM - k
        at = np.where(grams[start + back] == rank, start + back, at)
        last = np.where(grams[end + k] == rank, end + k, last)
    whole = w.stretches(start, count + WIDTH - 1) >> np.uint64(64 - WHOLE_BITS)
    sides = []
    for begin in (at - STEP, at):
        fits = (begin >= 0) & (begin + GRAM + STEP <= w.size)
        longer = w.stretches(np.where(fits, begin, 0), np.full(len(at), min(GRAM + STEP, w.size)))
        code = np.where(fits, longer % np.uint64(OPEN - 1) + np.uint64(1), np.uint64(NO_ROOM))
        # A stretch that holds its gram more than once may match at any of them.
        sides.append(np.where(at < last, np.uint64(OPEN), code))
    ranks = (whole << np.uint64(2 * SIDE_BITS)) | (sides[0] << np.uint64(SIDE_BITS)) | sides[1]
    return rank.view(np.int64), ranks.view(np.int64), start, count


def first_sort(docs: DataFrame) -> DataFrame:
    """Sampled positions ``rank, ranks, doc_id, place`` whose first rank is not unique to a document.

    ``settled`` marks those whose whole stretch is in a document with a smaller id.
    """

    def pack(text: str) -> tuple:
        rank, ranks, start, count = sampled(text)
        return rank, ranks, (start << COUNT_BITS) | count

    columns = "rank array<bigint>, ranks array<bigint>, place array<bigint>"
    rows = map_texts(docs.where("doc_id is not null"), "text", ["doc_id"], columns, lambda: pack)
    # The sort moves every sampled position once, so its rows are kept as narrow as can be.
    rows = rows.select("doc_id", F.inline(F.arrays_zip("rank", "ranks", "place"))).repartition("rank")
    rows = rows.withColumn("whole", F.shiftrightunsigned("ranks", 2 * SIDE_BITS))
    same = Window.partitionBy("rank")
    return (
        rows.withColumn("first", F.min("doc_id").over(Window.partitionBy("rank", "whole")))
        .withColumn("least", F.min("doc_id").over(same))
        .withColumn("most", F.max("doc_id").over(same))
        .withColumn("varies", F.min("whole").over(same) < F.max("whole").over(same))
        .where("first < doc_id or (least < most and varies)")
        .select("rank", "ranks", "doc_id", "place", (F.col("first") < F.col("doc_id")).alias("settled"))
    )


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Window starts ``doc_id, start, count`` whose bytes also start in a document with a smaller id."""
    kept = materialize(first_sort(docs))
    same = Window.partitionBy("rank")
    sides = kept.where("not settled").select(
        "rank",
        "doc_id",
        "place",
        F.shiftright("ranks", SIDE_BITS).bitwiseAND(OPEN).alias("left"),
        F.col("ranks").bitwiseAND(OPEN).alias("right"),
    )

    def met(side: str) -> Column:
        by = Window.partitionBy("rank", side)
        return (F.col(side) != NO_ROOM) & (F.min("doc_id").over(by) < F.max("doc_id").over(by))

    asked = (
        sides.withColumn("by_left", met("left"))
        .withColumn("by_right", met("right"))
        .withColumn("any_open", F.max("left").over(same) == OPEN)
        .where("by_left or by_right or any_open")
    )
    unpacked = lambda df: df.select(
        "doc_id",
        F.shiftright("place", COUNT_BITS).alias("start"),
        F.col("place").bitwiseAND((1 << COUNT_BITS) - 1).alias("count"),
    )
    return unpacked(kept.where("settled")).unionByName(
        seen_before(docs, unpacked(asked), WIDTH, lambda: byte_symbols)
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_bytes`` for each text as UTF-8.

    A byte goes when it lies in a string of ``WIDTH`` bytes that also starts in a document with a smaller id;
    strings are judged on the input.  Null texts are empty.  Rows without an id lose nothing, and rows with the
    same id are the same document.
    """

    def make():
        def one(text: str, starts: np.ndarray, counts: np.ndarray) -> tuple:
            data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
            gone = covered(len(data), starts, counts, WIDTH)
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            return len(data), int(gone.sum()), spans, data[~gone].tobytes()

        return one

    columns = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_bytes binary"
    return map_with_stretches(docs, repeated_stretches(docs), columns, make)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
