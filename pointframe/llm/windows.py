"""Fixed-length windows of long sequences, told apart without listing them.

Every window of ``width`` symbols is labelled with the smallest hash among its ``gram``-symbol substrings.
Equal windows have equal labels, wherever they stand, and neighbouring windows mostly share theirs, so a
document falls into a few runs of windows with one label each.  Comparing runs instead of windows
leaves nothing out: two equal windows lie in runs of the same label.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pointframe.llm.common import scramble

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)

#: Longer runs of windows with one label are cut.
LONGEST_RUN = 1 << 19


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, size: int) -> np.ndarray:
    return _powers(base, 1 << max(16, (size - 1).bit_length()))[:size]


class Windows:
    """Hashes of any stretch of a sequence of random-looking 64-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(symbols * powers(BASE, self.size), out=self.sums[1:])
        self.back = powers(INVERSE, self.size + 1)

    def every(self, length: int) -> np.ndarray:
        """The hash of each stretch of ``length`` symbols."""
        n = max(0, self.size - length + 1)
        return scramble((self.sums[length : length + n] - self.sums[:n]) * self.back[:n])

    def stretches(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        content = (self.sums[starts + lengths] - self.sums[starts]) * self.back[starts]
        return scramble(content + scramble(lengths.astype(np.uint64)))

    def labelled_runs(self, width: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of windows with one label: the label, the first window, and the number of windows."""
        if self.size < width:
            none = np.zeros(0, np.int64)
            return none.astype(np.uint64), none, none
        least, reach, span = self.every(gram), 1, width - gram + 1
        while 2 * reach <= span:
            least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
        if reach < span:
            least = np.minimum(least[: reach - span], least[span - reach :])
        begins = np.append(True, least[1:] != least[:-1])
        begins[::LONGEST_RUN] = True
        starts = np.flatnonzero(begins)
        return least[starts], starts, np.diff(np.append(starts, len(least)))


def map_with_stretches(docs: DataFrame, stretches: DataFrame, new: str, make) -> DataFrame:
    """``doc_id`` and the columns ``new`` for each text, given its rows ``doc_id, start, count`` of ``stretches``.

    Texts without any are passed on as well.  That makes the shuffle of the texts the same wherever this is
    used, and a query that uses it twice shuffles them once.
    """
    lists = stretches.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("stretches"))
    joined = docs.select("doc_id", "text").join(lists, "doc_id", "left")
    schema = T.StructType.fromDDL(f"doc_id bigint, {new}")
    kinds = to_arrow_schema(schema)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = make()
        for part in parts:
            rows = []
            for doc, text, held in zip(*(part.column(c) for c in ("doc_id", "text", "stretches"))):
                found = held.values if held.is_valid else None
                at = [found.field(i).to_numpy() for i in (0, 1)] if found is not None else [np.zeros(0, np.int64)] * 2
                rows.append((doc.as_py(), *one(text.as_py() or "", *at)))
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kinds)], names=kinds.names)

    return joined.mapInArrow(run, schema)


def seen_before(docs: DataFrame, asked: DataFrame, width: int, make_symbols) -> DataFrame:
    """Which of the windows in ``asked`` (``doc_id, start, count``) a document with a smaller id has as well.

    The result has the same columns.  Whole windows are compared, read from the texts.
    """

    def make():
        symbols = make_symbols()

        def one(text: str, starts: np.ndarray, counts: np.ndarray) -> tuple:
            if not len(starts):
                return [], []
            at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            return at, Windows(symbols(text)).every(width)[at].view(np.int64)

        return one

    windows = map_with_stretches(docs, asked, "at array<bigint>, hash array<bigint>", make)
    windows = windows.select("doc_id", F.inline(F.arrays_zip("at", "hash")))
    first = F.min("doc_id").over(Window.partitionBy("hash"))
    return (
        windows.withColumn("first", first)
        .where("first < doc_id")
        .select("doc_id", F.col("at").alias("start"), F.lit(1).cast("bigint").alias("count"))
    )


def covered(size: int, starts: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a window that starts in one of the stretches."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + counts - 1 + width, -1)
    return np.cumsum(edge[:-1]) > 0
