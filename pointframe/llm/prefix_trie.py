"""A trie of conversations that begin alike, with the sizes needed to plan shared prefixes.

A conversation is a path of turns.  Equal paths are counted first, then paths are dealt to tasks by ranges of
their order, so that each task holds neighbours and no prefix, however common, is in one task alone.  Each
task builds a compacted trie of its range.  A hash table holds every compacted node by its handle: the prefix of
its path whose length, of all lengths on the edge to the node, is divisible by the highest power of two.  The
node where a new path leaves the trie is found by binary search over such lengths.  When all paths are in, edges are
expanded to one node per turn.  Nodes that several tasks share lie on the borders of their ranges; their parts
are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointframe.llm.common import join_per_key, sha256_hex, words
from pointframe.session import materialize

#: A task builds a trie of about this many different conversations and turns at most.
BLOCK_PATHS, BLOCK_TURNS = 20_000, 200_000
IDS_AT_ONCE = 50_000
ROWS_AT_ONCE = 10_000

NODE = (
    "key binary, parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)


def paths(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation the digests and word counts of its turns, in order: ``conv_id, path, words``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = messages.select(
        "conv_id",
        F.struct(
            "turn",
            role.alias("role"),
            F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("step"),
            F.size(words(F.col("text"))).alias("words"),
        ).alias("said"),
    )
    if conversations is not None:
        turns = turns.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    said = F.sort_array(F.collect_list("said"))
    return turns.groupBy("conv_id").agg(said.alias("said")).select("conv_id", F.col("said.step").alias("path"), "said.words")


def list_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with one path as a row with their ids as text, cut into lists of bounded length."""
    path, said, ids = None, None, []

    def flush() -> pa.RecordBatch:
        listed = ",".join(map(str, ids))
        return pa.RecordBatch.from_pylist([{"path": path, "words": said, "first": ids[0], "n": len(ids), "ids": listed}], schema)

    schema = pa.schema(
        [("path", pa.list_(pa.binary())), ("words", pa.list_(pa.int32())), ("first", pa.int64()), ("n", pa.int64()), ("ids", pa.string())]
    )
    done = []
    for batch in batches:
        for row in batch.to_pylist():
            if ids and (row["path"] != path or len(ids) >= IDS_AT_ONCE):
                done.append(flush())
                ids = []
            path, said = row["path"], row["words"]
            ids.append(row["conv_id"])
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
            done = []
    if ids:
        yield flush()


def digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from its lists of ids, which come in order."""
    schema = pa.schema(
        [("path", pa.list_(pa.binary())), ("words", pa.list_(pa.int32())), ("conv_id", pa.int64()), ("n", pa.int64()), ("ends", pa.string())]
    )
    now, digest, done = None, None, []
    for batch in batches:
        for row in batch.to_pylist():
            if now and now["path"] == row["path"]:
                now["n"] += row["n"]
                digest.update(b",")
            else:
                if now:
                    done.append(now | {"ends": digest.hexdigest()})
                now, digest = {"path": row["path"], "words": row["words"], "conv_id": row["first"], "n": row["n"]}, hashlib.sha256()
            digest.update(row["ids"].encode())
        yield pa.RecordBatch.from_pylist(done, schema)
        done = []
    if now:
        yield pa.RecordBatch.from_pylist([now | {"ends": digest.hexdigest()}], schema)


def distinct_paths(outlines: DataFrame) -> DataFrame:
    """Each path once, with its smallest ``conv_id``, its number of conversations and a digest of their ids.

    A path that very many conversations share is spread over tasks by ``conv_id``; what remains for one task is
    to run over their listed ids in order.
    """
    listed = (
        outlines.repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .mapInArrow(list_ids, "path array<binary>, words array<int>, first bigint, n bigint, ids string")
    )
    return (
        listed.repartition("path")
        .sortWithinPartitions("path", "first")
        .mapInArrow(digest_ids, "path array<binary>, words array<int>, conv_id bigint, n bigint, ends string")
    )


class Node:
    """A compacted node.  ``ids[d]`` stands for the first ``d`` turns, up to ``depth`` and perhaps beyond."""

    __slots__ = ("above", "depth", "ids", "words", "children", "ends", "n", "first", "leaves", "below")

    def __init__(self, above: Node | None, depth: int, ids: list[bytes], words: list[int]):
        self.above, self.depth, self.ids, self.words = above, depth, ids, words
        self.children: dict[bytes, Node] = {}
        self.ends = None
        self.n = self.leaves = self.below = 0
        self.first = None


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Trie:
    def __init__(self):
        self.root = Node(None, 0, [b""], [])
        self.handles: dict[bytes, Node] = {}

    def handle(self, node: Node) -> bytes:
        return node.ids[fattest(node.above.depth, node.depth)]

    def exit_node(self, ids: list[bytes]) -> Node:
        """The deepest node whose edge the path enters."""
        node, low, high = self.root, 0, len(ids) - 1
        while low < high:
            middle = fattest(low, high)
            if found := self.handles.get(ids[middle]):
                node, low = found, found.depth
            else:
                high = middle - 1
        if node.depth < len(ids) - 1 and ids[node.depth] == node.ids[node.depth]:
            return node.children.get(ids[node.depth + 1], node)  # left before the length of its handle
        return node

    def add_below(self, above: Node, depth: int, ids: list[bytes], words: list[int]) -> Node:
        node = above.children[ids[above.depth + 1]] = Node(above, depth, ids, words)
        self.handles[self.handle(node)] = node
        return node

    def split(self, node: Node, depth: int) -> None:
        """End ``node`` at ``depth``; what it was further down becomes its child."""
        del self.handles[self.handle(node)]
        children, ends, old = node.children, node.ends, node.depth
        node.depth, node.children, node.ends = depth, {}, None
        self.handles[self.handle(node)] = node
        lower = self.add_below(node, old, node.ids, node.words)
        lower.children, lower.ends = children, ends
        for child in children.values():
            child.above = lower

    def insert(self, node: Node, ids: list[bytes], row: dict) -> None:
        """Add a path that runs through the edge to ``node``."""
        size = len(ids) - 1
        while True:
            low, high = node.above.depth if node.above else 0, min(size, node.depth)
            while low < high:  # how far both agree
                middle = (low + high + 1) // 2
                low, high = (middle, high) if ids[middle] == node.ids[middle] else (low, middle - 1)
            if low < node.depth:
                self.split(node, low)
            if low == size:
                node.ends = row
                return
            if ids[low + 1] not in node.children:
                self.add_below(node, size, ids, row["words"]).ends = row
                return
            node = node.children[ids[low + 1]]

    def insert_batch(self, rows: list[dict]) -> None:
        batch = []
        for row in rows:
            ids = [b""]
            for step in row["path"]:
                ids.append(hashlib.blake2b(ids[-1] + step, digest_size=16).digest())
            batch.append((self.exit_node(ids), ids, row))
        for node, ids, row in batch:
            self.insert(node, ids, row)

    def nodes(self) -> list[Node]:
        """All nodes, each before its children."""
        found = [self.root]
        for node in found:
            found.extend(node.children.values())
        return found


def expanded(trie: Trie, before: int, after: int) -> Iterator[tuple]:
    """A row for every turn depth on every edge, as ``NODE`` has it.

    The smallest path of this range shares its first ``before`` turns with the range before, the largest its first
    ``after`` turns with the range behind; -1 where there is none.
    """
    nodes = trie.nodes()
    last = max((n for n in nodes if n.ends), key=lambda n: n.ends["path"])
    known = set(min((n for n in nodes if n.ends), key=lambda n: n.ends["path"]).ids[: before + 1])
    shared = known | set(last.ids[: after + 1])
    # Saved words at a depth: a prefix is needed once, and here only if the range before does not have it.
    saved = lambda node, depth: (node.n - (node.ids[depth] not in known)) * node.words[depth - 1]
    for node in reversed(nodes):
        if node.ends:
            node.n += node.ends["n"]
            node.first = min(node.ends["conv_id"], node.first) if node.first is not None else node.ends["conv_id"]
        if not node.children:
            node.leaves = int(not (node is last and after == node.depth))
        if above := node.above:
            above.n += node.n
            above.leaves += node.leaves
            above.first = node.first if above.first is None else min(above.first, node.first)
            above.below += node.below + sum(saved(node, d) for d in range(above.depth + 1, node.depth + 1))
    for node in nodes:
        total = node.below
        for depth in range(node.depth, node.above.depth if node.above else -1, -1):
            key, parent = node.ids[depth], node.ids[depth - 1] if depth else None
            total += saved(node, depth) if depth else 0
            below = list(node.children) if depth == node.depth else [node.ids[depth + 1]]
            above = node if not node.above or depth > node.above.depth + 1 else node.above
            yield (
                key if key in shared else None,
                parent if parent in shared else None,
                node.first,
                depth,
                above.first if depth else None,
                node.n,
                sum(b not in shared for b in below),
                node.leaves,
                total,
                node.ends["ends"] if node.ends and depth == node.depth else None,
            )


def prefix_trie(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``messages`` (``conv_id, turn, role, text``), one for each distinct run of first turns.

    Turns go by ``turn``, null first; rows with equal numbers are turns of their own, ordered by role and then by
    a digest.  Null roles and texts are empty.  ``conversations`` may name more ``conv_id``, which have no turns.
    Other columns are ignored; no rows give no nodes.  A conversation is held as about 30 bytes a turn.

    ``conv_id`` is the node's smallest member and ``depth`` its number of turns, the root's being 0.
    ``parent_conv_id`` is the parent's ``conv_id``, ``n_convs`` the number of conversations that begin so,
    ``n_children`` and ``n_leaves`` count its children and the childless nodes below or at it, and ``saved_tokens`` is the
    number of words that need not be read again below or at it if each node is read once.  ``ends_sha256`` digests the
    ids of the conversations that end here.
    """
    distinct = materialize(distinct_paths(paths(messages, conversations)))
    size = distinct.agg(F.count("*").alias("paths"), F.coalesce(F.sum(F.size("path")), F.lit(0)).alias("turns")).first()
    blocks = max(1, -(-size.paths // BLOCK_PATHS), -(-size.turns // BLOCK_TURNS))
    # Each partition of the stored table is one block.
    dealt = materialize(distinct.repartitionByRange(blocks, "path").withColumn("block", F.spark_partition_id()))

    order = Window.orderBy("block")  # one row per block
    agree = lambda a, b: F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False) - 1
    ends = dealt.groupBy("block").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    borders = {
        r.block: (-1 if r.before is None else r.before, -1 if r.after is None else r.after)
        for r in ends.select(
            "block",
            agree(F.lag("high").over(order), F.col("low")).alias("before"),
            agree(F.col("high"), F.lead("low").over(order)).alias("after"),
        ).collect()
    }

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, block = Trie(), None
        for batch in batches:
            if rows := batch.to_pylist():
                block = rows[0]["block"]
                trie.insert_batch(rows)
        if block is None:
            return
        made = []
        for row in expanded(trie, *borders[block]):
            made.append(row)
            if len(made) == ROWS_AT_ONCE:
                yield to_batch(made)
                made = []
        yield to_batch(made)

    nodes = materialize(dealt.mapInArrow(build, NODE))
    shared = (
        nodes.where("key is not null")
        .groupBy("key")
        .agg(
            F.min("parent").alias("parent"),
            F.min("conv_id").alias("conv_id"),
            F.min("depth").alias("depth"),
            *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
            F.max("ends_sha256").alias("ends_sha256"),
        )
    )
    shared = materialize(shared)
    more = shared.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("more"))
    shared = join_per_key(shared, more, "key").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    out = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    alone = nodes.where("key is null")
    below = alone.where("parent is not null").drop("key", "parent_conv_id").unionByName(shared.drop("key", "more"))
    parents = shared.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = alone.where("parent is null").select(out).unionByName(join_per_key(below, parents, "parent").select(out))
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(sha256_hex(b""))))


def to_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string()]
    names = [c.split()[0] for c in NODE.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in kinds]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
