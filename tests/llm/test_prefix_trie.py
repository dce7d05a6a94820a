"""The trie of conversations against a plain count of all prefixes."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from pointframe.llm import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string"


def plain_nodes(turns: dict[int, list[tuple[str, str]]]) -> dict:
    members = {}
    for c, said in turns.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(c)
    children = {}
    for p in members:
        if p:
            children.setdefault(p[:-1], []).append(p)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        below = children.get(p, [])
        leaves[p] = sum(leaves[c] for c in below) or 1
        size = len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        saved[p] = sum(saved[c] for c in below) + (len(members[p]) - 1) * size
    return {
        (min(m), len(p)): (
            min(members[p[:-1]]) if p else None,
            len(m),
            len(children.get(p, [])),
            leaves[p],
            saved[p],
            hashlib.sha256(",".join(str(c) for c in sorted(m) if len(turns[c]) == len(p)).encode()).hexdigest(),
        )
        for p, m in members.items()
    }


def check(spark, turns):
    # Made-up chat turns.
    rows = [(c, i, r or None, t or None, "taken") for c, said in turns.items() for i, (r, t) in enumerate(said)]
    random.Random(1).shuffle(rows)
    messages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in turns], "conv_id bigint")
    found = prefix_trie.prefix_trie(messages, ids).collect()
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in found}
    assert len(found) == len(got)
    assert got == plain_nodes(turns)


@pytest.mark.parametrize("block", [1, 7, 20_000])
def test_every_prefix(spark, monkeypatch, block):
    """Shared beginnings, copies, beginnings of others, no turns, and a long one; in blocks of any size."""
    monkeypatch.setattr(prefix_trie, "BLOCK_PATHS", block)
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 2)
    rnd = random.Random(block)
    say = lambda: (rnd.choice(["user", "assistant", ""]), rnd.choice(["", "a", "b c", "é \n d e"]))
    base = [say() for _ in range(150)]
    turns = {1: [], 2: [], 3: base, 4: base[:75], 5: base[:76], 6: base[:1]}
    for c in range(10, 90):
        turns[c] = base[: rnd.randrange(9)] + [say() for _ in range(rnd.randrange(4))]
    turns |= {c: turns[12] for c in range(100, 120)}
    check(spark, turns)


def test_binary_search_finds_where_paths_leave():
    """Paths of a small alphabet in one trie, located before and after every insertion."""
    rnd = random.Random(2)
    trie, seen = prefix_trie.Trie(), set()
    for n in range(400):
        path = [bytes([rnd.randrange(2)]) for _ in range(rnd.randrange(12))]
        ids = [b""]
        for step in path:
            ids.append(hashlib.blake2b(ids[-1] + step, digest_size=16).digest())
        node = trie.exit_node(ids)
        depth = max(d for d in range(len(ids)) if ids[d] in seen or d == 0)
        assert (node.above.depth if node.above else 0) <= depth <= node.depth
        seen.update(ids)
        trie.insert(node, ids, {"path": path, "words": [1] * len(path), "n": 1, "conv_id": n, "ends": ""})


def test_tied_turns_and_no_rows(spark):
    rows = [(1, None, "user", "b", ""), (1, None, "user", "b", ""), (1, 0, "user", "a", ""), (2, None, "user", "b", "")]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.conv_id, r.depth, r.n_convs) for r in found} == {(1, 0, 2), (1, 1, 2), (1, 2, 1), (1, 3, 1)}
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
