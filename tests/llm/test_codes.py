"""Token ids against the tokenizers library, and vector codes against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pointframe.llm import prefix_bpe, vector_codes


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], prefix_bpe.TOKENIZER_FILE)


def odd_texts():
    """Made-up texts: scripts, white space, an added token in the middle, repeats, nothing, and a long one."""
    rnd = random.Random(3)
    kinds = ["ab", "aaab ", "the in", "  \n\t x", "0123", "é漢\U0001f600 ", "'s're ", "\x1c\x85\xa0\u3000a ", "-=_*"]
    made = ["".join(rnd.choice(rnd.choice(kinds)) for _ in range(rnd.randrange(60))) for _ in range(300)]
    special = ["<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "<|endoftext", None, "", " ", "ab" * 50_000, " " * 30_000]
    return [*made, *special, made[0], made[0]]


def test_token_ids_and_decoding(spark, file):
    texts = odd_texts()
    rows = [(i % 290, t, i, "taken") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n int, token_ids string").repartition(3)
    tokens = prefix_bpe.encode(docs, file)
    assert tokens.columns == ["doc_id", "n", "token_ids"]
    known = Tokenizer.from_file(file)
    want = {i: known.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert {r.n: r.token_ids for r in tokens.collect()} == want
    assert {r.n: r.text for r in prefix_bpe.decode(tokens, file).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_cut_of_every_character(file):
    with open(file, encoding="utf-8") as f:
        ours = prefix_bpe.tokenizer(f.read())
    texts = [f"a{c}b 1{c}" for c in map(chr, range(0x30000)) if not "\ud800" <= c < "\ue000"]
    known = Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)
    assert all(ours.encode(t) == k.ids for t, k in zip(texts, known))


def test_broken_bytes_decode_to_replacement_characters(spark, file):
    known = Tokenizer.from_file(file)
    ids = known.encode("漢字", add_special_tokens=False).ids
    rows = [(0, ids[:1]), (1, ids[1:]), (2, None), (3, [])]
    got = prefix_bpe.decode(spark.createDataFrame(rows, "doc_id int, token_ids array<int>"), file).collect()
    assert {r.doc_id: r.text for r in got} == {i: known.decode(v or [], skip_special_tokens=False) for i, v in rows}


def test_no_texts(spark, file):
    none = spark.createDataFrame([], "doc_id int, text string")
    assert prefix_bpe.decode(prefix_bpe.encode(none, file), file).collect() == []


def plain_codes(rows, parts, entries, rounds):
    """Codes by trying every entry; ``rows`` are (id, vector)."""
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(whole[i], p) for i in sorted(whole)[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda v, p: min((far(cut(v, p), e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            near = {}
            for v in whole.values():
                near.setdefault(best(v, p)[1], []).append(cut(v, p))
            for k, members in near.items():
                books[p][k] = [sum(c) // len(members) for c in zip(*members)]
    found = {i: [best(v, p) for p in range(parts)] for i, v in whole.items()}
    codes = {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}
    return codes, books


@pytest.mark.parametrize("count", [5, 400])
def test_vector_codes(spark, count):
    rnd = random.Random(count)
    spread = [0.05, 0.3, 2.0]
    vectors = [[rnd.gauss(0, rnd.choice(spread)) for _ in range(16)] for _ in range(count)]
    vectors[3] = vectors[4] = vectors[0]
    odd = [None, [], [1.0] * 15, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    rows = [(i, v, i % 3 or None, "taken") for i, v in enumerate([*vectors, *odd])]
    table = spark.createDataFrame(rows, "vec_id int, v array<double>, label int, code string").repartition(4)
    books = vector_codes.train(table, "vec_id", "v", parts=4)
    want, want_books = plain_codes(list(enumerate(vectors)), 4, 16, vector_codes.ROUNDS)
    assert [b.tolist() for b in books] == want_books
    got = vector_codes.with_group_error(vector_codes.encode(table, books, "v"), "label").collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want
    sums = {}
    for i, (_, error) in want.items():
        sums[i % 3 or None] = sums.get(i % 3 or None, 0) + error
    assert all(r.label_error == sums[r.label] for r in got)
    nearest = vector_codes.decode(books, want[0][0])
    assert np.abs(nearest - np.floor(np.array(vectors[0]) * 4096) / 4096).max() ** 2 <= want[0][1] / 4096**2
    numbers = ",".join(str(x) for b in want_books for e in b for x in e)
    assert vector_codes.digest(books) == hashlib.sha256(numbers.encode()).hexdigest()


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None, 2)], "vec_id int, v array<float>, label int")
    books = vector_codes.train(table, "vec_id", "v")
    assert books == []
    assert vector_codes.with_group_error(vector_codes.encode(table, books, "v"), "label").collect() == []
    assert vector_codes.train(table.where(F.lit(False)), "vec_id", "v") == []
