"""All stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import base64
import os
import random
import tempfile

import numpy as np
import pytest

import corpus_pipeline
from pointframe.llm import bpe, quality

SCHEMA = "doc_id bigint, text string, source string, measures int, kept string"


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE), "rb") as f:
        return bpe.Vocabulary({base64.b64decode(a): int(b) for a, b in map(bytes.split, f)})


def rows() -> list[tuple]:
    rnd = random.Random(9)
    word = lambda: "".join(rnd.choice("abcdefghijklmnop") for _ in range(rnd.randrange(3, 9)))
    texts = [" ".join(word() for _ in range(rnd.randrange(80, 140))) for _ in range(40)]
    texts[5] += " write to someone@example.org today"
    texts += [texts[0], texts[1] + " more", "too short", "", None]
    return [(i, t, None if i % 9 == 0 else f"s{i % 3}", i, "taken") for i, t in enumerate(texts)] + [(44, None, None, 1, None)]


def written(spark, docs) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


def test_documents_become_tokens(spark, vocabulary):
    made = rows()
    found = corpus_pipeline.run(spark, written(spark, spark.createDataFrame(made, SCHEMA))).collect()
    texts = {r[0]: r[1] for r in made}
    seen = {r.doc_id for r in found}
    # Copies, near copies and short texts are gone; the mix may leave out a few of the others.
    assert seen <= set(range(40)) and len(seen) > 20
    for r in found:
        text = vocabulary.decode(np.array(r.token_ids, np.int64)).decode()
        assert text == texts[r.doc_id].replace("someone@example.org", "[EMAIL]")
        assert (r.measures, r.kept) == (r.doc_id, "taken")


def test_no_documents(spark, vocabulary):
    assert corpus_pipeline.run(spark, written(spark, spark.createDataFrame([], SCHEMA))).count() == 0


def test_good_documents_are_those_judged_to_be_kept(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    kept = quality.judge(quality.measure(docs.drop("measures", "kept"))).where("kept").select("doc_id")
    assert sorted(quality.keep_good(docs).select("doc_id").collect()) == sorted(kept.collect())
