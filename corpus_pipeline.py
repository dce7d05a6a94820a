"""From raw documents to a mixed, tokenised training corpus.

Each stage is an operator on its own and works on everything its predecessor kept:

1. ``quality`` drops documents that fail the quality rules;
2. ``near_duplicates`` keeps one document of each group of near duplicates;
3. ``personal_data`` replaces personal data, and terms that give it away, in the texts;
4. ``mix`` repeats or leaves out documents so that sources come near their target weights;
5. ``tokens`` encodes the texts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from pointframe.llm import bpe, mixing, near_duplicates, pii, quality


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good(docs)


def keep_first(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.keep_first(docs)


def sanitise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pii.sanitise(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.draw_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_first),
    ("personal_data", sanitise),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the table ``documents`` in ``folder``.

    What a stage returns is written to the session's shared folder and read again by the next, so that a
    lost executor costs part of one stage.
    """
    shared = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    out = f"{shared}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
