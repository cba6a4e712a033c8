"""From raw documents to packed training sequences.

Every stage takes what the stage before kept and writes its own result as Parquet, so a stopped run
can be looked at, and resumed, stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthcast.llm.language import keep_known_languages
from monthcast.llm.near_duplicates import drop_near_duplicates
from monthcast.llm.packing import pack_documents
from monthcast.llm.quality import keep_good_text
from monthcast.llm.scratch import Scratch
from monthcast.llm.tokens import tokenizer_file


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return keep_good_text(docs)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no language that the labelled ones teach."""
    return keep_known_languages(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the remaining documents in training sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("quality rules", good_text),
    ("language identification", known_language),
    ("near duplicates", one_of_each),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scratch, written = Scratch(spark, "corpus-pipeline"), None
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = scratch.table(stage(spark, docs, sf_dir), f"{number}-{name.replace(' ', '-')}")
        if written:
            scratch.drop(written)
        written = f"{number}-{name.replace(' ', '-')}"
    return docs
