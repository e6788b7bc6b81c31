"""From raw documents to packed training sequences, in five stages.

A stage takes (spark, docs, folder), where docs has the columns of the
documents table and ``folder`` holds the labels and the benchmark, and works on
all that the stage before it kept.  All but the last return documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import credentials, decontaminate, near_copies, packing, quality
from tidemark.llm.queries import table
from tidemark.session import stored

LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that their nearest labelled neighbours speak for."""
    model = quality.fit_quality(docs, table(spark, folder, "labels"))
    return quality.score_quality(docs, model).filter(F.col("score") >= LEAST_QUALITY).drop("score")


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group that shares 80 % of its five-word passages; documents without words stay."""
    groups = near_copies.near_copy_groups(docs, words=5, percent=80)
    return docs.join(groups.filter("doc_id = component_id"), "doc_id", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark passages."""
    index = stored(decontaminate.build_index(docs), "positional-index")
    found = decontaminate.contamination(decontaminate.match_items(index, table(spark, folder, "benchmark")))
    return docs.join(found.filter("contaminated"), "doc_id", "left_anti").select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    clean = credentials.find_secrets(docs, mark="[REMOVED]")
    length = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", length.cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, keep_ids=True)


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_copies),
    ("benchmark passages", drop_contaminated),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; every result is written before the next stage reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
