"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on all that the one before it
kept.  Its result is written as Parquet and read again for the next stage.  The
last one returns the packed sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.block_naming import exact_duplicates
from salesframe.llm.common import staged, table
from salesframe.llm.lsh_forest import near_duplicates
from salesframe.llm.packing import pack_documents
from salesframe.llm.passage_attention import good_documents
from salesframe.llm.secret_ownership import mask_secrets


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], with_id_first: Column) -> DataFrame:
    """The documents that ``judge`` keeps, each once.

    It sees ids made of doc_id and the text's hash.  So every text is judged for
    itself, also if several share a doc_id or have none.  ``with_id_first`` sorts
    the ids so that a document without doc_id stays only if its group has no other.
    """
    text = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    own = F.struct(with_id_first.alias("order"), F.col("doc_id"), text.alias("text"))
    kept = judge(docs.select(own.alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("_own")).distinct()
    return docs.withColumn("_own", own).join(kept, "_own", "left_semi").dropDuplicates(["_own"]).select(*docs.columns)


def drop_bad_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return good_documents(docs, table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, the one with the largest doc_id stays."""
    return _kept(docs, exact_duplicates, F.col("doc_id").isNotNull())


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates, the one with the smallest doc_id stays."""
    return _kept(docs, near_duplicates, F.col("doc_id").isNull())


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets are masked in the text."""
    hidden = mask_secrets(docs)
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_bad_quality),
    ("exact dedup", drop_exact_copies),
    ("MinHash near-dedup", drop_near_copies),
    ("secret scans", hide_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
