"""Turn a table of documents into packed training sequences.

Each stage reads what the one before it kept.  ``run`` writes every stage's result
as Parquet under the session's checkpoint folder and reads it again, so a lost
executor costs one stage at most.

The documents have the columns ``doc_id`` (unique), ``text``, ``lang`` and
``source``, and may have more.  Null and empty texts are in no language and go in the
first stage.  Null sources are mixed as one source, rows that repeat are compared like
others, and an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwise.llm.language import UNKNOWN, fit_languages, identify_languages
from gridwise.llm.mixing import mixed_documents
from gridwise.llm.near_duplicates import near_duplicates
from gridwise.llm.packing import pack_documents
from gridwise.llm.toxicity import fit_toxicity, score_toxicity
from gridwise.session import checkpoint_root, new_job_dir
from gridwise.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: without text or without a letter."""
    found = identify_languages(docs, fit_languages(docs))
    return found.where(F.col("lang_pred") != UNKNOWN).select("record.*")


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score 0.7 or more for toxicity."""
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, folder, "labels")))
    return scored.where(F.col("score") < 0.7).select("record.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that repeat an id or have none are told apart by a number of their own,
    stored with them, and only dropped for their texts.
    """
    checkpoint_root(spark)
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        copies = near_duplicates(docs).where(~F.col("kept")).select(F.col("id").alias("doc_id"))
        return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    path = new_job_dir(spark, "corpus/numbered_documents")
    docs.select(F.monotonically_increasing_id().alias("id"), F.struct("*").alias("record")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates(rows.select("id", "record.text"), "id").select("id", "component_id")
    standing = F.struct(F.col("doc_id").isNull(), "doc_id", "id")
    kept = (
        groups.join(rows.select("id", "record.doc_id"), "id")
        .groupBy("component_id").agg(F.min_by("id", standing).alias("id")).select("id")
    )
    return rows.join(kept, "id", "left_semi").select("record.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or cut the sources' documents so that their words weigh 3 : 1 : 2."""
    checkpoint_root(spark)
    return mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024.

    Returns the token ids of every piece with its place.  ``copy`` tells apart the rows
    that repeat a document; all pieces of one row share it.
    """
    checkpoint_root(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = docs.select(F.struct("doc_id", F.monotonically_increasing_id().alias("copy")).alias("row"), "text")
    packed = pack_documents(rows, tokenizer, key="row", keep_ids=True)
    return packed.select("key.doc_id", "key.copy", *packed.columns[1:])


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", distinct_documents),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_job_dir(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
