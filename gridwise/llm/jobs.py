"""Corpus jobs over the stored tables, one function per job.

Each takes a session and the folder holding the tables, applies one operator
to a whole table and returns a small row of results per record.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwise.llm import fingerprints, language, mixing, near_duplicates, packing, sharding, token_alignment, token_counts, toxicity, url_reputation, vector_search, warc, whitening
from gridwise.session import checkpoint_root, new_job_dir
from gridwise.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that a mix of the sources at 3 : 1 : 2 takes."""
    checkpoint_root(spark)
    documents = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(documents).select(
        "record.doc_id", "size", "source_size", "target", "taken"
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents in eight random shards and list where each went."""
    documents = read_table(spark, folder, "documents")
    written = sharding.write_shuffled_shards(documents, new_job_dir(spark, "document_shards"))
    text = F.coalesce("record.text", F.lit(""))
    return written.select(
        "record.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages as WARC, read the archives back and list them."""
    path = new_job_dir(spark, "page_archive")
    warc.write_pages(read_table(spark, folder, "pages"), path)
    records = spark.read.format("warc").load(path)
    number = lambda c: F.regexp_extract(c, r"^<urn:x-page:(-?\d+)>$", 1).try_cast("long")
    stored = F.col("type") == "response"
    return records.select(
        number("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("headers")["X-Payload-Length"]).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256))
        .otherwise(F.substring_index(F.col("headers")["WARC-Payload-Digest"], ":", -1)).alias("payload_digest"),
        F.col("type").alias("record_type"),
        number(F.col("headers")["WARC-Refers-To"]).alias("refers_to"),
    )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents and an edited version of each."""
    return fingerprints.fingerprint_edits(read_table(spark, folder, "documents")).withColumnRenamed("key", "doc_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", vector_search.quantised("embedding").alias("v")
    )
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), "vec_id", "v")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    checkpoint_root(spark)
    documents = read_table(spark, folder, "documents")
    return near_duplicates.near_duplicates(documents).withColumnRenamed("id", "doc_id")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and if they exceed a context of 512."""
    counted = token_counts.count_tokens(
        read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    )
    return counted.withColumnRenamed("key", "doc_id").withColumn("over_limit", F.col("n_tokens") > 512)


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens."""
    checkpoint_root(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer).withColumnRenamed("key", "doc_id")


def remainder(key: str, by: int) -> Column:
    """CRC-32 of a key's text modulo ``by``, which splits rows for fitting and testing."""
    return F.crc32(F.col(key).cast("string")) % by


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labels."""
    documents = read_table(spark, folder, "documents")
    model = language.fit_languages(documents.where(remainder("doc_id", 4) != 2))
    found = language.identify_languages(documents, model, carry=["doc_id"])
    return found.select("record.doc_id", (remainder("record.doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(remainder("doc_id", 3) != 1)
    scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels), carry=["doc_id"])
    return scored.select(
        "record.doc_id", (remainder("record.doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Align every document's tokens of two vocabularies and weigh the links by their number."""
    vocabularies = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (VOCABULARY, PIECES)]
    linked = token_alignment.link_statistics(read_table(spark, folder, "documents"), *vocabularies)
    return linked.select(
        F.col("key").alias("doc_id"), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"
    )


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by rules and by its host's labelled pages.

    A page counts as bad when the label under its number says toxic or low quality.
    """
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    outcomes = read_table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), bad.cast("int").alias("bad"))
    return url_reputation.judge_urls(read_table(spark, folder, "pages"), outcomes, URL_RULES)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one row each."""
    embeddings = read_table(spark, folder, "embeddings")
    model = whitening.fit_whitening(embeddings)
    rows = whitening.whiten(embeddings, model).select("key", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(e) for e in model.explained]) if model else F.array().cast("array<double>")
    return rows.select(
        F.col("key").alias("vec_id"),
        (F.col("at") + 1).alias("component"),
        F.lit(model.rows if model else 0).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )
