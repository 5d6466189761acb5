"""The operators over the standard tables, one function for each, taking ``(spark, source_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowwatch.llm.byte_pairs import token_counts
from rowwatch.llm.decontamination import benchmark_leaks
from rowwatch.llm.domain_scores import cross_entropy_difference
from rowwatch.llm.fingerprints import edited_fingerprints
from rowwatch.llm.host_trust import ALLOW, BLOCK, Rule, judged_urls
from rowwatch.llm.main_text import main_texts
from rowwatch.llm.near_duplicates import near_duplicates
from rowwatch.llm.packing import pack_documents
from rowwatch.llm.repeated_passages import remove_repeated_passages
from rowwatch.llm.sharding import balanced_shards
from rowwatch.llm.toxicity import fit_classifier, toxicity_scores

HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def word_tokenizer(folder: str | None = None) -> str:
    """The lower-case word tokenizer's definition, from ``folder`` or the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def benchmark_leak_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document and benchmark item whose text it contains or paraphrases."""
    return benchmark_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def quality_domain_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each document reads like those labelled as good, against all documents."""
    good = _table(spark, source_dir, "labels").where("quality = 1")
    return cross_entropy_difference(_table(spark, source_dir, "documents"), good)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, copies together."""
    return balanced_shards(_table(spark, source_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    return remove_repeated_passages(_table(spark, source_dir, "documents").select("doc_id", "text")).select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(_table(spark, source_dir, "pages"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents' tokens in sequences of at most 2,048."""
    return pack_documents(_table(spark, source_dir, "documents"), word_tokenizer())


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training."""
    documents = _table(spark, source_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labels = _table(spark, source_dir, "labels").where(f"NOT ({HELD_OUT})")
    scored = toxicity_scores(documents, fit_classifier(documents, labels))
    held_out = F.coalesce(F.expr(HELD_OUT), F.lit(False))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed 2,048."""
    return token_counts(_table(spark, source_dir, "documents"), word_tokenizer())


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it."""
    return edited_fingerprints(_table(spark, source_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85 per cent common shingles of five words."""
    return near_duplicates(_table(spark, source_dir, "documents"), percent=85)


URL_RULES = (Rule(BLOCK, "net"), Rule(ALLOW, "example.net", "/en/"), Rule(BLOCK, "example.com", "/de/"), Rule(ALLOW, "org", "/fr/"))


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page may be used, by rules on its URL or else by the links between hosts."""
    return judged_urls(_table(spark, source_dir, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")
