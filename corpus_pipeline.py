"""Preparation of a document table for language-model training, stage by stage.

Toxic documents go, then near copies, then passages that repeat an earlier
document, then documents that give benchmark items away; what is left is packed
into token sequences.  Every stage works on all that the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowwatch.llm.decontamination import benchmark_leaks
from rowwatch.llm.near_duplicates import near_duplicates
from rowwatch.llm.packing import pack_documents
from rowwatch.llm.queries import word_tokenizer
from rowwatch.llm.repeated_passages import remove_repeated_passages
from rowwatch.llm.toxicity import fit_classifier, toxicity_scores
from rowwatch.session import fresh_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not call toxic."""
    model = fit_classifier(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity_scores(docs, model).where("score < 0.5").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id of each group linked by at least 80 per cent common shingles.

    Repeated rows of one document become one; rows without an id stay.
    """
    copies = near_duplicates(docs, percent=80).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier document has.

    A document that repeats nothing keeps its text unchanged.
    """
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    cleaned = remove_repeated_passages(docs).withColumn("text", text)
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that neither contain nor paraphrase a benchmark item."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences with their token ids."""
    return pack_documents(docs, word_tokenizer(), with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written as Parquet for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
