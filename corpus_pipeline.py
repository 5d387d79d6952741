"""From raw documents to packed training sequences, one stage after the other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.decontamination import decontaminate
from lendlake.llm.packing import pack_documents
from lendlake.llm.private_data import pseudonymise_documents
from lendlake.llm.quality import keep_good_documents, train_quality_model
from lendlake.llm.queries import fold, pseudonym_key, tokenizer_path
from lendlake.llm.simhash import drop_near_duplicates
from lendlake.llm.storage import stored, table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = table(spark, folder, "labels").where(fold("doc_id", 3) != 1)
    return keep_good_documents(docs, train_quality_model(docs, labels))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of the texts and drop documents that are mostly benchmark."""
    cleaned = decontaminate(docs, table(spark, folder, "benchmark"))
    return cleaned.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def hide_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace private data by pseudonyms of the same format."""
    return pseudonymise_documents(docs, pseudonym_key(spark))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_copy),
    ("decontamination", remove_benchmarks),
    ("private_data", hide_private_data),
    ("packing", pack),
]


def changes_by_source(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per source: rows and characters before and after a stage, and how many rows it dropped and changed.

    Rows are told apart by id and text; repeated rows count each, null sources are one source.
    """
    text = F.coalesce("text", F.lit(""))
    row = ["source", "doc_id", F.xxhash64("text").alias("hash"), F.length(text).cast("long").alias("chars")]
    both = before.select(*row, F.lit(1).alias("into"), F.lit(0).alias("out")).unionByName(after.select(*row, F.lit(0).alias("into"), F.lit(1).alias("out")))
    rows = both.groupBy("source", "doc_id", "hash", "chars").agg(F.sum("into").alias("into"), F.sum("out").alias("out"))
    return rows.groupBy("source").agg(
        F.sum("into").alias("rows_in"),
        F.sum("out").alias("rows_out"),
        (F.sum("into") - F.sum("out")).alias("dropped"),
        F.sum(F.greatest(F.col("out") - F.col("into"), F.lit(0))).alias("changed"),
        F.sum(F.col("chars") * F.col("into")).alias("chars_in"),
        F.sum(F.col("chars") * F.col("out")).alias("chars_out"),
    )


def source_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each stage before packing dropped and changed, per source of documents: which sources are worth keeping."""
    docs, reports = table(spark, folder, "documents"), []
    for place, (name, stage) in enumerate(STAGES[:-1], 1):
        left = stored(stage(spark, docs, folder), f"report-{name}")
        reports.append(changes_by_source(docs, left).withColumns({"step": F.lit(place), "stage": F.lit(name)}))
        docs = left
    return reduce(DataFrame.unionByName, reports)


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents below ``folder``; each stage's result is stored for the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
