"""Published queries of the corpus operators: each takes (spark, folder of tables)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.archives import read_archives, write_archives
from lendlake.llm.decontamination import contamination_report
from lendlake.llm.language import language_of, train_language_model
from lendlake.llm.neighbours import nearest_neighbours
from lendlake.llm.packing import pack_documents
from lendlake.llm.private_data import pseudonymise_documents
from lendlake.llm.quality import quality_score, train_quality_model
from lendlake.llm.sharding import shard_documents
from lendlake.llm.simhash import near_duplicate_groups
from lendlake.llm.storage import new_folder, table
from lendlake.llm.webpages import main_text

SHARDS = 16
#: The session setting that holds the secret key of the pseudonyms.
KEY_SETTING = "spark.lendlake.pseudonymKey"


def fold(key: str, folds: int) -> Column:
    """A repeatable fold of a row: the CRC-32 of its key as text, modulo ``folds``; 0 for null keys."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of the session; without one, a random key that lasts as long as the session."""
    if spark.conf.get(KEY_SETTING, None) is None:
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes; ``slot`` is the place within the shard."""
    placed = shard_documents(table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, word for word."""
    return contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with private data replaced by format-preserving pseudonyms."""
    return pseudonymise_documents(table(spark, folder, "documents"), pseudonym_key(spark))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that never saw the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 5) == 0
    model = train_language_model(docs.where(~held_out).select("text", "lang"))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, from a model that never saw the labels of the held-out third."""
    docs, held_out = table(spark, folder, "documents").select("doc_id", "text"), fold("doc_id", 3) == 1
    model = train_quality_model(docs, table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings of each embedding whose id is divisible by 100."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint in hexadecimal and its group of near duplicates."""
    groups = near_duplicate_groups(table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages written as WARC archives and read back: how each page is stored."""
    archives = new_folder(spark, "archives")
    write_archives(table(spark, folder, "pages"), archives)
    found = read_archives(spark, archives, payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
