"""Ready-made jobs over the text tables of a folder: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import logging
import os
import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import scratch_path
from ..sources.tables import read_table
from . import (archives, decontamination, nearest, packing, phrases, quality_model, quality_rules, repeats, simhash,
               surrogates, token_files)

#: Documents with at least this quality score are kept.
MIN_QUALITY = 0.3


def tokenizer_file() -> str:
    """The tokenizer the jobs encode with, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def surrogate_key() -> str:
    """The secret that surrogates depend on, from SURROGATE_KEY.

    Where it is unset, each call makes a new one, so that nobody can work out surrogates afterwards.
    """
    if "SURROGATE_KEY" not in os.environ:
        logging.getLogger(__name__).warning("SURROGATE_KEY is not set; surrogates of this run use a random key")
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def judge_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule results of every document, and whether it is kept by itself and its host."""
    return quality_rules.judge(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of its near copies."""
    return simhash.near_copies(read_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and return each document's place, length and checksum as read back."""
    manifest = token_files.write_tokens(read_table(spark, folder, "documents"), scratch_path(spark, "tokens"), tokenizer_file())
    return token_files.read_documents(manifest)


def replace_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets in their texts."""
    return surrogates.replace_entities(read_table(spark, folder, "documents"), surrogate_key())


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a test item that it contains, with the scores of the best passage."""
    return decontamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and return their records as read back."""
    manifest = archives.write_archives(read_table(spark, folder, "pages"), scratch_path(spark, "archives"))
    return archives.read_archives(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages of 50 words or more that other documents have too."""
    return repeats.shared_passages(read_table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = quality_model.fit(docs, labels.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_model.score(model, "text").alias("score")) \
        .withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product."""
    return nearest.exact_top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of two to five words in each language of the documents."""
    return phrases.collocations(read_table(spark, folder, "documents"))
