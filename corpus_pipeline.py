"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  Its result is written to the checkpoint folder and read
again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from durableframe.llm import decontamination, packing, quality_model, queries, simhash, surrogates
from durableframe.session import materialize
from durableframe.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects; null and empty texts are scored like any other."""
    model = quality_model.fit(docs, read_table(spark, folder, "labels"))
    return docs.filter(quality_model.score(model, "text") >= queries.MIN_QUALITY)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of several equal rows.

    Texts without words are copies of each other.  Documents without an id stay.
    """
    groups = materialize(simhash.near_copies(docs), "near-copies")
    copies = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("copy"))
    repeated = groups.groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("copy"))
    kept = docs.join(copies, docs["doc_id"] == copies["copy"], "left_anti")
    same = kept["doc_id"] == repeated["copy"]
    return kept.join(repeated, same, "left_anti").union(kept.join(repeated, same, "left_semi").distinct())


def drop_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain items of the benchmark; null and empty texts contain none."""
    return decontamination.without_items(docs, read_table(spark, folder, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets by surrogates; null and empty texts stay as they are."""
    return surrogates.replace_entities(docs, queries.surrogate_key())


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences; a null or empty text is its end token alone."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [("quality", keep_good), ("near_copies", keep_one_copy), ("decontamination", drop_test_items),
          ("personal_data", hide_personal_data), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name}")
    return docs
