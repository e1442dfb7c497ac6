"""From raw documents to packed training sequences, one stage after the other.

Each stage is a function of (spark, docs, sf_dir). Its result is written as
Parquet and read back as the next stage's ``docs``. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorfold.llm.language_id import keep_identified, train_languages
from mirrorfold.llm.mixing import mix_sources
from mirrorfold.llm.packing import join_sequences, pack_documents
from mirrorfold.llm.passage_dedup import cut_passages
from mirrorfold.llm.shingle_join import shingle_components
from mirrorfold.session import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: those that are NULL or have no letter."""
    return keep_identified(docs, train_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents keep the one with the smallest id.

    Of rows that repeat an id one stays. Rows without id cannot be ranked and stay.
    """
    groups = shingle_components(docs, width=5, percent=80)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return (docs.join(kept, on="doc_id", how="left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id is null")).select(docs.columns))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents left without text go."""
    cut = cut_passages(docs).where(F.length(F.trim("text")) > 0)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources reach their target weights."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 2048, with the documents in each."""
    return join_sequences(pack_documents(docs, keep_ids=True))


STAGES = [("identify language", identify_language), ("drop near duplicates", drop_near_duplicates),
          ("drop repeated passages", drop_repeated_passages), ("mix sources", mix), ("pack sequences", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
