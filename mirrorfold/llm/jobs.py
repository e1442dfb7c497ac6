"""Corpus jobs over the tables of a data folder: each reads ``documents`` whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorfold.llm.decontamination import find_leaks
from mirrorfold.llm.language_id import identify_languages, train_languages
from mirrorfold.llm.lexical_search import best_documents
from mirrorfold.llm.mixing import mix_sources
from mirrorfold.llm.packing import pack_documents
from mirrorfold.llm.passage_dedup import remove_repeated_passages
from mirrorfold.llm.quality_outliers import quality_verdicts
from mirrorfold.llm.sharding import kd_shards
from mirrorfold.llm.shingle_join import shingle_components
from mirrorfold.llm.text_scores import score_documents


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def fold(doc_id: Column) -> Column:
    """One of five parts of the corpus, by the CRC-32 of the id's digits."""
    return F.crc32(F.encode(doc_id.cast("string"), "utf-8")) % 5


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_documents(spark, sf_dir)
    found = identify_languages(docs, train_languages(docs.where(fold(F.col("doc_id")) != 0)))
    return found.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "lang_pred", "score", "spans")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is worth keeping."""
    return quality_verdicts(read_documents(spark, sf_dir))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language model scores of every document, learned from four fifths of them."""
    scores = score_documents(read_documents(spark, sf_dir), learn="crc32(encode(string(doc_id), 'utf-8')) % 5 <> 1")
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """A shard and a place in it for every document; shards have nearly equal bytes."""
    placed = kd_shards(read_documents(spark, sf_dir), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048."""
    return pack_documents(read_documents(spark, sf_dir))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 % or more."""
    return shingle_components(read_documents(spark, sf_dir), width=4, percent=85)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return remove_repeated_passages(read_documents(spark, sf_dir))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A training mixture in which large sources weigh less than their size."""
    return mix_sources(read_documents(spark, sf_dir))


def leaked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is also in the benchmark, and in which of its items."""
    leaks = find_leaks(read_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    ids = F.concat_ws(",", F.array_sort(F.transform("items", lambda i: i.cast("string"))))
    return leaks.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.encode(ids, "utf-8"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def benchmark_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item in their words."""
    return best_documents(read_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
