"""Jobs of ``(spark, tables_dir)`` that apply the operators to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm import (decontamination, importance, licenses, main_text, merkle, near_duplicates, packing, source_mix, token_files, toxicity,
                           url_reputation, vector_graph, whitening)
from paystream.session import table_path

#: One vector in so many is a query of the neighbour search.
QUERY_STEP = 50


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in sequences of 2048 tokens."""
    return packing.packed(_table(spark, tables_dir, "documents"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.page_texts(_table(spark, tables_dir, "pages"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by its host's reputation."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_reputation.url_verdicts(pages, url_reputation.outcomes_from_labels(pages, _table(spark, tables_dir, "labels")))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return vector_graph.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids as read back from the written token files."""
    return token_files.token_file_index(_table(spark, tables_dir, "documents"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names."""
    return licenses.licence_labels(_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return merkle.edit_fingerprints(_table(spark, tables_dir, "documents"))


def document_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix by source weights takes."""
    return source_mix.source_mix(_table(spark, tables_dir, "documents")).drop("copies")


def document_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document resembles the benchmark, and the sample drawn by it."""
    return importance.importance_sample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four strongest components, whitened."""
    return whitening.whitened(_table(spark, tables_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS BIGINT)"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in the benchmark, and a digest of the items that hold them."""
    found = decontamination.benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
