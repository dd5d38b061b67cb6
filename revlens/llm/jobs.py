"""One runnable job for each corpus operation: ``job(spark, data_dir)`` reads the tables of a data
folder whole and returns the operation's result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.llm.clustering import cluster_vectors
from revlens.llm.infill import infill_report
from revlens.llm.mixing import mixing_report
from revlens.llm.neardup import near_duplicates
from revlens.llm.neighbours import nearest
from revlens.llm.packing import pack_documents
from revlens.llm.passages import repeated_passages
from revlens.llm.pii import personal_data_report
from revlens.llm.quality import quality_report
from revlens.llm.tokens import count_tokens
from revlens.llm.toxicity import toxicity_report
from revlens.llm.urls import judge_urls
from revlens.sources.tables import table_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents repeat a passage of another one, and which occurrence stays."""
    return repeated_passages(_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth training on, by rules whose reliability is estimated."""
    return quality_report(_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest others for every vector whose id is divisible by 20."""
    return nearest(spark.read.parquet(table_path(data_dir, "embeddings")), "vec_id % 20 = 0")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document, and words that give it away."""
    return personal_data_report(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    return mixing_report(_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, on shingles of four words."""
    return near_duplicates(_documents(spark, data_dir), shingle_words=4)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the address rules allow."""
    return judge_urls(spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")).drop("url")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document by greedy longest match."""
    return count_tokens(_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return pack_documents(_documents(spark, data_dir))


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for infilling, with digests of the result and of the restored text."""
    return infill_report(_documents(spark, data_dir))


def toxic_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labels."""
    return toxicity_report(_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels")))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each vector, by ten rounds around eight centroids."""
    return cluster_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
