"""From raw documents to training sequences: each stage takes the documents that the one
before it kept, and returns documents; the last returns their places in sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.llm.mixing import mixed_documents
from revlens.llm.neardup import one_of_each
from revlens.llm.packing import pack_documents
from revlens.llm.pii import without_personal_data
from revlens.llm.quality import keep_good
from revlens.session import store_table
from revlens.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of bad quality go."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return one_of_each(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data is replaced by its kind."""
    return without_personal_data(docs)


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources are cut or repeated to their target weights."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents become tokens, packed into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source weights", source_weights),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
