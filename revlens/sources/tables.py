"""Read the stored and landed tables of a data folder with fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revlens.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table (``<data_dir>/<name>.parquet``) with its declared schema.

    The schema is given, never inferred, so a file whose types drift fails at
    read time instead of silently changing downstream results."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
