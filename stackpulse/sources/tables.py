"""Batch and streaming readers of the raw fleet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stackpulse.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table as a batch DataFrame with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_table_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the Parquet files landing under ``path`` as a stream of table ``name``."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
