"""Streaming sources: folders where Parquet files of report rows or archives arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.schema import ARCHIVE_SCHEMA, REPORT_SCHEMA


def report_stream(spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Report rows arriving as Parquet files in ``folder`` (fixed schema, no inference)."""
    reader = spark.readStream.schema(REPORT_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def archive_stream(spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fetched archives arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(ARCHIVE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
