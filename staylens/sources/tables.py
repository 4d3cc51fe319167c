"""Reading the tables of a data folder and writing derived tables.

A data folder holds one Parquet table per name (``<dir>/<name>.parquet``):
``raw_reviews`` (the export as delivered), ``review_predictions`` (predictions
logged by scoring runs) and ``model_runs`` (the registry of runs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.schemas import RAW_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw review export, addressed by column name, every field as text."""
    return read_table(spark, data_dir, "raw_reviews").select(*RAW_COLUMNS)


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_predictions")


def read_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing any earlier one."""
    df.write.mode("overwrite").parquet(path)
