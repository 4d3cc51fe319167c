"""Importing the review export from a header CSV file.

The export file carries no key, so every row gets a ``review_id`` from its
position in the file: rows are tagged with their split (file path and
block start) and a per-task increasing id, each split is counted, the counts
are turned into offsets, and rows are numbered inside their split.  Only one
count per split reaches the driver, no step orders all rows in one task, and
the numbering does not depend on how splits are grouped into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.schemas import CLEAN_EXPORT_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, RAW_TEXT_COLUMNS
from staylens.sources.csv_io import READ_OPTIONS

# What clean reviews are derived from.
CLEANING_COLUMNS = [
    "Hotel_Address",
    "Hotel_Name",
    "Reviewer_Nationality",
    "Total_Number_of_Reviews_Reviewer_Has_Given",
    "Reviewer_Score",
    "lat",
    "lng",
    "Negative_Review",
    "Positive_Review",
    "Tags",
]


def read_raw_csv(
    spark: SparkSession, path: str, multiline: bool = False, first_id: int = 1, ingested_at=None
) -> DataFrame:
    """The export at ``path`` (header CSV) with every field as text,
    addressed by column name, plus ``review_id`` in file order (from
    ``first_id``) and ``ingested_at`` (the import time unless given).

    Keep ``multiline`` off for single-line exports so large files split
    across tasks; turn it on when fields hold line breaks.
    """
    tagged = _tagged(_text_columns(spark, path, RAW_TEXT_COLUMNS, multiline))
    ids = with_file_order_ids(tagged, first_id)
    arrival = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    return ids.withColumn("ingested_at", arrival).select(*RAW_COLUMNS)


def read_export_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """The export at ``path`` for cleaning alone: the ten columns that clean
    reviews are made of, in any order, and nulls for the rest."""
    text = _text_columns(spark, path, CLEANING_COLUMNS, multiline)
    missing = [f for f in RAW_SCHEMA.fields if f.name not in CLEANING_COLUMNS]
    return text.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in missing)).select(*RAW_COLUMNS)


def read_clean_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """A clean review CSV of 13 columns, with ``review_id`` in file order."""
    text = _text_columns(spark, path, CLEAN_EXPORT_COLUMNS, multiline)
    types = {f.name: f.dataType for f in CLEAN_SCHEMA.fields}
    return with_file_order_ids(_tagged(text)).select(
        "review_id", *(F.col(c).cast(types[c]).alias(c) for c in CLEAN_EXPORT_COLUMNS)
    )


def _text_columns(spark: SparkSession, path: str, columns: list[str], multiline: bool) -> DataFrame:
    """The named columns of a header CSV as text; fails if one is missing."""
    text = (
        spark.read.options(**READ_OPTIONS)
        .option("multiLine", "true" if multiline else "false")
        .csv(path)
    )
    missing = [c for c in columns if c not in text.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return text.select(*[F.col(f"`{c}`") for c in columns])


def _tagged(text: DataFrame) -> DataFrame:
    """Rows with their split and an id that increases within it."""
    return text.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )


def with_file_order_ids(tagged: DataFrame, first_id: int = 1) -> DataFrame:
    """Add ``review_id`` = position in file order, from rows tagged with
    ``_file``, ``_block`` and an increasing ``_seq`` within each split."""
    spark = tagged.sparkSession
    counts = tagged.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("n")).collect()
    offsets, running = [], first_id - 1
    for row in sorted(counts, key=lambda r: (r["_file"], r["_block"])):
        offsets.append((row["_file"], row["_block"], running))
        running += row["n"]
    offset_table = spark.createDataFrame(offsets, "_file string, _block long, _offset long")
    within = Window.partitionBy("_file", "_block").orderBy("_seq")
    return (
        tagged.join(offset_table, ["_file", "_block"])
        .withColumn("review_id", (F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_file", "_block", "_seq", "_offset")
    )
