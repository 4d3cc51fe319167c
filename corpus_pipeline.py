"""From raw documents to a training mix, one corpus operator after another.

Each stage takes the documents that the one before it left, and its result is
written as a table before the next one reads it, so a lost executor or a
restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import contamination, jobs, mixing, simhash, suffixes
from staylens.session import fresh_dir
from staylens.sources.tables import read_table, write_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    model = jobs.train_toxicity(spark, data_dir)
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.first_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occurred in an earlier document; ``n_chars`` follows."""
    left = suffixes.remove_repeats(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that repeat a passage of a benchmark item."""
    return contamination.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix, with ``copies``: how often each is taken."""
    mixed = mixing.mix(docs, jobs.SOURCE_WEIGHTS).where("mix.copies > 0")
    return mixed.select(*docs.columns, F.col("mix.copies").alias("copies"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        write_parquet(stage(spark, docs, data_dir), path)
        docs = spark.read.parquet(path)
    return docs
