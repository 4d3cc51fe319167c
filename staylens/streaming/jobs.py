"""Streaming jobs over the export read as a stream of Parquet files.

* Cleaning is stateless and appends to a Parquet file sink, whose commit log
  makes the output exactly-once across restarts.
* The hotel summary and the daily counts are kept by ``foreachBatch`` in a
  :class:`~staylens.plans.incremental.BatchStore`; applying a micro-batch
  again after a restart leaves the same tables.
* Scoring loads the saved pipeline once per query and leaves out deliveries
  that the predictions table already has, however late they arrive.

Every job takes the source folder, output folders and a checkpoint folder
as arguments, runs until the source is drained (``availableNow``) and
returns the resulting table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions import parse_review_date
from staylens.functions.dates import utc_day, utc_midnight_micros
from staylens.operators import cleaning
from staylens.operators.incremental import PART, summary_versions
from staylens.plans import incremental, sql_text
from staylens.schemas import CLEAN_COLUMNS, RAW_SCHEMA
from staylens.session import path_exists

LATE_AFTER_DAYS = 45

SEEN_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType(), True),
        T.StructField("review_date", T.DateType(), True),
        T.StructField("review_id", T.LongType(), False),
        T.StructField("on_time", T.BooleanType(), True),
    ]
)
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType(), True),
        T.StructField("review_date", T.DateType(), True),
        T.StructField("reviews", T.LongType(), True),
        T.StructField("late_dropped", T.LongType(), True),
    ]
)

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
        T.StructField("label", T.DoubleType(), True),
        T.StructField("prediction", T.DoubleType(), True),
        T.StructField("arrival_day", T.DateType(), True),
    ]
)

PREDICTION_KEYS = ["arrival_day", "review_id", "ingested_at"]


def read_raw_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1, glob: str | None = None
) -> DataFrame:
    """The export as a stream of Parquet files in ``source_dir``, with the
    declared raw schema (no inference), oldest files first."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source_dir)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_clean_reviews(spark: SparkSession, source: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Clean every arriving row and append kept rows to the clean table."""
    cleaned = cleaning.clean_reviews(source)
    _run(cleaned.writeStream.format("parquet").option("path", table_path).outputMode("append"), checkpoint)
    return spark.read.parquet(table_path).select(*CLEAN_COLUMNS)


def _applied(store: incremental.BatchStore, step):
    """Apply ``step`` to every micro-batch.  A batch that is replayed after a
    restart, or seen again under a new checkpoint, changes nothing, because
    the newest version of a review wins.  The commit log is read once when
    the query starts; each step returns the commit it wrote."""
    last = {"commit": store.last_commit()}

    def run(batch: DataFrame, batch_id: int) -> None:
        last["commit"] = step(store, last["commit"], batch, batch_id)

    return run


def stream_hotel_summary(spark: SparkSession, source: DataFrame, store_root: str, checkpoint: str) -> DataFrame:
    """Per-address score statistics kept current as reviews and edits
    arrive; each micro-batch upserts the rows of the addresses it changes.
    Rows are cleaned in the stream, so only the columns in use are read."""
    store = incremental.BatchStore(spark, store_root)

    def step(store, commit, batch, batch_id):
        return incremental.apply_summary_batch(store, commit, batch, batch_id=batch_id)

    _run(summary_versions(source).writeStream.foreachBatch(_applied(store, step)), checkpoint)
    return store.table(store.last_commit(), "summary", incremental.SUMMARY_SCHEMA)


def daily_rows(raw: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """(city, review_date, review_id, on_time) of kept rows with a readable
    review date; on time means arriving less than ``late_after_days + 1``
    days after midnight (UTC) starting the review date."""
    clean = cleaning.clean_reviews(raw, keep=("Review_Date",))
    dated = clean.select(
        "city", parse_review_date(F.col("Review_Date")).alias("review_date"), "review_id", "ingested_at"
    ).where(F.col("review_date").isNotNull())
    limit = utc_midnight_micros(F.col("review_date")) + F.lit((late_after_days + 1) * 86_400_000_000)
    return dated.select("city", "review_date", "review_id", (F.unix_micros("ingested_at") < limit).alias("on_time"))


def _seen(rows: DataFrame, *more: str) -> DataFrame:
    return rows.groupBy(*more, "city", "review_date", "review_id").agg(F.max("on_time").alias("on_time"))


def _daily_counts(seen: DataFrame) -> DataFrame:
    return (
        seen.groupBy("city", "review_date")
        .agg(
            F.count_if("on_time").cast("long").alias("reviews"),
            F.count_if(~F.col("on_time")).cast("long").alias("late_dropped"),
        )
        .where(F.col("reviews") > 0)
    )


def daily_review_counts(raw: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """The daily counts over a whole (static) export."""
    return _daily_counts(_seen(daily_rows(raw, late_after_days)))


def stream_daily_review_counts(
    spark: SparkSession, source: DataFrame, store_root: str, checkpoint: str, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Distinct reviews per city and review day, ignoring those that arrive
    more than ``late_after_days`` days late (counted as late_dropped when a
    review has no timely row for that day)."""
    store = incremental.BatchStore(spark, store_root)
    week = F.floor(F.unix_date("review_date") / 7).cast("int")

    def step(store, commit, batch, batch_id):
        counts = store.table(commit, "counts", DAILY_SCHEMA)
        fresh = _seen(daily_rows(batch, late_after_days)).persist()
        try:
            # Reviews are kept by week of their day, so late ones touch few parts.
            weeks = incremental.parts_of(fresh.select(week.alias(PART)))
            seen = store.parted_table(commit, "seen", SEEN_SCHEMA, weeks)
            # A task for each week, however many weeks there are.
            rows = seen.unionByName(fresh).withColumn(PART, week).repartition(max(1, len(weeks)), PART)
            merged = _seen(rows, PART)
            new_counts = counts.where(~week.isin(weeks)).unionByName(_daily_counts(merged))
            return store.commit(commit, {"counts": new_counts}, {"seen": (merged, weeks)}, batch_id=batch_id)
        finally:
            fresh.unpersist()

    _run(source.writeStream.foreachBatch(_applied(store, step)), checkpoint)
    return store.table(store.last_commit(), "counts", DAILY_SCHEMA)


def scored_versions(raw: DataFrame, model: PipelineModel) -> DataFrame:
    """Predictions for the kept rows of ``raw``, one for each version of a review.

    Copies are found after scoring, so that no review text is shuffled for it.
    """
    rows = cleaning.clean_reviews(raw).select(
        utc_day(F.col("ingested_at")).alias("arrival_day"),
        "review_id",
        "ingested_at",
        F.col("sentiment").cast("double").alias("label"),
        "review_text",
    )
    return model.transform(rows).select(*PREDICTION_SCHEMA.names).dropDuplicates(PREDICTION_KEYS)


def stream_score_reviews(
    spark: SparkSession, source: DataFrame, model: PipelineModel, table_path: str, checkpoint: str
) -> DataFrame:
    """Clean arriving rows, score kept rows with ``model`` and append one
    row per distinct (review_id, ingested_at) to the predictions table.

    The table is partitioned by arrival day, so a micro-batch is compared
    with the stored rows of its own days only.
    """
    def score(batch: DataFrame, batch_id: int) -> None:
        stored = _predictions(spark, table_path)
        days = [r[0] for r in batch.select(utc_day(F.col("ingested_at"))).distinct().collect()]
        known = stored.where(F.col("arrival_day").isin(days)).select(*PREDICTION_KEYS)
        fresh = scored_versions(batch, model).join(known, PREDICTION_KEYS, "left_anti").select(*PREDICTION_SCHEMA.names)
        # Few files a day: rows of a day are written together, a very full day by several tasks.
        fresh.hint("rebalance", "arrival_day").write.mode("append").partitionBy("arrival_day").parquet(table_path)

    _run(source.writeStream.foreachBatch(score), checkpoint)
    return _predictions(spark, table_path).select("review_id", "ingested_at", "label", "prediction")


def _predictions(spark: SparkSession, table_path: str) -> DataFrame:
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    return spark.read.schema(PREDICTION_SCHEMA).parquet(table_path)


# The final daily counts over the whole export, in DuckDB SQL.
STREAM_DAILY_REVIEW_COUNTS_SQL = sql_text.CLEAN_CTES + f""", d AS (
  SELECT city, {sql_text.review_date_sql('Review_Date')} AS review_date, review_id, ingested_at FROM clean_dated),
k AS (
  SELECT city, review_date, review_id,
         bool_or(epoch_us(ingested_at) < (CAST(review_date - DATE '1970-01-01' AS BIGINT) + 46) * 86400000000) AS on_time
  FROM d WHERE review_date IS NOT NULL GROUP BY ALL)
SELECT city, review_date, count(*) FILTER (WHERE on_time) AS reviews,
       count(*) FILTER (WHERE NOT on_time) AS late_dropped
FROM k GROUP BY city, review_date HAVING count(*) FILTER (WHERE on_time) > 0"""
