"""Daily accuracy of scoring runs while predictions and reviews still arrive.

Predictions and reviews are two streams, and either may be ahead.  Both go
through one query, whose micro-batches join what is new on one side with all
that waits on the other.  The truth is a review's first version, so the store
keeps the first version of every review, to recognise later ones.  Predictions
wait only as long as a review in reach of them can still arrive.

The streaming checkpoint lies in the store's own folder.  A micro-batch that
runs again after a stop is known by its number and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.dates import utc_day
from staylens.operators import cleaning
from staylens.operators.incremental import PART, REVIEWS_PER_PART, review_part
from staylens.plans import sql_text
from staylens.plans.incremental import BatchStore, parts_of

LOGGED_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("review_id", T.LongType(), False),
        T.StructField("label", T.DoubleType(), True),
        T.StructField("prediction", T.DoubleType(), True),
        T.StructField("scored_at", T.TimestampType(), False),
    ]
)
# First versions of reviews (run_id is null) and waiting predictions.
STATE_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
        T.StructField("truth", T.DoubleType(), True),
        *(T.StructField(f.name, f.dataType, True) for f in LOGGED_SCHEMA if f.name != "review_id"),
    ]
)
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("day", T.DateType(), True),
        T.StructField("matched", T.LongType(), True),
        T.StructField("correct", T.LongType(), True),
    ]
)
# How far each stream has come, in microseconds since the epoch.
CLOCK_SCHEMA = T.StructType([T.StructField("reviews", T.LongType(), True), T.StructField("predictions", T.LongType(), True)])

MATCH_WITHIN_DAYS = 365
_MICROS_PER_DAY = 86_400_000_000


def read_prediction_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The prediction log as a stream of Parquet files, oldest files first."""
    reader = spark.readStream.schema(LOGGED_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _first_versions(rows: DataFrame) -> DataFrame:
    """The stored version of each review, else the earliest new one."""
    version = F.struct("new", "ingested_at", "truth")
    found = rows.where(F.col("run_id").isNull()).groupBy(PART, "review_id").agg(F.min(version).alias("v"))
    return found.select(PART, "review_id", "v.*")


def _distinct_predictions(rows: DataFrame) -> DataFrame:
    """Each prediction once; ``new`` only if it was not stored before."""
    logged = rows.where(F.col("run_id").isNotNull())
    return logged.groupBy(PART, *LOGGED_SCHEMA.names).agg(F.min("new").alias("new"))


def _new_matches(reviews: DataFrame, predictions: DataFrame, within: int) -> DataFrame:
    """Counts per run and day of the pairs of which one side is new."""
    fresh = F.col("r.new") | F.col("p.new")
    apart = F.abs(F.unix_micros("scored_at") - F.unix_micros("ingested_at"))
    pairs = reviews.alias("r").join(predictions.alias("p"), [PART, "review_id"])
    return (
        pairs.where(fresh & F.col("truth").isNotNull() & (apart <= within))
        .groupBy("run_id", utc_day(F.col("scored_at")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("matched"),
            F.count_if(F.col("prediction") == F.col("truth")).cast("long").alias("correct"),
        )
    )


def _still_needed(clock, within: int) -> Column:
    """Whether a coming review can match a prediction, or a repeat of it arrive."""
    scored = F.unix_micros("scored_at")
    if clock["reviews"] is None:
        return F.lit(True)
    return (scored >= clock["reviews"] - within) | (scored >= clock["predictions"])


def stream_live_accuracy(
    spark: SparkSession,
    predictions: DataFrame,
    reviews: DataFrame,
    runs: DataFrame,
    store_root: str,
    match_within_days: int = MATCH_WITHIN_DAYS,
    reviews_per_part: int = REVIEWS_PER_PART,
) -> DataFrame:
    """Per sentiment run and UTC day of scoring: predictions ``matched`` with
    a review's first version, and how many of them were ``correct``.

    ``predictions`` is a stream in the order of ``scored_at``, ``reviews`` one
    of raw export rows in the order of ``ingested_at``, and ``runs`` the table
    of model runs.  A prediction and a review match up to
    ``match_within_days`` apart.  First versions without text or score have no
    truth.  Repeated rows count once.  Runs until both sources are drained;
    a further call with the same ``store_root`` goes on from there.
    """
    store = BatchStore(spark, store_root)
    last = {"commit": store.last_commit()}
    within = match_within_days * _MICROS_PER_DAY
    sentiment_runs = runs.where(F.col("task") == "sentiment").select("run_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        commit = last["commit"]
        if commit is not None and batch_id <= commit["batch_id"]:
            return
        arrived = batch.withColumn(PART, review_part(reviews_per_part)).persist()
        state = None
        try:
            parts = parts_of(arrived)
            stored = store.parted_table(commit, "state", STATE_SCHEMA, parts).withColumn(PART, review_part(reviews_per_part))
            wanted = arrived.where(F.col("run_id").isNull()).unionByName(arrived.join(sentiment_runs, "run_id", "left_semi"))
            rows = stored.withColumn("new", F.lit(False)).unionByName(wanted.withColumn("new", F.lit(True)))
            first, logged = _first_versions(rows), _distinct_predictions(rows)
            state = first.unionByName(logged, allowMissingColumns=True).persist()
            clock = (
                arrived.select(F.unix_micros("ingested_at").alias("reviews"), F.unix_micros("scored_at").alias("predictions"))
                .unionByName(store.table(commit, "clock", CLOCK_SCHEMA))
                .agg(F.max("reviews").alias("reviews"), F.max("predictions").alias("predictions"))
                .first()
            )
            is_review = F.col("run_id").isNull()
            found = _new_matches(
                state.where(is_review).select(PART, "review_id", "new", "ingested_at", "truth"),
                state.where(~is_review).select(PART, "review_id", "new", "run_id", "prediction", "scored_at"),
                within,
            )
            counts = store.table(commit, "counts", COUNTS_SCHEMA).unionByName(found)
            counts = counts.groupBy("run_id", "day").agg(F.sum("matched").alias("matched"), F.sum("correct").alias("correct"))
            kept = state.where(is_review | _still_needed(clock, within)).select(*STATE_SCHEMA.names, PART).repartition(max(1, len(parts)), PART)
            # Parts without any row left have no folder to read later.
            filled = parts_of(kept)
            last["commit"] = store.commit(
                commit,
                {"counts": counts, "clock": spark.createDataFrame([clock], CLOCK_SCHEMA)},
                {"state": (kept, filled)},
                batch_id=batch_id,
            )
        finally:
            arrived.unpersist()
            if state is not None:
                state.unpersist()

    truth = F.when(F.col("kept"), F.col("sentiment")).cast("double").alias("truth")
    versions = cleaning.clean_versions(reviews).select("review_id", "ingested_at", truth)
    events = versions.unionByName(predictions.select(*LOGGED_SCHEMA.names), allowMissingColumns=True)
    writer = events.writeStream.foreachBatch(apply).option("checkpointLocation", f"{store.root}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    counts = store.table(last["commit"], "counts", COUNTS_SCHEMA)
    return counts.withColumn("accuracy", F.col("correct") / F.col("matched"))


# The same over both tables at once, in DuckDB SQL.
LIVE_ACCURACY_SQL = f"""
WITH first_raw AS (
  SELECT * FROM raw_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at) = 1),
truth AS ({sql_text.clean_select_sql('first_raw')}),
logged AS (
  SELECT DISTINCT run_id, review_id, label, prediction, scored_at FROM review_predictions
  WHERE run_id IN (SELECT run_id FROM model_runs WHERE task = 'sentiment')),
pair AS (
  SELECT run_id, CAST(make_timestamp(epoch_us(scored_at)) AS DATE) AS day, prediction = sentiment AS good
  FROM logged JOIN truth USING (review_id)
  WHERE sentiment IS NOT NULL AND abs(epoch_us(scored_at) - epoch_us(ingested_at)) <= 365 * 86400000000)
SELECT run_id, day, count(*) AS matched, count(*) FILTER (good) AS correct, count(*) FILTER (good) / count(*) AS accuracy
FROM pair GROUP BY run_id, day"""
