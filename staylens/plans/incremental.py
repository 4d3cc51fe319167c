"""Incremental jobs: keep the clean table and the hotel summary current as
export batches arrive.

Each store lives in one folder of the shared file system:

* ``snapshots/<version>-<id>/<table>`` - what one batch wrote.  Small tables
  are written whole.  The large ones, which hold a row per review, are split
  into parts (``<table>/part=<n>``) and a batch writes only those it changes.
* ``progress/<version>`` - the commit log.  A batch counts as applied once
  its progress record is written: the snapshot, the snapshot that holds each
  part, and the upper ``ingested_at`` bound covered.  A stop before that
  leaves an unreferenced snapshot and the batch is simply applied again on
  restart.

Batches are taken by ``ingested_at`` ranges.  A batch whose range ends at
or before the recorded bound is skipped, and applying a batch twice leaves
the same tables because the newest version of a review always wins.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators import incremental
from staylens.plans import hotels as hotels_plan
from staylens.plans import sql_text as reviews_sql
from staylens.schemas import CLEAN_SCHEMA, SUMMARY_COLUMNS
from staylens.session import folder_names, fresh_dir, remove_own
from staylens.sources.tables import read_raw_reviews, write_parquet

PARTS_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType(), False),
        T.StructField(incremental.PART, T.IntegerType(), False),
        T.StructField("snapshot", T.StringType(), False),
    ]
)
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("snapshot", T.StringType(), False),
        T.StructField("through", T.TimestampType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("parts", T.ArrayType(PARTS_SCHEMA), True),
    ]
)
STATE_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("kept", T.BooleanType(), False)])
# The summary needs five columns of a review, not its text.
SUMMARY_STATE_SCHEMA = T.StructType([f for f in STATE_SCHEMA.fields if f.name in incremental.SUMMARY_STATE_COLUMNS])
VERSIONS_SCHEMA = T.StructType([*SUMMARY_STATE_SCHEMA.fields, T.StructField("batch", T.IntegerType(), False)])
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("hotel_address", T.StringType(), True),
        T.StructField("score", T.DoubleType(), True),
        T.StructField("reviews", T.LongType(), False),
    ]
)
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("hotel_address", T.StringType(), True),
        T.StructField("average_score", T.DoubleType(), True),
        T.StructField("standard_deviation", T.DoubleType(), True),
        T.StructField("skew", T.DoubleType(), True),
        T.StructField("number_of_reviews", T.LongType(), True),
    ]
)
DEFAULT_BATCHES = 4
# Progress records keep batch bounds to the microsecond.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class BatchStore:
    """Versioned tables plus a commit log in one shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # (snapshot, folder in it) that this object wrote, and that the newest version uses.
        self._written: set[tuple[str, str]] = set()
        self._in_use: set[tuple[str, str]] = set()

    @property
    def progress_dir(self) -> str:
        return f"{self.root}/progress"

    def last_commit(self):
        """The newest progress record, or None before the first batch."""
        for version in sorted(folder_names(self.spark, self.progress_dir), reverse=True):
            record = (
                self.spark.read.schema(PROGRESS_SCHEMA)
                .option("timestampFormat", TIMESTAMP_FORMAT)
                .json(f"{self.progress_dir}/{version}")
                .first()
            )
            # A stop while a record was written leaves a folder without one.
            if record is not None:
                return record
        return None

    def table(self, commit, name: str, schema: T.StructType) -> DataFrame:
        """A table that is written whole."""
        if commit is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{commit['snapshot']}/{name}")

    def parted_table(self, commit, name: str, schema: T.StructType, parts: list[int] | None = None) -> DataFrame:
        """A table that is kept in parts: all of it, or only ``parts``."""
        held = _part_snapshots(commit, name)
        folders = [f"{held[n]}/{_part_folder(name, n)}" for n in sorted(held) if parts is None or n in parts]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def commit(
        self,
        previous,
        tables: dict[str, DataFrame],
        changed: dict[str, tuple[DataFrame, list[int]]] | None = None,
        through: dt.datetime | None = None,
        batch_id: int | None = None,
    ):
        """Write a new snapshot, then record progress: the ``ingested_at``
        bound covered, or the micro-batch id applied.

        ``tables`` are written whole.  ``changed`` holds, for each table kept
        in parts, the new rows of the parts that change and their numbers.
        """
        version = 0 if previous is None else previous["version"] + 1
        snapshot = f"{self.root}/snapshots/{version:08d}-{uuid.uuid4().hex}"
        in_use, listed = set(), []
        for name, df in tables.items():
            write_parquet(df, f"{snapshot}/{name}")
            in_use.add((snapshot, name))
        for name, (df, parts) in (changed or {}).items():
            df.write.partitionBy(incremental.PART).parquet(f"{snapshot}/{name}")
            held = _part_snapshots(previous, name) | dict.fromkeys(parts, snapshot)
            in_use |= {(s, _part_folder(name, n)) for n, s in held.items()}
            listed += [Row(table=name, part=n, snapshot=s) for n, s in sorted(held.items())]
        commit = Row(version=version, snapshot=snapshot, through=through, batch_id=batch_id, parts=listed)
        record = self.spark.createDataFrame([commit], PROGRESS_SCHEMA)
        # A stop while this record was written leaves its folder without a record: write it again.
        record.coalesce(1).write.mode("overwrite").option("timestampFormat", TIMESTAMP_FORMAT).json(
            f"{self.progress_dir}/{version:08d}"
        )
        self._written |= {folder for folder in in_use if folder[0] == snapshot}
        # The version before stays whole, as a reader may still hold it.
        self._remove_all_but(in_use | self._in_use)
        self._in_use = in_use
        return commit

    def _remove_all_but(self, needed: set[tuple[str, str]]) -> None:
        """Delete what this object wrote and no longer needs."""
        unneeded = self._written - needed
        snapshots = {snapshot for snapshot, _ in needed}
        for path in {s if s not in snapshots else f"{s}/{folder}" for s, folder in unneeded}:
            remove_own(self.spark, path)
        self._written -= unneeded


def _part_snapshots(commit, name: str) -> dict[int, str]:
    """The snapshot that holds each part of a table; a few thousand entries at most."""
    return {p["part"]: p["snapshot"] for p in commit["parts"] if p["table"] == name} if commit else {}


def _part_folder(name: str, part: int) -> str:
    return f"{name}/{incremental.PART}={part}"


def parts_of(rows: DataFrame) -> list[int]:
    """The distinct values of ``part``: a few thousand numbers at most."""
    return [r[0] for r in rows.select(incremental.PART).distinct().collect()]


def batch_bounds(raw: DataFrame, batches: int = DEFAULT_BATCHES) -> list[tuple[dt.datetime, dt.datetime]]:
    """``batches`` equal-width [start, end) ranges of ingested_at covering ``raw``."""
    row = raw.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
    if row["lo"] is None:
        return []
    lo, hi = row["lo"], row["hi"] + dt.timedelta(microseconds=1)
    step = (hi - lo) / batches
    edges = [lo + step * i for i in range(batches)] + [hi]
    return [(edges[i], edges[i + 1]) for i in range(batches) if edges[i] < edges[i + 1]]


def _arrived(start: dt.datetime, end: dt.datetime) -> Column:
    return (F.col("ingested_at") >= F.lit(start)) & (F.col("ingested_at") < F.lit(end))


def _batch(raw: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return raw.where(_arrived(start, end))


def merge_clean_batches(
    spark: SparkSession, raw: DataFrame, root: str, bounds, reviews_per_part: int = incremental.REVIEWS_PER_PART
) -> DataFrame:
    """Upsert each batch of ``raw`` into the clean table kept under ``root``.

    Resumes after the last recorded batch; returns the clean table.
    """
    store = BatchStore(spark, root)
    commit = store.last_commit()
    for start, end in bounds:
        if commit is not None and end <= commit["through"]:
            continue
        batch = _batch(raw, start, end)
        parts = parts_of(batch.select(incremental.review_part(reviews_per_part).alias(incremental.PART)))
        state = store.parted_table(commit, "state", STATE_SCHEMA, parts)
        merged = incremental.merge_state(
            state, incremental.batch_state(batch), reviews_per_part=reviews_per_part, parts=len(parts)
        )
        commit = store.commit(commit, {}, {"state": (merged, parts)}, through=end)
    return incremental.clean_table(store.parted_table(commit, "state", STATE_SCHEMA))


def merge_clean_reviews(spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Run the incremental clean-table job over the export from scratch, in
    ``batches`` arrival-time batches, and return the final clean table."""
    raw = read_raw_reviews(spark, data_dir)
    return merge_clean_batches(spark, raw, fresh_dir(spark, "merge_clean_reviews"), batch_bounds(raw, batches))


def apply_summary_batch(
    store: BatchStore,
    commit,
    versions: DataFrame,
    reviews_per_part: int = incremental.REVIEWS_PER_PART,
    **progress,
):
    """One batch of the summary job, given as ``summary_versions``; returns
    the new commit.

    The changed reviews become score-count deltas, the counts are updated,
    and only the addresses with changed counts are recomputed and replaced
    in the summary.
    """
    counts = store.table(commit, "score_counts", COUNTS_SCHEMA)
    summary = store.table(commit, "summary", SUMMARY_SCHEMA)
    columns = incremental.SUMMARY_STATE_COLUMNS
    updates = incremental.batch_state(versions, columns, cleaned=True).persist()
    deltas = new_counts = None
    try:
        parts = parts_of(updates.select(incremental.review_part(reviews_per_part).alias(incremental.PART)))
        state = store.parted_table(commit, "state", SUMMARY_STATE_SCHEMA, parts)
        changes = incremental.changed_reviews(state, updates)
        deltas = incremental.score_count_deltas(changes).persist()
        new_counts = incremental.apply_deltas(counts, deltas).persist()
        affected = deltas.select("hotel_address").distinct()
        refreshed = incremental.summary_from_counts(new_counts.join(affected, "hotel_address", "left_semi"))
        new_summary = summary.join(affected, "hotel_address", "left_anti").unionByName(refreshed)
        return store.commit(
            commit,
            {"score_counts": new_counts, "summary": new_summary.select(*SUMMARY_COLUMNS)},
            {"state": (incremental.merge_state(state, updates, columns, reviews_per_part, len(parts)), parts)},
            **progress,
        )
    finally:
        for cached in (updates, deltas, new_counts):
            if cached is not None:
                cached.unpersist()


def split_batches(spark: SparkSession, raw: DataFrame, bounds, path: str) -> DataFrame:
    """The ``summary_versions`` of all batches, with the number of each row's ``batch``.

    The export is read and cleaned once and written to a folder for each
    batch, so that a batch later reads its own rows only.
    """
    pending = _batch(raw, min(start for start, _ in bounds), max(end for _, end in bounds))
    number = F.coalesce(*(F.when(_arrived(start, end), F.lit(i)) for i, (start, end) in enumerate(bounds)))
    versions = incremental.summary_versions(pending).withColumn("batch", number)
    versions.where(F.col("batch").isNotNull()).write.partitionBy("batch").parquet(path)
    return spark.read.schema(VERSIONS_SCHEMA).parquet(path)


def summary_batches(
    spark: SparkSession, raw: DataFrame, root: str, bounds, reviews_per_part: int = incremental.REVIEWS_PER_PART
) -> DataFrame:
    """Keep the hotel summary under ``root`` current, batch by batch, and
    return the summary table.  Resumes after the last recorded batch."""
    store = BatchStore(spark, root)
    commit = store.last_commit()
    pending = [(start, end) for start, end in bounds if commit is None or end > commit["through"]]
    if pending:
        split = fresh_dir(spark, "summary_batches")
        try:
            versions = split_batches(spark, raw, pending, split)
            for i, (_, end) in enumerate(pending):
                if commit is not None and end <= commit["through"]:
                    continue
                batch = versions.where(F.col("batch") == i).drop("batch")
                commit = apply_summary_batch(store, commit, batch, reviews_per_part, through=end)
        finally:
            remove_own(spark, split)
    return store.table(commit, "summary", SUMMARY_SCHEMA)


def incremental_hotel_summary(spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Run the incremental hotel-summary job over the export from scratch in
    ``batches`` arrival-time batches and return the final summary."""
    raw = read_raw_reviews(spark, data_dir)
    return summary_batches(spark, raw, fresh_dir(spark, "incremental_hotel_summary"), batch_bounds(raw, batches))


# After the last batch the tables equal the full recomputations.
MERGE_CLEAN_REVIEWS_SQL = reviews_sql.CLEAN_CTES + "SELECT * FROM current_clean"
INCREMENTAL_HOTEL_SUMMARY_SQL = hotels_plan.HOTEL_SUMMARY_SQL
