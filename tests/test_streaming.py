"""Streaming jobs: after the whole export has streamed (with a stop and a
restart in the middle) each result equals its batch counterpart."""

import os

from pyspark.sql import functions as F

from staylens.operators import cleaning, hotels, models as model_ops, sampling
from staylens.sources.tables import read_raw_reviews
from staylens.streaming import jobs
from tests.conftest import assert_same_rows, rows_of, _close, _sort_key

FILES = 4


def same(a, b):
    ra, rb = sorted(rows_of(a), key=_sort_key), sorted(rows_of(b), key=_sort_key)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert _close(x, y), (x, y)


def arrival_files(spark, data_dir, out):
    """Lay the export out as FILES files in ingested_at order (oldest first)."""
    raw = read_raw_reviews(spark, data_dir)
    staged = str(out / "staged")
    raw.repartitionByRange(FILES, "ingested_at").sortWithinPartitions("ingested_at").write.parquet(staged)
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.startswith("part-"))


def deliver(files, source, upto):
    """Move the first ``upto`` arrival files into the source folder, oldest first."""
    os.makedirs(source, exist_ok=True)
    for i, path in enumerate(files[:upto]):
        target = os.path.join(source, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)
            os.utime(target, (1_600_000_000 + i, 1_600_000_000 + i))


def run_twice(spark, files, source, start):
    """Stream half of the files, stop, deliver the rest and restart."""
    deliver(files, source, FILES // 2)
    start(jobs.read_raw_stream(spark, source))
    deliver(files, source, FILES)
    return start(jobs.read_raw_stream(spark, source))


def test_stream_clean_reviews_equals_batch(spark, sf001, tmp_path):
    files = arrival_files(spark, sf001, tmp_path)
    source, table, ck = str(tmp_path / "src"), str(tmp_path / "clean"), str(tmp_path / "ck")
    result = run_twice(spark, files, source, lambda s: jobs.stream_clean_reviews(spark, s, table, ck))
    expected = cleaning.clean_reviews(read_raw_reviews(spark, sf001))
    same(result, expected)


def test_stream_hotel_summary_equals_batch(spark, odd, tmp_path):
    files = arrival_files(spark, odd, tmp_path)
    source, store, ck = str(tmp_path / "src"), str(tmp_path / "store"), str(tmp_path / "ck")
    result = run_twice(spark, files, source, lambda s: jobs.stream_hotel_summary(spark, s, store, ck))
    same(result, hotels.hotel_summary(cleaning.current_clean_reviews(read_raw_reviews(spark, odd))))


def test_stream_daily_review_counts_equals_sql(spark, odd, tmp_path):
    files = arrival_files(spark, odd, tmp_path)
    source, store, ck = str(tmp_path / "src"), str(tmp_path / "store"), str(tmp_path / "ck")
    result = run_twice(spark, files, source, lambda s: jobs.stream_daily_review_counts(spark, s, store, ck))
    assert_same_rows(result, odd, jobs.STREAM_DAILY_REVIEW_COUNTS_SQL)
    same(result, jobs.daily_review_counts(read_raw_reviews(spark, odd)))


def test_stream_score_reviews_equals_batch(spark, tiny, tmp_path):
    raw = read_raw_reviews(spark, tiny)
    clean = cleaning.current_clean_reviews(raw)
    train = sampling.balanced_sentiment_set(sampling.labeled_sentiment_text(clean))
    model = model_ops.fit_text_model(train, model_ops.linear_svm())
    files = arrival_files(spark, tiny, tmp_path)
    source, table, ck = str(tmp_path / "src"), str(tmp_path / "pred"), str(tmp_path / "ck")
    result = run_twice(spark, files, source, lambda s: jobs.stream_score_reviews(spark, s, model, table, ck))
    kept = cleaning.clean_reviews(raw).dropDuplicates(["review_id", "ingested_at"])
    batch = model.transform(
        kept.select("review_id", "ingested_at", F.col("sentiment").cast("double").alias("label"), "review_text")
    ).select("review_id", "ingested_at", "label", "prediction")
    same(result, batch)
