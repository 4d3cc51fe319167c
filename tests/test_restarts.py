"""Stores survive a stop at any point, lose no rows, and stay apart for
different inputs.  All reviews are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from staylens import session
from staylens.operators import models as model_ops, quality
from staylens.plans import hotels, incremental
from staylens.schemas import RAW_SCHEMA
from staylens.streaming import jobs


def reviews(spark, *rows):
    """Raw reviews from (id, day of January 2017, text, score, name, address)."""
    full = []
    for review_id, day, text, score, name, address in rows:
        values = dict.fromkeys(RAW_SCHEMA.fieldNames())
        values |= {
            "review_id": review_id,
            "ingested_at": dt.datetime(2017, 1, day),
            "Hotel_Address": address,
            "Hotel_Name": name,
            "Positive_Review": text,
            "Negative_Review": "No Negative",
            "Reviewer_Score": score,
            "Review_Date": "1/1/2017",
        }
        full.append(tuple(values[c] for c in RAW_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, RAW_SCHEMA)


def deliver(rows, source, number):
    """Write the rows as one file that arrives after earlier numbers."""
    rows.coalesce(1).write.mode("append").parquet(source)
    for name in os.listdir(source):
        path = os.path.join(source, name)
        if name.startswith("part-") and os.path.getmtime(path) > 1_700_000_000:
            os.utime(path, (1_600_000_000 + number, 1_600_000_000 + number))


def test_stop_while_progress_is_written(spark, tmp_path):
    raw = reviews(spark, (1, 1, "good", "8", "A", "x"), (2, 5, "fine", "6", "A", "x"))
    root = str(tmp_path / "store")
    bounds = incremental.batch_bounds(raw, 2)
    incremental.merge_clean_batches(spark, raw, root, bounds[:1])
    os.makedirs(f"{root}/progress/00000001/_temporary/0")
    final = incremental.merge_clean_batches(spark, raw, root, bounds)
    assert sorted(r["review_id"] for r in final.collect()) == [1, 2]


@pytest.mark.parametrize("job, count", [("stream_hotel_summary", "number_of_reviews"), ("stream_daily_review_counts", "reviews")])
def test_new_checkpoint_on_an_old_store(spark, tmp_path, job, count):
    source, store = str(tmp_path / "in"), str(tmp_path / "store")
    deliver(reviews(spark, (1, 1, "good", "8", "A", "x")), source, 1)
    run = getattr(jobs, job)
    run(spark, jobs.read_raw_stream(spark, source), store, str(tmp_path / "first"))
    deliver(reviews(spark, (2, 2, "fine", "6", "A", "x"), (3, 2, "bad", "3", "A", "x")), source, 2)
    result = run(spark, jobs.read_raw_stream(spark, source), store, str(tmp_path / "second"))
    assert [r[count] for r in result.collect()] == [3]


def test_scoring_takes_rows_that_arrive_days_late(spark, tmp_path):
    train = spark.createDataFrame([(1, 1.0, "good"), (2, 0.0, "bad")] * 5, "review_id long, label double, review_text string")
    model = model_ops.fit_text_model(train, model_ops.naive_bayes(), 64)
    source, table, checkpoint = (str(tmp_path / n) for n in ("in", "table", "checkpoint"))
    deliver(reviews(spark, (1, 20, "good", "8", "A", "x")), source, 1)
    deliver(reviews(spark, (2, 15, "bad", "3", "A", "x"), (1, 20, "good", "8", "A", "x")), source, 2)
    result = jobs.stream_score_reviews(spark, jobs.read_raw_stream(spark, source), model, table, checkpoint)
    assert sorted((r["review_id"], r["prediction"]) for r in result.collect()) == [(1, 1.0), (2, 0.0)]
    again = jobs.stream_score_reviews(spark, jobs.read_raw_stream(spark, source), model, table, str(tmp_path / "new"))
    assert again.count() == 2


def test_copies_are_scored_once_and_found_without_their_texts(spark, capsys):
    train = spark.createDataFrame([(1, 1.0, "good"), (2, 0.0, "bad")] * 5, "review_id long, label double, review_text string")
    model = model_ops.fit_text_model(train, model_ops.naive_bayes(), 64)
    copies = [(1, 20, "good", "8", "A", "x")] * 3
    scored = jobs.scored_versions(reviews(spark, *copies, (1, 21, "bad", "3", "A", "x")), model)
    assert sorted(r["prediction"] for r in scored.collect()) == [0.0, 1.0]
    capsys.readouterr()
    scored.explain()
    grouped = [line for line in capsys.readouterr().out.splitlines() if "Aggregate(" in line]
    assert grouped and not any("review_text" in line for line in grouped)


def test_summary_state_holds_no_text_and_old_snapshots_go(spark, tmp_path):
    raw = reviews(spark, *((i, i, "good", "8", "A", "x") for i in range(1, 9)))
    root = str(tmp_path / "store")
    incremental.summary_batches(spark, raw, root, incremental.batch_bounds(raw, 4))
    kept = sorted(os.listdir(f"{root}/snapshots"))
    assert len(kept) == 2
    state = spark.read.parquet(f"{root}/snapshots/{kept[-1]}/state/part=0")
    assert state.columns == ["review_id", "ingested_at", "hotel_address", "score", "kept"]


def test_directory_and_report_keep_empty_names_and_inputs_apart(spark, tmp_path):
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    reviews(spark, (1, 1, "good", "8", "", "x"), (2, 1, "good", "7", "B", "")).write.parquet(f"{one}/raw_reviews.parquet")
    reviews(spark, (1, 1, "good", "8", "C", "y")).write.parquet(f"{two}/raw_reviews.parquet")
    first, report = hotels.build_hotel_directory(spark, one), hotels.build_hotel_report(spark, one)
    second = hotels.build_hotel_directory(spark, two)
    assert {(r["name"], r["hotel_address"]) for r in second.collect()} == {("C", "y")}
    assert {(r["name"], r["hotel_address"]) for r in report.collect()} == {("", "x"), ("B", "")}
    assert {(r["name"], r["hotel_address"]) for r in hotels.build_hotel_directory(spark, one).collect()} == {("", "x"), ("B", "")}
    assert first.columns == second.columns


def test_paths_are_looked_up_in_the_default_file_system(spark, tmp_path):
    """A view file system as default: its paths do not exist on the local disk."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    default = conf.get("fs.defaultFS")
    (tmp_path / "model").mkdir()
    conf.set("fs.viewfs.mounttable.test.link./mounted", f"file://{tmp_path}")
    conf.set("fs.defaultFS", "viewfs://test/")
    try:
        assert session.path_exists(spark, "/mounted/model")
        assert not session.path_exists(spark, "/mounted/other")
    finally:
        conf.set("fs.defaultFS", default)


def test_large_whole_numbers_are_readable(spark):
    raw = reviews(spark, (1, 1, "good", "8", "A", "x"), (2, 1, "good", "8", "A", "x"))
    value = F.when(F.col("review_id") == 1, "99999999999").otherwise("many")
    report = quality.raw_review_quality_report(raw.withColumn("Total_Number_of_Reviews", value))
    rows = {r["column_name"]: r["unreadable"] for r in report.collect()}
    assert rows["Total_Number_of_Reviews"] == 1
