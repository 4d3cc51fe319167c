"""Live accuracy: either stream may be ahead, and stops change nothing."""

import datetime as dt
import os

import pytest

from staylens.sources.tables import read_model_runs, read_predictions, read_raw_reviews
from staylens.streaming import jobs, live_accuracy
from tests.conftest import assert_same_rows
from tests.test_restarts import deliver, reviews


def in_order(df, column, files):
    """The rows of a table in ``files`` tables, one after the other in time."""
    cuts = df.selectExpr(f"unix_micros({column}) as t").approxQuantile("t", [i / files for i in range(1, files)], 0.01)
    edges = [float("-inf"), *cuts, float("inf")]
    return [df.where(f"unix_micros({column}) > double('{a}') and unix_micros({column}) <= double('{b}')") for a, b in zip(edges, edges[1:])]


@pytest.mark.parametrize("ahead", ["reviews", "predictions"])
def test_either_stream_may_be_ahead(spark, odd, tmp_path, ahead):
    """One stream arrives whole before a stop, the other mostly after it."""
    parts = {
        "reviews": in_order(read_raw_reviews(spark, odd), "ingested_at", 3),
        "predictions": in_order(read_predictions(spark, odd).select(*live_accuracy.LOGGED_SCHEMA.names), "scored_at", 3),
    }
    folders = {name: str(tmp_path / name) for name in parts}

    def run():
        return live_accuracy.stream_live_accuracy(
            spark,
            live_accuracy.read_prediction_stream(spark, folders["predictions"]),
            jobs.read_raw_stream(spark, folders["reviews"]),
            read_model_runs(spark, odd),
            str(tmp_path / "store"),
        )

    for name, rows in parts.items():
        for i, part in enumerate(rows if name == ahead else rows[:1]):
            deliver(part, folders[name], i)
    run()
    late = next(name for name in parts if name != ahead)
    for i, part in enumerate(parts[late][1:], 1):
        deliver(part, folders[late], i)
    assert_same_rows(run(), odd, live_accuracy.LIVE_ACCURACY_SQL)


def test_first_version_is_the_truth(spark, tmp_path):
    """Made-up reviews: 1 is edited from good to bad, 2 has no text at first."""
    at = lambda day: dt.datetime(2017, 1, day)
    runs = spark.createDataFrame([(1, "sentiment"), (2, "rating")], "run_id long, task string")
    deliver(reviews(spark, (1, 2, "good", "8", "A", "x"), (2, 2, None, "8", "A", "x")), str(tmp_path / "in"), 1)
    deliver(reviews(spark, (1, 9, "bad", "3", "A", "x"), (2, 9, "good", "8", "A", "x"), (3, 9, "bad", "3", "A", "x")), str(tmp_path / "in"), 2)
    log = [(1, 1, 0.0, 1.0, at(5)), (1, 1, 0.0, 1.0, at(5)), (1, 2, 1.0, 1.0, at(5)), (2, 1, 8.0, 7.5, at(5)), (1, 3, 1.0, 1.0, at(5))]
    deliver(spark.createDataFrame(log, live_accuracy.LOGGED_SCHEMA), str(tmp_path / "log"), 1)
    # The last row repeats an earlier one across files; review 1 is out of reach of the second.
    more = [(1, 3, 1.0, 1.0, at(5)), (1, 1, 1.0, 1.0, at(13)), (1, 3, 0.0, 0.0, at(13))]
    deliver(spark.createDataFrame(more, live_accuracy.LOGGED_SCHEMA), str(tmp_path / "log"), 2)
    found = live_accuracy.stream_live_accuracy(
        spark,
        live_accuracy.read_prediction_stream(spark, str(tmp_path / "log")),
        jobs.read_raw_stream(spark, str(tmp_path / "in")),
        runs,
        str(tmp_path / "store"),
        match_within_days=10,
    )
    assert sorted(tuple(r) for r in found.collect()) == [(1, at(5).date(), 2, 1, 0.5), (1, at(13).date(), 1, 1, 1.0)]
    assert os.path.isdir(tmp_path / "store" / "checkpoint")
