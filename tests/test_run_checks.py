"""Paired comparison of runs, and labels as of the time of scoring."""

import datetime as dt

import pytest

from staylens.operators import run_checks
from staylens.plans import run_checks as jobs
from tests.conftest import assert_same_rows
from tests.test_edge_cases import raw_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job, sql", [(jobs.compare_run_pairs, jobs.RUN_PAIRS_SQL), (jobs.audit_prediction_labels, jobs.PREDICTION_LABELS_SQL)]
)
def test_job_equals_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def day(n: int) -> dt.datetime:
    return dt.datetime(2017, 1, 1) + dt.timedelta(days=n)


PREDICTIONS = "run_id long, review_id long, label double, prediction double, scored_at timestamp"


@pytest.fixture(scope="module")
def runs(spark):
    return spark.createDataFrame([(1, "sentiment"), (2, "sentiment"), (3, "sentiment"), (4, "rating")], "run_id long, task string")


def test_pairs_by_hand(spark, runs):
    right = {1: [1, 1, 1, 1, 0, 0], 2: [1, 0, 0, 0, 1, 0], 4: [1, 1, 1, 1, 1, 1]}
    rows = [(run, review, 1.0, float(good), day(5)) for run, goods in right.items() for review, good in enumerate(goods)]
    rows += [(1, 0, 1.0, 0.0, day(1)), (1, 1, 1.0, 1.0, day(5)), (3, 99, 1.0, 1.0, day(5))]  # older, repeated, alone
    found = run_checks.compare_run_pairs(runs, spark.createDataFrame(rows, PREDICTIONS)).collect()
    assert [tuple(r) for r in found] == [(1, 2, 6, 1, 3, 1, 1, 1.0)]


def test_runs_that_never_differ_have_no_statistic(spark, runs):
    rows = [(run, review, 1.0, 1.0, day(1)) for run in (1, 3) for review in range(3)]
    (pair,) = run_checks.compare_run_pairs(runs, spark.createDataFrame(rows, PREDICTIONS)).collect()
    assert tuple(pair) == (1, 3, 3, 3, 0, 0, 0, None)


def test_labels_as_of_the_time_of_scoring(spark, runs):
    """Review 1 turns from good to bad on day 10; review 2 loses its text then."""
    versions = [(1, 2, "8", "fine"), (1, 2, "8", "fine"), (1, 10, "3", "fine"), (2, 2, "9", "fine"), (2, 10, "9", "No Positive"), (3, 8, "n/a", "x")]
    raw = raw_rows(
        spark, [dict(review_id=i, ingested_at=day(d), Reviewer_Score=s, Positive_Review=text) for i, d, s, text in versions]
    )
    rows = [
        (1, 1, 1.0, 1.0, day(1)),  # scored before it arrived
        (1, 1, 1.0, 1.0, day(2)),  # good then, bad now
        (1, 1, 1.0, 1.0, day(10)),  # already bad: the label was wrong
        (1, 2, 1.0, 1.0, day(9)),  # good then, gone now
        (1, 2, 1.0, 1.0, day(9)),
        (1, 3, 0.0, 0.0, day(9)),  # no readable score
        (1, 7, 0.0, 0.0, day(9)),  # no such review
        (4, 1, 8.0, 8.0, day(9)),  # a rating run
    ]
    (audit,) = run_checks.audit_prediction_labels(runs, spark.createDataFrame(rows, PREDICTIONS), raw).collect()
    assert tuple(audit) == (1, 6, 2, 1, 2, pytest.approx(2 / 3), 0.0)
