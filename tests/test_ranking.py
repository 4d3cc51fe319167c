"""Distributed numbering and cut-offs equal a plain sort, with many buckets."""

import random

import pytest

from staylens.operators import ranking


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 50)


def test_global_row_number_equals_sorted_order(spark, small_buckets):
    ids = random.Random(7).sample(range(-10**12, 10**12), 2000)
    df = spark.createDataFrame([(i,) for i in ids], "k long").repartition(7)
    got = {r.k: r.position for r in ranking.global_row_number(df, "k").collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(ids))}


def test_nth_smallest(spark, small_buckets):
    ids = random.Random(3).sample(range(10**9), 1500)
    df = spark.createDataFrame([(i,) for i in ids], "k long").repartition(5)
    ordered = sorted(ids)
    for n in (1, 2, 749, 750, 1500):
        assert ranking.nth_smallest(df, "k", n) == ordered[n - 1]
    assert ranking.nth_smallest(df, "k", 1501) is None
    assert ranking.nth_smallest(df, "k", 0) is None


def test_balance_examples(spark):
    from staylens.operators import sampling

    # Made-up labelled rows for the test.
    rows = [(i, float(lab), "t") for i, lab in enumerate([1, 1, 0, 1, 0, 1])]
    df = spark.createDataFrame(rows, "review_id long, label double, review_text string")
    assert sorted(r.review_id for r in sampling.balanced_sentiment_set(df).collect()) == [0, 1, 2, 4]
    neg = spark.createDataFrame([(0, 0.0, "t"), (1, 0.0, "t"), (2, 1.0, "t")], df.schema)
    assert sorted(r.review_id for r in sampling.balanced_sentiment_set(neg).collect()) == [0, 1, 2]
    pos = spark.createDataFrame([(0, 1.0, "t"), (1, 1.0, "t")], df.schema)
    assert sampling.balanced_sentiment_set(pos).count() == 0
