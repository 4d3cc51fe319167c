"""Periods, rank intervals, tag sets and complaint themes against plain searches."""

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest

from staylens.operators import rank_intervals, rating_periods, tag_sets


def plain_division(days: list[list[float]], least: int) -> list[int]:
    """The best of all divisions, each one tried."""
    scores = [s for day in days for s in day]
    mean = sum(scores) / len(scores)
    penalty = 2 * sum((s - mean) ** 2 for s in scores) / len(scores) * math.log(len(scores))
    best = None
    for k in range(len(days)):
        for cuts in combinations(range(1, len(days)), k):
            starts = [0, *cuts]
            parts = [[s for day in days[a:b] for s in day] for a, b in zip(starts, [*cuts, len(days)])]
            if k and min(map(len, parts)) < least:
                continue
            cost = sum(sum((s - sum(p) / len(p)) ** 2 for s in p) for p in parts) + k * penalty
            key = (round(cost, 6), len(starts), starts)
            best = key if best is None or key < best else best
    return best[2]


def test_periods_equal_all_divisions():
    rng = random.Random(4)
    several = 0
    for case in range(150):
        level, days = 5, []
        for _ in range(rng.randint(1, 9)):
            level = rng.choice([level, level, 2, 9])
            days.append([float(level + rng.choice([0, 0, 1]) * (case % 3)) for _ in range(rng.randint(1, 5))])
        sums = [np.array([f(day) for day in days], float) for f in (len, sum, lambda d: sum(s * s for s in d))]
        found = rating_periods.best_division(*sums, least=4)
        assert found == plain_division(days, 4), (case, days)
        several += len(found) > 1
    assert several > 20


def test_planted_shift_is_dated(spark):
    """A made-up hotel drops from 9 to 5 on the 21st; another has two reviews only."""
    start = dt.date(2017, 3, 1)
    rows = [("A", f"{d:%-m/%-d/%Y}", 9.0 - 4 * (d >= dt.date(2017, 3, 21)) + i % 2) for d in (start + dt.timedelta(n) for n in range(31)) for i in range(4)]
    rows += [("B", "2017-03-02", 1.0), ("B", "3/9/2017", 10.0), ("B", "soon", 3.0), ("B", "3/9/2017", None), (None, "3/9/2017", 3.0)]
    random.Random(1).shuffle(rows)
    found = rating_periods.rating_periods(spark.createDataFrame(rows, "hotel_address string, Review_Date string, score double"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("A", 1, start, dt.date(2017, 3, 20), 80, 9.5),
        ("A", 2, dt.date(2017, 3, 21), dt.date(2017, 3, 31), 44, 5.5),
        ("B", 1, dt.date(2017, 3, 2), dt.date(2017, 3, 9), 2, 5.5),
    ]


def test_rank_intervals(spark):
    """A hotel far ahead keeps its rank; equal scores share one; two are within chance of each other."""
    scores = {"best": [10.0] * 50, "near": [7.0, 8.0] * 30, "close": [7.0, 8.0] * 29 + [8.0, 8.0], "low": [2.0] * 9, "also low": [2.0] * 3}
    rows = [(hotel, s) for hotel, given in scores.items() for s in given] + [("none", None), (None, 9.0)]
    schema = "hotel_address string, score double"
    found = {r["hotel_address"]: tuple(r)[2:] for r in rank_intervals.rank_intervals(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"best": (50, 1, 1, 1), "close": (60, 2, 2, 3), "near": (60, 3, 2, 3), "low": (9, 4, 4, 4), "also low": (3, 4, 4, 4)}
    random.Random(2).shuffle(rows)
    again = rank_intervals.rank_intervals(spark.createDataFrame(rows, schema).repartition(5))
    assert {r["hotel_address"]: tuple(r)[2:] for r in again.collect()} == found


def test_interval_ends_have_the_stated_chance(spark):
    """Against 20,000 redraws by another generator."""
    rng = np.random.default_rng(5)
    hotels = {f"h{i}": np.round(rng.normal(7 + i / 10, 1.5, 12 + i), 1) for i in range(12)}
    rows = [(name, float(s)) for name, given in hotels.items() for s in given]
    found = rank_intervals.rank_intervals(spark.createDataFrame(rows, "hotel_address string, score double")).collect()
    means = np.array([np.round(rng.choice(given, (20_000, len(given))).mean(axis=1), 6) for given in hotels.values()])
    ranks = dict(zip(hotels, 1 + (means[None] > means[:, None]).sum(axis=1)))
    for row in found:
        mine = ranks[row["hotel_address"]]
        assert (mine < row["rank_low"]).mean() <= 0.05 and (mine <= row["rank_low"]).mean() >= 0.005
        assert (mine > row["rank_high"]).mean() <= 0.05 and (mine >= row["rank_high"]).mean() >= 0.005


def test_tag_sets_by_hand(spark):
    rows = [(["b", "a", "a", ""], 0), (["a", "b"], 1), (["a"], 0), (None, 1), ([], 1)]
    schema = "tags array<string>, sentiment int"
    found = tag_sets.frequent_tag_sets(spark.createDataFrame(rows, schema), percent=40).collect()
    assert sorted(tuple(r) for r in found) == [
        ("a", 3, 2, pytest.approx(2 / 3), pytest.approx(5 / 3)),
        ("a, b", 2, 1, 0.5, 1.25),
        ("b", 2, 1, 0.5, 1.25),
    ]
    assert tag_sets.frequent_tag_sets(spark.createDataFrame([], schema)).count() == 0
    assert tag_sets.frequent_tag_sets(spark.createDataFrame([(["a"], 1)], schema)).first()["lift"] is None
