"""Whole jobs on small made-up exports whose results can be read off."""

import datetime as dt

import pytest

from staylens.plans import hotels, models, reviews, text
from tests.test_edge_cases import raw_rows


@pytest.fixture
def export(spark, tmp_path):
    """Writes made-up rows as an export and returns its folder."""

    def write(rows: list[dict]) -> str:
        raw_rows(spark, rows).write.parquet(f"{tmp_path}/raw_reviews.parquet")
        return str(tmp_path)

    return write


def test_preview_shows_the_first_five_deliveries(spark, export):
    """Repeated deliveries are rows of their own."""
    deliveries = [(7, 1), (3, 2), (3, 1), (9, 1), (3, 2), (5, 1), (8, 1)]
    folder = export([dict(review_id=i, ingested_at=dt.datetime(2017, 1, d)) for i, d in deliveries])
    shown = [(r["review_id"], r["ingested_at"].day) for r in reviews.preview_reviews(spark, folder).collect()]
    assert shown == [(3, 1), (3, 2), (3, 2), (5, 1), (7, 1)]


def test_csv_round_trip_keeps_awkward_text(spark, export):
    texts = ['say "hi", then go', "two\nlines\r\nand a \\ backslash", ' "quoted" ', "\\", "né 😀\t", ",", '"']
    folder = export([dict(Positive_Review=t, Hotel_Name=t, Hotel_Address="", Reviewer_Score="7.5") for t in texts])
    found = reviews.clean_reviews_csv_roundtrip(spark, folder).collect()
    assert sorted((r["review_text"], r["hotel_name"], r["score"]) for r in found) == sorted((t, t, 7.5) for t in texts)


def test_top_tokens(spark, export):
    """Each review counts a word once; equal counts go by the alphabet."""
    rows = [("A", "9", "calm calm bed"), ("A", "8", "bed view"), ("A", "2", "loud bed"), ("B", "3", "loud  loud")]
    folder = export([dict(Hotel_Address=a, Reviewer_Score=s, Positive_Review=t) for a, s, t in rows])
    by_hotel = text.hotel_top_tokens(spark, folder).orderBy("hotel_address", "rank").collect()
    assert [(r["hotel_address"], r["token"], r["reviews"]) for r in by_hotel] == [("A", "bed", 3), ("A", "calm", 1), ("A", "loud", 1), ("A", "view", 1), ("B", "loud", 1)]
    by_sentiment = text.top_tokens_by_sentiment(spark, folder).orderBy("label", "rank").collect()
    assert [(r["label"], r["token"], r["reviews"]) for r in by_sentiment] == [
        (0, "loud", 2), (0, "", 1), (0, "bed", 1), (1, "bed", 2), (1, "calm", 1), (1, "view", 1)
    ]


def test_rating_regression_recovers_a_linear_relation(spark, export):
    """Every "good" adds a point and every "poor" takes one."""
    rows = []
    for i in range(120):
        good, poor = i % 5, i // 5 % 4
        rows.append(dict(Reviewer_Score=str(5.0 + good - poor), Positive_Review=" ".join(["stay", *["good"] * good, *["poor"] * poor])))
    (report,) = models.train_rating_regression(spark, export(rows)).collect()
    assert report["r2"] > 0.999 and report["rmse"] < 0.05


def test_hotel_report_reads_the_export_once(spark, sf001):
    """What is left to do after the one pass starts from its stored result."""
    plan = hotels.top_rated_hotels(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan
