"""Backtests learn only what was known before each quarter."""

import datetime as dt

import pytest

from staylens.plans import backtest, sql_text
from tests.conftest import duck
from tests.test_edge_cases import raw_rows

Q1, Q2, Q3 = dt.date(2017, 1, 1), dt.date(2017, 4, 1), dt.date(2017, 7, 1)


def reviews(month: int, first_id: int, n: int, swapped: bool = False) -> list[dict]:
    """Made-up reviews of one month: clean rooms are liked and dirty ones not, or the other way round."""
    rows = []
    for i in range(n):
        good = i % 2 == 0
        text = ("clean bright" if good != swapped else "dirty noisy") + f" room {i % 7}"
        rows.append(
            dict(
                review_id=first_id + i,
                ingested_at=dt.datetime(2017, month, 15),
                Reviewer_Score="9" if good else "3",
                Positive_Review=text,
            )
        )
    return rows


def test_quarters_by_hand(spark):
    """The first quarter has nothing to learn from; in the third the words have changed sides."""
    rows = reviews(1, 0, 60) + reviews(5, 100, 21) + reviews(8, 200, 10, swapped=True)
    found = [tuple(r) for r in backtest.backtest(spark, raw_rows(spark, rows)).collect()]
    assert found == [(Q2, 60, 10, 11, 10, 11, 1.0), (Q3, 80, 5, 5, 0, 0, 0.0)]


def test_later_edits_never_change_an_earlier_quarter(spark, tmp_path):
    before = reviews(1, 0, 20)
    edits = [r | dict(ingested_at=dt.datetime(2017, 4, 1), Reviewer_Score="3", Positive_Review="edited") for r in before]

    def learnt(rows, quarter):
        versions = backtest._write_versions(spark, raw_rows(spark, rows), f"{tmp_path}/{len(rows)}")
        return sorted(tuple(r) for r in backtest.training_rows(versions, quarter).collect())

    assert len(learnt(before, Q2)) == 20
    assert learnt(before + edits, Q2) == learnt(before, Q2)
    assert {label for _, label, _ in learnt(before + edits, Q3)} == {0.0}


def rows_known_before(data_dir: str, quarter: dt.date) -> int:
    """Size of the balanced training set, counted from the export."""
    known = sql_text.CLEAN_CTES.replace("FROM raw_reviews\n  QUALIFY", f"FROM raw_reviews WHERE ingested_at < '{quarter}'\n  QUALIFY", 1)
    assert known != sql_text.CLEAN_CTES
    sides = "SELECT count(*) FILTER (sentiment = 0), count(*) FILTER (sentiment = 1) FROM current_clean"
    ((negative, positive),) = duck(data_dir, known + sides)[1]
    return negative + min(negative, positive)


def test_counts_equal_sql(spark, sf001):
    """Training and test rows per quarter, counted from the export."""
    found = backtest.backtest_sentiment_svm(spark, sf001).collect()
    sql = sql_text.CLEAN_CTES + """
    SELECT CAST(date_trunc('quarter', f.first) AS DATE) AS quarter, count(*) FILTER (sentiment = 0), count(*) FILTER (sentiment = 1)
    FROM current_clean JOIN (SELECT review_id, min(ingested_at) AS first FROM raw_reviews GROUP BY ALL) f USING (review_id)
    WHERE sentiment IS NOT NULL GROUP BY ALL ORDER BY 1"""
    tests = {q: (negative, positive) for q, negative, positive in duck(sf001, sql)[1]}
    expected = {q: (rows_known_before(sf001, q), *sizes) for q, sizes in tests.items()}
    assert {r["quarter"]: (r["train_rows"], r["test_negative"], r["test_positive"]) for r in found} == {
        q: sizes for q, sizes in expected.items() if sizes[0]
    }
    for r in found:
        assert r["correct_negative"] <= r["test_negative"] and r["correct_positive"] <= r["test_positive"]
        right, total = r["correct_negative"] + r["correct_positive"], r["test_negative"] + r["test_positive"]
        assert r["accuracy"] == pytest.approx(right / total)
