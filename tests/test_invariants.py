"""Invariants: no Python UDF in the plans, results independent of input
partitioning, and a split that is disjoint, complete and stable."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from staylens.operators import cleaning, hotels, quality, sampling
from staylens.plans import analytics, hotels as hotel_plans, quality as quality_plans, runs, text
from staylens.sources.tables import read_raw_reviews
from tests.conftest import _close, _sort_key, rows_of

PLAN_JOBS = [
    hotel_plans.hotel_summary,
    hotel_plans.top_rated_hotels,
    hotel_plans.best_hotels_by_city,
    hotel_plans.hotel_name_address_conflicts,
    analytics.city_score_summary,
    analytics.monthly_hotel_scores,
    analytics.approx_distinct_origins_by_hotel,
    quality_plans.raw_review_quality_report,
    quality_plans.ingest_batch_profile,
    quality_plans.word_count_check,
    runs.accuracy_by_city,
    text.tokenize_reviews,
    text.hashed_term_frequencies,
    text.hotel_top_tokens,
]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", PLAN_JOBS, ids=[j.__name__ for j in PLAN_JOBS])
def test_plans_have_no_python_udfs(spark, tiny, job):
    plan = physical_plan(job(spark, tiny))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def same(a, b):
    ra, rb = sorted(rows_of(a), key=_sort_key), sorted(rows_of(b), key=_sort_key)
    assert len(ra) == len(rb)
    assert all(_close(x, y) for x, y in zip(ra, rb))


@pytest.mark.parametrize(
    "op",
    [
        lambda raw: hotels.hotel_summary(cleaning.current_clean_reviews(raw)),
        lambda raw: hotels.hotel_directory(cleaning.current_clean_reviews(raw)),
        lambda raw: quality.review_versions(raw),
        lambda raw: sampling.balanced_sentiment_set(sampling.labeled_sentiment_text(cleaning.current_clean_reviews(raw))),
    ],
    ids=["summary", "directory", "versions", "balanced"],
)
def test_results_do_not_depend_on_partitioning(spark, odd, op):
    raw = read_raw_reviews(spark, odd)
    same(op(raw.repartition(1)), op(raw.repartition(13, "Hotel_Name").sortWithinPartitions(F.rand(3))))


def test_split_is_disjoint_complete_and_stable(spark, sf001):
    clean = cleaning.current_clean_reviews(read_raw_reviews(spark, sf001))
    rows = sampling.balanced_sentiment_set(sampling.labeled_sentiment_text(clean))
    train, test = sampling.train_test_split(rows)
    ids, train_ids, test_ids = (
        {r.review_id for r in df.select("review_id").collect()} for df in (rows, train, test)
    )
    assert train_ids.isdisjoint(test_ids) and train_ids | test_ids == ids
    assert 0.67 <= len(train_ids) / len(ids) <= 0.73
    fewer_train, _ = sampling.train_test_split(rows.where(F.col("review_id") % 3 != 0))
    assert {r.review_id for r in fewer_train.select("review_id").collect()} == {i for i in train_ids if i % 3 != 0}
