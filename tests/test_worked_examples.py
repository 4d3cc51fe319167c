"""Summaries, rankings, audits and run reports on a few made-up reviews and
predictions, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staylens.operators import analytics, cleaning, hotels, quality, runs, sampling
from tests.test_edge_cases import raw_rows

A, V, L = "1 Canal Amsterdam", "2 Ring Vienna", "3 Quay London"
COUPLE = "[' Leisure trip ', ' Couple ', ' Stayed {} ']"
FIELDS = [
    "Hotel_Address", "Hotel_Name", "Reviewer_Nationality", "Reviewer_Score", "Tags", "Review_Date",
    "Total_Number_of_Reviews_Reviewer_Has_Given", "Average_Score",
]
REVIEWS = [
    (A, "Hotel A", " Dutch ", "8", COUPLE.format("2 nights"), "1/5/2017", "1", "8.1"),
    (A, "Hotel A", " Dutch ", "4", COUPLE.format("4 nights"), "1/20/2017", "3", "8.2"),
    (A, "Hotel A", " French ", "9", "[' Business trip ', ' Solo traveler ', ' Stayed 1 night ']", "2/1/2017", "30", "8.3"),
    (V, "Hotel V", " ", "4", None, "2/2/2017", None, "7"),
    (V, "Hotel A", None, "n/a", None, "2/3/2017", "1", "7.4"),
    (L, "Hotel L", "French", "10", COUPLE.format("1 night"), "soon", "1", "9"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return raw_rows(spark, [dict(zip(FIELDS, r), Positive_Review="fine") for r in REVIEWS])


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_reviews(raw, keep=("Review_Date", "Average_Score")).checkpoint()


def rows(df):
    """All rows with numbers to six places, in a fixed order."""
    return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect()), key=str)


THIRD = round(1 / 3, 6)
SUMMARIES = [
    (analytics.city_score_summary, [("Amsterdam", 1, 3, 7.0, 0.666667), ("Vienna", 1, 1, 4.0, 0.0), ("London", 1, 1, 10.0, 1.0)]),
    (analytics.hotel_sentiment_share, [(A, 3, 2, 0.666667), (V, 1, 0, 0.0), (L, 1, 1, 1.0)]),
    (
        analytics.monthly_hotel_scores,
        [(A, dt.date(2017, 1, 1), 2, 6.0), (A, dt.date(2017, 2, 1), 1, 9.0), (V, dt.date(2017, 2, 1), 1, 4.0)],
    ),
    (analytics.origin_score_summary, [("Dutch", 2, 6.0, 0.5), ("French", 2, 9.5, 1.0), (None, 1, 4.0, 0.0)]),
    (
        analytics.trip_party_summary,
        [("Leisure", "Couple", 3, 7 + THIRD, 2 + THIRD), ("Business", "Solo traveler", 1, 9.0, 1.0), (None, None, 1, 4.0, None)],
    ),
    (analytics.visit_length_summary, [(1, 2, 9.5, 1.0), (2, 1, 8.0, 1.0), (4, 1, 4.0, 0.0), (None, 1, 4.0, 0.0)]),
    (analytics.score_histogram, [(4.0, 2, 0.4), (8.0, 1, 0.2), (9.0, 1, 0.2), (10.0, 1, 0.2)]),
    (
        analytics.reviewer_experience_summary,
        [("1", 2, 9.0, 1.0), ("2-4", 1, 4.0, 0.0), ("25+", 1, 9.0, 1.0), ("unknown", 1, 4.0, 0.0)],
    ),
    (analytics.hotel_rating_gap, [(A, 8.3, 7.0, 3, -1.3), (V, 7.4, 4.0, 1, -3.4), (L, 9.0, 10.0, 1, 1.0)]),
    (analytics.approx_hotel_score_quantiles, [(A, 3, 4.0, 8.0, 9.0), (V, 1, 4.0, 4.0, 4.0), (L, 1, 10.0, 10.0, 10.0)]),
    (analytics.approx_distinct_origins_by_hotel, [(A, 3, 2), (V, 2, 0), (L, 1, 1)]),
    (hotels.name_address_conflicts, [("name", "Hotel A", 2, 4), ("address", V, 2, 2)]),
    (sampling.class_counts, [("sentiment", 1, 3), ("sentiment", 0, 2), ("rating", 1, 3), ("rating", 0, 2)]),
]


@pytest.mark.parametrize("summary, expected", SUMMARIES, ids=[s.__name__ for s, _ in SUMMARIES])
def test_summary(clean, summary, expected):
    assert rows(summary(clean)) == sorted(expected, key=str)


def test_tags(raw):
    counted = {r[0]: r[1] for r in cleaning.visitor_type_counts(raw).collect()}
    assert (counted["Couple"], counted["Solo traveler"]) == (3, 1)
    tags = {r[0] for r in cleaning.distinct_tags(raw).collect()}
    assert tags - {""} == {"Leisure trip", "Business trip", "Couple", "Solo traveler", "Stayed 1 night", "Stayed 2 nights", "Stayed 4 nights"}


def test_population_statistics(clean):
    found = {r["name"]: [round(x, 6) for x in r[1:]] for r in hotels.hotel_population_stats(clean).where("name = 'Hotel A'").collect()}
    # Scores 8, 4 and 9: variance 14/3, third moment -6.
    assert sorted(found["Hotel A"]) == [-0.59517, 2.160247, 3, 7.0]


def test_rankings(clean):
    summary = hotels.hotel_summary(clean)

    def addresses(df):
        return [r["hotel_address"] for r in df.collect()]

    assert addresses(hotels.best_hotels(summary, 2)) == [L, A]
    assert addresses(hotels.worst_hotels(summary, 2)) == [V, A]
    assert addresses(hotels.most_reviewed_hotels(summary)) == [A, V, L]
    top = hotels.top_rated_hotels(hotels.hotel_report(summary, hotels.hotel_directory(clean)), 2).collect()
    assert [(r["name"], r["city"], r["average_score"]) for r in top] == [("Hotel L", "London", 10.0), ("Hotel A", "Amsterdam", 7.0)]
    more = summary.union(summary.where(F.col("hotel_address") == A).withColumn("hotel_address", F.lit("0 Amsterdam")))
    by_city = hotels.best_hotels_by_city(more, 1).select("city", "rank", "hotel_address")
    assert rows(by_city) == [("Amsterdam", 1, "0 Amsterdam"), ("London", 1, L), ("Vienna", 1, V)]


DAY = dt.datetime(2017, 3, 1)
DELIVERIES = [
    {"review_id": 1, "ingested_at": DAY, "Reviewer_Score": "8", "Review_Date": "2/20/2017"},
    {"review_id": 1, "ingested_at": DAY, "Reviewer_Score": "8", "Review_Date": "2/20/2017"},
    {"review_id": 1, "ingested_at": DAY + dt.timedelta(1), "Reviewer_Score": "5", "Review_Date": "2/20/2017"},
    {"review_id": 2, "ingested_at": DAY, "Reviewer_Score": "7", "Review_Date": "1/1/2017"},
]


def test_versions_and_arrivals(spark):
    raw = raw_rows(spark, DELIVERIES)
    assert rows(quality.review_versions(raw)) == [(1, 3, 2, DAY, DAY + dt.timedelta(1), 8.0, 5.0)]
    # Day, rows, reviews, repeats, edits, late: review 2 came 59 days after its date.
    assert rows(quality.ingest_batch_profile(raw)) == [(DAY.date(), 3, 2, 1, 0, 1), (dt.date(2017, 3, 2), 1, 1, 0, 1, 0)]
    assert rows(cleaning.current_reviews(raw).select("review_id", "Reviewer_Score")) == [(1, "5"), (2, "7")]


def test_audits(spark):
    good = {"Positive_Review": "good room", "Negative_Review": "No Negative", "Review_Total_Positive_Word_Counts": "2"}
    good |= {"Review_Total_Negative_Word_Counts": "0", "Reviewer_Score": "8", "lat": "1.5", "lng": "2"}
    bad = good | {"Review_Total_Positive_Word_Counts": "3", "Review_Total_Negative_Word_Counts": "few"}
    bad |= {"Reviewer_Score": "7,5", "lat": "NA", "lng": None, "Tags": "[' Stayed long ']"}
    raw = raw_rows(spark, [good, bad, bad | {"Positive_Review": "No Positive", "Review_Total_Positive_Word_Counts": " "}])
    assert rows(quality.word_count_check(raw)) == sorted(
        [(2, "positive", 3, 2), (2, "negative", None, 0), (3, "positive", None, 0), (3, "negative", None, 0)], key=str
    )
    # Review 3 has no text, so it is not in the clean table either.
    assert rows(quality.quarantine_invalid_reviews(raw)) == [
        (2, "coordinates", "NA,null"), (2, "score", "7,5"), (2, "stay", "Stayed long"),
    ]
    report = {r[0]: tuple(r[1:]) for r in quality.raw_review_quality_report(raw).collect()}
    assert report["Reviewer_Score"] == (3, 0, 0, 2)
    assert report["lng"] == (3, 2, 0, 0)
    assert report["Review_Total_Positive_Word_Counts"] == (3, 0, 1, 0)


def test_run_reports(spark, clean):
    columns = "run_id long, model_family string, task string, status string, eval_subset string, feature_count int, started_at timestamp, finished_at timestamp"
    end = DAY + dt.timedelta(seconds=90)
    logged = spark.createDataFrame(
        [
            (1, "svm", "sentiment", "finished", "test", 10, DAY, end),
            (2, "svm", "sentiment", "finished", "test", 20, DAY, end),
            (3, "bayes", "sentiment", "failed", "test", 10, DAY, None),
            (4, "linear", "rating", "finished", "train", 10, DAY, end),
        ],
        columns,
    )
    scored = [
        (1, 1, 1.0, 1.0), (1, 1, 1.0, 1.0), (1, 2, 0.0, 1.0),  # one row delivered twice
        (2, 1, 1.0, 1.0), (2, 2, 0.0, 0.0), (2, 4, 0.0, 1.0),
        (4, 1, 8.0, 7.0), (4, 2, 4.0, 5.0),
    ]
    found = spark.createDataFrame([(*r, DAY) for r in scored], "run_id long, review_id long, label double, prediction double, scored_at timestamp")
    overview = runs.model_run_overview(logged, found).select("run_id", "seconds", "prediction_rows")
    assert rows(overview) == [(1, 90.0, 2), (2, 90.0, 3), (3, None, 0), (4, 90.0, 2)]
    assert rows(runs.run_accuracy(logged, found)) == [(1, "svm", "test", 2, 1, 0.5), (2, "svm", "test", 3, 2, 0.666667)]
    cells = rows(runs.run_confusion_matrix(logged, found).where("run_id = 2"))
    assert cells == [(2, 0.0, 0.0, 1), (2, 0.0, 1.0, 1), (2, 1.0, 0.0, 0), (2, 1.0, 1.0, 1)]
    assert rows(runs.compare_classifiers(logged, found)) == [("svm", 2, 0.666667, 3)]
    # Errors of 1 around labels with variance 4.
    assert rows(runs.regression_run_metrics(logged, found)) == [(4, "train", 2, 1.0, 0.75)]
    assert rows(runs.accuracy_by_city(logged, found, clean)) == [
        (1, "Amsterdam", 2, 1, 0.5), (2, "Amsterdam", 2, 2, 1.0), (2, "Vienna", 1, 0, 0.0),
    ]
    assert rows(runs.misclassified_reviews(logged, found, clean)) == [(1, 2, 0.0, 1.0, 4.0, "fine"), (2, 4, 0.0, 1.0, 4.0, "fine")]
