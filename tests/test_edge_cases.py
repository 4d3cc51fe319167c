"""Edge cases of the cleaning rules and the hotel statistics, on made-up rows."""

import datetime as dt
import math

import pytest

from staylens.operators import cleaning, hotels
from staylens.schemas import RAW_SCHEMA


def raw_rows(spark, rows):
    """Raw export rows from dicts of the fields that matter (others NULL)."""
    names = RAW_SCHEMA.fieldNames()
    out = []
    for i, fields in enumerate(rows):
        values = {c: None for c in names}
        values.update(review_id=i + 1, ingested_at=dt.datetime(2017, 1, 1), Hotel_Name="Hotel A")
        values.update(fields)
        out.append(tuple(values[c] for c in names))
    return spark.createDataFrame(out, RAW_SCHEMA)


# Made-up review halves and scores: (positive, negative, score) ->
# (kept, review_text, sentiment).
TEXT_CASES = [
    ((" Nice ", " Loud ", "6.0"), (True, " Nice  Loud ", 1)),
    (("Nice", "Loud", "5.9"), (True, "NiceLoud", 0)),
    (("No Positive", "Loud", "2.5"), (True, "Loud", 0)),
    (("No Positive", "No Negative", "9"), (False, None, None)),
    ((None, "Loud", "10"), (True, "Loud", 1)),
    ((" ", "No Negative", "7"), (True, " ", 1)),
    ((" No Positive", "no negative", "7"), (True, " No Positiveno negative", 1)),
    (("No Negative", "No Negative", "7"), (True, "No Negative", 1)),
    (("Nice", "No Negative", "n/a"), (True, "Nice", None)),
    (("Nice", "No Negative", " 7,5 "), (True, "Nice", None)),
    (("Nice", "No Negative", " 7.5 "), (True, "Nice", 1)),
]


def test_text_and_label(spark):
    raw = raw_rows(
        spark, [{"Positive_Review": p, "Negative_Review": n, "Reviewer_Score": s} for (p, n, s), _ in TEXT_CASES]
    )
    got = {r.review_id: (r.review_text, r.sentiment) for r in cleaning.clean_reviews(raw).collect()}
    for i, (_, (kept, text, sentiment)) in enumerate(TEXT_CASES, start=1):
        if kept:
            assert got[i] == (text, sentiment), i
        else:
            assert i not in got


# Made-up tag lists -> (visit_length, trip_type, visitor_type).
TAG_CASES = [
    ("[' Leisure trip ', ' Couple ', ' Stayed 12 nights ']", (12, "Leisure", "Couple")),
    ("[' Business trip ', ' Solo traveler ', ' Stayed 1 night ']", (1, "Business", "Solo traveler")),
    ("[' Couple ', ' Group ', ' Stayed 2 nights ', ' Stayed 3 nights ']", (3, None, "Group")),
    ("[' Leisure trip ', ' Business trip ', ' Triple Room ']", (None, "Business", None)),
    ("[' couple ', ' stayed 2 nights ', ' Leisure Trip ']", (None, None, None)),
    ("[' Suite, Group ']", (None, None, "Group")),
    ("[]", (None, None, None)),
    ("[' Stayed ']", (None, None, None)),
    ("[' Stayed two nights ']", (None, None, None)),
    ("[' Stayed 4 nights ', ' Stayed ']", (None, None, None)),
    (None, (None, None, None)),
]


def test_tag_attributes(spark):
    raw = raw_rows(spark, [{"Tags": t, "Positive_Review": "x"} for t, _ in TAG_CASES])
    got = {r.review_id: (r.visit_length, r.trip_type, r.visitor_type) for r in cleaning.clean_reviews(raw).collect()}
    for i, (_, expected) in enumerate(TAG_CASES, start=1):
        assert got[i] == expected, i
    tags = {r.review_id: r.tags for r in cleaning.review_tag_attributes(raw).collect()}
    assert tags[7] == [""] and tags[11] == [""]
    assert tags[6] == ["Suite", "Group"]


CITY_CASES = [
    ("1 Park Lane London", "London"),
    ("2 Rue d Amsterdam Paris", "Amsterdam"),
    ("3 Milan Road Vienna", "Vienna"),
    ("4 Via Roma Milano", "Milan"),
    ("5 Gran Via barcelona", "Paris"),
    ("", "Paris"),
    (None, "Paris"),
]


def test_city_rule(spark):
    raw = raw_rows(spark, [{"Hotel_Address": a, "Positive_Review": "x"} for a, _ in CITY_CASES])
    got = {r.review_id: r.city for r in cleaning.clean_reviews(raw).collect()}
    assert [got[i] for i in range(1, len(CITY_CASES) + 1)] == [c for _, c in CITY_CASES]


@pytest.mark.parametrize(
    "scores,expected",
    [
        (["2.5", "7.5", "9.0", "10.0"], (7.25, 3.329164, -1.463485, 4)),
        (["5.0"], (5.0, None, None, 1)),
        (["5.0", "7.0", None], (6.0, 1.414214, None, 2)),
        (["8.0", "8.0", "8.0"], (8.0, 0.0, 0.0, 3)),
        (["n/a"], (None, None, None, 0)),
    ],
)
def test_score_statistics(spark, scores, expected):
    raw = raw_rows(spark, [{"Hotel_Address": "x", "Positive_Review": "x", "Reviewer_Score": s} for s in scores])
    r = hotels.hotel_summary(cleaning.current_clean_reviews(raw)).first()
    got = (r.average_score, r.standard_deviation, r.skew, r.number_of_reviews)
    for g, e in zip(got, expected):
        if e is None:
            assert g is None
        else:
            assert math.isclose(g, e, abs_tol=1e-6)


def test_name_versus_address(spark):
    # Reviews in order: (A, x), (B, x), (A, y).
    raw = raw_rows(
        spark,
        [
            {"Hotel_Name": "A", "Hotel_Address": "x", "Positive_Review": "p", "Reviewer_Score": "8"},
            {"Hotel_Name": "B", "Hotel_Address": "x", "Positive_Review": "p", "Reviewer_Score": "6"},
            {"Hotel_Name": "A", "Hotel_Address": "y", "Positive_Review": "p", "Reviewer_Score": "9"},
        ],
    )
    clean = cleaning.current_clean_reviews(raw)
    directory = {(r.name, r.hotel_address) for r in hotels.hotel_directory(clean).collect()}
    assert directory == {("A", "x"), ("B", "x")}
    report = sorted(
        (r.hotel_address, r.number_of_reviews, r.name)
        for r in hotels.hotel_report(hotels.hotel_summary(clean), hotels.hotel_directory(clean)).collect()
    )
    assert report == [("x", 2, "A"), ("x", 2, "B"), ("y", 1, None)]
    listing = {r.name: r.position for r in hotels.hotel_listing(clean).collect()}
    assert listing == {"A": 1, "B": 2}
