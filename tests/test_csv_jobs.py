"""Jobs from CSV file to result.  The reviews are the test tables' own."""

import pytest

from staylens.operators import cleaning, sampling
from staylens.plans import csv_files
from staylens.schemas import CLEAN_EXPORT_COLUMNS
from staylens.sources.csv_io import write_csv
from staylens.sources.raw_csv import CLEANING_COLUMNS
from staylens.sources.tables import read_raw_reviews
from tests.conftest import _sort_key, rows_of


def test_export_csv_to_clean_csv(spark, odd, tmp_path):
    raw = read_raw_reviews(spark, odd)
    write_csv(raw.select("Review_Date", *reversed(CLEANING_COLUMNS)).repartition(3), str(tmp_path / "export"))
    got = csv_files.clean_export_csv(spark, str(tmp_path / "export"), str(tmp_path / "clean"))
    expected = cleaning.clean_reviews(raw).select(*CLEAN_EXPORT_COLUMNS).replace("", None, ["hotel_address", "hotel_name", "reviewer_origin"])
    assert got.columns == CLEAN_EXPORT_COLUMNS
    assert sorted(rows_of(got), key=_sort_key) == sorted(rows_of(expected), key=_sort_key)


def test_export_without_a_needed_column(spark, tiny, tmp_path):
    write_csv(read_raw_reviews(spark, tiny).select(*CLEANING_COLUMNS[1:]), str(tmp_path / "export"))
    with pytest.raises(ValueError, match="Hotel_Address"):
        csv_files.clean_export_csv(spark, str(tmp_path / "export"), str(tmp_path / "clean"))


def test_svm_from_clean_csv(spark, sf001, tmp_path):
    clean = cleaning.current_clean_reviews(read_raw_reviews(spark, sf001)).orderBy("review_id")
    write_csv(clean, str(tmp_path / "clean"), CLEAN_EXPORT_COLUMNS)
    rows = csv_files.train_svm_from_clean_csv(spark, str(tmp_path / "clean"), str(tmp_path / "model")).collect()
    balanced = sampling.balanced_sentiment_set(sampling.labeled_sentiment_text(clean)).count()
    tested = sum(r["n"] for r in rows)
    assert {(r["label"], r["prediction"]) for r in rows} == {(a, b) for a in (0.0, 1.0) for b in (0.0, 1.0)}
    assert rows[0]["train_rows"] + tested == balanced
    assert rows[0]["accuracy"] == sum(r["n"] for r in rows if r["label"] == r["prediction"]) / tested


def test_csv_files_hold_a_bounded_number_of_rows(spark, tmp_path):
    """A file with line breaks in its texts is read by one task."""
    write_csv(spark.range(5).coalesce(1), str(tmp_path / "ids"), rows_per_file=2)
    assert len(list((tmp_path / "ids").glob("*.csv"))) == 3
    assert sorted(r[0] for r in spark.read.csv(str(tmp_path / "ids"), header=True).collect()) == list("01234")
