"""Importing the export from CSV: text kept as is, ids in file order."""

from staylens.operators import cleaning
from staylens.schemas import RAW_TEXT_COLUMNS
from staylens.sources.raw_csv import read_raw_csv


def test_ids_follow_file_order_across_splits(spark, tmp_path):
    # A made-up export for the test: 3,000 short single-line reviews.
    path = tmp_path / "export.csv"
    header = ",".join(RAW_TEXT_COLUMNS)
    lines = [header]
    for i in range(3000):
        fields = {c: "" for c in RAW_TEXT_COLUMNS}
        fields["Hotel_Name"] = f"Hotel {i % 7}"
        fields["Positive_Review"] = f" row {i} "
        fields["Negative_Review"] = "No Negative"
        fields["Reviewer_Score"] = "7.5"
        fields["Tags"] = '"[\' Leisure trip \', \' Couple \', \' Stayed 2 nights \']"'
        lines.append(",".join(fields[c] for c in RAW_TEXT_COLUMNS))
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        raw = read_raw_csv(spark, str(path))
        rows = raw.select("review_id", "Positive_Review").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted(r.review_id for r in rows) == list(range(1, 3001))
    assert all(r.Positive_Review == f" row {r.review_id - 1} " for r in rows)
    clean = cleaning.clean_reviews(raw).where("review_id = 11").first()
    assert clean.review_text == " row 10 "
    assert (clean.visit_length, clean.trip_type, clean.visitor_type) == (2, "Leisure", "Couple")


def test_multiline_fields_keep_their_line_breaks(spark, tmp_path):
    # A made-up two-row export whose first review spans two lines.
    path = tmp_path / "export.csv"
    header = ",".join(RAW_TEXT_COLUMNS)

    def line(positive):
        fields = {c: "" for c in RAW_TEXT_COLUMNS}
        fields["Hotel_Name"] = "Hotel A"
        fields["Positive_Review"] = positive
        fields["Negative_Review"] = "No Negative"
        return ",".join(fields[c] for c in RAW_TEXT_COLUMNS)

    path.write_text("\n".join([header, line('" first\nsecond ""quoted"" "'), line("plain")]) + "\n", encoding="utf-8")
    raw = read_raw_csv(spark, str(path), multiline=True)
    got = {r.review_id: r.Positive_Review for r in raw.collect()}
    assert got == {1: ' first\nsecond "quoted" ', 2: "plain"}
