"""Incremental jobs equal the full recomputation after every batch, survive
a stop between batches, and do not change when a batch is applied again."""

import pytest
from pyspark.sql import functions as F

from staylens.operators import cleaning, hotels
from staylens.plans import incremental
from staylens.sources.tables import read_raw_reviews
from tests.conftest import rows_of, _close, _sort_key


def same(a, b):
    ra, rb = sorted(rows_of(a), key=_sort_key), sorted(rows_of(b), key=_sort_key)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert _close(x, y), (x, y)


def upto(raw, end):
    return raw.where(F.col("ingested_at") < F.lit(end))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_merge_clean_reviews_matches_current_clean(spark, request, tmp_path, which):
    data_dir = request.getfixturevalue(which)
    raw = read_raw_reviews(spark, data_dir)
    bounds = incremental.batch_bounds(raw, 5)
    root = str(tmp_path / "clean")
    # Stop after two batches, then restart and run all of them.
    partial = incremental.merge_clean_batches(spark, raw, root, bounds[:2])
    same(partial, cleaning.current_clean_reviews(upto(raw, bounds[1][1])))
    final = incremental.merge_clean_batches(spark, raw, root, bounds)
    expected = cleaning.current_clean_reviews(raw)
    same(final, expected)
    # Applying the last batch again changes nothing.
    store = incremental.BatchStore(spark, root)
    commit = store.last_commit()
    state = store.parted_table(commit, "state", incremental.STATE_SCHEMA)
    again = incremental.incremental.merge_state(
        state, incremental.incremental.batch_state(incremental._batch(raw, *bounds[-1]))
    )
    same(incremental.incremental.clean_table(again), expected)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_incremental_summary_matches_full_summary(spark, request, tmp_path, which):
    data_dir = request.getfixturevalue(which)
    raw = read_raw_reviews(spark, data_dir)
    bounds = incremental.batch_bounds(raw, 4)
    root = str(tmp_path / "summary")
    for i in range(len(bounds)):
        got = incremental.summary_batches(spark, raw, root, bounds[: i + 1])
        expected = hotels.hotel_summary(cleaning.current_clean_reviews(upto(raw, bounds[i][1])))
        same(got, expected)


def test_edit_and_removal_across_batches(spark, tmp_path):
    import datetime as dt

    from staylens.schemas import RAW_SCHEMA

    def row(rid, day, pos, score, address="1 Canal Amsterdam"):
        values = {c: None for c in RAW_SCHEMA.fieldNames()}
        values.update(
            review_id=rid,
            ingested_at=dt.datetime(2017, 1, day),
            Hotel_Address=address,
            Hotel_Name="Hotel A",
            Positive_Review=pos,
            Negative_Review="No Negative",
            Reviewer_Score=score,
            Review_Date="1/1/2017",
        )
        return tuple(values[c] for c in RAW_SCHEMA.fieldNames())

    # Made-up reviews for the test: a repeat, an edit and a removal.
    rows = [
        row(1, 1, "good", "8.0"),
        row(2, 1, "fine", "6.0"),
        row(2, 1, "fine", "6.0"),  # repeated delivery
        row(3, 2, "bad", "3.0", "2 Ring Vienna"),
        row(1, 3, "good but", "5.0"),  # edit lowers the score
        row(3, 4, "No Positive", "3.0", "2 Ring Vienna"),  # latest version has no text
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    bounds = incremental.batch_bounds(raw, 4)
    summary = incremental.summary_batches(spark, raw, str(tmp_path / "s"), bounds)
    got = {r.hotel_address: r for r in summary.collect()}
    assert set(got) == {"1 Canal Amsterdam"}
    assert got["1 Canal Amsterdam"].number_of_reviews == 2
    assert got["1 Canal Amsterdam"].average_score == 5.5
    clean = incremental.merge_clean_batches(spark, raw, str(tmp_path / "c"), bounds)
    assert sorted((r.review_id, r.score) for r in clean.collect()) == [(1, 5.0), (2, 6.0)]


def test_progress_keeps_microseconds(spark, tmp_path):
    import datetime as dt

    from staylens.plans.incremental import BatchStore, STATE_SCHEMA

    store = BatchStore(spark, str(tmp_path / "store"))
    bound = dt.datetime(2017, 5, 1, 12, 30, 15, 123456)
    store.commit(None, {"state": spark.createDataFrame([], STATE_SCHEMA)}, through=bound)
    assert store.last_commit()["through"] == bound


def test_a_small_batch_rewrites_only_its_parts(spark, tmp_path):
    """Ten made-up reviews in parts of two; the second batch edits one of them."""
    import datetime as dt
    import os

    from staylens.schemas import RAW_SCHEMA

    def row(rid, day, score):
        values = dict.fromkeys(RAW_SCHEMA.fieldNames())
        values |= {"review_id": rid, "ingested_at": dt.datetime(2017, 1, day), "Hotel_Address": "x"}
        values |= {"Positive_Review": "good", "Negative_Review": "No Negative", "Reviewer_Score": score}
        return tuple(values[c] for c in RAW_SCHEMA.fieldNames())

    raw = spark.createDataFrame([row(i, 1, "8") for i in range(10)] + [row(5, 3, "2"), row(5, 9, "3")], RAW_SCHEMA)
    days = [dt.datetime(2017, 1, d) for d in (1, 2, 5, 10)]
    for job in (incremental.merge_clean_batches, incremental.summary_batches):
        root = str(tmp_path / job.__name__)
        job(spark, raw, root, list(zip(days, days[1:])), reviews_per_part=2)
        first, second, third = (f"{root}/snapshots/{s}/state" for s in sorted(os.listdir(f"{root}/snapshots")))
        parts = [sorted(f for f in os.listdir(s) if f.startswith("part=")) for s in (first, second, third)]
        # The first version of part 2 is gone, the second is what a reader may still hold.
        assert parts == [["part=0", "part=1", "part=3", "part=4"], ["part=2"], ["part=2"]]
    clean = incremental.merge_clean_batches(spark, raw, str(tmp_path / "merge_clean_batches"), [])
    assert sorted((r.review_id, r.score) for r in clean.collect()) == [(i, 3.0 if i == 5 else 8.0) for i in range(10)]


def scans(df, capsys):
    """How many times the plan of ``df`` reads a file."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.count("FileScan")


def test_stored_reviews_are_read_once_for_the_deltas(spark, tmp_path, capsys):
    """Made-up reviews: 1 is edited, 2 removed, 3 repeated, 4 and 5 new without a score or an address."""
    import datetime as dt

    def state(*rows):
        return spark.createDataFrame([(i, dt.datetime(2017, 1, d), *r) for i, d, *r in rows], incremental.SUMMARY_STATE_SCHEMA)

    state((1, 1, "x", 8.0, True), (2, 1, "x", 6.0, True), (3, 1, "y", 5.0, True)).write.parquet(str(tmp_path / "state"))
    updates = state((1, 2, "y", 3.0, True), (2, 2, "x", 6.0, False), (3, 1, "y", 5.0, True), (4, 2, "x", None, True), (5, 2, None, 4.0, True))
    stored = spark.read.parquet(str(tmp_path / "state"))
    deltas = incremental.incremental.score_count_deltas(incremental.incremental.changed_reviews(stored, updates))
    assert scans(deltas, capsys) == 1
    assert {tuple(r) for r in deltas.collect()} == {("x", 8.0, -1), ("y", 3.0, 1), ("x", 6.0, -1), ("x", None, 1)}


def test_score_counts_are_read_once_for_the_summary(spark, tmp_path, capsys):
    rows = [("x", 4.0, 2), ("x", 8.0, 2), ("x", None, 5), ("y", None, 1), ("z", 7.0, 3)]
    spark.createDataFrame(rows, incremental.COUNTS_SCHEMA).write.parquet(str(tmp_path / "counts"))
    summary = incremental.incremental.summary_from_counts(spark.read.parquet(str(tmp_path / "counts")))
    assert scans(summary, capsys) == 1
    found = {r["hotel_address"]: tuple(r)[1:] for r in summary.collect()}
    assert found.pop("x") == pytest.approx((6.0, (16 / 3) ** 0.5, 0.0, 4))
    assert found == {"y": (None, None, None, 0), "z": (7.0, 0.0, 0.0, 3)}


def test_the_export_is_read_once_for_all_batches(spark, tmp_path):
    """Made-up reviews in batches with a gap, an overlap and an empty range."""
    import datetime as dt

    from tests.test_restarts import reviews

    reads = spark.sparkContext.accumulator(0)

    def counted(rows):
        for row in rows:
            reads.add(1)
            yield row

    raw = reviews(spark, (1, 1, "good", "8", "A", "x"), (2, 3, "fine", "6", "A", "x"), (1, 5, "bad", None, "A", "x"), (3, 6, None, "9", "A", None))
    raw = spark.createDataFrame(raw.rdd.mapPartitions(counted), raw.schema)
    bounds = [(dt.datetime(2017, 1, a), dt.datetime(2017, 1, b)) for a, b in ((1, 2), (4, 6), (5, 7), (8, 9))]
    split = incremental.split_batches(spark, raw, bounds, str(tmp_path / "split"))
    found = {(r["batch"], r["review_id"], r["hotel_address"], r["score"], r["kept"]) for r in split.collect()}
    assert found == {(0, 1, "x", 8.0, True), (1, 1, "x", None, True), (2, 3, None, 9.0, False)}
    assert reads.value == 4
