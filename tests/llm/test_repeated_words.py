"""Repeated word windows against a plain search through the texts."""

from __future__ import annotations

import hashlib
import re

import pytest

from staylens.llm import doubling, jobs
from tests.llm.rows import documents, frame

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(rows: list[tuple], length: int) -> dict:
    """Per id the number of words and the kept words."""
    seen, found = set(), {}
    for row in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(row[1] or "")
        gone = set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        found[row[0]] = (len(words), [w for i, w in enumerate(words) if i not in gone])
    return found


@pytest.mark.parametrize("length, shortest, block_bytes", [(20, 5, 6 << 20), (20, 5, 2000), (7, 3, 1500), (6, 6, 3000), (1, 1, 4000)])
def test_equals_plain_search(spark, length, shortest, block_bytes):
    rows = documents(3)
    left = doubling.remove_repeats(frame(spark, rows), length, shortest, block_bytes)
    assert left.columns == ["doc_id", "text", "lang", "source", "n_chars", "score", "repeats"]
    expected = by_hand(rows, length)
    got = {r["doc_id"]: r for r in left.collect()}
    assert got.keys() == expected.keys()
    for doc_id, (n_words, kept) in expected.items():
        row = got[doc_id]
        assert (row["repeats"]["n_words"], row["repeats"]["n_removed"]) == (n_words, n_words - len(kept)), doc_id
        assert WORD.findall(row["text"] or "") == kept, doc_id


def test_texts_without_repeats_stay_as_they_are(spark):
    rows = [(i, t, None, None, None, None) for i, t in enumerate([" a  b\tc\n", None, "", "d e f"])]
    left = doubling.remove_repeats(frame(spark, rows), 3, 1)
    assert sorted((r["doc_id"], r["text"]) for r in left.collect()) == [(0, " a  b\tc\n"), (1, None), (2, ""), (3, "d e f")]


def test_missing_and_repeated_ids(spark):
    """Repeated ids follow one another; documents without id come last."""
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(i, passage, None, None, None, None) for i in (5, 5, None, None)]
    left = doubling.remove_repeats(frame(spark, rows), block_bytes=50).collect()
    assert sorted((r["doc_id"] is None, r["repeats"]["n_removed"]) for r in left) == [(False, 0), (False, 30), (True, 30), (True, 30)]


def test_no_documents_and_clashing_names(spark):
    docs = frame(spark, []).withColumnRenamed("lang", "repeats").withColumnRenamed("source", "_block")
    assert doubling.remove_repeats(docs).columns == ["doc_id", "text", "n_chars", "score", "repeats"]
    assert doubling.remove_repeats(docs).count() == 0


def test_lengths_double():
    assert doubling.window_lengths(20, 5) == [5, 10, 20]
    assert doubling.window_lengths(7, 2) == [2, 4, 7]
    assert doubling.window_lengths(3, 5) == [3]


def test_job_columns(spark, tmp_path):
    rows = documents(4)
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = {
        doc_id: (n, n - len(kept), hashlib.sha256(" ".join(kept).encode()).hexdigest())
        for doc_id, (n, kept) in by_hand(rows, 20).items()
    }
    job = jobs.repeated_word_windows(spark, str(tmp_path))
    assert job.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert {r[0]: tuple(r[1:]) for r in job.collect()} == expected
