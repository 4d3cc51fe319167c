"""Importance resampling against the same formulas in plain Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from staylens.llm import jobs, resampling
from tests.llm.rows import documents, frame

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def features(text: str | None, longest: int) -> list[int]:
    words = TERM.findall((text or "").translate(UPPER))
    runs = (words[i : i + n] for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    return [crc32(" ".join(run).encode()) % 10_000 for run in runs]


def by_hand(rows: list[tuple], target: list[str | None]) -> dict:
    own = {r[0]: features(r[1], 1) for r in rows}
    source, wanted = Counter(b for f in own.values() for b in f), Counter(b for t in target for b in features(t, 1))
    n_source, n_wanted = source.total() + 10_000, wanted.total() + 10_000

    def gain(b: int) -> int:
        return math.floor(1000 * math.log((wanted[b] + 1) * n_source / ((source[b] + 1) * n_wanted)))

    scores = {}
    for doc_id, found in own.items():
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        scores[doc_id] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((i for i, s in scores.items() if s[0] >= 20), key=lambda i: (-scores[i][2], i))
    ranks = {doc_id: at for at, doc_id in enumerate(able[: 10 * len(able) // 100], 1)}
    return {doc_id: (*s, ranks.get(doc_id)) for doc_id, s in scores.items()}


def test_job_equals_formulas(spark, tmp_path):
    rows = documents(5)
    target = [rows[2][1], rows[9][1] + "\nA line\n\nmore", None, ""]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    job = jobs.target_ranks(spark, str(tmp_path))
    assert job.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    expected = by_hand(rows, target)
    assert {r[0]: tuple(r[1:]) for r in job.collect()} == expected
    assert any(rank for *_, rank in expected.values())


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_lines_are_counted_once_and_joined_across_breaks(spark, longest):
    texts = ["Same line\nother words here", "Same line\nother words here\nSame line", "a\nb\n\nc\nd e", "\n\n", "", None, "Same line"]
    found = resampling.bucket_counts(spark.createDataFrame([(t,) for t in texts], "text string"), longest)
    assert dict(map(tuple, found.collect())) == Counter(b for t in texts for b in features(t, longest))


def test_drawn_documents_resemble_the_target(spark):
    rows = [(i, " ".join(["tide" if i % 5 == 0 else "field", *(f"w{(i * k) % 97}" for k in range(25))]), "en", "s", 0, "x") for i in range(300)]
    target = spark.createDataFrame([("tide " * 200,)], "text string")
    drawn = resampling.draw(frame(spark, rows), target, percent=10).collect()
    assert len(drawn) == 30 and drawn[0].asDict().keys() == {"doc_id", "text", "lang", "source", "n_chars", "score"}
    assert sum(r["doc_id"] % 5 == 0 for r in drawn) > 15


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    text = "one two three " * 10
    rows = [(i, text, None, None, None, None) for i in [None, *range(9), 7, 7]]
    ranks = resampling.importance_ranks(frame(spark, rows), frame(spark, []), percent=50).collect()
    assert len(ranks) == 12 and sorted(r["rank"] for r in ranks if r["rank"]) == [1, 2, 3, 4, 5]
    assert [(r["score"], r["rank"]) for r in ranks if r["doc_id"] is None] == [(None, None)]
    assert resampling.importance_ranks(frame(spark, []), frame(spark, [])).count() == 0
