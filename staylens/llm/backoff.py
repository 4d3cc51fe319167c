"""Language-model scores of texts from the corpus's own n-gram counts.

Stupid backoff: a word scores how often it followed the words before it, or,
if that sequence is too rare, 0.4 times its score after one word less.  The
counts are tables partitioned by n-gram hash.  Each block of documents brings
its distinct n-grams with their counts, every partition sums them over the
blocks and hands the totals back, and the block sums the scores per document.

An n-gram can only be frequent if both shorter ones in it are.  So words and
pairs are counted first, and longer n-grams only where they may still count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from staylens.llm.blocks import BLOCK, bucket_edges, in_blocks, joined, squeezed, unsqueezed

_COUNTS = f"bucket long, {BLOCK} long, hashes binary, counts binary"
_TOTALS = f"bucket long, {BLOCK} long, level int, counts binary"
_NONE = np.uint64(0)


def _ngrams(texts: list[bytes | None], order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Words per text, and for n = 1 to ``order`` the hash of the n-gram that
    ends at each word; 0 where the text has too few words before it."""
    hashes = []
    for text in texts:
        tokens = text.lower().split() if text else []
        hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens)))
    sizes = np.array([len(h) for h in hashes], dtype=np.int64)
    word = joined(hashes, "u8")
    place = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = [np.maximum(word, np.uint64(1))]
    for n in range(1, order):
        longer = np.zeros_like(word)
        longer[1:] = grams[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + word[1:] + np.uint64(n)
        longer ^= longer >> np.uint64(31)
        grams.append(np.where(place >= n, np.maximum(longer, np.uint64(1)), np.uint64(0)))
    return sizes, grams


@dataclass(frozen=True)
class _Steps:
    order: int
    least: int
    penalty: float
    buckets: int

    def _asked(self, level: int, grams: list[np.ndarray], counts: list[np.ndarray]) -> np.ndarray:
        """The hashes to count at a level, 0 for none: words and pairs first,
        then one word more each time where both shorter n-grams are frequent."""
        if not level:
            return np.concatenate(grams[:2])
        frequent = counts[level] >= self.least
        frequent[1:] &= frequent[:-1].copy()
        return np.where(frequent, grams[level + 1], _NONE)

    def _known(self, grams: list[np.ndarray], totals: pa.Table) -> tuple[int, list[np.ndarray]]:
        """The corpus's number of words, and the counts of the n-grams at each place.

        Totals come back in the order of the hashes that the block asked for.
        """
        words, counts = 0, []
        for level in sorted(set(totals.column("level").to_pylist())):
            distinct, where = np.unique(self._asked(level, grams, counts), return_inverse=True)
            parts = unsqueezed(totals.filter(pc.equal(totals.column("level"), level)).sort_by("bucket").column("counts"), "i8")
            if not level:
                words, parts[0] = int(parts[0][-1]), parts[0][:-1]
            absent = [np.zeros(1, np.int64)] if len(distinct) and distinct[0] == _NONE else []
            found = joined([*absent, *parts], "i8")[where]
            counts += np.split(found, min(2, self.order)) if not level else [found]
        return words, [*counts, *(np.zeros_like(counts[0]) for _ in range(self.order - len(counts)))]

    def count(self, level: int, block: pa.Table, totals: pa.Table | None = None) -> pa.Table:
        sizes, grams = _ngrams(block.column("text").to_pylist(), self.order)
        counts = self._known(grams, totals)[1] if level else []
        hashes, counts = np.unique(self._asked(level, grams, counts), return_counts=True)
        hashes, counts = hashes[hashes != _NONE], counts[hashes != _NONE]
        edges = bucket_edges(hashes, self.buckets)
        number = block.column(BLOCK)[0].as_py()
        rows = [(i, hashes[edges[i] : edges[i + 1]], counts[edges[i] : edges[i + 1]]) for i in range(self.buckets)]
        if not level:
            # No n-gram has this hash: its count is the number of words.
            rows[0] = (0, np.append(rows[0][1], _NONE), np.append(rows[0][2], sizes.sum()))
        rows = [r for r in rows if len(r[1])]
        return pa.table(
            {
                "bucket": pa.array([r[0] for r in rows], pa.int64()),
                BLOCK: pa.array([number] * len(rows), pa.int64()),
                "hashes": pa.array([squeezed(r[1], ascending=True) for r in rows], pa.binary()),
                "counts": pa.array([squeezed(r[2].astype(np.int64)) for r in rows], pa.binary()),
            }
        )

    def total(self, level: int, bucket: pa.Table) -> pa.Table:
        hashes, counts = unsqueezed(bucket.column("hashes"), "u8", ascending=True), unsqueezed(bucket.column("counts"), "i8")
        _, where = np.unique(np.concatenate(hashes), return_inverse=True)
        sums = np.zeros(where.max() + 1, dtype=np.int64)
        np.add.at(sums, where, np.concatenate(counts))
        parts = np.split(sums[where], np.cumsum([len(h) for h in hashes])[:-1])
        return pa.table(
            {
                "bucket": bucket.column("bucket"),
                BLOCK: bucket.column(BLOCK),
                "level": pa.array([level] * len(parts), pa.int32()),
                "counts": pa.array([squeezed(p) for p in parts], pa.binary()),
            }
        )

    def score(self, block: pa.Table, totals: pa.Table) -> pa.Table:
        sizes, grams = _ngrams(block.column("text").to_pylist(), self.order)
        words, counts = self._known(grams, totals)
        score = counts[0] / max(1, words)
        seen = np.zeros(len(score), dtype=np.int64)
        for n in range(1, self.order):
            before = np.concatenate([[1], counts[n - 1][:-1]])
            found = counts[n] >= self.least
            score = np.where(found, counts[n] / np.maximum(before, 1), self.penalty * score)
            seen += found
            # At the start of a text there is nothing to back off from.
            start = grams[n] == 0
            score[start] = score[start] / self.penalty
        edges = np.cumsum(sizes)
        sums = np.concatenate([[0.0], np.cumsum(np.log(score))])
        logs = sums[edges] - sums[edges - sizes]
        hits = np.concatenate([[0], np.cumsum(seen > 0)])
        return pa.table(
            {
                "doc_id": block.column("doc_id"),
                "n_words": pa.array(sizes, pa.int64()),
                "n_in_context": pa.array(hits[edges] - hits[edges - sizes], pa.int64()),
                "log_score": pa.array(logs, pa.float64()),
            }
        )


def _totals(steps: _Steps, level: int, texts: GroupedData, totals: DataFrame | None) -> DataFrame:
    """Corpus counts of what each block asks for at a level."""
    if totals is None:
        counts = texts.applyInArrow(lambda t: steps.count(level, t), _COUNTS)
    else:
        counts = texts.cogroup(totals.groupBy(BLOCK)).applyInArrow(lambda t, u: steps.count(level, t, u), _COUNTS)
    return counts.groupBy("bucket").applyInArrow(lambda t: steps.total(level, t), _TOTALS)


def backoff_scores(
    docs: DataFrame, order: int = 3, least: int = 2, penalty: float = 0.4, block_bytes: int = 8 << 20
) -> DataFrame:
    """Stupid-backoff log scores of ``docs`` (``doc_id``, ``text``) by their own counts.

    ``order`` is the longest n-gram, in lower-cased words.  An n-gram found
    fewer than ``least`` times in the corpus counts as unseen, as the text it
    comes from is one of its places.  Returns ``doc_id``, ``n_words``,
    ``n_in_context`` (words that did not back off to their own frequency) and
    ``log_score``, the sum of the words' natural logarithms; texts without
    words score 0.  Repeated rows are scored and counted each.
    """
    blocked, n = in_blocks(docs.select("doc_id", "text"), block_bytes)
    texts = blocked.withColumn("text", F.col("text").cast("binary"))
    steps = _Steps(order, least, penalty, n)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    grouped, totals = texts.groupBy(BLOCK), None
    for level in range(max(1, order - 1)):
        found = _totals(steps, level, grouped, totals)
        totals = found if totals is None else totals.unionByName(found)
    return grouped.cogroup(totals.groupBy(BLOCK)).applyInArrow(
        lambda t, u: steps.score(t, u), f"doc_id {id_type}, n_words long, n_in_context long, log_score double"
    )
