"""Drawing documents that resemble a target set, by importance resampling.

Texts are bags of hashed features: runs of one or more consecutive words.  The
more often a feature's bucket occurs in the target than in the documents, the
more each occurrence adds to a document's weight.  Random noise of the right
shape on the weights turns "the highest scores" into a sample without
replacement.

Corpus counts take each distinct line once: its features are counted a single
time and multiplied by how often the line occurs.  Runs of words that cross a
line break belong to no line and are added separately.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from staylens.llm.texts import per_text, terms
from staylens.operators.ranking import global_row_number
from staylens.session import shared_dir

_WEIGHED = StructType([StructField(c, LongType()) for c in ("n_words", "n_features", "weight")])


def _features(words: list[bytes], longest: int) -> np.ndarray:
    """The CRC-32 of every run of 1 to ``longest`` words, joined by spaces."""
    codes = np.fromiter(map(crc32, words), np.int64, len(words))
    found = [codes]
    for n in range(2, longest + 1):
        ends = words[n - 1 :]
        codes = np.fromiter((crc32(b" " + w, c) for w, c in zip(ends, codes.tolist())), np.int64, len(ends))
        found.append(codes)
    return np.concatenate(found)


def _features_across_lines(text: bytes, longest: int) -> np.ndarray:
    """The CRC-32 of every run of 2 to ``longest`` words with a line break in it."""
    lines = [terms(line) for line in text.split(b"\n")]
    words = [w for line in lines for w in line]
    breaks = np.unique(np.cumsum([len(line) for line in lines]))
    codes = []
    for n in range(2, longest + 1):
        starts = {p for b in breaks.tolist() for p in range(max(0, b - n + 1), min(b, len(words) - n + 1))}
        codes += [crc32(b" ".join(words[p : p + n])) for p in starts]
    return np.array(codes, dtype=np.int64)


def _summed(batches: Iterator[pa.RecordBatch], features, buckets: int) -> Iterator[pa.RecordBatch]:
    """Bucket counts of one task: ``features`` of each text, times ``n``."""
    counts = np.zeros(buckets, dtype=np.int64)
    for batch in filter(len, batches):
        found = [features(text) for text in batch.column(0).to_pylist()]
        times = np.repeat(batch.column(1).to_numpy(), [len(f) for f in found])
        np.add.at(counts, np.concatenate(found) % buckets, times)
    full = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"bucket": pa.array(full, pa.int64()), "n": pa.array(counts[full], pa.int64())})


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """How many features of all ``texts`` (column ``text``) fall in each bucket.

    Returns ``bucket`` and ``n``, one row for each bucket that occurs; at most
    ``buckets`` rows.  Null texts have no features.
    """
    present = texts.select("text").where("text is not null")
    lines = present.select(F.explode(F.split("text", "\n")).alias("line")).where("line != ''")
    lines = lines.groupBy("line").agg(F.count("*").alias("n")).select(F.col("line").cast("binary"), "n")
    schema = "bucket long, n long"
    counted = lines.mapInArrow(lambda b: _summed(b, lambda t: _features(terms(t), longest), buckets), schema)
    if longest > 1:
        whole = present.select(F.col("text").cast("binary"), F.lit(1).cast("long").alias("n"))
        across = whole.mapInArrow(lambda b: _summed(b, lambda t: _features_across_lines(t, longest), buckets), schema)
        counted = counted.unionByName(across)
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """What one feature of each bucket adds to a weight, in thousandths.

    The logarithm of how much more frequent the bucket is in ``target`` than
    in ``docs``, each bucket counted once more than it occurs.
    """
    counts = np.zeros((2, buckets), dtype=np.int64)
    for side, texts in enumerate((docs, target)):
        for row in bucket_counts(texts, longest, buckets).collect():
            counts[side, row["bucket"]] = row["n"]
    all_docs, all_target = (float(c.sum() + buckets) for c in counts)
    pairs = zip(*(counts + 1).astype(float).tolist())
    return np.array([math.floor(1000 * math.log(t * all_docs / (s * all_target))) for s, t in pairs], dtype=np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for an id in every run."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Which documents to draw so that the sample resembles ``target``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other
    columns are ignored.  Of the documents with at least ``least_words`` words,
    ``percent`` of a hundred are drawn, rounded down.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank``: 1 for the highest score and so on, null if not drawn.  Equal
    scores go by ``doc_id``.  A null or empty text has weight 0; a document
    without id has no score and is never drawn; repeated rows count each.
    """
    gains = bucket_gains(docs, target, longest, buckets)

    def weigh():
        def of(text: bytes | None) -> dict[str, int]:
            words = terms(text)
            codes = _features(words, longest)
            return {"n_words": len(words), "n_features": len(codes), "weight": int(gains[codes % buckets].sum())}

        return of

    shared_dir(docs.sparkSession)
    weighed = docs.select("doc_id", per_text(_WEIGHED, weigh)(F.col("text")).alias("w")).select("doc_id", "w.*")
    # One short row a document; ranking reads it several times.
    scored = weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)).checkpoint()
    eligible = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    able = scored.where(eligible).withColumn("_order", -F.col("score"))
    drawn = able.count() * percent // 100
    ranked = global_row_number(able, "_order", "rank", ties=("doc_id",)).drop("_order")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))
    )


def draw(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The drawn documents with all their columns; settings as in :func:`importance_ranks`.

    Of repeated ids all rows come along if one is drawn.
    """
    ranks = importance_ranks(docs, target, **settings).where("rank is not null")
    return docs.join(ranks.select("doc_id"), "doc_id", "left_semi")
