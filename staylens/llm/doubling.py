"""Removal of word sequences that already occurred, by doubling their length.

A window of consecutive words can only occur twice if its halves do.  So short
windows are counted first, and only those found repeatedly are extended to
twice the length, until the wanted length is reached or none is left.  The
first count covers every word, the next ones only what may still repeat.

Documents lie in blocks.  At each length a block sends the distinct hashes of
its candidates, split by range into buckets; a bucket sees which of them come
from several blocks and tells those blocks.  A window that occurs everywhere
is sent once a block, and neither a block nor a bucket grows with the corpus.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from staylens.llm.blocks import BLOCK, bucket_edges, in_blocks, in_order, joined, packed, squeezed, unpacked, unsqueezed
from staylens.llm.texts import words

REPEATS = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType())])

_WORD_WITH_SPACE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
_ASKED = f"bucket long, {BLOCK} long, hashes binary, ids binary"
_REPEATED = f"{BLOCK} long, hashes binary"


def window_lengths(length: int, shortest: int) -> list[int]:
    """``length`` and its halves, rounded up, down to ``shortest``, ascending."""
    lengths = [length]
    while shortest <= (lengths[0] + 1) // 2 < lengths[0]:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class _Windows:
    """The words of a block of documents and the hashes of their windows."""

    def __init__(self, block: pa.Table):
        self.docs = in_order(block)
        texts = [words(t) for t in self.docs.column("text").to_pylist()]
        self.word = joined([np.fromiter(map(xxhash.xxh64_intdigest, t), np.uint64, len(t)) for t in texts], "u8")
        self.sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.ends = np.cumsum(self.sizes)

    def hashes(self, length: int) -> np.ndarray:
        """A hash of the ``length`` words from each place; fewer than there are words."""
        x, known = self.word, 1
        while known < length:
            step = min(known, length - known)
            x = _spread(x[:-step] * np.uint64(0xD6E8FEB86659FD93) + x[step:] + np.uint64(step))
            known += step
        return x

    def starts(self, length: int) -> np.ndarray:
        """Where a window of ``length`` words fits into its document."""
        left = np.repeat(self.ends, self.sizes) - np.arange(len(self.word))
        return np.flatnonzero(left >= length)

    def owners(self, places: np.ndarray) -> np.ndarray:
        """The ids of the documents that hold ``places``, the greatest number for null."""
        ids = self.docs.column("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
        return ids[np.searchsorted(self.ends, places, side="right")]


@dataclass(frozen=True)
class _Steps:
    lengths: list[int]
    buckets: int
    short_bits: int  # of the hashes at the first length; a wrong match only costs time
    result: pa.Schema

    def _level(self, windows: _Windows, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all windows at a level."""
        starts = windows.starts(self.lengths[level])
        if not len(starts):
            return starts, np.empty(0, np.uint64)
        hashes = windows.hashes(self.lengths[level])[starts]
        if level == 0 and len(self.lengths) > 1:
            lost = np.uint64(64 - self.short_bits)
            hashes = hashes >> lost << lost
        return starts, hashes

    def _extended(self, windows: _Windows, level: int, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows whose two parts are repeated."""
        starts, hashes = self._level(windows, level - 1)
        _, where, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        again = np.zeros(len(windows.word) + 1, dtype=bool)
        again[starts] = (counts > 1)[where] | np.isin(hashes, repeated)
        starts, hashes = self._level(windows, level)
        survive = again[starts] & again[starts + self.lengths[level] - self.lengths[level - 1]]
        return starts[survive], hashes[survive]

    def ask(self, level: int, block: pa.Table, answers: pa.Table | None = None) -> pa.Table:
        windows = _Windows(block)
        if answers is None:
            starts, hashes = self._level(windows, level)
        else:
            known = joined(unsqueezed(answers.column("hashes"), "u8", ascending=True), "u8")
            starts, hashes = self._extended(windows, level, known)
        hashes, first = np.unique(hashes, return_index=True)
        edges = bucket_edges(hashes, self.buckets)
        full = np.flatnonzero(np.diff(edges)).tolist()
        number = block.column(BLOCK)[0].as_py()
        last = level == len(self.lengths) - 1
        # The first occurrence in a block is in its document with the smallest id.
        ids = windows.owners(starts[first]) if last else None
        return pa.table(
            {
                "bucket": pa.array(full, pa.int64()),
                BLOCK: pa.array([number] * len(full), pa.int64()),
                "hashes": pa.array([squeezed(hashes[edges[i] : edges[i + 1]], ascending=True) for i in full], pa.binary()),
                "ids": pa.array([packed(ids[edges[i] : edges[i + 1]]) if last else None for i in full], pa.binary()),
            }
        )

    def answer(self, level: int, bucket: pa.Table) -> pa.Table:
        """For each block the hashes that others have too; at the last length
        only those that occur in another block first."""
        asked = unsqueezed(bucket.column("hashes"), "u8", ascending=True)
        hashes = np.concatenate(asked)
        row = np.repeat(np.arange(len(asked)), [len(a) for a in asked])
        if level == len(self.lengths) - 1:
            blocks = bucket.column(BLOCK).to_numpy()[row]
            order = np.lexsort((blocks, np.concatenate(unpacked(bucket.column("ids"), "i8")), hashes))
            chosen = np.zeros(len(hashes), dtype=bool)
            chosen[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
        else:
            _, where, counts = np.unique(hashes, return_inverse=True, return_counts=True)
            chosen = (counts > 1)[where]
        parts = [(i, a[c]) for i, (a, c) in enumerate(zip(asked, np.split(chosen, np.cumsum([len(a) for a in asked])[:-1]))) if c.any()]
        return pa.table(
            {
                BLOCK: bucket.column(BLOCK).take(pa.array([i for i, _ in parts], pa.int64())),
                "hashes": pa.array([squeezed(a, ascending=True) for _, a in parts], pa.binary()),
            }
        )

    def cut(self, block: pa.Table, answers: pa.Table) -> pa.Table:
        windows = _Windows(block)
        elsewhere = joined(unsqueezed(answers.column("hashes"), "u8", ascending=True), "u8")
        starts, hashes = self._level(windows, len(self.lengths) - 1)
        _, first = np.unique(hashes, return_index=True)
        before = np.ones(len(hashes), dtype=bool)
        before[first] = False
        gone_starts = starts[before | np.isin(hashes, elsewhere)]
        change = np.zeros(len(windows.word) + 1, dtype=np.int64)
        np.add.at(change, gone_starts, 1)
        np.add.at(change, gone_starts + self.lengths[-1], -1)
        kept = np.cumsum(change[:-1]) == 0
        texts, facts = windows.docs.column("text").to_pylist(), []
        for i, (end, size) in enumerate(zip(windows.ends.tolist(), windows.sizes.tolist())):
            keep = kept[end - size : end]
            removed = size - int(np.count_nonzero(keep))
            if removed:
                texts[i] = b"".join(w for w, k in zip(_WORD_WITH_SPACE.findall(texts[i]), keep.tolist()) if k)
            facts.append({"n_words": size, "n_removed": removed})
        columns = {name: windows.docs.column(name) for name in windows.docs.column_names if name != BLOCK}
        columns["text"] = pa.array(texts, pa.binary()).cast(pa.string())
        facts = pa.array(facts, self.result.field("repeats").type)
        return pa.table([*columns.values(), facts], names=[*columns, "repeats"]).cast(self.result)


def _repeated(steps: _Steps, level: int, texts: GroupedData, answers: DataFrame | None) -> DataFrame:
    """For each block the hashes at one length that other blocks have too."""
    if answers is None:
        asked = texts.applyInArrow(lambda t: steps.ask(level, t), _ASKED)
    else:
        asked = texts.cogroup(answers.groupBy(BLOCK)).applyInArrow(lambda t, u: steps.ask(level, t, u), _ASKED)
    return asked.groupBy("bucket").applyInArrow(lambda t: steps.answer(level, t), _REPEATED)


def remove_repeats(docs: DataFrame, length: int = 20, shortest: int = 5, block_bytes: int = 6 << 20) -> DataFrame:
    """Cut every word covered by ``length`` consecutive words that already occurred.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; an occurrence is
    earlier in a document with a smaller id, or further left in the same one.
    Words are what stands between ASCII white space, and windows are judged on
    the texts as given, within one document.  Counting starts at windows of
    ``shortest`` words or a little more.  Windows are compared by 64-bit hashes.

    Returns all columns of ``docs`` with the remaining ``text``, in which the
    kept words still have the white space after them, and a struct ``repeats``
    with ``n_words`` and ``n_removed``.  Null texts stay null and have no
    words.  Documents without id come last, repeated ids one after the other.
    Columns that are already named ``repeats`` or ``_block`` are replaced.
    """
    if length < 1 or shortest < 1:
        raise ValueError("windows have at least one word")
    docs = docs.drop("repeats", BLOCK)
    blocked, n = in_blocks(docs, block_bytes)
    texts = blocked.withColumn("text", F.col("text").cast("binary"))
    result = StructType([*docs.schema.fields, StructField("repeats", REPEATS)])
    bits = min(64, 8 * math.ceil((math.log2(n * block_bytes) + 4) / 8))
    steps = _Steps(window_lengths(length, shortest), n // 2 + 1, bits, to_arrow_schema(result))
    # Every length reads the same columns, so the texts are shuffled once.
    grouped, answers = texts.groupBy(BLOCK), None
    for level in range(len(steps.lengths)):
        answers = _repeated(steps, level, grouped, answers)
    return grouped.cogroup(answers.groupBy(BLOCK)).applyInArrow(lambda t, u: steps.cut(t, u), result)
