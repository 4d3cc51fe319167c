"""Removal of byte strings that already occurred, by blockwise suffix sorting.

A suffix is removed for its first ``length`` bytes if the same bytes begin
earlier in the corpus.  Finding that out takes a sorted suffix array, which
for a whole corpus fits no machine.  It is built one bucket of suffixes at a
time instead:

1. Every window of ``length`` bytes has an anchor, the 32-byte string in it
   with the smallest hash.  Equal windows have equal anchors, so a window
   whose anchor occurs once in the corpus is unique.  This leaves few suffixes.
2. The others go to the bucket of their anchor, together with their bytes.  An
   anchor with very many windows, such as a phrase that most documents quote,
   would overfill its bucket: a hash of the whole window takes its place.
3. A bucket sorts its suffixes by their first and last 16 bytes.  Long ties
   are resolved by ranks computed beforehand for a difference cover: of the
   positions modulo 13 only 0, 1, 3 and 9 have ranks, and any two suffixes
   reach two of those within the same 12 steps or fewer.

Memory is bounded by one block of documents or one bucket of suffixes.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from staylens.llm.blocks import BLOCK, bucket_edges, in_blocks, in_order, joined, packed, unpacked

_ANCHOR = 32
_POSITION_BITS = 28
_SECTION = 1 << 20

_PERIOD = 13
_COVER = (0, 1, 3, 9)
# _SHIFT[i, j]: the fewest steps that take residues i and j both into the cover.
_SHIFT = np.array(
    [
        [next(d for d in range(_PERIOD) if {(i + d) % _PERIOD, (j + d) % _PERIOD} <= set(_COVER)) for j in range(_PERIOD)]
        for i in range(_PERIOD)
    ]
)

REPEATS = StructType(
    [
        StructField("n_bytes", LongType()),
        StructField("n_removed", LongType()),
        StructField("n_spans", LongType()),
        StructField("kept_sha256", StringType()),
    ]
)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _rolling(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 32 bytes from each position."""
    x = _mixed(text.astype(np.uint64) + np.uint64(1))
    for step, factor in zip((1, 2, 4, 8, 16), (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)):
        x = x[:-step] * np.uint64(factor) + x[step:]
    return _mixed(x)


def _anchored_runs(text: np.ndarray, ends: np.ndarray, length: int):
    """Runs of window starts with one anchor: anchor hashes, first starts, sizes.

    ``ends`` holds the end of each document; no window crosses one.
    """
    inside = np.ones(len(text), dtype=bool)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    for a, b in zip(np.maximum(starts, ends - length + 1), ends):
        inside[a:b] = False
    reach, anchors, firsts, sizes = length - _ANCHOR + 1, [], [], []
    for at in range(0, max(0, len(text) - length + 1), _SECTION):
        hashes = _rolling(text[at : at + _SECTION + length - 1])
        least = (hashes >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < reach:
            step = min(width, reach - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        places = np.flatnonzero(inside[at : at + len(least)])
        if not len(places):
            continue
        anchor = (least[places] & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(places) != 1)]))
        # Anchors have small hashes; mixed once more they spread over all buckets.
        anchors.append(_mixed(hashes[anchor[first]] * np.uint64(0xD6E8FEB86659FD93)))
        firsts.append(places[first] + at)
        sizes.append(np.diff(np.append(first, len(places))))
    return joined(anchors, "u8"), joined(firsts, "i8"), joined(sizes, "i8")


def _rank(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks of one 64-bit key, or of a pair of ranks."""
    key = keys[0] if len(keys) == 1 else (keys[0].astype(np.uint64) << np.uint64(32)) | keys[1].astype(np.uint64)
    order = np.argsort(key)
    ranks = np.empty(len(key), dtype=np.uint32)
    ordered = key[order]
    ranks[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]))[: len(key)]
    return ranks


def equal_windows(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` bytes, the number of one window equal to it.

    All windows with the same bytes get the same number.
    """
    if not len(starts):
        return np.empty(0, np.int64)
    x = np.concatenate([text, np.zeros(length + 32, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        x = (x[:-step] << np.uint64(8 * step)) | x[step:]
    eight = _rank(x)
    sixteen = _rank(eight[:-8], eight[8:])
    del x, eight
    # Ranks of the cover positions by their first length - 16 bytes.
    covered = length - 16
    cover = np.flatnonzero(np.isin(np.arange(len(text)) % _PERIOD, _COVER))
    offset = (covered - 16) % _PERIOD
    offset += _PERIOD * (offset + _PERIOD <= 16)
    ranks = np.zeros(len(text) + covered + _PERIOD, dtype=np.uint32)
    ranks[cover] = _rank(sixteen[cover], sixteen[cover + offset])
    known = 16 + offset
    while known < covered:
        step = min(known // _PERIOD * _PERIOD, covered - known)
        ranks[cover] = _rank(ranks[cover], ranks[cover + step])
        known += step
    same = np.arange(len(starts))
    group = _rank(sixteen[starts], sixteen[starts + covered])
    member = np.argsort(group, kind="stable")
    group = group[member].astype(np.int64)
    spin = 0
    while len(member):
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        size = np.diff(np.append(first, len(group)))
        # Split each group at one of its members, another place in each round.
        spin = (spin * 31 + 17) % 1009
        pivot = np.repeat(member[first + spin % size], size)
        here, there = starts[member], starts[pivot]
        shift = _SHIFT[here % _PERIOD, there % _PERIOD]
        mine, other = ranks[here + shift], ranks[there + shift]
        equal = mine == other
        same[member[equal]] = pivot[equal]
        rest = ~equal
        member, group = member[rest], group[rest] * 2 + (mine > other)[rest]
        order = np.argsort(group, kind="stable")
        member, group = member[order], group[order]
        if len(group):
            group = np.cumsum(np.concatenate([[0], group[1:] != group[:-1]]))
    return same


def _repeated(same: np.ndarray) -> np.ndarray:
    """Which windows have an equal one before them."""
    first = np.empty(len(same), np.int64)
    first[same[::-1]] = np.arange(len(same))[::-1]
    return first[same] < np.arange(len(same))


_ASKED = f"bucket long, {BLOCK} long, anchors binary, counts binary"
_PIECES = f"bucket long, {BLOCK} long, anchors binary, ids binary, firsts binary, sizes binary, bytes binary"
_REMOVED = f"{BLOCK} long, firsts binary, sizes binary"


def _block_text(docs: pa.Table) -> tuple[pa.Table, bytes, np.ndarray]:
    docs = in_order(docs)
    texts = [t or b"" for t in docs.column("text").to_pylist()]
    return docs, b"".join(texts), np.cumsum([len(t) for t in texts])


@dataclass(frozen=True)
class _Steps:
    """The functions that Spark applies to blocks and buckets, in this order."""

    length: int
    buckets: int
    result: pa.Schema
    crowd: int  # pieces from which an anchor is split

    def ask(self, block: pa.Table) -> pa.Table:
        _, text, ends = _block_text(block)
        runs = _anchored_runs(np.frombuffer(text, np.uint8), ends, self.length)[0]
        anchors, counts = np.unique(runs, return_counts=True)
        edges = bucket_edges(anchors, self.buckets)
        full = np.flatnonzero(np.diff(edges))
        number = block.column(BLOCK)[0].as_py()
        return pa.table(
            {
                "bucket": pa.array(full, pa.int64()),
                BLOCK: pa.array([number] * len(full), pa.int64()),
                "anchors": pa.array([packed(anchors[edges[i] : edges[i + 1]]) for i in full], pa.binary()),
                "counts": pa.array([packed(counts[edges[i] : edges[i + 1]].astype("i4")) for i in full], pa.binary()),
            }
        )

    def answer(self, bucket: pa.Table) -> pa.Table:
        asked = unpacked(bucket.column("anchors"), "u8")
        _, where, blocks = np.unique(np.concatenate(asked), return_inverse=True, return_counts=True)
        pieces = np.zeros(len(blocks), dtype=np.int64)
        np.add.at(pieces, where, np.concatenate(unpacked(bucket.column("counts"), "i4")))
        parts = [(a, w[blocks[w] > 1], blocks[w] > 1) for a, w in zip(asked, np.split(where, np.cumsum([len(a) for a in asked])[:-1]))]
        return pa.table(
            {
                "bucket": bucket.column("bucket"),
                BLOCK: bucket.column(BLOCK),
                "anchors": pa.array([packed(a[shared]) for a, _, shared in parts], pa.binary()),
                "counts": pa.array([packed(np.minimum(pieces[w], 1 << 30).astype("i4")) for _, w, _ in parts], pa.binary()),
            }
        )

    def _split(self, text: bytes, anchors, firsts, sizes, crowded):
        """Runs whose ``crowded`` ones are single windows with their own hashes."""
        alone = np.repeat(firsts[crowded], sizes[crowded])
        alone += np.arange(len(alone)) - np.repeat(np.cumsum(sizes[crowded]) - sizes[crowded], sizes[crowded])
        hashes = (xxhash.xxh64_intdigest(text[i : i + self.length]) for i in alone.tolist())
        return (
            np.concatenate([anchors[~crowded], np.fromiter(hashes, np.uint64, len(alone))]),
            np.concatenate([firsts[~crowded], alone]),
            np.concatenate([sizes[~crowded], np.ones_like(alone)]),
        )

    def cut_pieces(self, block: pa.Table, answers: pa.Table) -> pa.Table:
        ordered, text, ends = _block_text(block)
        anchors, firsts, sizes = _anchored_runs(np.frombuffer(text, np.uint8), ends, self.length)
        found, where, counts = np.unique(anchors, return_inverse=True, return_counts=True)
        shared = joined(unpacked(answers.column("anchors"), "u8"), "u8")
        wanted = ((counts > 1) | np.isin(found, shared))[where]
        anchors, firsts, sizes = anchors[wanted], firsts[wanted], sizes[wanted]
        crowded = np.isin(anchors, shared[joined(unpacked(answers.column("counts"), "i4"), "i4") > self.crowd])
        if crowded.any():
            anchors, firsts, sizes = self._split(text, anchors, firsts, sizes, crowded)
            order = np.argsort(firsts)
            anchors, firsts, sizes = anchors[order], firsts[order], sizes[order]
        # Equal pieces of one block: the first stands for all, the others are repeats.
        seen: set[bytes] = set()
        pieces, repeats = [], []
        for i in range(len(firsts)):
            piece = text[firsts[i] : firsts[i] + sizes[i] + self.length - 1]
            if piece in seen:
                repeats.append(i)
            else:
                seen.add(piece)
                pieces.append((i, piece))
        del seen
        own = np.array([i for i, _ in pieces], dtype=np.int64)
        order = np.argsort(anchors[own], kind="stable")
        edges = bucket_edges(anchors[own][order], self.buckets)
        ids = ordered.column("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
        ids = ids[np.searchsorted(ends, firsts, side="right")] if len(firsts) else firsts
        number = block.column(BLOCK)[0].as_py()
        rows = []
        for bucket in np.flatnonzero(np.diff(edges)).tolist():
            part = order[edges[bucket] : edges[bucket + 1]]
            rows.append((bucket, own[part], b"".join([pieces[i][1] for i in part])))
        if repeats:
            rows.append((number % self.buckets, np.array(repeats), None))
        return pa.table(
            {
                "bucket": pa.array([r[0] for r in rows], pa.int64()),
                BLOCK: pa.array([number] * len(rows), pa.int64()),
                "anchors": pa.array([packed(anchors[r[1]]) for r in rows], pa.binary()),
                "ids": pa.array([packed(ids[r[1]]) for r in rows], pa.binary()),
                "firsts": pa.array([packed(firsts[r[1]].astype(np.int32)) for r in rows], pa.binary()),
                "sizes": pa.array([packed(sizes[r[1]].astype(np.int32)) for r in rows], pa.binary()),
                "bytes": pa.array([r[2] for r in rows], pa.binary()),
            }
        )

    def sort_bucket(self, bucket: pa.Table) -> pa.Table:
        known = bucket.filter(bucket.column("bytes").is_null()).select([BLOCK, "firsts", "sizes"])
        open_ = bucket.filter(bucket.column("bytes").is_valid())
        if not open_.num_rows:
            return known
        anchors, ids, firsts, sizes = (
            np.concatenate(unpacked(open_.column(c), t)).astype(t[0] + "8")
            for c, t in (("anchors", "u8"), ("ids", "i8"), ("firsts", "i4"), ("sizes", "i4"))
        )
        per_row = [len(x) for x in unpacked(open_.column("firsts"), "i4")]
        blocks = np.repeat(open_.column(BLOCK).to_numpy(), per_row)
        text = b"".join(open_.column("bytes").to_pylist())
        lengths = sizes + self.length - 1
        begins = np.cumsum(lengths) - lengths
        # In corpus order, so the first of equal windows is the one to keep.
        order = np.lexsort((firsts, blocks, ids))
        anchors, firsts, sizes, blocks, begins = (x[order] for x in (anchors, firsts, sizes, blocks, begins))
        # A piece that has occurred as a whole is a repeat; the suffixes of the
        # others need sorting where an anchor has several different pieces.
        seen: set[bytes] = set()
        new = np.zeros(len(order), dtype=bool)
        for i, (begin, size) in enumerate(zip(begins.tolist(), sizes.tolist())):
            piece = text[begin : begin + size + self.length - 1]
            if piece not in seen:
                seen.add(piece)
                new[i] = True
        del seen
        _, where, counts = np.unique(anchors[new], return_inverse=True, return_counts=True)
        mixed = np.flatnonzero(new)[counts[where] > 1]
        at, counts, owner = self._repeats_within(text, begins[mixed], firsts[mixed], sizes[mixed], blocks[mixed])
        at = np.concatenate([firsts[~new], at]).astype(np.int32)
        counts = np.concatenate([sizes[~new], counts]).astype(np.int32)
        owner = np.concatenate([blocks[~new], owner])
        if not len(at):
            return known
        by_block = np.argsort(owner, kind="stable")
        numbers, edges = np.unique(owner[by_block], return_index=True)
        parts = np.split(by_block, edges[1:])
        removed = pa.table(
            {
                BLOCK: pa.array(numbers, pa.int64()),
                "firsts": pa.array([packed(at[p]) for p in parts], pa.binary()),
                "sizes": pa.array([packed(counts[p]) for p in parts], pa.binary()),
            }
        )
        return pa.concat_tables([known, removed])

    def _repeats_within(self, text: bytes, begins, firsts, sizes, blocks):
        """Runs of repeated windows in pieces: their first starts, sizes and blocks."""
        spans = [text[b : b + n + self.length - 1] for b, n in zip(begins.tolist(), sizes.tolist())]
        lengths = sizes + self.length - 1
        begins = np.cumsum(lengths) - lengths
        piece = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        same = equal_windows(np.frombuffer(b"".join(spans), np.uint8), begins[piece] + place, self.length)
        gone = np.flatnonzero(_repeated(same))
        start = np.flatnonzero(np.concatenate([[True], (np.diff(gone) != 1) | (np.diff(piece[gone]) != 0)])[: len(gone)])
        counts = np.diff(np.append(start, len(gone)))
        gone = gone[start]
        return firsts[piece[gone]] + place[gone], counts, blocks[piece[gone]]

    def cut_repeats(self, block: pa.Table, removed: pa.Table) -> pa.Table:
        ordered, text, ends = _block_text(block)
        change = np.zeros(len(text) + 1, dtype=np.int32)
        firsts = joined(unpacked(removed.column("firsts"), "i4"), "i4").astype(np.int64)
        sizes = joined(unpacked(removed.column("sizes"), "i4"), "i4")
        np.add.at(change, firsts, 1)
        np.add.at(change, firsts + sizes + self.length - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        raw = np.frombuffer(text, np.uint8)
        left, facts, start = [], [], 0
        for end, present in zip(ends.tolist(), ordered.column("text").is_valid().to_pylist()):
            cut = gone[start:end]
            kept = raw[start:end][~cut].tobytes()
            spans = np.count_nonzero(cut[1:] > cut[:-1]) + int(cut[:1].any())
            left.append(kept.decode("utf-8", "ignore") if present else None)
            facts.append((end - start, end - start - len(kept), spans, hashlib.sha256(kept).hexdigest()))
            start = end
        facts = pa.array([dict(zip(REPEATS.names, f)) for f in facts], self.result.field("repeats").type)
        columns = {name: ordered.column(name) for name in ordered.column_names if name != BLOCK}
        columns["text"] = pa.array(left, pa.string())
        return pa.table([*columns.values(), facts], names=[*columns, "repeats"]).cast(self.result)


def remove_repeats(docs: DataFrame, length: int = 100, block_bytes: int = 6 << 20, crowd: int = 50_000) -> DataFrame:
    """Cut every byte covered by ``length`` bytes that already occurred.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; an occurrence is
    earlier in a document with a smaller id, or further left in the same one.
    Documents without id come last, repeated ids one after the other.  Matches
    stay within documents and are judged on the texts as given.

    A 32-byte string with over ``crowd`` places is spread over several tasks,
    which changes nothing in the result.

    Returns all columns of ``docs`` with the remaining ``text`` (characters
    that lost some of their bytes are left out) and a struct ``repeats``: text
    bytes, removed bytes, removed runs and the SHA-256 of the remaining bytes.
    Null texts stay null and count as empty.  Columns that are already named
    ``repeats`` or ``_block`` are replaced.
    """
    if length < 64:
        raise ValueError("length must be at least 64 bytes")
    docs = docs.drop("repeats", BLOCK)
    blocked, n = in_blocks(docs, block_bytes)
    texts = blocked.withColumn("text", F.col("text").cast("binary"))
    result = StructType([*docs.schema.fields, StructField("repeats", REPEATS)])
    steps = _Steps(length, n, to_arrow_schema(result), crowd)
    # All three readers take the same columns, so the texts are shuffled once.
    answers = texts.groupBy(BLOCK).applyInArrow(lambda t: steps.ask(t), _ASKED).groupBy("bucket").applyInArrow(lambda t: steps.answer(t), _ASKED)
    pieces = texts.groupBy(BLOCK).cogroup(answers.groupBy(BLOCK)).applyInArrow(lambda t, u: steps.cut_pieces(t, u), _PIECES)
    removed = pieces.groupBy("bucket").applyInArrow(lambda t: steps.sort_bucket(t), _REMOVED)
    return texts.groupBy(BLOCK).cogroup(removed.groupBy(BLOCK)).applyInArrow(lambda t, u: steps.cut_repeats(t, u), result)
