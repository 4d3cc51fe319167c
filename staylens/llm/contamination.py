"""Benchmark decontamination with suffix arrays over the training texts.

Each batch of training texts is a shard.  Its suffix array holds the word
positions from which a whole test window could be read, sorted by the words
that follow; every window of every benchmark item is then found in it by
binary search.  A word that no item contains cannot be part of a match, so
positions followed too soon by such a word never enter the array.

The benchmark is the query set: it is cut into blocks of at most
``block_words`` words and each block is searched in all the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.texts import terms
from staylens.session import fresh_dir
from staylens.sources.tables import write_parquet

_HITS = "n_words long, spans array<struct<start:int,stop:int>>, items array<long>"


class _Windows:
    """The windows of one benchmark block, as word numbers from 1."""

    def __init__(self, items: list[tuple], size: int) -> None:
        self.size = size
        self.number: dict[bytes, int] = {}
        found: dict[tuple, set] = {}
        for item_id, text in items:
            ids = [self.number.setdefault(w, len(self.number) + 1) for w in terms(text)]
            if ids:
                for i in range(max(1, len(ids) - size + 1)):
                    found.setdefault(tuple(ids[i : i + size]), set()).update([] if item_id is None else [item_id])
        self.items = [sorted(x) for x in found.values()]
        self.lengths = np.array([len(w) for w in found], dtype=np.int64)
        low = np.zeros((len(found), size), dtype=">u4")
        high = np.full((len(found), size), 0xFFFFFFFF, dtype=">u4")
        for i, window in enumerate(found):
            low[i, : len(window)] = high[i, : len(window)] = window
        # Big-endian word numbers compare as bytes; a last byte of 1 keeps zeros at the end.
        self.low, self.high = _keys(low), _keys(high)
        self.shortest = int(self.lengths.min(initial=size))

    def search(self, texts: list[bytes | None]) -> list[dict]:
        """Hit words and items of each text."""
        get = self.number.get
        ids = [np.fromiter((get(w, 0) for w in terms(text)), dtype=np.uint32) for text in texts]
        starts = np.cumsum([0] + [len(x) + 1 for x in ids])
        shard = np.zeros(int(starts[-1]) + self.size, dtype=">u4")
        for start, x in zip(starts, ids):
            shard[start : start + len(x)] = x
        # run[i]: position of the next word that no item contains.
        unknown = np.flatnonzero(shard == 0)
        run = unknown[np.searchsorted(unknown, np.arange(len(shard)))] - np.arange(len(shard))
        suffixes = np.flatnonzero(run >= self.shortest)
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        items: list[set] = [set() for _ in texts]
        if len(suffixes) and len(self.items):
            heads = np.lib.stride_tricks.sliding_window_view(shard, self.size)[suffixes]
            keys = _keys(np.ascontiguousarray(heads))
            order = np.argsort(keys, kind="stable")
            suffixes, keys = suffixes[order], keys[order]
            left = np.searchsorted(keys, self.low, side="left")
            right = np.searchsorted(keys, self.high, side="right")
            for w in np.flatnonzero(right > left):
                for at in suffixes[left[w] : right[w]]:
                    text = int(np.searchsorted(starts, at, side="right")) - 1
                    begin = int(at - starts[text])
                    spans[text].append((begin, begin + int(self.lengths[w])))
                    items[text].update(self.items[w])
        return [
            {"n_words": len(x), "spans": _merged(s), "items": sorted(i)} for x, s, i in zip(ids, spans, items)
        ]


def _keys(rows: np.ndarray) -> np.ndarray:
    """One fixed-width byte string a row, in the order of the rows' numbers."""
    raw = rows.view(np.uint8).reshape(len(rows), rows.shape[1] * rows.itemsize)
    return np.ascontiguousarray(np.pad(raw, ((0, 0), (0, 1)), constant_values=1)).view(f"S{raw.shape[1] + 1}").ravel()


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    """Overlapping and touching spans as one; each is a longest verbatim match."""
    out: list[dict] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1]["stop"]:
            out[-1]["stop"] = max(out[-1]["stop"], stop)
        else:
            out.append({"start": start, "stop": stop})
    return out


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple]]:
    """The items in lists of at most ``block_words`` words, or of one longer item."""
    block, room = [], block_words
    rows = benchmark.where(F.col("text").isNotNull()).select("item_id", F.col("text").cast("binary").alias("text"))
    for row in rows.toLocalIterator():
        n = len(row["text"]) // 2 + 1
        if n > room and block:
            yield block
            block, room = [], block_words
        block.append((row["item_id"], bytes(row["text"])))
        room -= n
    yield block


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = 500_000
) -> DataFrame:
    """Where the texts of ``docs`` repeat windows of ``benchmark`` items verbatim.

    Returns ``doc_id``, ``n_words``, ``spans`` (the longest runs of words from
    items, end exclusive) and ``items`` (ids of the items found).  Items of
    fewer than ``window`` words count as one window; items without words and
    null texts match nothing, and an item without id is searched but not
    listed.  The driver and each worker hold one block of about ``block_words``
    benchmark words at a time.
    """
    sc = docs.sparkSession.sparkContext
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    found, blocks = [], _blocks(benchmark, block_words)
    block, following = next(blocks), next(blocks, None)
    if following:
        # Rows get a number that stays the same for every block.
        path = fresh_dir(docs.sparkSession, "numbered_texts")
        write_parquet(texts.withColumn("_row", F.monotonically_increasing_id()), path)
        texts = docs.sparkSession.read.parquet(path)
    keys = [f for f in texts.columns if f != "text"]
    schema = ", ".join([f"doc_id {id_type}", *["_row long"] * (len(keys) - 1), _HITS])
    while block is not None:
        windows = sc.broadcast(_Windows(block, window))

        def search(batches, windows=windows):
            for batch in batches:
                hits = windows.value.search(batch.column("text").to_pylist())
                part = pa.Table.from_pylist(hits, _ARROW)
                yield pa.RecordBatch.from_arrays(
                    [*map(batch.column, keys), *(c.combine_chunks() for c in part.columns)],
                    names=[*keys, *part.column_names],
                )

        found.append(texts.mapInArrow(search, schema))
        block, following = following, next(blocks, None)
    if len(found) == 1:
        return found[0]
    # Spans of different blocks may overlap: merge them in start order.
    joined = reduce(DataFrame.union, found).groupBy("doc_id", "_row").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    merged = F.aggregate(
        "spans",
        F.expr("cast(array() as array<struct<start:int,stop:int>>)"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (s["start"] <= F.element_at(done, -1)["stop"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(
                    F.struct(
                        F.element_at(done, -1)["start"].alias("start"),
                        F.greatest(F.element_at(done, -1)["stop"], s["stop"]).alias("stop"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    return joined.withColumn("spans", merged).drop("_row")


_ARROW = pa.schema(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
        ("items", pa.list_(pa.int64())),
    ]
)


def matched_words(spans: Column) -> Column:
    """The number of words that the spans of ``benchmark_matches`` cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + (s["stop"] - s["start"]))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` whose text holds no window of the benchmark.

    Rows that share an id, null included, stay or go together.
    """
    affected = benchmark_matches(docs, benchmark, window).where(F.size("spans") > 0).select("doc_id").distinct()
    affected = affected.withColumnRenamed("doc_id", "_affected")
    return docs.join(affected, docs["doc_id"].eqNullSafe(affected["_affected"]), "left_anti")
