"""Near-duplicate texts by SimHash fingerprints within a few bits.

Equal fingerprints are merged first.  Two fingerprints that differ in at most
``radius`` bits agree in at least two of ``radius + 2`` bit blocks, so the
distinct fingerprints are grouped by each pair of blocks and only groups are
searched.  A group is compared in tiles with numpy: exclusive-or, bit counts,
and no comparison where the numbers of set bits already differ too much.
Groups beyond ``_TILE`` members are dealt to several tasks as pairs of tiles.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from staylens.llm.texts import per_text
from staylens.operators.components import connected_components
from staylens.session import shared_dir

_TILE = 2048
_FEW = 16


def fingerprint_of(text: bytes | None, shingle_words: int = 4) -> int:
    """The signed 64-bit fingerprint of one text; 0 if it has no words."""
    tokens = text.lower().split() if text else []
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(shingle_words))) if len(tokens) >= shingle_words else [tokens]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), 42) for s in shingles], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The SimHash of each text over its shingles of ``shingle_words`` words.

    A-Z are lower-cased and words are what stands between ASCII white space.
    A shorter text is one shingle; null and empty texts have fingerprint 0.
    """
    return per_text(LongType(), lambda: lambda t: fingerprint_of(t, shingle_words))(text)


def _block_keys(radius: int) -> Column:
    """For each pair of bit blocks, a number that holds the pair and its bits."""
    n = radius + 2
    edges = [64 * i // n for i in range(n + 1)]
    block = [
        F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])
    ]
    return F.array(*(F.xxhash64(F.lit(i), F.lit(j), block[i], block[j]) for i, j in combinations(range(n), 2)))


def _forest(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is connected within ``radius``, one a member."""
    ones = np.bitwise_count(prints).astype(np.int16)
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order]
    left, parents, children = np.arange(len(prints)), [], []
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            tile, reached = reached[:64], reached[64:]
            low = np.searchsorted(ones[left], ones[tile].min() - radius, side="left")
            high = np.searchsorted(ones[left], ones[tile].max() + radius, side="right")
            others = left[low:high]
            near = np.bitwise_count(prints[tile][:, None] ^ prints[others]) <= radius
            hit = near.any(axis=0)
            if hit.any():
                parents.append(tile[near.argmax(axis=0)[hit]])
                children.append(others[hit])
                reached = np.concatenate([reached, others[hit]])
                left = np.delete(left, low + np.flatnonzero(hit))
    if not parents:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return order[np.concatenate(parents)], order[np.concatenate(children)]


def _links(groups: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints; ``groups`` holds the offsets of the groups."""
    sizes = np.diff(groups)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    # All small groups at once: each member with the one d places on.
    few = np.repeat(sizes <= _FEW, sizes)
    ends = np.repeat(groups[1:], sizes)
    places = np.flatnonzero(few)
    for d in range(1, _FEW):
        places = places[places + d < ends[places]]
        near = places[np.bitwise_count(prints[places] ^ prints[places + d]) <= radius] if len(places) else places
        found.append((near, near + d))
    for g in np.flatnonzero(sizes > _FEW):
        a, b = _forest(prints[groups[g] : groups[g + 1]], radius)
        found.append((a + groups[g], b + groups[g]))
    return tuple(np.concatenate(x) for x in zip(*found))


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links between distinct fingerprints at most ``radius`` bits apart.

    ``prints`` has ``id`` (long) and ``fingerprint``.  Returns pairs of ids
    that connect all that is connected; in dense groups not every pair.
    """
    keyed = prints.select("id", "fingerprint", F.explode(_block_keys(radius)).alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1")
    tiles = F.ceil(F.col("count") / _TILE).cast("int")
    tile = F.pmod(F.hash("fingerprint"), tiles)
    dealt = (
        keyed.join(shared, "key")
        .withColumn("tile", tile)
        .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .groupBy("key", F.least("tile", "other"), F.greatest("tile", "other"))
        .agg(F.collect_list("id").alias("ids"), F.collect_list("fingerprint").alias("prints"))
        .select("ids", "prints")
    )

    def search(batches):
        for batch in batches:
            ids, rows = batch.column("ids"), batch.column("prints")
            offsets = rows.offsets.to_numpy().astype(np.int64)
            flat = rows.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            a, b = _links(offsets - offsets[0], flat, radius)
            names = ids.flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(names[a], pa.int64()), pa.array(names[b], pa.int64())], ["a", "b"])

    return dealt.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """The component of near-duplicates that each document belongs to.

    ``docs`` has ``doc_id`` (a whole number) and ``text``.  Returns
    ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id
    reachable over fingerprints at most ``radius`` bits apart.  Texts without
    words share fingerprint 0.  A null id is never the smallest; repeated
    rows stay.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select(
        F.col("doc_id").cast("long"), fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    ).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    links = linked_fingerprints(distinct.where("id is not null"), radius)
    component = connected_components(links).withColumnRenamed("id", "_id")
    of_print = distinct.join(component, F.col("id") == F.col("_id"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its component.

    Rows without id stay, and so do all rows that share the smallest id.
    """
    found = near_duplicates(docs, shingle_words, radius)
    others = found.where("doc_id != component_id").select(F.col("doc_id").alias("_later")).distinct()
    return docs.join(others, docs["doc_id"] == others["_later"], "left_anti")
