"""The trie of conversation prefixes: which turns conversations begin with in common.

Every distinct sequence of first turns is a node.  Conversations that share a
prefix stand together once all are sorted by their turns, so a node is a run of
neighbours in that order.

The order is cut into shards at some of the conversations, the splitters.  Only
a prefix of a splitter can have conversations in more than one shard.  These
few prefixes form the skeleton, a small trie that every task gets.  Each shard
is sorted and finishes all other nodes by itself; of skeleton nodes it returns
partial sums, which are then added up.  However many conversations begin alike,
or are equal, they spread over several shards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.session import shared_dir

# A splitter has at most this many turns, which bounds the skeleton.
_SPLITTER_TURNS = 1024
_SAMPLES_PER_SHARD = 20
_TURNS_PER_SHARD = 500_000
_ROWS = 10_000

_SUMS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
_FOUND = pa.schema(
    [
        ("node", pa.int64()),  # number in the skeleton; null for finished nodes
        ("parent", pa.int64()),  # the parent's number, if that is in the skeleton
        ("shard", pa.int64()),
        ("conv_id", pa.int64()),
        ("depth", pa.int64()),
        ("parent_conv_id", pa.int64()),
        *((c, pa.int64()) for c in _SUMS),
        ("ends", pa.binary()),  # ids that end here, or their hash if finished
    ]
)
_FOUND_DDL = ", ".join(f"{f.name} {'binary' if f.name == 'ends' else 'long'}" for f in _FOUND)


def turn_key(role: Column, text: Column) -> Column:
    """What a turn contributes to a prefix: a 128-bit digest, and the text's bytes.

    A null role or text counts as empty.
    """
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    whole = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")
    return F.struct(
        F.substring(F.unhex(F.sha2(whole, 256)), 1, 16).alias("digest"), F.octet_length(text).cast("long").alias("bytes")
    )


def conversation_turns(turns: DataFrame) -> DataFrame:
    """One row a conversation: ``conv_id`` and ``turns``, its turn keys in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A null turn
    number comes first; equal ones are ordered by their digests, and repeated
    rows are turns of their own.  Rows without ``conv_id`` are left out.  Only
    24 bytes a turn travel, not the texts.
    """
    keyed = turns.where("conv_id is not null").select("conv_id", F.struct("turn", turn_key(F.col("role"), F.col("text")).alias("key")).alias("t"))
    ordered = F.sort_array(F.collect_list("t"))
    return keyed.groupBy("conv_id").agg(F.transform(ordered, lambda t: t["key"]).alias("turns"))


@dataclass
class _Node:
    """An open node: the sums over what its shard has shown of it so far."""

    depth: int
    n_bytes: int
    number: int | None
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_bytes: int = 0
    ends: list[int] = field(default_factory=list)
    children: list[tuple] = field(default_factory=list)  # finished, but for this node's conv_id


def _shared(a: list[bytes], b: list[bytes]) -> int:
    """How many first turns are equal."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _shard_nodes(
    shard: int, members: Iterator[tuple], following: list[bytes] | None, skeleton: dict[tuple[int, bytes], int]
) -> Iterator[tuple]:
    """The nodes of one shard as rows of ``_FOUND``.

    ``members`` are its sorted conversations, ``following`` is the first
    conversation of the next shard.
    """
    path: list[bytes] = []
    nodes: list[_Node] = []

    def close(depth: int, goes_on: bool = False) -> Iterator[tuple]:
        """Close nodes down to ``depth``; ``goes_on`` if the next shard has more of them."""
        while len(nodes) > depth:
            node = nodes.pop()
            parent = nodes[-1] if nodes else None
            if not goes_on and not node.n_children:
                node.n_leaves += 1
            # One conversation needs the text anyway, the last one of the node.
            node.saved_bytes += node.n_bytes * (node.n_convs - (not goes_on))
            if parent:
                parent.conv_id = min(parent.conv_id, node.conv_id)
                parent.n_convs += node.n_convs
                parent.n_children += not goes_on
                parent.n_leaves += node.n_leaves
                parent.saved_bytes += node.saved_bytes
            ends = ",".join(map(str, node.ends)).encode()
            sums = (node.n_convs, node.n_children, node.n_leaves, node.saved_bytes)
            for child in node.children:
                yield (None, None, shard, *child[:2], node.conv_id, *child[2:])
            if node.number is not None:
                yield (node.number, parent and parent.number, shard, node.conv_id, node.depth, None, *sums, ends)
                continue
            finished = (node.conv_id, node.depth, *sums, hashlib.sha256(ends).digest())
            if parent.number is None:
                parent.children.append(finished)
            else:
                yield (None, parent.number, shard, *finished[:2], None, *finished[2:])

    for _, conv_id, turns in members:
        digests = [t["digest"] for t in turns]
        if nodes:
            yield from close(_shared(path, digests) + 1)
        else:
            nodes.append(_Node(0, 0, 0, conv_id))
        for depth in range(len(nodes), len(digests) + 1):
            number = skeleton.get((nodes[-1].number, digests[depth - 1]))
            nodes.append(_Node(depth, turns[depth - 1]["bytes"], number, conv_id))
        path = digests
        nodes[-1].conv_id = min(nodes[-1].conv_id, conv_id)
        nodes[-1].n_convs += 1
        nodes[-1].ends.append(conv_id)
    if following is not None:
        yield from close(_shared(path, following) + 1)
    yield from close(0, goes_on=following is not None)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` in record batches."""
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        if len(held) == _ROWS:
            yield batch()
            held = []
    if held:
        yield batch()


def _splitters(conversations: DataFrame, shards: int, n: int) -> list[tuple[list[bytes], int]]:
    """Conversations that cut the order into about ``shards`` parts of equal length.

    They only balance the work; the result is the same for any choice.
    """
    rate = min(1.0, _SAMPLES_PER_SHARD * shards / max(1, n))
    chosen = F.pmod(F.xxhash64("conv_id"), F.lit(1 << 31)) < int(rate * (1 << 31))
    short = F.size("turns") <= _SPLITTER_TURNS
    sample = conversations.where(chosen & short).select("conv_id", F.col("turns.digest").alias("digests")).collect()
    ordered = sorted(([bytes(d) for d in row["digests"]], row["conv_id"]) for row in sample)
    if not ordered:
        return []
    work = np.cumsum([len(digests) + 1 for digests, _ in ordered])
    places = np.searchsorted(work, work[-1] * np.arange(1, shards) / shards)
    return [ordered[i] for i in np.unique(places).tolist()]


def _skeleton(splitters: list[tuple[list[bytes], int]]) -> dict[tuple[int, bytes], int]:
    """The trie of the splitters: from a node's number and a turn to the next node's."""
    trie: dict[tuple[int, bytes], int] = {}
    for digests, _ in splitters:
        node = 0
        for digest in digests:
            node = trie.setdefault((node, digest), len(trie) + 1)
    return trie


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Skeleton nodes from their parts, which come sorted by node and shard."""

    def rows() -> Iterator[tuple]:
        parts = (tuple(row.values()) for batch in batches for row in batch.to_pylist())
        for _, same in groupby(parts, itemgetter(0)):
            ends, some, total = hashlib.sha256(), False, None
            for part in same:
                if part[-1]:
                    ends.update(b"," * some + part[-1])
                    some = True
                sums = part[6:-1] if total is None else tuple(a + b for a, b in zip(total[6:], part[6:-1]))
                least = part[3] if total is None else min(total[3], part[3])
                total = (*part[:3], least, *part[4:6], *sums)
            yield (*total, ends.digest())

    return _batches(rows(), _FOUND)


def prefix_trie(conversations: DataFrame, shards: int | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``conversations`` comes from :func:`conversation_turns`: a unique
    ``conv_id`` and ``turns``, which may be empty.  An empty table has no nodes.

    Returns ``conv_id`` (the smallest that begins so), ``depth`` (turns),
    ``parent_conv_id`` (the parent's ``conv_id``; null at the root),
    ``n_convs`` (conversations that begin so), ``n_children``, ``n_leaves``
    (nodes without children at or below this one), ``saved_bytes`` (text bytes
    at or below this node that are stored once instead of once a conversation)
    and ``ends_sha256`` (of the ids of conversations that end here, ascending,
    joined by commas).

    A task holds one conversation's turn keys and the open nodes of one shard.
    """
    spark = conversations.sparkSession
    shared_dir(spark)
    conversations = conversations.select("conv_id", "turns").checkpoint()
    n, turns = conversations.agg(F.count("*"), F.sum(F.size("turns"))).first()
    shards = shards or max(int(spark.conf.get("spark.sql.shuffle.partitions")), (turns or 0) // _TURNS_PER_SHARD + 1)
    splitters = _splitters(conversations, shards, n)
    sent = spark.sparkContext.broadcast((splitters, _skeleton(splitters)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("turns").to_pylist(), batch.column("conv_id").to_pylist())
            places = [bisect_right(sent.value[0], ([t["digest"] for t in turns], conv_id)) for turns, conv_id in keys]
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), *batch.columns], names=["shard", *batch.schema.names])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitters, skeleton = sent.value
        members = (tuple(row.values()) for batch in batches for row in batch.to_pylist())

        def rows() -> Iterator[tuple]:
            for shard, same in groupby(members, itemgetter(0)):
                yield from _shard_nodes(shard, same, splitters[shard][0] if shard < len(splitters) else None, skeleton)

        return _batches(rows(), _FOUND)

    assigned = conversations.mapInArrow(assign, "shard int, conv_id long, turns array<struct<digest: binary, bytes: long>>")
    by_shard = assigned.repartitionById(len(splitters) + 1, "shard").sortWithinPartitions("shard", "turns.digest", "conv_id")
    found = by_shard.mapInArrow(finish, _FOUND_DDL).checkpoint()
    parts = found.where("node is not null").repartition("node").sortWithinPartitions("node", "shard")
    skeleton = parts.mapInArrow(_added_up, _FOUND_DDL)
    # At most as many rows as the splitters have turns, like the skeleton itself.
    parents = F.broadcast(skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("_skeleton_conv_id")))
    return (
        found.where("node is null")
        .unionByName(skeleton)
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            "depth",
            F.coalesce("parent_conv_id", "_skeleton_conv_id").alias("parent_conv_id"),
            *_SUMS,
            F.lower(F.hex("ends")).alias("ends_sha256"),
        )
    )
