"""The prefix trie against one built from the conversations in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from staylens.llm import prefixes

TURNS = "conv_id long, turn long, role string, text string, digest string"


def conversations(seed: int = 1) -> dict[int, list[tuple]]:
    """Made-up chats with shared beginnings, many equal ones, and one with very many turns."""
    rng = random.Random(seed)
    chats = {i: [(rng.choice("ua"), rng.choice(["hi", "né", "", "ok"])) for _ in range(rng.randint(1, 6))] for i in range(150)}
    chats |= {i: [("u", "same"), ("a", "answer")] for i in range(200, 320)}
    chats[400] = [("u", "same"), *(("a", f"turn {i}") for i in range(1500))]
    return chats


def trie(chats: dict[int, list[tuple]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, rows = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        here, below = members[path], children[path]
        leaves[path] = sum(leaves[c] for c in below) or 1
        saved[path] = sum(saved[c] for c in below) + ((len(here) - 1) * len(path[-1][1].encode()) if path else 0)
        ends = ",".join(str(c) for c in sorted(here) if len(chats[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(here), len(path), parent, len(here), len(below), leaves[path], saved[path], digest))
    return rows


def turn_rows(chats: dict[int, list[tuple]]) -> list[tuple]:
    rows = [(conv_id, turn, role, text, "x") for conv_id, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    return rows


@pytest.mark.parametrize("shards", [1, 2, 7, 60])
def test_equals_plain_trie(spark, shards):
    chats = conversations()
    found = prefixes.prefix_trie(prefixes.conversation_turns(spark.createDataFrame(turn_rows(chats), TURNS)), shards)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == trie(chats)


def test_order_of_turns_and_nulls(spark):
    """A null turn number comes first; null roles and texts are empty ones."""
    rows = [(1, 0, "a", "second", None), (1, None, None, "first", None), (1, 2, "u", None, None), (2, 5, "", "first", None), (None, 0, "u", "lost", None)]
    found = prefixes.prefix_trie(prefixes.conversation_turns(spark.createDataFrame(rows, TURNS)))
    expected = trie({1: [("", "first"), ("a", "second"), ("u", "")], 2: [("", "first")]})
    assert {tuple(r) for r in found.collect()} == expected


def test_roles_and_texts_do_not_run_together(spark):
    rows = [(1, 0, "us", "er", None), (2, 0, "u", "ser", None)]
    found = prefixes.prefix_trie(prefixes.conversation_turns(spark.createDataFrame(rows, TURNS)))
    assert found.count() == 3


def test_conversations_without_turns_and_empty_tables(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefixes.prefix_trie(prefixes.conversation_turns(none)).count() == 0
    empty = spark.createDataFrame([(i, []) for i in (3, 4)], prefixes.conversation_turns(none).schema)
    assert {tuple(r) for r in prefixes.prefix_trie(empty).collect()} == trie({3: [], 4: []})
