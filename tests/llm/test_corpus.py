"""Operators that compare texts across the corpus, against brute force."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from staylens.llm import backoff, contamination, mixing, simhash, suffixes, toxicity
from staylens.operators import components
from tests.llm.rows import documents, frame, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.mark.parametrize("block_bytes, crowd", [(2_000, 50_000), (1 << 20, 50_000), (2_000, 2)])
def test_repeated_passages(spark, block_bytes, crowd):
    rows = documents()
    seen, expected = set(), {}
    for doc_id, text, *_ in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = b"\x01" * 100
            seen.add(raw[i : i + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        expected[doc_id] = (len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest())
    docs = frame(spark, rows).withColumn("_block", F.lit("mine")).withColumn("repeats", F.lit(1))
    got = suffixes.remove_repeats(docs, block_bytes=block_bytes, crowd=crowd)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "score", "repeats"]
    assert {r["doc_id"]: tuple(r["repeats"]) for r in got.collect()} == expected


def test_phrase_quoted_everywhere_is_spread():
    """A short phrase in ever new surroundings must not fill one bucket."""
    rng = random.Random(2)
    texts = [f"{sentence(rng, 30)} quoted by every single document there is {sentence(rng, 30)}" for _ in range(200)]
    blocks = [
        pa.table({"doc_id": range(k, 200, 2), "text": [t.encode() for t in texts[k::2]], "_block": [k] * 100}) for k in (0, 1)
    ]
    steps = suffixes._Steps(100, 1, None, 50)
    answers = steps.answer(pa.concat_tables([steps.ask(b) for b in blocks]))
    pieces = [steps.cut_pieces(b, answers.slice(k, 1)) for k, b in enumerate(blocks)]
    anchors = [a for p in pieces for row in p.column("anchors") for a in np.frombuffer(row.as_py(), "u8").tolist()]
    assert anchors and max(Counter(anchors).values()) <= 50


def test_repeated_passages_without_ids_or_rows(spark):
    text = "".join(map(str, range(200)))
    got = suffixes.remove_repeats(frame(spark, [(None, text, *[None] * 4), (5, text, *[None] * 4), (5, text, *[None] * 4)]))
    assert sorted((r["doc_id"] is None, r["repeats"]["n_removed"]) for r in got.collect()) == [
        (False, 0), (False, len(text)), (True, len(text)),
    ]
    assert suffixes.remove_repeats(frame(spark, [])).count() == 0


def _fingerprint(text):
    words = WORD.findall((text or "").translate(LOWER))
    shingles = [words[i : i + 4] for i in range(len(words) - 3)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b) and root(a) != root(b):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {n: root(n) for n in nodes}


def test_near_duplicates(spark):
    rows = documents()
    prints = {r[0]: _fingerprint(r[1]) for r in rows}
    expected = _components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash.near_duplicates(frame(spark, rows)).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == expected
    left = simhash.first_of_each(frame(spark, rows))
    assert {r["doc_id"] for r in left.collect()} == set(expected.values())
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def test_fingerprint_links_in_one_dense_group(spark):
    """More members than a tile holds, so the group is dealt to several tasks."""
    base = 0x5A5A5A5A5A5A5A5A
    prints = {base ^ (1 << a) ^ (1 << b) for a in range(64) for b in range(64)} | {0, (1 << 64) - 1}
    rows = [(i, p - (p >> 63 << 64)) for i, p in enumerate(sorted(prints))]
    links = simhash.linked_fingerprints(spark.createDataFrame(rows, "id long, fingerprint long"), 4)
    found = components.connected_components(links)
    assert found.count() == len(prints) - 2
    assert found.select("component").distinct().count() == 1
    assert links.count() < 64 * len(prints)


def test_components_of_a_long_chain(spark):
    pairs = [(i, i + 1) for i in range(50)] + [(100, 99), (99, 99), (7, None), (3, 4)]
    got = components.connected_components(spark.createDataFrame(pairs, "x long, y long"))
    assert {r["id"]: r["component"] for r in got.collect()} == {i: 0 for i in range(51)} | {99: 99, 100: 99}


@pytest.mark.parametrize("block_words", [10, 1_000_000])
def test_benchmark_matches(spark, block_words):
    rows = documents()
    texts = {r[0]: r[1] for r in rows}
    items = {1: texts[5][20:150], 2: texts[40][100:260], 3: "two words", 4: None, 5: "...", 6: "not there at all", 7: texts[5][60:140]}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = contamination.benchmark_matches(frame(spark, rows), benchmark, block_words=block_words)
    got = {r["doc_id"]: r for r in got.withColumn("hit", contamination.matched_words(F.col("spans"))).collect()}
    terms = {i: TERM.findall((t or "").translate(LOWER)) for i, t in items.items()}
    for doc_id, text in texts.items():
        words, hit, found = TERM.findall((text or "").translate(LOWER)), set(), set()
        for item, item_words in terms.items():
            for k in range(max(1, len(item_words) - 9)) if item_words else ():
                window = item_words[k : k + 10]
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        found.add(item)
        row = got[doc_id]
        assert (row["n_words"], row["hit"], row["items"]) == (len(words), len(hit), sorted(found)), doc_id
    empty = spark.createDataFrame([], "item_id long, text string")
    assert contamination.without_benchmark(frame(spark, rows), empty).count() == len(rows)


@pytest.mark.parametrize("block_words", [1, 1_000_000])
def test_benchmark_matches_keep_rows_with_one_id_apart(spark, block_words):
    rows = [(i, t, *[None] * 4) for i, t in [(1, "red fox"), (1, "x blue owl"), (None, "none"), (None, "red fox")]]
    benchmark = spark.createDataFrame([(1, "red fox"), (2, "blue owl")], "item_id long, text string")
    got = contamination.benchmark_matches(frame(spark, rows), benchmark, block_words=block_words).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["items"]) for r in got) == [(0, 1, []), (0, 2, [1]), (1, 2, [1]), (1, 3, [2])]


@pytest.mark.parametrize("order, block_bytes", [(2, 1_000), (2, 1 << 20), (3, 1_000)])
def test_backoff_scores(spark, order, block_bytes):
    rows = documents()
    words = {r[0]: (r[1] or "").encode().lower().split() for r in rows}
    counts = Counter(tuple(w[i : i + n]) for w in words.values() for n in range(1, order + 1) for i in range(len(w) - n + 1))
    total = sum(map(len, words.values()))

    def score(gram):
        if len(gram) == 1:
            return counts[gram] / total
        return counts[gram] / counts[gram[:-1]] if counts[gram] >= 2 else 0.4 * score(gram[1:])

    for row in backoff.backoff_scores(frame(spark, rows), order, block_bytes=block_bytes).collect():
        w = words[row["doc_id"]]
        expected = sum(math.log(score(tuple(w[max(0, i - order + 1) : i + 1]))) for i in range(len(w)))
        assert row["n_words"] == len(w)
        assert row["log_score"] == pytest.approx(expected, abs=1e-6)


def test_backoff_scores_use_two_words_of_context(spark):
    """After "a" alone, "b" and "c" are as likely; the word before it decides."""
    rows = [(i, t, *[None] * 4) for i, t in enumerate(["x a b", "x a b", "y a c", "y a c"])]
    scores = [r["log_score"] for r in backoff.backoff_scores(frame(spark, rows)).collect()]
    assert scores == pytest.approx([math.log(2 / 12)] * 4)


def test_mix(spark):
    rows = documents()
    docs = frame(spark, rows).withColumn("mix", F.lit("mine"))
    mixed = mixing.mix(docs, [3.0, 1.0, 2.0]).select("doc_id", "source", "mix.*").collect()
    again = mixing.mix(docs.repartition(5), [3.0, 1.0, 2.0]).select("doc_id", "source", "mix.*").collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again))
    sizes = {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    assert {r["doc_id"]: r["size"] for r in mixed} == sizes
    targets = {r["source"]: r["target"] for r in mixed}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        own = [r for r in mixed if r["source"] == source]
        assert target <= 2 * sum(r["size"] for r in own) + 1e-6
        assert abs(sum(r["copies"] * r["size"] for r in own) - target) <= max(r["size"] for r in own) / 2 + 1
        assert max(r["copies"] for r in own) <= 2
    assert mixing.mix(frame(spark, []), [1.0]).count() == 0


def test_mix_of_a_source_full_of_markup(spark):
    """Low weights keep their own keys, so half of the source is half of it."""
    docs = frame(spark, [(i, "<td>|<td>|<td> " * 10, None, "pages", None, None) for i in range(1000)])
    mixed = mixing.mix(docs, [1.0]).select("mix.*")
    assert {r["copies"]: r["count"] for r in mixed.groupBy("copies").count().collect()} == {1: 500, 2: 500}


def test_targets_pass_on_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 10)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, [3.0, 1.0, 2.0], 1.5, 2.0).collect()}
    # 3165 in all: a and the null source are full at 200 and 20, the rest is 1 to 2.
    assert got == {"a": 200, None: 20, "b": pytest.approx(2945 / 3), "c": pytest.approx(2945 * 2 / 3)}


def test_toxicity_on_held_out_texts(spark):
    """Ordinary texts and texts with made-up insults; a third is held out."""
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(600):
        words = sentence(rng, rng.randint(10, 200)).split()
        if toxic := int(i % 5 == 0):
            for _ in range(len(words) // 25 + 1):
                words.insert(rng.randrange(len(words)), rng.choice(["zorgface", "klumpf", "vrixxing", "womble"]))
        rows.append((i, " ".join(words), None, None, None, None))
        if zlib.crc32(str(i).encode()) % 3:
            labels.append((i, toxic))
    docs = frame(spark, rows)
    model = toxicity.fit(docs, spark.createDataFrame([*labels, (1, None)], "doc_id long, toxic int"))
    known = {i for i, _ in labels}
    scored = [(r["doc_id"], r["s"]) for r in docs.select("doc_id", model.score(F.col("text")).alias("s")).collect()]
    right = [(s >= 0.5) == (i % 5 == 0) for i, s in scored if i not in known]
    assert len(right) > 150 and sum(right) / len(right) > 0.97
    odd = docs.limit(0).union(frame(spark, documents())).select(model.score(F.col("text")).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in odd)


@pytest.mark.parametrize("letters", [2, 3, 7])
def test_toxicity_of_many_rare_insults(letters):
    """Made-up insults, each in about 2 % of the toxic texts only, short or long."""
    rng = random.Random(3)
    insults = ["".join(rng.choices("qrstuvwxyz", k=letters)) for _ in range(100)]

    def texts(n, toxic):
        for _ in range(n):
            yield " ".join([sentence(rng, 30), *rng.sample(insults, 2 * toxic), sentence(rng, 10)]).encode()

    score = toxicity.train(list(texts(500, 1)), list(texts(1500, 0))).scorer()
    right = [(score(t) >= 0.5) == bool(toxic) for toxic in (0, 1) for t in texts(200, toxic)]
    assert sum(right) / len(right) > 0.9


def test_toxicity_without_labels(spark):
    model = toxicity.fit(frame(spark, documents()), spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r["s"] for r in frame(spark, documents()).select(model.score(F.col("text")).alias("s")).collect()} == {0.0}
