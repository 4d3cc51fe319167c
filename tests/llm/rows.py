"""Documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words)).capitalize() + "."


def documents(seed: int = 1) -> list[tuple]:
    """Prose with copies, near copies and a shared passage, and odd texts."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.randint(20, 90)) for _ in range(40)]
    passage = sentence(rng, 60)
    texts += [f"{sentence(rng, 15)} {passage} {sentence(rng, 10)}" for _ in range(5)]
    texts += [texts[3]] * 6 + [texts[7][:-9], texts[7] + " More", "é" * 300, "ab" * 400, "x " * 2000]
    texts += [None, "", " \t\n\v\f\r ", "one", "two words", "\x00nul\x00 byte", "Ünï😀 " * 50, "a b c d"]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "extra") for i, t in enumerate(texts)]
    return [*rows, (100, "No language or source.", None, None, None, None)]


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMA)
