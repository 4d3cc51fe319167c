"""Toxicity from compression distance.

Two zstandard dictionaries are trained from labelled texts.  Both hold common
word beginnings of ordinary text; the toxic one also holds those that recur in
toxic texts and hardly ever elsewhere.  A text is cut into word-sized windows,
each framed by a marker that precedes every dictionary entry.  A window that
the toxic dictionary compresses to clearly fewer bytes than the ordinary one
is a hit; the share of hits against a calibrated threshold gives the score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from staylens.llm.texts import per_text, terms

_MARK = b"\n0123456789abcd "
_WINDOW = 64
_MEMO = 200_000
_LEAST_GAINS = (1, 2, 3, 4, 5)
# In what share of toxic texts a telling beginning occurs at least, and its fewest bytes.
_CHOICES = tuple((share, shortest) for share in (0.03, 0.003) for shortest in (4, 3, 2))


@dataclass(frozen=True)
class ToxicityModel:
    """What executors need to score a text."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    gain: int  # bytes that a hit saves at least
    threshold: float  # share of hits from which a text is toxic

    def scorer(self):
        """A function from a text's bytes to its score between 0 and 1."""
        if self.toxic_dictionary == self.ordinary_dictionary:
            return lambda text: 0.0
        gain = _gains(_sizes(self.toxic_dictionary), _sizes(self.ordinary_dictionary))

        def score(text: bytes | None) -> float:
            words = terms(text)
            x = sum(_gain_of_word(gain, word) >= self.gain for word in words) / (len(words) + 10)
            return x / (x + self.threshold)

        return score

    def score(self, text: Column) -> Column:
        """The score of each text; 0 for null and empty ones."""
        return per_text(DoubleType(), self.scorer)(text)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # The search must reach every entry, as all of them start with the marker.
    settings = zstandard.ZstdCompressionParameters(
        window_log=17,
        chain_log=14,
        hash_log=14,
        search_log=12,
        min_match=5,
        target_length=500,
        strategy=zstandard.STRATEGY_LAZY2,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


def _sizes(dictionary: bytes) -> Callable[[bytes], int]:
    """The compressed size of a window with this dictionary."""
    compressor = _compressor(dictionary)
    return lambda window: len(compressor.compress(_MARK + window))


def _gains(toxic: Callable[[bytes], int], ordinary: Callable[[bytes], int]) -> Callable[[bytes], int]:
    """Bytes that the toxic dictionary saves on a window over the ordinary one."""
    memo: dict[bytes, int] = {}

    def gain(window: bytes) -> int:
        known = memo.get(window)
        if known is None:
            if len(memo) >= _MEMO:
                memo.clear()
            known = memo[window] = ordinary(window) - toxic(window)
        return known

    return gain


def _gain_of_word(gain, word: bytes) -> int:
    """The most that any window of a word gains."""
    if len(word) <= _WINDOW:
        return gain(word)
    return max(gain(word[i : i + _WINDOW]) for i in range(0, len(word), _WINDOW))


def _beginnings(texts: list[Counter], shortest: int = 2, longest: int = 12) -> Counter:
    """In how many texts each word beginning occurs."""
    found: Counter = Counter()
    for words in texts:
        found.update({w[:k] for w in words for k in range(shortest, min(len(w), longest) + 1)})
    return found


def _hits(texts: list[Counter], gain: Callable[[bytes], int]) -> list[list[int]]:
    """Each text's hits for every least gain; each distinct word is compressed once."""
    gains = {word: _gain_of_word(gain, word) for word in set().union(*texts)}
    telling = {word: np.greater_equal(g, _LEAST_GAINS) for word, g in gains.items() if g >= _LEAST_GAINS[0]}
    none = np.zeros(len(_LEAST_GAINS), dtype=int)
    return [sum((n * telling[w] for w, n in words.items() if w in telling), none).tolist() for words in texts]


def _telling(
    toxic: Counter, n_toxic: int, ordinary: Counter, n_ordinary: int, share: float, shortest: int
) -> list[bytes]:
    """Beginnings in at least ``share`` of toxic texts and 20 times rarer elsewhere.

    Of those that extend each other, only the longest that is nearly as common
    as the shortest stays.
    """
    least = max(3, share * n_toxic)
    found = {
        w: n
        for w, n in toxic.items()
        if len(w) >= shortest and n >= least and n / n_toxic >= 20 * (ordinary[w] + 0.5) / max(1, n_ordinary)
    }
    return sorted(
        w
        for w, n in found.items()
        if not any(found.get(w + bytes([c]), 0) >= 0.8 * n for c in range(256))
        and not any(found.get(w[:k], 0) * 0.8 > n for k in range(shortest, len(w)))
    )


def _calibrated(rows: list[tuple[int, int, list[int]]]) -> tuple[int, int, float]:
    """Texts judged rightly at best, with the gain and the share of hits for it.

    ``rows`` holds each text's label, number of words and hits for every gain.
    """
    best = (-1, 0, 0.0)
    for i, least in enumerate(_LEAST_GAINS):
        shares = sorted((hits[i] / (n + 10), label) for label, n, hits in rows)
        right = sum(label for label, _, _ in rows)
        for (value, label), (following, _) in zip(shares, shares[1:] + [(shares[-1][0] + 1e-3, 0)]):
            right += 1 - 2 * label
            if following > value and right > best[0]:
                best = (right, least, (value + following) / 2)
    return best


def train(toxic: list[bytes], ordinary: list[bytes]) -> ToxicityModel:
    """Fit dictionaries and thresholds to labelled texts; repeated texts count once.

    How rare and how short a telling beginning may be depends on the texts: few
    insults that recur, or many that are rare.  Each choice is tried on one half
    of the texts with the entries found in the other half.
    """
    toxic_words = [Counter(terms(t)) for t in dict.fromkeys(toxic)]
    ordinary_words = [Counter(terms(t)) for t in dict.fromkeys(ordinary)]
    common = Counter(w for words in ordinary_words for w in words if len(w) > 3)
    base = b"".join(_MARK + w for w, _ in sorted(common.items(), key=lambda x: (-x[1], x[0]))[:200]) + _MARK
    halves = [(toxic_words[i::2], ordinary_words[i::2]) for i in (0, 1)]
    found = [(_beginnings(t), len(t), _beginnings(o), len(o)) for t, o in halves]
    together = (found[0][0] + found[1][0], len(toxic_words), found[0][2] + found[1][2], len(ordinary_words))

    # The shared part stands last, nearest to the window, so its offsets agree.
    def entries(counts, choice) -> bytes:
        return b"".join(_MARK + w for w in _telling(*counts, *choice))

    best, model = -1, ToxicityModel(base, base, 3, 1.0)
    ordinary_size = cache(_sizes(base))
    tried = set()
    for choice in _CHOICES:
        every, *of_halves = (entries(counts, choice) for counts in (together, *found))
        if not every or (every, *of_halves) in tried:
            continue
        tried.add((every, *of_halves))
        rows = []
        for telling, (toxic_half, ordinary_half) in zip(of_halves, reversed(halves)):
            texts = toxic_half + ordinary_half
            labels = [1] * len(toxic_half) + [0] * len(ordinary_half)
            hits = _hits(texts, _gains(_sizes(telling + base), ordinary_size))
            rows += zip(labels, (words.total() for words in texts), hits)
        right, least, threshold = _calibrated(rows)
        if right > best:
            best, model = right, ToxicityModel(every + base, base, least, threshold)
        if right == len(rows):
            break
    return model


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> ToxicityModel:
    """Train on labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null for unknown).  At most
    about ``per_class`` documents of each class are used, picked by a hash of
    their id, with their whole texts.  Repeated rows count once; rows without
    id have no label.  Without labelled texts every score is that of no hits.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    sample = None
    for label, n in sorted(counts.items()):
        part = known.where((F.col("toxic") == label) & (place < int(min(1.0, per_class / n) * 1_000_000)))
        part = part.limit(2 * per_class)
        sample = part if sample is None else sample.union(part)
    if sample is None:
        return train([], [])
    # At most 4 * per_class texts.
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .where(F.col("text").isNotNull())
        .select("toxic", F.col("text").cast("binary").alias("text"))
        .collect()
    )
    texts = sorted((bytes(r["text"]), r["toxic"]) for r in rows)
    return train([t for t, label in texts if label], [t for t, label in texts if not label])
