"""License notices in texts: exact phrases, and short notices with small edits.

A notice may differ from its wording in up to ``edits`` characters.  Split
into ``edits + 1`` pieces, at least one piece of any such match is unchanged,
so exact searches for the pieces find every candidate place; the ``regex``
library's bounded-error matching then verifies the place and counts the edits.
"""

from __future__ import annotations

from dataclasses import dataclass

import regex
from pyspark.sql import Column
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from staylens.llm.texts import per_text, terms


@dataclass(frozen=True)
class Notice:
    """A wording in lower-case words, its label and the edits it tolerates."""

    label: str
    wording: str
    edits: int = 0
    ending: str = ""  # follows the wording without edits
    short: bool = False  # counts only where nothing else was found


# Phrases that name a license whenever they stand word for word.
PHRASES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)

# Short notices as found at the end of documents and in file headers.  The
# license's code and version stand in the ending: an edit there names another one.
NOTICES = (
    Notice("mit", "released under the mit license", 3),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 7),
    Notice("apache-2", "licensed under the apache license version", 4, ending=" 2 0"),
    Notice("cc-by-nc", "licensed under", 2, ending=" cc by nc"),
    Notice("cc-by-sa", "licensed under", 2, ending=" cc by sa"),
    Notice("gpl-3", "licensed under the gnu general public license version", 5, ending=" 3"),
    Notice("gpl-2", "licensed under the gnu general public license version", 5, ending=" 2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 7),
    Notice("mpl-2", "subject to the terms of the mozilla public license v", 5, ending=" 2"),
    # Whatever the lead-in.  Two edits would turn "mpl" into "mit".
    Notice("mit", "under the mit license", 1, short=True),
    Notice("apache-2", "apache license version", 2, ending=" 2", short=True),
)

SPAN = StructType(
    [
        StructField("label", StringType()),
        StructField("exact_phrase", IntegerType()),
        StructField("first_word", LongType()),
        StructField("last_word", LongType()),
        StructField("edits", IntegerType()),
        StructField("similarity", DoubleType()),
    ]
)
REPORT = StructType([StructField("n_words", LongType()), StructField("spans", ArrayType(SPAN))])


class _Search:
    """One notice prepared for searching space-joined lower-case words."""

    def __init__(self, notice: Notice) -> None:
        self.notice = notice
        wording = notice.wording.encode()
        self.length, k = len(wording), notice.edits
        cuts = [self.length * i // (k + 1) for i in range(k + 2)]
        self.pieces = [(a, wording[a:b]) for a, b in zip(cuts, cuts[1:])]
        # ENHANCEMATCH improves the fit of the match found, so spans are tight.
        ending = regex.escape(notice.ending.encode()) + b"(?= )" if notice.ending else b""
        self.pattern = regex.compile(b"(?e)(?:" + regex.escape(wording) + b"){e<=%d}" % k + ending) if k else None
        self.room = len(notice.ending) + 1 if notice.ending else 0

    def places(self, text: bytes):
        """(start, end, edits) of every place in ``text``, left to right."""
        k = self.notice.edits
        if not k:
            at = text.find(b" " + self.pieces[0][1] + b" ")
            while at >= 0:
                yield at + 1, at + 1 + self.length, 0
                at = text.find(b" " + self.pieces[0][1] + b" ", at + 1)
            return
        starts = set()
        for offset, piece in self.pieces:
            at = text.find(piece)
            while at >= 0:
                starts.add(at - offset)
                at = text.find(piece, at + 1)
        done = 0
        for start in sorted(starts):
            # The match begins within k characters of where the piece puts it.
            low, high = max(done, start - k), start + self.length + 2 * k + self.room
            if high <= low:
                continue
            match = self.pattern.search(text, low, high)
            if match:
                yield match.start(), match.end(), sum(match.fuzzy_counts)
                done = match.end()


def _finder(phrases: tuple[Notice, ...], notices: tuple[Notice, ...]):
    def build():
        searches = [(1, _Search(p)) for p in phrases] + [(0, _Search(n)) for n in notices]

        def value_of(text):
            tokens = terms(text)
            joined = b" " + b" ".join(tokens) + b" "
            found = [
                (edits, start, end, exact, search)
                for exact, search in searches
                for start, end, edits in search.places(joined)
            ]
            spans = []
            for edits, start, end, exact, search in sorted(
                found, key=lambda x: (x[4].notice.short, x[0], x[1] - x[2], x[1])
            ):
                # Of overlapping notices only the best fit counts: versions differ in one character.
                rivals = [s for s in spans if search.notice.short or not s["exact_phrase"]]
                if not exact and any(start < s["end"] and s["start"] < end for s in rivals):
                    continue
                # A fuzzy match may begin or end at a space or inside a word.
                first = joined.count(b" ", 0, start + 1) - (joined[start : start + 1] != b" ")
                last = joined.count(b" ", 0, end) - (1 if joined[end - 1 : end] != b" " else 2)
                spans.append(
                    {
                        "label": search.notice.label,
                        "exact_phrase": exact,
                        "first_word": first,
                        "last_word": last,
                        "edits": edits,
                        "similarity": 1 - edits / search.length,
                        "start": start,
                        "end": end,
                    }
                )
            spans = [{k: v for k, v in s.items() if k in SPAN.names} for s in spans]
            return {"n_words": len(tokens), "spans": spans}

        return value_of

    return build


def license_report(
    text: Column, phrases: tuple[Notice, ...] = PHRASES, notices: tuple[Notice, ...] = NOTICES
) -> Column:
    """A struct with the number of words and every phrase and notice found.

    Words are lower-cased runs of letters, digits and non-ASCII characters and
    are counted from 0.  A null or empty text has no words and no spans.
    """
    return per_text(REPORT, _finder(phrases, notices))(text)
