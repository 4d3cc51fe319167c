"""Operators that look at one text at a time, against plain restatements."""

import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staylens.llm import licenses, lines, rendering
from tests.llm.rows import documents, frame

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_line_counts(spark):
    junk = "a b c a b c\nHome | News | About\nHome | News | About\n\nThe end is here.\n#$% x"
    rows = [*documents(), (200, junk, "en", "s", 1, "")]
    got = frame(spark, rows).select("doc_id", lines.line_report(F.col("text")).alias("r")).select("doc_id", "r.*")
    for row in got.collect():
        text = dict((r[0], r[1]) for r in rows)[row["doc_id"]] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        seen = [line for line in text.split("\n") if WORD.search(line)]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(seen) - len(set(seen))
        assert row["n_repeat_words"] == len(repeated)
        if row["doc_id"] == 200:
            assert row["clean_text"] == "The end is here."


@pytest.mark.parametrize(
    "line, fault",
    [
        ("This is an ordinary sentence.", None),
        ("Home | News | About", "navigation"),
        ("### buy%%% now$$$ cheap&&&", "symbols"),
        ("We use a cookie policy here.", "boilerplate"),
        ("Alle Rechte vorbehalten.", "boilerplate"),
        ("© 2020 Tous droits réservés.", "boilerplate"),
        ("Todos los derechos reservados.", "boilerplate"),
        ("READ THIS NOW PLEASE!", "shouting"),
        ("so " * 20 + ".", "repetition"),
        ("A heading without an end", "punctuation"),
    ],
)
def test_line_rules(line, fault):
    assert lines.line_fault(line.encode()) == fault


def test_license_spans(spark):
    texts = {
        1: "x Under the MIT License. Y under-the-mit license",
        2: "Licensed under the Apache License, Version 2.0.",
        3: "Licenced under teh Apache Licence, version 2.0",  # misspelt on purpose
        4: "CC BY-NC and nothing else",
        5: "This work is licensed under the GNU General Public License, version 3.",
        6: "permit license under the hat",
        7: None,
        8: "",
    }
    rows = [(i, t, None, None, None, None) for i, t in texts.items()]
    report = licenses.license_report(F.col("text"))
    got = {r["doc_id"]: r["r"] for r in frame(spark, rows).select("doc_id", report.alias("r")).collect()}
    exact = {i: [(s["label"], s["first_word"]) for s in r["spans"] if s["exact_phrase"]] for i, r in got.items()}
    assert sorted(exact.pop(1)) == [("mit", 1), ("mit", 6)]
    assert exact == {2: [("apache-2", 3)], 3: [], 4: [("cc-by-nc", 0)], 5: [], 6: [], 7: [], 8: []}
    (fuzzy,) = got[3]["spans"]
    assert (fuzzy["label"], fuzzy["first_word"], fuzzy["last_word"]) == ("apache-2", 0, 7)
    assert 0 < fuzzy["edits"] <= 4
    assert {s["label"] for s in got[5]["spans"]} == {"gpl-3"}
    assert got[7]["n_words"] == got[8]["n_words"] == 0


@pytest.mark.parametrize(
    "notice, labels",
    [
        ("Licensed under the MIT Licence", ["mit"]),
        ("distributed under the MIT Licence", ["mit"]),
        ("available under the Apache Licence, Version 2.0", ["apache-2"]),
        ("available under the Apache License, Version 1.1", []),
        ("available under the MPL License", []),
        ("available under the MIT License", ["mit"]),
        ("Licensed under CC BY-ND 4.0", []),
        ("Licenced under CC BY-SA 4.0", ["cc-by-sa"]),
        ("Licensed under the Apache License, Version 1.1", []),
        ("subject to the terms of the Mozilla Public License, v. 1.1", []),
        ("subject to the terms of the Mozila Public License, v. 2.0", ["mpl-2"]),
        ("licensed under the GNU General Public License version 1", []),
        ("licensed under the GNU General Public Licence, version 3", ["gpl-3"]),
    ],
)
def test_misspelt_notices_with_any_lead_in(notice, labels):
    find = licenses._finder(licenses.PHRASES, licenses.NOTICES)()
    assert [s["label"] for s in find(f"This code is {notice}.".encode())["spans"]] == labels


def test_fuzzy_notice_with_every_single_edit():
    find = licenses._finder((), (licenses.Notice("mit", "released under the mit license", 1),))()
    notice = "released under the mit license"
    for i in range(len(notice)):
        for changed in (notice[:i] + notice[i + 1 :], notice[:i] + "q" + notice[i + 1 :], notice[:i] + "q" + notice[i:]):
            assert find(f"aa bb {changed} cc".encode())["spans"], changed


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>One<p>Two<br>lines &amp; more", "One\n\nTwo\nlines & more"),
        ("<ul><li>a<li>b<ol><li>c</ol></ul>", "- a\n- b\n  1. c"),
        ("<table><tr><th>Name<th>Qty<tr><td>Apple pie<td>12</table>", "Name       Qty\nApple pie  12"),
        ("<table><td>a<td>b</table>after", "a  b\n\nafter"),
        ("a<script>if (a<b) '</p>'</script><style>p{}</style><!-- no <b> -->b", "ab"),
        ("<div>x</div><div hidden>y</div><div style='display: none'>z</div><span>w</span>", "x\nw"),
        ("<pre> keep\n   this</pre>", " keep\n   this"),
        ("<title>t</title><body>1 < 2 </nothing> <b>bold", "1 < 2 bold"),
        ("<head><title>T</title><p>text", "text"),
        ("<head><meta charset=utf-8>\n<title>T</title>\ntext <b>bold", "text bold"),
        ("<table><form><tr><td>text</form></table>", "text"),
        ("<table><tr><form><td>a<td>b</form><tr><td>c</table>", "a  b\nc"),
        ("<table>one<tr>two<td>cell</td><b>three</b><tr><td>last</table>after", "onetwothree\n\ncell\nlast\n\nafter"),
        ("<table><tr><div>before<td>cell<table><td>inner</table></table>", "before\n\ncell\n\ninner"),
        ("", ""),
        (None, ""),
        ("<div>" * 3000 + "deep", "deep"),
        ("<div>" * 3000 + "<p>one<p>two<ul><li>a<li>b</ul><table><td>x<td>y</table>", "one\n\ntwo\n\n- a\n- b\n\nx  y"),
        ("<table><tr><td colspan=2>wide<td>c<tr><td>a<td>b<td>c</table>", "wide  c\na  b  c"),
        ("<table><tr><td colspan=2>very wide<td>c<tr><td>a<td>b<td>c</table>", "very wide  c\na  b       c"),
        ('<a title="never closed>text</a> <b class="x">more</b> 5" long', "text more 5\" long"),
        ("text <b", "text <b"),
        ("a <!-- open", "a"),
    ],
)
def test_rendering(html, text):
    assert rendering.render(html) == text


@pytest.mark.parametrize(
    "html",
    [
        "<div>x" * 100_000,
        "<a " * 100_000,
        '<a "' * 99_999 + ">",
        "<ul><li>x" * 50_000,
        "<table><tr><td>x" * 30_000,
        "<td>x" * 100_000,
        "<p><b>x</i>" * 50_000,
        "<table>" + "<tr><td>x<td>y" * 5_000 + f"<tr><td>{'long ' * 5_000}</table>",
        "<table>" + "<tr><td colspan=9999>x<td>y" * 5_000 + "</table>",
    ],
    ids=["blocks", "unfinished", "quotes", "lists", "tables", "cells", "ends", "long cell", "spans"],
)
def test_any_page_takes_little_time_and_room(html):
    """Pages broken on purpose: time and output grow with the page, not with its square."""
    start = time.process_time()
    text = rendering.render(html)
    assert time.process_time() - start < 20
    assert len(text) <= 15 * len(html)
