"""Fill-in-middle texts against a plain version, and back to the very text. All texts are made up for the tests."""

from __future__ import annotations

import re

import pytest

from dugout.llm import fill_in_middle as fim

UNIT = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")
TEXTS = ["", "a", " ", "one two", " é日本😀 x\ty  ", "\n\n", "a <P> b", "x" * 9000, "wörd 😀 " * 5000, " " * 5000 + "end", "a" * 4095 + "é b"]


def test_cuts_equal_those_of_a_plain_search():
    for text in TEXTS:
        tree, units = fim.UnitTree(text.encode()), UNIT.findall(text)
        assert (tree.units, tree.chars) == (len(units), len(text))
        for k in {0, 1, len(units) // 3, len(units) // 2, len(units) - 1, len(units)} & set(range(len(units) + 1)):
            before = "".join(units[:k])
            assert tree.cut(k) == (len(before.encode()), len(before))


def test_texts_come_back_whole(spark):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS * 4)] + [(None, "no id at all", "x"), (900, None, None), (1, "a", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    out = fim.fill_in_middle(docs, rate=90, suffix_first=50)
    assert out.columns == ["doc_id", "text", "n_units", "form", "prefix_chars", "middle_chars"]
    new = {r["doc_id"]: r for r in out.collect()}
    assert {r["form"] for r in new.values()} == {"plain", "psm", "spm"}
    for r in fim.restore(out).collect():
        text = next(t for i, t, _ in rows if i == r["doc_id"]) or ""
        assert r["text"] == text
        if r["form"] == "plain":
            assert new[r["doc_id"]]["text"] == text and r["prefix_chars"] is None
            continue
        p, m = r["prefix_chars"], r["prefix_chars"] + r["middle_chars"]
        want = ("<P>", text[:p], "<S>", text[m:]) if r["form"] == "psm" else ("<S>", text[m:], "<P>", text[:p])
        assert new[r["doc_id"]]["text"] == "".join([*want, "<M>", text[p:m]])


def test_markers_that_could_be_misread_are_refused(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fim.fill_in_middle(docs).count() == 0
    for markers in (("<P>", "<P>", "<M>"), ("aba", "x", "y"), ("ab", "bc", "x"), ("a", "ab", "x")):
        with pytest.raises(ValueError):
            fim.fill_in_middle(docs, markers=markers)
