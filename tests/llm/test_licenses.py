"""The licence scan against every block of every text. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from dugout.llm.licenses import NOTICES, Template, scan_licenses

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_scan(text: str | None, templates: list[Template]) -> list[tuple]:
    own, found = words(text), []
    for t in templates:
        want = words(t.text)
        need = len(set(want)) * (1 if t.phrase else t.share)
        common = [len(set(want) & set(own[i : i + len(want)])) for i in range(len(own))]
        at = [i for i, c in enumerate(common) if c >= need - 1e-9]
        at = [i for i in at if own[i : i + len(want)] == want] if t.phrase else [i for i in at if i - 1 not in at]
        if at:
            found.append((t.label, t.phrase, len(at), at[0], at[-1], max(common) / len(set(want))))
    return found


def test_every_matching_block_is_found(spark):
    rng = random.Random(7)
    templates = [
        Template("mit", "mit license", phrase=True),
        Template("again", "so and so", phrase=True),
        Template("short", "use it as you like it", 0.8),
        Template("long", "you may copy use and change this work for any purpose if this notice stays with every copy", 0.7),
    ]
    pool = [w for t in templates for w in words(t.text)]
    texts = [None, "", "  \n", "MIT-License", "the (mit) LICENSE, so and so and so", "commit license", "mit", "K mit. license é日本", "Mit\nLicense " * 3000]
    for _ in range(150):
        parts = [rng.choice(pool) if rng.random() < 0.6 else f"w{rng.randrange(9)}" for _ in range(rng.randrange(60))]
        notice = [w for w in words(rng.choice(templates).text) if rng.random() < 0.9]
        texts.append(rng.choice([" ", ", ", "\n"]).join(parts + notice + parts[:5]))
    rows = [(i, t, "old") for i, t in enumerate(texts)] + [(None, "mit license", None), (4, texts[4], "old")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, n_words string"), templates).collect()
    assert len(got) == len(rows) and sum(len(r["licenses"]) for r in got) > 100
    for r in got:
        assert r["n_words"] == len(words(r["text"]))
        assert [tuple(x) for x in r["licenses"]] == plain_scan(r["text"], templates)


def test_notices_are_told_apart(spark):
    texts = {
        "apache": "Licensed under the Apache License, Version 2.0.",
        "cc-by-nc": "Licensed under CC BY-NC 4.0.",
        "gpl": "This work is licensed under the GNU General Public License, version 3.",
        "mit": "# Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this software and associated files",
        "": "This software comes with a license to use it, and with source code, free of charge.",
    }
    docs = spark.createDataFrame(list(texts.items()), "label string, text string")
    for r in scan_licenses(docs, NOTICES).collect():
        assert {x["label"] for x in r["licenses"]} == {r["label"]} - {""}
    assert scan_licenses(docs.limit(0), NOTICES).count() == 0
