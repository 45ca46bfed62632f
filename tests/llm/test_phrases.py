"""Phrase collocations against counts of all phrases. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from dugout.llm import phrases


def plain_collocations(rows: list[tuple], max_words: int, min_count: int, top: int) -> list[tuple]:
    counts, total, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found, ranked = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}, []
        for p, a in found.items():
            if any(len(q) > len(p) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def test_collocations_equal_plain_counts(spark, monkeypatch):
    rng = random.Random(1)
    pool = ["the", "of", "A", "b", "New York", "new york city", "é日", "x-y", "d e", "q"]
    rows = []
    for _ in range(300):
        words = [rng.choice(pool) if rng.random() < 0.8 else f"w{rng.randrange(40)}" for _ in range(rng.randrange(60))]
        rows.append(("".join(w + rng.choice([" ", " ", "  ", "\t", ", ", "\n", "."]) for w in words), rng.choice(["en", "de", None])))
    rows += [(None, "en"), ("", "fr"), (" . ", "fr"), rows[0], rows[0], ("again " * 9000, "en")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(5)
    want = plain_collocations(rows, 5, 4, 40)
    assert sorted(tuple(r) for r in phrases.collocations(docs, 5, 4, 40).collect()) == want
    # Counts do not depend on how the corpus is cut into shards.
    monkeypatch.setattr(phrases.phrase_counts, "__defaults__", (5, 100, 500))
    assert sorted(tuple(r) for r in phrases.collocations(docs, 5, 4, 40).collect()) == want
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_transform_sorts_suffixes_within_pieces():
    rng = random.Random(2)
    ids = [*(rng.choice([0, 1, 1, 1, 2]) for _ in range(400)), *[1] * 70, 0]
    ends = np.cumsum(np.array(ids) == 0)

    def suffix(i: int) -> tuple:
        end = ids.index(0, i)
        return (*((1, w) for w in ids[i:end]), (0, int(ends[end])))

    order = sorted(range(len(ids)), key=suffix)
    assert phrases.transform(np.array(ids, np.int32)).tolist() == [ids[i - 1] for i in order]
