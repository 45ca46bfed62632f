"""The corpus operators against brute force and the tokenizer libraries, on small rows with odd ones among them.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import time
import zlib

import numpy as np
import pytest

from dugout.llm import byte_bpe, leaks, near_copies, page_text, repeats, spot_signatures, token_counts, token_files, toxicity, url_rules
from dugout.llm.text import hash_words, window_hashes

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(rng: random.Random, n: int) -> list[str]:
    return [rng.choice("the of and to".split()) if rng.random() < 0.3 else f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    base, passage = words(rng, 200), words(rng, 60)
    out = {0: " ".join(base), 1: " ".join(base), 2: " ".join(["new", *base[3:], "end"]), 3: None, 4: "", 5: " \n\t ", 6: "One two", 7: "one  TWO"}
    out |= {8: " ".join(words(rng, 50) + passage), 9: " ".join(passage + words(rng, 50)), 10: " ".join(["round", "again"] * 40), 11: "é日本😀 it's <|endoftext|> ▁  x  \n"}
    out[12] = " ".join(words(rng, 30000))
    for i in range(13, 40):  # a chain of copies, each a little further from the first
        out[i] = " ".join(w if rng.random() > 0.004 * (i - 12) else f"n{rng.randrange(9999)}" for w in base)
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, 1) for i, t in texts.items()], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_copies_equal_brute_force(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if component[a] < component[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[b], changed = component[a], True
    got = {r["doc_id"]: r for r in near_copies.near_copies(docs).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == component
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (i == component[i]) for i, r in got.items())


def test_blocks_find_the_links_of_a_large_family(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 8)
    rng = random.Random(1)
    base = words(rng, 100)
    rows = [(i, " ".join([*base[:-1], f"x{i}"])) for i in range(50)]
    assert near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").count() == 1


def test_families_around_one_hub_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 4)
    rng = random.Random(4)
    base = words(rng, 120)
    # Copies of copies: many are near the first text, some only near each other.
    texts = [base]
    for _ in range(70):
        texts.append([w if rng.random() > 0.012 else f"n{rng.randrange(9999)}" for w in rng.choice(texts)])
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in texts]
    component = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(len(sets)):
                if component[a] < component[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[b] = component[a]
    assert 1 < len(set(component)) < 40
    got = near_copies.near_copies(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == dict(enumerate(component))


def test_repeated_passages_equal_brute_force(docs, texts):
    seen, want = set(), {}
    for i, t in sorted(texts.items()):
        w = (t or "").split()
        gone = [False] * len(w)
        for k in range(len(w) - 19):
            if tuple(w[k : k + 20]) in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(tuple(w[k : k + 20]))
        want[i] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone, strict=True) if not g))
    # Columns with the names that the operator gives its own are replaced.
    got = repeats.remove_repeats(docs.withColumnRenamed("n_chars", "n_words")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in got if r["doc_id"] != 11} == {i: w for i, w in want.items() if i != 11}


def test_passages_that_agree_in_half_of_their_hash_differ(spark):
    base = "a34039 b34039 c34039 d34039 e34039 f34039 g34039 h34039 k l m n o p q r s t u"
    rows = [(1, f"{base} x72805"), (2, f"{base} x75568")]
    hashes = [int(window_hashes(hash_words([t.encode()]).hashes, 20)[0]) for _, t in rows]
    assert hashes[0] != hashes[1] and hashes[0] >> 32 == hashes[1] >> 32
    assert [r["n_removed"] for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()] == [0, 0]


def test_texts_that_share_an_id_lose_only_their_own_repeats(spark):
    rng = random.Random(4)
    passage, long, short = words(rng, 40), words(rng, 90), words(rng, 5)
    rows = [(1, passage), (2, long + passage), (2, short), (2, passage[:30] + short), (2, long + passage)]
    found = repeats.remove_repeats(spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")).collect()
    want = [(1, passage), (2, long), (2, short), (2, short), (2, long)]
    assert sorted((r["doc_id"], r["kept_text"]) for r in found) == sorted((i, " ".join(t)) for i, t in want)


def test_byte_bpe_equals_the_library_and_round_trips(docs, texts):
    import tiktoken

    path = tokenizer("byte_bpe_50k.tiktoken")
    ranks = {t: i for i, t in enumerate(byte_bpe.token_bytes(byte_bpe.read_ranks(path)))}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = byte_bpe.decode(byte_bpe.encode(docs, path), path)
    assert tokens.exceptAll(byte_bpe.round_trip(docs, path)).isEmpty()
    for r in tokens.collect():
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == library.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()
        assert r["offsets"] == np.cumsum([0, *(len(library.decode_single_token_bytes(i)) for i in r["ids"])])[:-1].tolist()


def test_token_counts_equal_the_library(docs, texts, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    for r in token_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model")).collect():
        text = texts[r["doc_id"]] or ""
        assert (r["n_tokens"], r["n_bytes"]) == (len(library.encode(text)), len(text.encode()))
        assert r["over_limit"] == (r["n_tokens"] > 4096)
        assert sum(len(library.encode(p)) for p in token_counts.parts(text, 7)) == r["n_tokens"]


def test_token_files_give_back_every_id(spark, docs, texts, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    library, path = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), f"{tmp_path}/files"
    token_files.write_token_files(docs, path, tokenizer("byte_bpe_50k.json"), end_id=2)
    start = 0
    for r in sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["doc_id"]):
        ids = [*library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert (r["ids"], r["start"], r["ids_crc32"]) == (ids, start, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("ids", [[7], [3] * 5000, list(range(3000)), [1] * 9999 + [2]])
def test_blocks_decode_to_their_ids(ids):
    symbols, frequencies = token_files.frequency_table(np.array(ids))
    assert frequencies.sum() == 1 << token_files.SCALE
    starts = np.cumsum(frequencies) - frequencies
    states, packed = token_files.encode_block(np.searchsorted(symbols, ids), frequencies, starts)
    slots = np.repeat(np.arange(len(symbols)), frequencies.astype(int))
    assert symbols[token_files.decode_block(len(ids), states, packed, slots, frequencies, starts)].tolist() == ids


def test_fingerprints_tell_edits_from_other_texts(docs, texts):
    got = {r["doc_id"]: r for r in spot_signatures.fingerprints_of_edits(docs).collect()}
    assert got.keys() == texts.keys()
    assert got[0]["fingerprint"] == got[1]["fingerprint"] and got[1]["near_next"] == 1
    assert got[3]["fingerprint"] == got[4]["fingerprint"] and got[4]["near_edited"] == 1
    # The text after it is short, so half of the long one is simply gone.
    assert 0.4 < got[12]["near_edited"] < 0.6 and got[12]["near_next"] < 0.05
    ids = sorted(texts, reverse=True)
    import hashlib

    for a, b in zip(ids, [*ids[1:], ids[0]], strict=True):
        text, half = texts[a] or "", len(texts[a] or "") // 2
        assert got[a]["edited_sha256"] == hashlib.sha256((text[: len(text) - half] + (texts[b] or "")[:half]).encode()).hexdigest()


def test_similar_documents_equal_brute_force(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 8)
    sets = {i: set(s.tolist()) for i, s in zip(texts, spot_signatures.signature_sets([(t or "").encode() for t in texts.values()]), strict=True)}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if component[a] < component[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[b] = component[a]
    got = {r["doc_id"]: r["component_id"] for r in spot_signatures.similar_documents(docs).collect()}
    assert got == component and len(set(component.values())) < len(component) - 5
    odd = spark.createDataFrame([(1, texts[0]), (1, texts[0]), (2, texts[0]), (None, texts[0]), (None, None), (3, "")], "doc_id long, text string")
    found = [tuple(r) for r in spot_signatures.similar_documents(odd).select("doc_id", "component_id").collect()]
    assert sorted(found, key=str) == [(1, 1), (1, 1), (2, 1), (3, 3), (None, None), (None, None)]


def test_toxicity_learns_words_it_can_tell_apart(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(words(rng, 60) + ["vile" if i % 4 == 0 else "kind"] + words(rng, 60)), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:400]] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    right = sum((scores[i] >= 0.5) == bool(y) for i, _, y in rows[400:])
    assert right >= 190 and scores[900] == scores[None] == 0


def test_texts_are_clean_without_labels_to_learn_from(spark, docs, texts):
    for labels in ([], [(5000, 1), (0, None)]):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert toxicity.score(docs, model).where("score < 0.5").count() == len(texts)


def test_urls_follow_the_longest_rule_or_mined_ones(spark):
    rules = [("allow", "org/"), ("block", "a.org/ads/"), ("block", "com/x/")]
    urls = [f"http://h{i}.org/news/{i}" for i in range(20)] + [f"http://h{i}.com/x/{i}?buy=1" for i in range(20)]
    odd = {"HTTP://M.A.org/ads/1#t": "a.org/ads/", "http://notorg/": None, None: None, "no host": None, "http://b.net/x/9?buy=2": None}
    pages = spark.createDataFrame(list(enumerate([*urls, *odd])), "page_id long, url string")
    got = {r["page_id"]: r for r in url_rules.judge_urls(pages, rules).collect()}
    assert [got[40 + i]["rule"] for i in range(5)] == list(odd.values())
    assert (got[40]["host"], got[40]["path"], got[40]["verdict"]) == ("m.a.org", "/ads/1", "block")
    assert (got[42]["host"], got[42]["path"], got[42]["verdict"]) == ("", "", "allow")
    assert got[44]["verdict"] == "block"


def test_urls_may_share_many_parameters(spark):
    shared = "&".join(f"key{chr(97 + k // 26)}{chr(97 + k % 26)}=1" for k in range(30))
    urls = [f"http://h{i}.com/x/{i}?{shared}" for i in range(200)] + [f"http://h{i}.org/news/{i}" for i in range(200)]
    pages = spark.createDataFrame(list(enumerate([*urls, f"http://new.net/?{shared}", "http://new.net/news/1"])), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(pages, [("allow", "org/"), ("block", "com/x/")]).collect()}
    assert (got[400], got[401]) == ("block", "allow")


def test_leaks_are_found_also_when_reworded(spark):
    rng = random.Random(2)
    items = {i: words(rng, 40) for i in range(20)}
    reworded = [w if k % 4 or k > 36 else "other" for k, w in enumerate(items[1])]
    texts = {0: words(rng, 300) + items[0] + words(rng, 300), 1: words(rng, 33) + reworded, 2: items[2], 3: []}
    texts |= {i: words(rng, 400) for i in range(4, 40)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()] + [(99, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] + [(50, ""), (51, None)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in leaks.find_leaks(docs, benchmark).collect()} == {(0, 0), (1, 1), (2, 2)}
    assert leaks.common_words([1, 2, 3, 4], [9, 1, 3, 9, 4, 2]) == 3


def test_leaks_are_found_with_a_quarter_of_all_words_replaced(spark):
    rng = random.Random(8)
    items = {i: words(rng, 40) for i in range(40)}
    docs = [(i, " ".join(words(rng, 80) + [f"n{rng.randrange(999)}" if rng.random() < 0.25 else w for w in t] + words(rng, 80))) for i, t in items.items()]
    docs += [(i, " ".join(words(rng, 200))) for i in range(100, 160)]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert all(r["doc_id"] == r["item_id"] for r in found) and len(found) >= 36


def test_main_text_leaves_out_what_surrounds_it():
    html = (
        "<html><head><title>T</title><script>var a='<p>';</script></head><body><nav><a href=x>Home</a></nav><div class='ad'>Buy the best of it</div>"
        "<article><h1>Head&amp;line</h1><p>The <b>fi</b>rst\n  of the parts.<br><p>Short.<aside>Notes</aside></article>"
        "<div id='comments'>I say</div><form><p>Name</p></form><footer>&copy; us"
    )
    assert page_text.main_text(html) == "Head&line The first of the parts. Short."
    assert page_text.main_text("") == page_text.main_text("<!-- x") == ""
    plain = "<body><p>" + "the cat is in the house and it sat on a mat " * 3 + "</p><p>So it was.</p><p><a href=x>More links to other pages</a></p>"
    assert page_text.main_text(plain).endswith("So it was.")


def test_articles_without_common_words_stay():
    # A made-up article in Polish, of which no word is among the common ones.
    first, second = "Wczoraj wieczorem nasza drużyna wygrała mecz przed własną publicznością.", "Trener był zadowolony."
    links = "<div><a href=x>Strona główna</a> <a href=y>Kontakt</a></div>"
    text = f"<h1>Mecz</h1><p>{first}</p><p>{second}</p>"
    for page in (f"<body>{text}</body>", f"<body>{links}{text}{links}</body>", f"<body><div>Gazeta</div><article>{text}{links}</article></body>"):
        assert page_text.main_text(page) == f"Mecz {first} {second}"


@pytest.mark.parametrize(
    "html",
    [
        "<article><p class=notice>Note<p>Text</article>",
        "<article><p class=notice>Note<div>Text</div></article>",
        "<article><p class=notice>Note<hr>Text</article>",
        "<article><ul><li class=share>Note<ul><li>Note</ul><li>Text</ul></article>",
        "<article><dl><dt class=ad>Note<dd>Text</dl></article>",
        "<article><table><tr class=ad><td>Note<tr><td class=ad>Note<td>Text</table></article>",
        "<article><p><a href=x>Note</a> <a href=y>and a long link<p>Text</article>",
        "<article><div><a href=x>Note</a> <a href=x>and a long link</div><a href=x>Note</a> <a href=x>Note</a><p>Text</article>",
        "<article><a href=x>Note<a href=x>and a long link</a><p>Text</article>",
        "<head><title>Note</title><body><article>Text</article>",
    ],
)
def test_start_tags_end_what_was_left_open(html):
    assert page_text.main_text(html) == "Text"


def test_article_paragraphs_stay_whatever_they_are_called():
    html = "<article><p class='share-price'>It rose.<p><a href=x>Read the whole report</a><p id=related_work>Others did it too.<div class='share-bar top'>Post</div><p class=ad_2>Buy</article>"
    assert page_text.main_text(html) == "It rose. Read the whole report Others did it too."


def test_deeply_nested_pages_take_linear_time():
    start = time.process_time()
    for nest in ("<div>", "<ul><li>", "<div><p>", "<b>", "<a>", "</p><span>"):
        assert page_text.main_text("<article>" + nest * 20000 + "Text") == "Text"
    assert page_text.main_text("<article><ul>" + "<div>" * 20000 + "<li>Text" * 20000).startswith("Text Text")
    assert time.process_time() - start < 7


def test_empty_tables_give_empty_results(spark, empty, tmp_path):
    assert near_copies.near_copies(empty).count() == repeats.remove_repeats(empty).count() == 0
    assert spot_signatures.fingerprints_of_edits(empty).count() == spot_signatures.similar_documents(empty).count() == 0
    assert byte_bpe.encode(empty, tokenizer("byte_bpe_50k.tiktoken")).count() == 0
    assert token_counts.count_tokens(empty, tokenizer("piece_bpe_32k.model")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(empty, toxicity.train(empty, labels)).count() == 0
    assert leaks.find_leaks(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_rules.judge_urls(pages, [("allow", "org/")]).count() == page_text.extract_text(pages).count() == 0
    token_files.write_token_files(empty, f"{tmp_path}/none", tokenizer("byte_bpe_50k.json"), end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_rows_without_id_and_repeated_rows_stay(spark):
    text = " ".join(words(random.Random(9), 40))
    rows = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (None, None)], "doc_id long, text string")
    assert [(r["doc_id"], r["kept"]) for r in near_copies.near_copies(rows).orderBy("doc_id").collect()] == [(None, True), (None, True), (1, True), (1, True), (2, False)]
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in repeats.remove_repeats(rows).collect()) == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 40)]
    assert spot_signatures.fingerprints_of_edits(rows).count() == 5
