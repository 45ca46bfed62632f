"""The corpus pipeline on the smallest tables: each stage's decisions show in its output."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_hand_on_documents(spark, small_tables_dir):
    docs = spark.read.parquet(f"{small_tables_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, small_tables_dir)
    assert 0 < out.count() < docs.count()
    assert out.where("not exact or n_tokens = 0").count() == 0
    assert out.join(docs, "doc_id", "left_anti").count() == 0


def test_odd_rows_lose_no_text_and_columns_keep_their_values(spark, small_tables_dir, tmp_path):
    rng = random.Random(11)

    def text(n: int) -> str:
        return " ".join(f"w{rng.randrange(9999)}" for _ in range(n))

    first, second, third, passage, leak = text(60), text(60), text(60), text(40), text(45)
    texts = [(1, first), (2, first), (2, second), (3, third), (3, third), (None, text(30)), (None, None), (4, ""), (5, None)]
    texts += [(6, passage + " " + text(20)), (7, text(9) + " " + passage), (7, leak), (7, text(8))]
    # Columns with the names that the operators give their own.
    names = ["score", "spans", "n_words", "n_removed", "kept", "given", "ids", "exact", "n_chars", "a.b"]
    schema = "doc_id long, " + ", ".join(f"`{n}` string" for n in names) + ", text string"
    docs = spark.createDataFrame([(i, *[f"{n} {k}" for n in names[:-2]], "0", "x", t) for k, (i, t) in enumerate(texts)], schema)
    tables = f"{tmp_path}/tables"
    docs.write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tables}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == ["doc_id", *names, "text"], name
    left = docs.collect()
    unique = {t for _, t in texts if t and t != leak} - {texts[10][1]} | {texts[10][1].removesuffix(" " + passage)}
    assert sorted(r["text"] for r in left if r["text"]) == sorted(unique)
    assert sum(not r["text"] for r in left) == 3
    for r in left:
        k = int(r["score"].split()[1])
        assert texts[k][0] == r["doc_id"] and all(r[n] == f"{n} {k}" for n in names[:-2])
        assert r["n_chars"] == (str(len(r["text"])) if k == 10 else "0")

    out = corpus_pipeline.run(spark, tables)
    assert set(out.columns) == {"doc_id", *names, "doc_ids", "doc_exact", "n_tokens"}
    assert out.where("exact").count() == len(left)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], schema), tables).count() == 0, name
