"""The corpus pipeline on a small made-up table."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_and_act_on_the_others(spark, scratch):
    rng = random.Random(12)
    text = lambda n: " ".join("".join(rng.choices("etaoinshrdlu", k=5)) for _ in range(n))
    item = text(40)
    clean = [(i, text(80), "en") for i in range(20)]
    rows = clean + [(30, clean[3][1], "en"), (31, clean[4][1] + " tail", "en"), (40, f"{text(30)} {item}. {text(9)}", "en"),
                    (50, None, "en"), (51, "", None), (52, "12 34", "en"), (60, text(30) + " password = hunter2x", None)]  # made-up secret
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], COLUMNS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.dtypes == [tuple(c.split()) for c in COLUMNS.replace("long", "bigint").split(", ")]
    left = {r.doc_id: r.text for r in docs.collect()}
    assert left.keys() == {*range(20), 60}
    assert left[60].endswith(" " + "*" * 19) and all(left[i] == t for i, t, _ in clean)
    tokens = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, scratch).collect()}
    assert tokens.keys() == left.keys() and min(tokens.values()) > 30
