"""Linked groups against a comparison of all pairs."""

from __future__ import annotations

import os
import random
import re
from itertools import combinations

import pytest

from chartlake.llm import jaccard_join
from chartlake.llm.jaccard_join import linked_groups

SCHEMA = "doc_id long, text string"


def all_pairs(rows, words, percent):
    """{doc_id: (n_shingles, component_id)} by comparing every pair of texts."""
    sets, group = {}, {}
    for doc_id, text in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x20\x09-\x0D]+", lower)
        n = min(words, len(found))
        sets[doc_id] = {tuple(found[i : i + n]) for i in range(len(found) - n + 1)} if found else set()
        group[doc_id] = doc_id
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if v == old else v for k, v in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def made_up_rows(seed=5):
    """Made-up texts: chains of small edits, exact copies, repeats and odd cases."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for size in (4, 12, 40, 90, 200):
        for _ in range(4):
            text = rng.choices(vocabulary, k=size)
            for _ in range(7):
                texts.append(" ".join(text))
                text = list(text)
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
    texts += [None, "", " \t\n", "one", "ONE", "one two", "Two words stay one", "É é", "é é", texts[3], texts[3].upper()]
    rng.shuffle(texts)
    return list(enumerate(texts, start=10))


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_groups_equal_those_of_all_pairs(spark, words, percent):
    rows = made_up_rows()
    got = {r[0]: (r[1], r[2]) for r in linked_groups(spark.createDataFrame(rows, SCHEMA), words, percent).collect()}
    assert got == all_pairs(rows, words, percent)


def test_large_groups_are_cut_into_blocks_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr("chartlake.llm.jaccard_join.BLOCK_POINTS", 5)
    monkeypatch.setattr("chartlake.llm.jaccard_join.BLOCK_SHINGLES", 300)
    rows = made_up_rows(8)
    got = {r[0]: (r[1], r[2]) for r in linked_groups(spark.createDataFrame(rows, SCHEMA), 3, 90).collect()}
    assert got == all_pairs(rows, 3, 90)


def test_tasks_of_a_crowded_shard_grow_in_proportion_to_it(spark):
    """All but five of the documents are connected already, in blocks of ten."""
    for n in (500, 2000):
        members = spark.range(n).selectExpr("7L AS shard", "id AS doc_id", "1 AS weight")
        parts = spark.range(5, n).selectExpr("id", "5L AS component")
        tasks = jaccard_join._apart(members, parts, 10).collect()
        assert len(tasks) == (n - 5) + 5 * -(-(n - 5) // 10) + 5
        held = {}
        for doc_id, task, block in tasks:
            held.setdefault(task, []).append((doc_id, block))
        compared = {frozenset((a, c)) for rows in held.values() for (a, b), (c, d) in combinations(rows, 2) if b != d or b == -1}
        assert compared >= {frozenset((a, b)) for a in range(5) for b in range(n) if a != b}
    everything = spark.range(n).selectExpr("id", "0L AS component")
    assert jaccard_join._apart(members, everything, 10).collect() == []


def test_empty_table_null_ids_and_extra_columns(spark):
    assert linked_groups(spark.createDataFrame([], SCHEMA)).collect() == []
    text = "a b c d e f g"
    rows = [(None, text, 1), (4, text, 2), (4, text, 2), (9, "x y", 3)]
    docs = spark.createDataFrame(rows, SCHEMA + ", component_id int")
    got = sorted(map(tuple, linked_groups(docs).collect()), key=str)
    assert got == [(4, 3, 4), (4, 3, 4), (9, 1, 9), (None, 3, 4)]


def test_documents_table(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    got = {r[0]: (r[1], r[2]) for r in linked_groups(docs, 3, 90).collect()}
    assert got == all_pairs(rows, 3, 90)
