"""Contaminated documents against a direct comparison of each planted item."""

from __future__ import annotations

import random

from chartlake.llm.decontaminate import leaked_items

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def similarity(item, part, size=5):
    """Weighted Jaccard similarity of two word lists."""
    a, b = ({tuple(w[i : i + size]): len("".join(w[i : i + size])) for i in range(max(len(w) - size + 1, 1))}
            for w in (item, part))
    both = sum(a[s] for s in a.keys() & b.keys())
    return both / (sum(a.values()) + sum(b.values()) - both)


def test_finds_exact_and_edited_items(spark):
    rng = random.Random(3)
    vocabulary = ["the", "of", *(f"w{i}é" for i in range(200))]
    text = lambda n: rng.choices(vocabulary, k=n)
    items = [(i, " ".join(text(n))) for i, n in enumerate([11, 12, 15, 16, 24, 30, 31, 40, 55, 59, 90, 150])]
    docs = [(100, None), (101, ""), (102, "the of"), (103, " ".join(text(2000)))]
    want = {}
    for item_id, item in items:
        for edits in (0, 0, 1, 1, 2, 4):
            words = item.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            docs.append((1000 + len(docs), " ".join(text(rng.randrange(40)) + words + text(rng.randrange(40))).upper()))
            if similarity(item.split(), words) >= 0.8:
                want[docs[-1][0], item_id] = similarity(item.split(), words)
    rows = leaked_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    got = {(r[0], r[1]): r[2] for r in rows}
    assert got.keys() == want.keys()
    # Where a changed item also lines up one word aside, the better place counts.
    assert all(got[k] >= want[k] - 1e-9 for k in want)
    assert len(want) > 30


def test_punctuation_and_spacing_do_not_hide_an_item(spark):
    item = "Which of the nine planets that were once counted is smaller than our own moon today?"
    noisy = "?? " + "&&&\n".join(item.upper().split()) + " %%"
    docs = spark.createDataFrame([(1, noisy), (2, "Which of the nine planets"), (2, "Which of the nine planets")], DOCS)
    rows = leaked_items(docs, spark.createDataFrame([(7, item), (7, item), (8, None), (9, "too short")], ITEMS)).collect()
    assert [tuple(r) for r in rows] == [(1, 7, 1.0, 0)]


def test_empty_tables_and_extra_columns(spark):
    docs = spark.createDataFrame([(1, "a b c", 5)], DOCS + ", item_id int")
    items = spark.createDataFrame([], ITEMS + ", doc_id int")
    assert leaked_items(docs, items).collect() == []
    assert leaked_items(docs.limit(0), spark.createDataFrame([(1, "x " * 20)], ITEMS)).collect() == []


def test_short_items_count_word_by_word(spark):
    items = [(1, "Name the largest inner planet"), (2, "which two rivers meet at the old fort"), (3, "four words are few")]
    docs = [(1, "x. NAME the, largest inner planet! Name the largest inner planet"), (2, "name the largest planet"), (3, "four words are few"),
            (4, "Which two rivers meet at the old fort?"), (5, "which two rivers meet at the new fort"), (6, None), (None, items[0][1])]
    rows = leaked_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items * 2, ITEMS)).collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 1.0, 1), (4, 2, 1.0, 0)]
