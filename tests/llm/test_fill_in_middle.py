"""Fill-in-the-middle samples against plain slicing of strings; texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest

from chartlake.llm import fill_in_middle

TEXTS = [None, "", "\n", "one", "one\n", "a\nb\nc\nd", "é\n\n€uro\n🎵 x\nend\n", "ab<P>cd\nx", "<\nS>\n<M\n>", "<S\n<S\n<P", "x" * 70_000 + "é\n" + "y\n" * 3000,
         *[f"line {i}\n" * i for i in range(1, 30)], "same\ntext", "same\ntext"]


def plain(doc_id, text, unit, percent=100, suffix_first=50):
    text = text or ""
    digits = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    draws = [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]
    parts = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return doc_id, len(parts), "plain", None, None, text
    low, high = sorted(d % (len(parts) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(p) for p in (parts[:low], parts[low:high], parts[high:]))
    if draws[3] % 100 < suffix_first:
        return doc_id, len(parts), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(parts), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit, percent", [("line", 100), ("character", 100), ("character", 40)])
def test_samples_and_their_texts(spark, monkeypatch, unit, percent):
    monkeypatch.setattr(fill_in_middle, "BATCH_BYTES", 50_000)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, sample string")
    got = fill_in_middle.samples(docs, unit, percent).withColumn("text", fill_in_middle.restored("sample", "form")).collect()
    assert sorted((tuple(r)[:-1] for r in got), key=lambda r: r[0]) == [plain(i, t, unit, percent) for i, t in enumerate(TEXTS)]
    assert {r.doc_id: r.text for r in got} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_no_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a\nb")], "doc_id long, text string")
    assert fill_in_middle.samples(docs.limit(0)).collect() == []
    assert [r.units for r in fill_in_middle.samples(docs.union(docs)).collect()] == [2, 2]


def test_index_converts_both_ways():
    text = "aé€🎵b" * 3
    index = fill_in_middle.ByteIndex(text.encode())
    for chars in range(len(text) + 1):
        size = len(text[:chars].encode())
        assert (index.to_bytes(chars), index.to_chars(size)) == (size, chars)
