"""The queries over whole tables: every column against a plain computation.  All texts and secrets are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from chartlake.llm import language_id, queries, toxicity

RANDOM = random.Random(3)
WORDS = {"aa": ["kalo", "mira", "suto", "über"], "bb": ["brint", "welk", "stroch", "mit"]}


def made_up(i):
    lang = "ab"[i % 2] * 2
    words = RANDOM.choices(WORDS[lang], k=RANDOM.randrange(4, 60))
    if i % 3 == 0:
        words.insert(2, "snurk. Grobbel")  # made-up insults
    return i, " ".join(words) + [".", "\nUnder the MIT license.\n", ' token = "abcdef12"', " 0123456789abcdef01234567"][i % 4], lang if i % 5 else None


ROWS = [*map(made_up, range(120)), (200, None, "aa"), (201, "", "bb"), (202, "12 %", None), (203, "Licensed under CC BY-NC 4.0 🎵\n" * 3000, "aa"),
        (204, "<P> x", None), (205, ROW := "welk mit brint stroch", "bb"), (206, ROW, "bb")]
LABELS = [(i, int(i % 3 == 0), 1) for i in range(120)] + [(1000, 1, 0), (200, None, None), (201, 7, 1)]


def outside(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def write(spark, folder, labels, rows=ROWS):
    spark.createDataFrame([(*r, len(r[1] or ""), 0.5) for r in rows], "doc_id long, text string, lang string, n_chars long, score double").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("tables"), LABELS)


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("no-rows"), [], [])


def by_id(df):
    rows = {r.doc_id: r for r in df.collect()}
    assert rows.keys() == {r[0] for r in ROWS}
    return rows


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_toxicity_scores_follow_from_the_model_and_ignore_held_out_labels(spark, tables, tmp_path):
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit(docs, labels)
    got = by_id(queries.score_toxicity(spark, tables))
    for doc_id, text, _ in ROWS:
        safe = 1.0
        for sentence in re.findall(r"[^.!?\n]+", text or ""):
            words = set(re.findall(r"\w+", sentence.lower()))
            words |= {w[:5] + "*" for w in words if len(w) > 5}
            safe *= 1 - 1 / (1 + math.exp(-model.bias - sum(model.weights.get(w, 0) for w in words)))
        assert got[doc_id].score == pytest.approx(1 - safe, abs=1e-9)
        assert (got[doc_id].held_out, got[doc_id].predicted) == (outside(doc_id), int(got[doc_id].score >= 0.7))
    assert all(got[i].predicted == (i % 3 == 0) for i in range(120))
    flipped = write(spark, tmp_path, [(i, 1 - t if outside(i) and t in (0, 1) else t, q) for i, t, q in LABELS])
    assert {i: r.score for i, r in by_id(queries.score_toxicity(spark, flipped)).items()} == {i: r.score for i, r in got.items()}


def test_languages_follow_from_the_model(spark, tables, monkeypatch):
    model = language_id.fit(spark.read.parquet(f"{tables}/documents.parquet"))
    got = by_id(queries.identify_languages(spark, tables))
    for doc_id, text, _ in ROWS:
        grams = language_id._grams(text)
        total = model.log_prob[grams].sum(axis=0, dtype=float)
        assert got[doc_id].held_out == outside(doc_id)
        assert got[doc_id].lang_pred == (model.languages[total.argmax()] if len(grams) else "und")
        assert 0 <= got[doc_id].score <= 1


def test_sums_of_texts_that_are_cut_into_parts(monkeypatch):
    monkeypatch.setattr(language_id, "PART_GRAMS", 10)
    table, sizes = np.random.default_rng(1).normal(size=(50, 3)), np.array([3, 25, 7, 5, 1, 40])
    grams = np.random.default_rng(2).integers(0, 50, sizes.sum())
    expected = [table[part].sum(axis=0) for part in np.split(grams, np.cumsum(sizes)[:-1])]
    assert np.allclose(language_id.summed(table, grams, sizes), expected)


def test_tokens_equal_the_tokenizer_library(spark, tables):
    tiktoken = pytest.importorskip("tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokenizer = tiktoken.Encoding("made", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    got = by_id(queries.encode_documents(spark, tables))
    for doc_id, text, _ in ROWS:
        ids = tokenizer.encode_ordinary(text or "")
        assert tuple(got[doc_id])[:4] == (doc_id, len(ids), sha(" ".join(map(str, ids))), sha(text or ""))


def test_secrets_licences_and_samples(spark, tables):
    secrets, licences, samples = (by_id(q(spark, tables)) for q in (queries.scan_secrets, queries.scan_licenses, queries.cut_fill_in_middle))
    for doc_id, text, _ in ROWS:
        text = text or ""
        spans = sorted([("assign", *m.span()) for m in re.finditer(r'token = "[a-f0-9]+', text)] + [("hex", *m.span()) for m in re.finditer("[0-9a-f]{24,}", text)],
                       key=lambda s: s[1])
        listed = ",".join(":".join(map(str, s)) for s in spans)
        r = secrets[doc_id]
        assert (r.n_assign, r.n_access, r.n_hex) == (len([s for s in spans if s[0] == "assign"]), 0, len([s for s in spans if s[0] == "hex"]))
        assert (r.base_sha256, r.spans) == (sha(listed), listed)

        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(i, label) for phrase, label in (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))
                  for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        r, starts = licences[doc_id], [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places})) and {*filter(None, r.base_labels.split(","))} <= {*r.labels.split(",")}

        r = samples[doc_id]
        assert (r.n, r.restored_sha256) == (len(re.findall(r"[^\n]*\n|[^\n]+", text)), sha(text))
        assert (r.form == "plain") == (not text or "<P>" in text) == (r.output_sha256 == sha(text)) == (r.prefix_chars is None)


def test_every_query_takes_empty_tables(spark, no_rows):
    for query in (queries.score_toxicity, queries.identify_languages, queries.encode_documents, queries.scan_secrets, queries.scan_licenses,
                  queries.cut_fill_in_middle, queries.count_word_pieces, queries.link_near_copies):
        assert query(spark, no_rows).collect() == [], query
