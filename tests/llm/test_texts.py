"""Secrets, languages, toxicity and fingerprints on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from chartlake.llm import fingerprints, language_id, secret_scan, toxicity

SCHEMA = "doc_id long, text string"


def plain_scan(text):
    """Spans of the kinds without a checksum, by searching the whole text."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    spans = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def test_secrets_equal_a_plain_search():
    # Made-up credentials, cut and joined at random.
    parts = ["password", "PASSWD", "api_key", "ApiKey", "token", "secret", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH12345678", "abc123",
             "0123456789abcdef01234567", "İé", "🙂", "ſecret", "\n", "x"]
    rng, scan = random.Random(1), secret_scan.Scanner()
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=12))
        assert [s for s in scan(text) if s[0] in secret_scan.BASE] == plain_scan(text), text


def test_tokens_count_only_with_the_right_checksum():
    # Made-up tokens.
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
    good = f"ghp_{body}{secret_scan.checksum(body)}"
    bad = good[:-1] + ("0" if good[-1] != "0" else "1")
    assert secret_scan.Scanner()(f"é {good} {bad}") == [("github", 2, 42)]


def test_redaction_keeps_rows_columns_and_lengths(spark):
    rows = [(1, "é token = abcdef1 x", "a"), (2, None, "b"), (None, "", "c"), (2, None, "b")]  # made-up secret
    docs = spark.createDataFrame(rows, SCHEMA + ", spans string")
    got = sorted(map(tuple, secret_scan.redact(docs).collect()), key=str)
    assert got == sorted([(1, "é " + "*" * 15 + " x", "a"), *rows[1:]], key=str)
    assert [len(r.spans) for r in secret_scan.find_secrets(docs).orderBy("doc_id").collect()] == [0, 1, 0, 0]


def test_languages_are_told_apart(spark):
    rng = random.Random(6)
    words = {"aa": ["kalo", "mira", "suto"], "bb": ["brint", "welk", "stroch"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=8)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    odd = [(900, None, "aa"), (901, "", None), (902, "12 %% 3", "bb"), (903, "²", None), (None, "welk", None), (904, "kalo" * 50_000, None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA + ", lang string")
    got = {r.doc_id: r for r in language_id.predict(docs, language_id.fit(docs)).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert [got[i].lang_pred for i in (900, 901, 902, 903, None, 904)] == ["und"] * 4 + ["bb", "aa"]
    assert all(0 <= r.score <= 1 for r in got.values())
    empty = docs.limit(0)
    assert language_id.predict(docs, language_id.fit(empty)).where("lang_pred <> 'und'").count() == 0


def test_toxic_sentences_are_found_from_document_labels(spark):
    rng = random.Random(7)
    common, insults = [f"word{i}" for i in range(60)], ["grobbel", "snurk"]  # made-up insults
    rows, labels = [], []
    for i in range(400):
        sentences = [rng.choices(common, k=6) for _ in range(rng.randrange(1, 12))]
        if i % 4 == 0:
            for sentence in rng.sample(sentences, min(len(sentences), 3)):
                sentence[rng.randrange(6)] = rng.choice(insults)
        rows.append((i, ". ".join(map(" ".join, sentences))))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (None, "You snurk. Fine word1")], SCHEMA)
    model = toxicity.fit(docs, spark.createDataFrame([*labels, (900, None)], "doc_id long, toxic int"))
    got = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    right = sum((got[i].score >= 0.7) == bool(toxic) for i, toxic in labels)
    assert right >= 380
    assert got[900].score == got[901].score == 0
    assert [(s.start, s.end) for s in got[None].sentences] == [(0, 9)]
    nothing = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.score < 0.7 for r in toxicity.score(docs, nothing).collect())


@pytest.mark.parametrize("size", [0, 1, 5, 40, 600])
def test_fingerprints_recover_the_differing_paragraphs(size):
    rng = random.Random(size)
    lines = [f"line {rng.randrange(size + 1)}" for _ in range(size)]
    other = lines[: size // 2] + [f"new {i}" for i in range(size // 3)]
    a, b = (fingerprints.paragraph_digests("\n".join(x)) for x in (lines, other))
    found, = fingerprints.differences([a], [b])
    assert sorted(found.tolist()) == sorted(set(a.tolist()) ^ set(b.tolist()))
    changed = (Counter(lines) - Counter(other)).total() + (Counter(other) - Counter(lines)).total()
    assert len(found) == changed


def test_comparison_of_versions(spark):
    rows = [(1, "a. b. c", "a. b. d", "x"), (2, None, "", "y"), (3, "!", "?", "z"), (3, "!", "?", "z")]
    table = spark.createDataFrame(rows, "doc_id long, old string, new string, source string")
    got = sorted(fingerprints.compare_versions(table, "old", ["new"]).collect(), key=lambda r: r.doc_id)
    assert [(r.doc_id, r.source, r.new_likeness, len(r.new_changed)) for r in got] == [
        (1, "x", 0.5, 2), (2, "y", 1.0, 0), (3, "z", 0.0, 0), (3, "z", 0.0, 0)]
    assert [r.old_fingerprint == r.new_fingerprint for r in got] == [False, True, False, False]
    clash = table.selectExpr("*", "1 AS new_likeness", "'x' AS old_fingerprint")
    assert sorted(map(tuple, fingerprints.compare_versions(clash, "old", ["new"]).collect())) == sorted(map(tuple, got))
    assert fingerprints.compare_versions(table.limit(0), "old", ["new"]).collect() == []
