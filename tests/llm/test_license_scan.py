"""Licence detections against plain searches; texts are made up for the tests."""

from __future__ import annotations

import re

import pytest

from chartlake.llm import license_scan

RULES = license_scan.signature_rules()
NAMED = {
    "Released under the MIT License.": {"mit"},
    "Licensed under the Apache License, Version 2.0.": {"apache-2"},
    "This work is licensed under the GNU General Public License, version 3.": {"gpl-3"},
    "GPL v3 or later": {"gpl-3"},
    "the GNU Lesser General Public Licence v2.1": {"lgpl-2.1"},
    "SPDX-License-Identifier: BSD-3-Clause": {"bsd-3"},
    "see https://creativecommons.org/licenses/by-sa/4.0/": {"cc-by-sa"},
    "Licensed under CC BY-NC 4.0.": {"cc-by-nc"},
    "CC BY-NC-SA 4.0": {"cc-by-nc", "cc-by-nc-sa"},
    "Creative Commons Attribution-ShareAlike": {"cc-by-sa"},
    "MIT License and Apache License": {"mit", "apache"},
    "All rights\nreserved": {"all-rights-reserved"},
    "Er kam mit dem Hund": set(),
    "under the mité license": set(),
    "license": set(), "": set(),
}


def examples(pattern):
    """Texts that a rule's pattern fits: with the first choice of every group, and without the optional ones."""
    full = re.sub(r"\(\?:([^()|]*)[^()]*\)[?*]?", r"\1", pattern)
    short = re.sub(r"\(\?:([^()|]*)[^()]*\)(?![?*])", r"\1", re.sub(r"\(\?:[^()]*\)[?*]", "", pattern))
    for text in (full, short):
        text = re.sub(r"\[(.)[^\]]*\]\+?", r"\1", text)
        yield text.replace("?", "")
        yield re.sub(r".\?", "", text)


def test_there_are_hundreds_of_rules_and_no_keyword_hides_a_match():
    assert len(RULES) > 250
    for rule in RULES:
        assert rule.keywords, rule
        for text in examples(rule.pattern):
            assert re.fullmatch(rule.pattern, text), (rule, text)
            assert rule.keywords <= set(text.encode().split()), (rule, text)


def test_named_licenses(spark):
    docs = spark.createDataFrame([*enumerate(NAMED), (99, None), (0, next(iter(NAMED)))], "doc_id int, text string").selectExpr("*", "1 AS score", "2 AS n_words")
    got = license_scan.find_licenses(docs).collect()
    assert len(got) == len(NAMED) + 2
    for row in got:
        text = [*NAMED][row.doc_id] if row.doc_id < 99 else ""
        assert {d.label for d in row.detections} == NAMED[text], text
        assert (row.score > 0) == bool(NAMED[text])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        assert row.n_words == len(words)
    assert license_scan.find_licenses(docs.limit(0)).collect() == []


def test_places_of_listed_phrases():
    text = "Under the MIT license; under the mit-license, CC BY NC cc by nc nd apache license version 2 under the mit license" * 40
    words = re.findall("[a-z0-9]+", text.lower())
    expected = sorted((i, i + len(p), label) for phrase, label in license_scan.PHRASES for p in [phrase.split()]
                      for i in range(len(words)) if words[i : i + len(p)] == p)
    n, found = license_scan.Scanner(RULES)(text.encode())
    assert n == len(words) and sorted(d[:3] for d in found if d[4]) == expected


@pytest.mark.parametrize("spans, kept", [
    ([(0, 5, "name"), (1, 3, "name")], [0]), ([(0, 5, "name"), (1, 3, "tag")], [0, 1]), ([(0, 5, "tag"), (1, 5, "name"), (4, 6, "name")], [0, 2]),
    ([(2, 4, "name"), (2, 4, "name")], [0]), ([(2, 4, "name"), (2, 4, "grant")], [1]), ([(0, 2, "text"), (2, 4, "text")], [0, 1])])
def test_overlaps(spans, kept):
    rules = [license_scan.Rule(str(i), kind, "", frozenset()) for i, (_, _, kind) in enumerate(spans)]
    got = license_scan.resolved([(start, end, i, rules[i]) for i, (start, end, _) in enumerate(spans)])
    assert sorted(int(d[2]) for d in got) == kept
