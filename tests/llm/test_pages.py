"""Web archives by a round trip, URL rules against a test of every rule."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import re

from chartlake.llm import url_rules, warc
from chartlake.llm.staging import new_folder


def test_archives_return_every_page(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 3000)
    html = ["<p>é\r\n\r\nWARC/1.1</p>", "", None, "x" * 3_000_000, *[f"page {i % 7}" * 50 for i in range(60)]]
    rows = [(i, None if i == 5 else f"http://a.example/{i} é\n", h, 0) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to int")
    folder = new_folder(spark, "archive-test")
    written = warc.write_archives(warc.with_revisits(pages), f"{folder}/a")
    got = {r[0]: tuple(r[1:]) for r in warc.read_archives(warc.normalise(written, f"{folder}/b"), f"{folder}/b").collect()}
    first = {}
    for page_id, _, text, _ in rows:
        payload = (text or "").encode()
        response = first.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind = ("response", None) if response == page_id else ("revisit", response)
        assert got[page_id] == (len(payload), digest, *kind)
    assert len(got) == len(rows)


def test_small_payloads_are_never_revisits_and_empty_tables_work(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    assert {r.page_id: r.refers_to for r in warc.with_revisits(pages, 3).collect()} == {1: None, 2: None, 3: None, 4: 3}
    folder = new_folder(spark, "archive-test")
    written = warc.write_archives(warc.with_revisits(pages.limit(0)), f"{folder}/a")
    assert warc.read_archives(warc.normalise(written, f"{folder}/b"), f"{folder}/b").collect() == []


def test_archives_of_many_members_are_read_too(monkeypatch):
    monkeypatch.setattr(warc, "READ_BYTES", 7)
    records = [warc._record(i, "http://a.example/", "text" * i, None) for i in range(9)]
    assert list(warc.records_of(io.BytesIO(b"".join(map(gzip.compress, records))))) == records
    assert list(warc.records_of(io.BytesIO(gzip.compress(b"".join(records))))) == records


def test_well_compressed_archives_are_inflated_in_pieces(monkeypatch):
    monkeypatch.setattr(warc, "READ_BYTES", 1000)
    pieces = list(warc.inflated(io.BytesIO(gzip.compress(b"x" * 500_000) + gzip.compress(b"y" * 1500))))
    assert max(map(len, pieces)) <= 1000 and b"".join(pieces) == b"x" * 500_000 + b"y" * 1500
    assert list(warc.records_of(io.BytesIO(b""))) == []


def test_rules_equal_a_test_of_every_rule(spark):
    rng = random.Random(9)
    hosts = ["example.com", "a.example.COM", "badexample.com", "example.net", "x.net", "net", "b.org", "org", "spam-x.org", "de", ""]
    paths = ["", "/", "/de", "/de/", "/DE/x", "/en/a?b=/de/", "/fr/#x", "/fr"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(300)] + [None, "", "example.com/de/", "//x.net/", "a://b://c"]
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row in url_rules.judge_urls(pages).collect():
        host, path = url_rules.split_url(urls[row.page_id])
        fitting = [r for r in rules if (h := r.partition("/")[0]) and (host == h or host.endswith("." + h)) and path.startswith(r[len(h):])]
        rule = max(fitting, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == rules.get(rule, "block" if "spam" in host else "allow")
    assert url_rules.split_url("HTTP://A.Example:80?x/y") == ("a.example:80", "")


def test_lists_of_patterns_equal_a_test_of_every_rule(spark, scratch):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("ad", "shop", "news", "x", "page") for b in ("", "s", "1", "22", "er")]
    word = lambda: rng.choice(words)
    forms = [lambda: f"||{word()}.example^", lambda: f"/{word()}/", lambda: f"/{word()}^", lambda: f"{word()}*{word()}|", lambda: f"?{word()}=",
             lambda: f"|{word()}.{word()}", lambda: f"@@||{word()}.example/{word()}", lambda: f"/^{word()}.*[0-9]{{2}}$/", lambda: f"|https://{word()}.*/{word()}-"]
    lines = ["! a comment", "", "example.com##.banner", "||a.example^$image", "*", *[rng.choice(forms)() for _ in range(4000)]]
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{scratch}/rules")
    patterns = url_rules.read_rules(spark, f"{scratch}/rules")
    assert len(patterns) == 4000
    rules = (*url_rules.SITE_RULES, *patterns)
    urls = [f"https://{word()}.{word()}.{rng.choice(['example', 'net', 'EXAMPLE', 'org'])}/{word().upper()}{rng.choice('/-_é')}{word()}{rng.choice(['', '?', '#'])}{word()}="
            for _ in range(300)] + [None, "", "no address", "a://ads.example?x#?y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = set()
    for row in url_rules.judge_urls(pages, rules).collect():
        address = (row.host + row.path + url_rules.query_of(urls[row.page_id])).translate(url_rules._LOWER)
        fitting = [r for r in rules if re.search(r.pattern, row.host + row.path if r.listed else address, re.S)]
        sites = [r for r in fitting if r.listed]
        exceptions = [r for r in fitting if r.verdict == "allow"]
        best = max(sites or exceptions or fitting, key=lambda r: len(r.name), default=None)
        assert row.verdict == (best.verdict if best else "allow")
        assert (row.rule is not None) == bool(sites) and len(row.rule or row.pattern or "") == (len(best.name) if best else 0)
        verdicts.add((row.verdict, bool(sites), bool(fitting)))
    assert len(verdicts) >= 4


def test_what_the_signs_of_a_pattern_mean():
    def fits(line, host, path="", query=""):
        return url_rules.RuleIndex((url_rules.pattern_rule(line),)).best(host, path, query) is not None

    assert fits("||ads.example^", "x.ads.example") and fits("||ads.example^", "ads.example:80", "/a") and not fits("||ads.example^", "myads.example")
    assert fits("/login^", "a.example", "/Login", "?next=/") and not fits("/login^", "a.example", "/logins")
    assert fits("/feed|", "a.example", "/x/feed") and not fits("/feed|", "a.example", "/feed/x")
    assert fits("/tag/*/feed", "a.example", "/tag/b/feeds") and fits("|a.ex", "a.example") and not fits("|a.ex", "b.a.example")
    assert fits(r"/\/[0-9]{9}$/", "a.example", "/123456789") and fits("|https://a.example/b", "a.example", "/bc")


def test_the_default_list_blocks_addresses_without_text(spark):
    urls = ["https://a.example/login?next=/", "https://a.example/photo.JPG", "https://a.example/help/en/login", "https://a.example/story.html?page=2",
            "https://b.org/fr/login"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    assert {r.page_id: r.verdict for r in url_rules.judge_urls(pages).collect()} == {0: "block", 1: "block", 2: "allow", 3: "allow", 4: "allow"}
    assert url_rules.judge_urls(pages.limit(0)).collect() == []
