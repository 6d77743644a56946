"""URL allow and block rules.

Rules are filed under the rarest of their literal tokens.  The tokens of a URL
fetch the rules that may fit, and only the regular expressions of those run.

Pattern rules are written as in ad-block lists, one in a line::

    ||ads.example^      this host and its subdomains; ^ is a separator or the end
    /login^             anywhere in the address
    /tag/*/feed|        * is any text; | at either end is the start or end of the address
    /[0-9]{9}$/         a regular expression between slashes
    @@||example.org/login^   an exception: allowed in spite of the rules that block it

Blank lines, comments (``!`` or ``[`` first), rules for elements in a page (``##``) and rules with options
(``$``), which concern embedded files, are passed over.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from importlib import resources
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Rules are sent to every task.  A longer list is refused.
MOST_RULES = 500_000
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_TOKENS = re.compile(r"[a-z0-9]+").findall
_SEPARATOR = r"(?:[^a-z0-9_.%-]|$)"


@dataclass(frozen=True)
class Rule:
    """``tokens`` are runs of letters and digits, in lower case, that stand whole in every URL it fits.

    The ``pattern`` of a listed rule is searched in host and path, that of others in host, path and query in
    lower case.  Listed rules win, then exceptions, then longer names.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    listed: bool = True


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """A rule for a host and its subdomains, and for the paths that start with ``path``."""
    whole = path if path.endswith("/") else path.rpartition("/")[0]
    return Rule(host + path, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}",
                tuple(_TOKENS(f"{host}{whole}".translate(_LOWER))))


def word_rule(verdict: str, word: str) -> Rule:
    """A rule for hosts that have ``word`` between dots or hyphens."""
    return Rule(word, verdict, rf"^(?:[^/?]*[.-])?{re.escape(word)}(?:[.-][^/?]*)?(?:[/?]|$)", (word,), listed=False)


def pattern_rule(line: str) -> Rule | None:
    """The rule that a line of a list states, or None if it states none for whole pages."""
    line = line.strip()
    verdict, body = (ALLOW, line[2:]) if line.startswith("@@") else (BLOCK, line)
    if len(body) > 2 and body[0] == body[-1] == "/":
        return Rule(line, verdict, body[1:-1], (), listed=False)
    if not body.strip("*|^") or body[0] in "![" or re.search(r"#[@?$]*#|\$", body):
        return None
    start, body = re.fullmatch(r"(\|{0,2})(?:(?<=\|)https?://)?(.*)", body.translate(_LOWER), re.S).groups()
    end, body = ("$", body[:-1]) if body.endswith("|") else ("", body)
    signs = {"*": ".*", "^": _SEPARATOR}
    pattern = {"": "", "|": "^", "||": r"^(?:[^/?]*\.)?"}[start] + "".join(signs.get(c) or re.escape(c) for c in body) + end
    # A run beside a * or an open end may be part of a longer one in the URL.
    framed = f"{'|' if start else '*'}{body}{'|' if end else '*'}"
    return Rule(line, verdict, pattern, tuple(re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", framed)), listed=False)


def pattern_rules(lines: Iterable[str]) -> tuple[Rule, ...]:
    return tuple(rule for rule in map(pattern_rule, lines) if rule)


def read_rules(spark: SparkSession, path: str) -> tuple[Rule, ...]:
    """The pattern rules in text files that Spark can read, at most :data:`MOST_RULES` lines."""
    lines = [line for (line,) in spark.read.text(path).limit(MOST_RULES + 1).collect()]
    if len(lines) > MOST_RULES:
        raise ValueError(f"{path} has more than {MOST_RULES} rules")
    return pattern_rules(lines)


#: Site rules, and words of hosts that hold nothing to train on.
SITE_RULES = (site_rule(BLOCK, "net", "/"), site_rule(ALLOW, "example.net", "/en/"),
              site_rule(BLOCK, "example.com", "/de/"), site_rule(ALLOW, "org", "/fr/"))
WORD_RULES = tuple(word_rule(BLOCK, w) for w in ("adult", "casino", "porn", "spam", "tracker", "warez", "xxx"))


@cache
def default_rules() -> tuple[Rule, ...]:
    """The site and word rules, and the list ``url_rules.txt`` beside this module: addresses without text of their own."""
    listed = resources.files("chartlake.llm").joinpath("url_rules.txt").read_text("utf-8")
    return SITE_RULES + WORD_RULES + pattern_rules(listed.splitlines())


class RuleIndex:
    def __init__(self, rules: tuple[Rule, ...]):
        uses = Counter(token for rule in rules for token in set(rule.tokens))
        self.rules: dict[str, list[Rule]] = defaultdict(list)
        for rule in rules:
            self.rules[min(rule.tokens, key=lambda t: (uses[t], -len(t), t), default="")].append(rule)
        # Most rules of a long list are never fetched, so each is compiled when it first is.
        self.compiled = cache(lambda pattern: re.compile(pattern, re.S))

    def candidates(self, address: str) -> list[Rule]:
        return [rule for token in {"", *_TOKENS(address)} for rule in self.rules.get(token, ())]

    def best(self, host: str, path: str, query: str = "") -> Rule | None:
        """The rule that decides; among equals, the first by name."""
        address = f"{host}{path}{query}".translate(_LOWER)
        fitting = [rule for rule in self.candidates(address)
                   if self.compiled(rule.pattern).search(host + path if rule.listed else address)]
        return min(fitting, key=lambda r: (not r.listed, not r.listed and r.verdict == BLOCK, -len(r.name), r.name), default=None)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both empty for NULL and without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path


def query_of(url: str | None) -> str:
    """The query with its question mark; empty for NULL and without ``://``."""
    return re.match(r"[^?#]*(\??[^#]*)", (url or "").partition("://")[2], re.S)[1]


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, pattern`` for every row of ``pages (page_id, url)``.

    ``rule`` is the deciding site rule, or NULL.  Without one, ``pattern`` is the word or pattern rule that
    decides, and what no rule fits is allowed.  Repeated rows stay, other columns are ignored.
    ``rules`` are :func:`default_rules` unless given.
    """
    rules = default_rules() if rules is None else rules

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(rules)
        for batch in batches:
            urls = batch.column("url").to_pylist()
            parts = [split_url(url) for url in urls]
            best = [index.best(*p, query_of(url)) for p, url in zip(parts, urls)]
            columns = ([p[0] for p in parts], [p[1] for p in parts], [r.name if r and r.listed else None for r in best],
                       [r.verdict if r else ALLOW for r in best], [r.name if r and not r.listed else None for r in best])
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), *(pa.array(c, pa.string()) for c in columns)],
                                             ["page_id", "host", "path", "rule", "verdict", "pattern"])

    return pages.select(F.col("page_id").cast("long"), "url").mapInArrow(
        run, "page_id long, host string, path string, rule string, verdict string, pattern string")
