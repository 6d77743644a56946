"""Credentials in texts.

An Aho-Corasick automaton finds the words that credentials come with.  Regular
expressions run only where it hits, anchored at the hit.  Kinds of tokens that
carry a checksum count only if it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed; those after ``BASE`` are checked by their checksum.
BASE = ("assign", "access", "hex")
KINDS = (*BASE, "github", "npm")

_TOKEN = r"[A-Za-z0-9]{36}(?![A-Za-z0-9])"
#: For each kind, the words it starts with (compared in lower case) and its pattern from there.
_ANCHORED = {
    "assign": (("password", "passwd", "secret", "token", "apikey", "api_key"), re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)),
    "access": (("akia",), re.compile(r"AKIA[A-Z0-9]+")),
    "github": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile("gh[pousr]_" + _TOKEN)),
    "npm": (("npm_",), re.compile("npm_" + _TOKEN)),
}
_LONG_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_CAPITALS = re.compile("[A-Z]+")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs (doc_id, text)``.

    A span is (kind, start, end) in code points, end exclusive; spans are ordered by
    start, then kind.  Kinds may overlap, spans of one kind do not.  NULL and empty texts have none.
    Repeated rows stay, other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = Scanner()
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in scan(text.as_py() or "")] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def redact(docs: DataFrame, mask: str = "*") -> DataFrame:
    """``docs`` with every character of a secret in ``text`` replaced by ``mask`` (one character)."""
    schema, at = docs.schema, docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = Scanner()
        for batch in batches:
            texts = []
            for text in batch.column(at).to_pylist():
                for _, start, end in scan(text or ""):
                    text = text[:start] + mask * (end - start) + text[end:]
                texts.append(text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, schema)


class Scanner:
    """Spans of one text at a time."""

    def __init__(self):
        self.words = ahocorasick.Automaton()
        for kind, (words, _) in _ANCHORED.items():
            for word in words:
                self.words.add_word(word, (kind, len(word)))
        self.words.make_automaton()

    def __call__(self, text: str) -> list[tuple[str, int, int]]:
        spans = [("hex", *m.span()) for m in _LONG_HEX.finditer(text)]
        # Only A-Z change in the lower-case copy, so places in it are places in the text.
        lower = _CAPITALS.sub(lambda m: m[0].lower(), text)
        free = dict.fromkeys(_ANCHORED, 0)
        for last, (kind, length) in self.words.iter(lower):
            start = last + 1 - length
            if start < free[kind] or not (match := _ANCHORED[kind][1].match(text, start)):
                continue
            free[kind] = match.end()
            if _holds(kind, match):
                spans.append((kind, *match.span()))
        return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _holds(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    return match[0][-6:] == checksum(match[0][4:-6])


def checksum(body: str) -> str:
    """CRC-32 of a token's random part as six base-62 digits."""
    value, digits = zlib.crc32(body.encode("ascii")), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits
