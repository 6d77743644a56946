"""Fill-in-the-middle samples: a text is cut at two places, and its middle moves to the end.

Texts are cut as UTF-8 bytes.  Cuts are counted in code points or lines, so places have to be
converted.  A sparse index lists only the characters of several bytes, with their excess
bytes so far.  Everything between them is ASCII, where both counts run in step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Bytes of samples that are handed on together.
BATCH_BYTES = 32_000_000


class ByteIndex:
    """Converts places between code points and bytes of a UTF-8 text."""

    def __init__(self, text: bytes):
        raw = np.frombuffer(text, np.uint8)
        self.byte_places = np.flatnonzero(raw >= 0xC0)
        first = raw[self.byte_places]
        self.excess = np.concatenate(([0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))))
        self.char_places = self.byte_places - self.excess[:-1]

    def to_chars(self, byte: int) -> int:
        return int(byte - self.excess[np.searchsorted(self.byte_places, byte)])

    def to_bytes(self, char: int) -> int:
        return int(char + self.excess[np.searchsorted(self.char_places, char)])


def samples(docs: DataFrame, unit: str = "line", percent: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """``doc_id, units, form, prefix_chars, middle_chars, sample`` for every row of ``docs (doc_id, text)``.

    Cuts lie between units, ``line`` or ``character``, drawn by a hash of ``seed`` and ``doc_id``.  ``percent`` of the
    texts are cut; of these, ``suffix_first`` % put the suffix first (``spm``), the others the
    prefix (``psm``).  The rest, empty texts and those that contain a marker stay as they are (``plain``, lengths NULL).
    NULL counts as empty, and a NULL id is drawn for like an empty one.  Repeated rows stay, other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows, size, start = batch.column("text").cast(pa.binary()), [], 0, 0
            ids = batch.column("doc_id")
            for i in range(batch.num_rows):
                rows.append(sample(texts[i].as_py() or b"", _draws(seed, ids[i].as_py()), unit, percent, suffix_first))
                size += len(rows[-1][-1])
                if size >= BATCH_BYTES or i == batch.num_rows - 1:
                    units, forms, prefixes, middles, outputs = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [ids.slice(start, len(rows)), pa.array(units, pa.int64()), pa.array(forms), pa.array(prefixes, pa.int64()),
                         pa.array(middles, pa.int64()), pa.array(outputs, pa.binary()).view(pa.string())],
                        ["doc_id", "units", "form", "prefix_chars", "middle_chars", "sample"])
                    rows, size, start = [], 0, i + 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, units long, form string, prefix_chars long, middle_chars long, sample string")


def restored(sample: str, form: str) -> Column:
    """The text that a sample was made of."""
    parts = F.split(sample, "<[PSM]>", -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(F.col(form) == PREFIX_FIRST, F.concat(first, middle, second))
            .when(F.col(form) == SUFFIX_FIRST, F.concat(second, middle, first)).otherwise(F.col(sample)))


def _draws(seed: int, doc_id: int | None) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def sample(text: bytes, draws: list[int], unit: str, percent: int, suffix_first: int) -> tuple[int, str, int | None, int | None, bytes]:
    """Units, form, characters of the prefix and of the middle, and the sample of one text."""
    index = ByteIndex(text)
    if unit == "line":
        ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
        if text and text[-1] != 10:
            ends = np.append(ends, len(text))
        units = len(ends)
    else:
        units = index.to_chars(len(text))
    if not text or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= percent:
        return units, PLAIN, None, None, text
    cuts = sorted(draw % (units + 1) for draw in draws[:2])
    start, end = ((int(ends[cut - 1]) if cut else 0) if unit == "line" else index.to_bytes(cut) for cut in cuts)
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    chars = index.to_chars(start), index.to_chars(end) - index.to_chars(start)
    if draws[3] % 100 < suffix_first:
        return units, SUFFIX_FIRST, *chars, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return units, PREFIX_FIRST, *chars, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
