"""Document fingerprints that tell which paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup table: every paragraph's digest is
added to three cells, which keep a count, the XOR of their digests and the XOR of the
digests' checksums.  Subtracting two tables cancels what the versions share.
Peeling cells that hold a single digest recovers the rest.  If a table is
too small for the difference, both are made again with four times the cells.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructType

#: Cells of a fingerprint as it is returned: enough for about a dozen differing paragraphs.
CELLS = 24
#: Digests that are sketched and peeled together.
CHUNK_DIGESTS = 200_000

#: A paragraph ends with its line or, within a line, its sentence.
_PARAGRAPH = re.compile(r"[^\n.!?]+[.!?]*")
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def compare_versions(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """``rows`` with each text column replaced by its comparison.

    For ``text`` and each column in ``others`` there is ``<column>_fingerprint``, a string that is
    equal for equal texts.  For each of ``others`` there are ``<column>_likeness``, the share of paragraphs that
    it has in common with ``text`` (0 to 1), and ``<column>_changed``, the digests of the
    paragraphs that only one of the two has.  NULL counts as empty, and two texts without paragraphs are alike if they
    are equal.  Repeated paragraphs count each time.  Repeated rows stay, and so do other columns unless
    one has the name of a result.
    """
    made = {f"{name}_{part}" for name in (text, *others) for part in ("fingerprint", "likeness", "changed")}
    kept = [f for f in rows.schema.fields if f.name not in {text, *others, *made}]
    schema = StructType(list(kept))
    for name in (text, *others):
        schema = schema.add(f"{name}_fingerprint", "string")
    for name in others:
        schema = schema.add(f"{name}_likeness", "double").add(f"{name}_changed", ArrayType(LongType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            sizes = np.cumsum([len(batch.column(text)[i].as_py() or "") for i in range(batch.num_rows)])
            while start < batch.num_rows:
                limit = (sizes[start - 1] if start else 0) + 20 * CHUNK_DIGESTS
                end = max(start + 1, int(np.searchsorted(sizes, limit)))
                yield _compared(batch.slice(start, end - start), [f.name for f in kept], text, others)
                start = end

    return rows.mapInArrow(run, schema)


def _compared(batch: pa.RecordBatch, kept: list[str], text: str, others: list[str]) -> pa.RecordBatch:
    texts = {name: [t or "" for t in batch.column(name).to_pylist()] for name in (text, *others)}
    digests = {name: [paragraph_digests(t) for t in column] for name, column in texts.items()}
    columns = {name: batch.column(name) for name in kept}
    for name in texts:
        columns[f"{name}_fingerprint"] = pa.array(_strings(sketch(digests[name], CELLS), texts[name]), pa.string())
    for name in others:
        changed = differences(digests[text], digests[name])
        likeness = []
        for a, b, a_digests, b_digests, apart in zip(texts[text], texts[name], digests[text], digests[name], changed):
            total = len(a_digests) + len(b_digests)
            likeness.append((total - len(apart)) / (total + len(apart)) if total else float(a == b))
        columns[f"{name}_likeness"] = pa.array(likeness, pa.float64())
        columns[f"{name}_changed"] = pa.array([c.view(np.int64) for c in changed], pa.list_(pa.int64()))
    return pa.RecordBatch.from_pydict(columns)


def paragraph_digests(text: str) -> np.ndarray:
    """A digest for each paragraph; repeats of one get digests of their own."""
    counts, digests = Counter(), []
    for paragraph in _PARAGRAPH.findall(text):
        if paragraph := paragraph.strip():
            digests.append(xxhash.xxh64_intdigest(paragraph.encode("utf-8", "surrogatepass"), counts[paragraph]))
            counts[paragraph] += 1
    return np.array(digests, np.uint64)


def _check(digests: np.ndarray) -> np.ndarray:
    mixed = (digests ^ digests >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    return mixed ^ mixed >> np.uint64(29)


def _cells(digests: np.ndarray, cells: int) -> np.ndarray:
    """The three cells of each digest, one in each third of the table."""
    part = np.uint64(cells // 3)
    mixed = (digests[:, None] * (_FACTORS + np.uint64(2 * cells))) >> np.uint64(35)
    return (mixed % part + part * np.arange(3, dtype=np.uint64)).astype(np.int64)


Table = tuple[np.ndarray, np.ndarray, np.ndarray]


def _add(table: Table, rows: np.ndarray, digests: np.ndarray, sign: np.ndarray | int) -> None:
    counts, keys, checks = table
    at = rows[:, None] * counts.shape[1] + _cells(digests, counts.shape[1])
    np.add.at(counts.reshape(-1), at, np.broadcast_to(np.reshape(sign, (-1, 1)), at.shape))
    np.bitwise_xor.at(keys.reshape(-1), at, np.broadcast_to(digests[:, None], at.shape))
    np.bitwise_xor.at(checks.reshape(-1), at, np.broadcast_to(_check(digests)[:, None], at.shape))


def sketch(digests: list[np.ndarray], cells: int) -> Table:
    """Counts, digests and checksums of the cells; a row for each text."""
    shape = (len(digests), cells)
    table = np.zeros(shape, np.int64), np.zeros(shape, np.uint64), np.zeros(shape, np.uint64)
    _add(table, np.repeat(np.arange(len(digests)), [len(d) for d in digests]), np.concatenate(digests), 1)
    return table


def _strings(table: Table, texts: list[str]) -> list[str]:
    """The cells in base 64; texts without paragraphs are told apart by a hash of the text."""
    packed = np.concatenate([table[0].astype(np.int32).view(np.uint32), table[1].view(np.uint32), table[2].view(np.uint32)], axis=1)
    return [base64.b64encode(row.tobytes()).decode() if row.any() else xxhash.xxh64_hexdigest(text.encode("utf-8", "surrogatepass"))
            for row, text in zip(packed, texts)]


def differences(a: list[np.ndarray], b: list[np.ndarray]) -> list[np.ndarray]:
    """For each pair of versions, the digests that one has and the other has not."""
    found: list[np.ndarray] = [None] * len(a)
    open_rows, cells = np.arange(len(a)), CELLS
    while len(open_rows):
        old, new = sketch([a[i] for i in open_rows], cells), sketch([b[i] for i in open_rows], cells)
        apart, whole = _peeled((old[0] - new[0], old[1] ^ new[1], old[2] ^ new[2]))
        for i, digests, done in zip(open_rows.tolist(), apart, whole):
            if done:
                found[i] = digests
        open_rows, cells = open_rows[~whole], cells * 4
    return found


def _peeled(table: Table) -> tuple[list[np.ndarray], np.ndarray]:
    """The digests of each row's subtracted table, and whether all were recovered."""
    rows, digests = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    while True:
        counts, keys, checks = table
        row, cell = np.nonzero((np.abs(counts) == 1) & (checks == _check(keys)))
        if not len(row):
            break
        # A digest may stand alone in several of its cells.
        order = np.lexsort((keys[row, cell], row))
        row, cell = row[order], cell[order]
        key, sign = keys[row, cell], counts[row, cell]
        first = np.concatenate(([True], (row[1:] != row[:-1]) | (key[1:] != key[:-1])))
        row, key, sign = row[first], key[first], sign[first]
        _add(table, row, key, -sign)
        rows.append(row)
        digests.append(key)
    row, key = np.concatenate(rows), np.concatenate(digests)
    order = np.lexsort((key, row))
    cuts = np.searchsorted(row[order], np.arange(1, len(table[0])))
    return np.split(key[order], cuts), ~(table[0].any(axis=1) | table[1].any(axis=1))
