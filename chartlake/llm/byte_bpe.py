"""Byte-level BPE: token ids of texts, and the bytes of token ids.

A text is split by a pattern, and the bytes of each piece are merged pair by
pair: always the leftmost pair of lowest rank, until no pair has a rank.  Pieces of
similar length are merged together, as the rows of a padded matrix.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of the rank files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of text that are split before their new pieces are encoded.
CHUNK_CHARS = 500_000
#: Texts whose tokens are returned together.
ROWS = 500
#: Encoded pieces that a task keeps.
KEPT_PIECES = 100_000
#: Pieces of more bytes are merged one by one with a heap: a matrix row takes the square of its length.
MATRIX_BYTES = 256
#: Cells of one matrix; more pieces of a length are merged in turn.
MATRIX_CELLS = 250_000

_NONE = np.iinfo(np.int32).max


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, token_ids`` for every row of ``docs (doc_id, text)``, without special tokens.

    NULL and empty texts have no tokens.  Repeated rows stay, other columns are ignored.
    ``ranks_path`` names a rank file (base64 token and rank on each line) on the driver.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(_read(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                ids = encoder.encode(text.as_py() or "" for text in part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _lists(ids)], ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, token_ids array<int>")


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, token_ids, content`` for every row of ``tokens (doc_id, token_ids)``;
    ``content`` is binary, and empty for NULL or empty ``token_ids``."""
    ranks = tokens.sparkSession.sparkContext.broadcast(_read(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks.value)
        for batch in batches:
            content = [b"".join(vocabulary[row.values.to_numpy()].tolist()) if row.is_valid else b""
                       for row in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("token_ids"), pa.array(content, pa.binary())],
                                             ["doc_id", "token_ids", "content"])

    return tokens.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, token_ids array<int>, content binary")


def _read(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _vocabulary(ranks: dict[bytes, int]) -> np.ndarray:
    tokens = np.empty(max(ranks.values()) + 1, object)
    tokens[list(ranks.values())] = list(ranks)
    return tokens


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*rows, np.empty(0, np.int32)]))


class PairTable:
    """Rank of a pair of tokens, found by open hashing over numpy arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {ranks[token[:i]] << 32 | ranks[token[i:]]: rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.bits = max(len(pairs) * 4, 2).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, _NONE, np.int32)
        keys, values = np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs))
        slots, self.probes = self._slots(keys), 0
        while len(keys):
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) % len(self.keys)
            self.probes += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs; ``_NONE`` where there is none or a side is padding (-1)."""
        keys = left.astype(np.int64) << 32 | right
        slots, found = self._slots(keys), np.full(keys.shape, _NONE, np.int32)
        for _ in range(self.probes):
            np.copyto(found, self.ranks[slots], where=self.keys[slots] == keys)
            slots = (slots + 1) % len(self.keys)
        found[(left < 0) | (right < 0)] = _NONE
        return found


class Encoder:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.pairs = ranks, PairTable(ranks)
        self.singles = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        done, waiting, chars = [], [], 0
        for text in texts:
            waiting.append(self.split(text))
            chars += len(text)
            if chars >= CHUNK_CHARS:
                done += self._encode_split(waiting)
                waiting, chars = [], 0
        return done + self._encode_split(waiting)

    def _encode_split(self, texts: list[list[str]]) -> list[np.ndarray]:
        if len(self.known) > KEPT_PIECES:
            self.known = {}
        new = [piece for piece in set().union(*texts) if piece not in self.known]
        # Kept as bytes: an array object for each piece would take several times the memory.
        self.known.update(zip(new, [ids.tobytes() for ids in self.merge([piece.encode("utf-8") for piece in new])]))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32) for pieces in texts]

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece."""
        ids: list[np.ndarray] = [None] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                ids[i] = np.array([self.ranks[piece]], np.int32)
            elif len(piece) > MATRIX_BYTES:
                ids[i] = self._merge_long(piece)
            else:
                buckets.setdefault((len(piece) - 1).bit_length(), []).append(i)
        for bits, bucket in buckets.items():
            size = max(MATRIX_CELLS >> bits, 1)
            for start in range(0, len(bucket), size):
                self._merge_bucket(pieces, bucket[start : start + size], ids)
        return ids

    def _merge_bucket(self, pieces: list[bytes], rows: list[int], ids: list[np.ndarray]) -> None:
        """Sets ``ids`` of the pieces at ``rows``, which are of similar length."""
        width = max(len(pieces[i]) for i in rows)
        padded = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in rows), np.uint8).reshape(-1, width)
        lengths = np.array([len(pieces[i]) for i in rows])
        matrix = np.where(np.arange(width) < lengths[:, None], self.singles[padded], np.int32(-1))
        for i, merged in zip(rows, self._merge_rows(matrix)):
            ids[i] = merged

    def _merge_rows(self, ids: np.ndarray) -> list[np.ndarray]:
        """Each round merges one pair of every row, closes the gap and sets finished rows aside."""
        done: list[np.ndarray] = [None] * len(ids)
        rows, ranks = np.arange(len(ids)), self.pairs(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), _NONE)
            over = best == _NONE
            for row, tokens in zip(rows[over].tolist(), ids[over]):
                done[row] = tokens[tokens >= 0]
            rows, ids, ranks, at, best = rows[~over], ids[~over], ranks[~over], at[~over], best[~over]
            if not len(rows):
                break
            each, column = np.arange(len(rows)), np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, column + (column > at[:, None]), axis=1)
            ids[each, at] = best
            ranks = np.take_along_axis(ranks, column[:-1] + (column[:-1] >= at[:, None]), axis=1)
            left, right = at > 0, at < ids.shape[1] - 1
            ranks[each[left], at[left] - 1] = self.pairs(ids[each[left], at[left] - 1], best[left])
            ranks[each[right], at[right]] = self.pairs(best[right], ids[each[right], at[right] + 1])
        return done

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, with its pairs in a heap."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                pair = parts[i] + parts[after[i]]
                if pair in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], i, pair))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= len(parts) or len(parts[i]) + len(parts[j]) != len(pair):
                continue
            parts[i], parts[j], after[i] = pair, None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return np.array([self.ranks[part] for part in parts if part is not None], np.int32)
