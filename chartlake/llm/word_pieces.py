"""Greedy word-piece token counts.

Each word is cut from the left into the longest pieces that a vocabulary has.  A
trie with failure links reads a word once: where no longer match is possible,
the link leads to the state after the pieces that are certain by then, and their
number was computed beforehand.  No piece is ever built.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words: contractions, runs of letters, single digits and runs of other signs.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Mark at the end of the pieces that end a word.
WORD_END = "</w>"
#: Words whose count a task keeps.
KEPT_WORDS = 500_000


def token_counts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every row of ``docs (doc_id, text)``.

    Texts are compared in lower case.  NULL and empty texts have no tokens.  Repeated rows
    stay, other columns are ignored.  ``vocabulary_path`` names a tokenizer's
    JSON file on the driver, with pieces in byte-level characters.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        pieces = docs.sparkSession.sparkContext.broadcast(list(json.load(file)["model"]["vocab"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, words = PieceCounter(pieces.value), regex.compile(PATTERN).findall
        for batch in batches:
            found = [count.text(words((text.as_py() or "").lower())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([f[i] for f in found], pa.int64()) for i in (0, 1))],
                ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def byte_characters() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary: printable bytes
    stand for themselves, the others follow from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PieceCounter:
    """The automaton.  Symbols are bytes; a word's last byte counts as a symbol of its own (byte + 256)."""

    def __init__(self, pieces: list[str]):
        byte = byte_characters()
        self.child: dict[int, int] = {}
        depth, parent, whole = [0], [(0, 0)], {0: False}
        for piece in pieces:
            text = piece.removesuffix(WORD_END) or piece
            if not all(c in byte for c in text):
                continue
            symbols = [byte[c] for c in text]
            if text != piece:
                symbols[-1] += 256
            node = 0
            for symbol in symbols:
                if (key := node << 9 | symbol) not in self.child:
                    self.child[key] = len(depth)
                    depth.append(depth[node] + 1)
                    parent.append((node, symbol))
                node = self.child[key]
            whole[node] = True
        self.link, self.popped = [-1] * len(depth), [0] * len(depth)
        for node in sorted(range(1, len(depth)), key=depth.__getitem__):
            if whole.get(node):
                self.link[node], self.popped[node] = 0, 1
                continue
            above, symbol = parent[node]
            state, popped = self.link[above], self.popped[above]
            while state >= 0 and (state << 9 | symbol) not in self.child:
                state, popped = self.link[state], popped + self.popped[state]
            if state >= 0:
                self.link[node], self.popped[node] = self.child[state << 9 | symbol], popped
        self.known: dict[str, int] = {}

    def text(self, words: list[str]) -> tuple[int, int]:
        """Number of words and of their pieces."""
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        for word in set(words):
            if word not in self.known:
                self.known[word] = self.word(word.encode("utf-8"))
        return len(words), sum(map(self.known.__getitem__, words))

    def word(self, word: bytes) -> int:
        """Number of pieces; 1 if the vocabulary can't make up the word."""
        state, count = 0, 0
        for symbol in (*word[:-1], word[-1] + 256):
            while (following := self.child.get(state << 9 | symbol)) is None:
                count += self.popped[state]
                state = self.link[state]
                if state < 0:
                    return 1
            state = following
        while state:
            count += self.popped[state]
            state = self.link[state]
            if state < 0:
                return 1
        return count
