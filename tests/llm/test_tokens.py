"""Token ids and word pieces against their plain definitions."""

from __future__ import annotations

import base64
import json
import os
import random

import tiktoken

from chartlake.llm import byte_bpe, word_pieces

SCHEMA = "doc_id long, text string"
# Made-up texts, among them long pieces without any break.
TEXTS = [None, "", " ", "Hello world's  end \n\n x", "don't", "éà 日本語 🙂🙂", "a" * 3000, "ab" * 700 + " " * 500, "\x1c\x85 x",
         "x²½ 12345 $$$%%", "<|endoftext|>", "Zwölf Boxkämpfer jagen Viktor"]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts():
    rng = random.Random(2)
    letters = "etaoin shrdlu\né0_-ABC'"
    return TEXTS + ["".join(rng.choices(letters, k=rng.randrange(400))) for _ in range(200)]


def test_token_ids_equal_those_of_the_common_library_and_decode_to_the_text(spark):
    with open(_path("byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    library = tiktoken.Encoding("ranks", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = _texts()
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 2)]
    docs = spark.createDataFrame(rows, SCHEMA + ", token_ids int")
    path = _path("byte_bpe_50k.tiktoken")
    got = {r[0]: (r[1], bytes(r[2])) for r in byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(texts):
        assert got[i] == (library.encode_ordinary(text or ""), (text or "").encode()), text


def test_encoding_an_empty_table(spark):
    assert byte_bpe.encode(spark.createDataFrame([], SCHEMA), _path("byte_bpe_50k.tiktoken")).collect() == []


def greedy(word: str, pieces: set[tuple[str, bool]]) -> int:
    """Pieces of a word in byte characters, each the longest that fits."""
    count = at = 0
    while at < len(word):
        at = next(end for end in range(len(word), at, -1) if (word[at:end], end == len(word)) in pieces)
        count += 1
    return count


def test_piece_counts_equal_greedy_cutting(spark):
    with open(_path("word_bpe_49k.json"), encoding="utf-8") as file:
        names = json.load(file)["model"]["vocab"]
    pieces = {(n.removesuffix("</w>"), n.endswith("</w>")) for n in names}
    character = {b: c for c, b in word_pieces.byte_characters().items()}
    counter = word_pieces.PieceCounter(list(names))
    rng = random.Random(4)
    words = ["the", "running", "x", "é", "日本", "aaaaaaaaaaaaaaaaaaaab"]
    words += ["".join(rng.choices("etaoinshrdluing", k=rng.randrange(1, 25))) for _ in range(2000)]
    for word in words:
        assert counter.word(word.encode()) == greedy("".join(character[b] for b in word.encode()), pieces), word
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "The the THE"), (3, "The the THE")], SCHEMA)
    assert sorted(map(tuple, word_pieces.token_counts(docs, _path("word_bpe_49k.json")).collect())) == [
        (1, 0, 0), (2, 0, 0), (3, 3, 3), (3, 3, 3)]
