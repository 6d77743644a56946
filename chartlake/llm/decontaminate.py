"""Documents that contain benchmark items.

The search compares *windows* of a document with windows of each item:

1. Windows are 8 words long for items of up to 30 words and 16 words long for
   longer items.  Documents are cut at every fourth word and items at every word, so
   any unchanged stretch of a window's length plus three words has windows that line
   up.  A copy with a changed word inside or at the edge still has such a stretch.
2. Each window gets a 64-bit SimHash of its word pairs.
3. Fingerprints are looked up by four blocks of 16 bits.  Two fingerprints at a
   Hamming distance of ``RADIUS`` = 3 or less agree in at least one block, so
   the lookup misses none of them.
4. A hit fixes where the item would lie in the document.  There, the shingles of
   the item and of an equally long stretch of the document are compared
   exactly.  A shingle weighs as many characters as its words have.

Shorter items are found by their exact sequence of words: every stretch of their length is looked up by its hash.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.staging import broadcast_if_small, staged

#: Window lengths in words, the item length from which the second is used, and the step between a document's windows.
SHORT, LONG, LONG_FROM, STEP = 8, 16, 31, 4
#: Items with fewer words have no window that is sure to line up; they are searched for word by word.
MIN_WORDS = SHORT + STEP - 1
#: Hamming distance up to which every fingerprint is found: one less than there are blocks.
BLOCKS = 4
RADIUS = BLOCKS - 1


def leaked_items(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, item_id, similarity, word_start`` for each item that a document contains.

    ``docs (doc_id, text)`` and ``items (item_id, text)`` may have further columns.  Words are
    runs of letters and digits in lower case.  ``similarity`` is the weighted Jaccard similarity
    of the sets of shingles of ``words`` words, at least ``percent`` / 100; ``word_start`` counts
    from 0 and tells the best (then the first) place.  Items of fewer than ``MIN_WORDS`` words count only if all their words
    follow each other, and those of fewer than ``words`` are too short to tell a leak from a common phrase.
    Documents without an item have no row, nor have those without an id.  NULL and empty texts match nothing.  Repeated rows give one result.
    """
    every = items.select("item_id", _words("text").alias("item")).distinct()
    tokens, short = every.where(F.size("item") >= MIN_WORDS), every.where(F.size("item").between(words, MIN_WORDS - 1))
    index = staged(_item_windows(tokens), "item-windows")
    windows = _document_windows(docs)
    hits = (windows.join(broadcast_if_small(index), "block")
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("doc_id", "item_id", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("word_start"))
            .distinct())
    hits = staged(hits, "hits")
    found = (docs.select("doc_id", "text")
             .join(broadcast_if_small(hits), "doc_id").join(tokens, "item_id")
             .select("doc_id", "item_id", "word_start", "item",
                     F.slice(_words("text"), F.col("word_start") + 1, F.size("item")).alias("part"))
             .select("doc_id", "item_id", "word_start",
                     _similarity(_shingles("item", words), _shingles("part", words)).alias("similarity")))
    # Filtered after the aggregation: below it, the filter would compute every similarity again.
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", -F.col("word_start"))).alias("best"))
    leaks = best.where(F.col("best.similarity") >= percent / 100).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("word_start"))
    lengths = [n for (n,) in short.select(F.size("item")).distinct().collect()]
    return leaks.unionByName(_exact_places(docs, short, lengths)) if lengths else leaks


def _exact_places(docs: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """The first place of each item whose words follow each other in a document.  ``lengths`` are those of the items."""
    def stretches(n: int) -> Column:
        starts = F.when(F.size("words") >= n, F.sequence(F.lit(0), F.greatest(F.size("words") - n, F.lit(0)))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.struct(at.alias("word_start"), F.xxhash64(F.slice("words", at + 1, n)).alias("hash"), F.lit(n).alias("n")))

    index = staged(items.select("item_id", "item", F.xxhash64("item").alias("hash"), F.size("item").alias("n")), "short-items")
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", _words("text").alias("words"))
    found = texts.select("doc_id", F.inline(F.concat(*map(stretches, lengths)))).join(broadcast_if_small(index), ["hash", "n"])
    return found.groupBy("doc_id", "item_id").agg(F.min("word_start").alias("word_start")).select(
        "doc_id", "item_id", F.lit(1.0).alias("similarity"), "word_start")


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _with_pairs(table: DataFrame, words: Column, *keep: str) -> DataFrame:
    """``pairs``: a hash for each word with its successor."""
    # One step at a time: an expression used twice in one step would be computed twice.
    hashes = table.select(*keep, words.alias("words")).select(
        *keep, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    after = F.slice("hashes", 2, F.greatest(F.size("hashes"), F.lit(1)))
    return hashes.select(*keep, F.zip_with("hashes", after, lambda a, b: F.xxhash64(a, b)).alias("pairs"))


def _cut(pairs: str, starts: Column) -> Column:
    """One row for each window start, with the pairs of the longest window."""
    return F.explode(F.transform(starts, lambda at: F.struct(
        at.alias("at"), F.slice(pairs, at + 1, LONG - 1).alias("pairs"))))


def _with_simhashes(windows: DataFrame, *keep: str) -> DataFrame:
    """The 64-bit SimHashes ``short`` and ``long`` of each window in ``pairs``; NULL if the text ends first.

    A bit of a SimHash is set if most pairs have it set.  The pairs of a window number 7 or 15, so
    that is the highest bit of their count.  Carry-save adders count all 64 bits side by side: each
    turns three numbers into one of the same weight and one of twice the weight.
    """
    table = windows.select(*keep, *[F.get("pairs", F.lit(i)).alias(f"n{i}") for i in range(LONG - 1)])
    names, columns = [f"n{i}" for i in range(LONG - 1)], []
    while len(names) > 1:
        carries, total = [], names[0]
        for a, b in zip(names[1::2], names[2::2]):
            carry, added = f"c{len(columns)}", f"s{len(columns)}"
            columns.append(carry)
            table = table.withColumns({carry: _majority(total, a, b), added: _parity(total, a, b)})
            carries.append(carry)
            total = added
        names = carries
    # The first three adders took the first seven pairs.
    return table.select(*keep, _majority(*columns[:3]).alias("short"), F.col(names[0]).alias("long"))


def _majority(a: str, b: str, c: str) -> Column:
    a, b, c = F.col(a), F.col(b), F.col(c)
    return a.bitwiseAND(b).bitwiseOR(c.bitwiseAND(a.bitwiseOR(b)))


def _parity(a: str, b: str, c: str) -> Column:
    return F.col(a).bitwiseXOR(F.col(b)).bitwiseXOR(F.col(c))


def _blocks(window: int, fingerprint: str) -> list[Column]:
    """The keys a fingerprint is found by: window length, block number and 16 bits."""
    return [F.shiftrightunsigned(fingerprint, 16 * b).bitwiseAND(F.lit(0xFFFF)) + F.lit((window * BLOCKS + b) << 16)
            for b in range(BLOCKS)]


def _document_windows(docs: DataFrame) -> DataFrame:
    """``doc_id, at, print, block``: each window of either length under each of its blocks."""
    last = F.size("pairs") - SHORT
    starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(STEP)))
    cut = _with_pairs(docs, _words("text"), "doc_id").select("doc_id", _cut("pairs", starts).alias("w"))
    prints = _with_simhashes(cut.select("doc_id", "w.at", "w.pairs"), "doc_id", "at")
    entries = [F.struct(F.col(name).alias("print"), key.alias("block"))
               for name, length in (("short", SHORT), ("long", LONG)) for key in _blocks(length, name)]
    return prints.select("doc_id", "at", F.inline(F.array(*entries))).where("block IS NOT NULL")


def _item_windows(tokens: DataFrame) -> DataFrame:
    """``item_id, offset, item_print, block`` for every window of the items."""
    pairs = _with_pairs(tokens.withColumn("n", F.size("item")), F.col("item"), "item_id", "n")
    cut = pairs.select("item_id", "n", _cut("pairs", F.sequence(F.lit(0), F.col("n") - SHORT)).alias("w"))
    prints = _with_simhashes(cut.select("item_id", "n", F.col("w.at").alias("offset"), "w.pairs"),
                             "item_id", "n", "offset")
    sized = [prints.where(fits & (F.col("offset") + length <= F.col("n")))
             .select("item_id", "offset", F.col(name).alias("item_print"), F.explode(F.array(*_blocks(length, name))).alias("block"))
             for name, length, fits in (("short", SHORT, F.col("n") < LONG_FROM), ("long", LONG, F.col("n") >= LONG_FROM))]
    return sized[0].union(sized[1])


def _shingles(words: str, size: int) -> Column:
    """Distinct shingles as (hash, number of characters)."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.struct(
        F.xxhash64(F.slice(words, i, size)).alias("hash"),
        F.length(F.array_join(F.slice(words, i, size), "")).alias("weight"))))


def _similarity(a: Column, b: Column) -> Column:
    def weight(shingles: Column) -> Column:
        return F.aggregate(shingles, F.lit(0), lambda total, s: total + s["weight"])

    both = weight(F.array_intersect(a, b))
    return both / (weight(a) + weight(b) - both)
