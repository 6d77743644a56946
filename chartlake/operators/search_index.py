"""The track search answered from an index of three-letter strings.

A regular expression that must contain some text can only match songs with all of that text's trigrams.  The index
lists the songs of every trigram, so only those few are tested, however often they charted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.operators.dashboard import search_tracks, track_list
from chartlake.sources.buckets import BUCKETS, BucketStore

SONG = ("track_name", "artist_name", "track_genre")
_SONGS = schemas.struct(("song", schemas.L), *[(c, schemas.S) for c in SONG])
_GRAMS = schemas.struct(("gram", schemas.S), ("song", schemas.L))
#: Letters that the search takes for each other: capitals, and the four others that count as an ASCII letter.
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZKſİı", "abcdefghijklmnopqrstuvwxyzksii"


def build_search_index(fact: DataFrame, target: str, buckets: int = BUCKETS) -> None:
    """Writes the index of the distinct songs in ``fact`` to the store under ``target``."""
    store = BucketStore(fact.sparkSession, target, buckets)
    every = range(store.buckets)
    songs = store.write("songs", fact.select(*SONG).distinct().select(F.xxhash64(*SONG).alias("song"), *SONG), ["song"], every)
    texts = songs.select("song", F.explode(F.array(*SONG)).alias("text")).select("song", F.translate("text", *_LETTERS).alias("text"))
    grams = F.transform(F.sequence(F.lit(1), F.char_length("text") - 2), lambda i: F.substring("text", i, F.lit(3)))
    store.write("grams", texts.where(F.char_length("text") >= 3).select(F.explode(grams).alias("gram"), "song").distinct(), ["gram"], every)
    store.publish()


def indexed_search(fact: DataFrame, target: str, pattern: str) -> DataFrame:
    """What :func:`search_tracks` returns for ``pattern``, by the index under ``target`` that was built from ``fact``.

    A pattern that can match without any certain trigram is tested on all rows.
    """
    ways = required_trigrams(pattern)
    if ways is None:
        return search_tracks(fact, pattern)
    store = BucketStore(fact.sparkSession, target)
    needed = sorted(set().union(*ways))
    where = fact.sparkSession.createDataFrame([(g,) for g in needed], "gram string").select(store.bucket("gram")).distinct()
    postings = store.read("grams", _GRAMS, [b for (b,) in where.collect()]).where(F.col("gram").isin(needed))
    held = postings.groupBy("song").agg(F.collect_set("gram").alias("grams"))  # at most as many as the pattern has
    fitting = reduce(lambda a, b: a | b, [F.size(F.array_intersect("grams", F.array(*map(F.lit, sorted(way))))) == len(way) for way in ways])
    candidates = store.read("songs", _SONGS).join(held.where(fitting).select("song"), "song", "left_semi")
    hits = search_tracks(candidates, pattern).select(*[F.col(c).alias(f"hit_{c}") for c in SONG]).distinct()
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"hit_{c}")) for c in SONG])
    return track_list(fact.join(hits, same, "left_semi"))


def required_trigrams(pattern: str) -> list[set[str]] | None:
    """For each alternative of a regular expression, trigrams that every match contains; None if one has none.

    Only plain characters outside of groups and classes count, and none that may be left out.  Patterns with flags or
    with escapes for characters by name or number give None.
    """
    ways, run, runs, depth, i = [], "", [], 0, 0
    while i < len(pattern):
        char, i = pattern[i], i + 1
        literal = ""
        if char == "\\":
            escaped, i = pattern[i : i + 1], i + 1
            if escaped.isalnum() and escaped not in "dDwWsSbB" or not escaped:
                return None
            literal = "" if escaped.isalnum() else escaped
        elif char == "[":
            end = pattern.find("]", i + 1)
            if end < 0 or "[" in pattern[i:end] or "\\" in pattern[i:end] or "&&" in pattern[i:end]:
                return None
            i = end + 1
        elif char in "()":
            if pattern[i : i + 1] == "?" and char == "(":
                return None
            depth += 1 if char == "(" else -1
        elif char == "|" and not depth:
            ways.append([*runs, run])
            run, runs = "", []
            continue
        elif char in "?*{":  # what stands before may be missing
            run = run[:-1]
            i = pattern.find("}", i) + 1 if char == "{" else i
            if not i:
                return None
        elif char not in "+.^$|":
            literal = char
        literal = literal.translate(str.maketrans(*_LETTERS))
        if literal.isascii() and literal and not depth:
            run += literal
        else:
            runs.append(run)
            run = ""
    ways.append([*runs, run])
    grams = [{text[i : i + 3] for text in way for i in range(len(text) - 2)} for way in ways]
    return grams if all(grams) else None
