"""Landed chart-feed documents: parse, validate and flatten.

A feed document is the JSON text of one market's top-song chart, fetched in
an extraction run that visits several markets one after another.  Parsing
happens once per document, inside the scan's tasks:

* The fast path is ``from_json`` with a schema pruned to the fields we read,
  so the JSON tokenizer skips images, links and the rest.
* A document that ``from_json`` flags as malformed, or whose ``feed.entry``
  is not an array, is re-read as a VARIANT.  That exact reading tells
  invalid JSON from a missing array from an entry with a wrongly typed
  object, and extracts the entries of documents that are still valid.
  Such documents are rare, so the second parse costs almost nothing.

Both paths produce the same normalised ``array<struct>`` of entries, so the
rest of the plan does not care which path a document took.

Runs are validated as a whole: a run with any invalid document loads
nothing.  Documents that landed more than once are collapsed by an
aggregation with map-side partial merging; run validity and "first entry
per key in (feed_order, position)" are then window functions partitioned
by ``run_id`` that share one hash shuffle.  A run holds at most tens of
markets times fifty entries, so no partition can grow with a hot artist,
track or copied document.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions import market_from_url, parse_timestamp

# Reasons a document aborts its run, in the order they are tested.
REASONS = ("unparseable", "no_entry_array", "missing_required", "bad_price")

# The fields read from each entry of ``feed.entry``.  ``attributes`` objects
# are maps so that a missing key (an error) can be told from a null value.
_FEED_DDL = (
    "feed struct<entry: array<struct<"
    "id: struct<attributes: map<string,string>>, "
    "`im:name`: struct<label: string>, "
    "`im:artist`: struct<label: string>, "
    "`im:collection`: struct<`im:name`: struct<label: string>>, "
    "category: struct<attributes: map<string,string>>, "
    "`im:price`: struct<attributes: struct<amount: variant>>, "
    "`im:releaseDate`: struct<label: string>"
    ">>>, _corrupt_record string"
)

# A price amount is accepted when absent, null, empty or a plain decimal: an
# optional sign and digits, with at most one point before, between or after them.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# Options of a strict JSON reader.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _normalised_entry(
    track_id: Column,
    track_name: Column,
    artist_name: Column,
    album_name: Column,
    genre: Column,
    release_label: Column,
    amount: Column,
    required_ok: Column,
) -> Column:
    bad_price = amount.isNotNull() & (amount != "") & ~amount.rlike(_DECIMAL)
    return F.struct(
        track_id.alias("track_id"),
        track_name.alias("track_name"),
        artist_name.alias("artist_name"),
        album_name.alias("album_name"),
        genre.alias("genre"),
        release_label.alias("release_label"),
        amount.alias("amount"),
        F.coalesce(required_ok, F.lit(False)).alias("required_ok"),
        F.coalesce(bad_price, F.lit(False)).alias("bad_price"),
    )


def _entry_from_struct(e: Column) -> Column:
    id_attrs = e["id"]["attributes"]
    cat_attrs = e["category"]["attributes"]
    required_ok = (
        F.map_contains_key(id_attrs, "im:id")
        & e["im:name"].isNotNull()
        & e["im:artist"].isNotNull()
        & F.map_contains_key(cat_attrs, "label")
    )
    return _normalised_entry(
        F.try_element_at(id_attrs, F.lit("im:id")),
        e["im:name"]["label"],
        e["im:artist"]["label"],
        e["im:collection"]["im:name"]["label"],
        F.try_element_at(cat_attrs, F.lit("label")),
        e["im:releaseDate"]["label"],
        # A price written as a JSON number keeps its digits; as a string field it could turn into exponent form.
        F.try_variant_get(e["im:price"]["attributes"]["amount"], "$", "string"),
        required_ok,
    )


def _entry_from_variant(v: Column) -> Column:
    def obj(path: str) -> Column:
        return F.try_variant_get(v, path, "map<string,variant>")

    def text(path: str) -> Column:
        return F.try_variant_get(v, path, "string")

    id_attrs = obj("$.id.attributes")
    cat_attrs = obj("$.category.attributes")
    required_ok = (
        F.map_contains_key(id_attrs, "im:id")
        & obj("$['im:name']").isNotNull()
        & obj("$['im:artist']").isNotNull()
        & F.map_contains_key(cat_attrs, "label")
    )
    return _normalised_entry(
        text("$.id.attributes['im:id']"),
        text("$['im:name'].label"),
        text("$['im:artist'].label"),
        text("$['im:collection']['im:name'].label"),
        text("$.category.attributes.label"),
        text("$['im:releaseDate'].label"),
        text("$['im:price'].attributes.amount"),
        required_ok,
    )


def union_market_feeds(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack per-market document frames in list order (``us`` first, then
    ``gb``, then the rest): ``feed_order`` becomes the frame's position in
    the list, which is the order the first-seen rules follow."""
    stacked = None
    for order, frame in enumerate(frames):
        frame = frame.withColumn("feed_order", F.lit(order))
        stacked = frame if stacked is None else stacked.unionByName(frame)
    if stacked is None:
        raise ValueError("no feed frames given")
    return stacked


def feed_documents(feeds: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per landed document row with its parsed entries and verdict.

    Columns: doc_id, run_id, feed_order, source_url, chart_market,
    extracted_at (text), landed_at, entries (normalised array, NULL when the
    document has no entry array) and reason (NULL for a valid document).
    Columns named in ``keep`` follow.  Copies of a document are not removed here.
    """
    parsed = feeds.select(
        "doc_id", "run_id", "feed_order", "source_url", "extracted_at", "landed_at", "payload",
        F.from_json("payload", _FEED_DDL, {"columnNameOfCorruptRecord": "_corrupt_record", **_STRICT}).alias("j"),
        *[c for c in keep if c != "payload"],
    )
    fast_entries = F.col("j")["feed"]["entry"]
    suspect = F.col("j")["_corrupt_record"].isNotNull() | fast_entries.isNull()
    exact = F.try_parse_json("payload")
    # The parsers stop after the first JSON value.  Followed by a second array
    # element, a payload makes an array of two only if it is one whole value.
    whole = F.coalesce(F.json_array_length(F.concat(F.lit("["), "payload", F.lit(",0]"))) == 2, F.lit(False))
    entries = F.when(whole & ~suspect, F.transform(fast_entries, _entry_from_struct)).when(
        whole, F.transform(F.try_variant_get(exact, "$.feed.entry", "array<variant>"), _entry_from_variant)
    )
    docs = parsed.select(
        "doc_id", "run_id", "feed_order", "source_url",
        market_from_url("source_url").alias("chart_market"),
        "extracted_at", "landed_at",
        entries.alias("entries"),
        (whole & (~suspect | exact.isNotNull())).alias("parses"),
        *keep,
    )
    reason = (
        F.when(~F.col("parses"), F.lit("unparseable"))
        .when(F.col("entries").isNull(), F.lit("no_entry_array"))
        .when(F.exists("entries", lambda e: ~e["required_ok"]), F.lit("missing_required"))
        .when(F.exists("entries", lambda e: e["bad_price"]), F.lit("bad_price"))
    )
    return docs.withColumn("reason", reason).drop("parses")


def read_chart_feeds(feeds: DataFrame) -> DataFrame:
    """One row per distinct document: ids, market, typed fetch time, landing
    time and the number of entries (NULL when there is no entry array)."""
    docs = feed_documents(feeds).select(
        "doc_id", "run_id", "feed_order", "chart_market",
        parse_timestamp("extracted_at").alias("extracted_at"),
        "landed_at",
        F.when(F.col("entries").isNotNull(), F.size("entries")).alias("entry_count"),
    )
    # Copies of a document are identical rows; they are removed after the
    # payload has been reduced to a few narrow columns.
    return docs.dropDuplicates(["doc_id"])


def validate_chart_feeds(feeds: DataFrame) -> DataFrame:
    """Documents that abort their run, each with the first failing reason."""
    # Copies are removed first: a filter on ``reason`` placed directly on
    # the parse would be pushed below it and inline the whole JSON parse a
    # second time; above the per-document aggregate it stays put.
    docs = feed_documents(feeds).select("doc_id", "run_id", "reason").dropDuplicates(["doc_id"])
    return docs.where(F.col("reason").isNotNull())


def valid_documents(docs: DataFrame) -> DataFrame:
    """Distinct documents of runs in which every document is valid.

    ``docs`` is the output of :func:`feed_documents` (or a stored copy of
    it).  Copies of a document are collapsed first by an aggregation on
    (run_id, doc_id) whose map-side partial step merges copies inside each
    task, so even a document landed a huge number of times reaches one
    reducer only once per task.  Run validity is then a window partitioned
    by ``run_id``, and the first-seen windows that follow reuse that
    partitioning.
    """
    return _distinct_documents(docs).where(~F.col("run_invalid")).drop("run_invalid", "reason")


def _distinct_documents(docs: DataFrame) -> DataFrame:
    keep = [c for c in docs.columns if c not in ("run_id", "doc_id")]
    distinct_docs = docs.groupBy("run_id", "doc_id").agg(*[F.first(c).alias(c) for c in keep])
    return distinct_docs.withColumn("run_invalid", F.max(F.col("reason").isNotNull()).over(Window.partitionBy("run_id")))


def rejected_entries(feeds: DataFrame) -> DataFrame:
    """The entries of every run that has an invalid document, with their own verdict.

    Columns as :func:`feed_entries`, and ``reason``: NULL for an entry that is usable by itself.
    A document without readable entries gives one row with a NULL ``position``
    and the document's reason.
    """
    docs = _distinct_documents(feed_documents(feeds).select(*ENTRY_SOURCE)).where("run_invalid")
    whole = F.col("reason").isin("unparseable", "no_entry_array")
    rows = docs.select(
        "doc_id", "run_id", "feed_order", "chart_market", "extracted_at", F.when(whole, F.col("reason")).alias("whole"),
        F.posexplode_outer(F.when(~F.coalesce(whole, F.lit(False)), F.col("entries"))).alias("position", "e"),
    ).where("position IS NOT NULL OR whole IS NOT NULL")
    reason = F.coalesce("whole", F.when(~F.col("e.required_ok"), "missing_required").when(F.col("e.bad_price"), "bad_price"))
    return rows.select(*_entry_fields(), reason.alias("reason"))


def feed_entries(feeds: DataFrame, keep_empty_documents: bool = False) -> DataFrame:
    """Every entry of every valid run, one row each, before deduplication.

    ``position`` is the 0-based index in ``feed.entry``.  Album and release
    date default to ``''`` and the price to 0.0; the release date keeps its
    first ten characters.  Names stay untrimmed.  With
    ``keep_empty_documents`` a document with an empty array gives one row
    whose ``position`` and entry fields are NULL.
    """
    return entries_of_valid_runs(feed_documents(feeds), keep_empty_documents)


def entries_of_valid_runs(docs: DataFrame, keep_empty_documents: bool = False) -> DataFrame:
    """:func:`feed_entries` over already parsed documents."""
    docs = valid_documents(docs.select(*ENTRY_SOURCE))
    explode = F.posexplode_outer if keep_empty_documents else F.posexplode
    rows = docs.select(
        "doc_id", "run_id", "feed_order", "chart_market", "extracted_at",
        explode("entries").alias("position", "e"),
    )
    return rows.select(*_entry_fields())


#: The columns of :func:`feed_documents` that a run's entries are made from.
ENTRY_SOURCE = ("doc_id", "run_id", "feed_order", "chart_market", "extracted_at", "entries", "reason")


def _entry_fields() -> list[str | Column]:
    """The columns of :func:`feed_entries` from a document's columns, ``position`` and the entry ``e``."""
    e = F.col("e")
    amount = e["amount"]
    return [
        "doc_id", "run_id", "feed_order", "position", "chart_market", "extracted_at",
        e["track_id"].alias("track_id"),
        e["track_name"].alias("track_name"),
        e["artist_name"].alias("artist_name"),
        F.coalesce(e["album_name"], F.lit("")).alias("album_name"),
        e["genre"].alias("genre"),
        F.substring(F.coalesce(e["release_label"], F.lit("")), 1, 10).alias("release_date"),
        F.coalesce(F.nullif(amount, F.lit("")).try_cast("double"), F.lit(0.0)).alias("price"),
    ]
