"""Scalar column expressions for cleaning and classifying chart rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price tiers and release categories, in the order the dashboard lists them.
PRICE_TIERS = ("free", "standard", "premium")
RELEASE_CATEGORIES = ("new_release", "recent", "catalogue")

# Tier and age thresholds: a price of exactly 1.29 is premium; 30 days old is
# still a new release and 365 days still recent.
PREMIUM_PRICE = 1.29
NEW_RELEASE_DAYS = 30
RECENT_DAYS = 365

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove ASCII spaces (and only those) at both ends."""
    return F.trim(_col(c))


def normalise_text(c: Column | str) -> Column:
    """Trim Unicode white space at both ends and lower-case under Unicode rules."""
    return F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))


def market_from_url(url: Column | str) -> Column:
    """The market code: the 4th '/'-separated segment of a feed URL
    (``us`` in ``https://host/us/topsongs/json``); NULL when there is none."""
    return F.try_element_at(F.split(_col(url), "/"), F.lit(4))


def parse_timestamp(c: Column | str) -> Column:
    """ISO-8601 text without zone (``T`` or space, fraction optional) as TIMESTAMP_NTZ."""
    return _col(c).cast("timestamp_ntz")


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))


def timestamp_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal for a naive ``datetime``, built from its ISO
    text so that neither the Python nor the session time zone shifts it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def strict_date(c: Column | str) -> Column:
    """A date only when the text is exactly a valid ``yyyy-MM-dd`` calendar date.

    ``''``, ``2019``, ``2021-7-4``, ``2023-02-30`` and ``unknown`` give NULL
    rather than an error or a guessed date.
    """
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def days_since_release(release_date: Column | str, as_of: Column | str) -> Column:
    """Calendar days from the release date to the date of ``as_of``.

    NULL when the release date does not parse; negative for pre-releases.
    Ages are taken from the extraction time, never from today's date.
    """
    return F.datediff(_col(as_of).cast("date"), strict_date(release_date))


def release_category(days: Column | str) -> Column:
    """``new_release`` up to 30 days (pre-releases included), ``recent`` up to
    365 days, otherwise ``catalogue`` (unknown ages included)."""
    days = _col(days)
    return (
        F.when(days <= NEW_RELEASE_DAYS, F.lit("new_release"))
        .when(days <= RECENT_DAYS, F.lit("recent"))
        .otherwise(F.lit("catalogue"))
    )


def price_tier(price: Column | str) -> Column:
    """``free`` at 0, ``standard`` below 1.29, otherwise ``premium``.

    A NULL price falls through to ``premium`` and a negative one is
    ``standard``, as in the published models.
    """
    price = _col(price)
    return (
        F.when(price == 0, F.lit("free"))
        .when(price < PREMIUM_PRICE, F.lit("standard"))
        .otherwise(F.lit("premium"))
    )


def week_start(ts: Column | str) -> Column:
    """The Monday on or before the date of ``ts``."""
    return F.trunc(_col(ts).cast("date"), "week")
