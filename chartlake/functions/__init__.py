"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from chartlake.functions.columns import (
    PRICE_TIERS,
    RELEASE_CATEGORIES,
    days_since_release,
    market_from_url,
    micros,
    normalise_text,
    parse_timestamp,
    price_tier,
    release_category,
    strict_date,
    timestamp_literal,
    trim_spaces,
    week_start,
)

__all__ = [
    "PRICE_TIERS",
    "RELEASE_CATEGORIES",
    "days_since_release",
    "market_from_url",
    "micros",
    "normalise_text",
    "parse_timestamp",
    "price_tier",
    "release_category",
    "strict_date",
    "timestamp_literal",
    "trim_spaces",
    "week_start",
]
