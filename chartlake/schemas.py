"""Schemas of the stored tables, in column order.

Timestamps carry no zone (``TIMESTAMP_NTZ``): extraction times are UTC text
and load times come from the loading clock, and neither is shifted by the
session time zone.  Prices are ``DOUBLE``; a 32-bit float would put 1.29
below 1.29 and mislabel premium tracks.
"""

from pyspark.sql import types as T
from pyspark.sql.types import StructType

S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CHART_FEEDS = struct(
    ("doc_id", L), ("run_id", L), ("feed_order", I), ("source_url", S),
    ("extracted_at", S), ("landed_at", TS), ("payload", S),
)

RAW_TRACKS = struct(
    ("track_id", S), ("track_name", S), ("artist_name", S), ("album_name", S), ("genre", S),
    ("release_date", S), ("price", D), ("chart_market", S), ("extracted_at", S), ("loaded_at", TS),
)

RAW_ARTISTS = struct(
    ("artist_name", S), ("genre", S), ("chart_market", S), ("extracted_at", S), ("loaded_at", TS),
)

STG_TRACKS = struct(
    ("track_id", S), ("track_name", S), ("artist_name", S), ("album_name", S), ("genre", S),
    ("chart_market", S), ("price", D), ("release_date", S), ("price_tier", S),
    ("extracted_at", TS), ("loaded_at", TS),
)

STG_ARTISTS = struct(
    ("artist_name", S), ("genre", S), ("chart_market", S), ("extracted_at", TS), ("loaded_at", TS),
)

TRACK_FACTS = struct(
    ("track_id", S), ("track_name", S), ("artist_name", S), ("album_name", S), ("chart_market", S),
    ("track_genre", S), ("artist_genre", S), ("price", D), ("price_tier", S), ("release_date", S),
    ("chart_date", TS), ("days_since_release", I), ("release_category", S), ("loaded_at", TS),
)

ARTIST_FACTS = struct(
    ("artist_name", S), ("chart_market", S), ("genre", S), ("total_tracks_charted", L),
    ("genre_diversity", L), ("avg_track_price", D), ("earliest_release", S), ("latest_release", S),
    ("new_release_count", L), ("catalogue_count", L), ("last_seen_at", TS),
)

MART_CSV_LINES = struct(("file_id", L), ("file_name", S), ("line_no", I), ("line", S))

FACT_COLUMNS = TRACK_FACTS.fieldNames()
DIM_COLUMNS = ARTIST_FACTS.fieldNames()
