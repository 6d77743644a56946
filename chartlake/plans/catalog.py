"""The query catalogue: one function per query, each taking a session and
the folder holding the tables (``<name>.parquet`` each) and returning a
DataFrame.

Tables read here:

* ``chart_feeds``    landed feed documents (JSON payloads)
* ``raw_tracks``     raw track rows, many loads appended
* ``raw_artists``    raw artist rows, many loads appended
* ``track_facts``    published fact snapshots
* ``artist_facts``   published artist dimension snapshots
* ``mart_csv_lines`` CSV exports of the fact, one row per text line

Jobs that write tables put them in a folder of their own below
``spark.checkpoint.dir`` (see :func:`chartlake.session.job_dir`).  Loads
from feeds stamp rows with the landing time of the newest document, so a
rerun over the same input writes identical tables.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions import timestamp_literal
from chartlake.operators import artists, audits, changes, dashboard, ingest, models, quality, search_index
from chartlake.plans import incremental, jobs
from chartlake.session import job_dir
from chartlake.sources import csv as csv_source
from chartlake.sources import feeds as feed_source
from chartlake.sources.tables import materialize_view, read_table, replace_table, scan_table

# The dashboard selection the filter and search queries show by default.
DEFAULT_MARKET = "gb"
DEFAULT_GENRE = "Pop"
DEFAULT_SEARCH = r"über|\(live\)"


# Input tables are read with their declared schemas: extra columns in the
# files are ignored and a type change fails at the scan, not deep in a job.
INPUT_SCHEMAS = {
    "chart_feeds": schemas.CHART_FEEDS,
    "raw_tracks": schemas.RAW_TRACKS,
    "raw_artists": schemas.RAW_ARTISTS,
    "track_facts": schemas.TRACK_FACTS,
    "artist_facts": schemas.ARTIST_FACTS,
    "mart_csv_lines": schemas.MART_CSV_LINES,
}


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return scan_table(spark, root, name, INPUT_SCHEMAS[name])


def newest_landing(feeds: DataFrame) -> datetime:
    """The landing time of the newest document: the load time a run over
    these feeds records."""
    value = feeds.agg(F.max("landed_at")).first()[0]
    return value or datetime(1970, 1, 1)


# Dashboard over published facts: the given snapshots, or what a refresh has published in the folder ``marts``
# (see jobs.marts_dir).

def _fact(spark: SparkSession, root: str, marts: str | None) -> DataFrame:
    return read_table(spark, marts, "fct_track_performance") if marts else _t(spark, root, "track_facts")


def _dimension(spark: SparkSession, root: str, marts: str | None) -> DataFrame:
    return read_table(spark, marts, "dim_artists") if marts else _t(spark, root, "artist_facts")


def resolve_columns(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Fact snapshots with the dashboard's long column names, using short names where the long ones are missing."""
    return dashboard.resolve_columns(_fact(spark, root, marts))


def facet_values(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """(facet, value): sorted distinct non-NULL markets, genres and release categories, the filter options."""
    return dashboard.facet_values(_fact(spark, root, marts))


def filter_tracks(spark: SparkSession, root: str, market: str | None = DEFAULT_MARKET,
                  genre: str | None = DEFAULT_GENRE, release: str | None = dashboard.ALL, marts: str | None = None) -> DataFrame:
    """Fact rows matching the selected market, genre and release category (None means All)."""
    return dashboard.filter_tracks(_fact(spark, root, marts), market, genre, release)


def filter_artists(spark: SparkSession, root: str, market: str | None = DEFAULT_MARKET, marts: str | None = None) -> DataFrame:
    """Artist dimension rows of the selected market (None means All)."""
    return dashboard.filter_artists(_dimension(spark, root, marts), market)


def kpi_summary(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """One row of headline measures: rows, distinct track names and artists, genres, mean age, new releases."""
    return dashboard.kpi_summary(_fact(spark, root, marts))


def top_artists(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """The fifteen artists with most named track rows, smallest first as the bar chart draws them."""
    return dashboard.top_artists(_fact(spark, root, marts))


def genre_breakdown(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """The ten largest genres with their share of those ten."""
    return dashboard.genre_breakdown(_fact(spark, root, marts))


def market_genre_top(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """The twenty largest (market, genre) pairs overall."""
    return dashboard.market_genre_top(_fact(spark, root, marts))


def release_mix(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Named track rows per release category and market."""
    return dashboard.release_mix(_fact(spark, root, marts))


def price_tier_distribution(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Named track rows per price tier; empty tiers are absent."""
    return dashboard.price_tier_distribution(_fact(spark, root, marts))


def release_age_histogram(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Twenty-bin histogram of release ages with integer edges."""
    return dashboard.release_age_histogram(_fact(spark, root, marts))


def search_tracks(spark: SparkSession, root: str, pattern: str = DEFAULT_SEARCH, marts: str | None = None) -> DataFrame:
    """The track list filtered by a case-insensitive regular expression over track, artist and genre."""
    return dashboard.search_tracks(_fact(spark, root, marts), pattern)


def search_track_index(spark: SparkSession, root: str, pattern: str = "blue|love", marts: str | None = None) -> DataFrame:
    """The same search answered from a trigram index of the songs, which is built first."""
    fact, target = _fact(spark, root, marts), _new_dir(spark, "search_track_index", root)
    search_index.build_search_index(fact, target)
    return search_index.indexed_search(fact, target, pattern)


def track_list(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """The seven display columns of every fact row."""
    return dashboard.track_list(_fact(spark, root, marts))


def kpis_all_filters(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Headline measures for every market, genre and category selection (NULL meaning All) with rows."""
    return dashboard.kpis_all_filters(_fact(spark, root, marts))


def top_artists_by_market(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Per market, the fifteen artists with most named track rows, ranked 1 to 15."""
    return dashboard.top_artists_by_market(_fact(spark, root, marts))


def genre_share_by_market(spark: SparkSession, root: str, marts: str | None = None) -> DataFrame:
    """Per market, the ten largest genres and their share of those ten."""
    return dashboard.genre_share_by_market(_fact(spark, root, marts))


def dashboard_datasets(spark: SparkSession, root: str, market: str | None = dashboard.ALL,
                       genre: str | None = dashboard.ALL, release: str | None = dashboard.ALL,
                       pattern: str = "", marts: str | None = None) -> DataFrame:
    """Every dashboard dataset for one selection, as (dataset, row as JSON), in one job."""
    return jobs.dashboard_datasets(
        _fact(spark, root, marts), _dimension(spark, root, marts), market, genre, release, pattern
    )


# Published-fact audits.

def artist_summary(spark: SparkSession, root: str) -> DataFrame:
    """The artist dimension recomputed from all fact snapshots."""
    return models.artist_summary(_t(spark, root, "track_facts"))


def artist_genre_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per market: fact rows, rows without an artist match, rows whose two genres differ."""
    return audits.artist_genre_consistency(_t(spark, root, "track_facts"))


def duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    """Songs charted under several ids: normalised title and artist with two or more ids."""
    return audits.duplicate_titles(_t(spark, root, "track_facts"))


def track_chart_history(spark: SparkSession, root: str) -> DataFrame:
    """Per track and market: distinct chart days, appearances, first and last chart date."""
    return audits.track_chart_history(_t(spark, root, "track_facts"))


def weekly_market_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per market and Monday-based week: rows, distinct tracks and artists, new releases."""
    return audits.weekly_market_summary(_t(spark, root, "track_facts"))


def artist_market_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per artist: markets, rows, distinct tracks, first and last chart date."""
    return audits.artist_market_reach(_t(spark, root, "track_facts"))


def approx_unique_artists(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct artists per market."""
    return audits.approx_unique_artists(_t(spark, root, "track_facts"))


def approx_release_age_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 25th, 50th, 75th and 90th percentiles of release age per market."""
    return audits.approx_release_age_quantiles(_t(spark, root, "track_facts"))


def read_mart_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed fact rows parsed from landed CSV export lines, with file id and line number."""
    return csv_source.read_mart_csv_lines(_t(spark, root, "mart_csv_lines"))


# Raw-table audits and checks.

def padded_artist_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed artist names with two or more raw spellings (padding only) in one market."""
    return audits.padded_artist_collisions(_t(spark, root, "raw_artists"))


def raw_repeat_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table: rows, exact repeats, and rows loaded again under a later load time."""
    return audits.raw_repeat_audit(_t(spark, root, "raw_tracks"), _t(spark, root, "raw_artists"))


def release_date_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per market: raw rows with empty, unparseable, future and usable release dates."""
    return audits.release_date_audit(_t(spark, root, "raw_tracks"))


def load_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per raw table and load time."""
    return audits.load_row_counts(_t(spark, root, "raw_tracks"), _t(spark, root, "raw_artists"))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL count per column of the raw track table, and whether the check passes."""
    return quality.check_not_null(_t(spark, root, "raw_tracks"))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw market values outside us and gb, with their row counts."""
    return quality.check_accepted_values(_t(spark, root, "raw_tracks"), "chart_market", quality.ACCEPTED_MARKETS)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Raw track ids that occur more than once, with their counts."""
    return quality.check_unique(_t(spark, root, "raw_tracks"), "track_id")


# Models built from the raw tables.

def stg_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The staging view of raw tracks, published as view ``stg_tracks``."""
    return materialize_view(models.stg_tracks(_t(spark, root, "raw_tracks")), "stg_tracks")


def stg_artists(spark: SparkSession, root: str) -> DataFrame:
    """The staging view of raw artists, latest load per trimmed name and market (view ``stg_artists``)."""
    return materialize_view(models.stg_artists(_t(spark, root, "raw_artists")), "stg_artists")


def artist_genre_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Staged tracks with the genre that their artist had when the chart was taken."""
    return models.artist_genre_as_of(models.stg_tracks(_t(spark, root, "raw_tracks")), _t(spark, root, "raw_artists"))


def _build(spark: SparkSession, root: str, job: str) -> jobs.ModelSet:
    return jobs.build_models(_t(spark, root, "raw_tracks"), _t(spark, root, "raw_artists"), job_dir(spark, job, root))


def fct_track_performance(spark: SparkSession, root: str) -> DataFrame:
    """The track fact table, rebuilt from the raw tables and written in full."""
    target = job_dir(spark, "fct_track_performance", root)
    stg_t = materialize_view(models.stg_tracks(_t(spark, root, "raw_tracks")), "stg_tracks")
    stg_a = materialize_view(models.stg_artists(_t(spark, root, "raw_artists")), "stg_artists")
    return replace_table(models.fct_track_performance(stg_t, stg_a), target, "fct_track_performance")


def dim_artists(spark: SparkSession, root: str) -> DataFrame:
    """The artist dimension, rebuilt from a freshly built fact and written in full."""
    return _build(spark, root, "dim_artists").dim_artists


def build_models(spark: SparkSession, root: str) -> DataFrame:
    """Builds both views and both tables from the raw tables; returns (model, row_count)."""
    return _build(spark, root, "build_models").row_counts()


def test_models(spark: SparkSession, root: str) -> DataFrame:
    """Builds the models, then runs the seventeen declared checks; returns the check report."""
    return jobs.test_models(_build(spark, root, "test_models"))


# Feed ingestion.

def read_chart_feeds(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct landed document: ids, market, fetch and landing time, entry count."""
    return feed_source.read_chart_feeds(_t(spark, root, "chart_feeds"))


def validate_chart_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents that would abort their run, with the first failing reason."""
    return feed_source.validate_chart_feeds(_t(spark, root, "chart_feeds"))


def explode_feed_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every entry of every valid run, before deduplication."""
    entries = feed_source.feed_entries(_t(spark, root, "chart_feeds"))
    return entries.select(
        "doc_id", "run_id", "feed_order", "position", "chart_market", "track_id", "track_name",
        "artist_name", "album_name", "genre", "release_date", "price",
    )


def raw_tracks_from_feeds(spark: SparkSession, root: str, loaded_at: datetime | None = None) -> DataFrame:
    """Per run, the first entry of each track id, as raw track rows."""
    feeds = _t(spark, root, "chart_feeds")
    return ingest.raw_tracks_from_entries(feed_source.feed_entries(feeds), loaded_at or newest_landing(feeds))


def raw_artists_from_feeds(spark: SparkSession, root: str, loaded_at: datetime | None = None) -> DataFrame:
    """Per run, the first entry of each untrimmed artist name and market, as raw artist rows."""
    feeds = _t(spark, root, "chart_feeds")
    return ingest.raw_artists_from_entries(feed_source.feed_entries(feeds), loaded_at or newest_landing(feeds))


def run_market_dedup_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per valid run and market: entries, entries kept by the first-seen rule, repeats."""
    entries = feed_source.feed_entries(_t(spark, root, "chart_feeds"), keep_empty_documents=True)
    return ingest.run_market_dedup_stats(entries)


def feed_landing_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per market: documents, documents landing over a day late, largest lag in seconds."""
    return audits.feed_landing_lag(_t(spark, root, "chart_feeds"))


def extract_load_run(spark: SparkSession, root: str, loaded_at: datetime | None = None) -> DataFrame:
    """The extract-and-load job; returns the row counts of the replaced raw tables."""
    feeds = _t(spark, root, "chart_feeds")
    target = job_dir(spark, "extract_load_run", root)
    return jobs.extract_load(feeds, target, loaded_at or newest_landing(feeds)).counts


def weekly_refresh(spark: SparkSession, root: str, loaded_at: datetime | None = None) -> DataFrame:
    """Feeds to raw tables to models to checks in one run; returns the check report."""
    feeds = _t(spark, root, "chart_feeds")
    return jobs.weekly_refresh(feeds, jobs.marts_dir(spark, root), loaded_at or newest_landing(feeds))


def refresh_dashboard(spark: SparkSession, root: str, loaded_at: datetime | None = None) -> DataFrame:
    """The weekly refresh, then the headline measures of every filter selection from the published fact."""
    feeds = _t(spark, root, "chart_feeds")
    return jobs.refresh_dashboard(feeds, jobs.marts_dir(spark, root), loaded_at or newest_landing(feeds))


def _new_dir(spark: SparkSession, job: str, root: str) -> str:
    """A folder of its own for a job whose tables start out empty."""
    return f"{job_dir(spark, job, root)}/{uuid.uuid4().hex}"


def incremental_refresh(spark: SparkSession, root: str, since: datetime = datetime(2025, 9, 18), loaded_at: datetime | None = None) -> DataFrame:
    """Refreshes tables built from the feeds landed before ``since`` with all others; returns the artist dimension's changes."""
    feeds = _t(spark, root, "chart_feeds")
    target, loaded_at = _new_dir(spark, "incremental_refresh", root), loaded_at or newest_landing(feeds)
    incremental.incremental_refresh(feeds.where(F.col("landed_at") < timestamp_literal(since)), target, loaded_at)
    return incremental.incremental_refresh(feeds, target, loaded_at)


def upsert_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Merges the raw loads year by year into a stored table with one current row per track and market."""
    raw, target = _t(spark, root, "raw_tracks"), _new_dir(spark, "upsert_tracks", root)
    year = F.year("loaded_at")
    tracks = incremental.merge_tracks(raw.limit(0), target)
    for (loaded_in,) in raw.select(year).distinct().orderBy(year).collect():
        tracks = incremental.merge_tracks(raw.where(year == loaded_in), target)
    return tracks


def salvage_rejected_runs(spark: SparkSession, root: str) -> DataFrame:
    """Raw track rows from the usable entries of rejected runs; the rest is quarantined with reasons."""
    return jobs.salvage_rejected_runs(_t(spark, root, "chart_feeds"), job_dir(spark, "salvage_rejected_runs", root))


def _chart_entries(spark: SparkSession, root: str, job: str) -> DataFrame:
    """The charts' entries, written once: charts are numbered and ranks compared from one parse of the feeds."""
    entries = feed_source.feed_entries(_t(spark, root, "chart_feeds"), keep_empty_documents=True).select(
        "doc_id", "chart_market", "extracted_at", "position", "track_id")
    return replace_table(entries, job_dir(spark, job, root), "chart_entries")


def chart_rank_history(spark: SparkSession, root: str) -> DataFrame:
    """Per chart and track: rank, rank in the market's chart before, best rank and number of charts so far."""
    return changes.chart_rank_history(_chart_entries(spark, root, "chart_rank_history"))


def chart_spells(spark: SparkSession, root: str) -> DataFrame:
    """Each track's uninterrupted stays in a market's chart, with start, end, length and best rank."""
    return changes.chart_spells(_chart_entries(spark, root, "chart_spells"))


def market_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of markets: the tracks that one charted before the other, and by how many days."""
    return changes.market_lead_times(feed_source.feed_entries(_t(spark, root, "chart_feeds")))


def test_model_keys(spark: SparkSession, root: str) -> DataFrame:
    """Builds the models, then checks that their keys are unique and their references exist."""
    return quality.key_report(_build(spark, root, "test_model_keys").as_dict())


def export_dashboard_csv(spark: SparkSession, root: str) -> DataFrame:
    """Writes the fact and artist snapshots as CSV files; returns the tracks as read back from them."""
    target = job_dir(spark, "export_dashboard_csv", root)
    csv_source.export_csv(_t(spark, root, "artist_facts"), target, "artists")
    return csv_source.export_csv(_t(spark, root, "track_facts"), target, "tracks")


def market_repeat_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per market, entries repeating a track first charted earlier in the run, by that first market."""
    return ingest.market_repeat_sources(feed_source.feed_entries(_t(spark, root, "chart_feeds")))


def price_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Per market and price tier: rows, priced rows, mean, minimum and maximum price."""
    return audits.price_by_market(_t(spark, root, "track_facts"))


def chart_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Per market and snapshot: tracks, and how many entered and left since the one before."""
    return changes.chart_turnover(_t(spark, root, "track_facts"))


def artist_genre_drift(spark: SparkSession, root: str) -> DataFrame:
    """Artists whose genre changed between loads, with both genres and load times."""
    return changes.artist_genre_drift(_t(spark, root, "raw_artists"))


def market_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of markets: their tracks, the tracks they share and their similarity."""
    return changes.market_overlap(feed_source.feed_entries(_t(spark, root, "chart_feeds")))


def returning_artists(spark: SparkSession, root: str) -> DataFrame:
    """Per market and week: about how many artists charted in the past year, and how many of them in the year before."""
    weeks = artists.artist_week_sketches(_t(spark, root, "track_facts"))
    return artists.returning_artists(replace_table(weeks, job_dir(spark, "returning_artists", root), "artist_weeks"))


def artist_spelling_groups(spark: SparkSession, root: str) -> DataFrame:
    """Artists that the feeds spell in several ways, with the main spelling and the rows of each."""
    return artists.artist_spelling_groups(_t(spark, root, "raw_artists"), job_dir(spark, "artist_spelling_groups", root))


def artist_centrality(spark: SparkSession, root: str) -> DataFrame:
    """Artists' scores by who features them in song titles."""
    return artists.artist_centrality(_t(spark, root, "track_facts"), job_dir(spark, "artist_centrality", root))
