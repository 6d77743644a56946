"""Batch jobs: extract-and-load, model build, model tests, weekly refresh and
the dashboard refresh.

Each job is a straight line of DataFrame steps; Catalyst plans one query
per write.  Every write replaces a table in full, so rerunning a job on
the same input leaves the same tables.  Intermediate results that several
steps read are written once and read back, which both avoids recomputing
them and cuts the lineage that a lost executor would otherwise replay.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.operators import dashboard as dash
from chartlake.operators.ingest import raw_artists_from_entries, raw_tracks_from_entries
from chartlake.operators.models import dim_artists, fct_track_performance, stg_artists, stg_tracks
from chartlake.operators.quality import DEFAULT_CHECKS, quality_report
from chartlake.schemas import RAW_ARTISTS, RAW_TRACKS
from chartlake.session import job_dir
from chartlake.sources.feeds import feed_entries, rejected_entries
from chartlake.sources.tables import materialize_view, read_table, replace_table


MODEL_ORDER = ("stg_tracks", "stg_artists", "fct_track_performance", "dim_artists")


def _row_count(df: DataFrame, label_column: str, label: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(label).alias(label_column), "row_count"
    )


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@dataclass
class LoadResult:
    raw_tracks: DataFrame
    raw_artists: DataFrame
    counts: DataFrame  # table_name, row_count


def extract_load(feeds: DataFrame, target: str, loaded_at: datetime) -> LoadResult:
    """Validate landed feeds, flatten and deduplicate their entries, and
    replace the raw track and artist tables under ``target``.

    Every document is parsed and validated first, into a staging table of
    the entries of valid runs; a run with any invalid document contributes
    nothing.  Only then are the raw tables replaced, both from that staging
    table, so the JSON is parsed once.
    """
    entries = replace_table(feed_entries(feeds), target, "_staging_feed_entries")
    tracks = raw_tracks_from_entries(entries, loaded_at).select(*RAW_TRACKS.fieldNames())
    artists = raw_artists_from_entries(entries, loaded_at).select(*RAW_ARTISTS.fieldNames())
    raw_t = replace_table(tracks, target, "raw_tracks")
    raw_a = replace_table(artists, target, "raw_artists")
    counts = _stack([_row_count(raw_t, "table_name", "raw_tracks"), _row_count(raw_a, "table_name", "raw_artists")])
    return LoadResult(raw_t, raw_a, counts)


@dataclass
class ModelSet:
    stg_tracks: DataFrame
    stg_artists: DataFrame
    fct_track_performance: DataFrame
    dim_artists: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in MODEL_ORDER}

    def row_counts(self) -> DataFrame:
        """model, row_count for the four models, in dependency order."""
        return _stack([_row_count(df, "model", name) for name, df in self.as_dict().items()])


def build_models(raw_tracks: DataFrame, raw_artists: DataFrame, target: str) -> ModelSet:
    """Publish both staging views, then rebuild the fact and dimension
    tables under ``target`` in full, in dependency order."""
    stg_t = materialize_view(stg_tracks(raw_tracks), "stg_tracks")
    stg_a = materialize_view(stg_artists(raw_artists), "stg_artists")
    fct = replace_table(fct_track_performance(stg_t, stg_a), target, "fct_track_performance")
    dim = replace_table(dim_artists(fct), target, "dim_artists")
    return ModelSet(stg_t, stg_a, fct, dim)


def test_models(models: ModelSet) -> DataFrame:
    """Run the seventeen declared checks on the built models.  Failures are
    reported; the models stay as published."""
    return quality_report(models.as_dict(), DEFAULT_CHECKS)


def weekly_refresh(feeds: DataFrame, target: str, loaded_at: datetime) -> DataFrame:
    """The scheduled full refresh: extract and load, build the models, run
    the checks, and return the check report.

    Runs rejected by validation are skipped and the rest proceed.  Checks
    run after publication and roll nothing back.  Ages come from the
    documents' extraction times, never from today's date.
    """
    loaded = extract_load(feeds, target, loaded_at)
    for row in loaded.counts.collect():
        print(f"{row['table_name']}: {row['row_count']} rows")
    models = build_models(loaded.raw_tracks, loaded.raw_artists, target)
    return test_models(models)


def refresh_dashboard(feeds: DataFrame, target: str, loaded_at: datetime) -> DataFrame:
    """:func:`weekly_refresh` into ``target``, then the headline measures of every
    filter selection over the fact as published there.

    The check report is kept as table ``check_report``; failed checks hold nothing back.
    """
    replace_table(weekly_refresh(feeds, target, loaded_at), target, "check_report")
    return dash.kpis_all_filters(read_table(feeds.sparkSession, target, "fct_track_performance"))


def marts_dir(spark: SparkSession, root: str) -> str:
    """Where the catalogue's refresh queries publish the fact and the artist dimension built from the tables
    in ``root``.  Its dashboard queries read them when given this folder as ``marts``."""
    return job_dir(spark, "marts", root)


def published_dashboard(spark: SparkSession, target: str, **selection: str | None) -> dict[str, DataFrame]:
    """:func:`dashboard_panels` over the fact and the artist dimension that the last refresh into ``target`` published."""
    return dashboard_panels(read_table(spark, target, "fct_track_performance"), read_table(spark, target, "dim_artists"), **selection)


def salvage_rejected_runs(feeds: DataFrame, target: str) -> DataFrame:
    """Raw track rows from the usable entries of runs that validation rejected.

    Everything else of those runs goes to table ``quarantine`` under ``target``: one
    row for each document without readable entries and for each bad entry, with its reason.
    """
    entries = replace_table(rejected_entries(feeds), target, "_staging_rejected_entries")
    replace_table(entries.where("reason IS NOT NULL").select("doc_id", "run_id", "position", "reason"), target, "quarantine")
    return raw_tracks_from_entries(entries.where("reason IS NULL"), datetime(1970, 1, 1)).drop("loaded_at")


def dashboard_datasets(
    fact: DataFrame,
    dim: DataFrame,
    market: str | None = dash.ALL,
    genre: str | None = dash.ALL,
    release: str | None = dash.ALL,
    pattern: str = "",
) -> DataFrame:
    """:func:`dashboard_panels` stacked into one DataFrame of (dataset,
    position, row) with each row as JSON text.

    ``position`` counts the rows of the panels that have an order from 1; it is NULL in the others.
    """
    parts = dashboard_panels(fact, dim, market, genre, release, pattern)
    return _stack([
        df.select(F.lit(name).alias("dataset"), _position(name).alias("position"),
                  F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
        for name, df in parts.items()
    ])


# The order of the panels that have one; each holds a bounded number of rows.
_PANEL_ORDER = {
    "top_artists": (F.asc, "tracks", F.desc, "artist_name"),
    "genre_breakdown": (F.desc, "tracks", F.asc, "track_genre"),
    "market_genre_top": (F.desc, "tracks", F.asc, "chart_market", F.asc, "track_genre"),
    "release_age_histogram": (F.asc, "bin_start"),
}


def _position(panel: str) -> Column:
    order = _PANEL_ORDER.get(panel)
    if not order:
        return F.lit(None).cast("int")
    keys = [direction(column) for direction, column in zip(order[::2], order[1::2])]
    return F.row_number().over(Window.partitionBy().orderBy(*keys))


def dashboard_panels(
    fact: DataFrame,
    dim: DataFrame,
    market: str | None = dash.ALL,
    genre: str | None = dash.ALL,
    release: str | None = dash.ALL,
    pattern: str = "",
) -> dict[str, DataFrame]:
    """Every dataset the dashboard shows for one filter selection, by name.

    Facets come from the unfiltered fact; headline measures and charts from
    the filtered fact (the six charts from one shared aggregation); the
    track list applies the search on top; the artist panel is the
    market-filtered dimension.
    """
    fact = dash.resolve_columns(fact)
    selected = dash.filter_tracks(fact, market, genre, release)
    return {
        "facet_values": dash.facet_values(fact),
        "kpi_summary": dash.kpi_summary(selected),
        **dash.chart_panels(selected),
        "track_list": dash.search_tracks(selected, pattern),
        "artists": dash.filter_artists(dim, market),
    }
