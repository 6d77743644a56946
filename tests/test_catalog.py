"""Every catalogue query runs on the smallest tables and on the tables with
NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import inspect
from pathlib import Path

import pytest
from pyspark.testing import assertDataFrameEqual

from chartlake.operators import dashboard
from chartlake.plans import catalog, jobs
from chartlake.sources.tables import read_table
from tests.conftest import data_dir

QUERIES = sorted(
    name for name, fn in vars(catalog).items()
    if inspect.isfunction(fn) and fn.__module__ == catalog.__name__
    and not name.startswith("_") and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
)


def test_catalogue_is_complete():
    assert len(QUERIES) >= 50


#: The columns that every query promises, in order.
COLUMNS = dict(line.split(": ", 1) for line in Path(__file__).with_name("query_columns.txt").read_text("utf-8").splitlines())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_query_runs_and_keeps_its_columns(spark, folder):
    root, found = data_dir(folder), {}
    for name in QUERIES:
        df = getattr(catalog, name)(spark, root)
        df.write.format("noop").mode("overwrite").save()
        found[name] = ", ".join(f"{column} {kind}" for column, kind in df.dtypes)
    assert found == COLUMNS


def test_dashboard_queries_read_refreshed_marts(spark):
    root = data_dir("sf0.001")
    measures = catalog.refresh_dashboard(spark, root)
    marts = jobs.marts_dir(spark, root)
    same = lambda a, b: assertDataFrameEqual(a, b, checkRowOrder=False)
    same(catalog.kpis_all_filters(spark, root, marts=marts), measures)
    fact, dim = (read_table(spark, marts, name) for name in ("fct_track_performance", "dim_artists"))
    same(catalog.top_artists(spark, root, marts=marts), dashboard.top_artists(fact))
    same(catalog.filter_artists(spark, root, "us", marts=marts), dim.where("chart_market = 'us'"))
    assert catalog.track_list(spark, root, marts=marts).count() == fact.count() != catalog.track_list(spark, root).count()
