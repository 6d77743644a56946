"""Every query with a reference statement returns the same rows as it."""

from __future__ import annotations

import pytest

from chartlake.plans import catalog
from chartlake.reference_sql import reference_sql, reference_sql_files
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows

# Queries whose row order is part of the result.
ORDERED = {"facet_values", "top_artists", "genre_breakdown", "market_genre_top", "release_age_histogram"}

QUERIES = sorted(reference_sql_files())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    expected = duck_rows(duck(root), reference_sql(name))
    df = getattr(catalog, name)(spark, root)
    assert_same_rows(spark_rows(df), expected, ordered=name in ORDERED)
