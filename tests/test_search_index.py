"""The indexed search against the plain one; titles are made up for the test."""

from __future__ import annotations

import pytest

from chartlake.operators.dashboard import search_tracks
from chartlake.operators.search_index import build_search_index, indexed_search, required_trigrams
from tests.builders import fact_rows
from tests.helpers import assert_same_rows, spark_rows

TITLES = ["Blue Moon (Live)", "blue moon", "BLÜE", "Über Alles", "a|b blue", "lo", "love", "Loove", "Loooove", "abcabc", "x.y.z", "Kilo ſun İnk", "kilo sun ink", "", None, "100% [x]"]


@pytest.mark.parametrize("pattern, ways", [
    ("blue", [{"blu", "lue"}]), ("Blue|moon", [{"blu", "lue"}, {"moo", "oon"}]), ("blue|a", None), ("über", [{"ber"}]), (r"\(live\)", [{"(li", "liv", "ive", "ve)"}]),
    ("love?x", [{"lov"}]), ("loo+ve", [{"loo"}]), ("lov(e|a)r", [{"lov"}]), ("(blue|red)", None), ("(?x)b l u e", None), (r"\x41bcd", None), ("blue[xy]moon", [{"blu", "lue", "moo", "oon"}]),
    ("lovo{0,3}e", [{"lov"}]), (r"x\.y\.z", [{"x.y", ".y.", "y.z"}]), ("", None), ("bl.e moon$", [{"e m", " mo", "moo", "oon"}]), ("abca*", [{"abc"}]), (r"\dblue", [{"blu", "lue"}])])
def test_certain_trigrams(pattern, ways):
    assert required_trigrams(pattern) == ways


def test_equals_the_plain_search(spark, scratch):
    fact = fact_rows(spark, [(title, ["Ada", "Blue", None][i % 3], ["Pop", None][i % 2], "us", 1, "recent") for i, title in enumerate(TITLES * 2)])
    build_search_index(fact, scratch, buckets=4)
    for pattern in ("blue", "Blue|moon", "über", r"\(live\)", "love?", "loo*ve", "kilo sun ink", "ada", r"x\.y", "nothing like it", "[x]", "Pop"):
        assert_same_rows(spark_rows(indexed_search(fact, scratch, pattern)), spark_rows(search_tracks(fact, pattern)))
