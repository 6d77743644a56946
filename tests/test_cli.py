"""The command-line runner."""

from __future__ import annotations

from chartlake.__main__ import catalogue, main
from chartlake.plans import catalog
from tests.conftest import data_dir
from tests.helpers import spark_rows


def test_list_names_every_query(capsys):
    main(["--list"])
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == sorted(catalogue()) and "top_artists" in listed and "weekly_refresh" in listed


def test_output_writes_the_query_result(spark, scratch):
    root = data_dir("sf0.001")
    out = f"{scratch}/result"
    main(["release_mix", root, "--output", out])
    written = sorted(spark_rows(spark.read.parquet(out)), key=repr)
    assert written == sorted(spark_rows(catalog.release_mix(spark, root)), key=repr)
