"""Reference SQL: for each query with an exactly stated result, a DuckDB
statement over the same tables (registered as views under their names)
that computes it independently.  The statements live in ``<query>.sql``
files beside the code of their query and serve as test oracles.

A statement that starts with the line ``-- feed entries`` goes on after the
common table expressions in ``sources/feed_entries.ctes``: the parsed documents
(``checked``), the valid ones (``valid``) and their ``entries``."""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_ENTRIES = "-- feed entries\n"


def reference_sql_files() -> dict[str, Path]:
    """Query name -> path of its reference statement."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    """The reference statement of query ``name``."""
    return with_feed_entries(reference_sql_files()[name].read_text())


def with_feed_entries(statement: str) -> str:
    """``statement`` with the common table expressions that its first line asks for."""
    if not statement.startswith(_ENTRIES):
        return statement
    return (_ROOT / "sources" / "feed_entries.ctes").read_text() + statement.removeprefix(_ENTRIES)
