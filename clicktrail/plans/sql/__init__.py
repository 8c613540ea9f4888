"""Reference SQL (DuckDB dialect) stating what some jobs return, used by the tests.

Each file is named after the job it describes and reads the raw tables as
views named ``messages``, ``campaigns``, ``first_purchases``,
``shop_events``, ``friends`` and ``bench_runs``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    folder = resources.files(__name__)
    return {
        p.name[: -len(".sql")]: p.read_text()
        for p in folder.iterdir()
        if p.name.endswith(".sql")
    }
