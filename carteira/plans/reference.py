"""Reference SQL of the analyses, in DuckDB's dialect, kept beside the Spark code.

Each ``sql/<name>.sql`` file states in plain SQL what the job of the same name returns,
over views named after the portfolio tables. The test suite runs them with DuckDB on small
tables and compares the answers with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("carteira.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    folder = resources.files("carteira.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
