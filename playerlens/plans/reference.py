"""Reference SQL shipped beside the jobs.

Each file in sql/ states, for DuckDB over the same tables registered as views under their
own names, what one job returns with its default parameters. Joins are written in their
plain all-pairs or EXISTS form, independent of the window rewrites the jobs use.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("playerlens.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files("playerlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
