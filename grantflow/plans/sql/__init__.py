"""Reference SQL (DuckDB dialect) stating what several reports return, used to test them."""

from __future__ import annotations

from importlib import resources


def read_sql(name: str) -> str:
    """The reference SQL for the report ``name`` over views named after the tables."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
