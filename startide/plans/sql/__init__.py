"""Reference SQL (DuckDB dialect) stating what some jobs return, over views named as the tables.

Each file is named for the job whose result it states. Times are compared as UTC.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
