"""Plain SQL statements of what the reports compute, used to cross-check them.

Each ``<name>.sql`` file is one DuckDB query over views named after the source tables.
Rounded ratios use integer arithmetic, ``(2 * n * 10^k + d) // (2 * d)``, which rounds
half away from zero on the exact quotient, as the Spark reports do in decimals.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the reports that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The SQL statement of report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
