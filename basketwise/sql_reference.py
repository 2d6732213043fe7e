"""Reference SQL (DuckDB dialect) that states the result of a query over the raw tables.

Each ``NAME.sql`` file lies beside the code of the query it describes and reads views named
``purchases``, ``shoppers``, ``articles`` and ``rec_requests``. Tests run it in DuckDB and
compare with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    matches = sorted(_ROOT.rglob(f"{name}.sql"))
    if not matches:
        raise KeyError(f"no reference SQL for {name}")
    return matches[0].read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _ROOT.rglob("*.sql"))
