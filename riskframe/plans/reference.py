"""DuckDB reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file computes, over the raw tables registered as
views under their own names, what the job of the same name returns.  Tests
run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("riskframe.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return (resources.files("riskframe.plans") / "sql" / f"{name}.sql").read_text()
