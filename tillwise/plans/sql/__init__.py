"""DuckDB reference SQL for the jobs, over views named like the source tables.

``shared.sql`` defines the common steps (staged lines, item dimension, demand,
purchasing inputs, availability) as CTEs; each ``<query>.sql`` is one query that
may use them. :func:`reference_sql` puts the two together. Tests run these in
DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def shared_ctes() -> str:
    return (_HERE / "shared.sql").read_text()


def reference_sql(name: str, folder: Path = _HERE) -> str:
    body = (folder / f"{name}.sql").read_text().strip().rstrip(";")
    return f"WITH {shared_ctes().strip()}\nSELECT * FROM (\n{body}\n) AS q"


def available(folder: Path = _HERE) -> list[str]:
    return sorted(p.stem for p in folder.glob("*.sql") if p.stem != "shared")
