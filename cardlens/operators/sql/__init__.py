"""Reference SQL (DuckDB dialect) stating what each job returns.

``star_model_views.sql`` defines the staged feeds, dimensions, fact and
summaries as common table expressions over the raw feeds; each other file
holds one query's final SELECT.  Tests run these on DuckDB over the same
tables and compare the Spark jobs' results with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_VIEWS = "star_model_views"


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _VIEWS)


def reference_sql(name: str) -> str:
    views = (_HERE / f"{_VIEWS}.sql").read_text()
    return views + "\n" + (_HERE / f"{name}.sql").read_text()
