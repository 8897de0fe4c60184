"""End-to-end pipelines and their table-level jobs.

Each ``*.sql`` file beside a plan module states, in plain SQL over the stored
tables, what the job of the same name returns; the test suite runs it on DuckDB
as an independent check of the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL text stored beside the plans as ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def expected_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
