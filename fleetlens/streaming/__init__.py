"""Incremental versions of the batch jobs, on Structured Streaming.

Each ``*.sql`` file here states, over the stored tables, what the final output of
the stream job of the same name holds once everything has been processed.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL text stored beside the stream jobs as ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
