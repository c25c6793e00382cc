"""Reference SQL for the batch jobs, one ``<job name>.sql`` file per job.

Each file is a DuckDB query over the raw tables registered as views under
their own names (``incidents``, ``price_bars``, ``listings``, ``reviews``,
``parks``).  The tests run it next to the Spark job on the same tables and
compare the rows; it states the same result in a second engine, it is not
how the job runs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{job name: SQL text}`` for every job that has reference SQL."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
