"""Reference SQL (DuckDB dialect) stating what several jobs return, one file per job.

Each file reads the stored tables as views named after them (``readings``,
``scrubbed_history``, ...).  The test suite runs them in DuckDB over the same
Parquet files and compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this folder."""
    folder = resources.files(__name__)
    return {
        f.name[: -len(".sql")]: f.read_text(encoding="utf-8")
        for f in sorted(folder.iterdir(), key=lambda f: f.name)
        if f.name.endswith(".sql")
    }
