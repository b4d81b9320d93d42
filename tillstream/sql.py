"""Load the ``.sql`` files stored next to many jobs, which independently define their results in DuckDB SQL."""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_job_sql(job: Callable) -> str | None:
    """Return a job's reference query, which reads views named after the input tables, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
