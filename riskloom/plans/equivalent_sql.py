"""Load the DuckDB reference query that reproduces a job's result independently of Spark."""

import inspect
from collections.abc import Callable
from pathlib import Path


def equivalent_sql(job: Callable) -> str | None:
    """Read ``{job name}.sql`` from the job module's directory, or return None if it is absent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
