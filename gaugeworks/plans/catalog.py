"""Look up jobs and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.plans import (
    cleaning,
    learning,
    live,
    messaging,
    quality,
    reports,
    stations,
    upkeep,
    weather,
)

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    cleaning,
    reports,
    messaging,
    live,
    quality,
    upkeep,
    stations,
    weather,
    learning,
)


def get_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def with_shared_ctes(query: str) -> str:
    """Wrap a query with the shared CTEs from `relations.sql`, such as `clean` and `live`."""
    shared_ctes = (resources.files(__package__) / "relations.sql").read_text("utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{query})"


def get_expected_sql(job: Job) -> str | None:
    """Return a job's reference DuckDB SQL over views of the stored tables, or None if absent."""
    sql_file = resources.files(job.__module__) / f"{job.__name__}.sql"
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None
