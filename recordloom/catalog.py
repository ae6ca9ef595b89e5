"""Registry of runnable jobs and the reference SQL that defines their expected output."""

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("recordloom.plans", "recordloom.streaming")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a `(spark, source, **options)` function as a CLI job under its own name."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))


def get_job_sql(function: Job) -> str | None:
    """Load the DuckDB query from the job's package, or return None if it has no SQL equivalent."""
    package = function.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / f"{function.__name__}.sql"
    return expand_includes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def expand_includes(sql: str) -> str:
    """Replace each `-- include: NAME` line with the CTEs in `sources/NAME.sql`."""
    lines = []
    for line in sql.splitlines():
        name = line.partition("-- include: ")[2]
        include_file = resources.files("recordloom.sources") / f"{name}.sql"
        lines.append(include_file.read_text("utf-8") if name else line)
    return "\n".join(lines)
