"""Built-in jobs for an exported dataset of device readings and settings.

Every job takes a Spark session and the dataset folder, and returns a DataFrame. The dataset is
read-only: jobs write all output to a new folder under `spark.checkpoint.dir`.
For jobs with a single correct result, `sql/<job>.sql` defines that result as a DuckDB query.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in this package, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(__path__, prefix=f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters) == ["spark", "data_dir"]:
                jobs[name] = function
    return jobs


def get_expected_sql(job_name: str) -> str | None:
    """Return the DuckDB query for a job's expected result, or None if several results are valid."""
    sql_file = resources.files(__name__) / "sql" / f"{job_name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
