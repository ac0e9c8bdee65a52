"""Built-in jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A job is a thin wrapper that reads its tables and calls the transformations defined above it in the
same module. Jobs that write data take an ``output`` directory, which defaults to a new directory
under ``spark.checkpoint.dir``.

Where a job has an exact expected result, ``<job>.sql`` next to the module defines it as a DuckDB
reference query that is not designed to scale. The tests compare each job against its query.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions in subpackage modules that take ``data_dir``."""
    subpackages = (
        info.name
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if info.ispkg
    )
    return {
        name: function
        for package in subpackages
        for module in pkgutil.iter_modules(
            import_module(package).__path__, f"{package}."
        )
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name and not name.startswith("_")
        if "data_dir" in inspect.signature(function).parameters
    }


def get_expected_sql(job: Job) -> str | None:
    """Return the job's DuckDB reference query, if any. It reads views named after the tables."""
    sql_file = files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_shared_ctes(query: str) -> str:
    """Wrap a DuckDB query with the shared CTEs for the decoded, geolocated and converted tables."""
    shared_ctes = (files(__name__) / "shared_tables.sql").read_text("utf-8")
    return f"{shared_ctes}\nSELECT * FROM (\n{query}\n)"
