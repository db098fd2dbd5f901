"""Built-in jobs that run on a directory of Parquet tables, described in ``tables``.

Every job takes a SparkSession and that directory, and returns a DataFrame. Jobs that write also
take a ``work_dir`` for their target, quarantine, receipts and checkpoints, which defaults to a
new directory under ``spark.checkpoint.dir``. These jobs never overwrite existing data. All writes
complete before the job returns, and evaluating the result does not trigger them again.

A ``.sql`` file next to a job holds the equivalent DuckDB query, and the tests compare the results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public subpackage functions that take ``spark`` and ``data_dir``."""
    jobs = {}
    for package_info in (
        entry for entry in pkgutil.iter_modules(__path__) if entry.ispkg
    ):
        package = importlib.import_module(f"{__name__}.{package_info.name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, job in inspect.getmembers(module, inspect.isfunction):
                is_candidate = (
                    job.__module__ == module_info.name and not name.startswith("_")
                )
                if is_candidate and list(inspect.signature(job).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = job
    return jobs


def read_expected_sql(job: Callable[..., DataFrame]) -> str | None:
    """Read the reference SQL stored next to ``job``, or return None if there is none.

    The query omits generated and free-form columns.
    """
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
