"""Discover report functions and load their equivalent SQL."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Report = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("tillcast.plans", "tillcast.jobs", "tillcast.streaming")


def _has_report_signature(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


def all_reports() -> dict[str, Report]:
    """Return the public functions that require only ``spark`` and ``data_dir``, keyed by name."""
    reports = {}
    for package in map(import_module, _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if not name.startswith("_") and _has_report_signature(function):
                    reports[name] = function
    return dict(sorted(reports.items()))


def equivalent_sql(report: Report) -> str | None:
    """Return the report's equivalent DuckDB SQL, which queries views named after the tables.

    Return None for reports with no exact SQL equivalent, such as trained models.
    """
    package = report.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{report.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
