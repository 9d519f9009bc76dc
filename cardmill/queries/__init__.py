"""Predefined queries over a directory of the standard tables, grouped by subject area.

Each query takes ``(spark, tables)``, where ``tables`` contains ``<name>.parquet`` for each table in
:data:`cardmill.schemas.TABLES`. If the underlying job writes output, it goes to a new directory
under ``spark.checkpoint.dir``; call the job directly to choose the output path.

Queries that can be expressed in SQL have a ``.sql`` file of the same name in their package. The
tests run it in DuckDB as an independent check.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public queries from all subpackages, keyed by name."""
    submodules = pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
    return {
        name: query
        for package in (
            importlib.import_module(info.name) for info in submodules if info.ispkg
        )
        for name, query in inspect.getmembers(package, inspect.isfunction)
        if query.__module__ == package.__name__ and not name.startswith("_")
    }
