"""Built-in queries: functions that take `(spark, data_dir)` and read a directory of exported tables.

Queries never modify that directory. Those that run a job use a new scratch warehouse under
`spark.checkpoint.dir` and read their results back from it. Some queries have a reference DuckDB
statement of the same name in `sql/`, which the tests compare them against.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{m.name}")
        for m in iter_modules(__path__)
        if not m.ispkg
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
