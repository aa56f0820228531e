"""Predefined queries over a directory of Parquet tables.

Every query takes a SparkSession and the data directory, and returns a DataFrame. Queries that also
write files use a new path under the cluster's shared directory; call the jobs directly to choose
the output paths.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "intake",
    "exploration",
    "preparation",
    "scoring",
    "explanation",
    "streams",
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in _QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
