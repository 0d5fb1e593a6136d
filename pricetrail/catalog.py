"""Discovery of the library's named queries."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pricetrail import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Find all functions under `plans` and `streaming` that require only `spark` and `data_dir`."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            queries.update(
                inspect.getmembers(import_module(module_info.name), _is_query)
            )
    return dict(sorted(queries.items()))


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


def get_sql_path(query: Query) -> Path:
    """Return the path of the query's DuckDB SQL file, which may not exist."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
