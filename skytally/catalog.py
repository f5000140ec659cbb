"""Discovery of the queries that can be run by name.

A query is any public function in the package whose first two parameters are `spark` and
`data_dir`. It returns a DataFrame. Queries that write tables also take an `output` directory,
which defaults to a new one under the cluster's shared directory.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = (
    "plans",
    "ingest",
    "maintenance",
    "quality",
    "reports",
    "network",
    "models",
    "streaming",
)


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    queries = {}
    for package in (importlib.import_module(f"skytally.{name}") for name in _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), _is_query
            )
            queries.update(
                (name, func) for name, func in members if func.__module__ == module.name
            )
    return queries


def summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
