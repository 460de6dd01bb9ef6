"""Registry of named queries: every public function of the ``queries`` and ``steps`` modules.

Each takes a SparkSession and a data directory. Other parameters are keyword-only with defaults.
"""

import inspect
import json
from collections.abc import Callable, Mapping
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_MODULES = (
    "plans.queries",
    "ingest.queries",
    "hierarchy.queries",
    "reports.queries",
    "activity.queries",
    "network.queries",
    "learning.queries",
    "streaming.queries",
    "ingest.steps",
    "hierarchy.steps",
    "reports.steps",
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (import_module(f"foldersift.{name}") for name in _MODULES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run(
    name: str, spark: SparkSession, data_dir: str, parameters: Mapping[str, str]
) -> DataFrame:
    """Run a named query with string parameters. Numbers and booleans are parsed as JSON."""
    defaults = QUERIES[name].__kwdefaults__ or {}
    if unknown := parameters.keys() - defaults.keys():
        raise ValueError(f"{name} takes {sorted(defaults)}, not {sorted(unknown)}")
    kwargs = {
        key: raw_value if isinstance(defaults[key], str) else json.loads(raw_value)
        for key, raw_value in parameters.items()
    }
    return QUERIES[name](spark, data_dir, **kwargs)


def describe_queries() -> str:
    """Return help text listing each query's name, parameters and docstring summary."""
    lines = []
    for name, query in QUERIES.items():
        parameters = "".join(
            f" [{parameter}]" for parameter in query.__kwdefaults__ or {}
        )
        lines.append(f"{name}{parameters}\n    {inspect.getdoc(query).splitlines()[0]}")
    return "\n".join(lines)
