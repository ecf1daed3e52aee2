"""Registry of the built-in queries available from the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mirrorhouse.plans.exports import queries as exports
from mirrorhouse.plans.extracts import queries as extracts
from mirrorhouse.plans.learning import queries as learning
from mirrorhouse.plans.mirror import queries as mirror
from mirrorhouse.plans.reconcile import queries as reconcile
from mirrorhouse.plans.reports import queries as reports
from mirrorhouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_builtin_queries() -> dict[str, Query]:
    """Return the public DataFrame-returning functions of the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (
            extracts,
            exports,
            mirror,
            reports,
            reconcile,
            learning,
            streaming,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def describe_queries() -> str:
    """Return help text listing each query's name and the first line of its docstring."""
    queries = get_builtin_queries().items()
    return "\n".join(
        f"{name}\n    {query.__doc__.splitlines()[0]}" for name, query in queries
    )
