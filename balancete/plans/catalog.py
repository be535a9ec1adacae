"""Look up the predefined queries by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from balancete.plans import (
    acquisition,
    categories,
    cleaning,
    ledger,
    loading,
    maintenance,
    modelling,
    names,
    publishing,
    quality,
    rankings,
    spending,
    streams,
    uploads,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    acquisition,
    uploads,
    cleaning,
    loading,
    maintenance,
    publishing,
    ledger,
    rankings,
    spending,
    quality,
    names,
    categories,
    modelling,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, in pipeline order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
