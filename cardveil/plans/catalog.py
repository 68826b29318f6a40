"""Registry of built-in queries, keyed by name, for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cardveil.plans import (
    analytics,
    audits,
    intake,
    landing,
    learning,
    operations,
    streams,
    text,
    tokens,
)

QUERY_MODULES = (
    intake,
    landing,
    tokens,
    text,
    audits,
    operations,
    analytics,
    streams,
    learning,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
