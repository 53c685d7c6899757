"""Registry for looking up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hearthscore.queries import (
    evaluation,
    exploration,
    masters,
    preparation,
    quality,
    raw_files,
    scoring,
    steps,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

# Query modules, in pipeline order.
TOPICS = (
    raw_files,
    quality,
    masters,
    exploration,
    preparation,
    training,
    evaluation,
    scoring,
    streams,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_query_summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
