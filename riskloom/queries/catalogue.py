"""Look up the built-in reports by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.queries import (
    cleaning,
    drift,
    evaluation,
    features,
    ingestion,
    quality,
    requests,
    sampling,
    scoring,
    streams,
    training,
)

_QUERY_MODULES = (
    ingestion,
    cleaning,
    features,
    sampling,
    training,
    evaluation,
    requests,
    scoring,
    drift,
    quality,
    streams,
)


def get_all_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules by name, in pipeline order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
