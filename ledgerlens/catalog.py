"""Registry of the library's jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerlens.plans import (
    audits,
    customers,
    dashboards,
    features,
    ingest,
    monitoring,
    runs,
    sales,
    scoring,
    training,
)
from ledgerlens.streaming import jobs as streams

_MODULES = (
    ingest,
    audits,
    sales,
    customers,
    dashboards,
    features,
    training,
    scoring,
    monitoring,
    runs,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in the job modules that take ``(spark, data_dir)`` and return a DataFrame."""
    return {
        name: func
        for module in _MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(func).return_annotation is DataFrame
    }
