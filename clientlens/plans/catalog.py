"""Job registry, keyed by name. Includes every ``(spark, data_dir)`` function in ``JOB_MODULES``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clientlens.plans import (
    churn,
    clients,
    dashboard,
    learning,
    loads,
    monitoring,
    products,
    revenue,
    streams,
    value,
)

JOB_MODULES = (
    dashboard,
    monitoring,
    loads,
    revenue,
    churn,
    value,
    clients,
    products,
    learning,
    streams,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
