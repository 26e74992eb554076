"""Filter expressions that support Parquet predicate pushdown."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def matches_optional_filter(column: str, code: int | None) -> Column:
    """Match rows where ``column`` equals ``code``, or all rows if ``code`` is None."""
    return F.lit(True) if code is None else F.col(column) == code
