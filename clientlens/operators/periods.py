"""Reference dates derived from the data, such as the latest reporting date.

Each lookup runs an aggregation over the date column, so operators should compute a date once and
reuse it. Dates are returned as literals to enable partition pruning and Parquet row group skipping.
A table with no dates yields null, and filtering on null returns no rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientlens.functions.dates import month_number


def date_literal(value: date | None) -> Column:
    return F.lit(value).cast("date")


def earliest_date(df: DataFrame) -> Column:
    return date_literal(df.agg(F.min("reporting_date")).first()[0])


def latest_date(df: DataFrame) -> Column:
    return date_literal(df.agg(F.max("reporting_date")).first()[0])


def latest_month(df: DataFrame) -> Column:
    """Return the ``month_number`` of the latest ``reporting_date``."""
    return month_number(latest_date(df))


def start_of_last_months(df: DataFrame, months: int) -> Column:
    """Return the first day of the last ``months`` calendar months in the data."""
    return F.add_months(F.trunc(latest_date(df), "month"), 1 - months)


def filter_last_months(df: DataFrame, months: int) -> DataFrame:
    """Filter to the last ``months`` calendar months in the data."""
    return df.filter(F.col("reporting_date") >= start_of_last_months(df, months))


def filter_by_date(df: DataFrame, reporting_date: Column) -> DataFrame:
    return df.filter(F.col("reporting_date") == reporting_date)


def fill_missing_months(
    df: DataFrame,
    group_col: str,
    metric_cols: Sequence[str],
    until: Column | None = None,
) -> DataFrame:
    """Fill gaps in monthly series that have one row per ``group_col`` and ``month`` number.

    Each series runs from its first month to ``until``, which defaults to its own last month. Added
    rows are forward-filled from the previous row, with ``metric_cols`` set to zero.
    """
    gap_end = F.lead("month").over(Window.partitionBy(group_col).orderBy("month")) - 1
    fill_end = F.coalesce(gap_end, F.col("month") if until is None else until)
    is_original = (F.col("_shown") == F.col("month")).cast("int")
    return (
        df.withColumn("_last", fill_end)
        .withColumn("_shown", F.explode(F.sequence("month", "_last")))
        .withColumns(
            {
                "month": F.col("_shown"),
                **{name: F.col(name) * is_original for name in metric_cols},
            }
        )
        .select(*df.columns)
    )
