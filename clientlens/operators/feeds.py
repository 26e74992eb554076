"""Upstream feed monitoring: volumes, arrival lag and inconsistent code spellings."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientlens.functions.dates import month_end, month_number, utc_day
from clientlens.functions.numbers import from_cents, safe_divide, sum_or_zero, to_cents
from clientlens.functions.predicates import all_not_null
from clientlens.operators.joins import look_up, union_by_name
from clientlens.operators.periods import fill_missing_months
from clientlens.operators.revenue import filter_attributable
from clientlens.workspace import checkpoint_dataframe

MONTHLY_FEEDS = (
    "client_revenue",
    "client_business_segment",
    "segmentation_score",
    "clv_projection",
    "scored_data",
)

# This feed contains future dates, so it cannot be used to infer the latest expected month.
PROJECTED_FEED = "clv_projection"

# The months in which a client appears are encoded as 64-bit bitmasks.
MONTHS_PER_MASK = 64

# The string column that holds a code in each input table.
CODE_COLUMNS = {
    "client_revenue": "product_id",
    "client_business_segment": "business_segment_id",
    "clv_projection": "type_of_observation",
    "trigger_data": "trigger_type",
    "trigger_details": "status",
}


def _distinct_client_months(df: DataFrame) -> DataFrame:
    """Return one (``table_name``, ``month``) row per distinct client in that table and month.

    Packing a client's months into a bitmask avoids holding and shuffling one row per month.
    """
    bit_index = F.pmod("month", F.lit(MONTHS_PER_MASK))
    month_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    return (
        df.filter(all_not_null("client_id"))
        .groupBy(
            "table_name", "client_id", (F.col("month") - bit_index).alias("first_month")
        )
        .agg(F.bit_or(month_bit).alias("mask"))
        .withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.lit(MONTHS_PER_MASK - 1)))
        )
        .filter(F.bit_get("mask", "place") == 1)
        .select("table_name", (F.col("first_month") + F.col("place")).alias("month"))
    )


def compute_monthly_volumes(
    tables: Mapping[str, DataFrame], expected_date: date | None = None
) -> DataFrame:
    """Count rows and clients per feed and month, with the relative month-over-month row ``change``.

    Missing months are zero-filled, so a missed delivery shows as a change of -1. Every feed is
    extended to the month of ``expected_date``, which defaults to the latest month of any
    non-projection feed. An empty feed is reported for that month only.
    """
    month = month_number("reporting_date").alias("month")
    dated_df = union_by_name(
        tables[name].select(F.lit(name).alias("table_name"), month, "client_id")
        for name in MONTHLY_FEEDS
    ).filter(all_not_null("month"))
    metric_inputs = {
        "row_count": dated_df.drop("client_id"),
        "client_count": _distinct_client_months(dated_df),
    }
    metric_cols = list(metric_inputs)
    volumes = checkpoint_dataframe(
        union_by_name(
            df.withColumn(name, F.lit(1)) for name, df in metric_inputs.items()
        )
        .groupBy("table_name", "month")
        .agg(*(F.count(name).alias(name) for name in metric_cols))
    )
    latest_month_df = volumes.filter(F.col("table_name") != PROJECTED_FEED).agg(
        F.max("month")
    )
    expected_month = (
        month_number(F.lit(expected_date))
        if expected_date
        else F.lit(latest_month_df.first()[0]).cast("int")
    )
    table_names = F.explode(F.lit(list(MONTHLY_FEEDS))).alias("table_name")
    expected_df = (
        volumes.sparkSession.range(1)
        .select(table_names, expected_month.alias("month"))
        .dropna()
    )
    sum_exprs = (sum_or_zero(name).alias(name) for name in metric_cols)
    volumes = (
        union_by_name([volumes, expected_df])
        .groupBy("table_name", "month")
        .agg(*sum_exprs)
    )
    previous_row_count = F.lag("row_count").over(
        Window.partitionBy("table_name").orderBy("month")
    )
    return fill_missing_months(volumes, "table_name", metric_cols).select(
        "table_name",
        month_end("month").alias("reporting_month"),
        "row_count",
        "client_count",
        (safe_divide("row_count", previous_row_count) - 1).alias("change"),
    )


def compute_arrival_lag(revenue: DataFrame) -> DataFrame:
    """Aggregate revenue by reporting month and load lag in UTC calendar months.

    ``known_share`` is the cumulative share of the month's revenue loaded by that lag, or null if
    the month sums to 0. ``known_row_share`` is the cumulative share of its rows. They indicate how
    long late-arriving data can still change the growth flags.
    """
    lag_months = month_number(utc_day("loaded_at")) - month_number("reporting_date")
    month_window = Window.partitionBy("reporting_month")

    def cumulative_share(name: str) -> Column:
        return safe_divide(
            F.sum(name).over(month_window.orderBy("months_later")),
            F.sum(name).over(month_window),
        )

    return (
        filter_attributable(revenue)
        .groupBy(
            F.last_day("reporting_date").alias("reporting_month"),
            lag_months.alias("months_later"),
        )
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero(to_cents("revenue")).alias("cents"),
        )
        .select(
            "reporting_month",
            "months_later",
            "row_count",
            from_cents("cents").alias("revenue"),
            cumulative_share("cents").alias("known_share"),
            cumulative_share("row_count").alias("known_row_share"),
        )
    )


def find_code_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find codes that differ from a more common one only in case, whitespace or punctuation.

    All other jobs match codes exactly, so each variant appears on the dashboard as a separate
    product or segment. ``usual_code`` is the most frequent spelling; ties go to the lowest value.
    """
    code_counts = checkpoint_dataframe(
        union_by_name(
            tables[name].select(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(column).alias("code"),
            )
            for name, column in CODE_COLUMNS.items()
        )
        .filter(all_not_null("code"))
        .groupBy("table_name", "column_name", "code")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "letters", F.lower(F.regexp_replace("code", r"[^\p{L}\p{N}\p{So}]", ""))
        )
    )
    join_keys = ["table_name", "letters"]
    canonical_code = F.min(F.struct(-F.col("row_count"), "code"))["code"].alias(
        "usual_code"
    )
    return (
        look_up(
            code_counts, code_counts.groupBy(*join_keys).agg(canonical_code), join_keys
        )
        .filter(F.col("code") != F.col("usual_code"))
        .select("table_name", "column_name", "code", "usual_code", "row_count")
    )
