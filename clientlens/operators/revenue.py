"""Row-level revenue transformations and per-client aggregates.

Duplicate rows are all counted, null amounts are ignored, and a total with no amounts is null.
Partial aggregation before the shuffle reduces even the largest client to one row per date, so
calculations over a client's history start from these totals.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientlens.functions.dates import month_number
from clientlens.functions.numbers import (
    from_cents,
    profit_from_cents,
    sum_or_zero,
    to_cents,
)
from clientlens.functions.predicates import all_not_null
from clientlens.operators.joins import look_up
from clientlens.operators.periods import date_literal
from clientlens.sources.schemas import CLIENT_DATE_KEY

ACCEPTED, NO_CLIENT, NO_DATE = OUTCOMES = ("accepted", "no_client", "no_date")


def filter_attributable(revenue: DataFrame) -> DataFrame:
    """Keep rows with a non-null client id and reporting date."""
    return revenue.filter(all_not_null(*CLIENT_DATE_KEY))


def with_outcome(revenue: DataFrame) -> DataFrame:
    """Add ``outcome``: the first reason why a row is not attributable, else ``accepted``."""
    outcome = (
        F.when(F.col("client_id").isNull(), NO_CLIENT)
        .when(F.col("reporting_date").isNull(), NO_DATE)
        .otherwise(ACCEPTED)
    )
    return revenue.withColumn("outcome", outcome)


def compute_daily_totals(revenue: DataFrame) -> DataFrame:
    """Aggregate ``cents`` and ``row_count`` per client and date, keeping groups with null keys."""
    return revenue.groupBy(*CLIENT_DATE_KEY).agg(
        F.sum(to_cents("revenue")).alias("cents"), F.count("*").alias("row_count")
    )


@dataclass(frozen=True)
class Extent:
    """Revenue statistics: latest date, count of rows missing a client or date, optional products."""

    latest: Column
    unattributable_rows: int
    products: list[str]

    @classmethod
    def of(cls, revenue: DataFrame, with_products: bool = False) -> "Extent":
        """Compute the statistics in one scan. Only tables pivoted by product need the products."""
        keys = ["product_id"] if with_products else []
        unattributable_count = F.count_if(~all_not_null(*CLIENT_DATE_KEY)).alias(
            "lacking"
        )
        max_date = F.max("reporting_date").alias("latest")
        rows = revenue.groupBy(*keys).agg(max_date, unattributable_count).collect()
        return cls(
            date_literal(max((row.latest for row in rows if row.latest), default=None)),
            sum(row.lacking for row in rows),
            [row[key] for key in keys for row in rows if row[key] is not None],
        )


def compute_monthly_totals(revenue: DataFrame) -> DataFrame:
    """Sum ``cents`` per ``client_id`` and calendar ``month`` (a month number); 0 if all are null."""
    return (
        filter_attributable(revenue)
        .groupBy("client_id", month_number("reporting_date").alias("month"))
        .agg(sum_or_zero(to_cents("revenue")).alias("cents"))
    )


def client_revenue(revenue: DataFrame) -> DataFrame:
    """Return the output of ``compute_daily_totals`` in the dashboard's schema."""
    return compute_daily_totals(revenue).select(
        *CLIENT_DATE_KEY, from_cents("cents").alias("revenue")
    )


def product_revenue(revenue: DataFrame, margin: Decimal, *extra_cols: str) -> DataFrame:
    """Return every row with its product, any ``extra_cols``, and its profit at a fixed margin."""
    return revenue.select(
        *CLIENT_DATE_KEY,
        F.col("product_id").alias("product"),
        *extra_cols,
        F.col("revenue").cast("double"),
        profit_from_cents(to_cents("revenue"), margin).alias("profit"),
    )


def with_product_name(revenue: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``product_name`` (the minimum per product) and ``in_dictionary`` without join fan-out."""
    product_names = dictionary.groupBy("product_id").agg(
        F.min("product_name").alias("product_name"), F.lit(True).alias("in_dictionary")
    )
    return look_up(revenue, product_names, ["product_id"]).fillna(
        {"in_dictionary": False}
    )


def label_revenue_by_product(revenue: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Label every row with its product name, keeping rows with unknown products."""
    return with_product_name(revenue, dictionary).select(
        *CLIENT_DATE_KEY,
        "product_id",
        "product_name",
        "in_dictionary",
        F.col("revenue").cast("double"),
    )


def compute_control_totals(product_revenue: DataFrame, margin: Decimal) -> DataFrame:
    """Compute row counts and exact sums of ``product_revenue`` output per date and product."""
    profit_scale = 2 - margin.as_tuple().exponent
    scales = {"revenue": 2, "profit": profit_scale}
    return product_revenue.groupBy("reporting_date", "product").agg(
        F.count("*").alias("row_count"),
        *(
            F.sum(F.col(name).cast(f"decimal({10 + scale},{scale})"))
            .cast("double")
            .alias(name)
            for name, scale in scales.items()
        ),
    )
