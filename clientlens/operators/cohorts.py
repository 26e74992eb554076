"""Metrics per value cohort. Rows with a null cohort form a separate group."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientlens.functions.dates import month_end, month_number
from clientlens.functions.draws import HASH_BITS, salted_hash
from clientlens.functions.numbers import (
    exact_mean,
    profit_from_cents,
    safe_divide,
    sum_or_zero,
    to_cents,
    to_wide_decimal,
)
from clientlens.functions.predicates import all_not_null
from clientlens.operators.joins import look_up
from clientlens.operators.periods import latest_date, latest_month, filter_by_date
from clientlens.operators.ranking import with_running_totals
from clientlens.operators.revenue import filter_attributable
from clientlens.operators.timeline import (
    HISTORICAL,
    get_clients_at_time_zero,
    get_daily_valuations,
    has_observation_type,
    select_valuations,
)
from clientlens.sources.schemas import CLIENT_DATE_KEY

QUANTILE_PERCENTS = (10, 25, 50, 75, 90, 99)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Each cohort's sampling hashes are sorted in 2 ** 14 equal-width blocks.
SAMPLING_BLOCK_BITS = 14


def is_in_trailing_year(as_of_date: Column) -> Column:
    """Match rows dated from twelve calendar months before ``as_of_date`` up to it, inclusive."""
    return F.col("reporting_date").between(F.add_months(as_of_date, -12), as_of_date)


def compute_average_revenue(
    timeline: DataFrame, daily_totals: DataFrame, as_of_date: Column
) -> DataFrame:
    """Average ``revenue.compute_daily_totals`` per cohort over the trailing year's timeline rows.

    Timeline rows without revenue are excluded rather than counted as zero.
    """
    in_year = is_in_trailing_year(as_of_date)
    return (
        look_up(timeline.filter(in_year), daily_totals.filter(in_year), CLIENT_DATE_KEY)
        .groupBy("clv_cohort")
        .agg(
            safe_divide(F.sum("cents"), F.count("cents") * 100).alias("average_revenue")
        )
        .select("average_revenue", "clv_cohort")
    )


def compute_average_clv(timeline: DataFrame, as_of_date: Column) -> DataFrame:
    """Compute the mean CLV per cohort over the timeline rows dated ``as_of_date``."""
    return (
        filter_by_date(timeline, as_of_date)
        .groupBy("clv_cohort")
        .agg(exact_mean("clv").alias("avg_clv"))
    )


def compute_value_at_risk(clv: DataFrame, scores: DataFrame) -> DataFrame:
    """Sum CLV per historical date and cohort, unweighted and weighted by ``churn.valid_scores``."""
    daily_scores = scores.groupBy(*CLIENT_DATE_KEY).agg(
        F.max("churn_score").alias("churn_score")
    )
    return (
        get_daily_valuations(clv.filter(has_observation_type(HISTORICAL)))
        .filter(all_not_null("clv"))
        .join(daily_scores, CLIENT_DATE_KEY, "left")
        .groupBy("reporting_date", "clv_cohort")
        .agg(
            F.count("*").alias("client_count"),
            F.count("churn_score").alias("scored_clients"),
            F.sum("clv").cast("double").alias("total_clv"),
            F.sum(F.col("clv") * F.col("churn_score"))
            .cast("double")
            .alias("clv_at_risk"),
        )
    )


def backtest_clv(
    clv: DataFrame, revenue: DataFrame, margin: Decimal, months: int = 12
) -> DataFrame:
    """Compare each cohort's mean CLV on a past date with the profit realized afterwards.

    The valuation date is the latest historical date followed by ``months`` months of revenue.
    ``retention`` is the share of clients with revenue rows in the last of those months.
    """
    attributable = filter_attributable(revenue)
    reporting_date = F.col("reporting_date")
    has_full_horizon = reporting_date <= month_end(latest_month(attributable) - months)
    valuation_date = latest_date(
        clv.filter(has_observation_type(HISTORICAL) & has_full_horizon)
    )
    last_month = month_number(valuation_date) + months
    outcomes = (
        attributable.filter(
            (reporting_date > F.last_day(valuation_date))
            & (reporting_date <= month_end(last_month))
        )
        .groupBy("client_id")
        .agg(
            F.sum(to_cents("revenue")).alias("cents"),
            (month_number(F.max(reporting_date)) == last_month).alias("stayed"),
        )
    )
    client_count = F.count("*")
    profit = profit_from_cents(sum_or_zero("cents"), margin)
    return (
        get_daily_valuations(filter_by_date(clv, valuation_date))
        .join(outcomes, "client_id", "left")
        .groupBy("clv_cohort", reporting_date.alias("valued_on"))
        .agg(
            client_count.alias("client_count"),
            exact_mean("clv").alias("avg_clv"),
            safe_divide(profit, client_count).alias("avg_realized_profit"),
            safe_divide(F.count_if("stayed"), client_count).alias("retention"),
        )
    )


def estimate_clv_quantiles(
    clv: DataFrame, percents: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Compute approximate CLV quantiles per date and cohort using mergeable sketches."""
    fractions = [percent / 100 for percent in percents]
    estimates = F.percentile_approx(
        F.col("clv").cast("double"), fractions, QUANTILE_ACCURACY
    )
    by_percent = F.explode(F.map_from_arrays(F.lit(list(percents)), "estimates"))
    return (
        select_valuations(clv)
        .filter(all_not_null("clv"))
        .groupBy("reporting_date", "clv_cohort")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", by_percent.alias("quantile_percent", "clv"))
        .select(
            "reporting_date", "clv_cohort", "quantile_percent", "value_count", "clv"
        )
    )


def assign_control_group(clv: DataFrame, fraction: Decimal, seed: int) -> DataFrame:
    """Flag a reproducible random ``fraction`` of each cohort at time zero as the control group.

    Clients are ordered by a seeded hash and the first in each cohort are selected. The sample size
    is rounded stochastically, so that every client's selection probability is exactly ``fraction``.
    """
    hashed_clients = get_clients_at_time_zero(clv).select(
        "client_id",
        "clv_cohort",
        salted_hash(f"lottery:{seed}", "client_id").alias("ticket"),
    )
    block = F.shiftright("ticket", HASH_BITS - SAMPLING_BLOCK_BITS)
    ranked = with_running_totals(
        hashed_clients,
        {"clients": F.lit(1)},
        ["ticket", "client_id"],
        block,
        within=["clv_cohort"],
    )
    numerator, denominator = fraction.as_integer_ratio()
    rounding_offset = salted_hash(f"last place:{seed}", "clv_cohort") % denominator
    in_control = (
        to_wide_decimal("clients_before") + 1
    ) * denominator <= to_wide_decimal("clients_total") * numerator + rounding_offset
    return ranked.select(
        "client_id",
        "clv_cohort",
        F.col("clients_total").alias("cohort_clients"),
        in_control.alias("in_control"),
    )
