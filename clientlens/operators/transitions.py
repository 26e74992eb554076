"""Modelled and observed transitions between CLV cohorts, and forecasts based on them."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientlens.functions.dates import month_number
from clientlens.functions.numbers import (
    exact_mean,
    profit_from_cents,
    safe_divide,
    sum_or_zero,
    to_cents,
)
from clientlens.functions.predicates import all_not_null
from clientlens.operators import markov
from clientlens.operators.joins import broadcast_if_small, look_up, union_by_name
from clientlens.operators.periods import filter_by_date
from clientlens.operators.timeline import (
    HISTORICAL,
    get_clients_at_time_zero,
    has_observation_type,
    time_zero,
    select_valuations,
)
from clientlens.workspace import checkpoint_dataframe

FROM = "clv_cohort_from"
TO = "clv_cohort_to"


def compute_mean_transitions(transitions: DataFrame) -> DataFrame:
    """Average the pre-campaign probability of each transition, without renormalizing."""
    return transitions.groupBy(FROM, TO).agg(
        exact_mean("probability_before").alias("probability")
    )


def _modelled_chain(transitions: DataFrame) -> DataFrame:
    matrix = compute_mean_transitions(transitions.filter(all_not_null(FROM, TO)))
    return matrix.filter(F.col("probability") > 0).toDF(
        *markov.TRANSITION_KEY, "weight"
    )


def compute_observed_transitions(clv: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compare transitions observed between consecutive historical months with modelled ones."""
    monthly_cohorts = (
        clv.filter(has_observation_type(HISTORICAL) & all_not_null("micro_segment_id"))
        .groupBy("client_id", month_number("reporting_date").alias("month"))
        .agg(F.max("micro_segment_id").alias(FROM))
    )
    client_window = Window.partitionBy("client_id").orderBy("month")
    is_consecutive = F.lead("month").over(client_window) == F.col("month") + 1
    observed = (
        monthly_cohorts.withColumn(
            TO, F.when(is_consecutive, F.lead(FROM).over(client_window))
        )
        .filter(all_not_null(TO))
        .groupBy(FROM, TO)
        .agg(F.count("*").alias("moves"))
    )
    modelled = compute_mean_transitions(transitions.filter(all_not_null(FROM, TO)))
    outgoing_total = F.sum("moves").over(Window.partitionBy(FROM))
    return (
        observed.join(modelled, [FROM, TO], "full")
        .fillna({"moves": 0})
        .select(
            FROM,
            TO,
            "moves",
            safe_divide("moves", outgoing_total).alias("observed_probability"),
            F.col("probability").alias("modelled_probability"),
        )
    )


def cohort_forecast(
    transitions: DataFrame, clv: DataFrame, steps: int = 12
) -> DataFrame:
    """Return the expected size of each cohort at time zero and for the next ``steps`` periods."""
    initial_sizes = (
        get_clients_at_time_zero(clv)
        .filter(all_not_null("clv_cohort"))
        .groupBy(F.col("clv_cohort").alias("state"))
        .agg(F.count("*").alias("amount"))
    )
    return markov.spread(_modelled_chain(transitions), initial_sizes, steps).select(
        "step",
        F.col("state").alias("clv_cohort"),
        F.col("amount").alias("expected_clients"),
    )


def compute_discounted_profit(
    transitions: DataFrame,
    clv: DataFrame,
    revenue: DataFrame,
    margin: Decimal,
    discount: Decimal,
) -> DataFrame:
    """Add each client's profit at time zero to its cohort's expected discounted future profit."""
    revenue_cents = revenue.select(
        "client_id", "reporting_date", to_cents("revenue").alias("cents")
    )
    clients = checkpoint_dataframe(
        filter_by_date(
            union_by_name([select_valuations(clv), revenue_cents]), time_zero(clv)
        )
        .groupBy("client_id")
        .agg(F.max("clv_cohort").alias("state"), sum_or_zero("cents").alias("cents"))
        .filter(all_not_null("state"))
    )
    mean_profit = safe_divide(profit_from_cents(F.sum("cents"), margin), F.count("*"))
    rewards = clients.groupBy("state").agg(mean_profit.alias("reward"))
    future_rewards = markov.compute_discounted_future_rewards(
        _modelled_chain(transitions), rewards, float(discount)
    )
    profit = profit_from_cents("cents", margin)
    return look_up(clients, broadcast_if_small(future_rewards), ["state"]).select(
        "client_id",
        F.col("state").alias("clv_cohort"),
        profit.alias("current_profit"),
        (profit + F.col("future")).alias("discounted_profit"),
    )
