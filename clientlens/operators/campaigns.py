"""Marketing campaign uplift, based on changes in transition probabilities between value cohorts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientlens.functions.numbers import exact_mean, sum_or_zero
from clientlens.functions.predicates import all_not_null
from clientlens.operators import markov
from clientlens.operators.joins import broadcast_if_small
from clientlens.operators.timeline import get_clients_at_time_zero
from clientlens.operators.transitions import FROM, TO

NEGLIGIBLE_SHARE = 1e-9


def _compute_transition_gains(transitions: DataFrame, clv: DataFrame) -> DataFrame:
    """Compute the origin cohort's ``clients`` and per-client ``gain`` by campaign and transition.

    Cohort sizes and mean CLVs are as of time zero. The gain is null if any input to it is missing.
    """
    cohort_stats = broadcast_if_small(
        get_clients_at_time_zero(clv)
        .filter(all_not_null("clv_cohort", "clv"))
        .groupBy("clv_cohort")
        .agg(F.count("*").alias("clients"), exact_mean("clv").alias("mean_clv"))
    )
    probability_delta = exact_mean(
        F.col("probability_after") - F.col("probability_before")
    )
    return (
        transitions.groupBy("campaign_id", FROM, TO)
        .agg(probability_delta.alias("shift"))
        .join(
            cohort_stats.select(F.col("clv_cohort").alias(FROM), "clients"),
            FROM,
            "left",
        )
        .join(
            cohort_stats.select(F.col("clv_cohort").alias(TO), "mean_clv"), TO, "left"
        )
        .withColumn(
            "gain", F.when(all_not_null("clients"), F.col("shift") * F.col("mean_clv"))
        )
    )


def compute_uplift(transitions: DataFrame, clv: DataFrame) -> DataFrame:
    """Compute each campaign's total CLV uplift over one period."""
    total = sum_or_zero(F.col("clients") * F.col("gain"))
    return (
        _compute_transition_gains(transitions, clv)
        .groupBy("campaign_id")
        .agg(F.count("gain").alias("pair_count"), total.alias("uplift"))
    )


def get_top_campaigns_by_cohort(
    transitions: DataFrame, clv: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each cohort's top campaigns by per-client gain, which must round to a cent or more."""
    rank_window = Window.partitionBy("clv_cohort").orderBy(
        F.desc("gain_per_client"), "campaign_id"
    )
    return (
        _compute_transition_gains(transitions, clv)
        .groupBy(F.col(FROM).alias("clv_cohort"), "campaign_id")
        .agg(
            F.max("clients").alias("client_count"),
            F.round(F.sum("gain"), 2).alias("gain_per_client"),
        )
        .filter(F.col("gain_per_client") > 0)
        .withColumn("campaign_rank", F.row_number().over(rank_window))
        .filter(F.col("campaign_rank") <= top_n)
        .select(
            "clv_cohort",
            "campaign_rank",
            "campaign_id",
            "client_count",
            "gain_per_client",
        )
    )


def compute_steady_state(transitions: DataFrame) -> DataFrame:
    """Compute the steady-state cohort distribution for each campaign if it runs indefinitely.

    Cohorts that a campaign does not cover use the baseline transition probabilities.
    """

    def weight_expr(probability_col: str) -> Column:
        return exact_mean(
            F.when(F.col(probability_col) > 0, F.col(probability_col))
        ).alias("weight")

    edges = transitions.filter(all_not_null(FROM, TO))
    edges = edges.withColumnsRenamed(dict(zip((FROM, TO), markov.TRANSITION_KEY)))
    shares = markov.compute_long_run_shares(
        chains=edges.groupBy("campaign_id", *markov.TRANSITION_KEY).agg(
            weight_expr("probability_after")
        ),
        default=edges.groupBy(*markov.TRANSITION_KEY).agg(
            weight_expr("probability_before")
        ),
        by="campaign_id",
    )
    share = F.when(F.col("share") < NEGLIGIBLE_SHARE, 0.0).otherwise(F.col("share"))
    return shares.select(
        "campaign_id", F.col("state").alias("clv_cohort"), share.alias("share")
    )
