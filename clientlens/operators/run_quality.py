"""Quality metrics for segmentation runs: explained variance of CLV ranks and cluster stability."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientlens.functions.numbers import safe_divide, to_wide_decimal
from clientlens.functions.predicates import all_not_null
from clientlens.operators.ranking import magnitude_block, with_running_totals
from clientlens.operators.timeline import get_daily_valuations
from clientlens.sources.schemas import CLIENT_DATE_KEY
from clientlens.workspace import checkpoint_dataframe

RUN_DATE_KEY = ["seg_score_id", "reporting_date"]


def _compute_explained_variance(assignments: DataFrame, clv: DataFrame) -> DataFrame:
    """Compute the between-cluster share of the variance in client CLV ranks."""
    clv_counts = checkpoint_dataframe(
        assignments.join(
            get_daily_valuations(clv).filter(all_not_null("clv")), CLIENT_DATE_KEY
        )
        .groupBy(*RUN_DATE_KEY, "clv", "cluster_id")
        .agg(F.count("*").alias("n"))
    )
    tie_counts = clv_counts.groupBy(*RUN_DATE_KEY, "clv").agg(F.sum("n").alias("tied"))
    ranked_values = with_running_totals(
        tie_counts,
        {"clients": F.col("tied")},
        ["clv"],
        magnitude_block(F.col("clv")),
        RUN_DATE_KEY,
    )
    # A tie group's average rank minus the overall mean rank, doubled to keep it an integer.
    rank_offset = 2 * F.col("clients_before") + F.col("tied") - F.col("clients_total")
    sums_of_squares = (
        clv_counts.join(ranked_values, [*RUN_DATE_KEY, "clv"])
        .groupBy(*RUN_DATE_KEY, "cluster_id")
        .agg(
            safe_divide(
                F.sum(to_wide_decimal("n") * rank_offset) ** 2, F.sum("n")
            ).alias("between"),
            F.sum(F.col("n") * rank_offset**2).alias("overall"),
        )
    )
    explained_share = safe_divide(F.sum("between"), F.sum("overall"))
    return sums_of_squares.groupBy(*RUN_DATE_KEY).agg(
        explained_share.alias("explained_share")
    )


def _compute_adjusted_rand_index(
    assignments: DataFrame, run_dates: DataFrame
) -> DataFrame:
    """Compute the adjusted Rand index against the run's previous date from transition counts."""
    date_col = F.col("reporting_date")
    previous_date = F.lag(date_col).over(
        Window.partitionBy("seg_score_id").orderBy(date_col)
    )
    client_window = Window.partitionBy("seg_score_id", "client_id").orderBy(date_col)
    transitions = checkpoint_dataframe(
        assignments.withColumns(
            {
                "previous": F.lag(date_col).over(client_window),
                "former": F.lag("cluster_id").over(client_window),
            }
        )
        .groupBy(*RUN_DATE_KEY, "previous", "former", "cluster_id")
        .agg(F.count("*").alias("n"))
        .join(
            run_dates.select(*RUN_DATE_KEY, previous_date.alias("previous")),
            [*RUN_DATE_KEY, "previous"],
        )
    )

    def count_pairs(name: str, *cluster_cols: str) -> DataFrame:
        sizes = transitions.groupBy(*RUN_DATE_KEY, *cluster_cols).agg(
            to_wide_decimal(F.sum("n")).alias("n")
        )
        return sizes.groupBy(*RUN_DATE_KEY).agg(
            F.sum(F.col("n") * (F.col("n") - 1)).alias(name)
        )

    pair_counts = (
        count_pairs("every")
        .join(count_pairs("before", "former"), RUN_DATE_KEY)
        .join(count_pairs("now", "cluster_id"), RUN_DATE_KEY)
        .join(count_pairs("always", "former", "cluster_id"), RUN_DATE_KEY)
    )
    total, previous, current, joint = map(F.col, ("every", "before", "now", "always"))
    ari = safe_divide(
        2 * (joint * total - previous * current),
        (previous + current) * total - 2 * previous * current,
    )
    return pair_counts.select(*RUN_DATE_KEY, ari.alias("stability"))


def compute_run_quality(scores: DataFrame, clv: DataFrame) -> DataFrame:
    """Compute client and cluster counts, ``explained_share`` and ``stability`` per run and date.

    Each client counts once per date, using its maximum cluster id and CLV. The share is null with
    fewer than two distinct CLVs, and stability is null where the adjusted Rand index is undefined.
    """
    assignments = checkpoint_dataframe(
        scores.filter(all_not_null("cluster_id"))
        .groupBy(*RUN_DATE_KEY, "client_id")
        .agg(F.max("cluster_id").alias("cluster_id"))
    )
    run_dates = checkpoint_dataframe(
        assignments.groupBy(*RUN_DATE_KEY).agg(
            F.count("*").alias("client_count"),
            F.count_distinct("cluster_id").alias("cluster_count"),
        )
    )
    metrics = _compute_explained_variance(assignments, clv).join(
        _compute_adjusted_rand_index(assignments, run_dates), RUN_DATE_KEY, "full"
    )
    return run_dates.join(metrics, RUN_DATE_KEY, "left")
