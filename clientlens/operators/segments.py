"""The bank's business segments and the behavioral clusters of the segmentation runs.

When a client has several values on one date and a report needs only one, the maximum is used.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientlens.functions.dates import month_end, month_number
from clientlens.functions.numbers import from_cents, safe_divide, sum_or_zero, to_cents
from clientlens.functions.predicates import all_not_null, matches_optional_filter
from clientlens.operators.joins import broadcast_if_small
from clientlens.operators.periods import earliest_date


def get_daily_business_segment(business: DataFrame) -> DataFrame:
    """Return one non-null ``business_segment_id`` per client and date."""
    return (
        business.filter(all_not_null("business_segment_id"))
        .groupBy("client_id", "reporting_date")
        .agg(F.max("business_segment_id").alias("business_segment_id"))
    )


def get_behavioral_segments(scores: DataFrame, seg_score_id: int | None) -> DataFrame:
    """Return cluster assignments as ``behavioral_segment`` for one run, or all runs if None."""
    return scores.filter(matches_optional_filter("seg_score_id", seg_score_id)).select(
        "client_id", "reporting_date", F.col("cluster_id").alias("behavioral_segment")
    )


def _get_latest_run_dates(scores: DataFrame) -> DataFrame:
    """Return the latest ``reporting_date`` of each run."""
    latest_dates = scores.groupBy("seg_score_id").agg(
        F.max("reporting_date").alias("reporting_date")
    )
    return broadcast_if_small(latest_dates)


def segment_migration(scores: DataFrame, months: int = 12) -> DataFrame:
    """Count cluster transitions over each run's last ``months``; null marks an entry or exit."""
    assignments = scores.filter(all_not_null("cluster_id"))
    run_dates = _get_latest_run_dates(assignments)
    cutoff_date = month_end(month_number(earliest_date(run_dates)) - months - 1)
    months_ago = month_number("run_date") - month_number("reporting_date")
    transitions = (
        assignments.filter(F.col("reporting_date") > cutoff_date)
        .join(run_dates.withColumnRenamed("reporting_date", "run_date"), "seg_score_id")
        .filter(months_ago.isin(0, months))
        .groupBy("seg_score_id", "client_id")
        .agg(
            F.max(F.when(months_ago == months, F.col("cluster_id"))).alias(
                "cluster_from"
            ),
            F.max(F.when(months_ago == 0, F.col("cluster_id"))).alias("cluster_to"),
        )
        .groupBy("seg_score_id", "cluster_from", "cluster_to")
        .agg(F.count("*").alias("client_count"))
    )
    origin_window = Window.partitionBy("seg_score_id", "cluster_from")
    return transitions.withColumn(
        "share", safe_divide("client_count", F.sum("client_count").over(origin_window))
    )


def profile_segments(
    scores: DataFrame, dictionary: DataFrame, revenue: DataFrame
) -> DataFrame:
    """Compute each cluster's size, revenue and average product count on its run's latest date."""
    run_dates = _get_latest_run_dates(scores)
    # The joins already imply this filter, but stating it enables predicate pushdown to the scans.
    is_recent = F.col("reporting_date") >= earliest_date(run_dates)
    assignments = (
        scores.filter(is_recent)
        .join(run_dates, ["seg_score_id", "reporting_date"], "left_semi")
        .groupBy("seg_score_id", "client_id", "reporting_date")
        .agg(F.max("cluster_id").alias("cluster_id"))
    )
    client_totals = (
        revenue.filter(is_recent & all_not_null("client_id"))
        .join(run_dates, "reporting_date", "left_semi")
        .groupBy("client_id", "reporting_date")
        .agg(
            F.sum(to_cents("revenue")).alias("cents"),
            F.count_distinct("product_id").alias("products"),
        )
    )
    cluster_key = ["seg_score_id", "cluster_id"]
    segment_names = dictionary.groupBy(*cluster_key).agg(
        F.min("segment_name").alias("segment_name")
    )
    return (
        assignments.join(client_totals, ["client_id", "reporting_date"], "left")
        .groupBy(*cluster_key)
        .agg(
            F.count("*").alias("client_count"),
            from_cents(sum_or_zero("cents")).alias("revenue"),
            safe_divide(sum_or_zero("products"), F.count("*")).alias("avg_products"),
        )
        .join(segment_names, cluster_key, "left")
        .select(*cluster_key, "segment_name", "client_count", "revenue", "avg_products")
    )
