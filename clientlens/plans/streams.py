"""Streaming jobs. Each processes files added since its last run and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from clientlens.plans.context import Job
from clientlens.streaming import episodes, revenue, scores, triggers
from clientlens.streaming.runner import run_available_now


def stream_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new revenue with product name and profit; quarantine rows without client or date."""
    job = Job(spark, data_dir)
    revenue_stream = job.stream("client_revenue")
    product_dict = job["product_dict"]
    run_available_now(
        revenue.append_product_revenue(
            revenue_stream, product_dict, job.settings.margin, job.folder
        )
    )
    return revenue.read_accepted_revenue(spark, job.folder)


def stream_growth_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the latest growth flags for clients with new revenue."""
    job = Job(spark, data_dir)
    table = revenue.flags_table(spark, job.folder, job.settings.table_buckets)
    run_available_now(
        revenue.maintain_growth_flags(job.stream("client_revenue"), table)
    )
    return table.read().drop("periods")


def stream_latest_churn_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the latest churn score and score change per client and model."""
    job = Job(spark, data_dir)
    table = scores.scores_table(spark, job.folder, job.settings.table_buckets)
    run_available_now(scores.maintain_scores(job.stream("scored_data"), table))
    return scores.read_current_scores(table)


def stream_trigger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily trigger counts, handling late-arriving and redelivered rows."""
    job = Job(spark, data_dir)
    table = triggers.counts_table(spark, job.folder)
    run_available_now(triggers.maintain_counts(job.stream("trigger_data"), table))
    return table.read()


def stream_trigger_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's triggers into episodes, so an adviser calls once per episode."""
    job = Job(spark, data_dir)
    store = episodes.EpisodeStore.at(spark, job.folder, job.settings.table_buckets)
    run_available_now(episodes.maintain_episodes(job.stream("trigger_data"), store))
    return store.episodes.read()


def stream_trigger_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which triggers were followed up within 72 hours."""
    job = Job(spark, data_dir)
    table = triggers.responses_table(spark, job.folder)
    streams = (job.stream("trigger_data"), job.stream("trigger_details"))
    run_available_now(triggers.build_trigger_response_writer(*streams, table))
    return table.read()
