"""Reports on clients: overview, addresses, segments and triggers."""

from pyspark.sql import DataFrame, SparkSession

from clientlens.operators import (
    addresses,
    overview,
    run_quality,
    segments,
    timeline,
    triggers,
)
from clientlens.plans.context import Job


def client_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the landing page overview, one row per active client."""
    job = Job(spark, data_dir)
    return overview.client_overview(
        job["client_revenue"],
        job.valid_scores(),
        job["clv_projection"],
        job["client_business_segment"],
        job["trigger_data"],
    )


def client_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's dashboard address and most recent address."""
    return addresses.get_client_addresses(Job(spark, data_dir)["client_master"])


def state_value_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client count, total CLV and median CLV by state."""
    job = Job(spark, data_dir)
    return addresses.summarize_clv_by_state(job["clv_projection"], job["client_master"])


def latest_business_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business segments at time zero, which the projection carries forward."""
    clv, business, _ = Job(spark, data_dir).timeline_inputs()
    return timeline.get_segments_at_time_zero(business, clv)


def latest_behavioral_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the behavioral segments at time zero, which the projection carries forward."""
    clv, _, behavioral = Job(spark, data_dir).timeline_inputs()
    return timeline.get_segments_at_time_zero(behavioral, clv)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year client migration between behavioral segments."""
    return segments.segment_migration(Job(spark, data_dir)["segmentation_score"])


def behavioral_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, size, revenue and product depth of each behavioral segment."""
    job = Job(spark, data_dir)
    tables = (
        job["segmentation_score"],
        job["segmentation_dict"],
        job["client_revenue"],
    )
    return segments.profile_segments(*tables)


def segmentation_run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the CLV separation and stability of each segmentation run by date."""
    job = Job(spark, data_dir)
    return run_quality.compute_run_quality(
        job["segmentation_score"], job["clv_projection"]
    )


def trigger_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the adviser worklist with follow-up status and the churn score at trigger time."""
    job = Job(spark, data_dir)
    return triggers.build_worklist(
        job["trigger_data"], job["trigger_details"], job.valid_scores()
    )


def trigger_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the follow-up funnel for each trigger type, from assignment to acceptance."""
    job = Job(spark, data_dir)
    return triggers.build_funnel(job["trigger_data"], job["trigger_details"])


def trigger_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue in the quarters before and after a trigger, by trigger type."""
    job = Job(spark, data_dir)
    return triggers.compute_revenue_impact(job["trigger_data"], job["client_revenue"])


def trigger_effect_vs_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue change after each trigger type relative to matched controls."""
    job = Job(spark, data_dir)
    return triggers.estimate_effect_vs_controls(
        job["trigger_data"], job["client_revenue"]
    )
