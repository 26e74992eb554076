"""Reports on client lifetime value (CLV), value cohorts and campaign-driven cohort transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.operators import campaigns, cohorts, timeline, transitions
from clientlens.operators.segments import get_behavioral_segments
from clientlens.plans.context import Job


def clv_split_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last historical and first projected valuation dates."""
    return timeline.get_split_dates(Job(spark, data_dir)["clv_projection"])


def clv_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CLV timeline before the split date, with the segments recorded at each date."""
    job = Job(spark, data_dir)
    is_historical = F.col("reporting_date") < timeline.split_date(job["clv_projection"])
    return timeline.cast_clv_to_double(
        timeline.build_clv_timeline(*job.timeline_inputs(), only=is_historical)
    )


def clv_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CLV timeline from the split date onward, with the segments at time zero."""
    job = Job(spark, data_dir)
    is_projected = F.col("reporting_date") >= timeline.split_date(job["clv_projection"])
    return timeline.cast_clv_to_double(
        timeline.build_clv_timeline(*job.timeline_inputs(), only=is_projected)
    )


def clv_data_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CLV timeline with the clusters from every segmentation run."""
    job = Job(spark, data_dir)
    all_run_segments = get_behavioral_segments(job["segmentation_score"], None)
    clv_timeline = timeline.build_clv_timeline(
        job["clv_projection"], job["client_business_segment"], all_run_segments
    )
    return timeline.cast_clv_to_double(clv_timeline)


def clv_trend_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CLV trend for each combination of business and behavioral segment."""
    return timeline.compute_trend_by_segment(*Job(spark, data_dir).timeline_inputs())


def clv_segments_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest segments as of each valuation date, to fill gaps in the timeline."""
    return timeline.get_segments_as_of(*Job(spark, data_dir).timeline_inputs())


def clv_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each client's CLV is projected to rise or fall, and when it peaks."""
    return timeline.compute_clv_outlook(Job(spark, data_dir)["clv_projection"])


def clv_backtest_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether the cohorts with the highest CLV a year ago generated the most profit."""
    job = Job(spark, data_dir)
    tables = (job["clv_projection"], job["client_revenue"])
    return cohorts.backtest_clv(*tables, job.settings.margin)


def revenue_timeline_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly coverage between the CLV timeline and the revenue data."""
    job = Job(spark, data_dir)
    clv_timeline = timeline.build_clv_timeline(*job.timeline_inputs())
    return timeline.reconcile_revenue(clv_timeline, job["client_revenue"])


def approx_clv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate CLV quantiles per date and cohort."""
    return cohorts.estimate_clv_quantiles(Job(spark, data_dir)["clv_projection"])


def control_group_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a control group by seeded stratified sampling, with the same fraction per cohort."""
    job = Job(spark, data_dir)
    sampling_args = (job.settings.control_share, job.settings.seed)
    return cohorts.assign_control_group(job["clv_projection"], *sampling_args)


def cohort_moves_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and modelled cohort transition probabilities."""
    job = Job(spark, data_dir)
    return transitions.compute_observed_transitions(
        job["clv_projection"], job["campaign_transition"]
    )


def cohort_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each cohort's client count over the next twelve periods."""
    job = Job(spark, data_dir)
    return transitions.cohort_forecast(
        job["campaign_transition"], job["clv_projection"]
    )


def campaign_value_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CLV uplift from running each campaign for one period."""
    job = Job(spark, data_dir)
    return campaigns.compute_uplift(job["campaign_transition"], job["clv_projection"])


def best_campaigns_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three campaigns by expected CLV uplift for each cohort."""
    job = Job(spark, data_dir)
    return campaigns.get_top_campaigns_by_cohort(
        job["campaign_transition"], job["clv_projection"]
    )


def campaign_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the steady-state cohort distribution for each campaign."""
    return campaigns.compute_steady_state(Job(spark, data_dir)["campaign_transition"])


def client_discounted_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the present value of each client's expected profit under the modelled transitions."""
    job = Job(spark, data_dir)
    tables = (job["campaign_transition"], job["clv_projection"], job["client_revenue"])
    return transitions.compute_discounted_profit(
        *tables, job.settings.margin, job.settings.discount
    )
