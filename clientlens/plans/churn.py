"""Reports on upstream churn scores and client retention."""

from pyspark.sql import DataFrame, SparkSession

from clientlens.operators import churn, churn_quality, cohorts, retention
from clientlens.plans.context import Job


def current_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List current clients with the date each was last scored by the configured model."""
    job = Job(spark, data_dir)
    return churn.current_clients(
        job["scored_data"], job.settings.sample_id, job.settings.model_id
    )


def churn_data_from_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current clients' score history from the model that outputs probability vectors."""
    job = Job(spark, data_dir)
    sample_and_model_ids = (job.settings.sample_id, job.settings.vector_model_id)
    return churn.churn_scores_from_vectors(
        churn.get_current_client_history(job["scored_data"], *sample_and_model_ids)
    )


def churn_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC and Brier score of each upstream model."""
    return churn_quality.compute_model_metrics(Job(spark, data_dir)["scored_data"])


def churn_gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the configured model's gains chart: churners captured per score decile."""
    job = Job(spark, data_dir)
    sample_and_model_ids = (job.settings.sample_id, job.settings.model_id)
    return churn_quality.compute_gains_by_decile(
        job["scored_data"], *sample_and_model_ids
    )


def churn_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's score drift from its initial distribution."""
    return churn_quality.compute_score_drift(Job(spark, data_dir)["scored_data"])


def churn_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's raw scores against observed churn rates."""
    return churn_quality.calibrate_scores(Job(spark, data_dir)["scored_data"])


def churn_rate_by_growth_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each of the landing page's growth flags predicts churn."""
    job = Job(spark, data_dir)
    tables = (job.revenue_totals(), job["scored_data"])
    return retention.compute_churn_by_growth_flag(*tables, job.settings.sample_id)


def value_at_risk_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's CLV and the portion at risk from churn over time."""
    job = Job(spark, data_dir)
    return cohorts.compute_value_at_risk(job["clv_projection"], job.valid_scores())


def retention_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 100 clients by expected loss in each business segment."""
    job = Job(spark, data_dir)
    tables = (job["scored_data"], job["clv_projection"], job["client_business_segment"])
    return retention.retention_targets(
        *tables, job.settings.sample_id, job.settings.model_id
    )


def client_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by month for each monthly acquisition cohort."""
    return retention.compute_retention_curve(Job(spark, data_dir)["client_revenue"])


def client_survival_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate client survival probability by business segment and tenure."""
    job = Job(spark, data_dir)
    return retention.compute_survival_by_segment(
        job["client_revenue"], job["client_business_segment"]
    )
