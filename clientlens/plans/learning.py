"""Jobs that train models and evaluate them on held-out months."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.models import churn, clusters, forecast, lifetime_value, offers
from clientlens.operators.joins import union_by_name
from clientlens.operators.products import get_holdings
from clientlens.plans.context import Job

log = logging.getLogger(__name__)


def churn_model_from_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn probabilities from revenue, then write and log the holdout metrics."""
    job = Job(spark, data_dir)
    settings = job.settings
    predictions = churn.predict_churn(
        job["scored_data"],
        job["client_revenue"],
        settings.sample_id,
        settings.train_until,
        settings.score_from,
    )
    _report_metrics(job, "churn_model_holdout", churn.evaluate_holdout(predictions))
    return predictions


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest client revenue forecasts on the latest quarter, then write and log the errors."""
    job = Job(spark, data_dir)
    forecasts = forecast.backtest(job["client_revenue"])
    _report_metrics(
        job, "revenue_forecast_errors", forecast.compute_forecast_errors(forecasts)
    )
    return forecasts


def revenue_forecast_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-quarter revenue per active client, using the ``revenue_forecast`` method."""
    return forecast.forecast_next_quarter(Job(spark, data_dir)["client_revenue"])


def behavioral_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into six new behavioral segments by product mix."""
    job = Job(spark, data_dir)
    return clusters.behavioral_clusters(job["client_revenue"], job.settings.seed)


def next_product_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three products per client, holding out the last six months from training."""
    train_df, _ = offers.split_holdings(Job(spark, data_dir)["client_revenue"])
    return offers.recommend_products(train_df)


def current_product_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three products per client, training on all holdings to date."""
    return offers.recommend_products(
        get_holdings(Job(spark, data_dir)["client_revenue"])
    )


def next_product_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recommender's hit rate with a popularity baseline on the last six months."""
    train_df, holdout_df = offers.split_holdings(Job(spark, data_dir)["client_revenue"])
    return union_by_name(
        offers.hit_rate(
            offers.recommend_products(train_df, personal=is_personalized), holdout_df
        ).select(F.lit(method).alias("method"), "*")
        for method, is_personalized in (("learned", True), ("most_popular", False))
    )


def clv_projection_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit and publish the cohorts, CLV projections and cohort transitions.

    The two tables can replace ``clv_projection`` and ``campaign_transition``, but only together.
    """
    job = Job(spark, data_dir)
    settings = job.settings
    clv, business, behavioral = job.timeline_inputs()
    projection, transitions = lifetime_value.refit_projection(
        job["client_revenue"],
        business,
        behavioral,
        clv,
        settings.margin,
        settings.discount,
        settings.seed,
    )
    tables = {
        "CLV_Projection_Refit": projection,
        "Campaign_Transition_Refit": transitions,
    }
    return job.publish_all(tables)["CLV_Projection_Refit"]


def _report_metrics(job: Job, name: str, metrics: DataFrame) -> None:
    """Write and log a metrics report with one row per method."""
    for row in job.folder.overwrite(name, metrics).collect():
        log.info("%s: %s", name, row.asDict())
