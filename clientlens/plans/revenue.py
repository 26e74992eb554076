"""Reports on revenue and revenue growth."""

from pyspark.sql import DataFrame, SparkSession

from clientlens.operators import growth, revenue_reports
from clientlens.operators.revenue import (
    filter_attributable,
    client_revenue,
    label_revenue_by_product,
)
from clientlens.plans.context import Job


def client_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per client and date, excluding rows missing either key."""
    return client_revenue(filter_attributable(Job(spark, data_dir)["client_revenue"]))


def revenue_with_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each revenue row with its product name, if the dictionary has one."""
    job = Job(spark, data_dir)
    return label_revenue_by_product(job["client_revenue"], job["product_dict"])


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue over the trailing and prior 3, 6, 9 and 12 periods per client and date."""
    return growth.compute_rolling_revenue(Job(spark, data_dir).revenue_totals())


def growth_flags_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth flags for every client and date."""
    return growth.compute_growth_flags(Job(spark, data_dir).revenue_totals())


def growth_flags_full_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth flags, requiring both compared window frames to be complete."""
    return growth.compute_growth_flags(
        Job(spark, data_dir).revenue_totals(), require_full_frames=True
    )


def growth_flags_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth flags over calendar months for all clients, including inactive ones."""
    return growth.compute_calendar_growth_flags(Job(spark, data_dir)["client_revenue"])


def growth_share_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of growing clients per business segment, date and horizon."""
    job = Job(spark, data_dir)
    return growth.compute_growth_share_by_segment(
        job.revenue_totals(), job["client_business_segment"]
    )


def profit_by_year_product_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue, profit and client counts by year, product and business segment."""
    job = Job(spark, data_dir)
    business_segments = job["client_business_segment"]
    return revenue_reports.build_profit_cube(
        job["client_revenue"], business_segments, job.settings.margin
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change from each month's opening revenue to its closing revenue."""
    return revenue_reports.build_revenue_bridge(Job(spark, data_dir)["client_revenue"])


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clients by last year's revenue and compute the cumulative revenue share."""
    return revenue_reports.compute_concentration(Job(spark, data_dir)["client_revenue"])


def approx_revenue_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each client a revenue decile per year using approximate quantiles."""
    return revenue_reports.assign_yearly_bands(Job(spark, data_dir)["client_revenue"])


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly revenue over three standard deviations from the client's trailing-year mean."""
    return revenue_reports.detect_anomalies(Job(spark, data_dir)["client_revenue"])
