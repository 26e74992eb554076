"""Input validation and output audits to run before and after a refresh."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from clientlens.errors import LoadError
from clientlens.operators import addresses, audit, feeds, quality, revenue
from clientlens.operators.joins import union_by_name
from clientlens.plans import dashboard
from clientlens.plans.context import Job
from clientlens.sinks.table_names import (
    CHURN_FLAGS,
    CHURN_SCORES,
    COHORT_REVENUE,
    GROWTH_FLAGS,
    PRODUCT_REVENUE,
    DASHBOARD_TABLES,
    SNAPSHOT,
    TIMELINE,
)
from clientlens.workspace import checkpoint_dataframe

# These tables are small relative to their inputs, so they are worth caching for reuse.
EXPENSIVE_TABLES = (GROWTH_FLAGS, SNAPSHOT, COHORT_REVENUE)


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the input schemas and publish the number of rows violating each data quality rule."""
    job = Job(spark, data_dir)
    job.inputs.open_all(quality.VALIDATED_TABLES)
    return job.publish("Input_Validation", quality.build_validation_report(job.inputs))


def input_volume_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and clients per feed and month to detect missing, partial or duplicate loads."""
    job = Job(spark, data_dir)
    return feeds.compute_monthly_volumes(job.inputs, job.settings.expected_month)


def input_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled product, segment, type and status codes for data owners to correct."""
    return feeds.find_code_variants(Job(spark, data_dir).inputs)


def revenue_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each month's revenue had arrived after one, two and more months."""
    return feeds.compute_arrival_lag(Job(spark, data_dir)["client_revenue"])


def snapshot_anonymity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients identifiable by their real address, to decide whether masking is needed."""
    job = Job(spark, data_dir)
    tables = (
        job["clv_projection"],
        job["client_business_segment"],
        job["client_master"],
    )
    return addresses.compute_k_anonymity(*tables)


def dashboard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the published dashboard tables against each other and against the inputs.

    Fails if any table is unreadable. If no destination is configured, a trial refresh is written
    to the shared folder and audited.
    """
    job = Job(spark, data_dir)
    if not (job.settings.output or job.database):
        with dashboard.refresh_context(job, cached=EXPENSIVE_TABLES) as (
            tables,
            expected,
        ):
            return _run_audit_checks(job, tables, expected)
    tables = _read_published_tables(job)
    extent = revenue.Extent.of(job["client_revenue"], with_products=True)
    with dashboard.dashboard_tables(job, extent) as expected:
        return _run_audit_checks(job, tables, expected)


def _run_audit_checks(
    job: Job, tables: dict[str, DataFrame], expected: dict[str, DataFrame]
) -> DataFrame:
    consistency_checks = [
        audit.check_product_revenue_matches_input(
            tables[PRODUCT_REVENUE], job["client_revenue"]
        ),
        audit.check_growth_flags_cover_latest_revenue(
            tables[GROWTH_FLAGS], tables[PRODUCT_REVENUE]
        ),
        audit.check_churn_flag_and_score_counts(
            tables[CHURN_FLAGS], tables[CHURN_SCORES]
        ),
        audit.check_snapshot_matches_timeline(tables[SNAPSHOT], tables[TIMELINE]),
        audit.check_snapshot_indicators_exclusive(tables[SNAPSHOT]),
    ]
    freshness_checks = [
        audit.check_matches_inputs(name, tables[name], expected[name])
        for name in DASHBOARD_TABLES
    ]
    return checkpoint_dataframe(union_by_name([*freshness_checks, *consistency_checks]))


def _read_published_tables(job: Job) -> dict[str, DataFrame]:
    tables = {}
    for name in DASHBOARD_TABLES:
        try:
            tables[name] = job.published(name)
        except (AnalysisException, Py4JJavaError) as error:
            raise LoadError(f"cannot read {name} in {job.destination}") from error
    return tables
