"""Jobs that publish the dashboard tables, individually or in a full refresh."""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.operators import (
    churn,
    cohorts,
    growth,
    quality,
    revenue,
    snapshot,
    timeline,
)
from clientlens.operators.addresses import with_address, with_masked_address
from clientlens.operators.audit import compute_column_totals
from clientlens.operators.joins import union_by_name
from clientlens.operators.periods import latest_date
from clientlens.operators.transitions import compute_mean_transitions
from clientlens.plans.context import Job
from clientlens.settings import DEFAULT_SALT, ENV_PREFIX
from clientlens.sinks.destinations import ParquetDestination
from clientlens.sinks.table_names import (
    CHURN_FLAGS,
    CHURN_SCORES,
    CLIENT_REVENUE,
    COHORT_CLV,
    COHORT_REVENUE,
    COLLAPSED_SNAPSHOT,
    GROWTH_FLAGS,
    INDICATOR_NAMES,
    NAN_COUNTS,
    PRODUCT_REVENUE,
    DUPLICATE_PRODUCTS,
    SNAPSHOT,
    TIMELINE,
    TRANSITION_MATRIX,
    TRIGGER_COPIES,
)
from clientlens.workspace import persist_tables

log = logging.getLogger(__name__)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all inputs, overwrite the nine dashboard tables and return their sizes.

    Each table is fully overwritten, so an interrupted job can safely be rerun.
    """
    stored = refresh_tables(Job(spark, data_dir))
    return union_by_name(
        quality.compute_table_size(name, df) for name, df in stored.items()
    )


def refresh_tables(job: Job) -> dict[str, DataFrame]:
    """Run the dashboard refresh and return the nine stored tables."""
    with refresh_context(job) as (stored, _):
        return stored


@contextmanager
def refresh_context(
    job: Job, cached: Iterable[str] = ()
) -> Iterator[tuple[dict[str, DataFrame], dict[str, DataFrame]]]:
    """Refresh the dashboard and yield the nine stored tables and their source DataFrames.

    Shared intermediates and the ``cached`` tables stay persisted within the context to avoid
    recomputation.
    """
    job.inputs.open_all()
    extent = revenue.Extent.of(job["client_revenue"], with_products=True)
    _report_unattributable_revenue(extent)
    if job.settings.cast_inputs:
        for row in job.folder.overwrite(NAN_COUNTS, job.inputs.nan_counts()).collect():
            log.info("%s.%s has %d NaN values, which are read as null", *row)
    indicators = snapshot.indicator_names(extent.products)
    with dashboard_tables(job, extent) as tables, persist_tables(
        *(tables[name] for name in cached)
    ):
        stored = job.publish_all(
            tables,
            partial(_report_duplicate_products, job.folder, job["product_dict"]),
            partial(_report_indicators, job.folder, job.spark, indicators),
        )
        yield stored, tables


def refresh_with_column_totals(job: Job) -> DataFrame:
    """Refresh and return totals by published column name, for reconciling with another system."""
    published = {
        name: job.destination.read(job.spark, name) for name in refresh_tables(job)
    }
    return union_by_name(
        compute_column_totals(name, df, name == SNAPSHOT)
        for name, df in published.items()
    )


@contextmanager
def dashboard_tables(
    job: Job, extent: revenue.Extent
) -> Iterator[dict[str, DataFrame]]:
    """Yield the nine dashboard DataFrames, which should be evaluated within the context."""
    add_address = (
        _masked_address_transform(job)
        if job.settings.mask_addresses
        else _real_address_transform(job)
    )
    as_of_date = extent.latest
    indicators = snapshot.indicator_names(extent.products)
    revenue_df = job["client_revenue"]

    # Persist these three intermediates because each feeds several tables.
    totals = job.revenue_totals()
    churn_history = job.churn_history().drop("score_vector")
    clv_timeline = timeline.build_clv_timeline(*job.timeline_inputs())
    with persist_tables(totals, churn_history, clv_timeline):
        yield {
            GROWTH_FLAGS: growth.compute_growth_flags_for_date(totals, as_of_date),
            TRANSITION_MATRIX: compute_mean_transitions(job["campaign_transition"]),
            CHURN_SCORES: churn.select_churn_scores(churn_history),
            CHURN_FLAGS: churn.select_churn_flags(churn_history),
            PRODUCT_REVENUE: revenue.product_revenue(revenue_df, job.settings.margin),
            TIMELINE: timeline.cast_clv_to_double(clv_timeline),
            SNAPSHOT: snapshot.client_snapshot(
                *job.timeline_inputs(), revenue_df, add_address, indicators
            ),
            COHORT_REVENUE: cohorts.compute_average_revenue(
                clv_timeline, totals, as_of_date
            ),
            COHORT_CLV: cohorts.compute_average_clv(clv_timeline, as_of_date),
        }


def growth_flags_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish 3-, 6-, 9- and 12-period growth flags for clients active on the latest date."""
    job = Job(spark, data_dir)
    extent = revenue.Extent.of(job["client_revenue"])
    _report_unattributable_revenue(extent)
    return job.publish(
        GROWTH_FLAGS,
        growth.compute_growth_flags_for_date(job.revenue_totals(), extent.latest),
    )


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish transition probabilities between CLV cohorts, averaged across campaigns."""
    job = Job(spark, data_dir)
    return job.publish(
        TRANSITION_MATRIX, compute_mean_transitions(job["campaign_transition"])
    )


def churn_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the configured model's churn score history for current clients."""
    job = Job(spark, data_dir)
    return job.publish(CHURN_SCORES, churn.select_churn_scores(job.churn_history()))


def churn_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the configured model's churn flag history for current clients."""
    job = Job(spark, data_dir)
    return job.publish(CHURN_FLAGS, churn.select_churn_flags(job.churn_history()))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each revenue row with its product and profit."""
    job = Job(spark, data_dir)
    report_task = partial(_report_duplicate_products, job.folder, job["product_dict"])
    product_revenue_df = revenue.product_revenue(
        job["client_revenue"], job.settings.margin
    )
    return job.publish_all({PRODUCT_REVENUE: product_revenue_df}, report_task)[
        PRODUCT_REVENUE
    ]


def rev_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue per client and date, including null keys so that totals reconcile."""
    job = Job(spark, data_dir)
    return job.publish(CLIENT_REVENUE, revenue.client_revenue(job["client_revenue"]))


def clv_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CLV timeline with segments from the configured segmentation run."""
    job = Job(spark, data_dir)
    return job.publish(
        TIMELINE,
        timeline.cast_clv_to_double(
            timeline.build_clv_timeline(*job.timeline_inputs())
        ),
    )


def avg_revenue_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each CLV cohort's mean revenue per client and date over the trailing year."""
    job = Job(spark, data_dir)
    totals = job.revenue_totals()
    as_of_date = latest_date(job["client_revenue"])
    clv_timeline = timeline.build_clv_timeline(
        *job.timeline_inputs(), only=cohorts.is_in_trailing_year(as_of_date)
    )
    return job.publish(
        COHORT_REVENUE,
        cohorts.compute_average_revenue(clv_timeline, totals, as_of_date),
    )


def avg_clv_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each cohort's mean CLV on the latest revenue date."""
    job = Job(spark, data_dir)
    as_of_date = latest_date(job["client_revenue"])
    clv_timeline = timeline.build_clv_timeline(
        *job.timeline_inputs(), only=F.col("reporting_date") == as_of_date
    )
    return job.publish(
        COHORT_CLV, cohorts.compute_average_clv(clv_timeline, as_of_date)
    )


def client_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the time-zero client snapshot with product indicators, one row per revenue row."""
    job = Job(spark, data_dir)
    result = _publish_snapshot(
        job, SNAPSHOT, snapshot.client_snapshot, _real_address_transform(job)
    )
    return snapshot.with_indicated_product(*result)


def client_snapshot_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the snapshot with masked state and ZIP values, without reading real addresses."""
    job = Job(spark, data_dir)
    result = _publish_snapshot(
        job, SNAPSHOT, snapshot.client_snapshot, _masked_address_transform(job)
    )
    return snapshot.with_indicated_product(*result)


def client_snapshot_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the snapshot with one row per client and indicators for all products held."""
    job = Job(spark, data_dir)
    build_snapshot = snapshot.build_collapsed_snapshot
    add_address = _real_address_transform(job)
    result = _publish_snapshot(job, COLLAPSED_SNAPSHOT, build_snapshot, add_address)
    return snapshot.with_indicated_products(*result)


def trigger_tables_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish unchanged copies of the two trigger tables, and profile their columns."""
    job = Job(spark, data_dir)
    sources = {
        name: job.inputs.as_delivered(table) for name, table in TRIGGER_COPIES.items()
    }
    copies = job.publish_all(sources)
    return union_by_name(
        quality.profile_columns(name, df) for name, df in copies.items()
    )


def _real_address_transform(job: Job) -> Callable[[DataFrame], DataFrame]:
    return partial(with_address, master=job["client_master"])


def _masked_address_transform(job: Job) -> Callable[[DataFrame], DataFrame]:
    if job.settings.mask_salt == DEFAULT_SALT:
        log.warning(
            "addresses are masked with the built-in salt: set %sMASK_SALT", ENV_PREFIX
        )
    return partial(with_masked_address, salt=job.settings.mask_salt)


def _publish_snapshot(
    job: Job,
    table: str,
    build_snapshot: Callable[..., DataFrame],
    add_address: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, dict[str, str]]:
    revenue_df = job["client_revenue"]
    indicators = snapshot.product_indicators(revenue_df)
    snapshot_df = build_snapshot(
        *job.timeline_inputs(), revenue_df, add_address, indicators
    )
    report_task = partial(_report_indicators, job.folder, job.spark, indicators)
    return job.publish_all({table: snapshot_df}, report_task)[table], indicators


def _report_unattributable_revenue(extent: revenue.Extent) -> None:
    row_count = extent.unattributable_rows
    level = logging.WARNING if row_count else logging.INFO
    log.log(
        level,
        "%d client_revenue rows lack a client or a date and get no growth flags",
        row_count,
    )


def _report_duplicate_products(
    folder: ParquetDestination, dictionary: DataFrame
) -> None:
    if duplicate_count := folder.overwrite(
        DUPLICATE_PRODUCTS, quality.find_duplicate_products(dictionary)
    ).count():
        report_path = folder.path(DUPLICATE_PRODUCTS)
        log.warning(
            "product_dict lists %d ids more than once: see %s",
            duplicate_count,
            report_path,
        )


def _report_indicators(
    folder: ParquetDestination, spark: SparkSession, indicators: Mapping[str, str]
) -> None:
    columns = {"product_id": indicators.keys(), "column_name": indicators.values()}
    arrow_table = pa.table(
        {name: pa.array(values, pa.string()) for name, values in columns.items()}
    )
    folder.overwrite(INDICATOR_NAMES, spark.createDataFrame(arrow_table).coalesce(1))
