"""Streaming updates to the product revenue table and each client's latest growth flags."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clientlens.operators.growth import HORIZONS, flag_name, compute_latest_growth_flags
from clientlens.operators.joins import union_by_name
from clientlens.operators.revenue import (
    ACCEPTED,
    filter_attributable,
    compute_daily_totals,
    product_revenue,
    with_outcome,
    with_product_name,
)
from clientlens.sinks.destinations import ParquetDestination
from clientlens.sinks.keyed_table import KeyedTable
from clientlens.sinks.stored_table import Layout
from clientlens.sources.schemas import CLIENT_DATE_KEY
from clientlens.streaming.runner import foreach_batch, create_checkpointed_writer

PRODUCT_REVENUE_TABLE = "live_product_revenue"
PRODUCT_REVENUE_SCHEMA = (
    "client_id bigint, reporting_date date, product string, product_name string, "
    "revenue double, profit double, outcome string"
)
FLAGS_SCHEMA = (
    "client_id bigint, reporting_date date, sum_revenue double, "
    + "".join(f"{flag_name(horizon)} int, " for horizon in HORIZONS)
    + "periods array<struct<reporting_date date, cents bigint>>"
)


def append_product_revenue(
    revenue_df: DataFrame,
    products_df: DataFrame,
    margin: Decimal,
    destination: ParquetDestination,
) -> DataStreamWriter:
    """Append revenue rows enriched with product name and profit, partitioned by ``outcome``.

    Partitions other than ``accepted`` hold quarantined rows. A single file sink commits accepted
    and quarantined rows together, exactly once, in one pass over the input.
    """
    enriched_df = with_outcome(with_product_name(revenue_df, products_df))
    output_df = product_revenue(enriched_df, margin, "product_name", "outcome")
    path = destination.path(PRODUCT_REVENUE_TABLE)
    return (
        create_checkpointed_writer(output_df, path)
        .format("parquet")
        .partitionBy("outcome")
        .option("path", path)
    )


def _read_product_revenue(
    spark: SparkSession, destination: ParquetDestination
) -> DataFrame:
    return spark.read.schema(PRODUCT_REVENUE_SCHEMA).parquet(
        destination.path(PRODUCT_REVENUE_TABLE)
    )


def read_accepted_revenue(
    spark: SparkSession, destination: ParquetDestination
) -> DataFrame:
    """Read the committed rows that have a client ID and a reporting date."""
    return (
        _read_product_revenue(spark, destination)
        .filter(F.col("outcome") == ACCEPTED)
        .drop("outcome")
    )


def read_quarantined_revenue(
    spark: SparkSession, destination: ParquetDestination
) -> DataFrame:
    """Read the committed rows that were quarantined, with the reason in ``outcome``."""
    return _read_product_revenue(spark, destination).filter(
        F.col("outcome") != ACCEPTED
    )


def flags_table(
    spark: SparkSession, destination: ParquetDestination, num_buckets: int
) -> KeyedTable:
    """Return the table of each client's latest flags and the ``periods`` needed to update them."""
    path = destination.path("live_growth_flags")
    return KeyedTable(
        spark, path, FLAGS_SCHEMA, ["client_id"], Layout.by_client(num_buckets)
    )


def _merge_growth_flags(stored: DataFrame, totals: DataFrame) -> DataFrame:
    # Both inputs are pre-aggregated, so one shuffle by client serves both the sum and the flags.
    df = union_by_name(
        [stored.select("client_id", F.inline("periods")), totals]
    ).repartition("client_id")
    return compute_latest_growth_flags(
        df.groupBy(*CLIENT_DATE_KEY).agg(F.sum("cents").alias("cents"))
    )


def maintain_growth_flags(revenue_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Maintain one row per client with the growth flags for its latest reporting date.

    Each row stores the latest 24 totals. Dates are never removed, so older totals cannot become
    relevant again and the state per client stays bounded.
    """

    def upsert_batch(batch_df: DataFrame, change_id: str) -> None:
        table.upsert(change_id, compute_daily_totals(batch_df), _merge_growth_flags)

    return foreach_batch(
        filter_attributable(revenue_df).select(*CLIENT_DATE_KEY, "revenue"),
        table.path,
        upsert_batch,
    )
