"""Load raw revenue into monthly partitions, quarantining rows with a missing client or date.

The partition layout is ``outcome=.../reporting_month=...``. Valid rows have the outcome
``accepted``; any other outcome is a quarantine reason. All partitions are written in one pass.
"""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens import files
from clientlens.functions.numbers import from_cents, to_cents
from clientlens.operators.revenue import OUTCOMES, with_outcome
from clientlens.sinks.destinations import ParquetDestination
from clientlens.sources.schemas import schema_ddl

TABLE = "revenue"
PARTITION_COLUMNS = ["outcome", "reporting_month"]


def _write(revenue: DataFrame, path: str, overwrite_mode: str) -> DataFrame:
    output_df = with_outcome(revenue).withColumn(
        "reporting_month", F.last_day("reporting_date")
    )
    writer = output_df.hint("rebalance", *PARTITION_COLUMNS).write.partitionBy(
        *PARTITION_COLUMNS
    )
    writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode).parquet(
        path
    )
    return output_df


def load_revenue(revenue: DataFrame, destination: ParquetDestination) -> None:
    """Overwrite the entire table, including quarantined rows."""
    with destination.replacing(revenue.sparkSession, TABLE) as staging_path:
        _write(revenue, staging_path, "static")


def reload_month(
    revenue: DataFrame, destination: ParquetDestination, month_start: date
) -> None:
    """Overwrite only the given month's partitions, including quarantined rows."""
    spark = revenue.sparkSession
    path = destination.path(TABLE)
    month_end = month_start.replace(
        day=monthrange(month_start.year, month_start.month)[1]
    )
    written_df = _write(
        revenue.filter(F.col("reporting_date").between(month_start, month_end)),
        path,
        "dynamic",
    )
    # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
    for outcome in set(OUTCOMES) - {
        row.outcome for row in written_df.select("outcome").distinct().collect()
    }:
        partition_path = f"{path}/outcome={outcome}/reporting_month={month_end}"
        if files.exists(spark, partition_path):
            revenue.limit(0).write.mode("overwrite").parquet(partition_path)


def read_stored_revenue(
    spark: SparkSession, destination: ParquetDestination
) -> DataFrame:
    """Read accepted and quarantined rows with their ``outcome`` and ``reporting_month``."""
    schema = f"{schema_ddl('client_revenue')}, outcome string, reporting_month date"
    return spark.read.schema(schema).parquet(destination.path(TABLE))


def summarize_load(stored_df: DataFrame) -> DataFrame:
    """Aggregate row counts and revenue from ``read_stored_revenue`` by outcome and month."""
    return stored_df.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        from_cents(F.sum(to_cents("revenue"))).alias("revenue"),
    )
