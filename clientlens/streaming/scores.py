"""Streaming updates to each client's latest churn score per model, allowing out-of-order runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clientlens.functions.predicates import all_not_null
from clientlens.operators.churn import has_valid_score
from clientlens.sinks.destinations import ParquetDestination
from clientlens.sinks.keyed_table import KeyedTable
from clientlens.sinks.stored_table import Layout
from clientlens.streaming.runner import foreach_batch

SCORE_KEY = ["sample_id", "model_id", "client_id"]
SCHEMA = (
    "sample_id int, model_id int, client_id bigint, reporting_date date, score decimal(18,6), "
    "previous_date date, previous_score decimal(18,6)"
)


def scores_table(
    spark: SparkSession, destination: ParquetDestination, num_buckets: int
) -> KeyedTable:
    """Return the table of the latest two daily scores, one row per sample, model and client."""
    path = destination.path("live_churn_scores")
    return KeyedTable(spark, path, SCHEMA, SCORE_KEY, Layout.by_client(num_buckets))


def _get_daily_max_scores(scores_df: DataFrame) -> DataFrame:
    return scores_df.groupBy(*SCORE_KEY, "reporting_date").agg(
        F.max("score").alias("score")
    )


def _merge_latest_two_scores(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    unpivot_expr = F.stack(
        F.lit(2), "reporting_date", "score", "previous_date", "previous_score"
    )
    unpivoted_df = stored.select(
        *SCORE_KEY, unpivot_expr.alias("reporting_date", "score")
    )
    recency_window = Window.partitionBy(*SCORE_KEY).orderBy(F.desc("reporting_date"))
    scores_df = arrived.unionByName(unpivoted_df.filter(all_not_null("reporting_date")))
    return (
        _get_daily_max_scores(scores_df.repartition(*SCORE_KEY))
        .withColumns(
            {
                "previous_date": F.lead("reporting_date").over(recency_window),
                "previous_score": F.lead("score").over(recency_window),
                "age": F.row_number().over(recency_window),
            }
        )
        .filter(F.col("age") == 1)
        .drop("age")
    )


def maintain_scores(scores_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Maintain the top valid score on each of the latest two dates per sample, model and client."""

    def upsert_batch(batch_df: DataFrame, change_id: str) -> None:
        table.upsert(
            change_id, _get_daily_max_scores(batch_df), _merge_latest_two_scores
        )

    score = F.col("scores").alias("score")
    valid_df = scores_df.filter(has_valid_score()).select(
        *SCORE_KEY, "reporting_date", score
    )
    return foreach_batch(valid_df, table.path, upsert_batch)


def read_current_scores(table: KeyedTable) -> DataFrame:
    """Read the latest scores and their exact change since the previous reporting date."""
    return table.read().select(
        *SCORE_KEY,
        "reporting_date",
        F.col("score").cast("double").alias("churn_score"),
        "previous_date",
        (F.col("score") - F.col("previous_score")).cast("double").alias("score_change"),
    )
