"""Scores and flags of the upstream churn models.

A client is current if any model of the sample has a row for it on the sample's latest date. Passing
None for ``sample_id`` or ``model_id`` disables that filter.
"""

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientlens.functions.predicates import all_not_null, matches_optional_filter
from clientlens.operators.joins import look_up
from clientlens.operators.periods import latest_date, filter_by_date
from clientlens.sources.schemas import CLIENT_DATE_KEY


def has_valid_score() -> Column:
    """Match scores in [0, 1]. Upstream reports scoring failures as values outside that range."""
    return F.col("scores").between(0, 1)


def has_outcome() -> Column:
    """Match rows where it is known whether the client churned after the scoring date."""
    return F.col("flag").isin(0, 1)


def filter_by_sample(scored: DataFrame, sample_id: int | None) -> DataFrame:
    return scored.filter(matches_optional_filter("sample_id", sample_id))


def valid_scores(
    scored: DataFrame, sample_id: int | None, model_id: int | None
) -> DataFrame:
    """Return the model's valid scores as ``churn_score``, possibly several per client and date."""
    return (
        filter_by_sample(scored, sample_id)
        .filter(matches_optional_filter("model_id", model_id) & has_valid_score())
        .select(*CLIENT_DATE_KEY, F.col("scores").alias("churn_score"))
    )


def get_current_client_history(
    scored: DataFrame, sample_id: int | None, model_id: int | None
) -> DataFrame:
    """Return all of the model's rows for current clients, including duplicates."""
    sample = filter_by_sample(scored, sample_id)
    current_clients = filter_by_date(sample, latest_date(sample)).select("client_id")
    history = sample.filter(matches_optional_filter("model_id", model_id))
    return look_up(history, current_clients.distinct(), ["client_id"], "left_semi")


def select_churn_scores(history: DataFrame) -> DataFrame:
    """Select the raw scores from the output of ``get_current_client_history``."""
    score = F.col("scores").cast("double").alias("churn_score")
    return history.select(*CLIENT_DATE_KEY, "model_id", score)


def select_churn_flags(history: DataFrame) -> DataFrame:
    """Select the raw flags from the output of ``get_current_client_history``."""
    return history.select(*CLIENT_DATE_KEY, F.col("flag").alias("churn_flag"))


def churn_scores_from_vectors(history: DataFrame) -> DataFrame:
    """Extract churn scores from the probability vectors in ``get_current_client_history`` output.

    ``score_vector`` is an array or ML vector of retention and churn probabilities. The score is
    null if the second element is missing or not finite.
    """
    probabilities = F.col("score_vector")
    if isinstance(history.schema["score_vector"].dataType, VectorUDT):
        probabilities = F.when(
            probabilities.isNotNull(), vector_to_array(probabilities)
        )
    churn_probability = F.get(probabilities, 1)
    # Spark orders NaN above infinity, so this one comparison rules out both.
    score = F.when(F.abs(churn_probability) < float("inf"), churn_probability).alias(
        "churn_score"
    )
    return history.select(*CLIENT_DATE_KEY, "model_id", score)


def current_clients(
    scored: DataFrame, sample_id: int | None, model_id: int | None
) -> DataFrame:
    """Return each current client's latest model count and score coverage for the given model."""
    sample = filter_by_sample(scored, sample_id)
    is_latest = F.col("reporting_date") == latest_date(sample)
    is_scored = matches_optional_filter("model_id", model_id) & all_not_null("scores")
    return (
        sample.filter(is_latest | is_scored)
        .select(
            "client_id",
            F.when(is_latest, F.col("model_id")).alias("current_model"),
            F.when(is_scored, F.col("reporting_date")).alias("scored_on"),
        )
        .groupBy("client_id")
        .agg(
            F.count_distinct("current_model").alias("model_count"),
            F.count_distinct("scored_on").alias("scored_dates"),
            F.max("scored_on").alias("last_scored_date"),
        )
        .filter(F.col("model_count") > 0)
    )
