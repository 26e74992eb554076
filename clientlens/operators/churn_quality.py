"""Evaluation of the upstream churn scores: ranking, gains, drift and calibration.

A case is a row with a valid score and a known outcome. Scores have six decimal places, so grouping
the cases by score yields at most 1,000,001 rows per model, regardless of input size.
"""

from collections.abc import Sequence
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientlens.functions.kernels import pool_adjacent_violators
from clientlens.functions.numbers import exact_mean, safe_divide, to_wide_decimal
from clientlens.functions.predicates import matches_optional_filter
from clientlens.operators.churn import has_outcome, has_valid_score, filter_by_sample
from clientlens.operators.ranking import with_row_index, with_running_totals
from clientlens.workspace import checkpoint_dataframe

MODEL_KEY = ("sample_id", "model_id")
SCORE_STEP = Decimal("0.000001")
SCORE_BLOCKS = 32
DRIFT_BANDS = 10


def _filter_labeled_scores(scored: DataFrame) -> DataFrame:
    return scored.where(has_valid_score() & has_outcome())


def _outcome_count_exprs() -> list[Column]:
    return [F.count("*").alias("case_count"), F.sum("flag").alias("churner_count")]


def _count_outcomes_by_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        _filter_labeled_scores(scored)
        .groupBy(*by, F.col("scores").alias("score"))
        .agg(*_outcome_count_exprs())
    )


def _outcome_sum_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("case_count", "churner_count")]


def _score_block() -> Column:
    """Bucket scores into ascending blocks. Blocks are narrower near 0, where most scores lie."""
    return F.floor(F.sqrt("score") * SCORE_BLOCKS).cast("int")


def compute_model_metrics(
    scored: DataFrame, by: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Compute the exact AUC, Brier score and mean score per model.

    The AUC uses the cumulative count of non-churners below each score, avoiding a pairwise join.
    """
    cases = F.col("case_count")
    positives = F.col("churner_count")
    negatives = cases - positives
    score = F.col("score").cast("double")
    ranked = with_running_totals(
        _count_outcomes_by_score(scored, by),
        {"stayers": negatives},
        ["score"],
        _score_block(),
        by,
    )
    twice_u_statistic = F.sum(
        to_wide_decimal(positives) * (2 * F.col("stayers_before") + negatives)
    )
    squared_errors = F.sum(positives * (1 - score) ** 2 + negatives * score**2)
    return ranked.groupBy(*by).agg(
        *_outcome_sum_exprs(),
        safe_divide(
            twice_u_statistic, 2 * to_wide_decimal(F.sum(positives)) * F.sum(negatives)
        ).alias("auc"),
        safe_divide(squared_errors, F.sum(cases)).alias("brier"),
        safe_divide(F.sum(F.col("score") * cases), F.sum(cases)).alias("mean_score"),
    )


def compute_gains_by_decile(
    scored: DataFrame, sample_id: int | None, model_id: int | None
) -> DataFrame:
    """Compute cumulative gains and lift per decile of client-date pairs, highest scores first."""
    cases = (
        _filter_labeled_scores(
            filter_by_sample(scored, sample_id).where(
                matches_optional_filter("model_id", model_id)
            )
        )
        .groupBy("client_id", "reporting_date")
        .agg(F.max("scores").alias("score"), F.max("flag").alias("flag"))
    )
    decile = F.expr("10 * rows_before div rows_total + 1").cast("int")
    deciles = (
        with_row_index(cases, [F.desc("score"), "client_id", "reporting_date"])
        .groupBy(decile.alias("decile"))
        .agg(*_outcome_count_exprs(), F.min("score").cast("double").alias("min_score"))
    )
    cumulative_window = Window.orderBy("decile")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_churners = F.sum("churner_count").over(full_window)
    overall_rate = safe_divide(total_churners, F.sum("case_count").over(full_window))
    return deciles.withColumns(
        {
            "captured_share": safe_divide(
                F.sum("churner_count").over(cumulative_window), total_churners
            ),
            "lift": safe_divide(
                safe_divide("churner_count", "case_count"), overall_rate
            ),
        }
    )


def compute_score_drift(scored: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each scoring date against the model's first.

    Band counts use add-one smoothing, so that empty bands are included.
    """
    band = F.least(
        F.floor(F.col("scores") * DRIFT_BANDS).cast("int"), F.lit(DRIFT_BANDS - 1)
    )
    shares = [
        safe_divide(
            F.count_if(F.col("band") == band_index) + 1, F.count("*") + DRIFT_BANDS
        )
        for band_index in range(DRIFT_BANDS)
    ]
    model_window = Window.partitionBy(*MODEL_KEY).orderBy("reporting_date")
    psi_terms = F.zip_with(
        "shares",
        "baseline",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    return (
        scored.where(has_valid_score())
        .withColumn("band", band)
        .groupBy(*MODEL_KEY, "reporting_date")
        .agg(
            F.count("*").alias("score_count"),
            exact_mean("scores").alias("mean_score"),
            F.array(*shares).alias("shares"),
        )
        .withColumn("baseline", F.first("shares").over(model_window))
        .withColumn(
            "stability_index",
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x),
        )
        .drop("shares", "baseline")
    )


def _with_isotonic_pool(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``pool``, the lowest ``position`` in each point's isotonic pool, computed per group."""

    def assign_pools(pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = pdf.sort_values("position")
        pool_starts = pool_adjacent_violators(
            sorted_pdf["case_count"], sorted_pdf["churner_count"]
        )
        return sorted_pdf.assign(pool=sorted_pdf["position"].to_numpy()[pool_starts])

    schema = points.withColumn("pool", F.col("position")).schema
    return points.groupBy(*by).applyInPandas(assign_pools, schema)


def calibrate_scores(scored: DataFrame) -> DataFrame:
    """Calibrate each model's scores by isotonic regression of outcomes on scores.

    Scores pooled within a block are also pooled globally, so blocks are processed in parallel and a
    second pass only merges the resulting pools. Scores are passed to pandas as integers.
    """
    position = (F.col("score") / SCORE_STEP).cast("int")
    points = _count_outcomes_by_score(scored, MODEL_KEY).withColumns(
        {"block": _score_block(), "position": position}
    )
    pooled_points = checkpoint_dataframe(
        _with_isotonic_pool(points.drop("score"), [*MODEL_KEY, "block"])
    )
    pools = pooled_points.groupBy(*MODEL_KEY, F.col("pool").alias("position")).agg(
        *_outcome_sum_exprs()
    )
    pool_window = Window.partitionBy(*MODEL_KEY, "pool")
    rate = safe_divide(
        F.sum("churner_count").over(pool_window), F.sum("case_count").over(pool_window)
    )
    rates = _with_isotonic_pool(pools, MODEL_KEY).select(
        *MODEL_KEY, "position", rate.alias("calibrated_probability")
    )
    score = (F.col("position") * SCORE_STEP).cast("decimal(18,6)").alias("score")
    return pooled_points.join(
        rates.withColumnRenamed("position", "pool"), [*MODEL_KEY, "pool"]
    ).select(*MODEL_KEY, score, "case_count", "churner_count", "calibrated_probability")
