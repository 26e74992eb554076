"""Forecast each client's revenue for the next quarter.

The forecast is a weighted sum of features that measure the client's recent revenue level. The
weights are fitted on all earlier months whose following quarter is known. They minimise absolute
error relative to client size, so that neither large clients nor outliers dominate the fit.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientlens.functions.dates import month_end
from clientlens.functions.numbers import from_cents, safe_divide
from clientlens.operators.periods import latest_month
from clientlens.operators.revenue import filter_attributable, compute_monthly_totals
from clientlens.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)

QUARTER = 3
LEVEL_FEATURES = ("last", "median_3", "mean_3", "mean_6", "mean_12")
INITIAL_WEIGHTS = (0.0, float(QUARTER), 0.0, 0.0, 0.0)

# The fit has converged once an iteration reduces the loss by less than this fraction.
TOLERANCE = 1e-3
MAX_IRLS_ITERATIONS = 100

# Relative errors below this get equal weight, so flat fees, which fit exactly, do not dominate.
ERROR_FLOOR = 0.05

# Accuracy for percentile_approx: the relative rank error is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 100_000


def _build_monthly_features(revenue: DataFrame) -> DataFrame:
    """Build ``LEVEL_FEATURES``, ``size``, trailing ``year`` and next ``quarter`` per active month."""
    client_window = Window.partitionBy("client_id").orderBy("month")
    cents = F.col("cents")

    def rolling_mean(value: Column, months: int) -> Column:
        window = client_window.rangeBetween(1 - months, 0)
        return safe_divide(F.sum(value).over(window), F.count("*").over(window))

    last_three = [
        cents,
        *(F.coalesce(F.lag(cents, n).over(client_window), cents) for n in (1, 2)),
    ]
    next_quarter_total = F.sum(cents).over(client_window.rangeBetween(1, QUARTER))
    return compute_monthly_totals(revenue).withColumns(
        {
            "last": cents,
            "median_3": F.sort_array(F.array(*last_three))[1],
            **{f"mean_{months}": rolling_mean(cents, months) for months in (3, 6, 12)},
            "size": rolling_mean(F.abs(cents), 12),
            "year": F.sum(cents).over(client_window.rangeBetween(-11, 0)),
            "quarter": F.coalesce(next_quarter_total, F.lit(0)),
        }
    )


def _weighted_sum(weights: np.ndarray) -> Column:
    return sum(
        F.col(feature) * float(weight)
        for feature, weight in zip(LEVEL_FEATURES, weights)
    )


def _fit_weights(training_set: DataFrame) -> np.ndarray:
    """Fit a least absolute deviations regression using IRLS, with one aggregation per iteration.

    An L2 penalty weighted like one example shrinks toward the initial weights when data is scarce.
    """
    columns = [*LEVEL_FEATURES, "quarter"]
    scaled = training_set.select(
        *(safe_divide(name, "size").alias(name) for name in columns)
    )
    moments = [
        F.expr(f"sum(trust * {row} * {column})")
        for row in LEVEL_FEATURES
        for column in columns
    ]
    weights = initial_weights = np.array(INITIAL_WEIGHTS)
    previous_loss = np.inf
    for _ in range(MAX_IRLS_ITERATIONS):
        error = F.greatest(
            F.abs(F.col("quarter") - _weighted_sum(weights)), F.lit(ERROR_FLOOR)
        )
        reweighted = scaled.withColumn("trust", 1 / error)
        loss, *sums = (
            value or 0.0 for value in reweighted.agg(F.sum(error), *moments).first()
        )
        system = np.reshape(sums, (len(LEVEL_FEATURES), len(columns)))
        weights = np.linalg.solve(
            system[:, :-1] + np.eye(len(LEVEL_FEATURES)),
            system[:, -1] + initial_weights,
        )
        if loss >= previous_loss * (1 - TOLERANCE):
            return weights
        previous_loss = loss
    log.warning(
        "the forecast's weights were still improving after %d passes",
        MAX_IRLS_ITERATIONS,
    )
    return weights


def _forecast_at(revenue: DataFrame, months_ago: int) -> DataFrame:
    """Return the cutoff month's features and ``predicted`` revenue, fitted on data up to then."""
    cutoff = latest_month(filter_attributable(revenue)) - months_ago
    is_training_row = (F.col("age") >= QUARTER) & (F.col("size") > 0)
    is_scoring_row = F.col("age") == 0
    features = _build_monthly_features(revenue).withColumn(
        "age", cutoff - F.col("month")
    )
    examples = checkpoint_dataframe(features.filter(is_training_row | is_scoring_row))
    weights = _fit_weights(examples.filter(is_training_row))
    return examples.filter(is_scoring_row).withColumn(
        "predicted", from_cents(F.rint(_weighted_sum(weights)))
    )


def forecast_next_quarter(revenue: DataFrame) -> DataFrame:
    """Forecast the next three months of revenue for clients active in the latest month."""
    quarter_end = month_end(F.col("month") + QUARTER).alias("quarter_end")
    return _forecast_at(revenue, months_ago=0).select(
        "client_id", quarter_end, "predicted"
    )


def backtest(revenue: DataFrame) -> DataFrame:
    """Forecast the latest quarter using only earlier data, for clients active at the cutoff.

    The ``baseline`` is the client's revenue over the preceding year divided by four.
    """
    return _forecast_at(revenue, months_ago=QUARTER).select(
        "client_id",
        from_cents("quarter").alias("actual"),
        (from_cents("year") / 4).alias("baseline"),
        "predicted",
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the median and mean absolute error of the prediction and the baseline."""
    error = F.abs(F.col("estimate") - F.col("actual"))
    return (
        forecasts.unpivot("actual", ["predicted", "baseline"], "method", "estimate")
        .groupBy("method")
        .agg(
            F.count("*").alias("client_count"),
            F.percentile_approx(error, 0.5, MEDIAN_ACCURACY).alias("median_error"),
            F.avg(error).alias("mean_error"),
        )
    )
