"""A churn model trained only on revenue features, as a challenger to the upstream models.

Client activity declines before churn, so the features compare recent months with the client's own
trailing year. Logistic regression keeps the output a calibrated probability. With so few features,
Newton's method converges in under ten passes over the data, versus sixty for a gradient method.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientlens.errors import SettingError
from clientlens.functions.dates import month_number
from clientlens.functions.numbers import from_cents, safe_divide, to_cents
from clientlens.operators.churn import has_outcome, filter_by_sample
from clientlens.operators.churn_quality import compute_model_metrics
from clientlens.operators.joins import union_by_name
from clientlens.operators.revenue import filter_attributable
from clientlens.sources.schemas import CLIENT_DATE_KEY
from clientlens.workspace import checkpoint_dataframe

REGULARISATION = 0.003
TOLERANCE = 1e-3

# Feature windows in months before the reporting date, as (start inclusive, end exclusive).
LOOKBACK_WINDOWS = {"month": (0, 1), "quarter": (1, 3), "year": (3, 12)}


def _uniform_day_index(date_column: str) -> Column:
    """Convert a date to a day index with 31-day months, so that month ends are evenly spaced."""
    day_of_month = F.when(F.col(date_column) == F.last_day(date_column), 31).otherwise(
        F.day(date_column)
    )
    return month_number(date_column) * 31 + day_of_month


def _relative_change(current: Column, previous: Column) -> Column:
    """Return the change scaled to [-1, 1], independent of client size."""
    return F.coalesce(
        safe_divide(current - previous, F.abs(current) + F.abs(previous)), F.lit(0.0)
    )


def _signed_log1p(amount: Column) -> Column:
    return F.signum(amount) * F.log1p(F.abs(amount))


def build_features(
    scored: DataFrame, revenue: DataFrame, sample_id: int | None
) -> DataFrame:
    """Build the ``label`` and point-in-time revenue ``features`` per scored client and date."""
    label = F.when(has_outcome(), F.col("flag")).alias("label")
    examples = filter_by_sample(scored, sample_id).select(
        *CLIENT_DATE_KEY, label, F.lit(True).alias("is_case")
    )
    revenue_rows = filter_attributable(revenue).select(
        *CLIENT_DATE_KEY, to_cents("revenue").alias("cents"), F.lit(1).alias("rows")
    )
    daily_totals = (
        union_by_name([examples, revenue_rows])
        .groupBy(*CLIENT_DATE_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("is_case", "label")),
            *(F.sum(name).alias(name) for name in ("cents", "rows")),
            F.max("rows").alias("dates"),
        )
        .withColumn("moment", _uniform_day_index("reporting_date"))
    )
    client_window = Window.partitionBy("client_id").orderBy("moment")
    rolling_sums = {
        f"{measure}_{period}": F.sum(measure).over(
            client_window.rangeBetween(1 - 31 * end_lag, -31 * start_lag)
        )
        for period, (start_lag, end_lag) in LOOKBACK_WINDOWS.items()
        for measure in ("cents", "rows", "dates")
    }

    def mean_per_date(measure: str, period: str) -> Column:
        return F.col(f"{measure}_{period}") / F.greatest(f"dates_{period}", F.lit(1))

    month_avg, quarter_avg, year_avg = (
        from_cents(mean_per_date("cents", period)) for period in LOOKBACK_WINDOWS
    )
    trends = [
        _relative_change(month_avg, year_avg),
        _relative_change(quarter_avg, year_avg),
        _relative_change(month_avg, quarter_avg),
    ]
    is_active = F.signum("dates_month")
    features = F.array(
        is_active,
        F.least("dates_quarter", F.lit(2)),
        F.least("dates_year", F.lit(9)),
        _signed_log1p(month_avg),
        _signed_log1p(year_avg),
        _signed_log1p(mean_per_date("rows", "month")),
        _relative_change(mean_per_date("rows", "month"), mean_per_date("rows", "year")),
        *trends,
        *(F.least(trend, F.lit(0.0)) * is_active for trend in trends),
    )
    aggregated = (
        daily_totals.withColumns(rolling_sums)
        .filter("is_case")
        .fillna(0, list(rolling_sums))
    )
    return aggregated.select(
        *CLIENT_DATE_KEY, "label", array_to_vector(features).alias("features")
    )


def predict_churn(
    scored: DataFrame,
    revenue: DataFrame,
    sample_id: int | None,
    train_until: date,
    score_from: date,
) -> DataFrame:
    """Train on labelled examples through ``train_until`` and score all from ``score_from`` onward.

    Labels have a three-month horizon, so the two dates should be at least that far apart. Falls
    back to the smoothed churn rate if the training set does not contain both classes.
    """
    if score_from <= train_until:
        raise SettingError("score_from must come after train_until")
    is_training_row = (F.col("reporting_date") <= train_until) & F.col(
        "label"
    ).isNotNull()
    is_scoring_row = F.col("reporting_date") >= score_from
    examples = checkpoint_dataframe(
        build_features(scored, revenue, sample_id).filter(
            is_training_row | is_scoring_row
        )
    )
    training_set = examples.filter(is_training_row)
    scoring_set = examples.filter(is_scoring_row)
    total_count, churn_count = training_set.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < churn_count < total_count:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=REGULARISATION, tol=TOLERANCE
        )
        predictions = estimator.fit(training_set).transform(scoring_set)
    else:
        predictions = scoring_set.withColumn(
            "prediction", F.lit((churn_count + 1) / (total_count + 2))
        )
    return predictions.select(
        *CLIENT_DATE_KEY, "label", F.col("prediction").alias("churn_probability")
    )


def evaluate_holdout(predictions: DataFrame) -> DataFrame:
    """Return one ``compute_model_metrics`` row, with scores rounded to upstream's six decimals."""
    score = F.col("churn_probability").cast("decimal(18,6)").alias("scores")
    return compute_model_metrics(
        predictions.select(score, F.col("label").alias("flag")), by=()
    )
