"""Client retention, survival and churn analysis, and selection of retention targets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientlens.functions.dates import month_end, month_number
from clientlens.functions.numbers import from_cents, safe_divide
from clientlens.functions.predicates import all_not_null
from clientlens.operators.churn import has_outcome, filter_by_sample, valid_scores
from clientlens.operators.growth import HORIZONS, flag_name, compute_growth_flags
from clientlens.operators.joins import union_by_name
from clientlens.operators.periods import (
    latest_date,
    latest_month,
    filter_by_date,
    fill_missing_months,
)
from clientlens.operators.revenue import filter_attributable, compute_monthly_totals
from clientlens.operators.timeline import select_valuations
from clientlens.sources.schemas import CLIENT_DATE_KEY

# A client counts as churned after this many months without revenue.
LAPSE_MONTHS = 3


def compute_retention_curve(revenue: DataFrame) -> DataFrame:
    """Compute active clients, retention and revenue by month for each acquisition cohort."""
    cohort_activity = (
        compute_monthly_totals(revenue)
        .withColumn("first", F.min("month").over(Window.partitionBy("client_id")))
        .groupBy("first", "month")
        .agg(F.count("*").alias("active_clients"), F.sum("cents").alias("cents"))
    )
    end_month = latest_month(filter_attributable(revenue))
    cohort_size = F.first("active_clients").over(
        Window.partitionBy("first").orderBy("month")
    )
    return fill_missing_months(
        cohort_activity, "first", ["active_clients", "cents"], end_month
    ).select(
        month_end("first").alias("first_month"),
        (F.col("month") - F.col("first")).alias("months_since"),
        cohort_size.alias("intake"),
        "active_clients",
        safe_divide("active_clients", cohort_size).alias("retention"),
        from_cents("cents").alias("revenue"),
    )


def compute_survival_by_segment(
    revenue: DataFrame, business: DataFrame, inactive_months: int = LAPSE_MONTHS
) -> DataFrame:
    """Compute Kaplan-Meier curves of client tenure by initial business segment.

    A client counts as churned after ``inactive_months`` without revenue. All other clients are
    right-censored: they count as at risk for their observed tenure.
    """
    attributable_revenue = filter_attributable(revenue)
    activity_spans = attributable_revenue.groupBy("client_id").agg(
        month_number(F.min("reporting_date")).alias("first"),
        month_number(F.max("reporting_date")).alias("last"),
    )
    segment = "business_segment_id"
    first_segment = F.max(F.struct(-F.unix_date("reporting_date"), segment))[segment]
    segments = (
        business.filter(all_not_null(segment))
        .groupBy("client_id")
        .agg(first_segment.alias(segment))
    )
    tenures = (
        activity_spans.withColumn(
            "has_left",
            F.col("last") <= latest_month(attributable_revenue) - inactive_months,
        )
        .join(segments, "client_id", "left")
        .groupBy(segment, (F.col("last") - F.col("first") + 1).alias("tenure_months"))
        .agg(F.count("*").alias("clients"), F.count_if("has_left").alias("departures"))
    )
    tenure_window = Window.partitionBy(segment).orderBy("tenure_months")
    at_risk = F.sum("clients").over(
        tenure_window.rowsBetween(0, Window.unboundedFollowing)
    )
    survival = F.product(1 - safe_divide("departures", "at_risk")).over(tenure_window)
    return tenures.withColumn("at_risk", at_risk).select(
        segment, "tenure_months", "at_risk", "departures", survival.alias("survival")
    )


def compute_churn_by_growth_flag(
    daily_totals: DataFrame, scores: DataFrame, sample_id: int | None
) -> DataFrame:
    """Compute the churn rate and lift for each value of each growth flag.

    A case is a client and date from ``revenue.compute_daily_totals`` with an outcome in the sample.
    """
    outcomes = (
        filter_by_sample(scores, sample_id)
        .filter(has_outcome())
        .groupBy(*CLIENT_DATE_KEY)
        .agg(F.max("flag").alias("churned"))
    )
    flags_by_horizon = F.map_from_arrays(
        F.lit(list(HORIZONS)), F.array(*map(flag_name, HORIZONS))
    )
    horizon_window = Window.partitionBy("horizon")
    base_rate = safe_divide(
        F.sum("churner_count").over(horizon_window),
        F.sum("case_count").over(horizon_window),
    )
    return (
        compute_growth_flags(daily_totals)
        .join(outcomes, CLIENT_DATE_KEY)
        .select(F.explode(flags_by_horizon).alias("horizon", "growth_flag"), "churned")
        .groupBy("horizon", "growth_flag")
        .agg(F.count("*").alias("case_count"), F.sum("churned").alias("churner_count"))
        .withColumn("churn_rate", safe_divide("churner_count", "case_count"))
        .withColumn("lift", safe_divide("churn_rate", base_rate))
    )


def retention_targets(
    scores: DataFrame,
    clv: DataFrame,
    business: DataFrame,
    sample_id: int | None,
    model_id: int | None,
    per_segment: int = 100,
) -> DataFrame:
    """Select each segment's top clients by churn score times CLV on the sample's latest date.

    Spark keeps only each task's top rows before ranking, so a large segment is not a bottleneck.
    """
    facts = union_by_name(
        [valid_scores(scores, sample_id, model_id), select_valuations(clv), business]
    )
    priority_window = Window.partitionBy("business_segment_id").orderBy(
        F.desc("expected_loss"), "client_id"
    )
    metric_cols = [
        F.col(name).cast("double") for name in ("churn_score", "clv", "expected_loss")
    ]
    return (
        filter_by_date(facts, latest_date(filter_by_sample(scores, sample_id)))
        .groupBy("client_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("churn_score", "clv", "business_segment_id")
            )
        )
        .withColumn("expected_loss", F.col("churn_score") * F.col("clv"))
        .filter(F.col("expected_loss") > 0)
        .withColumn("priority", F.row_number().over(priority_window))
        .filter(F.col("priority") <= per_segment)
        .select("business_segment_id", "priority", "client_id", *metric_cols)
    )
