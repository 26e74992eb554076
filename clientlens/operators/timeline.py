"""Customer lifetime value (CLV) timeline: historical and projected valuations with segments.

Time zero is the latest ``Historical`` date, and the split date is the earliest ``Future`` date.
Once these are determined, rows are classified by date rather than by observation type.

The ``behavioral`` argument is the output of ``segments.get_behavioral_segments``.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientlens.functions.numbers import exact_mean, from_cents, sum_or_zero, to_cents
from clientlens.functions.predicates import all_not_null
from clientlens.operators.joins import as_of_join, look_up, union_by_name
from clientlens.operators.periods import (
    date_literal,
    earliest_date,
    latest_date,
    filter_by_date,
)
from clientlens.operators.revenue import filter_attributable
from clientlens.sources.schemas import CLIENT_DATE_KEY

log = logging.getLogger(__name__)

# Values of the type_of_observation column.
HISTORICAL = "Historical"
FUTURE = "Future"


def has_observation_type(observation_type: str) -> Column:
    return F.col("type_of_observation") == observation_type


def get_split_dates(clv: DataFrame) -> DataFrame:
    """Return one row with ``time_zero`` and ``split_date``, each null if its type has no rows."""
    reporting_date = F.col("reporting_date")
    return clv.agg(
        F.max(F.when(has_observation_type(HISTORICAL), reporting_date)).alias(
            "time_zero"
        ),
        F.min(F.when(has_observation_type(FUTURE), reporting_date)).alias("split_date"),
    )


def time_zero(clv: DataFrame) -> Column:
    return latest_date(clv.filter(has_observation_type(HISTORICAL)))


def split_date(clv: DataFrame) -> Column:
    return earliest_date(clv.filter(has_observation_type(FUTURE)))


def select_valuations(clv: DataFrame) -> DataFrame:
    """Select valuations using the dashboard column names ``clv_cohort`` and ``clv``."""
    cohort = F.col("micro_segment_id")
    value = F.col("current_clv")
    return clv.select(*CLIENT_DATE_KEY, cohort.alias("clv_cohort"), value.alias("clv"))


def get_daily_valuations(clv: DataFrame) -> DataFrame:
    """Aggregate to one row per client and date, taking the max cohort and CLV independently."""
    max_exprs = [F.max(name).alias(name) for name in ("clv_cohort", "clv")]
    return select_valuations(clv).groupBy(*CLIENT_DATE_KEY).agg(*max_exprs)


def get_clients_at_time_zero(clv: DataFrame) -> DataFrame:
    """Return ``get_daily_valuations`` at time zero, one row per client."""
    return get_daily_valuations(filter_by_date(clv, time_zero(clv)))


def get_segments_at_time_zero(segments: DataFrame, clv: DataFrame) -> DataFrame:
    """Return the distinct segments recorded for each client at time zero."""
    return filter_by_date(segments, time_zero(clv)).drop("reporting_date").distinct()


def _with_segments(
    valuations: DataFrame,
    clv: DataFrame,
    business: DataFrame,
    behavioral: DataFrame,
    only: Column,
) -> DataFrame:
    """Return one row per valuation and applicable segment combination, with a ``projected`` flag.

    The segment tables are combined first so that the valuations need only one join, in which Spark
    can split a skewed client's rows across several tasks.
    """
    dates = get_split_dates(clv).first()
    if dates.split_date is None:
        log.warning("no valuation is typed %r, so the timeline is empty", FUTURE)
    time_zero_lit = date_literal(dates.time_zero)
    split_date_lit = date_literal(dates.split_date)
    reporting_date = F.col("reporting_date")
    segment_filter = only | (reporting_date == time_zero_lit)
    sources = {"business_segment_id": business, "behavioral_segment": behavioral}
    # Wrap each segment in a struct so that collect_set preserves null segments.
    segment_records = union_by_name(
        df.withColumn(name, F.struct(name)) for name, df in sources.items()
    )
    segments = (
        segment_records.filter(segment_filter)
        .groupBy("client_id", reporting_date.alias("recorded_on"))
        .agg(*(F.collect_set(name)[name].alias(name) for name in sources))
    )
    keyed_valuations = valuations.filter(only & split_date_lit.isNotNull()).withColumns(
        {
            "projected": reporting_date >= split_date_lit,
            "recorded_on": F.when(
                reporting_date < split_date_lit, reporting_date
            ).otherwise(time_zero_lit),
        }
    )
    joined = look_up(keyed_valuations, segments, ["client_id", "recorded_on"]).drop(
        "recorded_on"
    )
    for name in sources:
        joined = joined.withColumn(name, F.explode_outer(name))
    return joined


def build_clv_timeline(
    clv: DataFrame,
    business: DataFrame,
    behavioral: DataFrame,
    only: Column | None = None,
) -> DataFrame:
    """Join distinct valuations to segments by date, using time zero for projected rows.

    The result is empty if there is no split date. ``clv`` remains an exact decimal; see
    ``cast_clv_to_double``. ``only`` is a predicate on ``reporting_date`` that filters the timeline
    and all three input scans. Valuations are deduplicated before joining so that duplicates do not
    fan out.
    """
    date_filter = F.lit(True) if only is None else only
    valuations = select_valuations(clv).distinct()
    return _with_segments(valuations, clv, business, behavioral, date_filter).drop(
        "projected"
    )


def cast_clv_to_double(df: DataFrame) -> DataFrame:
    """Cast the ``clv`` column to double."""
    return df.withColumn("clv", F.col("clv").cast("double"))


def compute_trend_by_segment(
    clv: DataFrame, business: DataFrame, behavioral: DataFrame
) -> DataFrame:
    """Aggregate client count and CLV by date and segment pair, counting a client once per pair."""
    return (
        _with_segments(
            get_daily_valuations(clv), clv, business, behavioral, only=F.lit(True)
        )
        .groupBy(
            "reporting_date", "business_segment_id", "behavioral_segment", "projected"
        )
        .agg(
            F.count("*").alias("client_count"),
            F.sum("clv").cast("double").alias("total_clv"),
            exact_mean("clv").alias("avg_clv"),
        )
    )


def get_segments_as_of(
    clv: DataFrame, business: DataFrame, behavioral: DataFrame
) -> DataFrame:
    """Return the latest segments as of each valuation date, ignoring records after time zero."""
    within_cutoff = F.coalesce(F.col("reporting_date") <= time_zero(clv), F.lit(True))
    return as_of_join(
        clv, business.filter(within_cutoff), behavioral.filter(within_cutoff)
    ).select(
        *CLIENT_DATE_KEY,
        "business_segment_id",
        F.col("business_segment_id_as_of").alias("business_as_of"),
        "behavioral_segment",
        F.col("behavioral_segment_as_of").alias("behavioral_as_of"),
    )


def compute_clv_outlook(clv: DataFrame) -> DataFrame:
    """Compare each client's CLV at time zero with its final projection, and find the peak date."""
    reporting_date = F.col("reporting_date")
    value = F.col("clv")
    time_zero_date = time_zero(clv)
    is_future = reporting_date > time_zero_date
    peak_sort_key = F.struct(value, -F.unix_date(reporting_date), reporting_date)
    clients = (
        select_valuations(clv)
        .filter(all_not_null("clv") & (reporting_date >= time_zero_date))
        .groupBy("client_id")
        .agg(
            F.max(F.when(~is_future, value)).alias("now"),
            F.max(F.when(is_future, F.struct(reporting_date, value))).alias("final"),
            F.max(F.when(is_future, peak_sort_key)).alias("peak"),
        )
    )
    change = F.col("final.clv") - F.col("now")
    outlook = (
        F.when(change > 0, "rising")
        .when(change < 0, "falling")
        .when(change == 0, "flat")
    )
    return clients.filter(all_not_null("now")).select(
        "client_id",
        F.col("now").cast("double").alias("clv_now"),
        F.col("final.reporting_date").alias("final_date"),
        F.col("final.clv").cast("double").alias("clv_final"),
        F.col("peak.reporting_date").alias("peak_date"),
        change.cast("double").alias("clv_change"),
        outlook.otherwise("unknown").alias("outlook"),
    )


def reconcile_revenue(timeline: DataFrame, revenue: DataFrame) -> DataFrame:
    """Summarize monthly revenue by whether it matches zero, one or multiple timeline rows."""
    revenue_cents = filter_attributable(revenue).select(
        *CLIENT_DATE_KEY, to_cents("revenue").alias("cents")
    )
    client_date_totals = (
        union_by_name(
            [revenue_cents, timeline.select(*CLIENT_DATE_KEY, F.lit(1).alias("valued"))]
        )
        .groupBy(*CLIENT_DATE_KEY)
        .agg(
            F.count_if(F.col("valued").isNull()).alias("revenue_rows"),
            F.count("valued").alias("timeline_rows"),
            F.sum("cents").alias("cents"),
        )
    )
    status = (
        F.when(F.col("timeline_rows") == 0, "revenue_only")
        .when(F.col("revenue_rows") == 0, "timeline_only")
        .when(F.col("timeline_rows") == 1, "matched")
        .otherwise("multiplied")
    )
    month = F.last_day("reporting_date").alias("reporting_month")
    return client_date_totals.groupBy(month, status.alias("status")).agg(
        F.count("*").alias("pair_count"),
        F.sum("timeline_rows").alias("timeline_rows"),
        from_cents(sum_or_zero("cents")).alias("revenue"),
    )
