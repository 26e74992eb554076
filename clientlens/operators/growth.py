"""Client revenue growth flags.

For a horizon of N, the sum of the last N periods is compared with the sum of the previous N. The
flag is 1 if it is strictly greater, 0 if not, and null if either window has no non-null amounts. A
period is a date on which the client has revenue rows: gaps are not filled and partial windows are
summed as is. Only ``compute_calendar_growth_flags`` uses calendar months.

``totals`` comes from ``revenue.compute_daily_totals``; rows with a null client or date are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientlens.functions.dates import month_number
from clientlens.functions.numbers import from_cents, safe_divide, sum_or_zero, to_cents
from clientlens.operators.periods import latest_date, filter_by_date
from clientlens.operators.revenue import filter_attributable
from clientlens.operators.segments import get_daily_business_segment
from clientlens.sources.schemas import CLIENT_DATE_KEY

HORIZONS = (3, 6, 9, 12)


def flag_name(horizon: int) -> str:
    return f"flag_{horizon}months"


def _with_rolling_sums(totals: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Add the ``period`` number and, per horizon N, ``last_N`` and ``previous_N`` sums in cents.

    Each rolling sum is the difference of two running sums, which is twice as fast as sliding
    frames. Running counts distinguish a window with no amounts from one that sums to zero.
    """
    client_window = Window.partitionBy("client_id").orderBy("reporting_date")
    running_window = client_window.rowsBetween(Window.unboundedPreceding, 0)
    running_exprs = {
        "period": F.row_number().over(client_window),
        "sum_0": F.sum(F.coalesce("cents", F.lit(0))).over(running_window),
        "count_0": F.count("cents").over(running_window),
    }
    lag_exprs = {
        f"{measure}_{offset}": F.lag(f"{measure}_0", offset, default=0).over(
            client_window
        )
        for measure in ("sum", "count")
        for horizon in horizons
        for offset in (horizon, 2 * horizon)
    }

    def sum_between_lags(min_lag: int, max_lag: int) -> Column:
        has_amounts = F.col(f"count_{min_lag}") > F.col(f"count_{max_lag}")
        return F.when(has_amounts, F.col(f"sum_{min_lag}") - F.col(f"sum_{max_lag}"))

    rolling_sums = {f"last_{n}": sum_between_lags(0, n) for n in horizons}
    rolling_sums |= {f"previous_{n}": sum_between_lags(n, 2 * n) for n in horizons}
    return (
        filter_attributable(totals)
        .withColumns(running_exprs)
        .withColumns(lag_exprs)
        .withColumns(rolling_sums)
    )


def compute_rolling_revenue(
    totals: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return the rolling sums that the growth flags compare, per client and date."""
    sum_exprs = [
        from_cents(f"{prefix}_{horizon}").alias(f"sum_{prefix}{horizon}months")
        for horizon in horizons
        for prefix in ("last", "previous")
    ]
    total = from_cents("cents").alias("sum_revenue")
    return _with_rolling_sums(totals, horizons).select(
        *CLIENT_DATE_KEY, total, *sum_exprs
    )


def compute_growth_flags(
    totals: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    require_full_frames: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Compute growth flags per client and date, passing through any ``carried`` columns.

    With ``require_full_frames`` a flag stays null until the client has 2N periods, so that a new
    client's full window is not compared with a partial one.
    """

    def build_flag(horizon: int) -> Column:
        is_growing = F.col(f"last_{horizon}") > F.col(f"previous_{horizon}")
        if require_full_frames:
            is_growing = F.when(F.col("period") >= 2 * horizon, is_growing)
        return is_growing.cast("int").alias(flag_name(horizon))

    return _with_rolling_sums(totals, horizons).select(
        *CLIENT_DATE_KEY,
        from_cents("cents").alias("sum_revenue"),
        *map(build_flag, horizons),
        *carried,
    )


def _cents_in_window(min_age: int, num_periods: int) -> Column:
    return F.when(
        F.col("age").between(min_age, min_age + num_periods - 1), F.col("cents")
    )


def compute_latest_growth_flags(
    totals: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute the flags at each client's latest date, with the underlying totals in ``periods``."""
    recency_window = Window.partitionBy("client_id").orderBy(F.desc("reporting_date"))
    flags = [
        (F.sum(_cents_in_window(1, n)) > F.sum(_cents_in_window(n + 1, n)))
        .cast("int")
        .alias(flag_name(n))
        for n in horizons
    ]
    period = F.when(
        F.col("age") <= 2 * max(horizons), F.struct("reporting_date", "cents")
    )
    return (
        filter_attributable(totals)
        .withColumn("age", F.row_number().over(recency_window))
        .groupBy("client_id")
        .agg(
            F.max("reporting_date").alias("reporting_date"),
            from_cents(F.sum(_cents_in_window(1, 1))).alias("sum_revenue"),
            *flags,
            F.collect_list(period).alias("periods"),
        )
    )


def compute_growth_flags_for_date(
    totals: DataFrame, reporting_date: Column, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute the flags for one date, excluding clients with no revenue rows on that date."""
    latest_flags = compute_latest_growth_flags(
        totals.filter(F.col("reporting_date") <= reporting_date), horizons
    )
    return filter_by_date(latest_flags, reporting_date).drop("periods")


def compute_calendar_growth_flags(
    revenue: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute each client's flags for the latest calendar month, treating missing months as zero.

    A flag is null if the client's history starts after the first of the 2N months being compared.
    """
    attributable_df = filter_attributable(revenue)
    max_date = latest_date(attributable_df)
    age = month_number(max_date) - month_number("reporting_date") + 1

    def build_flag(n: int) -> Column:
        is_growing = sum_or_zero(_cents_in_window(1, n)) > sum_or_zero(
            _cents_in_window(n + 1, n)
        )
        return F.when(F.max("age") >= 2 * n, is_growing.cast("int")).alias(flag_name(n))

    return (
        attributable_df.select(
            "client_id", age.alias("age"), to_cents("revenue").alias("cents")
        )
        .groupBy("client_id")
        .agg(
            F.last_day(max_date).alias("reporting_date"),
            from_cents(sum_or_zero(_cents_in_window(1, 1))).alias("sum_revenue"),
            *map(build_flag, horizons),
        )
    )


def compute_growth_share_by_segment(
    totals: DataFrame, business_segments: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Count growing, non-growing and undecided clients per date, segment and horizon."""

    def count_flags(horizon: int) -> Column:
        flag = F.col(flag_name(horizon))
        return F.struct(
            F.lit(horizon).alias("horizon"),
            F.count_if(flag == 1).alias("growing"),
            F.count_if(flag == 0).alias("not_growing"),
            F.count_if(flag.isNull()).alias("undecided"),
        )

    return (
        compute_growth_flags(totals, horizons)
        .join(get_daily_business_segment(business_segments), CLIENT_DATE_KEY, "left")
        .groupBy("reporting_date", "business_segment_id")
        .agg(F.array(*map(count_flags, horizons)).alias("tallies"))
        .select("reporting_date", "business_segment_id", F.inline("tallies"))
        .withColumn(
            "growing_share",
            safe_divide("growing", F.col("growing") + F.col("not_growing")),
        )
    )
