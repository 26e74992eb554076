"""Reports on revenue composition and change over time."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientlens.functions.dates import month_end
from clientlens.functions.numbers import (
    from_cents,
    profit_from_cents,
    safe_divide,
    sum_or_zero,
    to_cents,
    to_wide_decimal,
)
from clientlens.functions.predicates import all_not_null
from clientlens.operators.joins import look_up, union_by_name
from clientlens.operators.periods import filter_last_months
from clientlens.operators.ranking import magnitude_block, with_running_totals
from clientlens.operators.revenue import filter_attributable, compute_monthly_totals
from clientlens.operators.segments import get_daily_business_segment
from clientlens.sources.schemas import CLIENT_DATE_KEY
from clientlens.workspace import checkpoint_dataframe

# The bit set in total_level for each cube dimension that a row rolls up.
CUBE_LEVELS = {"reporting_year": 4, "product_id": 2, "business_segment_id": 1}

BRIDGE_COLUMNS = (
    "opening_revenue",
    "new_revenue",
    "returned_revenue",
    "expansion",
    "contraction",
    "lost_revenue",
    "closing_revenue",
)

# Band boundaries have a relative rank error of at most 1 / BAND_ACCURACY.
BAND_ACCURACY = 1_000


def _aggregate_client_revenue(revenue: DataFrame, business: DataFrame) -> DataFrame:
    """Sum ``cents`` per client, year, product and segment, partitioned by client.

    After pre-aggregation by date and product, even the largest client's rows fit in one task.
    """
    segment = "business_segment_id"
    daily_product_totals = revenue.groupBy(*CLIENT_DATE_KEY, "product_id").agg(
        F.sum(to_cents("revenue")).alias("cents"), F.lit(True).alias("is_revenue")
    )
    return (
        union_by_name([daily_product_totals, get_daily_business_segment(business)])
        .repartition("client_id")
        .withColumn(segment, F.max(segment).over(Window.partitionBy(*CLIENT_DATE_KEY)))
        .filter("is_revenue")
        .withColumn("reporting_year", F.year("reporting_date"))
        .groupBy("client_id", *CUBE_LEVELS)
        .agg(F.sum("cents").alias("cents"))
    )


def build_profit_cube(
    revenue: DataFrame, business: DataFrame, margin: Decimal
) -> DataFrame:
    """Build a cube of revenue, profit and client count by year, product and business segment.

    Per-client subtotals are computed within the existing partitions, which turns distinct counts
    into plain counts. ``DataFrame.cube`` would shuffle all those subtotals again.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(sum(CUBE_LEVELS.values()))))
    dimension_cols = [
        F.when(F.col("total_level").bitwiseAND(bit) == 0, F.col(name)).alias(name)
        for name, bit in CUBE_LEVELS.items()
    ]
    return (
        _aggregate_client_revenue(revenue, business)
        .withColumn("total_level", levels)
        .groupBy("client_id", "total_level", *dimension_cols)
        .agg(F.sum("cents").alias("cents"))
        .groupBy("total_level", *CUBE_LEVELS)
        .agg(
            from_cents(F.sum("cents")).alias("revenue"),
            profit_from_cents(F.sum("cents"), margin).alias("profit"),
            F.count("client_id").alias("client_count"),
        )
    )


def build_revenue_bridge(revenue: DataFrame) -> DataFrame:
    """Split each month's revenue change into new, returned, expansion, contraction and lost.

    Opening + new + returned + expansion - contraction - lost = closing, even in empty months.
    """
    client_window = Window.partitionBy("client_id").orderBy("month")
    month, cents, gap, change = (
        F.col(name) for name in ("month", "cents", "gap", "change")
    )
    client_changes = compute_monthly_totals(revenue).withColumns(
        {
            "gap": month - F.lag("month").over(client_window),
            "change": cents - F.lag("cents").over(client_window),
            "stays": F.lead("month").over(client_window).eqNullSafe(month + 1),
        }
    )
    monthly_changes = checkpoint_dataframe(
        client_changes.groupBy("month").agg(
            F.sum(F.when(gap.isNull(), cents)).alias("new_revenue"),
            F.sum(F.when(gap > 1, cents)).alias("returned_revenue"),
            F.sum(F.when((gap == 1) & (change > 0), change)).alias("expansion"),
            F.sum(F.when((gap == 1) & (change < 0), -change)).alias("contraction"),
            F.sum(F.when(~F.col("stays"), cents)).alias("leaving"),
            F.sum(cents).alias("closing_revenue"),
        )
    )
    carried_forward = monthly_changes.select(
        (month + 1).alias("month"),
        F.col("closing_revenue").alias("opening_revenue"),
        F.col("leaving").alias("lost_revenue"),
    )
    calendar = monthly_changes.select(
        F.explode(F.sequence(F.min(month), F.max(month))).alias("month")
    )
    return (
        calendar.join(
            union_by_name([monthly_changes, carried_forward]), "month", "left"
        )
        .groupBy(month_end("month").alias("reporting_month"))
        .agg(*(from_cents(sum_or_zero(name)).alias(name) for name in BRIDGE_COLUMNS))
    )


def compute_concentration(revenue: DataFrame, months: int = 12) -> DataFrame:
    """Rank clients with positive revenue in the last ``months`` and add their cumulative share.

    Ranks are computed over distinct amounts, so tied clients get the same rank and share.
    """
    cents = F.col("cents")
    client_totals = (
        filter_last_months(filter_attributable(revenue), months)
        .groupBy("client_id")
        .agg(F.sum(to_cents("revenue")).alias("cents"))
        .filter(cents > 0)
    )
    tie_group_cents = cents * F.col("tied")
    ranked_amounts = with_running_totals(
        client_totals.groupBy("cents").agg(F.count("*").alias("tied")),
        {"clients": F.col("tied"), "brought": tie_group_cents},
        order=[cents.desc()],
        block=-magnitude_block(cents),
    )
    return look_up(client_totals, ranked_amounts, ["cents"]).select(
        "client_id",
        from_cents(cents).alias("revenue"),
        (F.col("clients_before") + 1).alias("revenue_rank"),
        safe_divide(F.col("brought_before") + tie_group_cents, "brought_total").alias(
            "cumulative_share"
        ),
    )


def assign_yearly_bands(revenue: DataFrame, num_bands: int = 10) -> DataFrame:
    """Assign each client's yearly revenue to an approximate quantile band, numbered from 1."""
    yearly_totals = (
        filter_attributable(revenue)
        .filter(all_not_null("revenue"))
        .groupBy("client_id", F.year("reporting_date").alias("reporting_year"))
        .agg(F.sum(to_cents("revenue")).alias("cents"))
    )
    quantiles = [band / num_bands for band in range(1, num_bands)]
    boundaries = yearly_totals.groupBy("reporting_year").agg(
        F.percentile_approx("cents", quantiles, BAND_ACCURACY).alias("boundaries")
    )
    exceeded_boundaries = F.filter(
        "boundaries", lambda boundary: boundary < F.col("cents")
    )
    # One row per calendar year, so always small enough to broadcast.
    return yearly_totals.join(F.broadcast(boundaries), "reporting_year").select(
        "client_id",
        "reporting_year",
        from_cents("cents").alias("revenue"),
        (F.size(exceeded_boundaries) + 1).alias("band"),
    )


def detect_anomalies(
    revenue: DataFrame, months: int = 12, min_months: int = 6, z_threshold: int = 3
) -> DataFrame:
    """Find monthly client totals over ``z_threshold`` standard deviations from the trailing mean.

    With n past totals, |x - mean| > k * sd is tested as (n*x - sum)^2 > k^2 * (n*squares - sum^2),
    using integer arithmetic so that a flat fee has a deviation of exactly zero.
    """

    def square(value: Column) -> Column:
        return to_wide_decimal(value) * to_wide_decimal(value)

    baseline_window = (
        Window.partitionBy("client_id").orderBy("month").rangeBetween(-months, -1)
    )
    cents = F.col("cents")
    n = F.col("baseline_months")
    total = F.col("total")
    scaled_deviation = n * to_wide_decimal(cents) - total
    scaled_variance = n * F.col("squares") - square(total)
    return (
        compute_monthly_totals(revenue.filter(all_not_null("revenue")))
        .withColumn("square", square(cents))
        .withColumns(
            {
                "baseline_months": F.count("*").over(baseline_window).cast("int"),
                "total": F.sum(cents).over(baseline_window),
                "squares": F.sum("square").over(baseline_window),
            }
        )
        .filter(
            (n >= min_months)
            & (square(scaled_deviation) > z_threshold**2 * scaled_variance)
        )
        .select(
            "client_id",
            month_end("month").alias("reporting_month"),
            from_cents(cents).alias("revenue"),
            safe_divide(total, n * 100).alias("baseline_mean"),
            n,
            F.when(scaled_deviation > 0, "up").otherwise("down").alias("direction"),
        )
    )
