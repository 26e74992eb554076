"""Reconcile the published dashboard tables with each other and with the inputs.

Tables are overwritten one at a time. After an interrupted run, or a partial publish from newer
inputs, each table may be valid on its own but inconsistent with the others. Every check returns
one row: its ``rule``, the number of items ``checked``, and the number of ``violations``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientlens.functions.numbers import sum_or_zero, to_cents, to_wide_decimal
from clientlens.operators.joins import union_by_name
from clientlens.operators.periods import latest_date, filter_by_date
from clientlens.operators.revenue import filter_attributable, client_revenue
from clientlens.operators.snapshot import INDICATOR_PREFIX
from clientlens.sources.schemas import CLIENT_DATE_KEY

# Hashes are summed in chunks because decimals are slow. A sum of two trillion chunks fits 64 bits.
HASH_CHUNK_BITS = 22


def _count_violations(rule: str, df: DataFrame, is_violation: Column) -> DataFrame:
    return df.agg(
        F.lit(rule).alias("rule"),
        F.count("*").alias("checked"),
        F.count_if(is_violation).alias("violations"),
    )


def _reconcile_totals(
    rule: str, left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Check that row counts and, if the column exists, ``revenue`` totals match per key."""

    def select_signed(df: DataFrame, sign: int) -> DataFrame:
        cents = to_cents("revenue") if "revenue" in df.columns else F.lit(0)
        return df.select(
            *keys, F.lit(sign).alias("rows"), (cents * sign).alias("cents")
        )

    differences = (
        union_by_name([select_signed(left, 1), select_signed(right, -1)])
        .groupBy(*keys)
        .agg(F.sum("rows").alias("rows"), sum_or_zero("cents").alias("cents"))
    )
    return _count_violations(
        rule, differences, (F.col("rows") != 0) | (F.col("cents") != 0)
    )


def compute_column_totals(
    target: str, df: DataFrame, has_indicators: bool
) -> DataFrame:
    """Return each column's 1-based ``position`` and the count and sum of its non-null values.

    Dates are summed as days since the Unix epoch and strings by length. All indicator columns are
    combined into one final entry.
    """
    numeric_converters = {"date": F.unix_date, "string": F.length, "double": F.col}
    indicators = [
        n for n in df.columns if has_indicators and n.startswith(INDICATOR_PREFIX)
    ]
    aggregates = {
        name: (
            F.count(f"`{name}`"),
            sum_or_zero(numeric_converters.get(dtype, to_wide_decimal)(f"`{name}`")),
        )
        for name, dtype in df.dtypes[: len(df.columns) - len(indicators)]
    }
    if has_indicators:
        flags = F.array_compact(
            F.expr(f"array({', '.join(['int(NULL)', *indicators])})")
        )
        flag_counts = (
            sum_or_zero(F.size(values)) for values in (flags, F.array_remove(flags, 0))
        )
        aggregates[f"{INDICATOR_PREFIX}*"] = tuple(flag_counts)
    totals = [
        F.struct(
            F.lit(target), F.lit(name), F.lit(position), count, total.cast("double")
        )
        for position, (name, (count, total)) in enumerate(aggregates.items(), 1)
    ]
    unpivoted = df.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))
    return unpivoted.toDF("target", "column_name", "position", "value_count", "total")


def check_matches_inputs(
    table: str, published: DataFrame, expected: DataFrame
) -> DataFrame:
    """Check that the published table's control totals match what a refresh would write now.

    The totals are the row count and the sum of a hash of each row's column names and values, so
    neither table is shuffled. ``checked`` is the expected row count; any mismatch is one violation.
    """

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        # xxhash64 skips nulls, so include a null flag for each column.
        values = ", ".join(f"`{name}`, `{name}` IS NULL" for name in df.columns)
        digest = F.xxhash64(
            F.lit(",".join(df.columns).lower()), F.expr(f"xxhash64({values})")
        )
        return df.select(F.lit(sign).alias("sign"), digest.alias("digest"))

    has_mismatch = sum_or_zero("sign") != 0
    for offset in range(0, 64, HASH_CHUNK_BITS):
        chunk = F.shiftrightunsigned("digest", offset).bitwiseAND(
            (1 << HASH_CHUNK_BITS) - 1
        )
        has_mismatch |= sum_or_zero(chunk * F.col("sign")) != 0
    return union_by_name([hash_rows(expected, 1), hash_rows(published, -1)]).agg(
        F.lit(f"{table}_matches_inputs").alias("rule"),
        F.count_if(F.col("sign") > 0).alias("checked"),
        has_mismatch.cast("bigint").alias("violations"),
    )


def check_product_revenue_matches_input(
    product_revenue: DataFrame, revenue: DataFrame
) -> DataFrame:
    """Check that row counts and revenue match the input for every date and product."""
    expected = revenue.withColumnRenamed("product_id", "product")
    keys = ["reporting_date", "product"]
    return _reconcile_totals(
        "product_revenue_equals_input", product_revenue, expected, keys
    )


def check_growth_flags_cover_latest_revenue(
    flags: DataFrame, product_revenue: DataFrame
) -> DataFrame:
    """Check that each client with revenue on the latest date has one flag row with that revenue."""
    expected = client_revenue(
        filter_attributable(
            filter_by_date(product_revenue, latest_date(product_revenue))
        )
    )
    actual = flags.withColumnRenamed("sum_revenue", "revenue")
    return _reconcile_totals(
        "growth_flags_cover_latest_revenue", actual, expected, CLIENT_DATE_KEY
    )


def check_churn_flag_and_score_counts(flags: DataFrame, scores: DataFrame) -> DataFrame:
    """Check that flag and score row counts match for every client and date."""
    return _reconcile_totals(
        "churn_flags_pair_with_scores", flags, scores, CLIENT_DATE_KEY
    )


def check_snapshot_matches_timeline(
    snapshot: DataFrame, timeline: DataFrame
) -> DataFrame:
    """Check that both tables have the same valuations and segments on the snapshot date."""
    keys = timeline.columns
    expected = filter_by_date(timeline, latest_date(snapshot))
    return _reconcile_totals(
        "snapshot_agrees_with_timeline", snapshot[keys].distinct(), expected, keys
    )


def check_snapshot_indicators_exclusive(snapshot: DataFrame) -> DataFrame:
    """Check that no snapshot row has more than one indicator set."""
    indicators = [
        name for name in snapshot.columns if name.startswith(INDICATOR_PREFIX)
    ]
    nonzero_count = F.size(F.array_remove(F.array(F.lit(0), *indicators), 0))
    return _count_violations("snapshot_marks_one_product", snapshot, nonzero_count > 1)
