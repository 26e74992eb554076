"""Data quality checks and profiling for input and published tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientlens.functions.numbers import sum_or_zero
from clientlens.functions.predicates import all_not_null
from clientlens.operators.joins import look_up, union_by_name
from clientlens.operators.timeline import FUTURE, HISTORICAL, split_date
from clientlens.sources.schemas import CLIENT_DATE_KEY, SCHEMAS

VALIDATED_TABLES = [table for table in SCHEMAS if table != "segmentation_dict"]


def find_duplicate_products(product_dict: DataFrame) -> DataFrame:
    """Find duplicate IDs in the product dictionary, which would double-count revenue in a join."""
    entry_counts = product_dict.groupBy("product_id").agg(F.count("*").alias("entries"))
    return entry_counts.filter(F.col("entries") > 1)


def _count_violations_by_key(
    df: DataFrame, keys: list[str], **rules: Column
) -> DataFrame:
    """Count the total ``rows`` and the violations of each rule per key."""
    violation_exprs = (
        F.count_if(is_violation).alias(rule) for rule, is_violation in rules.items()
    )
    return df.groupBy(*keys).agg(F.count("*").alias("rows"), *violation_exprs)


def _with_foreign_key_check(
    violation_counts: DataFrame, rule: str, key: str, reference_df: DataFrame
) -> DataFrame:
    """Add a ``rule`` column counting rows whose non-null key is missing from ``reference_df``."""
    reference_keys = reference_df.select(key, F.lit(True).alias("listed")).distinct()
    orphan_count = F.when(all_not_null(key) & F.col("listed").isNull(), F.col("rows"))
    return (
        look_up(violation_counts, reference_keys, [key])
        .withColumn(rule, orphan_count)
        .drop("listed", key)
    )


def _count_violations_with_unique_key(
    df: DataFrame, keys: list[str], **rules: Column
) -> DataFrame:
    """Run ``_count_violations_by_key`` with an additional key uniqueness check."""
    return (
        _count_violations_by_key(df, keys, **rules)
        .withColumn("repeated_key", F.col("rows") - 1)
        .drop(*keys)
    )


def build_validation_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows the dashboard tables would drop, fail to match or duplicate, per input and rule.

    All rules for a table are evaluated in a single pass.
    """
    revenue_violations = _count_violations_by_key(
        tables["client_revenue"],
        ["client_id", "product_id"],
        null_client=F.col("client_id").isNull(),
        null_date=F.col("reporting_date").isNull(),
        null_amount=F.col("revenue").isNull(),
    )
    revenue_violations = _with_foreign_key_check(
        revenue_violations, "unknown_product", "product_id", tables["product_dict"]
    )
    revenue_violations = _with_foreign_key_check(
        revenue_violations, "unknown_client", "client_id", tables["client_master"]
    )
    detail_violations = _count_violations_by_key(
        tables["trigger_details"], ["trigger_id"]
    )
    detail_violations = _with_foreign_key_check(
        detail_violations, "unknown_trigger", "trigger_id", tables["trigger_data"]
    )
    clv = tables["clv_projection"]
    observation_type = F.col("type_of_observation")
    violations_by_table = {
        "client_revenue": revenue_violations,
        "product_dict": _count_violations_with_unique_key(
            tables["product_dict"], ["product_id"]
        ),
        "client_business_segment": _count_violations_with_unique_key(
            tables["client_business_segment"], CLIENT_DATE_KEY
        ),
        "segmentation_score": _count_violations_with_unique_key(
            tables["segmentation_score"], ["seg_score_id", *CLIENT_DATE_KEY]
        ),
        "clv_projection": _count_violations_with_unique_key(
            clv.withColumn("projected", F.col("reporting_date") >= split_date(clv)),
            CLIENT_DATE_KEY,
            unknown_type=observation_type.isNull()
            | ~observation_type.isin(HISTORICAL, FUTURE),
            history_after_split=(observation_type == HISTORICAL) & F.col("projected"),
        ),
        "scored_data": _count_violations_with_unique_key(
            tables["scored_data"],
            ["sample_id", "model_id", *CLIENT_DATE_KEY],
            score_range=~F.col("scores").between(0, 1),
        ),
        "campaign_transition": _count_violations_by_key(
            tables["campaign_transition"],
            [],
            null_cohort=~all_not_null("clv_cohort_from", "clv_cohort_to"),
        ),
        "trigger_details": detail_violations,
    }
    return union_by_name(
        _summarize_violations(name, counts)
        for name, counts in violations_by_table.items()
    )


def _summarize_violations(table_name: str, violation_counts: DataFrame) -> DataFrame:
    rule_summaries = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(rule).alias("rule"),
            sum_or_zero("rows").alias("total_rows"),
            sum_or_zero(rule).alias("bad_rows"),
        )
        for rule in violation_counts.columns
        if rule != "rows"
    ]
    return violation_counts.agg(F.array(*rule_summaries).alias("findings")).select(
        F.inline("findings")
    )


def compute_table_size(target: str, df: DataFrame) -> DataFrame:
    """Return one row with the row count and distinct client count (null without ``client_id``)."""
    client_count = (
        F.count_distinct("client_id") if "client_id" in df.columns else F.lit(None)
    )
    return df.agg(
        F.lit(target).alias("target"),
        F.count("*").alias("row_count"),
        client_count.cast("bigint").alias("client_count"),
    )


def profile_columns(target: str, df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, distinct count and maximum string length."""
    # Use positional aliases because column names may contain dots or quotes.
    aliased_df = df.toDF(*(f"c{position}" for position in range(len(df.columns))))
    profiles = [
        F.struct(
            F.lit(target).alias("target"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
            F.count_distinct(column).alias("distinct_count"),
            (
                F.max(F.length(column))
                if dtype == "string"
                else F.lit(None).cast("int")
            ).alias("max_length"),
        )
        for (name, dtype), column in zip(df.dtypes, aliased_df.columns)
    ]
    return aliased_df.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )
