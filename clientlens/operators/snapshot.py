"""Client snapshots at time zero, with CLV, segments, address and one 0/1 column per product.

``behavioral`` is the output of ``segments.get_behavioral_segments``. ``add_address`` is one of the
functions in ``addresses`` that add a state and a ZIP code, real or masked.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientlens.operators.addresses import STATE, ZIP
from clientlens.operators.joins import look_up, repeat_rows, union_by_name
from clientlens.operators.periods import filter_by_date
from clientlens.operators.products import get_booked_products
from clientlens.operators.timeline import (
    cast_clv_to_double,
    time_zero,
    select_valuations,
)
from clientlens.sources.schemas import CLIENT_DATE_KEY

CLIENT_COLUMNS = (
    "client_id",
    "reporting_date",
    "clv_cohort",
    "clv",
    "behavioral_segment",
    "business_segment_id",
    STATE,
    ZIP,
)
INDICATOR_PREFIX = "Product_"

# With the prefix and hash suffix, this fits the 63-character identifiers all common databases allow.
MAX_ID_CHARACTERS = 38

_PLAIN_ID = re.compile(rf"(?!.*_[0-9A-F]{{16}}$)[A-Z0-9_]{{0,{MAX_ID_CHARACTERS}}}")


def indicator_name(product: str) -> str:
    """Return a stable indicator column name derived only from the product id.

    Database identifiers are case-insensitive, so only ids of uppercase letters, digits and
    underscores are used as is. Other ids are sanitized and get a hash suffix, as do ids that
    already appear to have one.
    """
    if _PLAIN_ID.fullmatch(product):
        return INDICATOR_PREFIX + product
    sanitized_id = re.sub(r"\W", "_", product, flags=re.ASCII)[:MAX_ID_CHARACTERS]
    return f"{INDICATOR_PREFIX}{sanitized_id}_{hashlib.sha256(product.encode()).hexdigest()[:16]}"


def indicator_names(products: Iterable[str]) -> dict[str, str]:
    """Map each product to its indicator column name, sorted by product."""
    return {product: indicator_name(product) for product in sorted(products)}


def product_indicators(revenue: DataFrame) -> dict[str, str]:
    """Return ``indicator_names`` for every product ever booked, defining the snapshot's schema."""
    return indicator_names(
        row.product_id for row in get_booked_products(revenue).collect()
    )


def client_snapshot(
    clv: DataFrame,
    business: DataFrame,
    behavioral: DataFrame,
    revenue: DataFrame,
    add_address: Callable[[DataFrame], DataFrame],
    indicators: Mapping[str, str],
) -> DataFrame:
    """Build one row per combination of a client's valuation, segment and revenue rows at time zero.

    Duplicate input rows fan out. They are counted rather than joined, and the combinations are
    replicated last, so the largest client's rows are generated by many tasks and never shuffled.
    """
    snapshot_date = time_zero(clv)

    def count_occurrences(df: DataFrame, count_col: str) -> DataFrame:
        return (
            filter_by_date(df, snapshot_date)
            .groupBy(*df.columns)
            .agg(F.count("*").alias(count_col))
        )

    sources = {
        "behavioral_segment": behavioral,
        "business_segment_id": business,
        "product_id": revenue,
    }
    source_dfs = [clv.select(*CLIENT_DATE_KEY)]
    agg_exprs = []
    for name, df in sources.items():
        source_dfs.append(
            df.select(*CLIENT_DATE_KEY, name, F.lit(name).alias("source"))
        )
        value_with_count = F.when(F.col("source") == name, F.struct(name, "rows"))
        agg_exprs.append(F.collect_list(value_with_count).alias(name))
    profiles = add_address(
        count_occurrences(union_by_name(source_dfs), "rows")
        .groupBy("client_id")
        .agg(*agg_exprs)
    )
    # Only valuations can still have many rows per client after counting, so they are joined last.
    combinations = look_up(
        count_occurrences(select_valuations(clv), "copies"), profiles, ["client_id"]
    )
    for name in sources:
        record = F.col(name)
        combinations = combinations.withColumn(
            name, F.explode_outer(record)
        ).withColumns(
            {
                name: record[name],
                "copies": F.col("copies") * F.coalesce(record.rows, F.lit(1)),
            }
        )
    df = repeat_rows(cast_clv_to_double(combinations), F.col("copies"))
    return _with_indicator_columns(df, indicators, "product_id <=> {}")


def build_collapsed_snapshot(
    clv: DataFrame,
    business: DataFrame,
    behavioral: DataFrame,
    revenue: DataFrame,
    add_address: Callable[[DataFrame], DataFrame],
    indicators: Mapping[str, str],
) -> DataFrame:
    """Build one row per client at time zero, with its maximum values and all products it held."""
    valuations = select_valuations(clv).withColumn("valued", F.lit(True))
    products = revenue.select(*CLIENT_DATE_KEY, "product_id")
    agg_cols = (
        "valued",
        "clv_cohort",
        "clv",
        "behavioral_segment",
        "business_segment_id",
    )
    clients = (
        filter_by_date(
            union_by_name([valuations, behavioral, business, products]), time_zero(clv)
        )
        .groupBy(*CLIENT_DATE_KEY)
        .agg(
            *(F.max(name).alias(name) for name in agg_cols),
            F.collect_set("product_id").alias("held"),
        )
        .filter("valued")
    )
    df = add_address(cast_clv_to_double(clients))
    return _with_indicator_columns(df, indicators, "array_contains(held, {})")


def _sql_literal(text: str) -> str:
    """Encode text as a SQL string literal.

    With thousands of products, parsing SQL is much faster than building Column objects.
    """
    return f"string(X'{text.encode().hex()}')"


def _with_indicator_columns(
    df: DataFrame, indicators: Mapping[str, str], predicate_template: str
) -> DataFrame:
    flags = (
        f"int({predicate_template.format(_sql_literal(p))}) AS {name}"
        for p, name in indicators.items()
    )
    return df.selectExpr(*CLIENT_COLUMNS, *flags)


def _indicated_products_sql(indicators: Mapping[str, str]) -> str:
    """Build a non-empty SQL expression list: each indicator's product if it is set, else null."""
    product_exprs = (
        f"if({name} = 1, {_sql_literal(p)}, NULL)" for p, name in indicators.items()
    )
    return ", ".join([*product_exprs, "string(NULL)"])


def with_indicated_product(
    snapshot: DataFrame, indicators: Mapping[str, str]
) -> DataFrame:
    """Convert ``client_snapshot`` output to a fixed schema with product and indicator count."""
    return snapshot.select(
        *CLIENT_COLUMNS,
        F.expr(f"coalesce({_indicated_products_sql(indicators)})").alias("product"),
        F.lit(len(indicators)).alias("indicator_count"),
    )


def with_indicated_products(
    snapshot: DataFrame, indicators: Mapping[str, str]
) -> DataFrame:
    """Convert ``build_collapsed_snapshot`` output to a fixed schema with a sorted product array."""
    products = F.expr(f"array_compact(array({_indicated_products_sql(indicators)}))")
    return snapshot.select(*CLIENT_COLUMNS, products.alias("products"))
