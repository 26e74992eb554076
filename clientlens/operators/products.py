"""Product catalogue, client holdings and market basket analysis.

A client holds a product if it has a revenue row for it, regardless of the amount. A basket is a
sorted array of distinct products, so its size is bounded by the catalogue, not the client's rows.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientlens.functions.dates import month_end, month_number
from clientlens.functions.numbers import safe_divide
from clientlens.functions.predicates import all_not_null
from clientlens.operators.joins import (
    cross_join_labels,
    repartition_by_keys,
    union_by_name,
)
from clientlens.operators.periods import (
    filter_last_months,
    latest_month,
    filter_by_date,
    fill_missing_months,
)
from clientlens.operators.ranking import with_row_index
from clientlens.operators.timeline import get_daily_valuations, time_zero
from clientlens.workspace import checkpoint_dataframe

# 2 ** 14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14


def get_holdings(revenue: DataFrame) -> DataFrame:
    """Return the revenue rows with a non-null client, date and product."""
    return revenue.filter(all_not_null("client_id", "reporting_date", "product_id"))


def get_booked_products(revenue: DataFrame) -> DataFrame:
    """Return the distinct products in ``revenue``, including rows with a null client or date."""
    return revenue.filter(all_not_null("product_id")).select("product_id").distinct()


def build_baskets(holdings: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build one ``basket`` per client and combination of ``group_cols``."""
    basket = F.sort_array(F.collect_set("product_id")).alias("basket")
    return holdings.groupBy(*group_cols, "client_id").agg(basket)


def count_clients_by_basket(
    baskets: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the ``clients`` per distinct basket in the output of ``build_baskets``."""
    basket_counts = baskets.groupBy(*group_cols, "basket").agg(
        F.count("*").alias("clients")
    )
    return checkpoint_dataframe(
        repartition_by_keys(basket_counts, *group_cols, "basket")
    )


def count_product_pairs(
    basket_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``both_clients``, ``holders_a`` and ``holders_b`` per ordered co-occurring pair.

    ``basket_counts`` comes from ``count_clients_by_basket``. Identical basket suffixes are merged
    before pairs are counted, so the cost scales with the number of distinct baskets rather than
    clients, and a very large basket is distributed across many tasks.
    """
    basket_size = F.size("basket")
    suffixes = (
        basket_counts.withColumn("start", F.explode(F.sequence(F.lit(1), basket_size)))
        .groupBy(*group_cols, F.slice("basket", "start", basket_size).alias("tail"))
        .agg(F.sum("clients").alias("clients"))
    )
    product_a = F.col("product_a")
    product_b = F.col("product_b")
    pair_counts = checkpoint_dataframe(
        suffixes.withColumn("product_b", F.explode("tail"))
        .groupBy(*group_cols, F.col("tail")[0].alias("product_a"), product_b)
        .agg(F.sum("clients").alias("both_clients"))
    )
    ascending_pairs = pair_counts.filter(product_a != product_b)
    pairs = ascending_pairs.union(
        ascending_pairs.select(*group_cols, product_b, product_a, "both_clients")
    )
    holder_counts = pair_counts.filter(product_a == product_b).select(
        *group_cols, product_a, "both_clients"
    )
    for side in "ab":
        join_keys = [*group_cols, f"product_{side}"]
        pairs = pairs.join(holder_counts.toDF(*join_keys, f"holders_{side}"), join_keys)
    return pairs


def build_catalogue(revenue: DataFrame, product_dict: DataFrame) -> DataFrame:
    """List every product in either table, with per-table row counts and its indicator position."""
    booked_df = revenue.select("product_id", "reporting_date", F.lit(1).alias("booked"))
    listed_df = product_dict.select("product_id", F.lit(1).alias("listed"))
    products = (
        union_by_name([booked_df, listed_df])
        .filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(
            F.count("booked").alias("revenue_rows"),
            F.count("listed").alias("dictionary_rows"),
            F.min("reporting_date").alias("first_date"),
            F.max("reporting_date").alias("last_date"),
        )
    )
    is_booked = F.col("revenue_rows") > 0
    position = (
        F.when(is_booked, F.col("rows_before") + 1)
        .cast("int")
        .alias("indicator_position")
    )
    indexed_df = with_row_index(products, [is_booked.desc(), "product_id"])
    return indexed_df.select("product_id", position, *products.columns[1:])


def compute_penetration(clv: DataFrame, revenue: DataFrame) -> DataFrame:
    """Compute the share of each value cohort holding each product at time zero, including zeros."""
    baseline_date = time_zero(clv)
    clients = get_daily_valuations(filter_by_date(clv, baseline_date))
    holdings = (
        filter_by_date(get_holdings(revenue), baseline_date)
        .select("client_id", "product_id")
        .distinct()
    )
    cohort_sizes = clients.groupBy("clv_cohort").agg(
        F.count("*").alias("cohort_clients")
    )
    return (
        union_by_name(
            [
                cross_join_labels(cohort_sizes, get_booked_products(revenue)),
                holdings.join(clients, "client_id"),
            ]
        )
        .groupBy("clv_cohort", "product_id")
        .agg(
            F.max("cohort_clients").alias("cohort_clients"),
            F.count("client_id").alias("holders"),
        )
        .withColumn("penetration", safe_divide("holders", "cohort_clients"))
    )


def compute_holder_flows(revenue: DataFrame) -> DataFrame:
    """Count current, gained and lost holders per product and month, from its first month onward.

    ``attrition`` is the share of the previous month's holders that were lost.
    """
    holdings = get_holdings(revenue)
    month = F.col("month")
    last_held_month = F.lag(month).over(
        Window.partitionBy("client_id", "product_id").orderBy(month)
    )
    holder_counts = (
        holdings.select(
            "client_id", "product_id", month_number("reporting_date").alias("month")
        )
        .distinct()
        .withColumn("is_new", ~last_held_month.eqNullSafe(month - 1))
        .groupBy("product_id", month)
        .agg(F.count("*").alias("holders"), F.count_if("is_new").alias("gained"))
    )
    filled_df = fill_missing_months(
        holder_counts, "product_id", ["holders", "gained"], latest_month(holdings)
    )
    previous_holders = F.lag("holders", default=0).over(
        Window.partitionBy("product_id").orderBy(month)
    )
    lost_holders = previous_holders + F.col("gained") - F.col("holders")
    return filled_df.select(
        month_end(month).alias("reporting_month"),
        "product_id",
        "holders",
        "gained",
        lost_holders.alias("lost"),
        safe_divide(lost_holders, previous_holders).alias("attrition"),
    )


def compute_affinity(revenue: DataFrame) -> DataFrame:
    """Compute monthly confidence and lift for each ordered pair of co-occurring products."""
    month_col = "reporting_month"
    holdings = get_holdings(revenue).withColumn(month_col, F.last_day("reporting_date"))
    basket_counts = count_clients_by_basket(
        build_baskets(holdings, [month_col]), [month_col]
    )
    client_totals = basket_counts.groupBy(month_col).agg(
        F.sum("clients").alias("everyone")
    )
    confidence = safe_divide("both_clients", "holders_a")
    pairs = count_product_pairs(basket_counts, [month_col]).join(
        client_totals, month_col
    )
    return pairs.select(
        month_col,
        "product_a",
        "product_b",
        "both_clients",
        confidence.alias("confidence"),
        (confidence / safe_divide("holders_b", "everyone")).alias("lift"),
    )


def find_frequent_itemsets(
    revenue: DataFrame,
    months: int = 12,
    min_support: Fraction = Fraction(1, 200),
    min_clients: int = 5,
) -> DataFrame:
    """Find frequent itemsets of two or more products in baskets from the last ``months`` months."""
    baskets = checkpoint_dataframe(
        build_baskets(filter_last_months(get_holdings(revenue), months)).select(
            "basket"
        )
    )
    num_baskets = baskets.count()
    min_count = max(min_clients, math.ceil(num_baskets * min_support))
    # FP-growth takes a fraction; subtracting 0.5 makes it round up to exactly min_count.
    support_threshold = min((min_count - 0.5) / max(num_baskets, 1), 1.0)
    itemsets = (
        FPGrowth(itemsCol="basket", minSupport=support_threshold)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(
        (F.size("items") >= 2) & (F.col("freq") >= min_count)
    ).select(
        F.sort_array("items").alias("products"),
        F.size("items").alias("bundle_size"),
        F.col("freq").alias("client_count"),
        safe_divide("freq", F.lit(num_baskets)).alias("support"),
    )


def build_client_sketches(revenue: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of clients and a row count per month and product.

    Apply ``hll_union_agg`` to any subset of these rows to estimate its distinct client count.
    """
    month = F.last_day("reporting_date").alias("reporting_month")
    sketch = F.hll_sketch_agg("client_id", SKETCH_BITS).alias("sketch")
    row_count = F.count("*").alias("row_count")
    return get_holdings(revenue).groupBy(month, "product_id").agg(row_count, sketch)


def estimate_active_clients(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing-year clients per product; a null product means all products."""
    is_current_month = F.col("months_later") == 0

    def estimate_distinct(sketch: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch))

    month = month_end(month_number("reporting_month") + F.col("months_later"))
    return (
        sketches.withColumn("product_id", F.explode(F.array("product_id", F.lit(None))))
        .withColumn("months_later", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .groupBy(month.alias("reporting_month"), "product_id")
        .agg(
            F.sum(F.when(is_current_month, F.col("row_count"))).alias("row_count"),
            estimate_distinct(F.when(is_current_month, F.col("sketch"))).alias(
                "month_clients"
            ),
            estimate_distinct(F.col("sketch")).alias("year_clients"),
        )
        .filter(all_not_null("row_count"))
    )
