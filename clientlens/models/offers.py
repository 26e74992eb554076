"""Next-best-offer recommendations based on product co-occurrence.

Each product in a client's basket votes for the products that co-occur with it. Votes are squared
association rule confidences, so that one strong rule outweighs many weak ones; popularity breaks
ties and backfills the list. Offers are computed once per distinct basket, not once per client.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientlens.functions.numbers import safe_divide, sum_or_zero
from clientlens.operators.joins import broadcast_if_small, look_up, union_by_name
from clientlens.operators.periods import start_of_last_months
from clientlens.operators.products import (
    count_clients_by_basket,
    build_baskets,
    count_product_pairs,
    get_holdings,
)
from clientlens.operators.ranking import with_row_index
from clientlens.workspace import checkpoint_dataframe

# Smoothing term added to a product's holder count, so that rare products do not yield strong rules.
PRIOR_HOLDERS = 10

# Votes are scaled to integers up to this value, so that their sum does not depend on row order.
VOTE_SCALE = 10**12


def split_holdings(revenue: DataFrame, months: int = 6) -> tuple[DataFrame, DataFrame]:
    """Split holdings into those before and those within the last ``months`` calendar months."""
    holdings = get_holdings(revenue)
    is_recent = F.col("reporting_date") >= start_of_last_months(holdings, months)
    return holdings.filter(~is_recent), holdings.filter(is_recent)


def recommend_products(
    holdings: DataFrame, top_n: int = 3, personal: bool = True
) -> DataFrame:
    """Return the top products each client has never held, by popularity if not ``personal``."""
    client_baskets = checkpoint_dataframe(build_baskets(holdings))
    basket_counts = count_clients_by_basket(client_baskets)
    basket_items = basket_counts.withColumn("product_a", F.explode("basket"))
    holder_counts = basket_items.groupBy(F.col("product_a").alias("product_id")).agg(
        F.sum("clients").alias("holders")
    )
    popularity = with_row_index(holder_counts, [F.desc("holders"), "product_id"])
    popularity = broadcast_if_small(
        popularity.select("product_id", F.col("rows_before").alias("place"))
    )

    # The first (basket size + top_n) ranks always include enough products outside the basket.
    ranks = F.sequence(F.lit(0).cast("bigint"), F.size("basket") + top_n - 1)
    candidates = look_up(
        basket_counts.withColumn("place", F.explode(ranks)),
        popularity,
        ["place"],
        "inner",
    )
    candidates = candidates.withColumn("vote", F.lit(0))
    if personal:
        confidence = safe_divide("both_clients", F.col("holders_a") + PRIOR_HOLDERS)
        rules = count_product_pairs(basket_counts).select(
            "product_a",
            F.col("product_b").alias("product_id"),
            F.ceil(confidence**2 * VOTE_SCALE).alias("vote"),
        )
        rules = broadcast_if_small(rules.join(popularity, "product_id"))
        candidates = union_by_name(
            [candidates, look_up(basket_items, rules, ["product_a"], "inner")]
        )

    rank_window = Window.partitionBy("basket").orderBy(F.desc("votes"), "place")
    offers = (
        candidates.filter(~F.array_contains("basket", F.col("product_id")))
        .groupBy("basket", "product_id", "place")
        .agg(F.sum("vote").alias("votes"))
        .withColumn("offer_rank", F.row_number().over(rank_window))
        .filter(F.col("offer_rank") <= top_n)
    )
    client_offers = look_up(client_baskets, offers, ["basket"], "inner")
    return client_offers.select("client_id", "offer_rank", "product_id")


def hit_rate(offers: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return one row with the count and share of clients with offers who later held one of them."""
    join_keys = ["client_id", "product_id"]
    actuals = holdout.select(*join_keys, F.lit(1).alias("taken")).distinct()
    client_hits = (
        offers.join(actuals, join_keys, "left")
        .groupBy("client_id")
        .agg(F.max("taken").alias("hit"))
    )
    return client_hits.agg(
        F.count("*").alias("client_count"),
        sum_or_zero("hit").alias("clients_hit"),
        safe_divide(sum_or_zero("hit"), F.count("*")).alias("hit_rate"),
    )
