"""Client addresses: deduplication, masking, re-identification risk, and CLV by state."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientlens.functions.draws import salted_hash_bucket
from clientlens.functions.numbers import safe_divide, sum_or_zero
from clientlens.functions.predicates import all_not_null
from clientlens.operators.joins import union_by_name
from clientlens.operators.periods import filter_by_date
from clientlens.operators.ranking import magnitude_block, with_running_totals
from clientlens.operators.segments import get_daily_business_segment
from clientlens.operators.timeline import get_clients_at_time_zero, time_zero
from clientlens.workspace import checkpoint_dataframe

STATE = "permanent_address_state_id"
ZIP = "permanent_address_zip_id"

# The highest state and ZIP ids; both start at 1.
MAX_ADDRESS_IDS = {STATE: 50, ZIP: 42999}

# Column sets that an outsider could use to re-identify a client in the snapshot.
QUASI_IDENTIFIERS = {
    "state": [STATE],
    "state_segment": [STATE, "business_segment_id"],
    "state_segment_zip": [STATE, "business_segment_id", ZIP],
}


def get_client_addresses(master: DataFrame) -> DataFrame:
    """Return each client's dashboard address and latest complete address.

    The dashboard takes the maximum state and the maximum ZIP independently. ``ever_recorded``
    indicates whether that combination appears in any single record.
    """
    is_complete = all_not_null(STATE, ZIP)
    clients = master.groupBy("client_id").agg(
        F.max(STATE).alias(STATE),
        F.max(ZIP).alias(ZIP),
        F.max(F.when(is_complete, F.struct("reporting_date", STATE, ZIP))).alias(
            "latest"
        ),
        F.max(F.when(is_complete, F.struct(STATE, ZIP))).alias("greatest_record"),
    )
    return clients.select(
        "client_id",
        STATE,
        ZIP,
        F.col("latest")[STATE].alias("latest_state_id"),
        F.col("latest")[ZIP].alias("latest_zip_id"),
        F.col("greatest_record")
        .eqNullSafe(F.struct(STATE, ZIP))
        .alias("ever_recorded"),
    )


def with_address(rows: DataFrame, master: DataFrame) -> DataFrame:
    """Add the dashboard's state and ZIP, null for a client without records."""
    addresses = get_client_addresses(master).select("client_id", STATE, ZIP)
    return rows.join(addresses, "client_id", "left")


def with_masked_address(rows: DataFrame, salt: str) -> DataFrame:
    """Add uniformly distributed masked state and ZIP ids derived only from client id and salt."""
    # Hash the salt to keep it out of query plans, which end up in logs.
    digest = hashlib.sha256(salt.encode()).hexdigest()
    return rows.withColumns(
        {
            column: salted_hash_bucket(max_id, f"{digest}:{column}", "client_id")
            for column, max_id in MAX_ADDRESS_IDS.items()
        }
    )


def compute_k_anonymity(
    clv: DataFrame, business: DataFrame, master: DataFrame, k: int = 5
) -> DataFrame:
    """Compute k-anonymity metrics for clients at time zero, per set of ``QUASI_IDENTIFIERS``.

    A client is exposed if fewer than ``k`` clients, itself included, share its quasi-identifiers.
    """
    as_of_date = time_zero(clv)
    client_ids = filter_by_date(clv, as_of_date).select("client_id").distinct()
    segments = get_daily_business_segment(filter_by_date(business, as_of_date))
    clients = checkpoint_dataframe(
        with_address(client_ids, master).join(segments, "client_id", "left")
    )
    groups = union_by_name(
        clients.groupBy(*columns)
        .count()
        .select(F.lit(name).alias("known_facts"), "count")
        for name, columns in QUASI_IDENTIFIERS.items()
    )
    group_size = F.col("count")
    return groups.groupBy("known_facts").agg(
        F.sum(group_size).alias("client_count"),
        F.min(group_size).alias("smallest_group"),
        F.count_if(group_size == 1).alias("unique_clients"),
        sum_or_zero(F.when(group_size < k, group_size)).alias("exposed_clients"),
    )


def summarize_clv_by_state(clv: DataFrame, master: DataFrame) -> DataFrame:
    """Return the client count, total CLV and exact median CLV per state at time zero.

    The median uses cumulative counts of the distinct values, so no task holds a whole state's rows.
    """
    value_counts = (
        with_address(get_clients_at_time_zero(clv), master)
        .groupBy(STATE, "clv")
        .agg(F.count("*").alias("clients"))
    )
    non_null_count = F.when(all_not_null("clv"), F.col("clients")).otherwise(0)
    ranked = with_running_totals(
        value_counts,
        {"valued": non_null_count},
        ["clv"],
        magnitude_block(F.col("clv")),
        within=[STATE],
    )

    def value_at(position: Column) -> Column:
        offset = F.floor(position) - F.col("valued_before")
        return F.max(F.when(offset.between(0, non_null_count - 1), F.col("clv")))

    total = F.col("valued_total")
    return ranked.groupBy(STATE).agg(
        F.sum("clients").alias("client_count"),
        F.sum(F.col("clv") * F.col("clients")).cast("double").alias("total_clv"),
        safe_divide(value_at((total - 1) / 2) + value_at(total / 2), F.lit(2)).alias(
            "median_clv"
        ),
    )
