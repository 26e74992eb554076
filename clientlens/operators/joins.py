"""Join, union and repartitioning helpers that tolerate key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientlens import session
from clientlens.functions.predicates import all_not_null
from clientlens.sources.schemas import CLIENT_DATE_KEY
from clientlens.workspace import checkpoint_dataframe

MAX_BROADCAST_ROWS = 200_000

# Row copies are split into progressively smaller chunks; only the smallest are expanded into rows.
REPLICATION_CHUNK_SIZES = (1_000_000, 1_000)

# Counting rows per client hash bucket detects skew without collecting a count for every client.
CLIENT_BUCKETS = 4096


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def look_up(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregated lookup table; null keys never match.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides come directly
    from a shuffle, which a lookup just grouped by the join keys does not. A null-safe join
    condition forces a separate shuffle of the lookup. Spark can still broadcast a small lookup.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    aliased_lookup = lookup.filter(all_not_null(*keys)).withColumnsRenamed(aliases)
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(aliased_lookup, join_conditions, how).drop(*aliases.values())


def broadcast_if_small(
    summary: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint a narrow summary and add a broadcast hint if it has at most ``max_rows`` rows.

    Spark estimates a summary's size from its source table, and would shuffle the other side of a
    join before runtime statistics are available. Larger summaries fall back to a shuffle join.
    """
    checkpointed_df = checkpoint_dataframe(summary)
    return (
        F.broadcast(checkpointed_df)
        if checkpointed_df.count() <= max_rows
        else checkpointed_df
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key across all shuffle partitions, ahead of an operation that fans out rows.

    AQE sizes partitions by their input and would coalesce a small table into a single one.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def cross_join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Cross join rows with labels, for reports that must include empty cells.

    Labels are hashed into buckets and each row is replicated to every bucket, so neither side has
    to fit in one task. The cost is proportional to the output size.
    """
    num_buckets = get_shuffle_partitions(df)
    bucketed_labels = labels.withColumn(
        "_slice", F.pmod(F.hash(*labels.columns), F.lit(num_buckets))
    )
    replicated_df = df.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    return replicated_df.join(bucketed_labels, "_slice").drop("_slice")


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Replicate each row ``num_copies`` times (at least once), spreading copies across tasks."""
    copy_count = F.col("_copies")
    chunk_start = F.col("_start")
    chunks = df.withColumns({"_copies": num_copies.cast("bigint"), "_lot": F.lit(0)})
    for chunk_size in REPLICATION_CHUNK_SIZES:
        chunks = chunks.withColumn(
            "_start", F.explode(F.sequence(F.lit(0), copy_count - 1, F.lit(chunk_size)))
        )
        chunks = chunks.withColumns(
            {
                "_copies": F.least(copy_count - chunk_start, F.lit(chunk_size)),
                "_lot": F.col("_lot") + chunk_start,
            }
        )
    repartitioned_df = repartition_by_keys(chunks, *df.columns, "_lot")
    exploded_copies = F.explode(F.array_repeat(F.lit(0), copy_count.cast("int")))
    return repartitioned_df.withColumn("_copy", exploded_copies).select(*df.columns)


def _aggregate_daily_max(df: DataFrame) -> DataFrame:
    """Return each column's maximum per client and date, in bounded partitions keyed by client.

    This normally takes one shuffle. Skewed buckets, where a client has too many rows for one task,
    are pre-aggregated in an extra shuffle.
    """
    max_exprs = [
        F.max(name).alias(name) for name in df.columns if name not in CLIENT_DATE_KEY
    ]
    bucket = F.pmod(F.xxhash64("client_id"), F.lit(CLIENT_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    skew_threshold = total_rows / CLIENT_BUCKETS + session.ROWS_PER_TASK
    if skewed_buckets := [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]:
        preaggregated_df = (
            df.filter(bucket.isin(skewed_buckets))
            .groupBy(*CLIENT_DATE_KEY)
            .agg(*max_exprs)
        )
        df = union_by_name([df.filter(~bucket.isin(skewed_buckets)), preaggregated_df])
    repartitioned_df = df.repartition(
        session.estimate_task_count(df.sparkSession, total_rows), "client_id"
    )
    return repartitioned_df.groupBy(*CLIENT_DATE_KEY).agg(*max_exprs)


def as_of_join(spine: DataFrame, *histories: DataFrame) -> DataFrame:
    """Look up the latest values recorded for a client on or before each date in ``spine``.

    All tables have ``client_id`` and ``reporting_date``; the remaining history columns are values.
    Returns one row per distinct client and date in ``spine``, with each column's latest non-null
    value (the maximum if a day has several) and that value's date as ``<value>_as_of``.
    Records are first aggregated to one per day, so the number of days bounds a client's window.
    """
    value_cols = [
        name
        for history in histories
        for name in history.columns
        if name not in CLIENT_DATE_KEY
    ]
    spine_keys = spine.select(*CLIENT_DATE_KEY, F.lit(True).alias("_wanted"))
    daily_df = _aggregate_daily_max(union_by_name([spine_keys, *histories]))
    client_window = Window.partitionBy("client_id").orderBy("reporting_date")
    running_window = client_window.rowsBetween(Window.unboundedPreceding, 0)
    forward_fill_exprs = {}
    for name in value_cols:
        recorded_on = F.when(all_not_null(name), F.col("reporting_date"))
        forward_fill_exprs[name] = F.last(name, ignorenulls=True).over(running_window)
        forward_fill_exprs[f"{name}_as_of"] = F.max(recorded_on).over(running_window)
    return daily_df.withColumns(forward_fill_exprs).filter("_wanted").drop("_wanted")
