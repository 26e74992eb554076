"""Running totals and row indexes over groups that are too large for one task.

A window function sorts its whole group in one task. Here each group is split into ordered blocks,
each block is sorted independently, and only the block totals are combined in one place.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientlens.workspace import checkpoint_dataframe

BLOCKS_PER_DOUBLING = 256


def with_running_totals(
    df: DataFrame,
    weights: Mapping[str, Column],
    order: Sequence[Column | str],
    block: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each weight's sum over the group's preceding rows and over the whole group.

    The new columns are ``<weight>_before`` and ``<weight>_total``. ``within`` lists the grouping
    keys, with null treated as a distinct value. ``order`` must have no ties within a group, and
    ``block`` must be non-decreasing in that order.
    """
    blocked_df = df.withColumns(
        {
            "_block": F.struct(*within, block.alias("_number")),
            **{f"_{name}": weight for name, weight in weights.items()},
        }
    )
    group_window = Window.partitionBy(*(F.col("_block")[key] for key in within))
    preceding_blocks = group_window.orderBy("_block._number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_window = Window.partitionBy("_block").orderBy(*order)
    preceding_rows = block_window.rowsBetween(Window.unboundedPreceding, -1)

    block_totals = blocked_df.groupBy("_block").agg(
        *(F.sum(f"_{name}").alias(name) for name in weights)
    )
    offsets = block_totals.select(
        "_block",
        *(
            F.sum(name).over(preceding_blocks).alias(f"_{name}_offset")
            for name in weights
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in weights),
    )

    def sum_preceding(name: str) -> Column:
        sum_in_block = F.coalesce(F.sum(f"_{name}").over(preceding_rows), F.lit(0))
        return (F.coalesce(f"_{name}_offset", F.lit(0)) + sum_in_block).alias(
            f"{name}_before"
        )

    return blocked_df.join(offsets, "_block").select(
        *df.columns,
        *map(sum_preceding, weights),
        *(f"{name}_total" for name in weights),
    )


def magnitude_block(amount: Column) -> Column:
    """Return an ascending log-scale block number; amounts in a block differ by under 0.3%.

    Intended for distinct monetary amounts, which cannot skew a block and need under 33,000 blocks.
    """
    value = amount.cast("double")
    return F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * BLOCKS_PER_DOUBLING)


def with_row_index(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``rows_before`` (a zero-based index) and ``rows_total``; ``order`` must have no ties.

    Rows are range-partitioned, then sorted and numbered within each partition. The result is
    checkpointed because range boundaries are sampled and could change on recomputation.
    """
    partitioned_df = checkpoint_dataframe(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        partitioned_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (
        1 + max((partition for partition, _, _ in partition_stats), default=0)
    )
    total = 0
    for partition, first_id, row_count in sorted(partition_stats):
        offsets[partition], total = total - first_id, total + row_count
    row_index = F.col("_id") + F.get(F.lit(offsets), "_range")
    index_cols = {"rows_before": row_index, "rows_total": F.lit(total).cast("bigint")}
    return partitioned_df.withColumns(index_cols).drop("_range", "_id")
