"""Test the join, running total and calendar helpers used by the operators."""

import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from clientlens import session
from clientlens.operators import joins, periods, ranking
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.tables import create_df, month


def test_lookup_does_not_match_null_keys(spark):
    df = spark.createDataFrame([(0,), (0,), (1,), (None,)], "key int")
    lookup_df = spark.createDataFrame(
        [(0, "zero"), (None, "nothing")], "key int, name string"
    )
    expected = [(0, "zero"), (0, "zero"), (1, None), (None, None)]
    assert_rows(joins.look_up(df, lookup_df, ["key"]), expected)


def test_cross_join_returns_each_combination_once(spark):
    labels_df = spark.createDataFrame([(n,) for n in (*range(40), None)], "label int")
    expected = [(row, label) for row in range(3) for label in (*range(40), None)]
    assert_rows(joins.cross_join_labels(spark.range(3), labels_df), expected)


def test_repeat_rows_returns_exact_counts_at_batch_boundaries(spark):
    expected = [(1, 1), (999, 999), (1000, 1000), (1001, 1001), (1_000_001, 1_000_001)]
    df = spark.createDataFrame(expected, "name int, copies int")
    assert_rows(
        joins.repeat_rows(df, F.col("copies")).groupBy("name").count(), expected
    )


def test_as_of_join_selects_max_value_on_latest_eligible_date(spark):
    history_rows = [
        (1, month(2), "A"),
        (1, month(2), "B"),
        (1, month(3), None),
        (1, month(5), "C"),
    ]
    history_df = create_df(spark, "client_business_segment", history_rows)
    keys_df = create_df(
        spark, "clv_projection", [(1, month(n)) for n in (1, 2, 4, 4)] + [(2, month(4))]
    )
    assert_rows(
        joins.as_of_join(keys_df, history_df),
        [
            (1, month(1), None, None),
            (1, month(2), "B", month(2)),
            (1, month(4), "B", month(2)),
            (2, month(4), None, None),
        ],
    )


def test_as_of_join_limits_partition_size_and_preaggregates_skewed_client(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100, raising=False)
    uniform_rows = [(client, month(1), "A") for client in (*range(1, 1000), None)]
    skewed_rows = [(0, month(1), f"{n:03}") for n in range(500)]
    history_df = create_df(spark, "client_business_segment", uniform_rows + skewed_rows)
    keys_df = create_df(
        spark, "clv_projection", [(client, month(2)) for client in (*range(1000), None)]
    )
    actual_df = joins.as_of_join(keys_df, history_df)
    assert_rows(
        actual_df,
        [
            (c, month(2), segment, day)
            for c, day, segment in [*uniform_rows, skewed_rows[-1]]
        ],
    )
    assert (
        max(
            size
            for _, size in actual_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 100
    )
    actual_df.explain()
    assert re.search(
        r"hashpartitioning\(client_id#\w+, reporting_date", capsys.readouterr().out
    )


def test_blockwise_running_totals_match_window_function(spark):
    rng = random.Random(3)
    amounts = rng.sample(range(-2000, 2000), 300)
    df = spark.createDataFrame(
        [(rng.choice([1, 2, None]), amount, rng.randrange(5)) for amount in amounts],
        "team int, amount int, size int",
    )
    team_window = Window.partitionBy("team")
    preceding_total = F.sum("size").over(team_window.orderBy("amount")) - F.col("size")
    block = ranking.magnitude_block(F.col("amount"))
    assert_rows(
        ranking.with_running_totals(
            df, {"sizes": F.col("size")}, ["amount"], block, ["team"]
        ),
        collect_sorted_rows(
            df.select("*", preceding_total, F.sum("size").over(team_window))
        ),
    )


def test_row_index_is_contiguous_across_range_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    indexed_df = ranking.with_row_index(spark.range(500), [F.desc("id")])
    assert_rows(indexed_df, [(n, 499 - n, 500) for n in range(500)])


def test_fills_missing_months_with_zeros(spark):
    series_df = spark.createDataFrame(
        [(None, 1, 5), (None, 3, 7)], "name string, month int, n int"
    )
    filled_df = periods.fill_missing_months(series_df, "name", ["n"], until=F.lit(4))
    assert_rows(filled_df, [(None, 1, 5), (None, 2, 0), (None, 3, 7), (None, 4, 0)])
