"""Tests for stored tables and incremental loads, including failure recovery."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from clientlens import files, session
from clientlens.errors import SettingError
from clientlens.incremental import segment_periods
from clientlens.sinks.destinations import ParquetDestination
from clientlens.sinks.stored_table import Layout, StoredTable
from tests.support.compare import assert_rows
from tests.support.stops import inject_failure
from tests.support.tables import create_df, month

SCHEMA = "day date, amount bigint"


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(
        spark, str(tmp_path / "table"), SCHEMA, Layout.by_month("month", "day")
    )
    stored_table.create(spark.createDataFrame([(month(1), 1), (month(2), 10)], SCHEMA))
    return stored_table


def add_five_to_february_and_march(table):
    updates_df = table.spark.createDataFrame([(month(2), 5), (month(3), 5)], SCHEMA)

    def compute_merged_totals():
        combined_df = table.read(partitions_of=updates_df).union(updates_df)
        return combined_df.groupBy("day").sum("amount").toDF("day", "amount")

    table.merge("delivery", compute_merged_totals)


@pytest.mark.parametrize(
    "step",
    [
        pytest.param(
            (files, "touch", lambda _, path: "_staged" in path), id="after staging"
        ),
        pytest.param((Layout, "write"), id="before the copy"),
        pytest.param(
            (files, "touch", lambda _, path: "_applied" in path), id="after the copy"
        ),
    ],
)
def test_merge_is_applied_exactly_once_after_failure_at_any_step(table, tmp_path, step):
    january_mtimes = get_parquet_mtimes(tmp_path / "table" / f"month={month(1)}")
    with inject_failure(*step):
        add_five_to_february_and_march(table)
    add_five_to_february_and_march(table)
    add_five_to_february_and_march(table)
    assert_rows(table.read(), [(month(1), 1), (month(2), 15), (month(3), 5)])
    assert january_mtimes and january_mtimes == get_parquet_mtimes(
        tmp_path / "table" / f"month={month(1)}"
    )


def test_restores_partition_lost_during_copy(spark, table):
    with inject_failure(Layout, "write"):
        add_five_to_february_and_march(table)
    empty_df = spark.createDataFrame([], SCHEMA)
    empty_df.write.mode("overwrite").parquet(f"{table.path}/month={month(2)}")
    assert sorted(table.applied_changes()) == ["delivery", "start"]
    assert_rows(table.read(), [(month(1), 1), (month(2), 15), (month(3), 5)])


def test_read_rejects_mismatched_partition_layout(spark, table):
    with pytest.raises(SettingError, match="laid out by month"):
        StoredTable(spark, table.path, SCHEMA, Layout.by_client(4)).read()


def test_snapshot_merge_extends_closes_and_opens_periods_idempotently(spark, tmp_path):
    def create_segments_df(*rows):
        return create_df(spark, "client_business_segment", rows)

    table = segment_periods.periods_table(
        spark, ParquetDestination(str(tmp_path)), buckets=3
    )
    initial_df = create_segments_df(*((n, month(1), "A") for n in (1, 2, 3)))
    table.change("start", lambda: segment_periods.build_periods(initial_df))
    snapshot_df = create_segments_df(
        (1, month(3), "A"), (2, month(3), "B"), (3, month(3)), (4, month(3), "A")
    )
    for change_name in ("snapshot", "the same under another name"):
        segment_periods.merge_snapshot(table, change_name, snapshot_df)
        assert_rows(
            table.read().drop("last_seen"),
            [
                (1, month(1), None, "A", 2),
                (2, month(1), month(3), "A", 1),
                (2, month(3), None, "B", 1),
                (3, month(1), None, "A", 1),
                (4, month(3), None, "A", 1),
            ],
        )
