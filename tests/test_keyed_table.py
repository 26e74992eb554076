"""Tests for keyed tables, which write only upserted and deleted rows."""

import random

import pytest

from clientlens import files
from clientlens.errors import SettingError
from clientlens.sinks import keyed_table
from clientlens.sinks.keyed_table import KeyedTable
from clientlens.sinks.stored_table import Layout
from tests.support.compare import assert_rows
from tests.support.stops import inject_failure

SCHEMA = "client_id bigint, amount bigint"


def create_keyed_table(spark, table_dir, buckets=2):
    return KeyedTable(
        spark, str(table_dir), SCHEMA, ["client_id"], Layout.by_client(buckets), 3
    )


def test_table_stays_consistent_across_deletes_compactions_failures_and_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "NOTES_PER_PAGE", 2)
    table = create_keyed_table(spark, tmp_path)
    expected = {}
    rng = random.Random(4)
    for batch_id in range(13):
        changes = [
            (client, batch_id, rng.random() < 0.4) for client in rng.sample(range(8), 3)
        ]
        changes_df = spark.createDataFrame(changes, f"{SCHEMA}, _removed boolean")
        if batch_id % 3 == 2:
            with inject_failure(files, "touch"):
                table.change(f"change-{batch_id}", lambda: changes_df)
            assert_rows(table.read(), expected.items())
        table.change(f"change-{batch_id}", lambda: changes_df)
        table.change(
            f"change-{max(batch_id - 2, 0)}", lambda: pytest.fail("applied twice")
        )
        for client, amount, is_deleted in changes:
            expected[client] = amount
            if is_deleted:
                del expected[client]
    assert_rows(table.read(), expected.items())
    keys_df = spark.range(4).toDF("client_id")
    assert_rows(table.read(keys_df), [row for row in expected.items() if row[0] < 4])
    assert len(list(tmp_path.glob("level-*"))) == 5


def test_replacing_returns_only_changed_rows(spark, tmp_path):
    old_df = spark.createDataFrame([(1, 1), (2, None), (3, 3), (4, 4)], SCHEMA)
    new_df = spark.createDataFrame([(1, 1), (2, None), (3, None), (5, 5)], SCHEMA)
    changes_df = create_keyed_table(spark, tmp_path).replacing(old_df, new_df)
    assert_rows(changes_df, [(3, None, False), (4, 4, True), (5, 5, False)])


def test_read_rejects_mismatched_bucket_count(spark, tmp_path):
    create_keyed_table(spark, tmp_path).change(
        "start", lambda: spark.createDataFrame([], SCHEMA)
    )
    with pytest.raises(SettingError, match="laid out by bucket_of_2"):
        create_keyed_table(spark, tmp_path, buckets=4).read()
