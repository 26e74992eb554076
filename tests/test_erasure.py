"""Tests for erasing former clients: eligibility, retained data and failure recovery."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from clientlens import files
from clientlens.incremental import erasure
from clientlens.incremental.erasure import ClientErasure
from clientlens.sinks.destinations import ParquetDestination
from tests.support.compare import assert_rows
from tests.support.stops import inject_failure
from tests.support.tables import create_df, month

DUE, SHARED_TRIGGER = 1, 10

# The 12-month retention window ending in December 2023 starts on 2023-01-01.
ROWS = {
    "client_revenue": [(DUE, month(0), "A", 5)] * 2
    + [
        (DUE, None),
        (2, date(2023, 1, 1)),
        (3, None),
        (None, month(-5)),
        (None, month(12)),
    ],
    "clv_projection": [(c, month(1), 1, 1, "Historical") for c in (DUE, 2, 4)],
    "trigger_data": [(SHARED_TRIGGER, DUE), (SHARED_TRIGGER, 2), (11, 2), (12, None)],
    "trigger_details": [(SHARED_TRIGGER,), (SHARED_TRIGGER,), (11,), (99,)],
}


def create_odd_client_erasure_job(spark, output_dir):
    """Create an erasure job over multi-file tables of 200 clients and a null ID, each with a trigger."""
    clients = [*range(200), None]
    rows_by_table = {
        "client_revenue": [
            (c, month(0 if n % 2 else 12)) for n, c in enumerate(clients)
        ],
        "trigger_data": list(enumerate(clients)),
        "trigger_details": [(n,) for n in range(len(clients))],
    }
    store = ParquetDestination(str(output_dir))
    for table, rows in rows_by_table.items():
        store.overwrite(table, create_df(spark, table, rows).repartition(3))
    return ClientErasure(
        spark, store, dict.fromkeys(["client_revenue", "trigger_data"], "client_id")
    )


def assert_even_clients_remain(job):
    client_counts = {
        "client_revenue": 100,
        "trigger_data": 100,
        "trigger_details": None,
    }
    assert_rows(
        job.run(12),
        [(table, 100, 101, count) for table, count in client_counts.items()],
    )
    retained_rows = [
        (client, month(12), None, None, None) for client in (*range(0, 200, 2), None)
    ]
    assert_rows(job.store.read(job.spark, "client_revenue"), retained_rows)


def test_erasure_reuses_staged_files_after_failure_between_renames(spark, tmp_path):
    job = create_odd_client_erasure_job(spark, tmp_path)
    table_dir = tmp_path / "client_revenue"
    staging_dir = tmp_path / "_erasures/1/kept/client_revenue"

    def is_second_file(_, path, __):
        return (
            path.startswith(str(staging_dir))
            and len(list(staging_dir.glob("part-*"))) == 2
        )

    with inject_failure(files, "rename", is_second_file):
        job.run(12)
    staged_files = {file.name for file in staging_dir.glob("part-*")}
    assert_even_clients_remain(job)
    assert len(staged_files) == 2 and staged_files < {
        file.name for file in table_dir.iterdir()
    }


def test_erasure_is_exact_above_broadcast_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(erasure, "MAX_BROADCAST_ROWS", 5)
    assert_even_clients_remain(create_odd_client_erasure_job(spark, tmp_path))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(erasure, "MAX_BROADCAST_ROWS", 50)
    erasure_keys_df = spark.range(0, 10_000, 100).toDF("_due")
    candidates_df, unmatched_df = erasure._split_by_bloom_filter(
        spark.range(10_000), "id", erasure_keys_df
    )
    assert unmatched_df.filter("id % 100 = 0").isEmpty()
    assert candidates_df.count() == 10_000 - unmatched_df.count() < 200
