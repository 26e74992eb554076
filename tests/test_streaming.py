"""Tests for streaming jobs with incremental input, out-of-order data and restarts."""

import os
import random
import shutil

import pytest

from clientlens.errors import SettingError
from clientlens.plans import streams
from clientlens.plans.catalog import JOBS
from clientlens.plans.statements import build_job_sql
from clientlens.sinks.destinations import ParquetDestination
from clientlens.sinks.stored_table import Layout
from clientlens.streaming.revenue import read_quarantined_revenue
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.stops import inject_failure
from tests.support.tables import (
    append_input_file,
    timestamp_at_hour,
    month,
    capture_written_rows,
    write_inputs,
)

SOURCE_TABLES = ("client_revenue", "scored_data", "trigger_data", "trigger_details")
STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash right after the batch was written."""
    (commits_dir,) = output_dir.glob("*_checkpoint/commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_is_independent_of_batching_order_and_restarts(
    spark, awkward, tmp_path, output, name
):
    shuffled_tables = {
        feed: random.Random(5).sample(awkward[feed], len(awkward[feed]))
        for feed in SOURCE_TABLES
    }
    data_dir = write_inputs(tmp_path, {"product_dict": awkward["product_dict"]})

    def append_batch(batch_index):
        for feed, rows in shuffled_tables.items():
            append_input_file(tmp_path, feed, rows[batch_index::3])

    append_batch(0)
    JOBS[name](spark, data_dir)
    delete_last_commit(output)
    append_batch(1)
    if name != "stream_product_revenue":
        with inject_failure(Layout, "write"):
            JOBS[name](spark, data_dir)
    append_batch(2)
    assert_matches_sql(JOBS[name](spark, data_dir), build_job_sql(name), data_dir)


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path, output):
    data_dir = write_inputs(tmp_path, {"client_revenue": [(1, month(2), "A", 10)]})
    streams.stream_product_revenue(spark, data_dir)
    late_file = append_input_file(tmp_path, "client_revenue", [(2, month(1), "A", 10)])
    os.utime(
        late_file, (timestamp_at_hour(0).timestamp(), timestamp_at_hour(0).timestamp())
    )
    assert_rows(
        streams.stream_product_revenue(spark, data_dir).select("client_id"),
        [(1,), (2,)],
    )


def test_existing_table_without_checkpoint_raises_setting_error(
    spark, awkward_dir, tmp_path, output, configure
):
    streams.stream_latest_churn_score(spark, awkward_dir)
    shutil.copytree(
        output, tmp_path / "copy", ignore=shutil.ignore_patterns("*_checkpoint")
    )
    configure(output=tmp_path / "copy")
    with pytest.raises(SettingError, match="_checkpoint is missing"):
        streams.stream_latest_churn_score(spark, awkward_dir)


def test_revenue_with_null_client_or_date_is_quarantined(spark, tmp_path, output):
    rows = [(1, month(1), "A", 10), (None, None, "A", 20), (1, None, "A", 30)]
    data_dir = write_inputs(tmp_path, {"client_revenue": rows})
    valid_df = streams.stream_product_revenue(spark, data_dir)
    assert_rows(valid_df, [(1, month(1), "A", None, 10.0, 3.0)])
    quarantined_df = read_quarantined_revenue(
        spark, ParquetDestination(str(output))
    ).select("outcome", "revenue")
    assert_rows(quarantined_df, [("no_client", 20.0), ("no_date", 30.0)])


def test_late_trigger_merges_episodes_across_month_boundary(spark, tmp_path, output):
    def make_trigger(trigger_id, hours, client=1):
        return (
            trigger_id,
            client,
            "DROP",
            timestamp_at_hour(hours),
            timestamp_at_hour(200),
        )

    first_batch = [
        make_trigger(1, -900),
        make_trigger(2, -90),
        make_trigger(3, -48),
        make_trigger(4, 48),
        make_trigger(5, 0, 2),
    ]
    data_dir = write_inputs(tmp_path, {"trigger_data": first_batch})
    assert streams.stream_trigger_episodes(spark, data_dir).count() == 4
    append_input_file(tmp_path, "trigger_data", [make_trigger(6, 0)])
    assert_rows(
        streams.stream_trigger_episodes(spark, data_dir),
        [
            (1, timestamp_at_hour(-900), timestamp_at_hour(-900), 1, 1),
            (1, timestamp_at_hour(-90), timestamp_at_hour(48), 4, 1),
            (2, timestamp_at_hour(0), timestamp_at_hour(0), 1, 1),
        ],
    )


@pytest.mark.parametrize(
    ("name", "feed", "row"),
    [
        (
            "stream_growth_flags",
            "client_revenue",
            lambda client, day: (client, day, "A", 1),
        ),
        (
            "stream_latest_churn_score",
            "scored_data",
            lambda client, day: (1, 2, client, day, 0.5),
        ),
    ],
)
def test_batch_writes_only_changed_clients(spark, tmp_path, output, name, feed, row):
    data_dir = write_inputs(
        tmp_path, {feed: [row(client, month(1)) for client in range(2000)]}
    )
    JOBS[name](spark, data_dir)
    append_input_file(tmp_path, feed, [row(client, month(2)) for client in range(40)])
    with capture_written_rows(output) as written_rows:
        date_counts_df = JOBS[name](spark, data_dir).groupBy("reporting_date").count()
    assert len(written_rows) == 40
    assert_rows(date_counts_df, [(month(1), 1960), (month(2), 40)])


def test_long_episode_updates_incrementally_and_deduplicates_trigger_ids(
    spark, tmp_path, output
):
    long_episode = [(n, 1, "DROP", timestamp_at_hour(-10 * n)) for n in range(1, 1001)]
    separate_episode = [
        (5, 1, "DROP", timestamp_at_hour(80)),
        (2000, 1, "RISE", timestamp_at_hour(80)),
    ]
    data_dir = write_inputs(tmp_path, {"trigger_data": long_episode + separate_episode})
    streams.stream_trigger_episodes(spark, data_dir)
    append_input_file(
        tmp_path, "trigger_data", [(3000, 1, "DROP", timestamp_at_hour(0))]
    )
    with capture_written_rows(output) as written_rows:
        extended_df = streams.stream_trigger_episodes(spark, data_dir)
    assert len(written_rows) == 3
    assert_rows(
        extended_df,
        [
            (1, timestamp_at_hour(-10_000), timestamp_at_hour(0), 1001, 1),
            (1, timestamp_at_hour(80), timestamp_at_hour(80), 2, 2),
        ],
    )
    append_input_file(tmp_path, "trigger_data", [(900, 1, None, timestamp_at_hour(40))])
    merged_df = streams.stream_trigger_episodes(spark, data_dir)
    assert_rows(
        merged_df, [(1, timestamp_at_hour(-10_000), timestamp_at_hour(80), 1002, 2)]
    )


def test_matches_responses_arriving_before_trigger_or_in_next_month(
    spark, tmp_path, output
):
    first_batch = {
        "trigger_details": [(1, timestamp_at_hour(71), "OK")],
        "trigger_data": [(2, 1, "DROP", timestamp_at_hour(-1))],
    }
    data_dir = write_inputs(tmp_path, first_batch)
    assert_rows(
        streams.stream_trigger_response(spark, data_dir),
        [(2, timestamp_at_hour(-1), 0, None)],
    )
    append_input_file(
        tmp_path,
        "trigger_details",
        [(2, timestamp_at_hour(5), "OK"), (2, timestamp_at_hour(72), "OK")],
    )
    assert_rows(
        streams.stream_trigger_response(spark, data_dir),
        [(2, timestamp_at_hour(-1), 1, timestamp_at_hour(5))],
    )
    append_input_file(tmp_path, "trigger_data", [(1, 1, "DROP", timestamp_at_hour(-1))])
    assert_rows(
        streams.stream_trigger_response(spark, data_dir),
        [
            (1, timestamp_at_hour(-1), 1, timestamp_at_hour(71)),
            (2, timestamp_at_hour(-1), 1, timestamp_at_hour(5)),
        ],
    )
