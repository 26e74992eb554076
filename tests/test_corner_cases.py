"""Tests for edge cases that random data rarely covers, with hand-computed expected results."""

import pytest

from clientlens.plans.catalog import JOBS
from clientlens.plans.statements import build_job_sql
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.tables import timestamp_at_hour, month, write_inputs


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given rows and check the result against its reference SQL."""

    def run_and_verify(job_name, **rows_by_table):
        data_dir = write_inputs(tmp_path, rows_by_table)
        result = JOBS[job_name](spark, data_dir)
        assert_matches_sql(result, build_job_sql(job_name), data_dir)
        return result

    return run_and_verify


def test_latest_address_breaks_date_ties_by_highest_state(run):
    result = run(
        "client_address", client_master=[(1, month(1), 1, 900), (1, month(1), 2, 700)]
    )
    assert_rows(result, [(1, 2, 900, 2, 700, False)])


def test_client_with_zero_net_revenue_is_not_ranked(run):
    amounts = [(1, 5), (1, -5), (2, 3), (3, 3), (4, 2)]
    revenue_rows = [(client, month(1), "A", amount) for client, amount in amounts]
    result = run("revenue_concentration", client_revenue=revenue_rows)
    assert_rows(result, [(2, 3.0, 1, 0.75), (3, 3.0, 1, 0.75), (4, 2.0, 3, 1.0)])


def test_segment_migration_ignores_month_with_only_null_clusters(run):
    scores = [(1, 7, month(0), 3), (1, 7, month(12), 4), (1, 7, month(13), None)]
    assert_rows(
        run("segment_migration", segmentation_score=scores), [(1, 3, 4, 1, 1.0)]
    )


def test_segments_are_joined_as_of_each_date_without_time_zero(run):
    result = run(
        "clv_segments_as_of",
        clv_projection=[(1, month(3), 1, 5, "Future")],
        client_business_segment=[(1, month(2), "A"), (1, month(4), "B")],
    )
    assert_rows(result, [(1, month(3), "A", month(2), None, None)])


def test_zero_probability_transition_adds_no_cohort_to_forecast(run):
    result = run(
        "cohort_forecast",
        clv_projection=[(1, month(1), 4, 5, "Historical")],
        campaign_transition=[(1, 4, 9, 0, 1)],
    )
    assert_rows(result, [(step, 4, 1.0) for step in range(13)])


def test_campaign_uplift_excludes_clients_with_null_clv(run):
    result = run(
        "campaign_value_uplift",
        clv_projection=[(1, month(1), 4, 100, "Historical"), (2, month(1), 4, None)],
        campaign_transition=[(1, 4, 4, "0.5", "0.75"), (2, 4, 9, 0, 1)],
    )
    assert_rows(result, [(1, 1, 25.0), (2, 0, 0.0)])


def test_revenue_with_null_client_id_marks_trigger_window_complete(run):
    result = run(
        "trigger_revenue_impact",
        trigger_data=[(1, 7, "DROP", timestamp_at_hour(0), timestamp_at_hour(0))],
        client_revenue=[(7, month(12), "A", 8), (None, month(16), "A", 1)],
    )
    assert_rows(result, [("DROP", 1, 8.0, 0.0, 1)])


def test_revenue_with_null_client_id_does_not_extend_retention_curve(run):
    revenue_rows = [(7, month(1), "A", 8), (None, month(3), "A", 1)]
    result = run("client_retention_curve", client_revenue=revenue_rows)
    assert_rows(result, [(month(1), 0, 1, 1, 1.0, 8.0)])


def test_product_with_only_null_client_ids_is_listed_with_zero_holders(run):
    result = run(
        "product_penetration",
        clv_projection=[(1, month(1), None, 5, "Historical")],
        client_revenue=[(None, None, "A")],
    )
    assert_rows(result, [(None, "A", 1, 0, 0.0)])


def test_funnel_normalizes_status_case_and_whitespace(run):
    result = run(
        "trigger_funnel",
        trigger_data=[(1, 7, "DROP"), (2, 7, "DROP")],
        trigger_details=[(1, None, " Accepted ")],
    )
    assert_rows(result, [("DROP", 2, 1, 0, 0, 1, 0, 0, 0.5)])
