"""Test reports on small inputs against hand-calculated results for ties, nulls and boundaries."""

import math
from datetime import date, timedelta
from itertools import product

import pytest

from clientlens.plans.catalog import JOBS
from tests.support.compare import assert_rows
from tests.support.tables import timestamp_at_hour, month, write_inputs

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **rows_by_table: JOBS[job](
        spark, write_inputs(tmp_path, rows_by_table)
    )


def test_client_overview(run):
    # The 90-day window ending on 2023-12-31 starts 2,160 hours before 2024-01-01.
    trigger_times = [
        timestamp_at_hour(-2160) - ONE_MICROSECOND,
        timestamp_at_hour(-2160),
        timestamp_at_hour(0) - ONE_MICROSECOND,
        timestamp_at_hour(0),
        None,
    ]
    actual_df = run(
        "client_overview",
        client_revenue=[(1, month(n), "A", 10) for n in (*range(13), 12)]
        + [(2, month(12), "A"), (3, month(11), "A", 5), (None, month(12), "A", 5)],
        scored_data=[
            (1, 2, 1, month(n), score)
            for n, score in [(10, 0.2), (10, 1), (11, -1), (13, 0)]
        ]
        + [(1, 1, 1, month(12), 0.5), (2, 2, 1, month(12), 0.5)],
        clv_projection=[
            (1, month(11), 1, 7, "Future"),
            (1, month(11), 1, 6),
            (1, month(12), 1),
        ],
        client_business_segment=[
            (1, month(12), "SME"),
            (1, month(12), "retail"),
            (2, month(13), "SME"),
        ],
        trigger_data=[
            (n, 1, "DROP", triggered_at) for n, triggered_at in enumerate(trigger_times)
        ]
        * 2,
    )
    assert_rows(
        actual_df,
        [(1, 20.0, 1, 1.0, 7.0, "retail", 2), (2, None, None, None, None, None, 0)],
    )


def test_trigger_worklist(run):
    entries = [
        (timestamp_at_hour(5), "OK", "a"),
        (timestamp_at_hour(5), "OK", None),
        (timestamp_at_hour(5), None, "z"),
        (None, "ZZ", "z"),
    ]
    actual_df = run(
        "trigger_worklist",
        trigger_data=[
            (1, 7, "DROP", timestamp_at_hour(0), timestamp_at_hour(n)) for n in (1, 2)
        ]
        + [
            (2, 7, None, timestamp_at_hour(0) - ONE_MICROSECOND),
            (3, None, "DROP", timestamp_at_hour(0)),
            (4, 7, "DROP", None),
        ],
        trigger_details=[(1, *entry) for entry in entries] * 2
        + [(9, timestamp_at_hour(1), "OK")],
        scored_data=[
            (1, 2, 7, month(n), s)
            for n, s in [(11, 0.1), (12, 0.3), (12, 0.4), (12, 1.5)]
        ],
    )
    assert_rows(
        actual_df,
        [
            (1, 7, "DROP", timestamp_at_hour(0), 4, "OK", "a", 0.4),
            (2, 7, None, timestamp_at_hour(0) - ONE_MICROSECOND, 0, None, None, 0.1),
            (3, None, "DROP", timestamp_at_hour(0), 0, None, None, None),
            (4, 7, "DROP", None, 0, None, None, None),
        ],
    )


def test_input_validation_report(run):
    projection_types = [
        (1, "Historical"),
        (2, "Future"),
        (2, "Historical"),
        (3, "future"),
        (4, None),
    ]
    actual_df = run(
        "input_validation_report",
        client_revenue=[
            (1, month(1), "A", 1),
            (2, month(1), "a", 1),
            (2, None, "A", 1),
            (None,),
        ],
        product_dict=[("A", "Loan"), ("A", None), ("A", "Loan")],
        client_master=[(1,), (1,)],
        clv_projection=[
            (1, month(n), 1, 1, projection_type)
            for n, projection_type in projection_types
        ],
        scored_data=[
            (1, 2, 1, month(1), score) for score in (0, 1, "1.000001", -1, None)
        ],
        campaign_transition=[(1, None, 1), (1, 1, None), (1, None, None), (1, 1, 1)],
        trigger_data=[(1,), (1,)],
        trigger_details=[(1,), (2,), (2,)],
        segmentation_score=[(1, 1, month(1)), (2, 1, month(1))],
    )
    expected = {
        ("client_revenue", 4): {
            "null_client": 1,
            "null_date": 2,
            "null_amount": 1,
            "unknown_product": 1,
            "unknown_client": 2,
        },
        ("clv_projection", 5): {
            "unknown_type": 2,
            "history_after_split": 1,
            "repeated_key": 1,
        },
        ("scored_data", 5): {"score_range": 2, "repeated_key": 4},
        ("campaign_transition", 4): {"null_cohort": 3},
        ("trigger_details", 3): {"unknown_trigger": 2},
        ("product_dict", 3): {"repeated_key": 2},
        ("client_business_segment", 0): {"repeated_key": 0},
        ("segmentation_score", 2): {"repeated_key": 0},
    }
    assert_rows(
        actual_df,
        [
            (table, rule, n_rows, n_invalid)
            for (table, n_rows), violations in expected.items()
            for rule, n_invalid in violations.items()
        ],
    )


def test_revenue_bridge(run):
    amounts = {
        1: {1: 10, 2: 15, 4: 3},
        2: {1: 20, 2: None},
        3: {1: 5},
        4: {2: -2},
        None: {5: 99},
    }
    rows = [
        (c, month(n), "A", amount)
        for c, months in amounts.items()
        for n, amount in months.items()
    ]
    assert_rows(
        run(
            "revenue_bridge",
            client_revenue=[*rows, (3, date(2023, 1, 1), "A", 5), (1, None, "A", 9)],
        ),
        [
            (month(1), 0.0, 40.0, 0.0, 0.0, 0.0, 0.0, 40.0),
            (month(2), 40.0, -2.0, 0.0, 5.0, 20.0, 10.0, 13.0),
            (month(3), 13.0, 0.0, 0.0, 0.0, 0.0, 13.0, 0.0),
            (month(4), 0.0, 0.0, 3.0, 0.0, 0.0, 0.0, 3.0),
        ],
    )


def test_revenue_anomalies(run):
    # Six months alternating between 9 and 11 have mean 10 and standard deviation 1.
    # By month 14, only five of them remain in the lookback window.
    latest_revenue = {
        1: (7, 13),
        2: (7, "13.01"),
        3: (13, "6.99"),
        4: (14, 100),
        5: (7, None),
    }
    rows = [
        (client, month(n), "A", 9 + n % 2 * 2)
        for client in latest_revenue
        for n in range(1, 7)
    ]
    rows += [
        (client, month(n), "A", amount)
        for client, (n, amount) in latest_revenue.items()
    ]
    rows += [(6, month(n), "A", 5) for n in (*range(1, 9), 8)]
    assert_rows(
        run("revenue_anomalies", client_revenue=rows),
        [
            (2, month(7), 13.01, 10.0, 6, "up"),
            (3, month(13), 6.99, 10.0, 6, "down"),
            (6, month(8), 10.0, 5.0, 7, "up"),
        ],
    )


def test_profit_by_year_product_segment(run):
    actual_df = run(
        "profit_by_year_product_segment",
        client_revenue=[
            (1, month(1), "A", 10),
            (1, month(1), "A", 10),
            (None, None, "A", None),
        ],
        client_business_segment=[
            (1, month(1), "SME"),
            (1, month(1), "retail"),
            (1, month(2), "z"),
        ],
    )
    metrics = (20.0, 6.0, 1)
    null_metrics = (None, None, 0)
    cube_cells = [
        (n, *cell)
        for n, cell in enumerate(product([2023, None], ["A", None], ["retail", None]))
    ]
    null_groups = [(0, "A"), (1, "A"), (2, None), (3, None), (4, "A"), (6, None)]
    null_group_rows = [
        (level, None, product_code, None, *null_metrics)
        for level, product_code in null_groups
    ]
    assert_rows(actual_df, [(*cell, *metrics) for cell in cube_cells] + null_group_rows)


def test_churn_gains_by_decile(run):
    cases = [
        (1, 1, 0),
        (1, 0.2, 1),
        (2, 0.5, 0),
        (3, 0.5, 1),
        (4, 0, 0),
        (5, -1, 1),
        (6, 0.9, None),
    ]
    rows = [(1, 2, client, month(1), score, label) for client, score, label in cases]
    assert_rows(
        run("churn_gains_by_decile", scored_data=[*rows, (1, 1, 7, month(1), 1, 1)]),
        [
            (1, 1, 1, 1.0, 0.5, 2.0),
            (3, 1, 0, 0.5, 0.5, 0.0),
            (6, 1, 1, 0.5, 1.0, 2.0),
            (8, 1, 0, 0.0, 1.0, 0.0),
        ],
    )


def test_churn_score_drift(run):
    scores_by_month = {0: [-1, None], 1: ["0.099999", 1], 2: ["0.1", "0.9"]}
    rows = [
        (1, 2, 1, month(n), score)
        for n, scores in scores_by_month.items()
        for score in scores
    ]
    # One score moves from the first bin to the second, swapping their proportions (2/12 and 1/12).
    assert_rows(
        run("churn_score_drift", scored_data=rows),
        [
            (1, 2, month(1), 2, 0.5499995, 0.0),
            (1, 2, month(2), 2, 0.5, 2 / 12 * math.log(2)),
        ],
    )


def test_client_survival_by_segment(run):
    spans = {
        1: (1, 2),
        2: (6, 7),
        3: (7, 8),
        4: (1, 5),
        5: (1, 10),
        6: (3, 3),
        None: (20, 20),
    }
    actual_df = run(
        "client_survival_by_segment",
        client_revenue=[
            (client, month(n), "A") for client, span in spans.items() for n in span
        ],
        client_business_segment=[(client, month(2), "b") for client in range(1, 6)]
        + [(1, month(1), None), (1, month(2), "Z"), (1, month(3), "c")],
    )
    expected = [
        ("b", 2, 5, 2, 0.6),
        ("b", 5, 2, 1, 0.3),
        ("b", 10, 1, 0, 0.3),
        (None, 1, 1, 1, 0.0),
    ]
    assert_rows(actual_df, expected)


def test_state_value_map(run):
    values = [
        (1, 1),
        (1, 10),
        (2, "20.01"),
        (2, "20.01"),
        (3, None),
        (4, None),
        (5, -4),
        (6, 1),
        (7, 9),
    ]
    actual_df = run(
        "state_value_map",
        clv_projection=[(client, month(2), 1, value) for client, value in values]
        + [(1, month(2), 1, 0, "Historical"), (8, month(3), 1, 99, "historical")],
        client_master=[
            (c, None, state)
            for c, state in [(1, 2), (1, 5), (2, 5), (3, 5), (4, 2), (5, None)]
        ],
    )
    assert_rows(
        actual_df, [(5, 3, 30.01, 15.005), (2, 1, None, None), (None, 3, 6.0, 1.0)]
    )


def test_clv_outlook(run):
    clv_by_client = {
        1: [5, 9, 9, 5, None],
        2: ["0.1", "0.3"],
        3: [5, None],
        4: [None, 7],
        5: [0, -1],
    }
    rows = [
        (c, month(n), 1, clv)
        for c, series in clv_by_client.items()
        for n, clv in enumerate(series, 1)
    ]
    assert_rows(
        run("clv_outlook", clv_projection=[*rows, (1, month(1), 1, 4, "Historical")]),
        [
            (1, 5.0, month(4), 5.0, month(2), 0.0, "flat"),
            (2, 0.1, month(2), 0.3, month(2), 0.2, "rising"),
            (3, 5.0, None, None, None, None, "unknown"),
            (5, 0.0, month(2), -1.0, month(2), -1.0, "falling"),
        ],
    )


def test_product_affinity(run):
    holdings = [
        (1, "A"),
        (1, "A"),
        (1, "a"),
        (2, "A"),
        (3, "B"),
        (4, None),
        (None, "a"),
    ]
    rows = [(client, month(1), product) for client, product in holdings] + [
        (2, date(2023, 2, 1), "a")
    ]
    assert_rows(
        run("product_affinity", client_revenue=rows),
        [(month(1), "A", "a", 1, 0.5, 1.5), (month(1), "a", "A", 1, 1.0, 1.5)],
    )


@pytest.mark.parametrize("baskets", [1000, 1001])
def test_product_bundles(run, baskets):
    # Five of 1,000 baskets exactly meet the 0.5% minimum support. Product D falls short because
    # its fifth occurrence is one month outside the lookback window.
    rows = [(client, month(12), "Z") for client in range(5, baskets)] + [
        (4, month(0), "D")
    ]
    rows += [
        (client, date(2023, 1, 1), product) for client in range(5) for product in "aBBC"
    ]
    rows += [(client, month(5), "D") for client in range(4)] + [(None, month(20), "Z")]
    bundles = (
        [["B", "C"], ["B", "a"], ["C", "a"], ["B", "C", "a"]] if baskets == 1000 else []
    )
    expected = [(bundle, len(bundle), 5, 0.005) for bundle in bundles]
    assert_rows(run("product_bundles", client_revenue=rows), expected)


def test_segmentation_run_quality(run):
    clusters_by_month = {
        1: [0, 0, 1, 1],
        2: [None] * 4,
        5: [7, 8, 7, 8],
        6: [1, 2, 1, 2],
        7: [0],
    }
    rows = [
        (1, c, month(n), cluster)
        for n, clusters in clusters_by_month.items()
        for c, cluster in enumerate(clusters)
    ]
    clv_by_month = {1: [1, 5, 5, 9], 5: [3, 3, 3, None]}
    actual_df = run(
        "segmentation_run_quality",
        segmentation_score=[*rows, *rows, (1, 3, month(1), 0), (2, 0, month(4), 0)],
        clv_projection=[
            (c, month(n), 1, clv)
            for n, values in clv_by_month.items()
            for c, clv in enumerate(values)
        ],
    )
    # The ranks 1, 2.5, 2.5 and 4 have total variance 9/8 and between-cluster variance 9/16.
    assert_rows(
        actual_df,
        [
            (1, month(1), 4, 2, 0.5, None),
            (1, month(5), 4, 2, None, -0.5),
            (1, month(6), 4, 2, None, 1.0),
            (1, month(7), 1, 1, None, None),
            (2, month(4), 1, 1, None, None),
        ],
    )


def test_stream_trigger_counts(run):
    rows = [
        (1, 7, "DROP", timestamp_at_hour(0), timestamp_at_hour(24)),
        (1, 7, "DROP", timestamp_at_hour(0), timestamp_at_hour(99)),
        (2, 7, "DROP", timestamp_at_hour(0), timestamp_at_hour(24) + ONE_MICROSECOND),
        (
            3,
            None,
            "DROP",
            timestamp_at_hour(24) - ONE_MICROSECOND,
            timestamp_at_hour(24),
        ),
        (4, None, None, timestamp_at_hour(0) - ONE_MICROSECOND, timestamp_at_hour(999)),
        (5, 8, "DROP", None, timestamp_at_hour(1)),
    ]
    expected = [(date(2024, 1, 1), "DROP", 3, 1, 1), (month(12), None, 1, 0, 1)]
    assert_rows(run("stream_trigger_counts", trigger_data=rows), expected)


def test_arrival_lag_known_share_uses_revenue_not_row_count(run):
    rows = [(1, month(12), "A", 1, timestamp_at_hour(1))] * 9 + [
        (1, month(12), "A", 991, timestamp_at_hour(744))
    ]
    assert_rows(
        run(
            "revenue_arrival_lag",
            client_revenue=[
                *rows,
                (1, month(11), "A", None, timestamp_at_hour(0) - ONE_MICROSECOND),
            ],
        ),
        [
            (month(12), 1, 9, 9.0, 0.009, 0.9),
            (month(12), 2, 1, 991.0, 1.0, 1.0),
            (month(11), 1, 1, 0.0, None, 1.0),
        ],
    )


@pytest.mark.parametrize("expected_month", [None, "2023-03"])
def test_input_volume_reports_feed_missing_latest_month(run, configure, expected_month):
    if expected_month:
        configure(expected_month=expected_month)
    actual_df = run(
        "input_volume_by_month",
        client_revenue=[(1, month(1)), (1, month(2))],
        scored_data=[(1, 2, 1, month(1))],
        clv_projection=[(1, month(9))],
    )
    expected = [
        ("client_revenue", month(1), 1, 1, None),
        ("client_revenue", month(2), 1, 1, 0.0),
        ("scored_data", month(1), 1, 1, None),
        ("scored_data", month(2), 0, 0, -1.0),
        ("segmentation_score", month(3 if expected_month else 2), 0, 0, None),
    ]
    if expected_month:
        expected += [
            ("client_revenue", month(3), 0, 0, -1.0),
            ("scored_data", month(3), 0, 0, None),
        ]
    assert_rows(
        actual_df.filter(actual_df.table_name.isin([row[0] for row in expected])),
        expected,
    )
