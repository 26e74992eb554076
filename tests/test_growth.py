"""Tests for growth flags on small revenue histories with hand-computed expected results."""

from datetime import date

from pyspark.sql import functions as F

from clientlens.operators import growth
from clientlens.operators.periods import latest_date
from clientlens.operators.revenue import compute_daily_totals
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.tables import create_df, month


def compute_totals(spark, *rows):
    """Compute daily revenue totals from (client, date, amount) tuples."""
    revenue_rows = [(client, day, "A", amount) for client, day, amount in rows]
    return compute_daily_totals(create_df(spark, "client_revenue", revenue_rows))


def flags_of(spark, amounts, **options):
    """Return the two-period growth flags for one client with the given monthly amounts."""
    totals_df = compute_totals(
        spark, *((1, month(n), amount) for n, amount in enumerate(amounts))
    )
    flags_df = growth.compute_growth_flags(totals_df, [2], **options)
    return [
        flag
        for _, flag in collect_sorted_rows(flags_df, "reporting_date", "flag_2months")
    ]


def test_partial_previous_window_is_summed_and_tie_is_not_growth(spark):
    assert flags_of(spark, [5, 5, 5, 5, 6, 3]) == [None, None, 1, 0, 1, 0]


def test_require_full_frames_returns_null_until_both_windows_are_full(spark):
    assert flags_of(spark, [5, 5, 5, 5, 6], require_full_frames=True) == [
        None,
        None,
        None,
        0,
        1,
    ]


def test_all_null_window_differs_from_zero_sum_window(spark):
    assert flags_of(spark, [None, None, 1, 1])[-1] is None
    assert flags_of(spark, [4, -4, 1, None])[-1] == 1


def test_floating_point_error_does_not_affect_flags(spark):
    assert flags_of(spark, ["0.30", 0, "0.10", "0.20"])[-1] == 0


def test_rolling_windows_use_client_reporting_dates_as_periods(spark):
    days = [month(-20), date(2023, 6, 15), month(6)]
    totals_df = compute_totals(
        spark, (1, days[0], 1), (1, days[1], 2), (1, days[2], 4), (1, days[2], 4)
    )
    assert_rows(
        growth.compute_rolling_revenue(totals_df, [2]),
        [
            (1, days[0], 1.0, 1.0, None),
            (1, days[1], 2.0, 3.0, None),
            (1, days[2], 8.0, 10.0, 1.0),
        ],
    )


def test_flags_for_date_ignore_later_revenue_and_inactive_clients(spark):
    rows = [(1, month(1), 1), (1, month(2), 2), (1, month(3), 0), (2, month(1), 9)]
    totals_df = compute_totals(spark, *rows)
    assert_rows(
        growth.compute_growth_flags_for_date(totals_df, F.lit(month(2)), [1]),
        [(1, month(2), 2.0, 1)],
    )


def test_latest_date_includes_rows_with_null_client_id(spark):
    totals_df = compute_totals(
        spark, (1, month(1), 1), (None, month(2), 1), (1, None, 1)
    )
    assert_rows(
        growth.compute_growth_flags_for_date(totals_df, latest_date(totals_df)), []
    )


def test_calendar_flags_treat_missing_months_as_zero(spark):
    rows = [
        (1, month(1), "A", 5),
        (2, month(1), "A", 5),
        (2, month(3), "A", 1),
        (3, month(3)),
    ]
    assert_rows(
        growth.compute_calendar_growth_flags(
            create_df(spark, "client_revenue", rows), [1]
        ),
        [(1, month(3), 0.0, 0), (2, month(3), 1.0, 1), (3, month(3), 0.0, None)],
    )
