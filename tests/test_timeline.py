"""Tests for the CLV timeline and its cohort averages against hand-computed results."""

from datetime import date

from pyspark.sql import functions as F

from clientlens.operators import cohorts
from clientlens.operators.revenue import compute_daily_totals
from clientlens.operators.segments import get_behavioral_segments
from clientlens.operators.timeline import (
    FUTURE,
    HISTORICAL,
    build_clv_timeline,
    select_valuations,
)
from tests.support.compare import assert_rows
from tests.support.tables import create_df, month


def get_segments_by_month(spark, clv_types, business_segments=(), clusters=(), run=1):
    """Return the month, business segment and behavioral segment from one client's timeline.

    The client has one monthly valuation for each entry in `clv_types`.
    """
    clv_rows = [
        (1, month(n), 1, 100, clv_type) for n, clv_type in enumerate(clv_types, start=1)
    ]
    segment_rows = [(1, month(n), segment) for n, segment in business_segments]
    score_rows = [(run_id, 1, month(n), cluster) for run_id, n, cluster in clusters]
    timeline_df = build_clv_timeline(
        create_df(spark, "clv_projection", clv_rows + clv_rows),
        create_df(spark, "client_business_segment", segment_rows),
        get_behavioral_segments(
            create_df(spark, "segmentation_score", score_rows), run
        ),
    )
    return timeline_df.select(
        F.month("reporting_date"), "business_segment_id", "behavioral_segment"
    )


def test_history_uses_same_date_segments_and_projection_uses_last_historical_date(
    spark,
):
    clv_types = [HISTORICAL, HISTORICAL, HISTORICAL, FUTURE]
    result_df = get_segments_by_month(
        spark, clv_types, [(1, "A"), (3, "B"), (4, "C")], [(1, 2, 7)]
    )
    assert_rows(
        result_df, [(1, "A", None), (2, None, 7), (3, "B", None), (4, "B", None)]
    )


def test_rows_are_classified_by_date_regardless_of_type(spark):
    result_df = get_segments_by_month(
        spark, [None, FUTURE, HISTORICAL], [(1, "A"), (2, "B"), (3, "C")]
    )
    assert_rows(result_df, [(1, "A", None), (2, "C", None), (3, "C", None)])


def test_multiple_segments_produce_one_row_per_distinct_combination(spark):
    business_segments = [(1, "A"), (1, "A"), (1, None)]
    clusters = [(1, 1, 7), (2, 1, 7), (2, 1, 8)]
    result_df = get_segments_by_month(
        spark, [HISTORICAL, FUTURE], business_segments, clusters, run=None
    )
    assert_rows(
        result_df, [(n, b, c) for n in (1, 2) for b in ("A", None) for c in (7, 8)]
    )


def test_timeline_is_empty_without_future_rows(spark, caplog):
    assert_rows(get_segments_by_month(spark, [HISTORICAL, "future"], [(1, "A")]), [])
    assert "the timeline is empty" in caplog.text


def test_projection_has_null_segments_without_historical_rows(spark):
    result_df = get_segments_by_month(spark, [None, FUTURE], [(1, "A"), (2, "A")])
    assert_rows(result_df, [(1, "A", None), (2, None, None)])


def test_trailing_year_average_includes_both_bounds_and_skips_missing_revenue(spark):
    days = [date(2023, 2, 27), date(2023, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    clv_rows = [(1, day, 5) for day in (*days, month(6))] + [(2, month(6), None)]
    revenue_rows = [
        (1, day, "A", amount) for day, amount in zip(days, (1000, 10, 20, 1000))
    ]
    timeline_df = select_valuations(create_df(spark, "clv_projection", clv_rows))
    totals_df = compute_daily_totals(create_df(spark, "client_revenue", revenue_rows))
    result_df = cohorts.compute_average_revenue(
        timeline_df, totals_df, F.lit(date(2024, 2, 29))
    )
    assert_rows(result_df, [(15.0, 5), (None, None)])
