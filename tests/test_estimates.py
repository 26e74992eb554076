"""Tests that validate approximate aggregates and random samples against exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clientlens.operators import cohorts, products
from clientlens.operators.joins import union_by_name
from clientlens.plans.products import approx_active_clients
from clientlens.plans.revenue import approx_revenue_bands
from clientlens.plans.value import approx_clv_quantiles, control_group_by_cohort
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.support.tables import create_df, month


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir, data_root):
    """Provide the edge-case dataset and one large enough for sketches to be approximate."""
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def test_active_client_estimates_are_within_five_percent(spark, data_dir):
    query = """
        WITH held AS (
            SELECT last_day(reporting_date) AS day, client_id, unnest([product_id, NULL]) AS product
            FROM client_revenue
            WHERE client_id IS NOT NULL AND reporting_date IS NOT NULL AND product_id IS NOT NULL
        ),
        months AS (
            SELECT day, product, count(*) AS n, count(DISTINCT client_id) FROM held GROUP BY ALL
        )
        SELECT m.*, count(DISTINCT h.client_id)
        FROM months AS m
        JOIN (SELECT DISTINCT * FROM held) AS h ON h.product IS NOT DISTINCT FROM m.product
            AND h.day > last_day(m.day - INTERVAL 12 MONTH) AND h.day <= m.day
        GROUP BY ALL
    """
    exact_counts = {row[:3]: row[3:] for row in fetch_sql_rows(query, data_dir)}
    actual_rows = collect_sorted_rows(approx_active_clients(spark, data_dir))
    assert Counter(row[:3] for row in actual_rows) == Counter(exact_counts.keys())
    for row in actual_rows:
        for estimate, count in zip(row[3:], exact_counts[row[:3]]):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_hll_sketch_size_is_bounded_at_high_cardinality(spark):
    holdings_df = spark.range(300_000).select(
        F.col("id").alias("client_id"),
        F.lit(month(1)).alias("reporting_date"),
        F.lit("A").alias("product_id"),
    )
    sketches_df = products.build_client_sketches(holdings_df)
    size, estimate = sketches_df.select(
        F.length("sketch"), F.hll_sketch_estimate("sketch")
    ).first()
    assert size < 17_000
    assert estimate == pytest.approx(300_000, rel=0.03)


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, data_dir):
    query = """
        SELECT reporting_date, micro_segment_id, list(current_clv::DOUBLE ORDER BY current_clv)
        FROM clv_projection WHERE current_clv IS NOT NULL GROUP BY ALL
    """
    values_by_group = {
        (day, cohort): values for day, cohort, values in fetch_sql_rows(query, data_dir)
    }
    quantiles_by_group = defaultdict(dict)
    for day, cohort, percentile, count, value in collect_sorted_rows(
        approx_clv_quantiles(spark, data_dir)
    ):
        values = values_by_group[day, cohort]
        lower_rank = bisect_left(values, value)
        upper_rank = bisect_right(values, value)
        assert count == len(values) and lower_rank < upper_rank
        assert (
            100 * lower_rank <= (percentile + 1) * count
            and 100 * upper_rank >= (percentile - 1) * count
        )
        quantiles_by_group[day, cohort][percentile] = value
    assert quantiles_by_group.keys() == values_by_group.keys()
    for quantiles in quantiles_by_group.values():
        assert list(quantiles) == [10, 25, 50, 75, 90, 99]
        assert list(quantiles.values()) == sorted(quantiles.values())


def test_revenue_bands_are_ordered_deciles_within_one_percent_rank_error(
    spark, data_dir
):
    totals_sql = """
        SELECT client_id, year(reporting_date)::INTEGER AS reporting_year,
            sum(revenue)::DOUBLE AS revenue
        FROM client_revenue
        WHERE client_id IS NOT NULL AND reporting_date IS NOT NULL AND revenue IS NOT NULL
        GROUP BY ALL
    """
    bands_df = approx_revenue_bands(spark, data_dir)
    assert_matches_sql(bands_df.drop("band"), totals_sql, data_dir)
    rows_by_year = defaultdict(list)
    for year, revenue, band in sorted(
        collect_sorted_rows(bands_df, "reporting_year", "revenue", "band")
    ):
        rows_by_year[year].append((revenue, band))
    for rows in rows_by_year.values():
        amounts, bands = map(list, zip(*rows))
        assert bands == sorted(bands) and len(set(rows)) == len(set(amounts))
        for revenue, band in rows:
            assert 1 <= band <= 10
            assert 100 * bisect_left(amounts, revenue) <= (10 * band + 1) * len(amounts)
            assert 100 * bisect_right(amounts, revenue) >= (10 * band - 11) * len(
                amounts
            )


def test_control_group_samples_ten_percent_of_each_cohort(spark, data_dir):
    clients_sql = """
        SELECT client_id, max(micro_segment_id) AS clv_cohort,
            count(*) OVER (PARTITION BY max(micro_segment_id)) AS cohort_clients
        FROM clv_projection
        WHERE reporting_date = (
            SELECT max(reporting_date) FROM clv_projection WHERE type_of_observation = 'Historical'
        )
        GROUP BY client_id
    """
    assignments_df = control_group_by_cohort(spark, data_dir)
    assert_matches_sql(assignments_df.drop("in_control"), clients_sql, data_dir)
    sizes_df = assignments_df.groupBy("clv_cohort").agg(
        F.count("*"), F.count_if("in_control")
    )
    assert all(
        abs(10 * control_size - cohort_size) < 10
        for _, cohort_size, control_size in sizes_df.collect()
    )


def test_sampling_is_deterministic_per_seed_and_unbiased_for_single_client_cohorts(
    spark,
):
    rows = [
        (client, month(1), min(client, 1000), 5, "Historical") for client in range(2000)
    ]

    def select_control_ids(df, seed):
        assignments_df = cohorts.assign_control_group(df, Decimal("0.1"), seed)
        return assignments_df.filter("in_control").select("client_id")

    clv_df = create_df(spark, "clv_projection", rows)
    baseline = collect_sorted_rows(select_control_ids(clv_df, seed=1))
    assert_rows(
        select_control_ids(
            union_by_name([create_df(spark, "clv_projection", rows[::-3]), clv_df]),
            seed=1,
        ),
        baseline,
    )
    assert (
        len(
            set(baseline) & set(collect_sorted_rows(select_control_ids(clv_df, seed=2)))
        )
        < 40
    )
    assert 70 <= sum(client < 1000 for (client,) in baseline) <= 130
