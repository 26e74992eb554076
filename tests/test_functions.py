"""Tests for column expressions and numeric routines."""

from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clientlens.functions import dates, kernels, numbers
from tests.support.compare import assert_rows
from tests.support.tables import timestamp_at_hour

deterministic_settings = settings(derandomize=True, database=None, deadline=None)


def test_cents_and_profit_are_exact_for_small_and_maximum_amounts(spark):
    small_cents = F.col("id")
    cents = F.explode(
        F.array(
            small_cents, -small_cents, small_cents * 9_999_991, 10**12 - 1 - small_cents
        )
    )
    amount = (F.col("cents") * Decimal("0.01")).cast("decimal(12,2)")
    amounts_df = spark.range(100_000).select(cents.alias("cents"))
    assert amounts_df.filter(numbers.to_cents(amount) != F.col("cents")).isEmpty()
    profit = (amount * Decimal("0.3")).cast("double")
    assert amounts_df.filter(
        numbers.profit_from_cents("cents", Decimal("0.3")) != profit
    ).isEmpty()


def test_month_number_handles_dates_before_and_after_epoch(spark):
    dates_df = spark.createDataFrame(
        [(date(1969, 12, 1),), (date(2024, 2, 10),)], "day date"
    )
    month_index = dates.month_number("day")
    expected = [(-1, date(1969, 12, 31)), (649, date(2024, 2, 29))]
    assert_rows(dates_df.select(month_index, dates.month_end(month_index)), expected)


def test_utc_day_ends_at_utc_midnight(spark):
    microsecond = timedelta(microseconds=1)
    timestamps = [
        timestamp_at_hour(0) - microsecond,
        timestamp_at_hour(0),
        timestamp_at_hour(0).replace(year=1970) - microsecond,
    ]
    df = spark.createDataFrame(
        [(timestamp,) for timestamp in timestamps], "moment timestamp"
    )
    expected = [(date(2023, 12, 31),), (date(2024, 1, 1),), (date(1969, 12, 31),)]
    assert_rows(df.select(dates.utc_day("moment")), expected)


@deterministic_settings
@given(
    st.lists(
        st.lists(st.integers(0, 1), min_size=1, max_size=4), min_size=1, max_size=10
    )
)
def test_pool_adjacent_violators_matches_max_min_formula(points):
    cases, positives = (
        np.array([aggregate(point) for point in points]) for aggregate in (len, sum)
    )

    def positive_rate(selection):
        return Fraction(int(positives[selection].sum()), int(cases[selection].sum()))

    pools = kernels.pool_adjacent_violators(cases, positives)
    for index, pool in enumerate(pools):
        ends = range(index + 1, len(points) + 1)
        expected = max(
            min(positive_rate(slice(start, end)) for end in ends)
            for start in range(index + 1)
        )
        assert positive_rate(pools == pool) == expected


@deterministic_settings
@given(st.lists(st.sampled_from([0, 0, 1, 3]), min_size=16, max_size=16))
def test_limiting_distribution_matches_average_of_matrix_powers(weights):
    matrix = np.reshape(weights, (4, 4)).astype(float)
    distribution = kernels.limiting_distribution(
        (*edge, weight) for edge, weight in np.ndenumerate(matrix)
    )
    power = matrix + np.diag(~matrix.any(axis=1))
    average = np.full(4, 0.25)
    for _ in range(60):
        power /= power.sum(axis=1, keepdims=True)
        average = (average + average @ power) / 2
        power = power @ power
    assert distribution == pytest.approx(dict(enumerate(average)), abs=1e-12)


@pytest.mark.parametrize(
    ("moves", "shares"),
    [
        pytest.param([(0, 1, 1), (1, 0, 1)], [0.5, 0.5], id="cycle"),
        pytest.param([(0, 1, 0)], [0.5, 0.5], id="nobody moves"),
        pytest.param([(0, 0, 1), (0, 1, 1e-15)], [0, 1], id="slow leak"),
    ],
)
def test_limiting_distribution_handles_periodic_and_absorbing_chains(moves, shares):
    assert kernels.limiting_distribution(moves) == pytest.approx(
        dict(enumerate(shares))
    )


def test_long_birth_death_chain_converges_to_absorbing_state():
    transitions = [
        edge
        for n in range(5000)
        for edge in [(n, n + 1, 0.0001), (n, max(n - 1, 0), 1)]
    ]
    assert kernels.limiting_distribution(transitions)[5000] == pytest.approx(1)
