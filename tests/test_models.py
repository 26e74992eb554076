"""Tests for ML model accuracy on holdout months and for data leakage from those months."""

from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise
from statistics import mean, median

import numpy as np
import pandas as pd
import pytest

from clientlens.models import clusters
from clientlens.plans import dashboard, learning
from clientlens.plans.value import cohort_forecast
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    run_sql,
    fetch_sql_rows,
)
from tests.support.tables import create_df, month, write_inputs

REVENUE_WITH_AGE_SQL = """
    SELECT *, date_diff('month', reporting_date, max(reporting_date) OVER ()) AS age
    FROM client_revenue WHERE client_id IS NOT NULL AND reporting_date IS NOT NULL
"""


def write_inputs_with_altered_revenue_after(cutoff, tables, base_dir):
    """Write the input tables, changing the amounts and products of revenue after the cutoff."""
    revenue = [
        (
            (client, day, product and "Z", 123)
            if day and day > cutoff
            else (client, day, *rest)
        )
        for client, day, *rest in tables["client_revenue"]
        for product in rest[:1]
    ]
    return write_inputs(base_dir, {**tables, "client_revenue": revenue})


def write_inputs_without_revenue_after(cutoff, tables, base_dir):
    revenue = [
        row for row in tables["client_revenue"] if not row[1] or row[1] <= cutoff
    ]
    return write_inputs(base_dir, {"client_revenue": revenue})


def test_churn_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, medium_dir, output
):
    predictions_df = learning.churn_model_from_revenue(spark, medium_dir)
    labels_sql = """
        SELECT client_id, reporting_date, max(flag) FILTER (flag IN (0, 1)) AS label
        FROM scored_data WHERE sample_id = 1 AND reporting_date >= '2023-08-31' GROUP BY ALL
    """
    assert_matches_sql(predictions_df.drop("churn_probability"), labels_sql, medium_dir)
    labels, probs = np.array(
        collect_sorted_rows(predictions_df.dropna(), "label", "churn_probability")
    ).T
    auc = (np.sign(probs[labels == 1, None] - probs[labels == 0]).mean() + 1) / 2
    assert auc >= 0.68
    assert 0.5 <= probs.mean() / labels.mean() <= 2
    metrics = spark.read.parquet(str(output / "churn_model_holdout")).first()
    assert metrics.auc == pytest.approx(auc, abs=1e-3)


def test_churn_model_ignores_scores_and_future_revenue_and_labels(
    spark, awkward, awkward_dir, tmp_path
):
    altered_scores = [
        (sample, model, client, day, "0.3", flag if day <= date(2023, 5, 31) else 1)
        for sample, model, client, day, _, flag, _ in awkward["scored_data"]
    ]
    altered_dir = write_inputs_with_altered_revenue_after(
        month(11), {**awkward, "scored_data": altered_scores}, tmp_path
    )
    original, altered = (
        {
            (client, day): prob
            for client, day, _, prob in collect_sorted_rows(
                learning.churn_model_from_revenue(spark, data_dir)
            )
            if day <= month(11)
        }
        for data_dir in (awkward_dir, altered_dir)
    )
    assert len(set(original.values())) > 1 and all(
        0 <= p <= 1 for p in original.values()
    )
    assert altered == pytest.approx(original)


def test_forecast_beats_baseline_on_holdout_quarter(spark, medium_dir, output):
    forecasts = collect_sorted_rows(learning.revenue_forecast(spark, medium_dir))
    errors = {
        "baseline": median(
            abs(baseline - actual) for _, actual, baseline, _ in forecasts
        ),
        "predicted": median(
            abs(predicted - actual) for _, actual, _, predicted in forecasts
        ),
    }
    assert errors["predicted"] < errors["baseline"]
    metrics_df = spark.read.parquet(str(output / "revenue_forecast_errors"))
    assert dict(
        collect_sorted_rows(metrics_df, "method", "median_error")
    ) == pytest.approx(errors, rel=0.02)


def test_forecast_ignores_data_after_cutoff(spark, awkward, awkward_dir, tmp_path):
    expected_sql = f"""
        SELECT
            client_id,
            coalesce(sum(revenue) FILTER (age < 3), 0)::DOUBLE AS actual,
            coalesce(sum(revenue) FILTER (age BETWEEN 3 AND 14), 0)::DOUBLE / 4 AS baseline
        FROM ({REVENUE_WITH_AGE_SQL}) GROUP BY client_id HAVING bool_or(age = 3)
    """
    original_df = learning.revenue_forecast(spark, awkward_dir)
    assert_matches_sql(original_df.drop("predicted"), expected_sql, awkward_dir)
    predictions = collect_sorted_rows(original_df, "client_id", "predicted")
    assert np.isfinite([value for _, value in predictions]).all()
    altered_dir = write_inputs_with_altered_revenue_after(month(11), awkward, tmp_path)
    altered_df = learning.revenue_forecast(spark, altered_dir)
    assert_rows(altered_df.select("client_id", "predicted"), predictions)

    truncated_dir = write_inputs_without_revenue_after(
        month(11), awkward, tmp_path / "earlier"
    )
    expected = [(client, month(14), value) for client, value in predictions]
    assert_rows(learning.revenue_forecast_ahead(spark, truncated_dir), expected)


@pytest.mark.parametrize("inputs", ["awkward_dir", "medium_dir"])
def test_clusters_are_compact_and_report_correct_centroid_distances(
    spark, request, inputs
):
    data_dir = request.getfixturevalue(inputs)
    amounts_sql = f"""
        SELECT client_id, product_id, sum(revenue)::DOUBLE AS amount
        FROM ({REVENUE_WITH_AGE_SQL} AND product_id IS NOT NULL AND revenue > 0)
        WHERE age < 12 GROUP BY ALL
    """
    amounts_pdf = (
        run_sql(amounts_sql, data_dir)
        .to_pandas()
        .set_index(["client_id", "product_id"])
    )
    amounts_pdf = amounts_pdf["amount"].unstack(fill_value=0.0).sort_index()
    shares = amounts_pdf.div(amounts_pdf.sum(axis=1), axis=0).to_numpy()
    rows = collect_sorted_rows(learning.behavioral_clusters(spark, data_dir))
    clients, product_counts, cluster_ids, distances = map(np.array, zip(*rows))
    assert clients.tolist() == amounts_pdf.index.tolist()
    assert product_counts.tolist() == (shares > 0).sum(axis=1).tolist()
    assert set(cluster_ids) == set(range(6))

    centroids = np.array(
        [shares[cluster_ids == cluster].mean(axis=0) for cluster in range(6)]
    )
    squared_distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        squared_distances[np.arange(len(shares)), cluster_ids], abs=1e-12
    )
    assert (distances <= squared_distances.min(axis=1) + 1e-12).mean() >= 0.97
    assert distances.sum() <= 0.85 * ((shares - shares.mean(axis=0)) ** 2).sum()


def test_no_cluster_is_empty_when_one_product_mix_dominates(spark):
    common_rows = [(client, month(1), "A", 1) for client in range(300)]
    rare_rows = [
        (-n, month(1), *sale)
        for n in (1, 2)
        for sale in (("A", 10**9), ("B", f"0.0{n}"))
    ]
    revenue_df = create_df(spark, "client_revenue", common_rows + rare_rows)
    result_df = clusters.behavioral_clusters(revenue_df, seed=1, clusters=3)
    assert sorted(Counter(collect_sorted_rows(result_df, "cluster_id")).values()) == [
        1,
        1,
        300,
    ]


def get_holdings_by_client(data_dir):
    """Return each client's products in the training period and the holdout (last six months)."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    holdings_sql = f"SELECT client_id, product_id, age FROM ({REVENUE_WITH_AGE_SQL} AND product_id IS NOT NULL)"
    for client, product, age in fetch_sql_rows(holdings_sql, data_dir):
        (train if age >= 6 else holdout)[client].add(product)
    return train, holdout


def test_offers_exclude_owned_products_and_ignore_holdout_months(
    spark, awkward, awkward_dir, tmp_path
):
    train, _ = get_holdings_by_client(awkward_dir)
    all_products = set().union(*train.values())
    offers = collect_sorted_rows(learning.next_product_offers(spark, awkward_dir))
    assert offers and {client for client, _, _ in offers} <= train.keys()
    for client, holdings in train.items():
        client_offers = [
            (rank, product)
            for offer_client, rank, product in offers
            if offer_client == client
        ]
        assert [rank for rank, _ in client_offers] == [1, 2, 3][
            : len(all_products - holdings)
        ]
        assert len(
            {product for _, product in client_offers} & (all_products - holdings)
        ) == len(client_offers)
    altered_dir = write_inputs_with_altered_revenue_after(month(8), awkward, tmp_path)
    assert_rows(learning.next_product_offers(spark, altered_dir), offers)

    truncated_dir = write_inputs_without_revenue_after(
        month(8), awkward, tmp_path / "earlier"
    )
    assert_rows(learning.current_product_offers(spark, truncated_dir), offers)


def test_offer_hit_rate_beats_popularity_baseline(spark, medium_dir):
    train, holdout = get_holdings_by_client(medium_dir)
    client_counts = Counter(
        product for holdings in train.values() for product in holdings
    )
    ranked_products = sorted(
        client_counts, key=lambda product: (-client_counts[product], product)
    )
    baseline_hits = sum(
        not holdout[client].isdisjoint(
            [product for product in ranked_products if product not in holdings][:3]
        )
        for client, holdings in train.items()
    )
    offers = collect_sorted_rows(learning.next_product_offers(spark, medium_dir))
    model_hits = len(
        {client for client, _, product in offers if product in holdout[client]}
    )
    assert model_hits >= 1.2 * baseline_hits
    metrics_df = learning.next_product_hit_rate(spark, medium_dir).select(
        "method", "clients_hit"
    )
    assert_rows(metrics_df, [("learned", model_hits), ("most_popular", baseline_hits)])


def compute_monthly_states(cohort_by_age):
    """Yield a client's state for each month, starting from its first active month.

    The state is the cohort ID in an active month, the negated ID of the most recent cohort
    for up to two inactive months, and 0 after that.
    """
    for age in range(max(cohort_by_age, default=0), -1, -1):
        recent_cohorts = [
            cohort_by_age[past_age]
            for past_age in range(age, age + 3)
            if past_age in cohort_by_age
        ]
        yield cohort_by_age.get(age) or (-recent_cohorts[0] if recent_cohorts else 0)


def test_refitted_clv_matches_markov_chain_reference(spark, awkward_dir):
    profits_sql = f"""
        SELECT client_id, age - 2, (coalesce(sum(revenue), 0) * 0.3)::DOUBLE
        FROM ({REVENUE_WITH_AGE_SQL}) WHERE reporting_date <= '2023-12-31' GROUP BY ALL
    """
    profits = {
        (client, age): profit
        for client, age, profit in fetch_sql_rows(profits_sql, awkward_dir)
    }
    cohorts, actual = {}, {}
    for client, day, cohort, clv, _ in collect_sorted_rows(
        learning.clv_projection_refit(spark, awkward_dir)
    ):
        age = 12 * (2023 - day.year) + 12 - day.month
        cohorts[client, age], actual[client, age] = cohort, float(clv)
    states_by_client = {
        client: list(
            compute_monthly_states(
                {key[1]: cohorts[key] for key in profits if key[0] == client}
            )
        )
        for client in {client for client, _ in [*cohorts, *profits]}
    }

    # Negative states index from the end of the arrays.
    num_states = 2 * max(cohorts.values()) + 1
    transition_counts = np.zeros((num_states, num_states))
    rewards = np.zeros(num_states)
    for states in states_by_client.values():
        for transition in pairwise(states):
            transition_counts[transition] += transition[0] != 0
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_probs = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    for cohort in {cohorts[key] for key in profits}:
        rewards[cohort] = mean(
            profit for key, profit in profits.items() if cohorts[key] == cohort
        )
    state_values = np.linalg.solve(
        np.eye(num_states) - 0.99 * transition_probs, rewards
    )

    expected = {
        (client, -step): (
            np.linalg.matrix_power(transition_probs, step) @ state_values
        )[states[-1]]
        for client, states in states_by_client.items()
        for step in range(13)
    }
    expected |= {
        key: profit + (state_values - rewards)[cohorts[key]]
        for key, profit in profits.items()
    }
    assert actual == pytest.approx(expected, abs=0.011)


def test_refitted_clv_predicts_future_revenue_and_feeds_dashboard(
    spark, medium_dir, output, configure
):
    projection_df = learning.clv_projection_refit(spark, medium_dir)
    current_clvs = collect_sorted_rows(
        projection_df.where("reporting_date = '2023-12-31'"), "client_id", "current_clv"
    )
    future_revenue_sql = "SELECT client_id, sum(revenue) FROM client_revenue WHERE year(reporting_date) = 2024"
    future_revenue = dict(
        fetch_sql_rows(f"{future_revenue_sql} GROUP BY ALL", medium_dir)
    )
    comparison_pdf = pd.DataFrame(
        [
            (float(clv), float(future_revenue.get(client) or 0))
            for client, clv in current_clvs
        ]
    )
    assert comparison_pdf.rank().corr().iloc[0, 1] > 0.8

    revenue_clients_sql = (
        "SELECT DISTINCT client_id FROM client_revenue WHERE client_id IS NOT NULL"
    )
    final_month_clients = collect_sorted_rows(
        projection_df.where("reporting_date = '2024-12-31'"), "client_id"
    )
    assert set(fetch_sql_rows(revenue_clients_sql, medium_dir)) <= set(
        final_month_clients
    )
    assert (
        projection_df.groupBy("client_id", "reporting_date")
        .count()
        .where("count > 1")
        .isEmpty()
    )

    configure(
        clv_projection_location=output / "CLV_Projection_Refit",
        campaign_transition_location=output / "Campaign_Transition_Refit",
    )
    assert dashboard.avg_clv_by_cohort(spark, medium_dir).count() > 10
    cohorts = set(
        collect_sorted_rows(projection_df.select("micro_segment_id").distinct())
    )
    source_cohorts = set(
        collect_sorted_rows(
            dashboard.transition_matrix(spark, medium_dir), "clv_cohort_from"
        )
    )
    assert source_cohorts == cohorts - {(0,)}
    forecast_df = cohort_forecast(spark, medium_dir)
    assert set(collect_sorted_rows(forecast_df, "clv_cohort")) == cohorts
    assert_rows(
        forecast_df.groupBy("step").sum("expected_clients"),
        enumerate([float(len(current_clvs))] * 13),
    )
