"""Tests for Markov chain state distributions and expected rewards."""

from collections import defaultdict
from statistics import mean

import numpy as np

from clientlens.operators import markov
from clientlens.plans.value import campaign_steady_state
from tests.support.compare import assert_rows

TRANSITION_SCHEMA = "origin int, destination int, weight double"


def test_propagates_amounts_forward_and_expected_values_backward(spark):
    chain_df = spark.createDataFrame([(1, 1, 3.0), (1, 2, 1.0)], TRANSITION_SCHEMA)
    amounts_df = spark.createDataFrame([(1, 16), (3, 5)], "state int, amount int")
    common_rows = [(3, step, 5.0) for step in range(3)] + [
        (1, 0, 16.0),
        (1, 1, 12.0),
        (1, 2, 9.0),
    ]
    assert_rows(
        markov.spread(chain_df, amounts_df, 2),
        [*common_rows, (2, 0, 0.0), (2, 1, 4.0), (2, 2, 7.0)],
    )
    assert_rows(
        markov.compute_expected_amounts(chain_df, amounts_df, 2),
        common_rows + [(2, step, 0.0) for step in range(3)],
    )


def test_computes_discounted_future_rewards(spark):
    chain_df = spark.createDataFrame(
        [(1, 2, 0.2), (2, 1, 9.0), (4, 3, 1.0), (4, 5, 1.0)], TRANSITION_SCHEMA
    )
    rewards_df = spark.createDataFrame(
        [(1, 3.0), (3, 10.0)], "state int, reward double"
    )
    result = markov.compute_discounted_future_rewards(chain_df, rewards_df, 0.5)
    assert_rows(result, [(1, 1.0), (2, 2.0), (3, 10.0), (4, 5.0), (5, 0.0)])


def test_discounted_future_rewards_satisfy_bellman_equation(spark):
    weights = np.random.default_rng(1).choice([0.0, 0.0, 1.0, 3.0], (9, 9))
    probabilities = weights / weights.sum(axis=1, keepdims=True)
    rewards = np.arange(9.0) ** 3 - 20
    transitions = [
        (*edge, float(weight)) for edge, weight in np.ndenumerate(weights) if weight
    ]
    rewards_df = spark.createDataFrame(
        enumerate(rewards.tolist()), "state int, reward double"
    )
    result = markov.compute_discounted_future_rewards(
        spark.createDataFrame(transitions, TRANSITION_SCHEMA), rewards_df, 0.99
    )
    assert_rows(
        result,
        enumerate(np.linalg.solve(np.eye(9) - 0.99 * probabilities, rewards) - rewards),
    )


def test_long_run_shares_handle_cycles_and_fall_back_to_default_transitions(spark):
    default_df = spark.createDataFrame(
        [(1, 2, 1.0), (2, 1, 1.0), (3, 1, None)], TRANSITION_SCHEMA
    )
    campaign_rows = [(7, 1, 2, None), (8, 1, 1, 1.0), (8, 1, 2, 1.0)]
    chains_df = spark.createDataFrame(
        campaign_rows, f"campaign bigint, {TRANSITION_SCHEMA}"
    )
    expected = [(7, state, 1 / 3) for state in (1, 2, 3)]
    expected += [(8, 1, 4 / 9), (8, 2, 2 / 9), (8, 3, 1 / 3)]
    assert_rows(
        markov.compute_long_run_shares(chains_df, default_df, "campaign"), expected
    )


def test_steady_state_matches_long_run_average(spark, awkward, awkward_dir):
    transitions = [
        row for row in awkward["campaign_transition"] if None not in row[1:3]
    ]
    states = sorted({cohort for row in transitions for cohort in row[1:3]})
    positive_weights = defaultdict(list)
    for campaign, origin, target, before, after in transitions:
        for chain_id, probability in ((None, before), (campaign, after)):
            if float(probability or 0) > 0:
                positive_weights[chain_id, origin, target].append(float(probability))

    def get_transition_probabilities(campaign, origin):
        for chain_id in (campaign, None):
            weights = np.array(
                [
                    mean(positive_weights[chain_id, origin, state] or [0.0])
                    for state in states
                ]
            )
            if weights.any():
                return weights / weights.sum()
        return np.equal(states, origin).astype(float)

    expected = []
    for campaign in {row[0] for row in transitions}:
        power = np.array(
            [get_transition_probabilities(campaign, origin) for origin in states]
        )
        average = np.full(len(states), 1 / len(states))
        for _ in range(80):
            average = (average + average @ power) / 2
            power = power @ power
            power /= power.sum(axis=1, keepdims=True)
        shares = np.where(average < 1e-9, 0.0, average).tolist()
        expected += [(campaign, state, share) for state, share in zip(states, shares)]
    assert_rows(campaign_steady_state(spark, awkward_dir), expected)
