"""Markov chains over value cohorts.

A chain is a transition table of ``origin``, ``destination`` and a positive ``weight``. Weights are
normalized to sum to 1 per origin, and a state with no outgoing weights is absorbing.
"""

import sys

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientlens.functions import kernels
from clientlens.functions.predicates import all_not_null
from clientlens.operators.joins import (
    broadcast_if_small,
    cross_join_labels,
    repartition_by_keys,
    union_by_name,
)
from clientlens.workspace import checkpoint_dataframe

TRANSITION_KEY = ["origin", "destination"]


def get_states(chain: DataFrame) -> DataFrame:
    """Return the origin and destination of every transition as ``state``, including duplicates."""
    return chain.select(F.explode(F.array(*TRANSITION_KEY)).alias("state"))


def _normalize_weights(chain: DataFrame, states: DataFrame) -> DataFrame:
    """Normalize weights to probabilities (``chance``). Each state gets a self-loop, possibly 0."""
    self_loops = states.select(*(F.col("state").alias(key) for key in TRANSITION_KEY))
    transitions = (
        union_by_name([chain, self_loops])
        .groupBy(*TRANSITION_KEY)
        .agg(F.sum("weight").alias("weight"))
    )
    total_weight = F.sum("weight").over(Window.partitionBy("origin"))
    probability = F.coalesce(
        F.try_divide(F.coalesce("weight", F.lit(0.0)), total_weight), F.lit(1.0)
    )
    return transitions.select(*TRANSITION_KEY, probability.alias("chance"))


def _propagate_amounts(
    chain: DataFrame, amounts: DataFrame, steps: int, source_col: str, target_col: str
) -> DataFrame:
    """Propagate each state's ``amount`` along transitions from ``source_col`` to ``target_col``."""
    amounts = checkpoint_dataframe(amounts)
    states = get_states(chain).union(amounts.select("state"))
    transitions = broadcast_if_small(
        _normalize_weights(chain, states).withColumnRenamed(source_col, "state")
    )
    is_self_loop = F.col("state") == F.col(target_col)
    initial_amount = F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
    histories = transitions.where(is_self_loop).join(amounts, "state", "left")
    histories = histories.select("state", F.array(initial_amount).alias("trail"))
    # Carry each state's history through its self-loop so that the query plan stays linear.
    updated_history = F.array_append(
        F.first(F.when(is_self_loop, F.col("trail")), ignorenulls=True),
        F.sum(F.element_at("trail", -1) * F.col("chance")),
    )
    for _ in range(steps):
        grouped_by_target = histories.join(transitions, "state").groupBy(
            F.col(target_col).alias("state")
        )
        histories = grouped_by_target.agg(updated_history.alias("trail"))
    return histories.select("state", F.posexplode("trail").alias("step", "amount"))


def spread(chain: DataFrame, amounts: DataFrame, steps: int) -> DataFrame:
    """Propagate amounts forward, returning the ``amount`` per ``state`` and ``step`` (from 0)."""
    return _propagate_amounts(chain, amounts, steps, "origin", "destination")


def compute_expected_amounts(
    chain: DataFrame, amounts: DataFrame, steps: int
) -> DataFrame:
    """Compute the expected ``amount`` of the state reached at each ``step``, per initial ``state``."""
    return _propagate_amounts(chain, amounts, steps, "destination", "origin")


def compute_discounted_future_rewards(
    chain: DataFrame, rewards: DataFrame, discount: float
) -> DataFrame:
    """Compute ``future``, the expected discounted ``reward`` over all later periods, per ``state``.

    States missing from ``rewards`` have zero reward. Uses repeated squaring: the result for the
    first n periods also gives the next n, starting from the states reached after n transitions.
    Each join doubles the horizon, until the remaining discount factor falls to machine epsilon.
    """
    if not 0 <= discount < 1:
        raise ValueError("the discount factor must be at least 0 and below 1")
    chain = checkpoint_dataframe(chain)
    rewards = checkpoint_dataframe(rewards)
    probabilities = _normalize_weights(
        chain, get_states(chain).union(rewards.select("state"))
    )
    step_matrix = checkpoint_dataframe(
        probabilities.select(
            *TRANSITION_KEY, (F.col("chance") * discount).alias("value")
        )
    )

    def compose_transitions(left: DataFrame, right: DataFrame) -> DataFrame:
        paths = left.toDF("origin", "via", "there").join(
            right.toDF("via", "destination", "on"), "via"
        )
        return paths.select(
            *TRANSITION_KEY, (F.col("there") * F.col("on")).alias("value")
        )

    # Rows with a destination hold discounted probabilities; the rest hold accumulated rewards.
    reward_vector = rewards.select(
        F.col("state").alias("origin"), F.col("reward").alias("value")
    )
    augmented_matrix = union_by_name([step_matrix, reward_vector])
    is_reward = F.col("destination").isNull()
    while discount > sys.float_info.epsilon:
        product_terms = compose_transitions(augmented_matrix, augmented_matrix).union(
            augmented_matrix.where(is_reward)
        )
        augmented_matrix = checkpoint_dataframe(
            product_terms.groupBy(*TRANSITION_KEY).agg(F.sum("value").alias("value"))
        )
        discount **= 2
    future_rewards = union_by_name(
        [
            compose_transitions(step_matrix, augmented_matrix.where(is_reward)),
            step_matrix.select("origin"),
        ]
    )
    total_reward = F.coalesce(F.sum("value"), F.lit(0.0)).alias("future")
    return future_rewards.groupBy(F.col("origin").alias("state")).agg(total_reward)


def compute_long_run_shares(
    chains: DataFrame, default: DataFrame, by: str
) -> DataFrame:
    """Compute the long-run average ``share`` per chain ``by`` and ``state``, from a uniform start.

    An origin with no weights in its own chain falls back to the ``default`` chain. The default
    chain defines the state space and must include the states of all chains. A row with a null
    weight is not a transition; it only registers its states and its chain. Each chain is solved
    independently within a single task.
    """
    chains = checkpoint_dataframe(chains)
    default = checkpoint_dataframe(default)
    origins = get_states(default).distinct().toDF("origin")
    chain_origins = cross_join_labels(chains.select(by).distinct(), origins)
    weighted_df = chains.where(all_not_null("weight"))
    fallback = union_by_name(
        [default, origins.withColumn("destination", F.col("origin"))]
    )
    transitions = union_by_name(
        [
            weighted_df,
            chain_origins.join(weighted_df, [by, "origin"], "left_anti").join(
                fallback, "origin"
            ),
        ]
    )

    def solve_chain(pdf: pd.DataFrame) -> pd.DataFrame:
        weights = pdf["weight"].astype(float).fillna(0.0)
        shares = kernels.limiting_distribution(
            zip(pdf["origin"], pdf["destination"], weights)
        )
        return pd.DataFrame(
            {by: pdf[by].iloc[0], "state": shares.keys(), "share": shares.values()}
        )

    schema = f"{by} {dict(chains.dtypes)[by]}, state int, share double"
    return (
        repartition_by_keys(transitions, by)
        .groupBy(by)
        .applyInPandas(solve_chain, schema)
    )
