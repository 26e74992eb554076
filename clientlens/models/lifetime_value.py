"""Refit customer lifetime value (CLV), producing the schema of the ``clv_projection`` input.

The method follows Haenlein, Kaplan and Beeser, "A Model to Determine Customer Lifetime Value in a
Retail Banking Context" (2007):

1. A regression tree predicts next month's revenue from revenue, products and segments. Its leaves
   are the value cohorts, numbered from 1 in ascending order of prediction.
2. Month-to-month client transitions form a Markov chain.
3. A client's CLV is its current profit plus the expected discounted future profit under that chain.

In a month with revenue, the Markov state is the cohort. In an inactive month it is the negated last
cohort, so that a low-value client does not reactivate as an average one. After ``LAPSE_MONTHS`` of
inactivity the client enters ``CHURNED_STATE`` with zero value; a later return starts a new sequence.
Data after time zero is excluded from training. A client acquired after time zero is assigned a
cohort from its first month and projected from there.
"""

from decimal import Decimal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientlens.functions.dates import month_end, month_number
from clientlens.functions.numbers import (
    profit_from_cents,
    safe_divide,
    sum_or_zero,
    to_cents,
)
from clientlens.functions.predicates import all_not_null
from clientlens.operators import markov
from clientlens.operators.joins import broadcast_if_small, look_up, union_by_name
from clientlens.operators.periods import date_literal, latest_date, filter_by_date
from clientlens.operators.retention import LAPSE_MONTHS
from clientlens.operators.revenue import filter_attributable
from clientlens.operators.timeline import FUTURE, HISTORICAL, get_split_dates
from clientlens.operators.transitions import FROM, TO
from clientlens.sources.schemas import CLIENT_DATE_KEY
from clientlens.workspace import checkpoint_dataframe

CHURNED_STATE = 0
TREE_DEPTH = 5
TREE_BINS = 128
MIN_COHORT_SHARE = 0.005
SEGMENTS = ("business_segment_id", "behavioral_segment")


def _build_monthly_features(
    revenue: DataFrame, business: DataFrame, behavioral: DataFrame, as_of_date: Column
) -> DataFrame:
    """Build features per client and month with revenue; ``age`` is months before ``as_of_date``.

    After ``as_of_date``, only the first month of each new client is kept.
    """
    cents = F.coalesce(to_cents("revenue"), F.lit(0)).alias("cents")
    attributable = filter_attributable(revenue).select(
        *CLIENT_DATE_KEY, "product_id", cents
    )
    age = month_number(as_of_date) - month_number("reporting_date")
    age = F.when(F.col("reporting_date") <= as_of_date, age).otherwise(
        F.least(age, F.lit(-1))
    )
    client_window = Window.partitionBy("client_id").orderBy(F.desc("age"))
    return (
        union_by_name([attributable, business, behavioral])
        .groupBy("client_id", age.alias("age"))
        .agg(
            F.sum("cents").alias("cents"),
            F.size(F.collect_set("product_id")).alias("products"),
            *(F.max(name).alias(name) for name in SEGMENTS),
        )
        .withColumns(
            {
                **{
                    name: F.last(name, ignorenulls=True).over(client_window)
                    for name in SEGMENTS
                },
                "quarter": F.avg("cents").over(client_window.rangeBetween(-2, 0)),
                "year": F.avg("cents").over(client_window.rangeBetween(-11, 0)),
                "next_cents": F.sum("cents").over(client_window.rangeBetween(1, 1)),
            }
        )
        .filter(all_not_null("cents"))
        .withColumn("is_first", F.row_number().over(client_window) == 1)
        .filter((F.col("age") >= 0) | F.col("is_first"))
    )


def _fit_cohorts(client_months: DataFrame, seed: int) -> DataFrame:
    """Fit the regression tree and add each client-month's cohort as ``state``."""
    # Log-scale the target so that the largest clients do not dominate the tree's splits.
    target = F.asinh(F.coalesce("next_cents", F.lit(0)) / 100)
    client_months = client_months.withColumn("label", F.when(F.col("age") > 0, target))
    training_data = client_months.filter(all_not_null("label"))
    if training_data.isEmpty():
        return client_months.withColumn("state", F.lit(1))

    # Target-encode the segments to give the tree an ordered feature at any cardinality.
    for segment in SEGMENTS:
        encoding = training_data.groupBy(segment).agg(
            F.avg("label").alias(f"{segment}_worth")
        )
        client_months = look_up(client_months, broadcast_if_small(encoding), [segment])
    input_cols = [
        "cents",
        "quarter",
        "year",
        "products",
        *(f"{name}_worth" for name in SEGMENTS),
    ]
    features = F.array(
        *(F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in input_cols)
    )
    assembled = client_months.withColumn("features", array_to_vector(features))
    tree = DecisionTreeRegressor(
        maxDepth=TREE_DEPTH,
        maxBins=TREE_BINS,
        minWeightFractionPerNode=MIN_COHORT_SHARE,
        seed=seed,
    )
    predictions = tree.fit(assembled.filter(all_not_null("label"))).transform(assembled)
    # Safe to collect: the tree has at most 2 ** TREE_DEPTH leaves.
    leaves = sorted(
        row.prediction for row in predictions.select("prediction").distinct().collect()
    )
    cohort = F.array_position(F.lit(leaves), F.col("prediction")).cast("int")
    return predictions.withColumn("state", cohort)


def _with_next_state(cohorts: DataFrame) -> DataFrame:
    """Add each active month's ``next_state`` and count of following inactive months, ``silent``."""
    client_window = Window.partitionBy("client_id").orderBy(F.desc("age"))
    gap_months = F.col("age") - F.lead("age", default=-1).over(client_window) - 1
    next_state = F.lead("state").over(client_window)
    return cohorts.select(
        "client_id",
        "age",
        "cents",
        "state",
        gap_months.alias("silent"),
        next_state.alias("next_state"),
    )


def _count_transitions(cohorts: DataFrame) -> DataFrame:
    """Count month-to-month state transitions without generating rows for inactive months."""
    state = F.col("state")
    next_state = F.col("next_state")
    gap_months = F.col("silent")
    transitions = [
        (state, next_state, (gap_months == 0).cast("int")),
        (state, -state, (gap_months > 0).cast("int")),
        (-state, -state, F.least(gap_months, F.lit(LAPSE_MONTHS - 1)) - 1),
        (-state, next_state, gap_months.between(1, LAPSE_MONTHS - 1).cast("int")),
        (-state, F.lit(CHURNED_STATE), (gap_months >= LAPSE_MONTHS).cast("int")),
    ]
    stacked = F.stack(
        F.lit(len(transitions)),
        *(col for transition in transitions for col in transition),
    )
    return (
        cohorts.select(stacked.alias(*markov.TRANSITION_KEY, "weight"))
        .filter(all_not_null("destination") & (F.col("weight") > 0))
        .groupBy(*markov.TRANSITION_KEY)
        .agg(F.sum("weight").cast("double").alias("weight"))
    )


def _get_initial_states(
    cohorts: DataFrame, new_clients: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return the ``state`` and ``age`` that each client's projection starts from.

    ``age`` is 0 except for new clients. Any of ``clients`` with no dated revenue counts as churned.
    """
    gap_months = F.col("silent")
    state = F.col("state")
    current_state = (
        F.when(gap_months == 0, state)
        .when(gap_months < LAPSE_MONTHS, -state)
        .alias("state")
    )
    latest_states = cohorts.filter(F.col("next_state").isNull()).select(
        "client_id", current_state
    )
    return (
        union_by_name(
            [latest_states, new_clients.select("client_id", "state", "age"), clients]
        )
        .groupBy("client_id")
        .agg(F.max(state).alias("state"), F.min("age").alias("age"))
        .fillna({"state": CHURNED_STATE, "age": 0})
    )


def _to_campaign_transitions(chain: DataFrame) -> DataFrame:
    """Return transition probabilities between the published cohorts as a single no-op campaign."""
    pairs = chain.groupBy(
        F.abs("origin").alias(FROM), F.abs("destination").alias(TO)
    ).sum("weight")
    weight = F.col("sum(weight)")
    probability = (weight / F.sum(weight).over(Window.partitionBy(FROM))).cast(
        "decimal(6,4)"
    )
    probability_cols = (
        probability.alias(f"probability_{suffix}") for suffix in ("before", "after")
    )
    return pairs.select(
        F.lit(0).cast("bigint").alias("campaign_id"), FROM, TO, *probability_cols
    )


def refit_projection(
    revenue: DataFrame,
    business: DataFrame,
    behavioral: DataFrame,
    clv: DataFrame,
    margin: Decimal,
    discount: Decimal,
    seed: int,
    months: int = 12,
) -> tuple[DataFrame, DataFrame]:
    """Refit the model and return a new ``clv_projection`` and its ``campaign_transition`` table.

    Cohort and CLV are returned for each client's active months, for time zero, and for ``months``
    beyond. Time zero comes from ``clv``, falling back to the latest revenue date. Every client with
    a valuation at time zero or any revenue is projected: its cohort is held constant, and its CLV
    is the expected value for each future month.
    """
    time_zero = get_split_dates(clv).first().time_zero
    as_of_date = (
        date_literal(time_zero)
        if time_zero
        else latest_date(filter_attributable(revenue))
    )
    features = checkpoint_dataframe(
        _build_monthly_features(revenue, business, behavioral, as_of_date)
    )
    assignments = _fit_cohorts(features, seed)
    cohorts = checkpoint_dataframe(
        _with_next_state(assignments.filter(F.col("age") >= 0))
    )
    clients = union_by_name([filter_by_date(clv, as_of_date), revenue]).select(
        "client_id"
    )
    clients = clients.filter(all_not_null("client_id") & as_of_date.isNotNull())
    initial_states = checkpoint_dataframe(
        _get_initial_states(cohorts, assignments.filter(F.col("age") < 0), clients)
    )
    is_inactive = F.col("state") <= CHURNED_STATE

    chain = checkpoint_dataframe(_count_transitions(cohorts))
    mean_profit = safe_divide(
        profit_from_cents(sum_or_zero("cents"), margin), F.count("*")
    )
    by_state = union_by_name([cohorts, initial_states.filter(is_inactive)]).groupBy(
        "state"
    )
    rewards = checkpoint_dataframe(by_state.agg(mean_profit.alias("reward")))
    future_rewards = broadcast_if_small(
        markov.compute_discounted_future_rewards(chain, rewards, float(discount))
    )
    total_reward = (sum_or_zero("reward") + sum_or_zero("future")).alias("amount")
    state_values = (
        union_by_name([rewards, future_rewards]).groupBy("state").agg(total_reward)
    )
    expected_values = broadcast_if_small(
        markov.compute_expected_amounts(chain, state_values, months)
    )

    actual_profit = profit_from_cents("cents", margin)
    historical = look_up(cohorts, future_rewards, ["state"]).withColumn(
        "amount", actual_profit + F.col("future")
    )
    forecast = (
        look_up(initial_states, expected_values, ["state"])
        .withColumn("age", F.col("age") - F.col("step"))
        .filter((F.col("age") < 0) | is_inactive)
        .filter((F.col("age") >= -months) | (F.col("step") == 0))
    )
    projection = union_by_name([historical, forecast]).select(
        "client_id",
        month_end(month_number(as_of_date) - F.col("age")).alias("reporting_date"),
        F.abs("state").alias("micro_segment_id"),
        F.col("amount").cast("decimal(18,2)").alias("current_clv"),
        F.when(F.col("age") < 0, FUTURE)
        .otherwise(HISTORICAL)
        .alias("type_of_observation"),
    )
    return projection, _to_campaign_transitions(chain)
