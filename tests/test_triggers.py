"""Tests for response matching on a high-volume trigger and trigger effects against controls."""

import random
from datetime import timedelta

from clientlens.operators.responses import match_responses
from clientlens.operators.triggers import estimate_effect_vs_controls
from tests.support.compare import assert_rows
from tests.support.tables import create_df, timestamp_at_hour, month


def test_high_volume_trigger_responses_match_brute_force_result(spark):
    rng = random.Random(2)

    def generate_timestamp():
        """Return a random timestamp near one of a few anchors, some before the Unix epoch.

        Anchors are whole days apart, so some pairs fall on the 72-hour response deadline.
        """
        anchor = timestamp_at_hour(rng.choice([-473_352, 0]) + 24 * rng.randint(-4, 4))
        return anchor + timedelta(
            seconds=15 * rng.randint(-6, 6), microseconds=rng.randint(0, 1)
        )

    trigger_times = {generate_timestamp() for _ in range(150)}
    responses = [(generate_timestamp(), rng.choice(["OK", None])) for _ in range(400)]
    expected = []
    for fired_at in trigger_times:
        matched_times = [
            ts
            for ts, _ in set(responses)
            if fired_at <= ts <= fired_at + timedelta(hours=72)
        ]
        expected.append(
            (1, fired_at, len(matched_times), min(matched_times, default=None))
        )
    triggers_df = create_df(
        spark, "trigger_data", [(1, 7, "DROP", fired_at) for fired_at in trigger_times]
    )
    details_df = create_df(
        spark, "trigger_details", [(1, *response) for response in responses]
    )
    assert_rows(match_responses(triggers_df, details_df), expected)


def test_trigger_effect_subtracts_control_group_change(spark):
    revenue_by_client = {
        1: (100, 70),
        2: (110, 100),
        3: (90, 80),
        4: (9000, 20_000),
        5: (1, 0),
    }
    revenue_rows = [
        (client, month(month_number), "A", amount)
        for client, (before, after) in revenue_by_client.items()
        for month_number, amount in ((12, before), (13, 5), (16, after))
    ]
    triggers_df = create_df(
        spark, "trigger_data", [(n, n, "DROP", timestamp_at_hour(5)) for n in (1, 5)]
    )
    result_df = estimate_effect_vs_controls(
        triggers_df, create_df(spark, "client_revenue", revenue_rows)
    )
    assert_rows(result_df, [("DROP", 2, 1, -30.0, -10.0, -20.0)])
