"""Tests for upstream churn scores: current clients, score vectors, ranking metrics and calibration."""

from collections import defaultdict
from fractions import Fraction

from pyspark.ml.linalg import Vectors

from clientlens.operators import churn, churn_quality, retention
from clientlens.plans.churn import churn_score_calibration
from clientlens.sources.schemas import CLIENT_DATE_KEY
from tests.support.compare import assert_rows, fetch_sql_rows
from tests.support.tables import create_df, month


def test_current_clients_are_determined_across_all_models_in_sample(spark):
    earlier_rows = [(1, 2, client, month(1), "0.5") for client in (1, 1, 2, 3)]
    scored_df = create_df(
        spark, "scored_data", [*earlier_rows, (1, 9, 1, month(2)), (2, 2, 2, month(3))]
    )
    result = churn.select_churn_scores(
        churn.get_current_client_history(scored_df, sample_id=1, model_id=2)
    )
    assert_rows(result, [(1, month(1), 2, 0.5)] * 2)


def test_unset_sample_and_model_filters_select_all_rows(spark):
    scored_df = create_df(
        spark, "scored_data", [(1, 1, 7, month(1)), (2, 2, 7, month(2))]
    )
    result = churn.select_churn_flags(
        churn.get_current_client_history(scored_df, None, None)
    )
    assert_rows(result, [(7, month(1), None), (7, month(2), None)])


def test_extracts_churn_scores_from_ml_vectors(spark):
    vectors = [
        Vectors.dense(0.25, 0.75),
        Vectors.sparse(2, {0: 1.0}),
        Vectors.dense([1.0]),
        None,
    ]
    rows = [(client, month(1), 3, vector) for client, vector in enumerate(vectors)]
    history_df = spark.createDataFrame(
        rows, [*CLIENT_DATE_KEY, "model_id", "score_vector"]
    )
    result = churn.churn_scores_from_vectors(history_df).select(
        "client_id", "churn_score"
    )
    assert_rows(result, [(0, 0.75), (1, 0.0), (2, None), (3, None)])


def test_tied_scores_count_half_towards_the_auc(spark):
    cases = [("0.1", 0), ("0.5", 0), ("0.5", 1), ("0.9", 1), (-1, 1), ("0.9", None)]
    scored_df = create_df(
        spark, "scored_data", [(1, 1, 1, month(1), *case) for case in cases]
    )
    assert_rows(
        churn_quality.compute_model_metrics(scored_df),
        [(1, 1, 4, 2, 3.5 / 4, 0.13, 0.5)],
    )


def test_retention_targets_are_limited_per_segment_with_client_id_tiebreak(spark):
    clients = [1, 2, 3, 4]
    scored_df = create_df(
        spark, "scored_data", [(1, 2, client, month(1), "0.5") for client in clients]
    )
    clv_df = create_df(
        spark,
        "clv_projection",
        [(n, month(1), 1, 30 if n == 3 else 10) for n in clients],
    )
    segments_df = create_df(spark, "client_business_segment", [(4, month(1), "SME")])
    targets_df = retention.retention_targets(
        scored_df, clv_df, segments_df, 1, 2, per_segment=2
    )
    result = targets_df.select("business_segment_id", "priority", "client_id")
    assert_rows(result, [(None, 1, 3), (None, 2, 1), ("SME", 1, 4)])


def compute_isotonic_rates(points):
    """Return the slopes of the greatest convex minorant of cumulative churners over cumulative cases."""
    rates = []
    while len(rates) < len(points):
        total_cases = total_churners = 0
        slopes = []
        for length, (_, cases, churners) in enumerate(points[len(rates) :], start=1):
            total_cases = total_cases + cases
            total_churners = total_churners + churners
            slopes.append((Fraction(total_churners, total_cases), -length))
        slope, length = min(slopes)
        rates += [float(slope)] * -length
    return rates


def test_calibration_matches_brute_force_isotonic_fit(spark, awkward_dir, small_dir):
    counts_sql = """
        SELECT sample_id, model_id, scores, count(*), sum(flag)::BIGINT FROM scored_data
        WHERE scores BETWEEN 0 AND 1 AND flag IN (0, 1) GROUP BY ALL ORDER BY scores
    """
    for data_dir in (awkward_dir, small_dir):
        points_by_model = defaultdict(list)
        for sample, model, *point in fetch_sql_rows(counts_sql, data_dir):
            points_by_model[sample, model].append(point)
        expected = [
            (*model, *point, rate)
            for model, points in points_by_model.items()
            for point, rate in zip(points, compute_isotonic_rates(points))
        ]
        assert_rows(churn_score_calibration(spark, data_dir), expected)
