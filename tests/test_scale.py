"""Tests for the query plan properties that jobs need to scale to large, skewed tables."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from clientlens.operators import churn, feeds, joins, revenue, snapshot, timeline
from clientlens.operators.addresses import with_masked_address
from clientlens.plans import dashboard
from clientlens.plans.catalog import JOBS
from clientlens.plans.context import Job
from tests.support.compare import assert_rows
from tests.support.tables import append_input_file, create_df, month, write_inputs

SKEWED_CLIENT_ID = 0

# Keeps the skewed client's CLV values distinct so that aggregation cannot remove the skew.
CLV_STEP = 7919


def get_executed_plan(df, capsys):
    """Execute the DataFrame and return its final physical plan."""
    df.toArrow()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write four files per input table, with a third of the rows on one client and one product."""
    base_dir = tmp_path_factory.mktemp("skewed")
    for start in range(0, 24_000, 6_000):
        indexed_clients = [
            (n, n if n % 3 else SKEWED_CLIENT_ID) for n in range(start, start + 6_000)
        ]
        valuations = [
            (client, month(1), 1, n * CLV_STEP, "Historical")
            for n, client in indexed_clients
        ]
        tables = {
            "client_revenue": [
                (client, month(1), f"P{client % 3}", n) for n, client in indexed_clients
            ],
            "product_dict": [(f"P{n}", "Loan") for n in range(3)],
            "client_business_segment": [
                (client, month(1), "SME") for _, client in indexed_clients
            ],
            "segmentation_score": [
                (1, client, month(1), 0) for _, client in indexed_clients
            ],
            "clv_projection": [*valuations, (1, month(2), 1, 0, "Future")],
            "scored_data": [
                (1, 2, client, month(1), n / 10**5) for n, client in indexed_clients
            ],
        }
        for table, rows in tables.items():
            append_input_file(base_dir, table, rows)
    return write_inputs(base_dir, {})


@pytest.fixture
def as_if_large(set_conf):
    """Disable auto-broadcast and lower AQE thresholds so Spark treats the test tables as large."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.shuffle.partitions", 24)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 3)
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", "8k")


def build_snapshot(job, valuations_df, revenue_df):
    _, business_df, behavioral_df = job.timeline_inputs()
    mask_address = partial(with_masked_address, salt="salt")
    segment_dfs = (business_df.distinct(), behavioral_df.distinct())
    return snapshot.client_snapshot(
        valuations_df, *segment_dfs, revenue_df, mask_address, indicators={}
    )


SKEWED_JOINS = {
    "snapshot": lambda job: build_snapshot(
        job, job["clv_projection"], job["client_revenue"].limit(3)
    ),
    "timeline": lambda job: timeline.build_clv_timeline(*job.timeline_inputs()),
    "churn history": lambda job: churn.select_churn_scores(job.churn_history()),
    "product names": lambda job: revenue.label_revenue_by_product(
        job["client_revenue"], job["product_dict"]
    ),
}


@pytest.mark.parametrize("name", SKEWED_JOINS)
def test_skewed_join_key_is_split_across_tasks(
    spark, skewed_dir, as_if_large, capsys, name
):
    assert "skew=true" in get_executed_plan(
        SKEWED_JOINS[name](Job(spark, skewed_dir)), capsys
    )


def test_snapshot_spreads_skewed_client_across_partitions(spark, skewed_dir, set_conf):
    set_conf("spark.sql.shuffle.partitions", 8)
    job = Job(spark, skewed_dir)
    valuations_df = job["clv_projection"].where(F.col("current_clv") < 30 * CLV_STEP)
    snapshot_df = build_snapshot(job, valuations_df, job["client_revenue"])
    partition_sizes = [
        size
        for _, size in snapshot_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10 * 8_000 + 20
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_dashboard_plans_avoid_python_udfs_nested_loops_and_broadcasts(
    spark, awkward_dir, set_conf, capsys
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    job = Job(spark, awkward_dir)
    extent = revenue.Extent.of(job["client_revenue"], with_products=True)
    with dashboard.dashboard_tables(job, extent) as tables:
        for df in tables.values():
            df.explain()
    plans = capsys.readouterr().out
    assert plans.count("== Physical Plan ==") == 9
    assert not re.search(
        "Python|Pandas|ExistingRDD|Cartesian|Broadcast|SinglePartition", plans
    )


def test_growth_flags_history_uses_one_sort_and_no_join(spark, awkward_dir, capsys):
    plan = get_executed_plan(JOBS["growth_flags_history"](spark, awkward_dir), capsys)
    assert (plan.count("Exchange"), plan.count("Sort "), plan.count("Join")) == (
        2,
        1,
        0,
    )
    assert plan.rindex("partial_sum") > plan.rindex("Exchange")


def test_timeline_uses_four_shuffles(spark, skewed_dir, as_if_large, capsys):
    plan = get_executed_plan(SKEWED_JOINS["timeline"](Job(spark, skewed_dir)), capsys)
    assert (plan.count("Exchange"), plan.count("Join")) == (4, 1)


def test_latest_growth_flags_scan_revenue_twice(spark, skewed_dir):
    status_store = spark._jsparkSession.sharedState().statusStore()

    def count_scans_since(min_execution_id):
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(0, status_store.executionsCount() - 9), 9
        )
        executions = [executions.apply(n) for n in range(executions.size())]
        plans = (
            e.physicalPlanDescription()
            for e in executions
            if e.executionId() >= min_execution_id
        )
        scan_count = sum(
            plan.split("== Initial Plan ==")[0].count("FileScan") for plan in plans
        )
        return scan_count, max((e.executionId() + 1 for e in executions), default=0)

    _, next_execution_id = count_scans_since(0)
    dashboard.growth_flags_latest(spark, skewed_dir)
    assert count_scans_since(next_execution_id)[0] == 2


def test_profit_cube_does_not_shuffle_per_client_subtotals(spark, awkward_dir, capsys):
    plan = get_executed_plan(
        JOBS["profit_by_year_product_segment"](spark, awkward_dir), capsys
    )
    plan_after_subtotals = plan[: plan.index("Generate")]
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan_after_subtotals) == [
        "total_level"
    ]


def test_timeline_date_filter_is_pushed_down_to_all_three_scans(
    spark, small_dir, set_conf, capsys
):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(JOBS["clv_future"](spark, small_dir), capsys)
    pushed_filters = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert len(pushed_filters) == 3
    assert all(
        "GreaterThanOrEqual(reporting_date," in scan_filters
        for scan_filters in pushed_filters
    )


def test_retention_targets_apply_window_group_limit_before_shuffle(
    spark, small_dir, capsys
):
    plan = get_executed_plan(JOBS["retention_targets"](spark, small_dir), capsys)
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(5, True), (4, False)])
def test_broadcast_if_small_respects_row_limit(
    spark, as_if_large, capsys, max_rows, is_broadcast
):
    joined_df = spark.range(100).join(
        joins.broadcast_if_small(spark.range(5), max_rows), "id"
    )
    assert ("Broadcast" in get_executed_plan(joined_df, capsys)) == is_broadcast


def test_monthly_volumes_do_not_shuffle_one_row_per_client_month(spark, tmp_path):
    def get_total_shuffle_bytes():
        sc = spark._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    def measure_shuffle_bytes(months):
        rows = [(client, month(n)) for client in range(4_000) for n in range(months)]
        data_dir = write_inputs(tmp_path / str(months), {"client_revenue": rows})
        bytes_before = get_total_shuffle_bytes()
        volumes = JOBS["input_volume_by_month"](spark, data_dir).collect()
        assert sum(row.client_count for row in volumes) == len(rows)
        return get_total_shuffle_bytes() - bytes_before

    assert measure_shuffle_bytes(months=24) < 4 * measure_shuffle_bytes(months=1)


def test_monthly_volumes_count_clients_exactly_across_bitmask_boundaries(spark):
    january_1970 = 1 - 53 * 12
    days = [month(january_1970 + n) for n in (-65, -64, -1, 0, 63, 64)]
    rows = [(client, day) for n, day in enumerate(days) for client in (*range(n), None)]
    tables = {name: create_df(spark, name) for name in feeds.MONTHLY_FEEDS}
    tables["client_revenue"] = create_df(
        spark, "client_revenue", [*rows, *rows, (1, None)]
    )
    volumes_df = feeds.compute_monthly_volumes(tables).where("row_count > 0")
    assert_rows(
        volumes_df.select("reporting_month", "row_count", "client_count"),
        [(day, 2 * (n + 1), n) for n, day in enumerate(days)],
    )
