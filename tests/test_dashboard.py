"""Tests for publishing dashboard tables to Parquet and JDBC destinations."""

import logging
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from clientlens.errors import InputError, LoadError, SettingError
from clientlens.plans import dashboard, monitoring
from clientlens.plans.context import Job
from clientlens.sinks import table_names
from clientlens.sinks.destinations import (
    MAX_LOAD_ATTEMPTS,
    JdbcDestination,
    ParquetDestination,
    create_embedded_database,
)
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.tables import month, write_inputs

SQL_NAMES_BY_TABLE = {
    table_names.GROWTH_FLAGS: "growth_flags_latest",
    table_names.TRANSITION_MATRIX: "transition_matrix",
    table_names.CHURN_SCORES: "churn_data",
    table_names.CHURN_FLAGS: "churn_flag",
    table_names.PRODUCT_REVENUE: "product_revenue",
    table_names.TIMELINE: "clv_data",
    table_names.COHORT_REVENUE: "avg_revenue_by_cohort",
    table_names.COHORT_CLV: "avg_clv_by_cohort",
}


def get_violated_rules(spark, data_dir):
    findings = monitoring.dashboard_audit(spark, data_dir).collect()
    return {finding.rule for finding in findings if finding.violations}


def test_nothing_is_written_if_any_input_is_invalid(
    spark, awkward_dir, output, configure
):
    configure(segmentation_dict_location=f"{awkward_dir}/product_dict.parquet")
    with pytest.raises(InputError, match="segmentation_dict.cluster_id"):
        dashboard.dashboard_refresh(spark, awkward_dir)
    assert not output.exists()


@pytest.mark.parametrize("setting", ["output", "database_url"])
def test_audit_error_names_uncommitted_table(
    spark, awkward_dir, tmp_path, configure, setting
):
    (tmp_path / table_names.GROWTH_FLAGS / "_temporary").mkdir(parents=True)
    locations = {
        "output": tmp_path,
        "database_url": f"jdbc:derby:{tmp_path}/db;create=true",
    }
    configure(**{setting: locations[setting]})
    with pytest.raises(LoadError, match=f"cannot read {table_names.GROWTH_FLAGS}"):
        monitoring.dashboard_audit(spark, awkward_dir)


def test_audit_detects_all_empty_or_stale_tables(spark, small_dir, awkward_dir, output):
    expected_rules = {
        f"{table}_matches_inputs" for table in table_names.DASHBOARD_TABLES
    }
    stored_tables = dashboard.refresh_tables(Job(spark, awkward_dir))
    assert get_violated_rules(spark, small_dir) >= expected_rules
    for table, df in stored_tables.items():
        ParquetDestination(str(output)).overwrite(table, df.limit(0))
    assert get_violated_rules(spark, awkward_dir) >= expected_rules


def test_dry_run_audit_builds_tables_once_and_matches_published_audit(
    spark, awkward_dir, tmp_path, configure
):
    with patch.object(
        dashboard, "dashboard_tables", wraps=dashboard.dashboard_tables
    ) as build_spy:
        dry_run_rows = collect_sorted_rows(
            monitoring.dashboard_audit(spark, awkward_dir)
        )
    assert build_spy.call_count == 1
    configure(output=tmp_path)
    dashboard.dashboard_refresh(spark, awkward_dir)
    assert_rows(monitoring.dashboard_audit(spark, awkward_dir), dry_run_rows)


def test_reports_all_duplicate_products(spark, tmp_path, output, caplog):
    product_rows = [(f"P{n}", "Loan") for n in (*range(160), *range(150))]
    dashboard.product_revenue(
        spark, write_inputs(tmp_path, {"product_dict": product_rows})
    )
    report = output / table_names.DUPLICATE_PRODUCTS
    assert_rows(spark.read.parquet(str(report)), [(f"P{n}", 2) for n in range(150)])
    assert f"150 ids more than once: see {report}" in caplog.text


@pytest.mark.parametrize(
    "place", ["folder", "database", "database that keeps its tables"]
)
def test_failed_overwrite_preserves_existing_table(spark, tmp_path, place):
    options = {"truncate": "true"} if "keeps" in place else {}
    database = JdbcDestination(
        f"jdbc:derby:{tmp_path}/db;create=true", connections=2, options=options
    )
    destination = ParquetDestination(str(tmp_path)) if place == "folder" else database
    destination.overwrite("numbers", spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        destination.overwrite(
            "numbers", spark.range(9).selectExpr("9 div (8 - id) AS id")
        )
    assert_rows(destination.read(spark, "numbers"), [(0,), (1,)])
    assert_rows(destination.overwrite("numbers", spark.range(5, 6)), [(5,)])


@pytest.mark.parametrize("place", ["folder", "database"])
def test_trigger_tables_round_trip_unchanged(spark, small_dir, tmp_path, place):
    parquet_destination = ParquetDestination(str(tmp_path))
    destination = (
        parquet_destination
        if place == "folder"
        else create_embedded_database(spark, connections=2)
    )
    for target_table, table in table_names.TRIGGER_COPIES.items():
        source_df = spark.read.parquet(f"{small_dir}/{table}.parquet")
        destination.overwrite(target_table, source_df.limit(5))
        assert_rows(
            destination.overwrite(target_table, source_df),
            collect_sorted_rows(source_df),
        )


def test_partitioned_jdbc_read_includes_null_keys(spark):
    rows = [(client, month(1)) for client in (None, *range(30))]
    source_df = spark.createDataFrame(rows, "client_id bigint, reporting_date date")
    stored_df = create_embedded_database(spark, connections=3).overwrite(
        "clients", source_df
    )
    assert stored_df.rdd.getNumPartitions() == 3
    assert_rows(stored_df, rows)


@pytest.mark.parametrize("spoilt_loads", [1, MAX_LOAD_ATTEMPTS])
def test_duplicates_from_task_retries_cause_reload_or_error(
    spark, tmp_path, monkeypatch, spoilt_loads
):
    original_write = JdbcDestination._write
    attempts = []

    def write_with_duplicates(database, table, df):
        attempts.append(table)
        original_write(
            database,
            table,
            df.union(df.limit(2)) if len(attempts) <= spoilt_loads else df,
        )

    monkeypatch.setattr(JdbcDestination, "_write", write_with_duplicates)
    database = create_embedded_database(spark, connections=2)
    if spoilt_loads < MAX_LOAD_ATTEMPTS:
        assert_rows(database.overwrite("numbers", spark.range(3)), [(0,), (1,), (2,)])
    else:
        with pytest.raises(LoadError, match="5 rows instead of 3"):
            database.overwrite("numbers", spark.range(3))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_embedded_database_requires_local_mode(master):
    mock_spark = SimpleNamespace(sparkContext=SimpleNamespace(master=master))
    with pytest.raises(SettingError, match="CLIENTLENS_DATABASE_URL"):
        create_embedded_database(mock_spark, connections=1)
