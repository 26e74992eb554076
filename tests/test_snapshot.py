"""Tests for the client snapshot's product indicator columns and address masking."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clientlens.operators.addresses import (
    MAX_ADDRESS_IDS,
    STATE,
    ZIP,
    with_masked_address,
)
from clientlens.operators.snapshot import CLIENT_COLUMNS, indicator_names
from clientlens.plans import dashboard
from clientlens.plans.statements import build_job_sql
from clientlens.sinks import table_names
from tests.support.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.support.tables import month, write_inputs


@settings(derandomize=True, database=None, deadline=None)
@given(st.sets(st.text("aA_ .`é", max_size=3) | st.text(min_size=50, max_size=70)))
def test_indicator_names_are_valid_and_unique_for_any_product_ids(products):
    names = indicator_names(products)
    assert list(names) == sorted(products)
    assert len({name.lower() for name in names.values()}) == len(products)
    assert all(
        re.fullmatch(r"Product_\w{0,55}", name, re.ASCII) for name in names.values()
    )


def test_indicator_names_are_stable_when_colliding_ids_are_added():
    base_names = indicator_names(["A_1", "A-1"])
    extended_names = indicator_names(["A_1", "A-1", "A 1", "a_1"])
    assert base_names["A_1"] == "Product_A_1"
    assert base_names.items() <= extended_names.items()
    assert (
        indicator_names(["loan"]).items() <= indicator_names(["loan", "LOAN"]).items()
    )
    colliding_id = base_names["A-1"].removeprefix("Product_").upper()
    assert (
        indicator_names([colliding_id])[colliding_id].lower()
        != base_names["A-1"].lower()
    )


def test_snapshot_has_column_per_product_at_high_cardinality(spark, tmp_path, output):
    revenue_rows = [(1, month(1 if n else 2), f"P{n}") for n in range(10_001)]
    tables = {
        "clv_projection": [(1, month(2), 1, 5, "Historical")],
        "client_revenue": revenue_rows,
    }
    result_df = dashboard.client_snapshot(spark, write_inputs(tmp_path, tables))
    assert_rows(result_df.select("product", "indicator_count"), [("P0", 10_001)])
    parquet_file = next((output / table_names.SNAPSHOT).glob("*.parquet"))
    assert len(pq.read_schema(parquet_file)) == len(CLIENT_COLUMNS) + 10_001


def test_output_tables_have_indicator_for_every_product(spark, tmp_path, output):
    tables = {
        "clv_projection": [(1, month(2), 1, 5, "Historical"), (2, month(2))],
        "client_revenue": [(1, month(2), product) for product in ("C", "B", "B", None)]
        + [(9, None, "A")],
    }
    data_dir = write_inputs(tmp_path, tables)
    indicators = ["Product_A", "Product_B", "Product_C"]

    dashboard.client_snapshot(spark, data_dir)
    snapshot_df = spark.read.parquet(str(output / table_names.SNAPSHOT))
    assert snapshot_df.columns == [*CLIENT_COLUMNS, *indicators]
    assert {dtype for name, dtype in snapshot_df.dtypes if name in indicators} == {
        "int"
    }
    expected = [(1, 0, 0, 1), (1, 0, 1, 0), (1, 0, 1, 0), (1, 0, 0, 0), (2, 0, 0, 0)]
    assert_rows(snapshot_df.select("client_id", *indicators), expected)

    dashboard.client_snapshot_collapsed(spark, data_dir)
    collapsed_df = spark.read.parquet(str(output / table_names.COLLAPSED_SNAPSHOT))
    assert_rows(
        collapsed_df.select("client_id", *indicators), [(1, 0, 1, 1), (2, 0, 0, 0)]
    )


def test_masked_snapshot_needs_no_client_master_and_preserves_other_columns(
    spark, awkward_dir, tmp_path, configure
):
    # Dummy salt, not a real secret.
    configure(client_master_location=tmp_path / "absent", mask_salt="made-up-salt")
    masked_df = dashboard.client_snapshot_masked(spark, awkward_dir)
    non_address_sql = (
        f"SELECT * EXCLUDE ({STATE}, {ZIP}) FROM ({build_job_sql('client_snapshot')})"
    )
    assert_matches_sql(masked_df.drop(STATE, ZIP), non_address_sql, awkward_dir)
    expected_df = with_masked_address(
        masked_df.select("client_id").distinct(), "made-up-salt"
    )
    assert_rows(
        masked_df.select("client_id", STATE, ZIP).distinct(),
        collect_sorted_rows(expected_df),
    )


@pytest.mark.parametrize("column", [STATE, ZIP])
def test_masked_addresses_are_uniformly_distributed_and_depend_on_salt(spark, column):
    clients_df = spark.range(1000).toDF("client_id")
    max_id = MAX_ADDRESS_IDS[column]
    salt_a_rows, salt_b_rows = (
        collect_sorted_rows(with_masked_address(clients_df, salt), "client_id", column)
        for salt in "ab"
    )
    bin_counts = Counter((value - 1) * 5 // max_id for _, value in salt_a_rows)
    assert sorted(bin_counts) == [0, 1, 2, 3, 4]
    assert all(160 <= count <= 240 for count in bin_counts.values())
    assert len(set(salt_a_rows) & set(salt_b_rows)) < 50
