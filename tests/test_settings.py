"""Tests for settings, session helpers and the shared checkpoint directory."""

from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from clientlens.errors import SettingError
from clientlens.session import run_concurrently
from clientlens.settings import Settings
from clientlens.workspace import (
    checkpoint_dataframe,
    persist_tables,
    get_checkpoint_dir,
)

# Setting name -> (override value, SQL fragment for the default, SQL fragment for the override).
SETTING_OVERRIDES = {
    "sample_id": (2, "sample_id = 1", "sample_id = 2"),
    "model_id": (1, "model_id = 2", "model_id = 1"),
    "vector_model_id": (1, "model_id = 3", "model_id = 1"),
    "seg_score_id": (2, "seg_score_id = 1", "seg_score_id = 2"),
    "margin": ("0.125", "* 0.3", "* 0.125"),
    "discount": ("0.5", "0.99 *", "0.5 *"),
    "delivery_cutoff": ("2023-12-30", "2024-01-01", "2023-12-30"),
}


def test_spark_conf_takes_precedence_over_environment(spark, configure, monkeypatch):
    monkeypatch.setenv("CLIENTLENS_MODEL_ID", "7")
    monkeypatch.setenv("CLIENTLENS_MARGIN", "0.25")
    configure(model_id=5, seg_score_id="all", reload_month="2023-04")
    assert Settings.of(spark) == Settings(
        model_id=5,
        margin=Decimal("0.25"),
        seg_score_id=None,
        reload_month=date(2023, 4, 1),
    )


@pytest.mark.parametrize(
    ("name", "text"),
    [
        # The first two values are dummy SQL injection payloads.
        ("model_id", "2 OR 1=1"),
        ("database_schema", "x; DROP TABLE y"),
        ("margin", "1.5"),
        ("margin", "NaN"),
        ("discount", "1"),
        ("table_buckets", "0"),
        ("mask_addresses", "perhaps"),
        ("database_options", "truncate"),
        ("delivery_cutoff", "yesterday"),
    ],
)
def test_invalid_value_raises_setting_error(name, text):
    with pytest.raises(SettingError, match=name):
        Settings.parse({name: text}.get)


def test_repr_hides_secrets():
    # Dummy values, not real credentials.
    secrets = dict.fromkeys(
        ["database_url", "database_password", "mask_salt"], "made-up-secret"
    )
    assert "made-up-secret" not in repr(Settings.parse(secrets.get))


def test_checkpoint_dir_prefers_explicit_conf_then_output_then_warehouse():
    conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    fake_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: "set"), conf=conf
    )
    assert get_checkpoint_dir(fake_spark) == "hdfs:///warehouse/clientlens-work"
    conf["spark.clientlens.output"] = "hdfs:///dashboard/"
    assert get_checkpoint_dir(fake_spark) == "hdfs:///dashboard/clientlens-work"
    conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_checkpoint_dir(fake_spark) == "hdfs:///shared"


def test_checkpoints_are_written_to_shared_dir(spark):
    assert checkpoint_dataframe(spark.range(3)).count() == 3
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_persist_tables_unpersists_on_failure(spark):
    df = spark.range(7)
    with pytest.raises(KeyError), persist_tables(df):
        assert df.storageLevel.useDisk
        raise KeyError
    assert not df.storageLevel.useDisk


def test_run_concurrently_completes_other_actions_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 1, 2])
    assert sorted(results) == [3, 6]
