"""Tests for reading and validating input tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from clientlens.errors import InputError
from clientlens.plans.catalog import JOBS
from clientlens.plans.context import Job
from clientlens.plans.statements import build_job_sql
from clientlens.sources.inputs import Inputs
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.tables import append_input_file, create_df, month


def test_reports_all_validation_failures_in_one_error(spark, tmp_path):
    pq.write_table(pa.table({"product_id": [1]}), tmp_path / "product_dict.parquet")
    with pytest.raises(InputError) as exc_info:
        Inputs(spark, str(tmp_path)).open_all(["product_dict", "client_master"])
    assert "product_dict.product_id: expected string, found bigint" in str(
        exc_info.value
    )
    assert "product_dict.product_name: expected string, found no such column" in str(
        exc_info.value
    )
    assert "client_master: cannot read" in str(exc_info.value)


@pytest.mark.parametrize("fault", ["wrong type", "cut short"])
def test_detects_single_invalid_file_among_valid_files(spark, tmp_path, fault):
    _, invalid_file, _ = (
        append_input_file(tmp_path, "product_dict", [("A", "Loan")]) for _ in range(3)
    )
    if fault == "wrong type":
        pq.write_table(
            pa.table({"product_id": [1], "product_name": ["Loan"]}), invalid_file
        )
    else:
        # Truncate the file to simulate corruption.
        invalid_file.write_bytes(invalid_file.read_bytes()[:100])
    with pytest.raises(InputError, match="product_dict: cannot read"):
        Inputs(spark, str(tmp_path)).open_all(["product_dict"])


def test_input_supports_custom_location_and_extra_columns(spark, tmp_path, configure):
    source_table = pa.table(
        {"extra": [1], "PRODUCT_NAME": ["Loan"], "product_id": ["A"]}
    )
    pq.write_table(source_table, tmp_path / "catalogue")
    configure(product_dict_location=tmp_path / "catalogue")
    job = Job(spark, None)
    assert_rows(job["product_dict"], [("A", "Loan")])
    with pytest.raises(InputError, match="no location"):
        job["client_master"]


def test_reads_scores_stored_as_ml_vectors(spark, tmp_path, configure):
    rows = [(1, 3, 1, month(1), None, None, [0.25, 0.75]), (1, 3, 2, month(1))]
    vector = F.when(F.col("score_vector").isNotNull(), array_to_vector("score_vector"))
    source_df = create_df(spark, "scored_data", rows).withColumn("score_vector", vector)
    source_df.write.parquet(str(tmp_path / "scores"))
    configure(scored_data_location=tmp_path / "scores")
    result = JOBS["churn_data_from_vectors"](spark, None)
    assert_rows(result, [(1, month(1), 3, 0.75), (2, month(1), 3, None)])
    configure(input_columns="scores=score_vector", cast_inputs=True, model_id=3)
    assert_rows(JOBS["churn_data"](spark, None), result.collect())


def test_stream_accepts_empty_directory_and_rejects_missing_directory(spark, tmp_path):
    (tmp_path / "trigger_data.parquet").mkdir()
    inputs = Inputs(spark, str(tmp_path))
    assert inputs.stream("trigger_data", 1).isStreaming
    with pytest.raises(InputError, match="trigger_details"):
        inputs.stream("trigger_details", 1)


def test_inputs_can_be_queried_as_views(spark, awkward, awkward_dir):
    Inputs(spark, awkward_dir).create_views()
    assert_rows(
        spark.sql("SELECT count(*) FROM scored_data"), [(len(awkward["scored_data"]),)]
    )


def test_reads_input_partitioned_by_date(spark, awkward_dir, tmp_path, configure):
    scores_df = Inputs(spark, awkward_dir)["scored_data"]
    scores_df.write.partitionBy("reporting_date").parquet(str(tmp_path / "scores"))
    configure(scored_data_location=tmp_path / "scores")
    for job_name in ("current_clients", "stream_latest_churn_score"):
        assert_matches_sql(
            JOBS[job_name](spark, None), build_job_sql(job_name), awkward_dir
        )
