"""Tests for running a corpus job by name from the command line."""

from clientlens.llm.__main__ import JOBS, main
from tests.llm.corpus import read_table_rows


def test_job_writes_output(spark, small_dir, tmp_path):
    main(
        [
            "license_notices",
            "--data",
            small_dir,
            "--output",
            str(tmp_path / "result.parquet"),
        ]
    )
    assert len(read_table_rows(tmp_path, "result")) == len(
        read_table_rows(small_dir, "documents")
    )
    assert len(JOBS) == 10
