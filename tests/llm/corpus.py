"""Small test corpora. All text, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "digest",
    "score",
    "spans",
    "hits",
    "node",
    "group",
    "term",
    "origin",
    "class_id",
    "identifiers",
    "payload",
    "kept",
    "safe",
    "contaminated",
    "target",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "x",
    "É é 🙂\x00 ǅ",
    "﻿Start",
    "1 2 3",
    "!!!",
    "a" * 5000,
)


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def assign_doc_ids(texts: Iterable[str | None], start_id: int = 0) -> list[tuple]:
    return list(enumerate(texts, start_id))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and any extra string columns.

    ``CONFLICTING_COLUMNS`` are appended to expose column name collisions.
    """
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(("text", *extra_cols), pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    conflicting_cols = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(table).repartition(2).select("*", *conflicting_cols)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        node in get_executed_plan(df) for node in ("Python", "InArrow", "InPandas")
    )
