"""Helpers for building small input tables from explicit rows or random edge-case values.

All data is synthetic.
"""

import calendar
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clientlens.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(6,4)": pa.decimal128(6, 4),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,6)": pa.decimal128(18, 6),
    "array<double>": pa.list_(pa.float64()),
}


def month(number: int) -> date:
    """Return the month-end date for a month number, where 1 is January 2023."""
    year, index = divmod(2023 * 12 + number - 1, 12)
    return date(year, index + 1, calendar.monthrange(year, index + 1)[1])


def timestamp_at_hour(hours: float) -> datetime:
    """Return the timestamp the given number of hours after 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def create_arrow_table(table: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows using the table's declared schema.

    Decimals may be given as plain numbers. Missing trailing columns are filled with nulls.
    """
    rows = list(rows)
    columns = {}
    for position, (name, data_type) in enumerate(SCHEMAS[table].items()):
        values = [row[position] if position < len(row) else None for row in rows]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, ARROW_TYPES[data_type])
    return pa.table(columns)


def create_df(
    spark: SparkSession, table: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows))


def append_input_file(folder: Path, table: str, rows: Iterable[Sequence]) -> Path:
    """Append one Parquet file to an input table and return its path."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"{len(list(table_dir.iterdir())):04}.parquet"
    pq.write_table(create_arrow_table(table, rows), file_path)
    return file_path


def write_inputs(folder: Path, rows_by_table: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are empty."""
    for table in SCHEMAS:
        append_input_file(folder, table, rows_by_table.get(table, ()))
    return str(folder)


@contextmanager
def capture_written_rows(folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is filled on exit with the rows of new Parquet files under ``folder``."""
    existing_files = set(folder.rglob("*.parquet"))
    rows = []
    yield rows
    for file_path in set(folder.rglob("*.parquet")) - existing_files:
        rows.extend(pq.ParquetFile(file_path).read().to_pylist())


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate random rows for every input table.

    Small value domains make nulls, ties, duplicates and boundary values common. Keys are
    skewed: client 1 and trigger 1 account for about a third of the rows.
    """
    clients = [1] * 6 + [-5, 0, 2, 3, 4, 5, 6, 7, 8, 9, 10, 2**62]
    recent_dates = [month(n) for n in (0, 9, 10, 11, 12, 12, 13, 14)] + [
        date(2023, 12, 15)
    ]
    dates = (
        [month(n) for n in range(-16, 15) if n != -9]
        + recent_dates
        + [date(2023, 2, 1), None]
    )
    products = [
        "A",
        "A",
        "B",
        "C",
        "D",
        "a",
        " A",
        "A-1",
        "A_1",
        "",
        "Ä",
        "\U0001f642",
        "ｚ",
        None,
    ]
    amounts = (
        [10] * 12
        + ["0.01", "0.10", "0.20", 0, "-7.77", 25, None] * 2
        + ["9999999999.99"]
    )
    cohorts = [-1, 0, 1, 2, 3, 4, None]
    probabilities = [0, "0.0001", "0.25", "0.5", 1, "-0.1", None]
    boundary_hours = (
        -4000,
        -2900,
        -2200,
        -721,
        -720,
        -72,
        -48,
        -24,
        -1,
        0,
        24,
        48,
        72,
        96,
        744,
        1439,
        1440,
    )
    timestamps = [
        timestamp_at_hour(n) + timedelta(microseconds=offset)
        for n in boundary_hours
        for offset in (0, 0, 1)
    ]
    scores = [
        -1,
        0,
        "0.099999",
        "0.1",
        "0.5",
        "0.5",
        "0.75",
        "0.999999",
        1,
        "1.000001",
        None,
    ]
    nan, infinity = float("nan"), float("inf")
    vectors = [
        None,
        [],
        [0.4],
        [0.4, 0.6],
        [0.1, None],
        [0.0, nan],
        [1.0, -infinity],
        [0, -2, 3],
    ]
    triggers = [1] * 12 + list(range(2, 26))
    clv_values = [-50, 0, "0.01", 100, 100, "123.45", "1000000000000.01", None]
    projection_types = [
        "Historical",
        "Historical",
        "Historical",
        "historical",
        " Future",
        None,
    ]
    rng = random.Random(seed)

    def sample_rows(count: int, *column_domains: Sequence) -> list[tuple]:
        rows = [tuple(map(rng.choice, column_domains)) for _ in range(count)]
        return rows + rng.sample(rows, count // 10)

    return {
        "client_revenue": sample_rows(
            900, [*clients, 77, None], dates, products, amounts, timestamps
        ),
        "product_dict": sample_rows(
            10, ["A", "B", "a", "", "Z"], ["Loan", "loan", "", "Épargne", None]
        ),
        "client_master": sample_rows(
            30, clients, [*recent_dates[:3], None], [1, 2, 50, None], [7, 9, None]
        ),
        "client_business_segment": sample_rows(
            150, clients, recent_dates, ["RETAIL", "retail", "SME", None]
        ),
        "segmentation_score": sample_rows(
            300, [1, 1, 2, 3], clients, [*recent_dates, month(2)], [0, 1, None]
        ),
        "segmentation_dict": sample_rows(
            10, [1, 2], [0, 1, None], ["Savers", "savers", None]
        ),
        "clv_projection": sample_rows(
            200,
            clients,
            recent_dates[:6] + recent_dates[8:],
            cohorts,
            clv_values,
            projection_types,
        )
        + sample_rows(
            80,
            [*clients, 88],
            [*recent_dates[-4:], month(15)],
            cohorts,
            clv_values,
            ["Future", None],
        ),
        "scored_data": sample_rows(
            500,
            [1, 1, 2],
            [1, 2, 2, 3],
            clients,
            recent_dates,
            scores,
            [0, 0, 1, 2, None],
            vectors,
        ),
        "campaign_transition": sample_rows(
            60, [1, 1, 2, 3], cohorts, [*cohorts, 9], probabilities, probabilities
        ),
        "trigger_data": sample_rows(
            120,
            triggers,
            [*clients, None],
            ["DROP", "drop", None],
            [*timestamps, None],
            timestamps,
        ),
        "trigger_details": sample_rows(
            150,
            [*triggers, 99],
            [*timestamps, None],
            ["OK", "ok", None],
            ["", "a\nb", "𝄞é", None],
        ),
    }
