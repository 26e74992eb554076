"""Typed job settings.

A setting ``name`` is resolved in order of precedence from the Spark configuration
``spark.clientlens.name``, the environment variable ``CLIENTLENS_NAME``, or its default below.
"""

import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, fields
from datetime import date
from decimal import Decimal, InvalidOperation
from typing import Any

from pyspark.sql import SparkSession

from clientlens.errors import SettingError

CONF_PREFIX = "spark.clientlens."
ENV_PREFIX = "CLIENTLENS_"
DEFAULT_SALT = "clientlens"


def get_raw_setting(spark: SparkSession, name: str) -> str | None:
    """Return a setting's raw string value, or None if it is not set."""
    return (
        spark.conf.get(CONF_PREFIX + name, None)
        or os.getenv(ENV_PREFIX + name.upper())
        or None
    )


def parse_id_or_all(text: str) -> int | None:
    """Parse an integer ID, or return None for ``all``, which disables the filter."""
    return None if text.lower() == "all" else int(text)


def parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise ValueError("must be at least 1")
    return int(text)


def parse_fraction(text: str) -> Decimal:
    try:
        if 0 <= Decimal(text) <= 1:
            return Decimal(text)
    except InvalidOperation:
        pass
    raise ValueError("must be a number from 0 to 1")


def parse_fraction_below_one(text: str) -> Decimal:
    if parse_fraction(text) == 1:
        raise ValueError("must be below 1")
    return Decimal(text)


def parse_year_month(text: str) -> date:
    """Parse ``YYYY-MM`` into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError("must be true or false")
    return text.lower() == "true"


def parse_options(text: str) -> tuple[tuple[str, str], ...]:
    """Parse ``name=value;name=value`` into key-value pairs."""
    options = [option.partition("=") for option in text.split(";")]
    if not all(name and value for name, _, value in options):
        raise ValueError("must look like name=value;name=value")
    return tuple((name.strip(), value) for name, _, value in options)


def resolve_column_name(
    mapping: Iterable[tuple[str, str]], table: str, column: str
) -> str:
    """Look up ``table.column``, then ``column``, in the mapping; default to the original name."""
    names = dict(mapping)
    return names.get(f"{table}.{column}", names.get(column, column))


def parse_sql_identifier(text: str) -> str:
    """Validate and return an identifier that is safe to interpolate into SQL."""
    if not (text.isascii() and text.isidentifier()):
        raise ValueError("must consist of letters, digits and underscores")
    return text


def _setting(
    default: Any, parser: Callable[[str], Any], description: str, secret: bool = False
) -> Any:
    metadata = {"parse": parser, "about": description, "secret": secret}
    return field(default=default, repr=not secret, metadata=metadata)


@dataclass(frozen=True)
class Settings:
    """All job configuration except the input location. Secrets are excluded from ``repr``."""

    sample_id: int | None = _setting(1, parse_id_or_all, "scoring sample, or 'all'")
    model_id: int | None = _setting(2, parse_id_or_all, "churn model, or 'all'")
    vector_model_id: int | None = _setting(
        3, parse_id_or_all, "churn model that delivers vectors"
    )
    seg_score_id: int | None = _setting(
        1, parse_id_or_all, "segmentation run, or 'all'"
    )
    margin: Decimal = _setting(
        Decimal("0.3"), parse_fraction, "share of revenue that is profit"
    )
    discount: Decimal = _setting(
        Decimal("0.99"), parse_fraction_below_one, "monthly discount factor"
    )
    mask_addresses: bool = _setting(
        False, parse_bool, "let the refresh publish stand-in addresses"
    )
    control_share: Decimal = _setting(
        Decimal("0.1"), parse_fraction, "size of the control group"
    )
    seed: int = _setting(17, int, "seed of random draws and model fits")
    delivery_cutoff: date = _setting(
        date(2024, 1, 1),
        date.fromisoformat,
        "UTC day from which revenue is merged, not loaded",
    )
    reload_month: date | None = _setting(
        None,
        parse_year_month,
        "load only this reporting month (YYYY-MM) into the revenue folders",
    )
    train_until: date = _setting(
        date(2023, 5, 31),
        date.fromisoformat,
        "last date that the churn model learns from",
    )
    score_from: date = _setting(
        date(2023, 8, 31), date.fromisoformat, "first date that the churn model scores"
    )
    retention_months: int = _setting(
        12, parse_positive_int, "silent months until a client is erased"
    )
    expected_month: date | None = _setting(
        None, parse_year_month, "month (YYYY-MM) that all feeds should have reached"
    )
    input_columns: tuple[tuple[str, str], ...] = _setting(
        (),
        parse_options,
        "names in the inputs, as column=Name;table.column=Name; - if there is none",
    )
    cast_inputs: bool = _setting(
        False, parse_bool, "convert input columns to their declared types"
    )
    output_columns: tuple[tuple[str, str], ...] = _setting(
        (), parse_options, "names to publish under, as column=Name;Table.column=Name"
    )
    output: str | None = _setting(
        None, str, "folder for written tables and stream checkpoints"
    )
    table_buckets: int = _setting(
        8, parse_positive_int, "folders of a stored table keyed by client"
    )
    files_per_batch: int = _setting(
        10_000, parse_positive_int, "most files in one micro-batch"
    )
    database_connections: int = _setting(
        8, parse_positive_int, "parallel connections per table"
    )
    database_schema: str | None = _setting(
        None, parse_sql_identifier, "schema of the published tables"
    )
    database_url: str | None = _setting(
        None, str, "JDBC URL to publish to", secret=True
    )
    database_user: str | None = _setting(None, str, "database account", secret=True)
    database_password: str | None = _setting(
        None, str, "database password", secret=True
    )
    database_options: tuple[tuple[str, str], ...] = _setting(
        (),
        parse_options,
        "more JDBC options, such as truncate=true;batchsize=5000",
        secret=True,
    )
    mask_salt: str = _setting(
        DEFAULT_SALT, str, "salt of the stand-in addresses", secret=True
    )

    @classmethod
    def of(cls, spark: SparkSession) -> "Settings":
        """Return the effective settings for a session."""
        return cls.parse(lambda name: get_raw_setting(spark, name))

    @classmethod
    def parse(cls, get_raw_value: Callable[[str], str | None]) -> "Settings":
        """Parse each setting from ``get_raw_value(name)``, using the default if it returns None."""
        values = {}
        for setting in fields(cls):
            raw_value = get_raw_value(setting.name)
            if raw_value is not None:
                try:
                    values[setting.name] = setting.metadata["parse"](raw_value)
                except ValueError as error:
                    raise SettingError(f"setting {setting.name}: {error}") from error
        return cls(**values)
