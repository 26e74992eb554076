"""Shared job context: settings, inputs and output destinations."""

import logging
from collections.abc import Callable, Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from clientlens.operators.churn import get_current_client_history, valid_scores
from clientlens.operators.revenue import compute_daily_totals
from clientlens.operators.segments import get_behavioral_segments
from clientlens.session import run_concurrently
from clientlens.settings import Settings, get_raw_setting, resolve_column_name
from clientlens.sinks.destinations import (
    JdbcDestination,
    Destination,
    ParquetDestination,
)
from clientlens.sources.inputs import Inputs
from clientlens.sources.schemas import SCHEMAS
from clientlens.workspace import generate_run_path

log = logging.getLogger(__name__)


def location_setting(table: str) -> str:
    """Return the name of the setting that overrides an input table's default location."""
    return f"{table}_location"


class Job:
    """Context for one job run. ``job["client_revenue"]`` reads an input and validates its schema.

    ``overrides`` holds raw string settings for this run that take precedence over the session's.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None,
        overrides: Mapping[str, str] | None = None,
    ) -> None:
        def resolve_setting(name: str) -> str | None:
            return (overrides or {}).get(name) or get_raw_setting(spark, name)

        self.spark = spark
        self.settings = Settings.parse(resolve_setting)
        locations = {
            table: resolve_setting(location_setting(table)) for table in SCHEMAS
        }
        self.inputs = Inputs(
            spark,
            data_dir,
            {table: path for table, path in locations.items() if path},
            self.settings.input_columns,
            self.settings.cast_inputs,
        )

    def __getitem__(self, table: str) -> DataFrame:
        return self.inputs[table]

    def stream(self, table: str) -> DataFrame:
        return self.inputs.stream(table, self.settings.files_per_batch)

    def revenue_totals(self) -> DataFrame:
        """Return total revenue per client and date."""
        return compute_daily_totals(self["client_revenue"])

    def timeline_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return valuations, business segments and the configured run's behavioral segments."""
        behavioral = get_behavioral_segments(
            self["segmentation_score"], self.settings.seg_score_id
        )
        return self["clv_projection"], self["client_business_segment"], behavioral

    def valid_scores(self) -> DataFrame:
        """Return the valid churn scores for the configured sample and model."""
        return valid_scores(
            self["scored_data"], self.settings.sample_id, self.settings.model_id
        )

    def churn_history(self) -> DataFrame:
        """Return current clients' churn history for the configured sample and model."""
        return get_current_client_history(
            self["scored_data"], self.settings.sample_id, self.settings.model_id
        )

    @cached_property
    def folder(self) -> ParquetDestination:
        """The configured output folder, defaulting to a new one in the cluster's shared folder."""
        if self.settings.output:
            return ParquetDestination(self.settings.output)
        root = generate_run_path(self.spark)
        log.info("no output folder is set, so this run starts afresh in %s", root)
        return ParquetDestination(root)

    @cached_property
    def database(self) -> JdbcDestination | None:
        if self.settings.database_url is None:
            return None
        return JdbcDestination(
            url=self.settings.database_url,
            user=self.settings.database_user,
            password=self.settings.database_password,
            schema=self.settings.database_schema,
            connections=self.settings.database_connections,
            options=dict(self.settings.database_options),
        )

    @cached_property
    def destination(self) -> Destination:
        """The destination for dashboard tables: the database if configured, else the folder."""
        return self.database or self.folder

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the destination table and return its stored contents."""
        return self.publish_all({table: df})[table]

    def publish_all(
        self, tables: Mapping[str, DataFrame], *extra_tasks: Callable[[], object]
    ) -> dict[str, DataFrame]:
        """Publish multiple tables and run any ``extra_tasks``, all concurrently."""
        destination = self.destination

        def overwrite_table(table: str) -> DataFrame:
            df = tables[table]
            column_mapping = self.settings.output_columns
            output_cols = [
                resolve_column_name(column_mapping, table, column)
                for column in df.columns
            ]
            stored = destination.overwrite(
                table, df.toDF(*output_cols) if column_mapping else df
            )
            log.info("replaced %s in %s", table, destination)
            return stored.toDF(*df.columns) if column_mapping else stored

        tasks = [*(partial(overwrite_table, table) for table in tables), *extra_tasks]
        return dict(
            zip(tables, run_concurrently(self.spark, lambda task: task(), tasks))
        )

    def published(self, table: str) -> DataFrame:
        """Read a published table and map its columns back to their internal names."""
        column_mapping = self.settings.output_columns
        df = self.destination.read(self.spark, table)
        internal_cols = {name.rpartition(".")[2] for name, _ in column_mapping}
        return df.withColumnsRenamed(
            {
                resolve_column_name(column_mapping, table, column): column
                for column in internal_cols
            }
        )
