"""Batch and streaming readers for the Parquet inputs."""

import re
from collections.abc import Iterable, Mapping
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clientlens import files
from clientlens.errors import InputError
from clientlens.functions.dates import utc_day
from clientlens.session import run_concurrently
from clientlens.settings import resolve_column_name
from clientlens.sources.schemas import SCHEMAS, schema_ddl

# Spark's error condition for a directory that exists but contains no files.
NO_FILES_ERROR = "UNABLE_TO_INFER_SCHEMA"

# By default, a file stream ignores new files more than a week older than the latest one it has seen.
MAX_FILE_AGE = "36500d"

# Mapping a column to this name marks it as missing from the source, so it is read as null.
ABSENT_MARKER = "-"
FLOAT_TYPES = ("float", "double")


def _cast_to_declared_type(
    column: Column, source_type: str, target_type: str
) -> Column:
    """Cast a column to its declared type. An invalid cast fails the job; NaN becomes null.

    A vector holds the retention and churn probabilities, so a scalar score is its second element.
    """
    if source_type == "vector":
        probs = F.when(column.isNotNull(), vector_to_array(column))
        is_array = target_type == "array<double>"
        return (
            probs
            if is_array
            else _cast_to_declared_type(F.get(probs, 1), "double", target_type)
        )
    if source_type in FLOAT_TYPES:
        return F.when(~F.isnan(column), column).cast(target_type)
    if (source_type, target_type) == ("timestamp", "date"):
        return utc_day(column)
    return column if source_type == target_type else column.cast(target_type)


class Inputs:
    """Access to the input tables by name: ``inputs["client_revenue"]``.

    A table is read from the file or directory ``<data_dir>/<name>.parquet``, unless overridden in
    ``locations``. Spark silently reads missing columns as null, so one file per table is validated
    against the declared schema before the table is returned. Extra columns are allowed.

    ``column_mapping`` maps declared columns to their source names; see ``resolve_column_name``.
    Type mismatches are rejected unless ``cast`` is set, except that an ML vector is accepted for an
    array column.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None,
        locations: Mapping[str, str] | None = None,
        column_mapping: Iterable[tuple[str, str]] = (),
        cast: bool = False,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.locations = dict(locations or {})
        self.columns = tuple(column_mapping)
        self.cast = cast
        self._opened: dict[str, DataFrame] = {}

    def location(self, table: str) -> str:
        if table in self.locations:
            return self.locations[table].rstrip("/")
        if self.data_dir is None:
            raise InputError(f"{table}: no location is configured")
        return f"{str(self.data_dir).rstrip('/')}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        """Return the table with its declared schema. Files are listed once for consistent reads."""
        if table not in self._opened:
            self._open(table, every_file=False)
        return self._opened[table]

    def open_all(self, tables: Iterable[str] = SCHEMAS) -> None:
        """Validate every file and open the tables, or raise one error listing all failures."""

        def try_open(table: str) -> str | None:
            try:
                self._open(table, every_file=True)
            except InputError as error:
                return str(error)
            return None

        errors = [
            message
            for message in run_concurrently(self.spark, try_open, tables)
            if message
        ]
        if errors:
            raise InputError("; ".join(errors))

    def as_delivered(self, table: str, every_file: bool = True) -> DataFrame:
        """Read the raw table, merging the schemas of all files or inferring the schema from one."""
        try:
            return self.spark.read.parquet(self.location(table), mergeSchema=every_file)
        except AnalysisException as error:
            reason, cause = error.getCondition(), error
        except Py4JJavaError as error:
            reason, cause = error.java_exception.getMessage().splitlines()[0], error
        raise InputError(
            f"{table}: cannot read {self.location(table)} ({reason})"
        ) from cause

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Stream the table's existing and future files. The directory may initially be empty."""
        try:
            schema, projection = self._check_schema(table, every_file=False)
        except InputError as error:
            if NO_FILES_ERROR not in str(error):
                raise
            schema, projection = schema_ddl(table), SCHEMAS[table]
        path = self.location(table)
        if files.is_file(self.spark, path):
            # A file stream rejects a single-file path but accepts a glob matching only that file.
            path = re.sub(r"([^/]+)$", r"{\1}", path)
        reader = self.spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            .parquet(path)
            .select(*projection)
        )

    def nan_counts(self) -> DataFrame:
        """Count the NaNs that are read as null in each floating-point source column."""
        count_dfs = [
            self.spark.createDataFrame(
                [], "table_name string, column_name string, nans long"
            )
        ]
        for table, columns in SCHEMAS.items():
            df = self.as_delivered(table, every_file=False)
            source_cols = {
                resolve_column_name(self.columns, table, col).lower() for col in columns
            }
            count_exprs = [
                F.struct(F.lit(table), F.lit(name), F.count_if(F.isnan(f"`{name}`")))
                for name, dtype in df.dtypes
                if dtype in FLOAT_TYPES and name.lower() in source_cols
            ]
            if count_exprs:
                count_dfs.append(
                    df.agg(F.array(*count_exprs).alias("all")).select(F.inline("all"))
                )
        return reduce(lambda left, right: left.union(right), count_dfs)

    def create_views(self) -> None:
        """Register each input table as a temporary view of the same name."""
        self.open_all()
        for table in SCHEMAS:
            self[table].createOrReplaceTempView(table)

    def _open(self, table: str, every_file: bool) -> None:
        schema, projection = self._check_schema(table, every_file)
        df = self.spark.read.schema(schema).parquet(self.location(table))
        self._opened[table] = df.select(*projection)

    def _check_schema(
        self, table: str, every_file: bool
    ) -> tuple[StructType, list[Column | str]]:
        """Validate the source and return its read schema and a projection to declared columns."""
        fields = {
            field.name.lower(): field
            for field in self.as_delivered(table, every_file).schema
        }
        read_fields, projection, errors = {}, [], []
        for column, target_type in SCHEMAS[table].items():
            name = resolve_column_name(self.columns, table, column)
            field = fields.get(name.lower())
            source_type = field.dataType.simpleString() if field else "no such column"
            is_compatible = source_type == target_type or (
                source_type,
                target_type,
            ) == ("vector", "array<double>")
            if name == ABSENT_MARKER:
                projection.append(F.lit(None).cast(target_type).alias(column))
            elif is_compatible or (field and self.cast):
                read_fields[field.name] = field
                projection.append(
                    _cast_to_declared_type(
                        F.col(f"`{name}`"), source_type, target_type
                    ).alias(column)
                )
            else:
                errors.append(
                    f"{table}.{name}: expected {target_type}, found {source_type}"
                )
        if errors:
            raise InputError("; ".join(errors))
        return StructType(list(read_fields.values())), projection
