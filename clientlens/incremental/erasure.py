"""Erase expired clients from the tables in a directory and reconcile the row counts.

Expired clients can no longer be identified once deletion starts, so the plan is persisted first:
the clients, their triggers and the expected row counts per table. For each table and each of its
previous versions, the retained rows are staged, the original is truncated and the staged files are
moved in. Each step writes a completion marker so that an interrupted run can resume. The planned
client and trigger lists and the staged copies are cleared by the end of the run.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens import files
from clientlens.errors import LoadError
from clientlens.operators.joins import MAX_BROADCAST_ROWS, union_by_name
from clientlens.operators.periods import start_of_last_months
from clientlens.operators.revenue import filter_attributable
from clientlens.session import run_concurrently
from clientlens.sinks.destinations import ParquetDestination
from clientlens.sinks.table_names import ERASURE_REPORT

# The only table that references clients indirectly, through their triggers.
DETAILS_TABLE = "trigger_details"

# Number of bits set per key within one 64-bit word of the Bloom filter.
BITS_PER_KEY = 4


def find_expired_clients(revenue: DataFrame, months: int) -> DataFrame:
    """Return clients that have dated revenue, but none in the table's last calendar ``months``."""
    last_seen_df = (
        filter_attributable(revenue)
        .groupBy("client_id")
        .agg(F.max("reporting_date").alias("day"))
    )
    return last_seen_df.filter(
        F.col("day") < start_of_last_months(revenue, months)
    ).select("client_id")


def _split_by_bloom_filter(
    df: DataFrame, key: str, expired_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches on ``_due`` and definite non-matches without shuffling it.

    Uses a Bloom filter that is small enough to broadcast regardless of the number of expired keys.
    """

    def word_index(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(MAX_BROADCAST_ROWS))

    def bitmask(column: str) -> Column:
        positions = (
            F.pmod(F.hash(column, F.lit(i)), F.lit(64)) for i in range(BITS_PER_KEY)
        )
        masks = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in positions
        )
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

    bloom_df = expired_keys_df.groupBy(word_index("_due").alias("_word")).agg(
        F.bit_or(bitmask("_due")).alias("_bits")
    )
    joined_df = df.join(
        F.broadcast(bloom_df), word_index(key) == F.col("_word"), "left"
    )
    might_match = F.col("_bits").bitwiseAND(bitmask(key)).eqNullSafe(bitmask(key))
    return tuple(
        joined_df.filter(predicate).drop(*bloom_df.columns)
        for predicate in (might_match, ~might_match)
    )


@dataclass(frozen=True)
class ClientErasure:
    """Resumable erasure of expired clients.

    ``client_columns`` maps each table except ``DETAILS_TABLE`` to its client ID column.
    """

    spark: SparkSession
    store: ParquetDestination
    client_columns: Mapping[str, str]

    def is_under_way(self) -> bool:
        return files.exists(self.spark, f"{self._work}/_done/plan")

    def run(self, months: int) -> DataFrame:
        """Start or resume the erasure.

        Returns per-table counts of erased rows, erased clients and retained rows.
        """
        tables = [*self.client_columns, DETAILS_TABLE]
        self._once("plan", lambda: self._plan(tables, months))
        run_concurrently(self.spark, self._erase, tables)
        self._once(
            "report",
            lambda: self.store.overwrite(ERASURE_REPORT, self._verified(tables)),
        )
        for name in ("clients", "triggers"):
            self._write(self.spark.range(0), f"{self._work}/{name}")
        files.touch(self.spark, f"{self._work}/_done/all")
        return self.store.read(self.spark, ERASURE_REPORT)

    @cached_property
    def _work(self) -> str:
        """Working directory of the interrupted run, or of the next run if there is none."""
        root = self.store.path("_erasures")
        last_run_id = max(map(int, files.list_directory(self.spark, root)), default=1)
        return f"{root}/{last_run_id + files.exists(self.spark, f'{root}/{last_run_id}/_done/all')}"

    def _once(self, step: str, action: Callable[[], object]) -> None:
        if not files.exists(self.spark, f"{self._work}/_done/{step}"):
            action()
            files.touch(self.spark, f"{self._work}/_done/{step}")

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.mode("overwrite").parquet(path)

    def _marked(self, table: str, path: str | None = None) -> DataFrame:
        """Read the table and add a ``_due`` column, which is null for rows to retain."""
        df = self.spark.read.parquet(path or self.store.path(table))
        keys_dir, key = (
            ("triggers", "trigger_id")
            if table == DETAILS_TABLE
            else ("clients", "client_id")
        )
        expired_keys_df = self.spark.read.parquet(f"{self._work}/{keys_dir}").toDF(
            "_due"
        )
        join_key = key if key in df.columns else self.client_columns[table]
        join_condition = F.col(join_key) == F.col("_due")
        if expired_keys_df.count() <= MAX_BROADCAST_ROWS:
            return df.join(F.broadcast(expired_keys_df), join_condition, "left")
        # Equal keys of different types hash differently, so the Bloom filter cannot be used.
        if df.select(join_key).schema[0].dataType != expired_keys_df.schema[0].dataType:
            return df.join(expired_keys_df, join_condition, "left")
        candidates_df, unmatched_df = _split_by_bloom_filter(
            df, join_key, expired_keys_df
        )
        return union_by_name(
            [candidates_df.join(expired_keys_df, join_condition, "left"), unmatched_df]
        )

    def _counted(self, tables: list[str]) -> DataFrame:
        def count_rows(table: str) -> DataFrame:
            client_count = F.when(
                F.lit(table != DETAILS_TABLE), F.count_distinct("_due")
            )
            return self._marked(table).agg(
                F.lit(table).alias("table_name"),
                F.count("_due").alias("rows_erased"),
                F.count_if(F.col("_due").isNull()).alias("rows_kept"),
                client_count.alias("clients_erased"),
            )

        return union_by_name(run_concurrently(self.spark, count_rows, tables))

    def _plan(self, tables: list[str], months: int) -> None:
        expired_clients_df = find_expired_clients(
            self.store.read(self.spark, "client_revenue"), months
        )
        self._write(expired_clients_df, f"{self._work}/clients")
        client_triggers_df = self._marked("trigger_data").filter(
            F.col("_due").isNotNull()
        )
        self._write(
            client_triggers_df.select("trigger_id").distinct(), f"{self._work}/triggers"
        )
        self._write(self._counted(tables), f"{self._work}/counts")

    def _erase(self, table: str) -> None:
        for path in [
            self.store.path(table),
            *self.store.former_versions(self.spark, table),
        ]:
            self._rewrite(table, path)
        if files.exists(self.spark, self.store.staging(table)):
            self._write(self.spark.range(0), self.store.staging(table))

    def _rewrite(self, table: str, path: str) -> None:
        dir_name = path.rpartition("/")[2]
        staging_path = f"{self._work}/kept/{dir_name}"

        def stage_retained_rows() -> None:
            self._write(
                self._marked(table, path).filter(F.col("_due").isNull()).drop("_due"),
                staging_path,
            )

        def truncate_target() -> None:
            self._write(self.spark.read.parquet(staging_path).limit(0), path)

        def commit_staged_files() -> None:
            self._once(f"emptied-{dir_name}", truncate_target)
            for file in files.list_directory(self.spark, staging_path):
                if not file.startswith(("_", ".")):
                    files.rename(self.spark, f"{staging_path}/{file}", f"{path}/{file}")

        self._once(f"copied-{dir_name}", stage_retained_rows)
        self._once(f"written-{dir_name}", commit_staged_files)
        self._write(self.spark.range(0), staging_path)

    def _verified(self, tables: list[str]) -> DataFrame:
        """Verify each table against the plan and return the planned counts.

        A table must have the expected number of retained rows and no rows left to erase.
        """
        planned_df = self.spark.read.parquet(f"{self._work}/counts")
        expected_counts = {
            row.table_name: row.rows_kept for row in planned_df.collect()
        }
        for table, expired_count, retained_count, _ in self._counted(tables).collect():
            if (expired_count, retained_count) != (0, expected_counts[table]):
                raise LoadError(
                    f"{table} holds {expired_count} due and {retained_count} of {expected_counts[table]} other rows"
                )
        return planned_df
