"""Partitioned Parquet tables that apply each change exactly once, tracked by change ID.

A merge reads the same partitions that it overwrites, so a failure partway through would lose rows.
It therefore runs in three idempotent steps:

1. write the new contents of the affected partitions to ``_staged`` and record the change ID;
2. publish them to the table with Spark's dynamic partition overwrite;
3. write a commit marker for the change ID to ``_applied``.

The table remains readable as plain Parquet. Concurrent writers are not supported, and a reader
during step 2 may see a mix of old and new partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens import files
from clientlens.errors import SettingError
from clientlens.workspace import checkpoint_dataframe

# Marker written at the very end of the initial write. A table without it is recreated.
CREATED = "created"


@dataclass(frozen=True)
class Layout:
    """A partitioning scheme. The partition count is bounded by the number of months or buckets."""

    name: str
    kind: str
    value: Column

    @classmethod
    def by_month(cls, name: str, date_col: Column | str) -> "Layout":
        return cls(name, "date", F.last_day(date_col))

    @classmethod
    def by_client(cls, num_buckets: int) -> "Layout":
        bucket = F.pmod(F.xxhash64("client_id"), F.lit(num_buckets)).cast("int")
        return cls(f"bucket_of_{num_buckets}", "int", bucket)

    def partitions_of(self, df: DataFrame) -> list:
        return [row[0] for row in df.select(self.value).distinct().collect()]

    def write(
        self,
        df: DataFrame,
        path: str,
        replace_all: bool = False,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if ``replace_all`` is set.

        Rebalancing writes a small partition as one file and splits a large one across tasks.
        """
        output_df = df.withColumn(self.name, self.value).hint("rebalance", self.name)
        output_df = output_df.sortWithinPartitions(self.name, *sort_by)
        overwrite_mode = "static" if replace_all else "dynamic"
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(self.name).parquet(path)


@dataclass(frozen=True)
class StoredTable:
    spark: SparkSession
    path: str
    schema: str
    layout: Layout

    def read(self, partitions_of: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions that ``partitions_of`` maps to."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema).limit(0)
        partition_col = self.layout.name
        reader = self.spark.read.schema(
            f"{self.schema}, {partition_col} {self.layout.kind}"
        )
        df = reader.parquet(self.path)
        if partitions_of is not None:
            df = df.filter(
                F.col(partition_col).isin(self.layout.partitions_of(partitions_of))
            )
        return df.drop(partition_col)

    def exists(self) -> bool:
        """Return whether the initial write has completed."""
        for layout in files.list_directory(self.spark, f"{self.path}/_applied"):
            if layout != self.layout.name:
                raise SettingError(
                    f"{self.path} is laid out by {layout}, not {self.layout.name}"
                )
        return self._has(CREATED)

    def applied_changes(self) -> list[str]:
        """Publish any pending staged change, then return the IDs of all applied changes."""
        if not self.exists():
            return []
        self._publish_staged()
        return [
            name
            for name in files.list_directory(self.spark, self._applied)
            if name != CREATED
        ]

    def create(self, df: DataFrame, change_id: str = "start") -> None:
        """Create or overwrite the table with ``df``, discarding its change history."""
        self.layout.write(df, self.path, replace_all=True)
        self._note(change_id)
        self._note(CREATED)

    def merge(
        self,
        change_id: str,
        build_partitions: Callable[[], DataFrame],
        partitions_to_clear: Sequence = (),
    ) -> None:
        """Overwrite the partitions from ``build_partitions``, unless the change is already applied.

        ``build_partitions`` is called once the table is consistent, so it may read the table. It
        must return the full contents of those partitions. ``partitions_to_clear`` are truncated.
        """
        if not self.exists():
            self.create(build_partitions(), change_id)
            return
        self._publish_staged()
        if not self._has(change_id):
            build_partitions().write.mode("overwrite").parquet(self._staged)
            for value in partitions_to_clear:
                files.touch(self.spark, f"{self._staged}/_emptied/{value}")
            files.touch(self.spark, f"{self._staged}/_change/{change_id}")
            self._publish_staged()

    def upsert(
        self,
        change_id: str,
        build_updates: Callable[[], DataFrame],
        keys: Sequence[str],
    ) -> None:
        """Upsert rows by key with null-safe equality. The key must determine the partition."""

        def build_partitions() -> DataFrame:
            if not self.exists():
                return build_updates()
            updates_df = checkpoint_dataframe(build_updates())
            updated_keys_df = updates_df.select(F.struct(*keys).alias("_key"))
            stored_df = self.read(partitions_of=updates_df)
            keys_match = F.struct(*keys) == F.col("_key")
            return stored_df.join(updated_keys_df, keys_match, "left_anti").unionByName(
                updates_df
            )

        self.merge(change_id, build_partitions)

    @property
    def _staged(self) -> str:
        return f"{self.path}/_staged/rows"

    @property
    def _applied(self) -> str:
        return f"{self.path}/_applied/{self.layout.name}"

    def _has(self, change_id: str) -> bool:
        return files.exists(self.spark, f"{self._applied}/{change_id}")

    def _note(self, change_id: str) -> None:
        files.touch(self.spark, f"{self._applied}/{change_id}")

    def _publish_staged(self) -> None:
        for change_id in files.list_directory(self.spark, f"{self._staged}/_change"):
            if not self._has(change_id):
                staged_df = self.spark.read.schema(self.schema).parquet(self._staged)
                self.layout.write(staged_df, self.path)
                for value in files.list_directory(
                    self.spark, f"{self._staged}/_emptied"
                ):
                    partition_path = f"{self.path}/{self.layout.name}={value}"
                    staged_df.limit(0).write.mode("overwrite").parquet(partition_path)
                self._note(change_id)
