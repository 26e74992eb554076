"""Merge-on-read tables with one row per key, where each commit writes only the changed rows.

Each commit adds a directory of upserted rows and tombstones; readers take the latest version of
each key. Compaction is tiered: by default, every 16th commit is merged with the previous 15, every
256th with the previous 255, and so on. A row is therefore rewritten at most once per level, and a
reader opens at most 15 directories per level.

A commit becomes visible once its name is recorded in the commit log, after its directory is fully
written, and it never writes to an active directory. The table is therefore always consistent, and
an interrupted write loses no data. Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientlens import files
from clientlens.errors import SettingError
from clientlens.operators.joins import broadcast_if_small, union_by_name
from clientlens.sinks.stored_table import Layout
from clientlens.workspace import checkpoint_dataframe

# Commit markers per log directory. Paging keeps batches from slowing down as the log grows.
NOTES_PER_PAGE = 16


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table. The key columns must determine each row's partition in ``layout``."""

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    layout: Layout
    compact_every: int = 16

    def recent_changes(self) -> dict[int, str]:
        """Return commit names by version for at least the last ``NOTES_PER_PAGE`` commits."""
        for layout in files.list_directory(self.spark, f"{self.path}/_applied"):
            if layout != self._format:
                raise SettingError(
                    f"{self.path} is laid out by {layout}, not {self._format}"
                )
        pages = sorted(files.list_directory(self.spark, self._applied), key=int)[-2:]
        markers = (
            m
            for page in pages
            for m in files.list_directory(self.spark, f"{self._applied}/{page}")
        )
        return {
            int(version): name
            for version, _, name in (marker.partition("-") for marker in markers)
        }

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``keys_df``."""
        df = self.versions(keys_df)
        if len(self._folders(max(self.recent_changes(), default=0))) > 1:
            df = self._newest(df)
        return df.filter(~F.col("_removed")).drop("_version", "_removed")

    def versions(
        self, keys_df: DataFrame | None = None, only: Column | None = None
    ) -> DataFrame:
        """Read all stored row versions, optionally filtered by ``keys_df`` and the predicate ``only``."""
        schema = f"{self.schema}, _version int, _removed boolean"
        partition_column = self.layout.name
        reader = self.spark.read.schema(
            f"{schema}, {partition_column} {self.layout.kind}"
        )
        active_dirs = self._folders(max(self.recent_changes(), default=0))
        if not active_dirs:
            return self.spark.createDataFrame([], schema).limit(0)
        df = union_by_name(map(reader.parquet, active_dirs))
        if only is not None:
            df = df.filter(only)
        if keys_df is not None:
            distinct_keys = broadcast_if_small(keys_df.distinct())
            df = df.filter(
                F.col(partition_column).isin(self.layout.partitions_of(distinct_keys))
            )
            df = df.join(distinct_keys, keys_df.columns, "left_semi").select(
                *df.columns
            )
        return df.drop(partition_column)

    def change(self, name: str, build_changes: Callable[[], DataFrame]) -> None:
        """Commit the rows from ``build_changes``, unless a recent commit has the same name.

        Rows are upserted by key, or deleted where ``_removed`` is true. ``build_changes`` may read
        this table.
        """
        commits = self.recent_changes()
        if name in commits.values():
            return
        version = max(commits, default=0) + 1
        changes_df = build_changes()
        is_removed = (
            F.col("_removed") if "_removed" in changes_df.columns else F.lit(False)
        )
        changes_df = changes_df.withColumns(
            {"_version": F.lit(version), "_removed": is_removed}
        )
        *retained_dirs, output_dir = self._folders(version)
        if dirs_to_compact := self._folders(version - 1)[len(retained_dirs) :]:
            reader = self.spark.read.schema(changes_df.schema).option(
                "recursiveFileLookup", True
            )
            changes_df = self._newest(
                changes_df.unionByName(reader.parquet(*dirs_to_compact))
            )
        if not retained_dirs:
            changes_df = changes_df.filter(~F.col("_removed"))
        self.layout.write(changes_df, output_dir, replace_all=True, sort_by=self.keys)
        files.touch(
            self.spark, f"{self._applied}/{version // NOTES_PER_PAGE}/{version}-{name}"
        )

    def upsert(
        self,
        name: str,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Merge existing and incoming rows with ``merge_fn`` and commit the result via ``change``."""

        def build_changes() -> DataFrame:
            source_df = (
                checkpoint_dataframe(updates_df)
                if self.recent_changes()
                else updates_df
            )
            return merge_fn(self.read(source_df.select(*self.keys)), source_df)

        self.change(name, build_changes)

    def replacing(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Return the minimal upserts and tombstones that replace the stored rows ``old`` with ``new``."""
        combined_df = union_by_name(
            [
                old.withColumn("_removed", F.lit(True)),
                new.withColumn("_removed", F.lit(False)),
            ]
        )
        key_window = Window.partitionBy(*self.keys).orderBy("_removed")
        values = F.struct(*old.columns)
        is_change = F.lag(values).over(key_window).isNull() & ~values.eqNullSafe(
            F.lead(values).over(key_window)
        )
        return (
            combined_df.withColumn("_is_change", is_change)
            .filter("_is_change")
            .drop("_is_change")
        )

    @property
    def _format(self) -> str:
        return f"{self.layout.name}_in_{self.compact_every}_versions"

    @property
    def _applied(self) -> str:
        return f"{self.path}/_applied/{self._format}"

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        )
        return (
            versions_df.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )

    def _folders(self, commit_count: int, level: int = 0) -> list[str]:
        """Return the active data directories after ``commit_count`` commits, oldest first."""
        if not commit_count:
            return []
        compaction_count, dir_count = divmod(commit_count, self.compact_every)
        level_dirs = [
            f"{self.path}/level-{level}-{index}" for index in range(dir_count)
        ]
        return self._folders(compaction_count, level + 1) + level_dirs
