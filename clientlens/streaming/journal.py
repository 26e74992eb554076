"""A journal of all rows received from a stream, partitioned by event month.

Exact distinct counts cannot be updated from the counts alone, so they are recomputed from the
journal for the keys and months that a batch affects. Files in other month partitions are never
listed, so batches do not slow down as the journal grows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clientlens import files
from clientlens.functions.dates import utc_month

MONTH_PARTITION_PREFIX = "month="


@dataclass(frozen=True)
class Journal:
    spark: SparkSession
    path: str
    schema: StructType
    happened_at: Column

    def record(self, batch_df: DataFrame, change_id: str) -> None:
        """Write a batch idempotently, overwriting any previous attempt."""
        df = batch_df.withColumns(
            {"month": utc_month(self.happened_at), "batch": F.lit(change_id)}
        )
        writer = df.hint("rebalance", "month").write.partitionBy("month", "batch")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def read(self, month_filter: Callable[[date], bool]) -> DataFrame:
        """Read the UTC month partitions whose month-end date satisfies ``month_filter``."""
        paths = [
            f"{self.path}/{name}"
            for name in files.list_directory(self.spark, self.path)
            if name.startswith(MONTH_PARTITION_PREFIX)
            and month_filter(
                date.fromisoformat(name.removeprefix(MONTH_PARTITION_PREFIX))
            )
        ]
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
