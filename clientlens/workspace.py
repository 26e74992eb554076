"""Checkpointing and caching helpers that tolerate executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clientlens.settings import get_raw_setting

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, else one under the output or the warehouse."""
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if checkpoint_dir is None:
        base_dir = get_raw_setting(spark, "output") or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
        checkpoint_dir = f"{base_dir.rstrip('/')}/clientlens-work"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def generate_run_path(spark: SparkSession) -> str:
    """Generate a unique path for a run under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/clientlens-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Materialise the DataFrame in the checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Like ``checkpoint_dataframe``, but delete this query's shuffle files once it finishes."""
    conf = df.sparkSession.conf
    original_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A query captures the setting on creation, so it can be restored before execution.
        query = df.select("*")
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, original_value)
    return checkpoint_dataframe(query)


@contextmanager
def persist_tables(*tables: DataFrame) -> Iterator[None]:
    """Cache tables within a ``with`` block. Lost partitions are recomputed from their lineage."""
    for table in tables:
        table.persist()
    try:
        yield
    finally:
        for table in tables:
            table.unpersist()
