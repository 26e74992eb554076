"""Helpers for running NumPy code in Spark tasks on blocks of rows with a bounded byte size."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import clientlens
from clientlens import files
from clientlens.llm.vectors import lengths_to_bounds, run_bounds
from clientlens.workspace import generate_run_path

BLOCK_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]


@cache
def _ship_library(context: SparkContext) -> None:
    """Ship this package so that executors can import it even if only the driver has it."""
    package_dir = Path(clientlens.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{generate_run_path(spark)}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(files.qualify_path(spark, path))


def release_free_memory() -> None:
    """Release unused memory held by the Arrow pool and the C allocator to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def block_slices(
    values: pa.Array, block_bytes: int = BLOCK_BYTES, row_bytes: int = 16
) -> list:
    """Return slices that split a string array into blocks of about ``block_bytes``.

    Each value counts as its length plus ``row_bytes`` of overhead. Values are never split, so a
    block exceeds the target size by at most its last value.
    """
    sizes = pc.binary_length(values).fill_null(0).to_numpy() + row_bytes
    bounds = run_bounds(lengths_to_bounds(sizes)[:-1] // block_bytes)
    return [slice(start, end) for start, end in pairwise(bounds.tolist())]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES
) -> Batches:
    """Split batches so that each holds about ``block_bytes`` bytes of ``column``."""
    for batch in batches:
        for row_slice in block_slices(batch[column], block_bytes):
            yield batch[row_slice]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _ship_library(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[Batches], Batches],
    schema: str,
    *sort_cols: str,
    n_groups: int | None = None,
) -> DataFrame:
    """Stream the rows of each group through ``func``. The keys must be non-null integers.

    If the first key ranges from 0 to ``n_groups - 1``, each group runs in its own task.
    """

    def split_by_key(batches: Batches) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(run_bounds(*columns).tolist()):
                yield [column[start] for column in columns], batch[start:end]

    def apply_per_group(batches: Batches) -> Batches:
        for _, group in groupby(split_by_key(batches), itemgetter(0)):
            yield from func(map(itemgetter(1), group))

    partition_id = F.col(keys[0]).cast("int")
    partitioned_df = (
        df.repartitionById(n_groups, partition_id)
        if n_groups
        else df.repartition(*keys)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*keys, *sort_cols)
    return map_batches(
        sorted_df, lambda batches: _coalesce_batches(apply_per_group(batches)), schema
    )


def _coalesce_batches(batches: Batches, max_batches: int = 1024) -> Batches:
    """Concatenate small batches, since each batch requires a message to the JVM."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= BLOCK_BYTES or len(pending) >= max_batches:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def map_text_column(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text_col: Column | str,
    row_bytes: int = 16,
) -> Column:
    """Apply ``func`` to a text column in size-bounded blocks, using an Arrow UDF."""
    _ship_library(SparkSession.active().sparkContext)

    def apply_per_block(texts: pa.Array) -> pa.Array:
        slices = block_slices(texts, row_bytes=row_bytes)
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in slices])

    # Mark as nondeterministic so the optimizer does not evaluate it in both filter and projection.
    return F.arrow_udf(apply_per_block, result_type).asNondeterministic()(text_col)
