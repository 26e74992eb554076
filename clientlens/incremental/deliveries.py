"""Detect input rows that have not yet been merged into a stored table.

Each batch name encodes the load progress: a watermark (the latest arrival time in microseconds) and
a fingerprint of the files with rows up to that watermark. Rows after the watermark are pending. A
fingerprint mismatch means a row was resent with its original timestamp, updated or deleted. The
full input is then returned as a correction batch to reconcile against the table. This check reads
only one column.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import xor

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from clientlens.functions.dates import last_micros_before, utc_month
from clientlens.functions.numbers import sum_or_zero, to_wide_decimal
from clientlens.operators.joins import union_by_name
from clientlens.sources.schemas import CLIENT_DATE_KEY

_BATCH_NAME_PATTERN = re.compile(r"(\d+)-until-(-?\d+)-files-(-?\d+)")


@dataclass(frozen=True, order=True)
class Progress:
    number: int
    until: int
    files: int

    @classmethod
    def after(cls, batch_names: Iterable[str]) -> "Progress | None":
        matches = filter(None, map(_BATCH_NAME_PATTERN.fullmatch, batch_names))
        return max((cls(*map(int, match.groups())) for match in matches), default=None)

    @property
    def name(self) -> str:
        return f"{self.number}-until-{self.until}-files-{self.files}"


@dataclass(frozen=True)
class IncrementalBatch:
    """A named batch of new rows or, for a correction, the full input to reconcile against."""

    name: str
    rows: DataFrame
    is_correction: bool = False


def _has_arrived(arrival_time: Column, progress: Progress | None) -> Column:
    if progress is None:
        return F.lit(False)
    return arrival_time.isNull() | (
        arrival_time <= F.timestamp_micros(F.lit(progress.until))
    )


def _summarize_batches(df: DataFrame, arrival_time: Column, lot: Column) -> list[Row]:
    """Return one summary per batch key (``lot``), sorted by watermark (``until``).

    ``files`` is a fingerprint of the files whose earliest rows belong to the batch.
    """
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("name", "size", "modification_time")
    )
    watermark = F.col("until")
    is_first_in_file = watermark == F.min(watermark).over(Window.partitionBy("file"))
    summary_df = (
        df.groupBy(F.xxhash64(*metadata_cols).alias("file"), lot.alias("lot"))
        .agg(F.coalesce(F.unix_micros(F.max(arrival_time)), F.lit(0)).alias("until"))
        .withColumn("begun", F.when(is_first_in_file, F.col("file")).otherwise(0))
        .groupBy("lot")
        .agg(F.max(watermark).alias("until"), F.bit_xor("begun").alias("files"))
    )
    return sorted(summary_df.collect(), key=lambda summary: summary.until)


def get_pending_batches(
    applied_batches: Sequence[str], df: DataFrame, arrival_time: Column, lot: Column
) -> list[IncrementalBatch]:
    """Return the unmerged rows as one batch per ``lot`` value, ordered by ``arrival_time``.

    ``df`` must be read directly from files. Null arrival times are treated as the earliest.
    """
    progress = Progress.after(applied_batches)
    # Rows that were already merged get a null batch key.
    summaries = _summarize_batches(
        df, arrival_time, F.when(~_has_arrived(arrival_time, progress), F.struct(lot))
    )
    last_batch_number = progress.number if progress else 0
    fingerprint = 0
    merged_fingerprint = next(
        (summary.files for summary in summaries if summary.lot is None), 0
    )
    if applied_batches and (progress is None or progress.files != merged_fingerprint):
        watermark = max((summary.until for summary in summaries), default=0)
        full_fingerprint = reduce(xor, (summary.files for summary in summaries), 0)
        return [
            IncrementalBatch(
                Progress(last_batch_number + 1, watermark, full_fingerprint).name,
                df,
                is_correction=True,
            )
        ]

    batches = []
    for summary in summaries:
        fingerprint ^= summary.files
        if summary.lot is not None:
            previous = progress
            progress = Progress(
                last_batch_number + len(batches) + 1, summary.until, fingerprint
            )
            is_new = _has_arrived(arrival_time, progress) & ~_has_arrived(
                arrival_time, previous
            )
            batches.append(IncrementalBatch(progress.name, df.filter(is_new)))
    return batches


def is_initial_load(cutoff: date) -> Column:
    """Match revenue rows whose ``loaded_at`` is before the cutoff or null."""
    return F.coalesce(
        F.unix_micros("loaded_at") <= last_micros_before(cutoff), F.lit(True)
    )


def get_pending_revenue_batches(
    applied_batches: Sequence[str], revenue: DataFrame, cutoff: date, monthly: bool
) -> list[IncrementalBatch]:
    """Return any pending initial load, then later rows as one batch or one per UTC load month."""
    loaded_at = F.col("loaded_at")
    batch_key = F.when(
        ~is_initial_load(cutoff), utc_month(loaded_at) if monthly else F.lit(cutoff)
    )
    return get_pending_batches(applied_batches, revenue, loaded_at, batch_key)


def find_mismatched_months(
    stored_df: DataFrame, source_df: DataFrame, measures: Sequence[str]
) -> dict[date, bool]:
    """Map each month whose source and stored totals differ to whether it has any source rows.

    Measures are weighted by a hash of client and date, so the checksum also detects amounts that
    moved between keys. Only the monthly sums are shuffled.
    """
    weight = F.shiftrightunsigned(F.xxhash64(*CLIENT_DATE_KEY), 32) + 1
    signed_df = union_by_name(
        [
            stored_df.withColumn("sign", F.lit(-1)),
            source_df.withColumn("sign", F.lit(1)),
        ]
    )
    checksum_diffs = (
        sum_or_zero(to_wide_decimal(name) * (weight * F.col("sign")))
        for name in measures
    )
    monthly_df = signed_df.groupBy(F.last_day("reporting_date")).agg(
        F.max("sign") > 0, *checksum_diffs
    )
    return {
        month: has_rows
        for month, has_rows, *diffs in monthly_df.collect()
        if any(diffs)
    }
