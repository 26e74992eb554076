"""Detect and remove benchmark contamination in training documents.

Texts are tokenized into words: runs of digits, letters and non-ASCII characters, with A to Z
lowercased. A *window* is a word 13-gram of a benchmark item, or the whole item if it is shorter.
The window hashes are broadcast, each document n-gram is looked up in them, and every hit is
verified word by word, all in a single scan with no shuffle.

A large benchmark is broadcast in parts. An extra scan then prefilters the texts with a Bloom filter
of the windows, and all parts except the last are matched only against the resulting candidates.

Null and empty texts have no words and never match. Long texts are not truncated. Each document row
is evaluated independently, even if its id is null or duplicated. Duplicate item ids are listed
once; an item with a null id still matches but is not listed. An empty benchmark matches nothing.
Empty input produces empty output. Other columns are never read, regardless of their names.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientlens.llm.columns import wrap_rows, text_digest, unwrap_rows
from clientlens.llm.spans import merge_overlapping_spans, replace_spans
from clientlens.llm.tasks import map_text_column
from clientlens.llm.vectors import (
    GOLDEN_RATIO_64,
    to_list_array,
    lengths_to_bounds,
    mix64,
    element_positions,
    run_bounds,
)
from clientlens.llm.words import ALPHANUMERIC, Words
from clientlens.operators.joins import look_up, union_by_name
from clientlens.operators.ranking import with_running_totals
from clientlens.workspace import checkpoint_dataframe

WINDOW_WORDS = 13
MIN_HIT_SHARE = Fraction(1, 20)
# Bytes of benchmark text per broadcast.
PART_BYTES = 8 << 20
# The Bloom filter uses one byte per byte of benchmark text. Past this cap, false positives rise.
MAX_BLOOM_FILTER_BYTES = 128 << 20

_FILTER_BITS = 24
_BLOOM_NUM_HASHES = 8
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def _window_hashes(
    words: Words, lengths: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, yield the hash of the n-gram starting at each word, ignoring text bounds."""
    hashes = np.zeros(len(words.hashes) + 1, np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        hashes = (hashes[:-1] + words.hashes[length - 1 :]) * GOLDEN_RATIO_64
        if length in lengths:
            yield length, hashes


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _are_bits_set(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).view(bool)


@dataclass(frozen=True)
class _WindowIndex:
    """Distinct windows of one length, sorted by hash. ``item_bounds`` maps each to its ``items``."""

    hashes: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray


class WindowSet:
    """An index of benchmark windows that texts can be matched against."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_words: int) -> None:
        words = Words.of(texts, ALPHANUMERIC)
        tokens = np.array(words.spelled(np.arange(len(words.starts))), object)
        self.item_ids = item_ids
        self.word_ids, vocabulary = pd.factorize(tokens)
        self.vocabulary = pd.Index(vocabulary, object)
        self.windows: dict[int, _WindowIndex] = {}
        occupied = np.zeros(1 << _FILTER_BITS, bool)

        item_idx, position = element_positions(words.counts)
        window_lengths = np.minimum(words.counts, window_words)[item_idx]
        in_bounds = position + window_lengths <= words.counts[item_idx]
        for length, hashes in _window_hashes(words, np.unique(window_lengths).tolist()):
            starts = np.flatnonzero(in_bounds & (window_lengths == length))
            starts = starts[np.argsort(hashes[starts])]
            bounds = run_bounds(
                *(self.word_ids[starts + offset] for offset in range(length))
            )
            unique_starts = starts[bounds[:-1]]
            self.windows[length] = _WindowIndex(
                hashes[unique_starts], unique_starts, item_idx[starts], bounds
            )
            occupied[_filter_slots(hashes[unique_starts])] = True
        self.filter = np.packbits(occupied, bitorder="little")

    def _occurrences(
        self, words: Words
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each window length, yield the start positions and window indices of exact matches."""
        for length, hashes in _window_hashes(words, list(self.windows)):
            windows = self.windows[length]
            starts = np.flatnonzero(_are_bits_set(self.filter, _filter_slots(hashes)))
            starts = starts[
                starts + length
                <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
            ]
            first = np.searchsorted(windows.hashes, hashes[starts])
            hit_idx, collision_idx = element_positions(
                np.searchsorted(windows.hashes, hashes[starts], "right") - first
            )
            starts = starts[hit_idx]
            window_idx = first[hit_idx] + collision_idx

            offsets = np.arange(length)
            word_idx, inverse = np.unique(
                (starts[:, None] + offsets).ravel(), return_inverse=True
            )
            actual_ids = self.vocabulary.get_indexer(
                pd.Index(words.spelled(word_idx), object)
            )
            expected_ids = self.word_ids[windows.starts[window_idx][:, None] + offsets]
            is_match = (actual_ids[inverse].reshape(-1, length) == expected_ids).all(
                axis=1
            )
            yield length, starts[is_match], window_idx[is_match]

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count, runs of matched words, their spans and matched item ids."""
        words = Words.of(texts, ALPHANUMERIC)
        is_hit = np.zeros(len(words.starts), bool)
        items_by_text: list[set[int]] = [set() for _ in range(len(texts))]
        for length, match_starts, window_idx in self._occurrences(words):
            is_hit[match_starts[:, None] + np.arange(length)] = True
            windows, text_idx = (
                self.windows[length],
                np.searchsorted(words.bounds, match_starts, "right") - 1,
            )
            for row, window in set(zip(text_idx.tolist(), window_idx.tolist())):
                first, last = windows.item_bounds[window : window + 2]
                items_by_text[row].update(windows.items[first:last].tolist())

        hit_idx = np.flatnonzero(is_hit)
        text_idx = np.searchsorted(words.bounds, hit_idx, "right") - 1
        hit_bounds = run_bounds(text_idx, hit_idx - np.arange(len(hit_idx)))
        first, last, text_idx = (
            hit_idx[hit_bounds[:-1]],
            hit_idx[hit_bounds[1:] - 1],
            text_idx[hit_bounds[:-1]],
        )
        continuation_bytes = np.flatnonzero(words.data >> 6 == 2)

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

        def build_spans(
            starts: np.ndarray, ends: np.ndarray, base_offsets: np.ndarray
        ) -> pa.ListArray:
            fields = [
                pa.array(offsets - base_offsets, pa.int32())
                for offsets in (starts, ends)
            ]
            bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
            return to_list_array(
                pa.StructArray.from_arrays(fields, ["start", "end"]), bounds
            )

        matched_ids = self.item_ids.take(
            pa.array([i for items in items_by_text for i in items], pa.int64())
        )
        span_byte_offsets = (
            words.starts[first],
            words.ends[last],
            words.text_starts[text_idx],
        )
        fields = {
            "n_words": pa.array(words.counts),
            "word_runs": build_spans(first, last + 1, words.bounds[text_idx]),
            "spans": build_spans(*map(to_code_point_offsets, span_byte_offsets)),
            "item_ids": to_list_array(
                matched_ids, lengths_to_bounds([len(items) for items in items_by_text])
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class WindowBloomFilter:
    """A Bloom filter over multiple window sets that prefilters texts with no false negatives."""

    def __init__(self, n_bytes: int) -> None:
        self.bits = np.zeros(n_bytes, np.uint8)
        self.lengths: set[int] = set()

    def _slots(self, hashes: np.ndarray, seed: int) -> np.ndarray:
        return (mix64(hashes + np.uint64(seed)) % np.uint64(8 * len(self.bits))).view(
            np.int64
        )

    def add(self, window_set: WindowSet) -> None:
        self.lengths.update(window_set.windows)
        for windows in window_set.windows.values():
            for seed in range(_BLOOM_NUM_HASHES):
                slots = self._slots(windows.hashes, seed)
                np.bitwise_or.at(
                    self.bits, slots >> 3, (1 << (slots & 7)).astype(np.uint8)
                )

    def may_be_hit(self, texts: pa.Array) -> pa.BooleanArray:
        words = Words.of(texts, ALPHANUMERIC)
        is_candidate = np.zeros(len(texts), bool)
        for _, hashes in _window_hashes(words, list(self.lengths)):
            starts = np.arange(len(hashes))
            for seed in range(_BLOOM_NUM_HASHES):
                starts = starts[
                    _are_bits_set(self.bits, self._slots(hashes[starts], seed))
                ]
            is_candidate[np.searchsorted(words.bounds, starts, "right") - 1] = True
        return pa.array(is_candidate)


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Split the benchmark into parts whose text exceeds ``part_bytes`` by less than one item."""
    items_df = benchmark.select("item_id", "text").where(F.col("text") != "").distinct()
    sort_key = F.xxhash64("item_id", "text")
    sizes = {"bytes": F.octet_length("text").cast("bigint")}
    offsets_df = checkpoint_dataframe(
        with_running_totals(items_df, sizes, [sort_key], F.shiftright(sort_key, 52))
    )
    offsets_df = offsets_df.withColumn(
        "part", F.floor(F.col("bytes_before") / part_bytes)
    )
    max_part = offsets_df.agg(F.max("part")).first()[0] or 0
    return [
        offsets_df.where(F.col("part") == n).select("item_id", "text")
        for n in range(max_part + 1)
    ]


def _build_window_set(part: DataFrame, window_words: int) -> WindowSet:
    item_ids, texts = (column.combine_chunks() for column in part.toArrow().columns)
    return WindowSet(item_ids, texts, window_words)


def _broadcast_window_set(part: DataFrame, window_words: int) -> Broadcast:
    return part.sparkSession.sparkContext.broadcast(
        _build_window_set(part, window_words)
    )


def _prefilter_documents(
    docs: DataFrame, parts: list[DataFrame], window_words: int, part_bytes: int
) -> DataFrame:
    """Checkpoint and return the ``text`` of documents that may match a window in any part."""
    bloom_filter = WindowBloomFilter(
        min(len(parts) * part_bytes, MAX_BLOOM_FILTER_BYTES)
    )
    for part in parts:
        bloom_filter.add(_build_window_set(part, window_words))
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)
    is_candidate = map_text_column(
        lambda texts: broadcast_filter.value.may_be_hit(texts), "boolean", "text"
    )
    candidates_df = checkpoint_dataframe(docs.select("text").where(is_candidate))
    broadcast_filter.unpersist()
    return candidates_df


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, part_bytes: int
) -> DataFrame:
    """Return each ``row`` with its ``hits``. Parts before the last checkpoint only their hits."""
    parts = _split_benchmark(benchmark, part_bytes)
    ids_schema = f"array<{parts[0].schema['item_id'].dataType.simpleString()}>"
    hits_schema = f"struct<n_words: bigint, word_runs: {_SPANS_SCHEMA}, spans: {_SPANS_SCHEMA}, item_ids: {ids_schema}>"

    def find_hits(broadcast_windows: Broadcast) -> Column:
        return map_text_column(
            lambda texts: broadcast_windows.value.scan(texts), hits_schema, "text"
        ).alias("hits")

    def checkpoint_hits(part: DataFrame) -> DataFrame:
        broadcast_windows = _broadcast_window_set(part, window_words)
        scanned_df = candidates_df.select(
            text_digest().alias("digest"), find_hits(broadcast_windows)
        )
        hits_df = checkpoint_dataframe(
            scanned_df.where(F.size("hits.spans") > 0).dropDuplicates(["digest"])
        )
        broadcast_windows.unpersist()
        return hits_df

    last_part_hits = find_hits(_broadcast_window_set(parts[-1], window_words))
    df = wrap_rows(docs, text_digest().alias("digest"), last_part_hits)
    if len(parts) == 1:
        return df
    candidates_df = _prefilter_documents(docs, parts[:-1], window_words, part_bytes)
    hits_by_digest = union_by_name(map(checkpoint_hits, parts[:-1])).groupBy("digest")
    merged_hits = F.col("hits")
    for name in ("word_runs", "spans", "item_ids"):
        earlier_values = F.coalesce(F.flatten(f"more.{name}"), F.array())
        merged_hits = merged_hits.withField(
            name, F.concat(f"hits.{name}", earlier_values)
        )
    df = look_up(
        df, hits_by_digest.agg(F.collect_list("hits").alias("more")), ["digest"]
    )
    return df.withColumn("hits", merged_hits)


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_share: Fraction,
    part_bytes: int,
) -> DataFrame:
    hits_df = _with_hits(docs, benchmark, window_words, part_bytes)
    zero = F.lit(0).cast("bigint")
    n_hit = F.col("n_hit")
    hit_word_count = F.aggregate(
        merge_overlapping_spans(F.col("hits.word_runs")),
        zero,
        lambda acc, run: acc + run.end - run.start,
    )
    meets_threshold = (
        n_hit * min_share.denominator >= F.col("n_words") * min_share.numerator
    )
    return hits_df.select(
        "row",
        "hits.n_words",
        hit_word_count.alias("n_hit"),
        F.sort_array(F.array_distinct(F.array_compact("hits.item_ids"))).alias(
            "item_ids"
        ),
        merge_overlapping_spans(F.col("hits.spans")).alias("spans"),
    ).withColumn("contaminated", (n_hit > 0) & meets_threshold)


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_share: Fraction = MIN_HIT_SHARE,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` per document.

    A word is a hit if it falls within a matched window. Spans are the code point offsets of runs of
    hits. A document is contaminated if it has hits and they are at least ``min_share`` of its words.
    """
    scanned_df = _scan_documents(
        docs.select("doc_id", "text"), benchmark, window_words, min_share, part_bytes
    )
    return scanned_df.select("row.doc_id", *scanned_df.columns[1:])


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    cut_spans: bool = False,
    window_words: int = WINDOW_WORDS,
    min_share: Fraction = MIN_HIT_SHARE,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop contaminated documents and return the rest unchanged.

    With ``cut_spans``, keep all documents and remove every matched span from their text instead.
    """
    scanned_df = _scan_documents(docs, benchmark, window_words, min_share, part_bytes)
    if not cut_spans:
        return unwrap_rows(scanned_df.where(~F.col("contaminated")))
    cleaned_text = replace_spans(F.col("row.text"), F.col("spans"), lambda _: F.lit(""))
    return unwrap_rows(scanned_df.withColumn("rest", cleaned_text), "rest")
