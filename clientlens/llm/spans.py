"""Column expressions for finding, merging and replacing text spans.

A span is a struct whose first fields are ``start`` and ``end``: zero-based code point offsets,
with ``end`` exclusive.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientlens.llm.columns import index_range, let, prefix_scan

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans with their ``value``.

    The pattern must not match the empty string.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )

        def build_spans(end_offsets: Column) -> Column:
            return F.transform(
                matches,
                lambda value, i: F.struct(
                    (end_offsets[i + 1] - F.length(value)).alias("start"),
                    end_offsets[i + 1].alias("end"),
                    value.alias("value"),
                ),
            )

        spans = let(prefix_scan(strides, operator.add), build_spans)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def merge_overlapping_spans(spans: Column) -> Column:
    """Sort spans and merge overlaps, keeping the other fields of the first span in each group."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        def extend_spans(group_starts: Column) -> Column:
            def get_group_end(i: Column) -> Column:
                return max_ends[
                    F.coalesce(F.get(group_starts, i + 1), F.size(sorted_spans))
                ]

            return F.transform(
                group_starts,
                lambda span_idx, i: sorted_spans[span_idx].withField(
                    "end", get_group_end(i)
                ),
            )

        group_starts = F.filter(
            index_range(F.size(sorted_spans)),
            lambda i: sorted_spans[i].start >= max_ends[i],
        )
        return let(group_starts, extend_spans)

    def merge_sorted(sorted_spans: Column) -> Column:
        merged = let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        )
        return F.when(F.size(sorted_spans) > 1, merged).otherwise(sorted_spans)

    return let(F.sort_array(spans), merge_sorted)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text. The spans must be sorted and must not overlap.

    Substrings are sliced from a fixed-width encoding to avoid scanning the text for each offset.
    """

    def encode_utf32(string: Column) -> Column:
        return F.encode(string, "UTF-32")

    def rewrite(sorted_spans: Column, encoded: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(encoded, 4 * start + 1, 4 * (end - start))
            # Decoding strips one leading byte order mark, so prepend one to preserve the text's.
            return F.decode(
                F.concat(encode_utf32(F.lit(_BYTE_ORDER_MARK)), segment), "UTF-32"
            )

        def get_next_start(i: Column) -> Column:
            return F.coalesce(
                F.get(sorted_spans, i + 1).start, F.shiftright(F.length(encoded), 2)
            )

        segments = F.transform(
            sorted_spans,
            lambda span, i: F.concat(
                replacement(span), slice_text(span.end, get_next_start(i))
            ),
        )
        return F.concat(
            slice_text(F.lit(0), sorted_spans[0].start), F.array_join(segments, "")
        )

    def apply_replacements(sorted_spans: Column) -> Column:
        rewritten = let(
            encode_utf32(text), lambda encoded: rewrite(sorted_spans, encoded)
        )
        return F.when(F.size(sorted_spans) > 0, rewritten).otherwise(text)

    return let(spans, apply_replacements)
