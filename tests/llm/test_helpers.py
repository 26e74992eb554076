"""Tests for the operators' array and column helpers against pure Python references."""

import operator
import random
import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clientlens.llm.columns import count_below, prefix_scan
from clientlens.llm.packing import pack, unpack
from clientlens.llm.spans import (
    find_match_spans,
    merge_overlapping_spans,
    replace_spans,
)
from clientlens.llm.tasks import block_slices
from clientlens.llm.vectors import lengths_to_bounds
from clientlens.llm.words import ALPHANUMERIC, NON_SPACE, Subwords, Words

TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.text("aAbZ09 \t\n\x0b\x1c\x00.é🙂", max_size=40), max_size=6
)


@given(TEXT_LIST_STRATEGY)
@settings(deadline=None)
def test_words_match_reference_regex_without_hash_collisions(texts):
    patterns = {
        NON_SPACE: rb"[^\x20\x09-\x0D]+",
        ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    }
    for alphabet, pattern in patterns.items():
        expected = [
            re.findall(pattern, (text or "").encode().lower()) for text in texts
        ]
        words = Words.of(pa.array(["cut off", *texts], pa.string())[1:], alphabet)
        tokens = words.spelled(np.arange(len(words.starts)))
        assert tokens == sum(expected, [])
        assert words.counts.tolist() == list(map(len, expected))
        assert (
            len(set(zip(tokens, words.hashes)))
            == len(set(tokens))
            == len(set(words.hashes))
        )


def test_long_words_differing_at_any_position_have_distinct_hashes():
    variants = ["a" * n + "b" + "a" * (40 - n) for n in range(41)] + [
        "a" * n for n in range(1, 41)
    ]
    assert len(set(Words.of(pa.array(variants), NON_SPACE).hashes)) == len(variants)


def test_subwords_are_boundary_marked_ngrams_of_each_distinct_word():
    subwords = Subwords.of(pa.array(["Éab éab, c", None]), (1, 2, 3, 4))
    assert subwords.per_word()[subwords.tokens].tolist() == [
        3 + 4 + 3 + 2,
        3 + 4 + 3 + 2,
        1 + 2 + 1,
    ]
    upper_ngrams, lower_ngrams = (
        sorted(subwords.grams[subwords.gram_words == word])
        for word in subwords.tokens[:2]
    )
    assert upper_ngrams == lower_ngrams


@given(st.lists(st.lists(st.integers(0, 2**62), max_size=5), max_size=5))
@settings(deadline=None)
def test_pack_unpack_round_trip(lists):
    lengths = np.array([len(values) for values in lists], np.int64)
    values, unpacked_lengths = unpack(
        pack(np.array(sum(lists, []), np.int64), lengths_to_bounds(lengths))
    )
    assert (values.tolist(), unpacked_lengths.tolist()) == (
        sum(lists, []),
        lengths.tolist(),
    )


def test_block_slices_cover_all_rows_without_splitting_any():
    texts = pa.array(["x" * 60, None, "x" * 500, "x", "x"])
    assert block_slices(texts, 100, row_bytes=10) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
    assert block_slices(texts[:0]) == []


def test_prefix_sums_and_binary_search(spark):
    rng = random.Random(1)
    arrays = [
        sorted(rng.choices(range(9), k=size)) for size in (*range(10), 16, 17, 300)
    ]
    result_df = spark.createDataFrame([(a,) for a in arrays], "a array<int>").select(
        "a",
        prefix_scan(F.col("a"), operator.add),
        F.transform(
            F.lit(list(range(10))), lambda value: count_below(F.col("a"), value)
        ),
    )
    for array, prefix_sums, insertion_points in result_df.collect():
        assert prefix_sums == list(accumulate(array, initial=0))
        assert insertion_points == [bisect_left(array, value) for value in range(10)]


def test_find_and_replace_spans_use_code_point_offsets(spark):
    texts = ["", "12", "﻿🙂1é﻿22 x", "1﻿", "none", "a1" * 400]
    spans = find_match_spans(F.col("text"), "[0-9]+")
    replaced_text = replace_spans(
        F.col("text"), spans, lambda span: F.concat(span.value, F.lit("!"))
    )
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, actual_spans, actual_text in df.select(
        "text", spans, replaced_text
    ).collect():
        assert list(map(tuple, actual_spans)) == [
            (*m.span(), m[0]) for m in re.finditer("[0-9]+", text)
        ]
        assert actual_text == re.sub("([0-9]+)", r"\1!", text)


def test_merges_overlapping_but_not_adjacent_spans(spark):
    spans = [(8, 9), (0, 6), (1, 2), (5, 7), (7, 8), (8, 9)]
    df = spark.createDataFrame([(spans,)], "spans array<struct<start: int, end: int>>")
    (merged_spans,) = df.select(merge_overlapping_spans(F.col("spans"))).first()
    assert list(map(tuple, merged_spans)) == [(0, 7), (7, 8), (8, 9)]
