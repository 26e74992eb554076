"""Test the suffix tree against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clientlens.llm import jobs, suffix_tree
from clientlens.llm.packing import unpack
from clientlens.llm.suffix_tree import (
    MIXING_WEIGHTS,
    TreeGrowthConfig,
    fit_suffix_tree,
    score_texts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    generate_text,
)
from tests.support.compare import assert_rows, collect_sorted_rows


class ReferenceSuffixTree:
    def __init__(self, texts, growth):
        self.depth = growth.max_depth
        self.weights = {}
        self.next = defaultdict(Counter)
        for history, token in (event for text in texts for event in self.events(text)):
            for start in range(len(history) + 1):
                self.next[history[start:]][token] += 1
        self.totals = {context: counts.total() for context, counts in self.next.items()}
        for context in sorted(self.next, key=len)[1:]:
            n = self.totals[context]
            if n >= growth.min_count:
                best_weight = max(
                    MIXING_WEIGHTS, key=lambda weight: self.gain(context, weight)
                )
                min_gain = max(-math.log(growth.min_share), growth.min_divergence * n)
                if self.gain(context, best_weight) > min_gain:
                    self.weights[context] = best_weight

    def events(self, text):
        tokens = ["start", *(text or "").encode().lower().split(), "end"]
        positions = range(1, len(tokens))
        return [
            (tuple(tokens[max(0, i - self.depth) : i]), tokens[i]) for i in positions
        ]

    def chance(self, history, token, omit=0):
        if not history:
            root = self.next[()]
            return (root[token] - omit + 0.1) / (
                self.totals[()] - omit + 0.1 * (len(root) + 1)
            )
        backoff_prob = self.chance(history[1:], token, omit)
        if history not in self.weights:
            return backoff_prob
        context_prob = (self.next[history][token] - omit) / (
            self.totals[history] - omit
        )
        return backoff_prob + self.weights[history] * (context_prob - backoff_prob)

    def gain(self, context, weight):
        def ratio(token, n):
            return (
                (n - 1)
                / (self.totals[context] - 1)
                / self.chance(context[1:], token, omit=1)
            )

        token_counts = self.next[context].items()
        return sum(
            n * math.log(1 - weight + weight * ratio(token, n))
            for token, n in token_counts
        )

    def scores(self, text):
        events = self.events(text)
        return (
            len(events),
            sum(token in self.next[()] for _, token in events),
            self.totals[()],
            sum(math.log10(self.chance((), token)) for _, token in events),
            sum(math.log10(self.chance(history, token)) for history, token in events),
        )


def generate_phrases(seed):
    rng = random.Random(seed)
    phrases = ["New York city", "old york Minster", "a b c d", "e b c f", "the", "the"]
    parts = (
        rng.choice([*phrases, f"w{int(rng.paretovariate(0.4))}"]) for _ in range(40)
    )
    return " ".join(parts)


def get_retained_weights(model):
    choices, _ = unpack(model.rare.toArrow()["choices"].combine_chunks())
    return sorted(
        [*model.weights[model.weights > 0], *(MIXING_WEIGHTS[n - 1] for n in choices)]
    )


@pytest.mark.parametrize(
    "growth",
    [
        TreeGrowthConfig(),
        TreeGrowthConfig(max_depth=2, min_share=0.004),
        TreeGrowthConfig(min_share=0.02),
        TreeGrowthConfig(min_share=0.5),
    ],
)
def test_scores_match_reference_implementation(spark, growth):
    train_texts = [
        *map(generate_phrases, range(80)),
        generate_phrases(0),
        *EDGE_CASE_TEXTS,
    ]
    eval_texts = [
        *map(generate_phrases, range(70, 90)),
        *EDGE_CASE_TEXTS,
        " ".join(map(generate_phrases, range(900))),
    ]
    rows = [
        *assign_doc_ids(eval_texts),
        (3, eval_texts[3]),
        (3, "another text"),
        (None, "new york"),
    ]
    model = fit_suffix_tree(
        create_documents_df(spark, assign_doc_ids(train_texts)), growth
    )
    reference = ReferenceSuffixTree(train_texts, growth)
    assert get_retained_weights(model) == sorted(reference.weights.values())
    assert max(map(len, reference.weights)) == growth.max_depth

    expected = sorted(
        ((doc_id, *reference.scores(text)) for doc_id, text in rows),
        key=lambda row: (row[0] is None, row[:2]),
    )
    actual = collect_sorted_rows(score_texts(create_documents_df(spark, rows), model))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4:] for row in actual] == [
        pytest.approx(row[4:], rel=1e-9) for row in expected
    ]


@pytest.mark.parametrize(
    "limits",
    [
        pytest.param({}, id="one pass"),
        pytest.param(
            {"MAX_FILTER_BYTES": 8, "TOKENS_PER_SHARD": 1700}, id="passes, full filters"
        ),
    ],
)
def test_learns_rare_passages_in_noisy_corpus(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(suffix_tree, name, value)
    passages = [generate_text(seed, 30, vocabulary=300) for seed in range(20)]
    growth = TreeGrowthConfig(3, 0.003)
    train_texts = [
        *passages * 4,
        *(generate_text(seed, 200, vocabulary=300) for seed in range(20, 80)),
    ]
    model = fit_suffix_tree(
        create_documents_df(spark, assign_doc_ids(train_texts)), growth
    )
    reference = ReferenceSuffixTree(train_texts, growth)
    assert (
        sum(
            reference.totals[context] == growth.min_count
            for context in reference.weights
        )
        > 100
    )

    rows = assign_doc_ids(
        [*passages, *train_texts[-5:], generate_text(99, 500, vocabulary=400)]
    )
    actual = collect_sorted_rows(score_texts(create_documents_df(spark, rows), model))
    assert actual == [
        pytest.approx((n, *reference.scores(text)), rel=1e-9) for n, text in rows
    ]
    assert get_retained_weights(model) == sorted(reference.weights.values())


def test_fit_preserves_upstream_shuffle_output(spark):
    rows_read = spark.sparkContext.accumulator(0)
    input_rdd = spark.sparkContext.parallelize(assign_doc_ids(["a b", "a c"]), 2)
    shuffled_rdd = input_rdd.map(lambda row: rows_read.add(1) or row).partitionBy(2)
    fit_suffix_tree(spark.createDataFrame(shuffled_rdd, "doc_id bigint, text string"))
    assert rows_read.value == 2


def test_independent_tokens_prune_tree_to_root(spark):
    texts = [generate_text(seed, 400, vocabulary=30) for seed in range(30)]
    assert not get_retained_weights(
        fit_suffix_tree(create_documents_df(spark, assign_doc_ids(texts)))
    )


def test_empty_tables(spark):
    model = fit_suffix_tree(create_documents_df(spark, []))
    assert_rows(
        score_texts(create_documents_df(spark, [(1, "a b")]), model),
        [(1, 3, 0, 0, 0.0, 0.0)],
    )
    assert score_texts(create_documents_df(spark, []), model).count() == 0


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out_df = jobs.language_model_scores(spark, medium_dir).filter("held_out")
    base_score, score = held_out_df.agg(F.sum("base_score"), F.sum("score")).first()
    assert base_score < score < 0
