"""Text scoring with a word-level probabilistic suffix tree (after Ron, Singer and Tishby, 1996).

*Contexts.* Every sequence of up to ``max_depth`` tokens that occurs at least ``min_count`` times is
a candidate, regardless of corpus size. Depth by depth, a candidate is retained if its next-token
distribution diverges enough from that of its longest retained suffix. The divergence is a
leave-one-out estimate, which avoids retaining contexts by chance.

*Smoothing.* The root adds a pseudocount of 0.1 to every token and to one unknown token. A retained
context is interpolated with its suffix's distribution, using the weight that maximises divergence.

*Scoring.* Each token is predicted from its state: the longest retained suffix of what precedes it.

Only the frequent sequences are broadcast. The full (context, token) counts grow with the corpus, so
they are sharded. A token's shard key is the shortest infrequent sequence ending in it. That shard
holds every count the token needs beyond the broadcast ones, and no word or passage can skew a
shard. Each block of texts sends its tokens to the shards as packets (rows of packed arrays) and
receives partial sums.

Rare contexts also grow with the corpus. They are counted, tested and looked up in separate shards
(see ``rare_contexts``). A token that may have a rare context is called *open*: its probability is
returned individually, and its block interpolates it with the results from those shards.

Null and empty texts consist of the end token. Long texts are not truncated. Every row counts in
training and gets its own result, even if its id is null or duplicated. Ties between weights resolve
to the smallest. Without training text every token has probability 1. Empty input gives empty
output. Other columns are never read.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clientlens.llm import rare_contexts
from clientlens.llm.context_tree import (
    ROOT,
    TEXT_BLOCK_BYTES,
    ContextTree,
    Tokens,
    count_frequent_sequences,
    encode_word_columns,
)
from clientlens.llm.packing import pack, unpack
from clientlens.llm.rare_contexts import RareContexts
from clientlens.llm.tasks import Batches, split_batches, map_batches, map_groups
from clientlens.llm.vectors import (
    to_list_array,
    lengths_to_bounds,
    extend,
    mix64,
    factorize,
    parent_indices,
    run_bounds,
)
from clientlens.operators.joins import union_by_name
from clientlens.workspace import checkpoint_with_shuffle_cleanup

PSEUDOCOUNT = 0.1
MIXING_WEIGHTS = (0.01, 0.05, 0.2, 0.5, 0.8, 0.95, 0.995)
TOKENS_PER_SHARD = 1_500_000
# Bloom filters skip most rare-context lookups. Saturated filters skip fewer, with the same results.
FILTER_BYTES_PER_SHARD = 1 << 17
MAX_FILTER_BYTES = 1 << 25
# The largest shuffles are split into this many sequential passes to reduce peak disk usage.
COUNTING_PASSES = 2
SCORING_PASSES = 3

_PACKET_BLOCK_BYTES = 1 << 18
# Fixed-point unit for log probabilities, which makes sums independent of summation order.
_LOG_UNIT = 2.0**-32
_PAIRS_SCHEMA = "shard bigint, nodes binary, rare array<bigint>, states binary"
_SUM_COLUMNS = ("n_unknown", "base_cost", "cost")
_LOOKUP_COLUMNS = ("choices", "counts", "totals")
_WEIGHT_BY_CHOICE = np.array([0, *MIXING_WEIGHTS])


@dataclass(frozen=True)
class TreeGrowthConfig:
    """Thresholds for selecting and retaining contexts. Divergence is in nats per occurrence.

    A retained context's likelihood ratio must also exceed ``1 / min_share``. Sequences with that
    share of the tokens are frequent, which affects where they are counted but not their candidacy.
    """

    max_depth: int = 3
    min_share: float = 1e-5
    min_count: int = 4
    min_divergence: float = 0.005


@dataclass(frozen=True)
class SuffixTreeModel:
    """The frequent-sequence tree, per-node mixing weights (0 unless retained), and sharded counts.

    ``rare`` holds the retained rare contexts by shard, and ``filters`` one Bloom filter per shard.
    """

    tree: Broadcast
    weights: np.ndarray
    shards: DataFrame
    rare: DataFrame
    filters: Broadcast
    n_shards: int
    max_depth: int
    n_distinct_tokens: int


def _resolve_token_contexts(
    tree: ContextTree, tokens: Tokens, usable: np.ndarray, max_depth: int
) -> tuple:
    """Return each token's text index, hash, state, shard key, anchor and anchor depth.

    The state is the token's longest usable context. The shard key is the hash of its shortest
    infrequent sequence, or 0 if the token is frequent even in that state. The anchor is its
    shortest infrequent context; the anchor depth exceeds ``max_depth`` if there is none.
    """
    states = np.full(len(tokens.hashes), ROOT)
    shard_keys = np.zeros_like(tokens.hashes)
    key_lengths = np.full_like(states, max_depth + 1)
    idx = np.arange(len(states))
    for length, (keys, in_bounds) in enumerate(tokens.sequences(max_depth + 1), 1):
        idx = idx[in_bounds[idx]]
        nodes = tree.find(keys[idx])
        unmatched = idx.compress(nodes < 0)
        matched = np.flatnonzero(nodes >= 0)
        shard_keys[unmatched], key_lengths[unmatched] = keys[unmatched], length
        idx, nodes = idx[matched], nodes[matched]
        selected = np.flatnonzero(usable[nodes] & tokens.followed[idx])
        states[idx[selected] + 1] = nodes[selected]
    anchors = shard_keys[tokens.followed], key_lengths[tokens.followed]
    shard_keys *= key_lengths <= tree.depths[states] + 1
    is_predicted = tokens.position > 0
    columns = (tokens.text, tokens.hashes, states, shard_keys)
    return *(column[is_predicted] for column in columns), *anchors


def _aggregate_pair_counts(
    words: np.ndarray, states: np.ndarray, counts: np.ndarray | None = None
) -> tuple:
    """Return a representative index and the total count for each distinct (word, state) pair."""
    codes, unique_idx = factorize(extend(words, states.view(np.uint64)))
    return unique_idx, np.bincount(codes, counts).astype(np.int64)


def _merge_pair_counts(partial_counts: list[tuple]) -> tuple:
    """Merge partial (words, states, counts) aggregates, summing the counts of each pair."""
    words, states, counts = map(np.concatenate, zip(*partial_counts))
    idx, counts = _aggregate_pair_counts(words, states, counts)
    return words[idx], states[idx], counts


def _encode_packets(
    tree: ContextTree, shard_ids: np.ndarray, words: np.ndarray, states: np.ndarray
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Return one row per run of equal shard ids and the run bounds. Frequent words use node ids."""
    bounds = run_bounds(shard_ids)
    columns = {
        "shard": pa.array(shard_ids[bounds[:-1]], pa.int64()),
        **tree.pack_words(words, bounds),
        "states": pack(states, bounds),
    }
    return columns, bounds


def _decode_packets(
    tree: ContextTree, packets: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the words and states from a batch of packets."""
    return tree.unpack_words(packets), unpack(packets["states"])[0]


def _pad_to_schema(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """Build a batch of packets, filling the columns used only by other packet types with nulls."""
    n_rows = len(columns["shard"])
    arrays = [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema]
    return pa.record_batch(arrays, schema=schema)


def _split_stored_row(batches: Batches, sender: str) -> tuple[pa.RecordBatch, Batches]:
    """Split a shard's stored row, if any, from the rest. It has a null sender and sorts first."""
    first_batch = next(batches)
    n_stored = first_batch[sender].null_count
    return first_batch[:n_stored], chain([first_batch[n_stored:]], batches)


def _assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return (mix64(keys) % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))


class _ShardCounts:
    """Lookup tables of (context, word) counts for the training tokens of one shard."""

    def __init__(self, tree: ContextTree, row: pa.RecordBatch, max_depth: int) -> None:
        self.tree = tree
        self.words, self.states = _decode_packets(tree, row)
        self.counts, _ = unpack(row["counts"])
        self.tables = []
        for depth in range(max_depth + 1):
            idx = np.flatnonzero(tree.depths[self.states] >= depth)
            pair_keys = extend(
                tree.keys[tree.suffixes(self.states[idx], depth)], self.words[idx]
            )
            codes, unique_keys = pd.factorize(pair_keys)
            totals = np.bincount(codes, self.counts[idx], len(unique_keys) + 1)
            self.tables.append((pd.Index(unique_keys), totals))

    def count(self, depth: int, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the corpus-wide training count of each (context, word) pair at the given depth."""
        pair_keys = extend(self.tree.keys[contexts], words)
        nodes, (index, totals) = self.tree.find(pair_keys), self.tables[depth]
        counts = self.tree.counts[nodes].astype(np.float64)
        counts[nodes < 0] = totals[index.get_indexer(pair_keys[nodes < 0])]
        return counts

    def predict(
        self,
        words: np.ndarray,
        states: np.ndarray,
        weights: np.ndarray,
        total: float,
        omit: int = 0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unigram count and P(word | state), excluding ``omit`` occurrences."""
        unigram_counts = self.count(0, np.full(len(words), ROOT), words) - omit
        probs = (unigram_counts + PSEUDOCOUNT) / (total - omit)
        for depth in range(1, len(self.tables)):
            idx = np.flatnonzero(self.tree.depths[states] >= depth)
            contexts = self.tree.suffixes(states[idx], depth)
            idx = idx[weights[contexts] > 0]
            contexts = contexts[weights[contexts] > 0]
            pair_counts = self.count(depth, contexts, words[idx]) - omit
            context_probs = pair_counts / (self.tree.counts[contexts] - omit)
            probs[idx] += weights[contexts] * (context_probs - probs[idx])
        return unigram_counts, probs


def _count_pairs(
    texts: DataFrame, tree_bc: Broadcast, max_depth: int, n_shards: int
) -> DataFrame:
    """Count each word after its longest candidate context, returning one row per shard."""

    def emit_partial_counts(batches: Batches) -> Batches:
        tree = tree_bc.value
        for block in split_batches(batches, "text", TEXT_BLOCK_BYTES):
            tokens = Tokens.of(block["text"])
            usable = tree.depths <= max_depth
            _, words, states, shard_keys, _, _ = _resolve_token_contexts(
                tree, tokens, usable, max_depth
            )
            idx, counts = _aggregate_pair_counts(words, states)
            words = words[idx]
            states = states[idx]
            shard_keys = shard_keys[idx]
            shard_ids = _assign_shards(
                np.where(shard_keys, shard_keys, words + tree.keys[states]), n_shards
            )
            order = np.argsort(words)
            order = order[np.argsort(shard_ids[order], kind="stable")]
            columns, bounds = _encode_packets(
                tree, shard_ids[order], words[order], states[order]
            )
            yield pa.record_batch({**columns, "counts": pack(counts[order], bounds)})

    def merge_shard_counts(batches: Batches) -> Batches:
        tree, partial_counts = tree_bc.value, []
        for packets in split_batches(batches, "states", _PACKET_BLOCK_BYTES):
            partial_counts.append(
                (*_decode_packets(tree, packets), unpack(packets["counts"])[0])
            )
            if sum(len(words) for words, _, _ in partial_counts[1:]) > TOKENS_PER_SHARD:
                partial_counts = [_merge_pair_counts(partial_counts)]
        words, states, counts = _merge_pair_counts(partial_counts)
        order = np.argsort(words)
        shard_ids = np.full(len(words), packets["shard"][0].as_py())
        columns, bounds = _encode_packets(tree, shard_ids, words[order], states[order])
        columns["counts"] = pack(counts[order], bounds)
        yield pa.record_batch(
            {**columns, "n_rare": [len(columns["rare"].flatten().unique())]}
        )

    packets_df = map_batches(
        texts, emit_partial_counts, f"{_PAIRS_SCHEMA}, counts binary"
    )
    schema = f"{_PAIRS_SCHEMA}, counts binary, n_rare bigint"
    return map_groups(
        packets_df, ["shard"], merge_shard_counts, schema, n_groups=n_shards
    )


def _compute_divergences(
    shards: DataFrame, tree_bc: Broadcast, weights: np.ndarray, depth: int, total: float
) -> np.ndarray:
    """Return the log-likelihood gain over its suffix for each node at ``depth`` and each weight."""
    weights_bc = shards.sparkSession.sparkContext.broadcast(weights)
    gain_cols = [f"gain_{n}" for n in range(len(MIXING_WEIGHTS))]

    def compute_partial_gains(batches: Batches) -> Batches:
        tree = tree_bc.value
        gains = np.zeros((len(gain_cols), len(tree.keys)))
        for row in (batch[n : n + 1] for batch in batches for n in range(len(batch))):
            shard = _ShardCounts(tree, row, depth)
            idx = np.flatnonzero(tree.depths[shard.states] >= depth)
            words = shard.words[idx]
            contexts = tree.suffixes(shard.states[idx], depth)
            _, suffix_probs = shard.predict(
                words, contexts, weights_bc.value, total, omit=1
            )
            ratios = (
                (shard.count(depth, contexts, words) - 1)
                / (tree.counts[contexts] - 1)
                / suffix_probs
            )
            for gain, weight in zip(gains, MIXING_WEIGHTS):
                np.add.at(
                    gain, contexts, shard.counts[idx] * np.log1p(weight * (ratios - 1))
                )
        nodes = np.flatnonzero(gains.any(axis=0))
        yield pa.record_batch([nodes, *gains[:, nodes]], ["node", *gain_cols])

    schema = ", ".join(["node bigint", *(f"{name} double" for name in gain_cols)])
    gain_totals = (
        map_batches(shards, compute_partial_gains, schema)
        .groupBy("node")
        .sum(*gain_cols)
        .toArrow()
    )
    nodes, *columns = (column.to_numpy() for column in gain_totals.columns)
    gains = np.zeros((len(weights), len(gain_cols)))
    gains[nodes] = np.column_stack(columns)
    return gains


def _count_rare_contexts(
    texts: DataFrame,
    tree_bc: Broadcast,
    max_depth: int,
    min_count: int,
    shard_mask: np.ndarray,
) -> DataFrame:
    """Return one row per selected shard, with its rare candidates and their next-word counts."""
    n_shards = len(shard_mask)

    def emit_token_windows(batches: Batches) -> Batches:
        tree = tree_bc.value
        for block in split_batches(batches, "text", TEXT_BLOCK_BYTES):
            tokens = Tokens.of(block["text"])
            *_, anchors, depths = _resolve_token_contexts(
                tree, tokens, np.zeros(len(tree.keys), bool), max_depth
            )
            shard_ids = _assign_shards(anchors, n_shards)
            order = np.flatnonzero((depths <= max_depth) & shard_mask[shard_ids])
            order = order[np.argsort(shard_ids[order], kind="stable")]
            idx = np.flatnonzero(tokens.position)[order]
            bounds = run_bounds(shard_ids[order])
            windows = np.repeat(idx, max_depth + 1) - np.tile(
                np.arange(max_depth + 1), len(idx)
            )
            nodes = np.maximum(tree.find(tokens.hashes), ROOT).take(
                windows, mode="clip"
            )
            rare_words = tokens.hashes.take(
                windows.compress(nodes == ROOT), mode="clip"
            )
            columns = encode_word_columns(nodes, rare_words, bounds * (max_depth + 1))
            yield pa.record_batch(
                {"shard": shard_ids[order[bounds[:-1]]].astype(np.int64), **columns}
            )

    def count_candidates(batches: Batches) -> Batches:
        tree, chunks = tree_bc.value, []
        for packets in split_batches(batches, "nodes", _PACKET_BLOCK_BYTES):
            chunks.append(
                tree.unpack_words(packets).reshape(-1, max_depth + 1).T.copy()
            )
        windows, chunks = np.hstack(chunks), None
        candidates = RareContexts.counted(tree, windows, min_count)
        yield pa.record_batch(
            {"shard": packets["shard"][:1], **candidates.packed(tree)}
        )

    packets_df = map_batches(
        texts, emit_token_windows, "shard bigint, nodes binary, rare array<bigint>"
    )
    schema = f"shard bigint, {rare_contexts.RARE_CONTEXTS_SCHEMA}"
    return map_groups(
        packets_df, ["shard"], count_candidates, schema, n_groups=int(shard_mask.sum())
    )


def _build_count_requests(
    tree: ContextTree, candidates: RareContexts, n_shards: int
) -> tuple:
    """Deduplicate the anchored (word, state) pairs and sort them by shard.

    Return their shard ids, words and states, and the index of each original pair in that order.
    """
    words, states = candidates.anchored(tree)
    codes, unique_idx = factorize(extend(tree.keys[states], words))
    words = words[unique_idx]
    states = states[unique_idx]
    shard_keys = extend(tree.keys[states], words)
    for depth in range(tree.depths[states].max(initial=0), -1, -1):
        keys = extend(tree.keys[tree.suffixes(states, depth)], words)
        shard_keys = np.where(tree.find(keys) < 0, keys, shard_keys)
    shard_ids = _assign_shards(shard_keys, n_shards)
    order = np.argsort(shard_ids, kind="stable")
    return shard_ids[order], words[order], states[order], np.argsort(order)[codes]


def _prune_rare_contexts(
    candidates: DataFrame,
    shards: DataFrame,
    tree_bc: Broadcast,
    weights: np.ndarray,
    total: float,
    config: TreeGrowthConfig,
    n_shards: int,
) -> tuple[DataFrame, np.ndarray]:
    """Return the retained rare contexts, one row per shard, and each shard's Bloom filter."""
    weights_bc = shards.sparkSession.sparkContext.broadcast(weights)
    filter_width = max(
        1, min(FILTER_BYTES_PER_SHARD, MAX_FILTER_BYTES // n_shards) // 8
    )
    thresholds = -math.log(config.min_share), config.min_divergence

    def emit_requests(batches: Batches) -> Batches:
        tree = tree_bc.value
        for row in (batch[n : n + 1] for batch in batches for n in range(len(batch))):
            *pairs, _ = _build_count_requests(
                tree, RareContexts.unpacked(tree, row), n_shards
            )
            columns, bounds = _encode_packets(tree, *pairs)
            senders = np.full(len(bounds) - 1, row["shard"][0].as_py())
            yield pa.record_batch({**columns, "sender": senders})

    def handle_requests(batches: Batches) -> Batches:
        stored_row, batches = _split_stored_row(batches, "sender")
        shard = _ShardCounts(tree_bc.value, stored_row, config.max_depth - 1)
        for packets in split_batches(batches, "states", _PACKET_BLOCK_BYTES):
            words, (states, lengths) = shard.tree.unpack_words(packets), unpack(
                packets["states"]
            )
            _, suffix_probs = shard.predict(
                words, states, weights_bc.value, total, omit=1
            )
            columns = [
                packets["sender"],
                packets["shard"],
                to_list_array(suffix_probs, lengths_to_bounds(lengths)),
            ]
            yield pa.record_batch(columns, ["shard", "sender", "below"])

    def prune_shard(batches: Batches) -> Batches:
        tree, (stored_row, batches) = tree_bc.value, _split_stored_row(
            batches, "sender"
        )
        contexts = RareContexts.unpacked(tree, stored_row)
        *_, request_idx = _build_count_requests(tree, contexts, n_shards)
        suffix_probs = np.concatenate(
            [batch["below"].flatten().to_numpy() for batch in batches]
        )[request_idx]
        retained = contexts.tested(
            tree, suffix_probs, _WEIGHT_BY_CHOICE, *thresholds
        ).retained()
        filter_bytes = rare_contexts.build_bloom_filter(
            retained.keys, filter_width
        ).tobytes()
        yield pa.record_batch(
            {
                "shard": stored_row["shard"],
                **retained.packed(tree),
                "filter": [filter_bytes],
            }
        )

    shards_and_requests = union_by_name(
        [
            shards,
            map_batches(candidates, emit_requests, f"{_PAIRS_SCHEMA}, sender bigint"),
        ]
    )
    schema = "shard bigint, sender bigint, below array<double>"
    responses = map_groups(
        shards_and_requests,
        ["shard"],
        handle_requests,
        schema,
        "sender",
        n_groups=n_shards,
    )
    candidates_and_responses = union_by_name([candidates, responses])
    schema = f"shard bigint, {rare_contexts.RARE_CONTEXTS_SCHEMA}, filter binary"
    pruned_df = map_groups(
        candidates_and_responses,
        ["shard"],
        prune_shard,
        schema,
        "sender",
        n_groups=n_shards,
    )
    pruned_df = checkpoint_with_shuffle_cleanup(pruned_df)
    filters = np.zeros((n_shards, filter_width), np.uint64)
    for shard_id, filter_bytes in pruned_df.select("shard", "filter").collect():
        filters[shard_id] = np.frombuffer(filter_bytes, np.uint64)
    return pruned_df.drop("filter"), filters


def _smoothed_total(tree: ContextTree, n_distinct_tokens: int) -> float:
    return int(tree.counts[ROOT]) + PSEUDOCOUNT * (n_distinct_tokens + 1)


def _required_shard_count(tree: ContextTree) -> int:
    return max(1, math.ceil(tree.counts[ROOT] / TOKENS_PER_SHARD))


def fit_suffix_tree(
    docs: DataFrame, config: TreeGrowthConfig = TreeGrowthConfig()
) -> SuffixTreeModel:
    """Fit a suffix tree model on the ``text`` column of all documents."""
    sc = docs.sparkSession.sparkContext
    texts = docs.select("text")
    min_count = max(2, config.min_count)
    tree = count_frequent_sequences(
        texts, config.max_depth + 1, config.min_share, min_count
    )
    tree_bc = sc.broadcast(tree)
    n_shards = max(sc.defaultParallelism, _required_shard_count(tree))
    shards = checkpoint_with_shuffle_cleanup(
        _count_pairs(texts, tree_bc, config.max_depth, n_shards)
    )

    start_token_hash = Tokens.of(pa.array([""])).hashes[0]
    n_frequent = int(
        np.count_nonzero((tree.depths == 1) & (tree.keys != start_token_hash))
    )
    n_distinct = n_frequent + (shards.agg(F.sum("n_rare")).first()[0] or 0)
    shards = shards.drop("n_rare")
    total = _smoothed_total(tree, n_distinct)

    weights = np.zeros(len(tree.keys))
    min_gains = np.maximum(
        -math.log(config.min_share), config.min_divergence * tree.counts
    )
    for depth in range(1, config.max_depth + 1):
        gains = _compute_divergences(shards, tree_bc, weights, depth, total)
        retained = (tree.depths == depth) & (gains.max(axis=1) > min_gains)
        weights = np.where(
            retained, np.take(MIXING_WEIGHTS, gains.argmax(axis=1)), weights
        )

    pass_ids = (
        np.arange(n_shards)
        * min(COUNTING_PASSES, _required_shard_count(tree))
        // n_shards
    )
    candidates = union_by_name(
        checkpoint_with_shuffle_cleanup(
            _count_rare_contexts(
                texts, tree_bc, config.max_depth, min_count, pass_ids == pass_id
            )
        )
        for pass_id in np.unique(pass_ids)
    )
    rare_shards, filters = _prune_rare_contexts(
        candidates, shards, tree_bc, weights, total, config, n_shards
    )
    filters = sc.broadcast(filters)
    return SuffixTreeModel(
        tree_bc,
        weights,
        shards,
        rare_shards,
        filters,
        n_shards,
        config.max_depth,
        n_distinct,
    )


def _delta_encode_text_indices(text_idx: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode and pack lists of ascending text indices. Most deltas are 0 or 1."""
    deltas = np.diff(text_idx, prepend=0)
    deltas[bounds[:-1]] = text_idx[bounds[:-1]]
    return pack(deltas, bounds)


def _delta_decode_text_indices(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``_delta_encode_text_indices``, returning each element's row and text index."""
    deltas, lengths = unpack(column)
    rows = parent_indices(lengths)
    prefix_sums = np.cumsum(deltas)
    return (
        rows,
        prefix_sums - (prefix_sums - deltas)[np.cumsum(lengths) - lengths][rows],
    )


def _to_log_costs(probs: np.ndarray) -> np.ndarray:
    return np.rint(-np.log10(probs) / _LOG_UNIT).astype(np.int64)


def _compute_rare_lookup_keys(
    tokens: Tokens,
    rare_shard_ids: np.ndarray,
    anchor_depths: np.ndarray,
    filters: np.ndarray,
    max_depth: int,
) -> np.ndarray:
    """Return context hashes by depth (from 1) and token; 0 unless rare and possibly retained."""
    contexts = np.zeros((max_depth, len(rare_shard_ids)), np.uint64)
    for level, (keys, in_bounds) in enumerate(tokens.sequences(max_depth)):
        keys = keys[tokens.followed]
        is_rare = in_bounds[tokens.followed] & (anchor_depths <= level + 1)
        contexts[level] = keys * (
            is_rare & rare_contexts.might_contain(filters, rare_shard_ids, keys)
        )
    return contexts


def _score_token_packets(
    shard: _ShardCounts, packets: pa.RecordBatch, weights: np.ndarray, total: float
) -> dict:
    """Compute per-text partial sums for each packet of tokens.

    A state's lowest bit flags an open token, which may have a rare context. Its cost is returned
    individually instead of being summed.
    """
    words, flagged_states = _decode_packets(shard.tree, packets)
    counts, probs = shard.predict(words, flagged_states >> 1, weights, total)
    costs = _to_log_costs(probs)
    is_open = flagged_states & 1 > 0
    rows, text_idx = _delta_decode_text_indices(packets["texts"])
    run_starts = run_bounds(rows, text_idx)[:-1]
    bounds = run_bounds(rows[run_starts])
    responses = {
        name: packets[name] for name in ("shard", "block", "doc_ids", "n_tokens")
    }
    responses["texts"] = _delta_encode_text_indices(text_idx[run_starts], bounds)
    token_metrics = (
        counts == 0,
        _to_log_costs((counts + PSEUDOCOUNT) / total),
        costs * ~is_open,
        is_open,
    )
    for name, values in zip([*_SUM_COLUMNS, "n_open"], token_metrics):
        responses[name] = pack(
            np.add.reduceat(values.astype(np.int64), run_starts), bounds
        )
    open_bounds = np.searchsorted(rows[is_open], np.arange(len(packets) + 1))
    return responses | {"open_costs": pack(costs[is_open], open_bounds)}


def _look_up_rare_contexts(
    tree: ContextTree, contexts: RareContexts, packets: pa.RecordBatch
) -> dict:
    """Look up the weights and counts for each packet of (rare context, next word) pairs."""
    keys = packets["contexts"].flatten().to_numpy().view(np.uint64)
    bounds = lengths_to_bounds(packets["contexts"].value_lengths().to_numpy())
    results = contexts.look_up(keys, tree.unpack_words(packets))
    responses = {name: packets[name] for name in ("shard", "block", "slots")}
    return responses | {
        name: pack(values, bounds) for name, values in zip(_LOOKUP_COLUMNS, results)
    }


def _interpolate_rare_costs(
    costs: np.ndarray, answers: pa.RecordBatch, max_depth: int
) -> np.ndarray:
    """Return a block's open-token costs after interpolating rare contexts, shortest first."""
    probs = 10 ** (-costs * _LOG_UNIT)
    token_idx, levels = np.divmod(
        _delta_decode_text_indices(answers["slots"])[1], max_depth
    )
    choices, counts, totals = (unpack(answers[name])[0] for name in _LOOKUP_COLUMNS)
    for level in range(max_depth):
        idx = np.flatnonzero((levels == level) & (choices > 0))
        weights = _WEIGHT_BY_CHOICE[choices[idx]]
        context_probs = counts[idx] / totals[idx]
        probs[token_idx[idx]] += weights * (context_probs - probs[token_idx[idx]])
    return _to_log_costs(probs)


def _compute_block_scores(answers: Iterable[pa.RecordBatch], max_depth: int) -> Batches:
    """Aggregate all shard responses, sorted by shard, into the scores for one block of texts."""
    answers = pa.concat_batches(list(answers))
    n_sum_rows = answers["slots"].null_count
    answers, rare_lookups = answers[:n_sum_rows], answers[n_sum_rows:]
    doc_ids = answers["doc_ids"].flatten()
    n_tokens = answers["n_tokens"].flatten().to_numpy()
    _, text_idx = _delta_decode_text_indices(answers["texts"])
    n_unknown, base_cost, cost = sums = np.zeros(
        (len(_SUM_COLUMNS), len(doc_ids)), np.int64
    )
    for name, total in zip(_SUM_COLUMNS, sums):
        np.add.at(total, text_idx, unpack(answers[name])[0])
    open_text_idx = np.repeat(text_idx, unpack(answers["n_open"])[0])
    np.add.at(
        cost,
        open_text_idx,
        _interpolate_rare_costs(
            unpack(answers["open_costs"])[0], rare_lookups, max_depth
        ),
    )
    columns = [
        doc_ids,
        n_tokens,
        n_tokens - n_unknown,
        -base_cost * _LOG_UNIT,
        -cost * _LOG_UNIT,
    ]
    yield pa.record_batch(
        columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    )


def score_texts(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Return each document's log10 probability (``score``) and unigram baseline (``base_score``).

    Also includes ``n_tokens``, ``n_known`` (those seen in training) and the model's
    ``train_tokens``.
    """
    tree_bc = model.tree
    n_shards = model.n_shards
    max_depth = model.max_depth
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.weights)
    total = _smoothed_total(tree_bc.value, model.n_distinct_tokens)
    filters_bc = model.filters
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sender_ddl = f"block bigint, doc_ids array<{id_type}>, n_tokens array<bigint>"
    packed_cols = (
        "texts",
        *_SUM_COLUMNS,
        "n_open",
        "open_costs",
        "slots",
        *_LOOKUP_COLUMNS,
    )
    request_ddl = f"{_PAIRS_SCHEMA}, texts binary, contexts array<bigint>, slots binary, {sender_ddl}"
    response_ddl = ", ".join(
        ["shard bigint", sender_ddl, *(f"{name} binary" for name in packed_cols)]
    )
    request_schema, response_schema = (
        to_arrow_schema(StructType.fromDDL(ddl)) for ddl in (request_ddl, response_ddl)
    )

    def emit_requests(batches: Batches) -> Batches:
        tree = tree_bc.value
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            split_batches(batches, "text", TEXT_BLOCK_BYTES), first_block_id
        ):
            tokens = Tokens.of(block["text"])
            usable = weights_bc.value > 0
            text_idx, words, states, shard_keys, anchors, depths = (
                _resolve_token_contexts(tree, tokens, usable, max_depth)
            )
            rare_shard_ids = _assign_shards(anchors, n_shards)
            contexts = _compute_rare_lookup_keys(
                tokens, rare_shard_ids, depths, filters_bc.value, max_depth
            )
            is_open = contexts.any(axis=0)
            fallback_keys = extend(text_idx.view(np.uint64), np.uint64(block_id))
            shard_ids = _assign_shards(
                np.where(shard_keys, shard_keys, fallback_keys), n_shards
            )
            order = np.argsort(shard_ids, kind="stable")
            flagged_states = states << 1 | is_open
            columns, bounds = _encode_packets(
                tree, shard_ids[order], words[order], flagged_states[order]
            )
            first_packet_bounds = np.minimum(bounds, 1) * len(block)
            columns["texts"] = _delta_encode_text_indices(text_idx[order], bounds)
            columns["block"] = np.full(len(bounds) - 1, block_id)
            columns["doc_ids"] = to_list_array(block["doc_id"], first_packet_bounds)
            columns["n_tokens"] = to_list_array(
                np.bincount(text_idx), first_packet_bounds
            )
            yield _pad_to_schema(columns, request_schema)

            # A slot indexes an (open token, depth) pair, in the order the token costs are returned.
            open_idx = order.compress(is_open[order])
            keys = contexts.take(open_idx, axis=1).T.ravel()
            slots = np.flatnonzero(keys > 0)
            slots = slots[
                np.argsort(rare_shard_ids[open_idx[slots // max_depth]], kind="stable")
            ]
            idx = open_idx[slots // max_depth]
            bounds = run_bounds(rare_shard_ids[idx])
            columns = tree.pack_words(words[idx], bounds)
            columns["shard"] = (
                rare_shard_ids[idx[bounds[:-1]]].astype(np.int64) + n_shards
            )
            columns["contexts"] = to_list_array(keys[slots].view(np.int64), bounds)
            columns["slots"] = _delta_encode_text_indices(slots, bounds)
            columns["block"] = np.full(len(bounds) - 1, block_id)
            yield _pad_to_schema(columns, request_schema)

    def handle_requests(batches: Batches) -> Batches:
        tree, (stored_row, batches) = tree_bc.value, _split_stored_row(batches, "block")
        if stored_row["contexts"].null_count < len(stored_row):
            contexts = RareContexts.unpacked(tree, stored_row)
            for packets in split_batches(batches, "slots", _PACKET_BLOCK_BYTES):
                yield _pad_to_schema(
                    _look_up_rare_contexts(tree, contexts, packets), response_schema
                )
        else:
            shard = _ShardCounts(tree, stored_row, max_depth)
            for packets in split_batches(batches, "texts", _PACKET_BLOCK_BYTES):
                yield _pad_to_schema(
                    _score_token_packets(shard, packets, weights_bc.value, total),
                    response_schema,
                )

    # Offset the rare shard ids by n_shards so that each task gets one shard of each type.
    rare_shards = model.rare.withColumn("shard", F.col("shard") + n_shards)
    schema = f"doc_id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double"

    def run_scoring_pass(pass_docs: DataFrame) -> DataFrame:
        # Sort so that a retried task produces the same blocks.
        sorted_docs = pass_docs.select("doc_id", "text").sortWithinPartitions(
            "doc_id", "text"
        )
        shards_and_requests = union_by_name(
            [
                model.shards,
                rare_shards,
                map_batches(sorted_docs, emit_requests, request_ddl),
            ]
        )
        responses = map_groups(
            shards_and_requests,
            ["shard"],
            handle_requests,
            response_ddl,
            "block",
            n_groups=n_shards,
        )
        score_block = partial(_compute_block_scores, max_depth=max_depth)
        return checkpoint_with_shuffle_cleanup(
            map_groups(responses, ["block"], score_block, schema, "shard")
        )

    n_passes = min(SCORING_PASSES, _required_shard_count(tree_bc.value))
    pass_ids = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_passes))
    scores = union_by_name(
        run_scoring_pass(docs.where(pass_ids == pass_id)) for pass_id in range(n_passes)
    )
    train_tokens = (
        F.lit(int(tree_bc.value.counts[ROOT])).cast("bigint").alias("train_tokens")
    )
    return scores.select(
        "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
