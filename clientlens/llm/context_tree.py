"""Frequent word n-grams of a corpus, stored as a pruned suffix tree for broadcasting.

Texts are split on ASCII whitespace, with A to Z lowercased, and followed by one end token. A start
marker is prepended and serves only as context. Tokens are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientlens.llm.packing import pack, unpack
from clientlens.llm.tasks import Batches, split_batches, map_batches
from clientlens.llm.vectors import to_list_array, extend, mix64, element_positions
from clientlens.llm.words import NON_SPACE, Words
from clientlens.workspace import checkpoint_dataframe

TEXT_BLOCK_BYTES = 3 << 20
ROOT = 0

START, _END = mix64(np.array([1, 2], np.uint64))


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens for a batch of texts. Position 0 of each text is its start marker."""

    hashes: np.ndarray
    text: np.ndarray
    position: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = Words.of(texts, NON_SPACE)
        text_idx, position = element_positions(words.counts + 2)
        hashes = np.where(position == 0, START, _END)
        hashes[(position > 0) & (position <= words.counts[text_idx])] = words.hashes
        return cls(hashes, text_idx, position)

    @cached_property
    def followed(self) -> np.ndarray:
        """Mask of the tokens that are followed by another token in the same text."""
        return np.roll(self.position > 0, -1)

    def sequences(self, max_length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the hash of the n-gram ending at each token and a validity mask, for n from 1."""
        keys = self.hashes
        for length in range(1, max_length + 1):
            if length > 1:
                keys = extend(np.roll(keys, 1), self.hashes)
            yield keys, self.position >= length - 1


@dataclass(frozen=True)
class ContextTree:
    """A tree with one node per frequent n-gram, ordered by descending count.

    A node's parent is its n-gram without the first token. The root is the empty sequence, and its
    count is the number of training tokens.
    """

    keys: np.ndarray
    counts: np.ndarray
    depths: np.ndarray
    parents: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    @cached_property
    def _slots(self) -> tuple[np.ndarray, np.uint64]:
        """Node lookup table indexed by leading key bits (-1 on collision), and its bit shift."""
        n_bits = len(self.keys).bit_length() + 4
        shift = np.uint64(64 - n_bits)
        nodes = np.zeros(1 << n_bits, np.int32)
        slots = (self.keys >> shift).view(np.int64)
        nodes[slots] = np.where(
            np.bincount(slots)[slots] > 1, -1, np.arange(len(slots))
        )
        return nodes, shift

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the node index for each n-gram hash, or -1 if the n-gram is not frequent."""
        slots, shift = self._slots
        nodes = slots.take((keys >> shift).view(np.int64)).astype(np.int64)
        collisions = np.flatnonzero(nodes < 0)
        nodes = (nodes + 1) * (self.keys.take(nodes) == keys) - 1
        nodes[collisions] = self._index.get_indexer(keys[collisions])
        return nodes

    def suffixes(self, nodes: np.ndarray, depth: int) -> np.ndarray:
        """Return each node's ancestor at ``depth``, leaving shallower nodes unchanged."""
        for level in range(self.depths[nodes].max(initial=0), depth, -1):
            nodes = np.where(self.depths[nodes] == level, self.parents[nodes], nodes)
        return nodes

    def pack_words(
        self, word_hashes: np.ndarray, bounds: np.ndarray
    ) -> dict[str, pa.Array]:
        """Encode word lists as two columns: node indices for frequent words, hashes for others."""
        nodes = np.maximum(self.find(word_hashes), ROOT)
        return encode_word_columns(nodes, word_hashes.compress(nodes == ROOT), bounds)

    def unpack_words(self, batch: pa.RecordBatch) -> np.ndarray:
        nodes, _ = unpack(batch["nodes"])
        word_hashes = self.keys[nodes]
        rare_idx = np.flatnonzero(nodes == ROOT)
        word_hashes[rare_idx] = batch["rare"].flatten().to_numpy().view(np.uint64)
        return word_hashes


def encode_word_columns(
    nodes: np.ndarray, rare_hashes: np.ndarray, bounds: np.ndarray
) -> dict[str, pa.Array]:
    """Pack node lists, where each ``ROOT`` is a placeholder for the next of ``rare_hashes``."""
    rare_bounds = np.searchsorted(np.flatnonzero(nodes == ROOT), bounds)
    return {
        "nodes": pack(nodes, bounds),
        "rare": to_list_array(rare_hashes.view(np.int64), rare_bounds),
    }


def _find_candidate_sequences(
    texts_df: DataFrame, max_length: int, min_share: float, min_count: int
) -> tuple[np.ndarray, int]:
    """Return a bounded superset of the frequent n-grams and the total token count.

    Each block emits only n-grams with a local relative frequency of at least ``min_share / 2``, so
    a frequent n-gram is undercounted by less than half of the required count.
    """

    def count_per_block(batches: Batches) -> Batches:
        for block in split_batches(batches, "text", TEXT_BLOCK_BYTES):
            tokens = Tokens.of(block["text"])
            n_tokens = len(tokens.hashes) - len(block)
            yield pa.record_batch({"key": [ROOT], "n": [n_tokens]})
            for keys, is_valid in tokens.sequences(max_length):
                unique_keys, counts = np.unique(keys[is_valid], return_counts=True)
                is_frequent = counts >= min_share / 2 * n_tokens
                yield pa.record_batch(
                    {
                        "key": unique_keys[is_frequent].view(np.int64),
                        "n": counts[is_frequent],
                    }
                )

    block_counts_df = map_batches(texts_df, count_per_block, "key bigint, n bigint")
    totals_df = checkpoint_dataframe(
        block_counts_df.groupBy("key").agg(F.sum("n").alias("n"))
    )
    n_tokens = totals_df.where(F.col("key") == ROOT).agg(F.sum("n")).first()[0] or 0
    threshold = max(min_count, min_share * n_tokens) - min_share / 2 * n_tokens
    candidates = totals_df.where(
        (F.col("key") != ROOT) & (F.col("n") >= threshold)
    ).toArrow()
    return candidates["key"].to_numpy().view(np.uint64), n_tokens


def count_frequent_sequences(
    texts_df: DataFrame, max_length: int, min_share: float, min_count: int
) -> ContextTree:
    """Compute exact counts of the n-grams that reach ``min_count`` and ``min_share`` of all tokens.

    There are at most ``2 / min_share`` n-grams of each length, regardless of corpus size.
    """
    candidates, n_tokens = _find_candidate_sequences(
        texts_df, max_length, min_share, min_count
    )
    broadcast_index = texts_df.sparkSession.sparkContext.broadcast(pd.Index(candidates))

    def count_candidates(batches: Batches) -> Batches:
        index = broadcast_index.value
        counts, depths, parents = np.zeros((3, len(index)), np.int64)
        for block in split_batches(batches, "text"):
            tokens = Tokens.of(block["text"])
            parent_keys = np.full(len(tokens.hashes), ROOT)
            for length, (keys, is_valid) in enumerate(tokens.sequences(max_length), 1):
                candidate_idx = index.get_indexer(keys)
                matches = np.flatnonzero(is_valid & (candidate_idx >= 0))
                np.add.at(counts, candidate_idx[matches], 1)
                depths[candidate_idx[matches]], parents[candidate_idx[matches]] = (
                    length,
                    parent_keys[matches],
                )
                parent_keys = keys.view(np.int64)
        columns = {
            "key": index.values.view(np.int64),
            "depth": depths,
            "parent": parents,
            "n": counts,
        }
        yield pa.record_batch(columns).filter(counts > 0)

    schema = "key bigint, depth bigint, parent bigint, n bigint"
    nodes = (
        map_batches(texts_df, count_candidates, schema)
        .groupBy("key")
        .agg(
            *(F.min(name).alias(name) for name in ("depth", "parent")),
            F.sum("n").alias("n")
        )
        .where(F.col("n") >= max(min_count, min_share * n_tokens))
        .toArrow()
        .sort_by([("n", "descending"), ("key", "ascending")])
    )
    root = {"key": ROOT, "depth": 0, "parent": ROOT, "n": n_tokens}
    keys, depths, parents, counts = (
        np.append(root[name], nodes[name].to_numpy()) for name in root
    )
    return ContextTree(
        keys.view(np.uint64), counts, depths, pd.Index(keys).get_indexer(parents)
    )
