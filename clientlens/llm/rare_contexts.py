"""Per-shard processing of suffix tree contexts that are too infrequent to broadcast.

A rare context's *anchor* is its shortest infrequent suffix. Contexts are partitioned by anchor, so
each shard can count its contexts and test them against their suffixes locally.
"""

from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa

from clientlens.llm.context_tree import ROOT, START, ContextTree
from clientlens.llm.packing import pack, unpack
from clientlens.llm.vectors import to_list_array, extend, factorize, parent_indices

_INTEGER_COLUMNS = ("depths", "parents", "choices", "sizes", "counts")
RARE_CONTEXTS_SCHEMA = ", ".join(
    ["contexts array<bigint>, nodes binary, rare array<bigint>"]
    + [f"{name} binary" for name in _INTEGER_COLUMNS]
)


@dataclass(frozen=True)
class RareContexts:
    """Next-word counts for the rare contexts in one shard.

    Context ``i`` corresponds to the next ``sizes[i]`` entries of ``words`` and ``counts``. A
    candidate's parent is either a node of the frequent tree or another candidate, whose ids start
    after the tree's. ``choices`` holds the 1-based mixing weight index, or 0 if not retained.
    """

    keys: np.ndarray
    depths: np.ndarray
    parents: np.ndarray
    choices: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    words: np.ndarray

    @classmethod
    def counted(
        cls, tree: ContextTree, windows: np.ndarray, min_count: int
    ) -> "RareContexts":
        """Count candidate contexts in ``windows``, where row ``d`` holds the symbols at lag ``d``.

        Contexts with no repeated next word are pruned: their leave-one-out probabilities are zero,
        so neither they nor their extensions could pass the gain test.
        """
        parents = np.full(windows.shape[1], ROOT)
        n_nodes = len(tree.keys)
        levels = [
            (tree.keys[:0], *[parents[:0]] * len(_INTEGER_COLUMNS), tree.keys[:0])
        ]
        for depth in range(1, len(windows)):
            words = windows[0]
            keys = reduce(extend, windows[depth:0:-1])
            codes, unique_idx = factorize(keys)
            nodes = tree.find(keys[unique_idx])
            idx = np.flatnonzero(
                ((nodes < 0) & (np.bincount(codes) >= min_count))[codes]
            )
            pair_codes, pair_idx = factorize(extend(keys[idx], words[idx]))
            idx = idx[pair_idx]
            counts = np.bincount(pair_codes)
            candidates = np.flatnonzero(np.bincount(codes[idx[counts > 1]]))
            nodes[candidates] = n_nodes + np.arange(len(candidates))
            context_idx = nodes[codes[idx]] - n_nodes
            valid_idx = np.flatnonzero(context_idx >= 0)
            valid_idx = valid_idx[np.argsort(context_idx[valid_idx])]
            key_idx = unique_idx[candidates]
            contexts = (
                keys[key_idx],
                np.full_like(key_idx, depth),
                parents[key_idx],
                np.zeros_like(key_idx),
            )
            levels.append(
                (
                    *contexts,
                    np.bincount(context_idx[valid_idx]),
                    counts[valid_idx],
                    words[idx[valid_idx]],
                )
            )
            extendable = np.flatnonzero((nodes >= 0)[codes] & (windows[depth] != START))
            windows = windows.take(extendable, axis=1)
            parents = nodes[codes[extendable]]
            n_nodes += len(candidates)
        return cls(*map(np.concatenate, zip(*levels)))

    @classmethod
    def unpacked(cls, tree: ContextTree, row: pa.RecordBatch) -> "RareContexts":
        keys = row["contexts"].flatten().to_numpy().view(np.uint64)
        return cls(
            keys,
            *(unpack(row[name])[0] for name in _INTEGER_COLUMNS),
            tree.unpack_words(row),
        )

    def packed(self, tree: ContextTree) -> dict[str, pa.Array]:
        """Serialise to a single row matching ``RARE_CONTEXTS_SCHEMA``."""
        row = {
            "contexts": to_list_array(
                self.keys.view(np.int64), _single_list_bounds(self.keys)
            )
        }
        row |= tree.pack_words(self.words, _single_list_bounds(self.words))
        for name in _INTEGER_COLUMNS:
            row[name] = pack(values := getattr(self, name), _single_list_bounds(values))
        return row

    @cached_property
    def _owners(self) -> np.ndarray:
        return parent_indices(self.sizes)

    @cached_property
    def _totals(self) -> np.ndarray:
        return np.bincount(self._owners, self.counts).astype(np.int64)

    @cached_property
    def _indexes(self) -> tuple[pd.Index, pd.Index]:
        return pd.Index(self.keys), pd.Index(
            extend(self.keys[self._owners], self.words)
        )

    def anchored(self, tree: ContextTree) -> tuple[np.ndarray, np.ndarray]:
        """Return each repeated next word of an anchor, along with that anchor's frequent parent."""
        parents = self.parents[self._owners]
        mask = (self.counts > 1) & (parents < len(tree.keys))
        return self.words[mask], parents[mask]

    def tested(
        self,
        tree: ContextTree,
        backoff_probs: np.ndarray,
        weights: np.ndarray,
        min_gain: float,
        min_divergence: float,
    ) -> "RareContexts":
        """Return a copy with the best mixing weight chosen for candidates that pass the gain test.

        ``weights`` must start with 0. ``backoff_probs`` holds the leave-one-out probabilities of
        the words returned by ``anchored``.
        """
        is_repeated = self.counts > 1
        context_idx = self._owners[is_repeated]
        words = self.words[is_repeated]
        counts = self.counts[is_repeated]
        pair_lookup = pd.Index(extend(self.keys[context_idx], words))
        parents = self.parents[context_idx] - len(tree.keys)
        loo_probs = (counts - 1) / (self._totals[context_idx] - 1)
        probs = np.zeros(len(counts))
        probs[parents < 0] = backoff_probs
        n_singletons = np.bincount(self._owners[~is_repeated], minlength=len(self.keys))
        gains = np.outer(np.log1p(-weights[1:]), n_singletons)
        thresholds = np.maximum(min_gain, min_divergence * self._totals)
        choices = np.zeros_like(self.choices)
        for depth in np.unique(self.depths):
            idx = np.flatnonzero(self.depths[context_idx] == depth)
            non_anchor_idx = idx[parents[idx] >= 0]
            suffix_idx = pair_lookup.get_indexer(
                extend(self.keys[parents[non_anchor_idx]], words[non_anchor_idx])
            )
            probs[non_anchor_idx] = probs[suffix_idx]
            ratios = loo_probs[idx] / probs[idx]
            for gain, weight in zip(gains, weights[1:]):
                np.add.at(
                    gain,
                    context_idx[idx],
                    counts[idx] * np.log1p(weight * (ratios - 1)),
                )
            is_retained = (self.depths == depth) & (gains.max(axis=0) > thresholds)
            choices[is_retained] = gains[:, is_retained].argmax(axis=0) + 1
            probs[idx] += weights[choices[context_idx[idx]]] * (
                loo_probs[idx] - probs[idx]
            )
        return replace(self, choices=choices)

    def retained(self) -> "RareContexts":
        """Prune to what ``look_up`` needs: contexts with a weight, without depths or parents."""
        mask = self.choices > 0
        pair_mask = mask[self._owners]
        empty = np.zeros(0, np.int64)
        contexts = self.keys[mask], empty, empty, self.choices[mask], self.sizes[mask]
        return RareContexts(*contexts, self.counts[pair_mask], self.words[pair_mask])

    def look_up(self, keys: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return three rows: weight index, context-word count and context count (0 if missing)."""
        context_lookup, pair_lookup = self._indexes
        context_idx = context_lookup.get_indexer(keys)
        pair_idx = pair_lookup.get_indexer(extend(keys, words))
        result = np.zeros((3, len(keys)), np.int64)
        sources = (
            (self.choices, context_idx),
            (self.counts, pair_idx),
            (self._totals, context_idx),
        )
        for row, (values, idx) in zip(result, sources):
            row[idx >= 0] = values[idx[idx >= 0]]
        return result


def _single_list_bounds(values: np.ndarray) -> np.ndarray:
    return np.array([0, len(values)])


def _bloom_cells_and_masks(
    keys: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map each key to a Bloom filter cell index and a 64-bit mask with up to three bits set."""
    bits = (
        np.uint64(1) << (keys >> np.uint64(shift) & np.uint64(63))
        for shift in (0, 6, 12)
    )
    cell_idx = (keys >> np.uint64(32)) * np.uint64(n_cells) >> np.uint64(32)
    return cell_idx.view(np.int64), reduce(np.bitwise_or, bits)


def build_bloom_filter(keys: np.ndarray, n_cells: int) -> np.ndarray:
    cells = np.zeros(n_cells, np.uint64)
    np.bitwise_or.at(cells, *_bloom_cells_and_masks(keys, n_cells))
    return cells


def might_contain(
    filters: np.ndarray, shards: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Test each key against its shard's Bloom filter. Only false positives are possible."""
    cell_idx, masks = _bloom_cells_and_masks(keys, filters.shape[1])
    return (
        filters.take(shards.astype(np.int64) * filters.shape[1] + cell_idx) & masks
        == masks
    )
