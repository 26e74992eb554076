"""Weighted word shingles and their DartMinHash signatures (based on Christiani, 2020).

Each shingle defines a unit-rate Poisson process of points ("darts") on a weight-by-rank plane. A
dart hits a text if it falls below the text's weight for that shingle. Each dart is hashed to a
signature coordinate, and each coordinate keeps its lowest-ranked dart. The probability that two
signatures match at a coordinate equals the weighted Jaccard similarity of the texts.

The darts in a unit cell are derived from the cell's hash, and only low-rank cells are visited. A
signature of k coordinates therefore takes about shingles + k log k steps instead of shingles * k.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clientlens.llm.vectors import (
    GOLDEN_RATIO_64,
    extend,
    list_sums,
    mix64,
    factorize,
    parent_indices,
    element_positions,
)
from clientlens.llm.words import NON_SPACE, Words

# Poisson CDF scaled to 64 bits. A cell has one dart for each threshold that its hash reaches.
_POISSON_THRESHOLDS = np.cumsum(
    [2**64 / math.e / math.factorial(n) for n in range(14)]
).astype("u8")
_LABEL_BITS, _WEIGHT_BITS, _RANK_BITS = 16, 30, 34


@dataclass(frozen=True)
class Shingles:
    """Distinct shingles for a batch of texts; those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    keys: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Shingles":
        """Build shingles weighted by 1 + ln(count). Texts under ``shingle_size`` words yield one."""
        words = Words.of(texts, NON_SPACE)
        text_idx, position = element_positions(
            np.maximum(words.counts - shingle_size + 1, 1)
        )
        starts = words.bounds[text_idx] + position
        text_ends = words.bounds[text_idx + 1]
        padded = np.append(words.hashes, np.zeros(shingle_size, np.uint64))
        keys = np.zeros(len(text_idx), np.uint64)
        for offset in range(shingle_size):
            keys = extend(
                keys,
                np.where(
                    starts + offset < text_ends,
                    padded[starts + offset],
                    GOLDEN_RATIO_64,
                ),
            )
        codes, unique_idx = factorize(extend(keys, text_idx.view(np.uint64)))
        bounds = np.searchsorted(text_idx[unique_idx], np.arange(len(texts) + 1))
        return cls(keys[unique_idx], 1 + np.log(np.bincount(codes)), bounds)


def _generate_darts(cell_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Generate the darts in the given cells, returning each dart's cell index and hash."""
    dart_cells, darts = [], []
    active_idx = np.arange(len(cell_hashes))
    for dart_number, threshold in enumerate(_POISSON_THRESHOLDS, 1):
        active_idx = active_idx[cell_hashes[active_idx] >= threshold]
        dart_cells.append(active_idx)
        darts.append(mix64(cell_hashes[active_idx] + np.uint64(dart_number)))
    return np.concatenate(dart_cells), np.concatenate(darts)


def compute_signatures(shingles: Shingles, n_hashes: int) -> np.ndarray:
    """Return ``n_hashes`` coordinates per text, each the 16-bit label of its lowest-ranked dart."""
    # Split each shingle's region into unit-weight strips, and each strip into rank layers.
    shingle_idx, strip = element_positions(np.ceil(shingles.weights).astype(np.int64))
    strip_keys = mix64(extend(shingles.keys[shingle_idx], strip.view(np.uint64)))
    weight_thresholds = (
        np.minimum(shingles.weights[shingle_idx] - strip, 1) * 2**_WEIGHT_BITS
    )
    strip_text_idx = parent_indices(np.diff(shingles.bounds))[shingle_idx]

    total_weights = list_sums(shingles.weights, shingles.bounds)
    darts_per_pass = min(
        n_hashes * (math.log(n_hashes) + 2) / 2, 2 ** (64 - _RANK_BITS - _LABEL_BITS)
    )
    layers_per_pass = np.ceil(darts_per_pass / total_weights).astype(np.int64)
    sentinel = np.iinfo(np.uint64).max
    min_darts = np.full((len(total_weights), n_hashes), sentinel)
    layer_offsets = np.zeros_like(layers_per_pass)
    while (is_incomplete := (min_darts == sentinel).any(axis=1)).any():
        cell_strip_idx, layer = element_positions(
            (layers_per_pass * is_incomplete)[strip_text_idx]
        )
        cell_text_idx = strip_text_idx[cell_strip_idx]
        cell_keys = strip_keys[cell_strip_idx] + (
            layer + layer_offsets[cell_text_idx]
        ).view(np.uint64)
        cell_idx, darts = _generate_darts(mix64(cell_keys))
        is_hit = (darts & np.uint64(2**_WEIGHT_BITS - 1)) < weight_thresholds[
            cell_strip_idx[cell_idx]
        ]
        cell_idx, darts = cell_idx[is_hit], darts[is_hit]

        ranks = layer[cell_idx].view(np.uint64) << _RANK_BITS | darts >> _WEIGHT_BITS
        dart_ids = mix64(darts)
        coordinates = ((dart_ids >> 32) * np.uint64(n_hashes) >> 32).view(np.int64)
        labelled_ranks = ranks << _LABEL_BITS | dart_ids & np.uint64(2**_LABEL_BITS - 1)
        pass_minima = np.full(min_darts.size, sentinel)
        np.minimum.at(
            pass_minima,
            cell_text_idx[cell_idx] * n_hashes + coordinates,
            labelled_ranks,
        )
        min_darts = np.where(
            min_darts == sentinel, pass_minima.reshape(min_darts.shape), min_darts
        )
        layer_offsets += layers_per_pass
    return min_darts.astype("<u2")
