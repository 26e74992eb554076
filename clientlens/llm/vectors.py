"""NumPy utilities for hashing and for ragged arrays (many short lists stored in one flat array).

List offsets are given by ``bounds``: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values that maps zero to zero."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def extend(sequences: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one appended symbol. The empty sequence has hash 0."""
    return mix64(sequences) + symbols


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def element_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent list index and its position within that list."""
    parents = parent_indices(lengths)
    return parents, np.arange(len(parents)) - lengths_to_bounds(lengths)[parents]


def list_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each list as float64, or 0 for an empty list."""
    sums = np.zeros(len(bounds) - 1)
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=np.float64)
    return sums


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-based code for each key and the index of one occurrence of each code."""
    codes, uniques = pd.factorize(keys)
    unique_indices = np.empty(len(uniques), np.int64)
    unique_indices[codes] = np.arange(len(keys))
    return codes, unique_indices


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
