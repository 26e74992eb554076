"""Vectorized tokenization of text batches into hashed words and character n-grams."""

import string
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clientlens.llm.vectors import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    extend,
    mix64,
    factorize,
    element_positions,
)

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return bytes(
        SPACE if chr(byte) in separators else byte for byte in range(256)
    ).lower()


# Translation tables that define word characters. Both treat non-ASCII characters as part of a word.
NON_SPACE = _build_translation_table(string.whitespace)
ALPHANUMERIC = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges in a shared buffer.

    Text ``i`` starts at byte ``text_starts[i]`` and contains words ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize the texts, lowercasing A-Z. Null texts produce no words."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        text_starts = lengths_to_bounds(pc.binary_length(terminated).to_numpy())
        content = terminated.buffers()[2].to_pybytes()[: text_starts[-1]]
        # Pad the buffer so an 8-byte read from the start of any word stays in bounds.
        data = np.frombuffer(content.translate(translation_table) + b" " * 8, np.uint8)
        boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, starts, ends, text_starts, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunk(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            remaining = end - start
            return mix64(
                (uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view("u8") * GOLDEN_RATIO_64
            )

        hashes = hash_chunk(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        parents, positions = element_positions(
            (self.ends[long_words] - self.starts[long_words] - 1) // 8
        )
        indices = long_words[parents]
        np.add.at(
            hashes,
            indices,
            mix64(
                hash_chunk(
                    self.starts[indices] + 8 * (positions + 1), self.ends[indices]
                )
            ),
        )
        return hashes

    def joined(self, indices: np.ndarray) -> bytes:
        """Concatenate the selected words, each followed by a space."""
        parents, positions = element_positions(
            self.ends[indices] - self.starts[indices] + 1
        )
        return self.data[self.starts[indices][parents] + positions].tobytes()

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        return self.joined(indices).split(b" ")[:-1]


@cache
def _build_letter_mask() -> np.ndarray:
    """Build a boolean mask of the Unicode code points that are letters."""
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


@dataclass(frozen=True)
class Subwords:
    """The character n-grams in a batch of texts, computed once per distinct word.

    Text ``i`` consists of the word ids ``tokens[bounds[i]:bounds[i + 1]]``, and the hashed
    n-gram ``grams[j]`` belongs to the word with id ``gram_words[j]``.
    """

    tokens: np.ndarray
    bounds: np.ndarray
    word_hashes: np.ndarray
    grams: np.ndarray
    gram_words: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, orders: Sequence[int], letters_only: bool = False
    ) -> "Subwords":
        """Extract n-grams of the given orders from lowercased words padded with boundary markers.

        With ``letters_only``, non-letter characters are treated as word boundaries.
        """
        words = Words.of(texts, ALPHANUMERIC)
        tokens, unique_indices = factorize(words.hashes)
        vocab_text = " " + words.joined(unique_indices).decode(errors="replace").lower()
        code_points = np.frombuffer(vocab_text.encode("utf-32-le"), "<u4")
        word_ids = np.cumsum(code_points == SPACE, dtype=np.int32) - 1
        is_word_char = (
            _build_letter_mask()[code_points] if letters_only else code_points != SPACE
        )
        symbols = np.where(is_word_char, code_points, SPACE).astype(np.uint64)

        grams, gram_words = [], []
        hashes = symbols
        within_word = np.ones(len(code_points), bool)
        for order in range(1, max(orders) + 1):
            if order > 1:
                hashes = extend(hashes[:-1], symbols[order - 1 :])
            if order > 2:
                within_word = within_word[: len(hashes)] & is_word_char[order - 2 : -1]
            if order in orders:
                is_valid = {
                    1: is_word_char,
                    2: is_word_char[:-1] | is_word_char[1:],
                }.get(order, within_word)
                grams.append(mix64(hashes[is_valid]))
                gram_words.append(word_ids[: len(hashes)][is_valid])
        return cls(
            tokens,
            words.bounds,
            words.hashes[unique_indices],
            np.concatenate(grams),
            np.concatenate(gram_words),
        )

    def per_word(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum n-gram values by distinct word, or count the n-grams if ``values`` is None."""
        return np.bincount(self.gram_words, values, len(self.word_hashes))
