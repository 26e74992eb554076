"""Licence notice detection using conditional compression.

Candidate blocks are built from the words around licence keywords. Each block is compressed with
each template as a raw Zstandard dictionary: the more of the template it contains, the better it
compresses. Templates are ranked by bytes saved, and the top candidates are verified with a
word-level diff, since compression can barely distinguish version 2 from version 3. Documents are
not shuffled.

Null and empty texts have no notices, and long texts are never truncated. When several templates
match the same words, the one with the highest score (matching words minus differing words) is
chosen; ties are broken by most bytes saved, then by template order. Each row is scanned
independently, even if its id is null or duplicated. An empty template list matches nothing. Empty
input produces empty output. Other columns are never read, regardless of their names.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from difflib import SequenceMatcher
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from clientlens.llm.license_templates import standard_templates
from clientlens.llm.tasks import map_text_column

# Fraction of its best-case byte saving that a template must reach to get a word-level diff.
MIN_REDUCTION = 0.35
# Minimum fraction of words that a notice and its template must have in common.
MIN_SIMILARITY = 0.75

# Substrings that mark a block as a candidate.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permi",
    "distribut",
    "released",
    "available",
    "software",
    "conditions",
    "warrant",
)
# Adding or omitting one of these words changes which licence is meant, or whether it applies.
DECISIVE_WORDS = frozenset(
    "not no non nor never except only affero lesser library nc nd sa noncommercial noderivatives "
    "sharealike commercial mozilla gnu under".split()
)

NOTICE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "license": pa.string(),
        "bytes_saved": pa.int32(),
        "similarity": pa.float64(),
        "missing_words": pa.list_(pa.string()),
        "added_words": pa.list_(pa.string()),
    }
)

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version"}


def _normalise_word(word: str) -> str:
    word = word.lower().removesuffix(".0")
    return _SPELLINGS.get(word, word)


def _build_compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    # Keep the compression tables small, since every template has its own compressor.
    params = zstandard.ZstdCompressionParameters.from_level(6, source_size=4096)
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


@dataclass(frozen=True)
class Notice:
    start: int
    end: int
    license: str
    bytes_saved: int
    similarity: float
    missing_words: list[str]
    added_words: list[str]
    merit: int


class _Template:
    def __init__(
        self, licence: str, text: str, baseline_compressor: zstandard.ZstdCompressor
    ) -> None:
        self.license = licence
        self.words = [_normalise_word(word) for word in _WORD_PATTERN.findall(text)]
        license_id_words = {
            _normalise_word(word) for word in _WORD_PATTERN.findall(licence)
        }
        significant_words = DECISIVE_WORDS | license_id_words
        self.required = {
            word
            for word in self.words
            if word in significant_words or word[0].isdigit()
        }
        content = f" {' '.join(self.words)} ".encode()
        self.compressor = _build_compressor(content.center(len(content) + 16))
        self.best_saving = len(baseline_compressor.compress(content)) - len(
            self.compressor.compress(content)
        )

    def may_be_among(self, block_words: set[str]) -> bool:
        """Check whether a block has all required words and enough overlap to possibly match."""
        min_overlap = MIN_SIMILARITY * len(self.words)
        return (
            self.required <= block_words
            and sum(word in block_words for word in self.words) >= min_overlap
        )

    def confirm(self, words: Sequence[str], bytes_saved: int) -> Notice | None:
        """Return the best match for this template, or None if the wording differs materially."""
        template_len = len(self.words)
        anchor = SequenceMatcher(
            None, self.words, words, autojunk=False
        ).find_longest_match()
        padding = template_len // 2
        offset = max(0, anchor.b - anchor.a - padding)
        window = words[offset : anchor.b - anchor.a + template_len + padding]
        *matches, _ = SequenceMatcher(
            None, self.words, window, autojunk=False
        ).get_matching_blocks()
        if not matches:
            return None

        start = matches[0].b
        end = matches[-1].b + matches[-1].size
        template_hits = {run.a + i for run in matches for i in range(run.size)}
        window_hits = {run.b + i for run in matches for i in range(run.size)}
        missing = [word for i, word in enumerate(self.words) if i not in template_hits]
        added = [window[i] for i in range(start, end) if i not in window_hits]
        similarity = 2 * len(template_hits) / (template_len + end - start)
        preceding_words = words[
            max(0, offset + start - matches[0].a - 1) : offset + start
        ]
        is_negated = "not" in preceding_words or "never" in preceding_words
        if (
            is_negated
            or self.required.intersection(missing)
            or DECISIVE_WORDS.intersection(added)
        ):
            return None
        if min(similarity, len(template_hits) / template_len) < MIN_SIMILARITY:
            return None
        score = len(template_hits) - len(missing) - len(added)
        span = offset + start, offset + end
        return Notice(
            *span, self.license, bytes_saved, similarity, missing, added, score
        )


class LicenseScanner:
    """Reusable scanner that matches texts against a set of licence templates."""

    def __init__(self, templates: Sequence[tuple[str, str]]) -> None:
        self.plain = _build_compressor()
        valid_templates = [
            (name, text)
            for name, text in templates
            if name and _WORD_PATTERN.search(text or "")
        ]
        self.templates = [
            _Template(name, text, self.plain) for name, text in valid_templates
        ]
        # If a template has none of the standard keywords, use its longest word as a keyword.
        keyword_pattern = re.compile("|".join(LICENSE_KEYWORDS))
        without_keywords = [
            t.words
            for t in self.templates
            if not any(map(keyword_pattern.search, t.words))
        ]
        self.cue = re.compile(
            "|".join(
                [
                    *LICENSE_KEYWORDS,
                    *(re.escape(max(w, key=len)) for w in without_keywords),
                ]
            )
        )
        self.longest = 2 * max(
            (len(template.words) for template in self.templates), default=1
        )
        self.margin = 4 + max(map(self._farthest_from_cue, self.templates), default=0)
        self._in_block = lru_cache(maxsize=4096)(self._in_block)

    def _cues(self, words: Sequence[str]) -> list[int]:
        return [i for i, word in enumerate(words) if self.cue.search(word)]

    def _farthest_from_cue(self, template: _Template) -> int:
        keyword_positions = self._cues(template.words)
        return max(
            min(abs(i - pos) for pos in keyword_positions)
            for i in range(len(template.words))
        )

    def _blocks(self, words: Sequence[str]) -> Iterator[tuple[int, int]]:
        """Yield word ranges around keywords.

        Long ranges are split into overlapping blocks so that every notice fits within one block.
        """
        ranges: list[list[int]] = []
        for keyword_pos in self._cues(words):
            if not ranges or keyword_pos - self.margin > ranges[-1][1]:
                ranges.append([max(0, keyword_pos - self.margin), 0])
            ranges[-1][1] = keyword_pos + self.margin + 1
        for range_start, range_end in ranges:
            for start in range(
                range_start,
                max(range_start + 1, range_end - self.longest),
                self.longest,
            ):
                yield start, min(range_end, start + 2 * self.longest)

    def ranked(self, words: Sequence[str]) -> list[tuple[int, _Template]]:
        """Return ``(bytes_saved, template)`` pairs meeting the reduction threshold, best first."""
        block = f" {' '.join(words)} ".encode()
        baseline_size = len(self.plain.compress(block))
        savings = (
            (baseline_size - len(t.compressor.compress(block)), t)
            for t in self.templates
        )
        candidates = [
            (saved, t)
            for saved, t in savings
            if saved >= MIN_REDUCTION * t.best_saving - 4
        ]
        return sorted(candidates, key=lambda candidate: -candidate[0])

    def _in_block(self, words: tuple[str, ...]) -> list[Notice]:
        """Find the best notice in the block, then recurse on the words before and after it."""
        block_words = set(words)
        candidates = {
            template
            for template in self.templates
            if template.may_be_among(block_words)
        }
        if not candidates:
            return []
        matches = (
            t.confirm(words, saved)
            for saved, t in self.ranked(words)
            if t in candidates
        )
        best = max(filter(None, matches), key=lambda notice: notice.merit, default=None)
        if best is None:
            return []
        notices_after = (
            _shift_notice(notice, best.end)
            for notice in self._in_block(words[best.end :])
        )
        return [*self._in_block(words[: best.start]), best, *notices_after]

    def notices(self, text: str) -> list[Notice]:
        """Return non-overlapping notices in order, with ``start`` and ``end`` in code points."""
        word_matches = list(_WORD_PATTERN.finditer(text))
        words = tuple(_normalise_word(word[0]) for word in word_matches)
        candidates = [
            _shift_notice(notice, start)
            for start, end in self._blocks(words)
            for notice in self._in_block(words[start:end])
        ]
        is_covered = np.zeros(len(words), bool)
        selected = []
        for notice in sorted(candidates, key=lambda notice: -notice.merit):
            if not is_covered[notice.start : notice.end].any():
                is_covered[notice.start : notice.end] = True
                start, end = (
                    word_matches[notice.start].start(),
                    word_matches[notice.end - 1].end(),
                )
                selected.append(replace(notice, start=start, end=end))
        return sorted(selected, key=lambda notice: notice.start)

    def scan(self, texts: pa.Array) -> pa.Array:
        has_keyword = pc.match_substring_regex(
            texts, self.cue.pattern, ignore_case=True
        )
        notices_by_row: list[list[dict]] = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(has_keyword).to_pylist():
            text = texts[row].as_buffer().to_pybytes().decode(errors="replace")
            notices_by_row[row] = [vars(notice) for notice in self.notices(text)]
        return pa.array(notices_by_row, pa.list_(NOTICE_TYPE))


def _shift_notice(notice: Notice, offset: int) -> Notice:
    return replace(notice, start=notice.start + offset, end=notice.end + offset)


@lru_cache(maxsize=1)
def _get_scanner(templates: tuple[tuple[str, str], ...]) -> LicenseScanner:
    return LicenseScanner(templates)


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] | None = None
) -> DataFrame:
    """Return each document's distinct ``licenses``, sorted by name, and the matched ``notices``.

    ``templates`` holds ``(license_id, notice_text)`` pairs and defaults to
    ``standard_templates()``.
    """
    template_pairs = tuple(standard_templates() if templates is None else templates)
    result_type = from_arrow_type(pa.list_(NOTICE_TYPE))
    notices = map_text_column(
        lambda texts: _get_scanner(template_pairs).scan(texts), result_type, "text"
    )
    license_ids = F.sort_array(F.array_distinct("notices.license")).alias("licenses")
    return docs.select("doc_id", notices.alias("notices")).select(
        "doc_id", license_ids, "notices"
    )
