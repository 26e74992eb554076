"""Document fingerprints as invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

Each paragraph digest is inserted into three cells of the table, or sketch. A cell stores a count,
the XOR of its digests and the XOR of their checksums. Subtracting the sketches of two versions
cancels their shared paragraphs, regardless of document length. The difference is decoded by
peeling: a pure cell (one with a single digest) reveals that digest, and removing it can make other
cells pure. If decoding fails, it is retried with wider sketches.

Everything is implemented as column expressions, with no Python on executors and no shuffle. A
sketch is stored as a sorted array of its non-empty cells.

Paragraphs are the distinct non-blank lines, so order and duplicates are ignored. Null, empty and
blank texts have no paragraphs and compare as identical. Long texts are not truncated. Each row is
processed independently, even if its id is null or duplicated, and empty input produces empty
output. Other columns are never read, regardless of their names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientlens.llm.columns import let, evaluate_once, record, repeat_while

NUM_HASHES = 3
# Cells per hash function in a stored fingerprint. Decodes up to about twice this many differences.
SKETCH_WIDTH = 16

_PARAGRAPH_PATTERN = r"[^\x20\x09-\x0D][^\n\r]*"
# Decoding fails if peeling is incomplete after these passes. The retries cover any sketch size.
_PEELING_PASSES = (3, 3, 10)
_RETRIES = (1, 3, 28)
_DIGESTS_SCHEMA = "array<struct<n: int, digest: bigint>>"
_CELLS_SCHEMA = "array<struct<at: bigint, n: int, digest: bigint, check: int>>"


def _make_cell(
    index: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    return record(at=index, n=count, digest=digest, check=checksum)


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.hash(digest), 1)


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of the text's paragraphs."""
    paragraphs = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(_PARAGRAPH_PATTERN), 0
    )
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def _build_cell_updates(digest: Column, sign: Column, width: Column) -> Column:
    """Build the cell updates that insert (``sign`` = 1) or delete (``sign`` = -1) a digest."""
    indices = (
        F.pmod(F.xxhash64(digest, F.lit(i)), width) + i * width
        for i in range(NUM_HASHES)
    )
    return F.array(
        *(_make_cell(index, sign, digest, _checksum(digest)) for index in indices)
    )


def _sum_cell_updates(updates: Column) -> Column:
    """Aggregate the updates by cell index into a sketch, dropping empty cells."""

    def merge(a: Column, b: Column) -> Column:
        return _make_cell(
            a.at, a.n + b.n, a.digest.bitwiseXOR(b.digest), a.check.bitwiseXOR(b.check)
        )

    def aggregate_by_cell(sorted_updates: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return ~F.get(sorted_updates, i).at.eqNullSafe(
                F.get(sorted_updates, i - 1).at
            )

        def sum_group(start: Column, size: Column) -> Column:
            return (
                F.when(size == 1, sorted_updates[start])
                .when(
                    size == 2, merge(sorted_updates[start], sorted_updates[start + 1])
                )
                .otherwise(
                    F.aggregate(
                        F.slice(sorted_updates, start + 2, size - 1),
                        sorted_updates[start],
                        merge,
                    )
                )
            )

        def sum_groups(bounds: Column) -> Column:
            ends = F.slice(bounds, 2, F.size(bounds))
            return F.transform(
                ends, lambda end, i: sum_group(bounds[i], end - bounds[i])
            )

        return let(
            F.filter(F.sequence(F.lit(0), F.size(sorted_updates)), is_boundary),
            sum_groups,
        )

    cells = let(F.sort_array(updates), aggregate_by_cell)
    return F.filter(
        cells, lambda cell: (cell.n != 0) | (cell.digest != 0) | (cell.check != 0)
    )


def build_sketch(digests: Column, width: Column | int = SKETCH_WIDTH) -> Column:
    """Build a sketch from an array of distinct digests."""
    return _sum_cell_updates(
        F.flatten(
            F.transform(
                digests, lambda d: _build_cell_updates(d, F.lit(1), F.lit(width))
            )
        )
    )


def _filter_digests_by_sign(signed_digests: Column, sign: int) -> Column:
    return F.filter(signed_digests, lambda entry: entry.n == sign).digest


def _find_pure_cell_digests(cells: Column) -> Column:
    """Return the distinct digests in pure cells, each with its cell's count."""

    def get_signed_digests(pure_cells: Column, sign: int) -> Column:
        digests = F.array_distinct(_filter_digests_by_sign(pure_cells, sign))
        return F.transform(digests, lambda digest: record(n=F.lit(sign), digest=digest))

    pure_cells_expr = F.filter(cells, lambda cell: _checksum(cell.digest) == cell.check)
    return let(
        pure_cells_expr,
        lambda pure_cells: F.concat(
            get_signed_digests(pure_cells, 1), get_signed_digests(pure_cells, -1)
        ),
    )


def _try_decode(old_sketch: Column, new_sketch: Column, width: Column) -> Column:
    """Decode the symmetric difference of two sketches into a struct of ``width`` and ``found``.

    ``found`` is null if decoding fails. Otherwise, ``n`` is 1 for a digest that is only in the old
    sketch and -1 for one that is only in the new sketch.
    """

    def peel(state: Column) -> Column:
        def remove_digests(pure_digests: Column) -> Column:
            removals = F.flatten(
                F.transform(
                    pure_digests, lambda p: _build_cell_updates(p.digest, -p.n, width)
                )
            )
            remaining_cells = F.when(
                F.size(pure_digests) > 0,
                _sum_cell_updates(F.concat(state.cells, removals)),
            )
            return record(
                cells=remaining_cells, found=F.concat(state.found, pure_digests)
            )

        return let(_find_pure_cell_digests(state.cells), remove_digests)

    def build_result(state: Column) -> Column:
        return record(
            width=width, found=F.when(F.array_size(state.cells) == 0, state.found)
        )

    negated = F.transform(
        new_sketch, lambda cell: _make_cell(cell.at, -cell.n, cell.digest, cell.check)
    )
    initial_state = record(
        cells=_sum_cell_updates(F.concat(old_sketch, negated)), found=F.array()
    )
    initial_state = initial_state.cast(
        f"struct<cells: {_CELLS_SCHEMA}, found: {_DIGESTS_SCHEMA}>"
    )
    return let(
        repeat_while(
            lambda state: F.array_size(state.cells) > 0,
            peel,
            initial_state,
            _PEELING_PASSES,
        ),
        build_result,
    )


def _retry_with_wider_sketches(
    first_attempt: Column, old_digests: Column, new_digests: Column
) -> Column:
    """Rebuild both sketches at increasing widths until decoding succeeds."""

    def retry(attempt: Column) -> Column:
        # The symmetric difference is at least the difference of the set sizes and at most their sum.
        capped_width = F.least(
            8 * attempt.width, F.size(old_digests) + F.size(new_digests)
        )
        next_width = F.greatest(
            2 * attempt.width,
            capped_width,
            F.abs(F.size(old_digests) - F.size(new_digests)),
        )
        return let(
            next_width,
            lambda width: _try_decode(
                build_sketch(old_digests, width),
                build_sketch(new_digests, width),
                width,
            ),
        )

    return repeat_while(
        lambda attempt: attempt.found.isNull(), retry, first_attempt, _RETRIES
    )


def _summarize_difference(attempt: Column, n_old: Column) -> Column:
    removed, added = (
        F.sort_array(_filter_digests_by_sign(attempt.found, sign)) for sign in (1, -1)
    )
    similarity = F.coalesce(
        F.try_divide(n_old - F.size(removed), n_old + F.size(added)), F.lit(1.0)
    )
    summary = record(
        removed=removed,
        added=added,
        likeness=similarity,
        cells=attempt.width * NUM_HASHES,
    )
    return F.when(attempt.found.isNotNull(), summary)


def _serialize_sketch(sketch: Column) -> Column:
    """Serialize each cell's index, count, digest and checksum as hexadecimal."""

    def serialize_cell(cell: Column) -> Column:
        return F.concat_ws(
            ":", *(F.hex(cell[name]) for name in ("at", "n", "digest", "check"))
        )

    return F.concat(
        F.lit("["), F.array_join(F.transform(sketch, serialize_cell), ","), F.lit("]")
    )


def _deserialize_sketch(fingerprint: Column) -> Column:
    def parse_cell(cell: Column) -> Column:
        fields = (F.conv(F.split(cell, ":")[i], 16, -10) for i in range(4))
        return _make_cell(
            *(field.cast(dtype) for field, dtype in zip(fields, ("bigint", "int") * 2))
        )

    return F.transform(
        F.regexp_extract_all(fingerprint, F.lit("[0-9A-F:]+"), 0), parse_cell
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each document's id and its serialized sketch as ``fingerprint``."""
    sketch = build_sketch(paragraph_digests(F.col("text")))
    return docs.select("doc_id", _serialize_sketch(sketch).alias("fingerprint"))


def fingerprint_difference(old: Column, new: Column) -> Column:
    """Diff two stored fingerprints as in ``compare_versions``; null if too different to decode."""
    n_old = (
        F.aggregate(_deserialize_sketch(old).n, F.lit(0), lambda acc, x: acc + x)
        / NUM_HASHES
    )
    return let(
        _try_decode(
            _deserialize_sketch(old), _deserialize_sketch(new), F.lit(SKETCH_WIDTH)
        ),
        lambda attempt: _summarize_difference(attempt, n_old),
    )


def compare_versions(
    docs: DataFrame, version_cols: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Compare each row's ``text`` with the texts in ``version_cols``.

    Returns ``passthrough_cols``, the ``fingerprint`` of ``text``, and one struct named after each
    version column. The struct holds that version's ``fingerprint``, the digests ``removed`` and
    ``added`` relative to ``text``, ``likeness`` (the Jaccard similarity of their paragraphs) and
    the number of ``cells`` used to decode the difference.
    """
    version_indices = range(1, len(version_cols) + 1)
    digests = F.col("digests")
    sketches = F.col("tables")
    attempts = F.col("attempts")
    first_attempts = (
        _try_decode(sketches[0], sketches[i], F.lit(SKETCH_WIDTH).cast("bigint"))
        for i in version_indices
    )
    final_attempts = (
        _retry_with_wider_sketches(attempts[i - 1], digests[0], digests[i])
        for i in version_indices
    )
    steps = {
        "digests": F.transform("texts", paragraph_digests),
        "tables": F.transform(digests, lambda text_digests: build_sketch(text_digests)),
        "attempts": F.array(*first_attempts),
        "final": F.array(*final_attempts),
    }
    df = docs.select(
        F.struct(*passthrough_cols).alias("kept"),
        F.array("text", *version_cols).alias("texts"),
    )
    for name, expr in steps.items():
        df = df.select("*", evaluate_once(expr.alias(name)))
    diff_cols = (
        _summarize_difference(F.col("final")[i - 1], F.size(digests[0]))
        .withField("fingerprint", _serialize_sketch(sketches[i]))
        .alias(name)
        for i, name in zip(version_indices, version_cols)
    )
    return df.select(
        "kept.*", _serialize_sketch(sketches[0]).alias("fingerprint"), *diff_cols
    )
