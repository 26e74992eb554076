"""Column expression helpers for per-row computation and for passing whole rows through a plan."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def text_digest() -> Column:
    """Return the binary SHA-256 digest of the text, treating null as an empty string."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def wrap_rows(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest each row in a ``row`` struct next to ``extra_cols`` to avoid column name collisions."""
    return docs.select(F.struct("*").alias("row"), *extra_cols)


def unwrap_rows(
    df: DataFrame, text_col: str | None = None, *extra_cols: str
) -> DataFrame:
    """Reverse ``wrap_rows``, optionally replacing the text and adding or overwriting columns.

    If the documents have an ``n_chars`` column, it is recomputed wherever the text changed.
    """
    row = F.col("row")
    if text_col:
        if "n_chars" in df.schema["row"].dataType.names:
            length = F.length(text_col).cast(
                df.schema["row"].dataType["n_chars"].dataType
            )
            unchanged = F.col(text_col).eqNullSafe(F.col("row.text"))
            row = row.withField(
                "n_chars", F.when(unchanged, F.col("row.n_chars")).otherwise(length)
            )
        row = row.withField("text", F.col(text_col))
    for name in extra_cols:
        row = row.withField(name, F.col(name))
    return df.select(row.alias("row")).select("row.*")


def record(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, even if ``body`` uses it repeatedly or in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(*named_cols: Column) -> Column:
    """Emit the columns through a generator so the optimizer cannot duplicate them downstream."""
    return F.inline(F.array(F.struct(*named_cols)))


def repeat_while(
    condition: Callable[[Column], Column],
    step: Callable[[Column], Column],
    initial_state: Column,
    batch_sizes: Sequence[int],
) -> Column:
    """Apply ``step`` to the state while ``condition`` holds, at most ``sum(batch_sizes)`` times.

    Spark cannot exit a loop early and copies the state even on a no-op iteration. Iterations are
    therefore batched, so that skipping a whole batch costs only one copy.
    """

    def run_iteration(state: Column, _: Column) -> Column:
        return F.when(condition(state), step(state)).otherwise(state)

    def run_batch(state: Column, iterations: Column) -> Column:
        return F.when(
            condition(state), F.aggregate(iterations, state, run_iteration)
        ).otherwise(state)

    return F.aggregate(
        F.array(*(F.array_repeat(F.lit(0), n) for n in batch_sizes)),
        initial_state,
        run_batch,
    )


def index_range(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``."""
    return F.slice(F.sequence(F.lit(0), count), 1, count)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the n + 1 cumulative results of ``combine`` over n integers, starting from 0.

    Appending copies the array, so the input is processed in chunks of about sqrt(n) elements.
    """

    def scan(array: Column, initial: Column) -> Column:
        def step(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

        return F.aggregate(array, F.array(initial), step)

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks, lambda c: F.aggregate(c, F.lit(0), lambda acc, x: combine(acc, x))
        )
        scanned = let(
            scan(totals, F.lit(0)),
            lambda prefixes: F.transform(
                chunks,
                lambda chunk, i: F.slice(scan(chunk, prefixes[i]), 2, F.size(chunk)),
            ),
        )
        return F.concat(F.array(F.lit(0)), F.flatten(scanned))

    def split_into_chunks(array: Column) -> Column:
        chunk_size = F.sqrt(F.size(array)).cast("int") + 1
        starts = F.sequence(F.lit(1), F.size(array) + 1, chunk_size)
        return F.transform(starts, lambda start: F.slice(array, start, chunk_size))

    return let(let(values, split_into_chunks), scan_chunks)


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, by binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    exponents = F.sequence(
        F.log2(F.size(sorted_array) + 1).cast("int"), F.lit(0), F.lit(-1)
    )
    return F.aggregate(exponents, F.lit(0), advance)
