"""Weighted source mixing by word count, using only DataFrame operations.

Each document gets a pseudo-random hash key. A source's keys are range-partitioned and sorted, and a
running total of word counts locates the cutoff where its budget is exhausted. A budget larger than
the source is filled with full epochs first. Only keys and counts are shuffled: each document's
allocation is determined by comparing its key with its source's cutoff.

A null source is treated as a separate source, and sources without a positive weight contribute
nothing. Null and empty texts have no words and are never sampled; long texts are counted in full. A
null id is treated like any other id. Rows with the same id and text get equal allocations, so if
the cutoff falls on them, the source can fall short of its budget by fewer words than the number of
such rows. Empty input produces empty output. Other columns are ignored or passed through,
regardless of their names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientlens.llm.columns import wrap_rows, text_or_empty, unwrap_rows
from clientlens.operators.joins import broadcast_if_small, get_shuffle_partitions
from clientlens.operators.ranking import with_row_index, with_running_totals
from clientlens.workspace import checkpoint_dataframe

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
RANGES_PER_PARTITION = 8


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = with_row_index(
        docs.select("source").distinct(), [F.col("source").asc_nulls_last()]
    )
    weight_index = (F.col("rows_before") % len(weights)).cast("int")
    return sources.select(
        "source", F.lit([float(w) for w in weights])[weight_index].alias("weight")
    )


def _with_size_and_sort_key(docs: DataFrame, seed: int) -> DataFrame:
    return wrap_rows(
        docs,
        F.struct("source").alias("origin"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", text_or_empty()).alias("key"),
    )


def _with_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's capacity.

    Every iteration except the last saturates at least one more source, so the loop terminates.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_num_active = 0.0, None
    while True:
        is_active = (weight > 0) & (weight * words_per_weight < capacity)
        total_words, capped_words, active_weight, num_active = sources.agg(
            F.sum("source_size"),
            F.sum(F.when((weight > 0) & ~is_active, capacity).otherwise(0.0)),
            F.sum(F.when(is_active, weight)),
            F.count_if(is_active),
        ).first()
        if num_active in (0, prev_num_active):
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, capacity)
            )
        words_per_weight = max(
            words_per_weight,
            (total_words * budget_ratio - capped_words) / active_weight,
        )
        prev_num_active = num_active


def _find_epoch_cutoffs(word_counts: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find each source's partial-epoch cutoff key and the words allocated per row at that key."""
    range_bits = (
        get_shuffle_partitions(word_counts) * RANGES_PER_PARTITION
    ).bit_length()
    # Keys are uniform, so their leading bits split any source into even ranges without sampling.
    key_range = F.shiftright("key", 64 - range_bits)
    running_totals = with_running_totals(
        word_counts, {"words": F.col("words")}, ["key"], key_range, ["origin"]
    )
    remaining_words = F.col("remainder") - F.col("words_before")
    return (
        running_totals.join(budgets, "origin")
        .filter((remaining_words >= 0) & (remaining_words < F.col("words")))
        .select(
            "origin",
            F.col("key").alias("cut_key"),
            F.call_function("div", remaining_words, F.col("copies")).alias("cut_words"),
        )
    )


def _with_allocations(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Add each document's number of full ``epochs`` and ``extra`` words in the partial epoch."""
    keyed_docs = _with_size_and_sort_key(docs, seed)
    word_counts = checkpoint_dataframe(
        keyed_docs.groupBy("origin", "key").agg(
            F.sum("size").alias("words"), F.count("*").alias("copies")
        )
    )
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    sources = checkpoint_dataframe(
        word_counts.groupBy("origin")
        .agg(F.sum("words").alias("source_size"))
        .join(source_weights, "origin", "left")
        .withColumn("weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0)))
    )
    budget = F.round("target").cast("bigint")
    epoch_size = F.greatest("source_size", F.lit(1))
    budgets = broadcast_if_small(
        _with_targets(sources, budget_ratio, max_epochs).withColumns(
            {
                "epochs": F.call_function("div", budget, epoch_size),
                "remainder": budget % epoch_size,
            }
        )
    )
    sampling_plan = broadcast_if_small(
        budgets.join(_find_epoch_cutoffs(word_counts, budgets), "origin", "left")
    )
    extra_words = (
        F.when(F.col("key") < F.col("cut_key"), F.col("size"))
        .when(F.col("key") == F.col("cut_key"), F.least("cut_words", "size"))
        .otherwise(0)
    )
    return keyed_docs.join(sampling_plan, "origin").withColumn("extra", extra_words)


def allocate_word_budget(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each document contributes to the mix.

    Returns each document's word count (``size``) and allocated words (``taken``), along with its
    source's ``source_size`` and ``target``.

    ``weights`` has the columns ``source`` and ``weight``. The total budget is ``budget_ratio``
    times the corpus word count, and each source is capped at ``max_epochs`` times its own word
    count. Each source contributes its target, rounded to the nearest word.
    """
    allocated_words = F.col("epochs") * F.col("size") + F.col("extra")
    return _with_allocations(docs, weights, budget_ratio, max_epochs, seed).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        allocated_words.alias("taken"),
        "origin.source",
    )


def _truncate_to_words(text: Column, num_words: Column) -> Column:
    suffix = F.element_at(
        F.split(text, F.lit(WORD_PATTERN), (num_words + 1).cast("int")), -1
    )
    return F.left(text, F.length(text) - F.length(suffix))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Build the mix defined by ``allocate_word_budget``, one row per sampled document and epoch.

    Adds or replaces ``epoch`` (zero-based) and ``taken`` (the row's word count). The document at a
    source's cutoff is truncated to fit the remaining budget.
    """
    allocations = _with_allocations(docs, weights, budget_ratio, max_epochs, seed)
    text = F.col("row.text")
    allocated_words = F.col("taken")
    word_count = F.col("size")
    words_per_epoch = F.concat(
        F.array_repeat(word_count, F.col("epochs").cast("int")), F.array("extra")
    )
    epoch_rows = allocations.select(
        "row", "size", F.posexplode(words_per_epoch).alias("epoch", "taken")
    )
    output_text = F.when(
        allocated_words < word_count, _truncate_to_words(text, allocated_words)
    ).otherwise(text)
    return unwrap_rows(
        epoch_rows.filter(allocated_words > 0).withColumn("kept", output_text),
        "kept",
        "epoch",
        "taken",
    )
