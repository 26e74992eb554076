"""Language identification with one Bloom filter of character n-grams per language.

The filters are bit-sliced: slot ``i`` of every filter is stored in one bitmask, so ANDing an
n-gram's slots yields every language that contains it. Hits are counted per language and corrected
for the filter's false positive rate, and the highest-scoring language is predicted.

Null texts and texts without letters get ``und`` with score 0, as does every text if the model is
empty. Rows with a null language are excluded from training. Ties are broken by most training text,
then by language name. Texts are never truncated, and each row is classified independently, even if
its id is null or duplicated. Empty input produces empty output. Other columns are never read,
regardless of their names.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientlens.llm.tasks import (
    BLOCK_BYTES,
    Batches,
    split_batches,
    map_batches,
    map_text_column,
)
from clientlens.llm.vectors import list_sums, factorize
from clientlens.llm.words import Subwords
from clientlens.operators.joins import broadcast_if_small
from clientlens.workspace import checkpoint_dataframe

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 3, 4)
NUM_HASHES = 3
# Cap on the combined filter size. Above 512 languages, each gets fewer slots than the default.
MAX_FILTER_BYTES = 64 << 20


def _probe_slot(hash_halves, probe_index: int, slots: int):
    """Compute a slot for each n-gram by double hashing. Accepts NumPy arrays or Spark columns."""
    low, high = hash_halves
    return (low + probe_index * high) % slots


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit ``n % 8`` of ``masks[n // 8, slot]`` stores that slot of the filter for ``languages[n]``.
    """

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram count and the estimated fraction found in each language."""
        subwords = Subwords.of(texts, NGRAM_ORDERS, letters_only=True)
        codes, unique_indices = factorize(subwords.grams)
        high, low = (
            half.view(np.int64)
            for half in divmod(subwords.grams[unique_indices], np.uint64(2**32))
        )
        slots = [
            _probe_slot((low, high), i, self.masks.shape[1]) for i in range(NUM_HASHES)
        ]
        language_masks = np.bitwise_and.reduce([self.masks[:, slot] for slot in slots])

        ngram_counts = list_sums(subwords.per_word()[subwords.tokens], subwords.bounds)
        shares = np.empty((len(texts), len(self.languages)))
        for i, fp_rate in enumerate(self.false_positive_rates):
            in_filter = (language_masks[i // 8] >> i % 8 & 1)[codes]
            hits = list_sums(
                subwords.per_word(in_filter)[subwords.tokens], subwords.bounds
            )
            shares[:, i] = (hits / np.maximum(ngram_counts, 1) - fp_rate) / max(
                1 - fp_rate, 1e-9
            )
        return ngram_counts, shares.clip(0, 1)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        ngram_counts, shares = self.shares(texts)
        shares = np.column_stack([shares, np.zeros(len(texts))])
        best_indices = np.where(
            ngram_counts > 0, shares.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [labels, shares.max(axis=1)], ["lang_pred", "score"]
        )


def _count_ngrams(batches: Batches) -> Batches:
    for batch in batches:
        for language in batch["lang"].unique():
            language_batch = batch.filter(pc.equal(batch["lang"], language))
            for block in split_batches([language_batch], "text", 2 * BLOCK_BYTES):
                subwords = Subwords.of(block["text"], NGRAM_ORDERS, letters_only=True)
                codes, unique_indices = factorize(subwords.grams)
                counts = np.bincount(
                    codes, np.bincount(subwords.tokens)[subwords.gram_words]
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(unique_indices)),
                        "gram": subwords.grams[unique_indices].view(np.int64),
                        "n": counts.astype(np.int64),
                    }
                )


def fit_language_filters(
    docs: DataFrame,
    slots: int = 1 << 20,
    min_share: float = 2e-6,
    min_ratio: float = 0.25,
) -> LanguageFilters:
    """Build the Bloom filters from the ``text`` and ``lang`` columns of all documents.

    An n-gram is added to a language's filter if its relative frequency there is at least
    ``min_share`` and at least ``min_ratio`` times its highest relative frequency in any language.
    The first threshold bounds the filter's load; the second excludes foreign-language quotations.
    """
    labelled_docs = docs.select("lang", "text").filter(F.col("lang").isNotNull())
    counts = checkpoint_dataframe(
        map_batches(labelled_docs, _count_ngrams, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    totals = broadcast_if_small(counts.groupBy("lang").agg(F.sum("n").alias("total")))
    languages = [
        row.lang for row in sorted(totals.collect(), key=lambda r: (-r.total, r.lang))
    ]
    mask_bytes = max(1, -(-len(languages) // 8))
    slots = min(slots, MAX_FILTER_BYTES // mask_bytes)

    share = F.col("n") / F.col("total")
    gram = F.col("gram")
    hash_halves = gram.bitwiseAND(2**32 - 1), F.shiftrightunsigned(gram, 32)
    probes = F.array(*(_probe_slot(hash_halves, i, slots) for i in range(NUM_HASHES)))
    slot_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (F.col("slot") % 64).cast("int")
    )
    bitmaps = (
        counts.join(totals, "lang")
        .withColumn("highest", F.max(share).over(Window.partitionBy("gram")))
        .filter((share >= min_share) & (share >= min_ratio * F.col("highest")))
        .select("lang", F.explode(probes).alias("slot"))
        .groupBy("lang", F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(slot_bit).alias("bits"))
        .toArrow()
    )

    masks = np.zeros((mask_bytes, slots), np.uint8)
    fp_rates = np.zeros(len(languages))
    for i, language in enumerate(languages):
        language_bitmap = bitmaps.filter(pc.equal(bitmaps["lang"], language))
        packed_bits = np.zeros(slots // 64 + 1, "<i8")
        packed_bits[language_bitmap["word"].to_numpy()] = language_bitmap[
            "bits"
        ].to_numpy()
        bits = np.unpackbits(packed_bits.view(np.uint8), count=slots, bitorder="little")
        masks[i // 8] |= bits << i % 8
        fp_rates[i] = bits.mean() ** NUM_HASHES
    return LanguageFilters(languages, masks, fp_rates)


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict ``lang_pred`` per document; ``score`` is the fraction of n-grams in that language."""
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    result_type = "struct<lang_pred: string, score: double>"
    prediction = map_text_column(
        lambda texts: broadcast_filters.value.predict(texts), result_type, "text"
    )
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")
