"""Near-duplicate document detection using DartMinHash signatures and LSH banding.

Two texts match if the weighted Jaccard similarity of their word shingles is at least the
threshold. A duplicate class is a connected component of the resulting similarity graph.

1. Deduplicate exact copies and compute a signature for each distinct text.
2. Bucket texts by signature band. Matching texts share many bands, so each text can skip its
   largest buckets, which limits the skew caused by common passages.
3. Templated texts still create oversized buckets without matching. Count the shingles in those
   buckets and flag texts with too much unique content as ``aloof``. Two flagged texts cannot
   match, so they are never compared.
4. Connect texts with similar signatures within a bucket into candidate groups.
5. Shuffle the full text of candidates only, and verify the matches exactly.

There are no false positives. Steps 2 and 4 each miss a pair exactly at the threshold with
probability at most ``MAX_FALSE_NEGATIVE_RATE``, and more similar pairs far less often. Bucket
sizes are not capped, and the pairs in a bucket are never materialised.

Null, empty and blank texts form one class. A text shorter than a shingle is a single shingle, and
long texts are not truncated. The threshold is inclusive. Every row gets a result, even with a null
or duplicate id; one of any duplicate rows is kept. Empty input produces empty output. Other columns
are ignored or passed through, regardless of their names.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientlens.llm.columns import wrap_rows, text_digest, text_or_empty, unwrap_rows
from clientlens.llm.dart_minhash import Shingles, compute_signatures
from clientlens.llm.linking import find_connected_components, link_within_groups
from clientlens.llm.tasks import Batches, block_slices, split_batches, map_batches
from clientlens.llm.vectors import to_list_array, list_sums, parent_indices
from clientlens.operators.joins import broadcast_if_small, look_up
from clientlens.workspace import checkpoint_dataframe

MAX_FALSE_NEGATIVE_RATE = 1e-5
# Four 16-bit signature values form one 64-bit band key.
ROWS_PER_BAND = 4


def _binomial_lower_bound(trials: int, p: float) -> int:
    """Return the largest k with P(X < k) <= ``MAX_FALSE_NEGATIVE_RATE`` for a binomial X."""
    pmf = (math.comb(trials, n) * p**n * (1 - p) ** (trials - n) for n in range(trials))
    return sum(cdf <= MAX_FALSE_NEGATIVE_RATE for cdf in accumulate(pmf))


@dataclass(frozen=True)
class MatchingConfig:
    """Near-duplicate matching criteria, signature size and per-task block size."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 56
    block_bytes: int = 64 << 10
    # Above this many texts in a bucket, counting shingles is cheaper than comparing the texts.
    crowd: int = 512

    def sign(self, batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in block_slices(batch["text"], row_bytes=64 * self.bands):
                block = batch[row_slice]
                shingles = Shingles.of(block["text"], self.shingle_words)
                bands = (
                    compute_signatures(shingles, self.bands * ROWS_PER_BAND)
                    .view("<i8")
                    .ravel()
                )
                band_lists = to_list_array(
                    bands, np.arange(len(block) + 1) * self.bands
                )
                yield block.drop_columns("text").append_column("bands", band_lists)

    def list_shingles(self, batches: Batches) -> Batches:
        for block in split_batches(batches, "payload"):
            shingles = Shingles.of(block["payload"], self.shingle_words)
            text_idx = parent_indices(np.diff(shingles.bounds))
            yield pa.record_batch(
                {
                    "node": block["node"].take(text_idx),
                    "shingle": shingles.keys.view(np.int64),
                    "share": shingles.weights
                    / list_sums(shingles.weights, shingles.bounds)[text_idx],
                }
            )

    def close_signatures(self, payloads: pa.Array):
        signatures = np.frombuffer(b"".join(payloads.to_pylist()), np.uint8).reshape(
            len(payloads), -1
        )
        min_matches = self.required_agreements
        return (
            lambda idx, candidates: (signatures[candidates] == signatures[idx]).sum(
                axis=1
            )
            >= min_matches
        )

    def similar_texts(self, texts: pa.Array):
        shingles = Shingles.of(texts, self.shingle_words)
        codes, unique_keys = pd.factorize(shingles.keys)
        totals = list_sums(shingles.weights, shingles.bounds)

        def is_similar(idx: int, candidates: np.ndarray) -> np.ndarray:
            query_weights = np.zeros(len(unique_keys))
            span = slice(*shingles.bounds[idx : idx + 2])
            query_weights[codes[span]] = shingles.weights[span]
            overlap = list_sums(
                np.minimum(shingles.weights, query_weights[codes]), shingles.bounds
            )[candidates]
            return (
                overlap / (totals[idx] + totals[candidates] - overlap)
                >= self.threshold - 1e-12
            )

        return is_similar

    @cached_property
    def required_agreements(self) -> int:
        return _binomial_lower_bound(self.bands * ROWS_PER_BAND, self.threshold)

    @property
    def spare_bands(self) -> int:
        """Number of buckets a text can skip and still share one with each matching text."""
        return max(
            0, _binomial_lower_bound(self.bands, self.threshold**ROWS_PER_BAND) - 1
        )


def _deduplicate_texts(docs: DataFrame, config: MatchingConfig) -> DataFrame:
    """Return one ``node`` per distinct text, with ``copies``, ``bands`` and minimum ``doc_id``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signatures = map_batches(
        docs.select("doc_id", text_digest().alias("digest"), "text"),
        config.sign,
        f"doc_id {id_type}, digest binary, bands array<bigint>",
    )
    texts = signatures.groupBy("digest", "bands").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    return checkpoint_dataframe(
        texts.withColumn("node", F.monotonically_increasing_id())
    )


def _assign_lsh_buckets(texts: DataFrame, config: MatchingConfig) -> DataFrame:
    """Assign each ``node`` to LSH buckets (``group``, ``size``) so that matching pairs share one.

    All texts rank buckets in the same order, by size and then key. The first bucket that two
    matching texts share cannot be among the last ``spare_bands`` of either, so those are dropped.
    """
    band_keys = texts.select("node", F.posexplode("bands")).select(
        "node", F.xxhash64("pos", "col").alias("group")
    )
    bucket_stats = band_keys.groupBy("group").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("roster")
    )
    # Merge buckets with identical members into one group, keyed by a hash of those members.
    ranked = (
        look_up(band_keys, bucket_stats.where(F.col("size") > 1), ["group"], "inner")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("size", "roster"))).alias("buckets"))
    )
    smallest_buckets = F.slice(
        "buckets", 1, F.greatest(F.size("buckets") - config.spare_bands, F.lit(0))
    )
    return ranked.select(
        "node", F.inline(F.array_distinct(smallest_buckets)).alias("size", "group")
    )


def _with_payloads(texts: DataFrame, docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and join in the text as ``payload``. Duplicate rows are preserved."""
    join_key = F.struct("doc_id", "digest").alias("key")
    return (
        docs.select(
            "doc_id", text_digest().alias("digest"), text_or_empty().alias("payload")
        )
        .select(join_key, "payload")
        .join(broadcast_if_small(texts.select(join_key, *columns)), "key")
        .select(*columns, "payload")
    )


def find_dissimilar_nodes(
    members: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return the nodes whose ``payload`` has so much unique content that no two of them can match.

    At threshold t, two matching texts share at least 2t / (1 + t) of their mean weight. This is
    impossible if, in both texts, shingles found in no other member exceed the remaining fraction.
    """
    schema = "node bigint, shingle bigint, share double"
    max_unique_share = (1 - config.threshold) / (1 + config.threshold)
    return (
        map_batches(members, config.list_shingles, schema)
        .groupBy("shingle")
        .agg(
            F.min("node").alias("node"),
            F.max("node").alias("last"),
            F.max("share").alias("own"),
        )
        .where(F.col("node") == F.col("last"))
        .groupBy("node")
        .agg(F.sum("own").alias("own"))
        .where(F.col("own") > max_unique_share + 1e-9)
        .select("node")
    )


def _flag_dissimilar_texts(
    texts: DataFrame, buckets: DataFrame, docs: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Add an ``aloof`` flag marking the mutually dissimilar texts in oversized buckets."""
    large_bucket_texts = texts.join(
        buckets.where(F.col("size") > config.crowd), "node", "left_semi"
    )
    dissimilar_nodes = find_dissimilar_nodes(
        _with_payloads(large_bucket_texts, docs, "node"), config
    )
    flags = broadcast_if_small(dissimilar_nodes.withColumn("aloof", F.lit(True)))
    return texts.join(flags, "node", "left").fillna({"aloof": False})


def _find_candidate_groups(
    texts: DataFrame, buckets: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Return each candidate ``node`` and its ``group``, a component of the signature matches."""

    def low_bytes_to_hex(band):
        interleaved = band.bitwiseAND(0x00FF00FF) + F.shiftright(band, 24).bitwiseAND(
            0xFF00FF00
        )
        return F.lpad(F.hex(interleaved), 2 * ROWS_PER_BAND, "0")

    signature = F.unhex(F.array_join(F.transform("bands", low_bytes_to_hex), "")).alias(
        "payload"
    )
    members = buckets.join(texts, "node").select("group", "node", "aloof", signature)
    edges = link_within_groups(members, config.close_signatures, config.block_bytes)
    endpoints = F.explode(F.array("node", "root")).alias("node")
    return (
        find_connected_components(edges)
        .select(endpoints, F.col("root").alias("group"))
        .distinct()
    )


def _assign_duplicate_classes(docs: DataFrame, config: MatchingConfig) -> DataFrame:
    """Assign each distinct text to a duplicate class and flag each class's canonical text."""
    texts = _deduplicate_texts(docs, config)
    buckets = checkpoint_dataframe(_assign_lsh_buckets(texts, config))
    flagged = _flag_dissimilar_texts(texts, buckets, docs, config)
    candidates = _find_candidate_groups(flagged, buckets, config).join(flagged, "node")
    members = _with_payloads(candidates, docs, "group", "node", "aloof").distinct()
    edges = link_within_groups(members, config.similar_texts, config.block_bytes)
    components = texts.drop("bands").join(
        find_connected_components(edges), "node", "left"
    )
    components = components.withColumn("root", F.coalesce("root", "node"))
    canonical = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest"))
    classes = components.groupBy("root").agg(
        canonical.alias("first"), F.sum("copies").alias("class_size")
    )
    return look_up(components, classes, ["root"], "inner").select(
        "digest",
        "copies",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (F.col("digest") == F.col("first.digest")).alias("is_kept_text"),
    )


def near_duplicate_classes(
    docs: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return each document's ``class_id`` (minimum ``doc_id``) and ``class_size`` (row count)."""
    digests = docs.select("doc_id", text_digest().alias("digest"))
    classes = look_up(
        digests, _assign_duplicate_classes(docs, config), ["digest"], "inner"
    )
    return classes.select("doc_id", "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Keep one unchanged row per duplicate class, choosing one with the minimum ``doc_id``."""
    classes = broadcast_if_small(
        _assign_duplicate_classes(docs, config).where(F.col("class_size") > 1)
    )
    rows = wrap_rows(docs, text_digest().alias("digest")).join(
        classes, "digest", "left"
    )
    canonical = rows.where(
        F.col("is_kept_text") & F.col("row.doc_id").eqNullSafe(F.col("class_id"))
    )
    singletons = rows.where(F.col("class_size").isNull())
    return unwrap_rows(singletons).union(
        unwrap_rows(canonical.dropDuplicates(["digest"]))
    )
