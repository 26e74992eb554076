"""Redact personal data and the terms that disclose it (based on Sánchez and Batet, 2016).

The *protected entities* are the addresses and numbers detected by ``identifiers``. An entity ``e``
in a fraction ``p(e)`` of the documents has information content ``-log p(e)``. Its disclosure by a
term ``t`` is the pointwise mutual information ``log p(e | t) - log p(e)``, estimated from
corpus-wide co-occurrence counts. In documents containing the entity, a term that reaches the
disclosure threshold is generalised to a prefix, or removed if the prefix also reaches it. The
entity itself is replaced with its kind. Documents without entities are unchanged.

The implementation uses only DataFrame operations. Term counts are aggregated before the shuffle,
duplicate texts become one weighted row, and entities in exactly the same texts are scored once.

Null and empty texts have no spans and are unchanged; long texts are not truncated. Duplicate rows
count towards probabilities, but only distinct texts count as support. The threshold is inclusive.
Every row gets a result, even with a null or duplicate id, and empty input produces empty output.
Other columns are ignored or passed through, regardless of their names.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientlens.llm.columns import (
    wrap_rows,
    count_below,
    let,
    evaluate_once,
    record,
    text_digest,
    text_or_empty,
    unwrap_rows,
)
from clientlens.llm.identifiers import extract_digits, find_identifier_spans
from clientlens.llm.spans import (
    find_match_spans,
    merge_overlapping_spans,
    replace_spans,
)
from clientlens.operators.joins import (
    MAX_BROADCAST_ROWS,
    look_up,
    repartition_by_keys,
    union_by_name,
)
from clientlens.workspace import checkpoint_dataframe

TERM_PATTERN = r"[\p{L}\p{N}\p{M}]+"
REDACTION_PLACEHOLDER = "[REMOVED]"
MAX_BROADCAST_BYTES = 16 << 20


@dataclass(frozen=True)
class DisclosureRule:
    """Settings for detecting and generalising terms that disclose an entity.

    A term is revealing if it discloses at least ``max_share`` of the entity's information and
    co-occurs with it in at least ``min_texts`` distinct texts. The default is one text, because
    anyone who can search the corpus can re-identify an entity from a unique word. Raise
    ``min_texts`` to preserve words that are merely rare.
    """

    max_share: float = 0.9
    min_texts: int = 1
    stem_length: int = 3

    def generalised(self, term: Column) -> Column:
        return F.concat(F.substring(term, 1, self.stem_length), F.lit("*"))


def _with_identifiers(docs: DataFrame) -> DataFrame:
    identifiers = find_identifier_spans(F.col("text")).alias("identifiers")
    return wrap_rows(docs, text_or_empty().alias("text")).select(
        "*", evaluate_once(identifiers)
    )


def _mask_identifiers() -> Column:
    """Replace identifiers with spaces so that their parts are not tokenised as terms."""
    spans = merge_overlapping_spans(F.col("identifiers"))
    return replace_spans(
        F.col("text"), spans, lambda span: F.repeat(F.lit(" "), span.end - span.start)
    )


def _extract_terms(rule: DisclosureRule) -> Column:
    """Return the text's distinct lowercase terms and their distinct generalisations."""
    tokens = F.regexp_extract_all(_mask_identifiers(), F.lit(TERM_PATTERN), 0)
    return let(
        F.array_distinct(F.transform(tokens, lambda term: F.lower(term))),
        lambda terms: F.concat(
            terms, F.array_distinct(F.transform(terms, rule.generalised))
        ),
    )


def _entity_key(span: Column) -> Column:
    """Hash the entity's kind and normalised value so that formatting variants share a key."""
    digits = F.when(span.kind.isin("card", "phone"), extract_digits(span.value))
    return F.xxhash64(span.kind, digits.otherwise(F.lower(span.value)))


def _get_texts_with_identifiers(docs: DataFrame) -> DataFrame:
    """Return distinct texts containing identifiers, with a ``holder`` id and ``copies`` count."""
    return checkpoint_dataframe(
        _with_identifiers(docs.select("text"))
        .filter(F.size("identifiers") > 0)
        .groupBy("text", "identifiers")
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {"holder": F.monotonically_increasing_id(), "digest": text_digest()}
        )
    )


def _find_entity_mentions(pii_texts: DataFrame, rule: DisclosureRule) -> DataFrame:
    """Return mentions of entities with enough support, keeping one entity per set of texts."""
    entity = F.explode(F.array_distinct(F.transform("identifiers", _entity_key))).alias(
        "entity"
    )
    mentions = pii_texts.select("holder", "copies", entity)
    entity_stats = mentions.groupBy("entity").agg(
        F.count("*").alias("n_texts"),
        F.sum("copies").alias("n_entity"),
        F.bit_xor(F.xxhash64("holder")).alias("texts"),
    )
    supported = entity_stats.filter(F.col("n_texts") >= rule.min_texts)
    deduplicated = supported.groupBy("texts", "n_entity").agg(
        F.min("entity").alias("entity")
    )
    return look_up(mentions, deduplicated.drop("texts"), ["entity"], "inner")


def _filter_rare_terms(
    text_terms: DataFrame, docs: DataFrame, rule: DisclosureRule, is_rare: Column
) -> DataFrame:
    """Add the document frequency of each ``term`` as ``n_term`` and filter by ``is_rare``.

    The most frequent terms are filtered first by broadcast join, so most rows are never shuffled.
    """
    join_key = F.xxhash64("term").alias("key")
    terms = _with_identifiers(docs.select("text")).select(
        F.explode(_extract_terms(rule)).alias("term")
    )
    doc_freqs = checkpoint_dataframe(
        terms.groupBy(join_key).agg(F.count("*").alias("n_term"))
    )
    total = doc_freqs.agg(F.sum("n_term")).first()[0] or 0
    frequent_terms = F.broadcast(
        doc_freqs.filter(F.col("n_term") >= total / MAX_BROADCAST_ROWS)
    )
    candidates = text_terms.select("*", join_key).join(frequent_terms, "key", "left")
    candidates = candidates.filter(F.col("n_term").isNull() | is_rare).drop("n_term")
    return look_up(candidates, doc_freqs, ["key"], "inner").filter(is_rare).drop("key")


def find_revealing_terms(
    docs: DataFrame, rule: DisclosureRule = DisclosureRule()
) -> DataFrame:
    """Return each revealing ``term`` per text ``digest``, with its maximum disclosure ``share``."""
    n_entity = F.col("n_entity")
    n_both = F.col("n_both")
    information = F.log(docs.count() / n_entity)

    def disclosure_share(joint_count: Column) -> Column:
        return F.try_divide(
            information + F.log(joint_count / F.col("n_term")), information
        )

    def meets_threshold(joint_count: Column) -> Column:
        return disclosure_share(joint_count) >= rule.max_share - 1e-12

    pii_texts = _get_texts_with_identifiers(docs)
    mentions = checkpoint_dataframe(
        _find_entity_mentions(pii_texts, rule).filter(information > 0)
    )
    # Join a term to a text's entities only if it is rare enough to disclose at least one of them.
    max_entity_counts = mentions.groupBy("holder").agg(
        F.max(n_entity).alias("n_entity")
    )
    term = F.explode(_extract_terms(rule)).alias("term")
    text_terms = (
        repartition_by_keys(pii_texts, "holder")
        .join(max_entity_counts, "holder")
        .select("holder", n_entity, term)
    )
    rare_terms = checkpoint_dataframe(
        _filter_rare_terms(text_terms, docs, rule, meets_threshold(n_entity)).drop(
            "n_entity"
        )
    )

    pairs = rare_terms.join(mentions, "holder").filter(
        meets_threshold(F.least(n_entity, "n_term"))
    )
    revealing_pairs = (
        pairs.groupBy("entity", "n_entity", "term", "n_term")
        .agg(F.count("*").alias("n_texts"), F.sum("copies").alias("n_both"))
        .filter((F.col("n_texts") >= rule.min_texts) & meets_threshold(n_both))
        .select("entity", "term", disclosure_share(n_both).alias("share"))
    )
    return (
        look_up(pairs, revealing_pairs, ["entity", "term"], "inner")
        .groupBy("holder", "term")
        .agg(F.max("share").alias("share"))
        .join(pii_texts.select("holder", "digest"), "holder")
        .select("digest", "term", "share")
    )


def _find_term_spans(rule: DisclosureRule) -> Column:
    """Return redaction spans for the terms in the sorted array column ``revealing``."""
    revealing_terms = F.col("revealing")

    def is_revealing(term: Column) -> Column:
        return let(
            term,
            lambda t: F.get(
                revealing_terms, count_below(revealing_terms, t)
            ).eqNullSafe(t),
        )

    def redact_term(span: Column) -> Column:
        stem = rule.generalised(F.lower(span.value))
        is_safe = (F.length(span.value) > rule.stem_length) & ~is_revealing(stem)
        stand_in = F.when(is_safe, rule.generalised(span.value)).otherwise(
            REDACTION_PLACEHOLDER
        )
        return _make_span(span, F.lit("term"), stand_in)

    matches = F.filter(
        find_match_spans(_mask_identifiers(), TERM_PATTERN),
        lambda span: is_revealing(F.lower(span.value)),
    )
    return F.when(
        revealing_terms.isNotNull(), F.transform(matches, redact_term)
    ).otherwise(F.array())


def _make_span(at: Column, kind: Column, stand_in: Column) -> Column:
    return record(start=at.start, end=at.end, kind=kind, stand_in=stand_in)


def _with_revealing_terms(docs: DataFrame, rule: DisclosureRule) -> DataFrame:
    """Add each document's identifiers and its ``revealing`` terms, if any.

    If the term lists are too large to broadcast, only documents with identifiers are shuffled.
    """
    rows = _with_identifiers(docs).withColumn("digest", text_digest())
    sorted_terms = F.sort_array(F.collect_list("term")).alias("revealing")
    terms_by_text = checkpoint_dataframe(
        find_revealing_terms(docs, rule).groupBy("digest").agg(sorted_terms)
    )
    estimated_bytes = (
        F.octet_length(F.array_join("revealing", "")) + 16 * F.size("revealing") + 64
    )
    if (
        terms_by_text.agg(F.sum(estimated_bytes)).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(terms_by_text), "digest", "left")
    has_pii = F.size("identifiers") > 0
    return union_by_name(
        [
            rows.filter(has_pii).join(terms_by_text, "digest", "left"),
            rows.filter(~has_pii),
        ]
    )


def _with_spans(docs: DataFrame, rule: DisclosureRule) -> DataFrame:
    def redact_identifier(span: Column) -> Column:
        return _make_span(
            span, span.kind, F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
        )

    spans = F.concat(
        F.transform("identifiers", redact_identifier), _find_term_spans(rule)
    )
    return _with_revealing_terms(docs, rule).select("row", spans.alias("spans"))


def find_personal_data_spans(
    docs: DataFrame, rule: DisclosureRule = DisclosureRule()
) -> DataFrame:
    """Return each document's ``spans`` with ``kind`` and ``stand_in``, identifiers before terms."""
    return _with_spans(docs.select("doc_id", "text"), rule).select(
        "row.doc_id", "spans"
    )


def sanitise(docs: DataFrame, rule: DisclosureRule = DisclosureRule()) -> DataFrame:
    """Return all documents with redacted text. Overlapping spans use the first's replacement."""
    redacted = replace_spans(
        F.col("row.text"),
        merge_overlapping_spans(F.col("spans")),
        lambda span: span.stand_in,
    )
    return unwrap_rows(_with_spans(docs, rule).withColumn("safe", redacted), "safe")
