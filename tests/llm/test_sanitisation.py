"""Tests for PII sanitisation against reference regexes and hand-computed disclosure scores.

All names, addresses and numbers here are synthetic.
"""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from clientlens.llm import jobs, sanitisation
from clientlens.llm.identifiers import find_identifier_spans
from clientlens.llm.sanitisation import (
    DisclosureRule,
    find_personal_data_spans,
    find_revealing_terms,
    sanitise,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    create_documents_df,
    assign_doc_ids,
    read_table_rows,
)
from tests.support.compare import assert_rows, collect_sorted_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_valid_card_number(value):
    luhn_digits = (
        sum(divmod(digit * (1 + n % 2), 10))
        for n, digit in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_detected_spans(spark, texts):
    spans_df = create_documents_df(spark, assign_doc_ids(texts)).select(
        "doc_id", find_identifier_spans(F.col("text"))
    )
    return [
        [(s.kind, s.start, s.end) for s in spans]
        for _, spans in sorted(spans_df.collect())
    ]


def test_identifier_spans_match_reference_regexes(spark):
    rng = random.Random(2)
    fragments = [
        *(
            "a",
            "@",
            ".",
            "-",
            "_",
            " ",
            "+",
            "(",
            "🙂",
            "1",
            "256",
            "0255",
            "a@b.c",
            "1.2.3",
            "\n",
        ),
        *("4111 1111-1111 1111", "4222222222222", "+1 (555) 010-0199", "10.0.0.255"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=12)) for _ in range(1500)),
    ]
    expected = list(map(find_reference_spans, texts))
    assert collect_detected_spans(spark, texts) == expected
    assert {
        kind for spans in expected for kind, _, _ in spans
    } == REFERENCE_PII_RULES.keys()


def test_long_repetitive_inputs_do_not_overflow_stack_or_hang(spark):
    n = 200_000
    texts = [
        "1" * n + ".1",
        "1 " * n,
        "a" * n + "@",
        "a@b" + ".c" * n,
        "a@b.c " * 30_000,
    ]
    actual = collect_detected_spans(spark, texts)
    assert actual[:4] == [[], [], [], [("email", 0, 3 + 2 * n)]]
    assert actual[4] == [("email", 6 * i, 6 * i + 5) for i in range(30_000)]


PII_TEXTS = [
    "Quarnby: ann@example.org has a cardiogram at the clinic",
    "The clinic in quarnby wrote to ANN@example.org about the cardiogram",
    "A cardiogram for ann@example.org of Quarnby, at the clinic",
]
NON_PII_TEXTS = [
    f"the card of visitor {n} to the {'clinic' if n < 3 else 'park'}" for n in range(45)
]


def test_disclosure_score_is_fraction_of_entity_information(spark):
    docs_df = create_documents_df(spark, assign_doc_ids(PII_TEXTS + NON_PII_TEXTS))
    scores_df = (
        find_revealing_terms(docs_df, DisclosureRule(max_share=0.75))
        .groupBy("term", "share")
        .count()
    )
    # The entity appears in 3 of 48 documents and "clinic" in 6, leaving 1 of 4 bits undisclosed.
    clinic_score = 1 - math.log(6 / 3) / math.log(48 / 3)
    expected_scores = {
        "quarnby": 1.0,
        "qua*": 1.0,
        "cardiogram": 1.0,
        "clinic": clinic_score,
        "cli*": clinic_score,
    }
    assert_rows(
        scores_df.filter("count = 3"),
        [(term, score, 3) for term, score in expected_scores.items()],
    )


@pytest.mark.parametrize("broadcast_bytes", [sanitisation.MAX_BROADCAST_BYTES, 0])
def test_generalises_or_redacts_terms_and_preserves_clean_rows(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sanitisation, "MAX_BROADCAST_BYTES", broadcast_bytes)
    clean_rows = [
        *assign_doc_ids([*NON_PII_TEXTS, *EDGE_CASE_TEXTS], 10),
        (None, "x"),
        (None, "x"),
    ]
    duplicate_rows = [(5, "🙂 Zorblat calls +4222222222222 from 10.0.0.1")] * 4
    docs_df = create_documents_df(
        spark, [*assign_doc_ids(PII_TEXTS), *duplicate_rows, *clean_rows]
    )
    sanitised_df = sanitise(docs_df, DisclosureRule(min_texts=3))
    assert_no_python_udfs(sanitised_df)
    redacted_texts = [
        "[REMOVED]: [EMAIL] has a car* at the clinic",
        "The clinic in [REMOVED] wrote to [EMAIL] about the car*",
        "A car* for [EMAIL] of [REMOVED], at the clinic",
    ]
    expected = [
        *assign_doc_ids(redacted_texts),
        *[(5, "🙂 Zorblat calls [PHONE] from [IP]")] * 4,
        *clean_rows,
    ]
    assert collect_sorted_rows(sanitised_df) == collect_sorted_rows(
        create_documents_df(spark, expected)
    )


def test_disclosure_scores_match_brute_force(spark):
    rng = random.Random(3)

    def sample_tokens(template, count):
        return [template.format(int(rng.paretovariate(0.6))) for _ in range(count)]

    samples = [
        (sample_tokens("u{}@b.c", rng.randrange(3)), sample_tokens("Word{}", 6))
        for _ in range(80)
    ]
    samples += samples[:10]
    texts = [" ".join(emails + words) for emails, words in samples]
    rows = [
        (set(emails), {word.lower() for word in words} | {"wor*"})
        for emails, words in samples
    ]

    def compute_disclosure_score(entity, term):
        entity_information = math.log(
            len(rows) / sum(entity in emails for emails, _ in rows)
        )
        cooccurrence_flags = [
            entity in emails for emails, terms in rows if term in terms
        ]
        return (
            1
            + math.log(sum(cooccurrence_flags) / len(cooccurrence_flags))
            / entity_information
        )

    expected = {
        (hashlib.sha256(text.encode()).digest(), term, max_score)
        for text, (emails, terms) in zip(texts, rows)
        for term in terms
        if (
            max_score := max(
                (compute_disclosure_score(entity, term) for entity in emails), default=0
            )
        )
        >= 0.7
    }
    result_df = find_revealing_terms(
        create_documents_df(spark, assign_doc_ids(texts)), DisclosureRule(max_share=0.7)
    )
    assert_rows(result_df, expected)
    assert len({max_score for _, _, max_score in expected}) > 3


def test_masks_every_revealing_term_in_long_text(spark):
    long_text = " ".join(f"café{n}" for n in range(30_000))
    docs_df = create_documents_df(
        spark, assign_doc_ids([f"{long_text} a@b.c", *["café"] * 9])
    )
    assert_rows(
        sanitise(docs_df).filter("doc_id = 0").select("text"),
        [("caf* " * 30_000 + "[EMAIL]",)],
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_empty_input_or_entity_in_every_document(spark, n_rows):
    docs_df = create_documents_df(
        spark, assign_doc_ids(f"a@b.c word {n}" for n in range(n_rows))
    )
    assert_rows(
        find_personal_data_spans(docs_df).select("spans.kind"), [(["email"],)] * n_rows
    )


def test_job_lists_identifier_spans_first(spark, medium_dir):
    rows_by_doc_id = {
        row.doc_id: row for row in jobs.personal_data(spark, medium_dir).collect()
    }
    for document in read_table_rows(medium_dir, "documents"):
        row, spans = rows_by_doc_id.pop(document["doc_id"]), find_reference_spans(
            document["text"]
        )
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans) and bool(row.spans) == bool(spans)
    assert not rows_by_doc_id
