"""Column expressions that detect PII: email addresses, IP addresses, card and phone numbers.

Each kind is matched independently, using leftmost non-overlapping matches. A match that fails
validation is dropped without trying a shorter one. The patterns are possessive and do not restart
inside a run, so matching takes linear time and constant stack depth on any input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientlens.llm.columns import let
from clientlens.llm.spans import find_match_spans

_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            product = (F.ascii(F.substring(digits, -position, 1)) - ord("0")) * (
                2 - position % 2
            )
            return acc + F.when(product > 9, product - 9).otherwise(product)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(extract_digits(value), passes_luhn)


# Kind -> (prefilter, pattern, validator). The cheap prefilter skips most texts that have no match.
_DETECTORS = {
    "email": (
        lambda text: text.contains("@"),
        _EMAIL_PATTERN,
        lambda value: F.lit(True),
    ),
    "ip": (
        lambda text: text.rlike(r"\.[0-9]"),
        _IP_PATTERN,
        lambda value: value.rlike(rf"^(?>{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}$"),
    ),
    "card": (lambda text: F.lit(True), _CARD_PATTERN, _is_valid_card_number),
    "phone": (
        lambda text: text.contains("+"),
        _PHONE_PATTERN,
        lambda value: F.length(extract_digits(value)).between(9, 15),
    ),
}
IDENTIFIER_KINDS = tuple(_DETECTORS)


def find_identifier_spans(text: Column) -> Column:
    """Return spans with ``value`` and ``kind``, in ``IDENTIFIER_KINDS`` order and then by start."""

    def find_spans_for_kind(kind: str) -> Column:
        prefilter, pattern, is_valid = _DETECTORS[kind]
        valid_spans = F.filter(
            find_match_spans(text, pattern), lambda span: is_valid(span.value)
        )
        tagged_spans = F.transform(
            valid_spans, lambda span: span.withField("kind", F.lit(kind))
        )
        return F.when(prefilter(text), tagged_spans).otherwise(F.array())

    return F.concat(*map(find_spans_for_kind, IDENTIFIER_KINDS))
