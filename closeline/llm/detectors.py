"""Regex-based PII detectors for email addresses, IP addresses, card numbers and phone numbers.

The patterns use possessive quantifiers and start only where a match is possible, which avoids
quadratic backtracking and regex stack overflows on long runs of letters or digits.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from closeline.llm.spans import find_matches


@dataclass(frozen=True)
class Detector:
    """Detects one `kind` of protected entity: matches of the Java regex `pattern` that pass `is_valid`.

    Invalid matches are dropped entirely. Matches with the same `identity` refer to the same entity.
    Texts that do not contain the literal substring `needs` are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    identity: Callable[[Column], Column] = F.lower
    needs: str = ""

    def find(self, text: Column) -> Column:
        def to_mention(match: Column) -> Column:
            entity = F.concat(F.lit(f"{self.kind}:"), self.identity(match["value"]))
            span_fields = [match[name].alias(name) for name in ("start", "end")]
            return F.struct(
                *span_fields, F.lit(self.kind).alias("kind"), entity.alias("entity")
            )

        valid_matches = F.filter(
            find_matches(text, self.pattern),
            lambda match: self.is_valid(match["value"]),
        )
        return F.when(
            text.contains(self.needs), F.transform(valid_matches, to_mention)
        ).otherwise(F.array())


def find_mentions(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return the detected spans with their `kind` and `entity`, ordered by detector and then start offset."""
    return F.concat(*(detector.find(text) for detector in detectors))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_card_number(value: Column) -> Column:
    """Check for 16 to 19 digits and a valid Luhn checksum, which doubles every second digit from the right."""

    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.when(
        F.length(_extract_digits(value)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


_MAILBOX = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"

EMAIL = Detector(
    "email", rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_LABEL}(?:\.{_LABEL})++", needs="@"
)
IP_ADDRESS = Detector(
    "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
)
CARD_NUMBER = Detector(
    "card", r"[0-9](?:[ -]?[0-9])++", _is_card_number, _extract_digits
)
PHONE_NUMBER = Detector(
    "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, _extract_digits, needs="+"
)

STANDARD_DETECTORS = (EMAIL, IP_ADDRESS, CARD_NUMBER, PHONE_NUMBER)
