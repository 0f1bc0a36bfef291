"""Rule-based PII detection using fixed patterns for email addresses, IPv4 addresses, card numbers and phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile("[^0-9]+")


class Span(NamedTuple):
    """A PII span from code point `start` to `end` (exclusive). `base` is true if a fixed pattern found it."""

    kind: str
    start: int
    end: int
    score: float = 1.0
    base: bool = True


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches that pass validation. Runs in linear time."""
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, is_dialable),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def extract_digits(value: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", value)


def passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in reversed(extract_digits(value))]
    return (
        sum(digits[0::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_dialable(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from each `@`; a left-to-right search would retry every offset in a long word."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(value: str) -> bool:
    return all(
        len(octet := digits.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for digits in value.split(".")
    )


def _is_card(value: str) -> bool:
    return 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value)
