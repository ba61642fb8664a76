"""Detect PII in standard formats using regular expressions and checksum validation."""

import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")


class Span(NamedTuple):
    """A labelled text span with zero-based, end-exclusive code point offsets."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# Maps each kind to (prefilter, pattern, validator). Group 1 captures the value. If it fails at the
# start of a character run, it fails throughout that run, so a second alternative consumes the run
# to avoid quadratic matching time.
_PATTERNS = {
    "email": (
        re.compile("@"),
        re.compile(
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
        bool,
    ),
    "ip": (
        re.compile(r"\.[0-9]"),
        re.compile(r"([0-9]++(?:\.[0-9]+){3})|[0-9]+"),
        _is_ip,
    ),
    "card": (re.compile("[0-9]"), re.compile(r"([0-9](?:[ -]?[0-9])++)"), _is_card),
    "phone": (re.compile(r"\+"), re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"), _is_phone),
}
PATTERN_KINDS = tuple(_PATTERNS)


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, excluding those that fail validation."""
    return [
        Span(kind, *match.span())
        for kind, (prefilter, pattern, is_valid) in _PATTERNS.items()
        if prefilter.search(text)
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[1])
    ]
