"""Detect direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive ``end``."""

    kind: str
    start: int
    end: int


def _extract_digits(match: str) -> str:
    return "".join(filter(str.isdigit, match))


def _normalize_ip_address(match: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalize_card_number(match: str) -> str | None:
    digits = _extract_digits(match)
    if not 14 <= len(digits) <= 19:
        return None
    luhn_sum = sum(
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )
    return digits if luhn_sum % 10 == 0 else None


def _normalize_phone_number(match: str) -> str | None:
    digits = _extract_digits(match)
    return digits if 10 <= len(digits) <= 15 else None


# Maps each kind to its pattern and a normalizer that returns None for invalid matches. (*SKIP) does not change
# the matches: it avoids retrying inside a run of characters that just failed, which would take quadratic time.
_DETECTORS: dict[str, tuple[regex.Pattern, Callable[[str], str | None]]] = {
    "email": (
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        str.lower,
    ),
    "ip": (
        regex.compile(r"[0-9]++(*SKIP)\.[0-9]++\.[0-9]++\.[0-9]++"),
        _normalize_ip_address,
    ),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _normalize_card_number),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _normalize_phone_number),
}
IDENTIFIER_KINDS = tuple(_DETECTORS)

_DIGIT_PATTERN = re.compile("[0-9]")


def find_identifiers(text: str) -> list[Span]:
    """Find each kind's leftmost, non-overlapping matches and return the valid ones, ordered by start, then kind."""
    has_at_sign = "@" in text
    has_digit = _DIGIT_PATTERN.search(text)
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, normalize) in _DETECTORS.items()
        if (has_at_sign if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if normalize(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def normalize_identifier(text: str, span: Span) -> str:
    """Return the identifier's canonical ``kind:value`` form, independent of spacing and case."""
    _pattern, normalize = _DETECTORS[span.kind]
    return f"{span.kind}:{normalize(text[span.start : span.end])}"
