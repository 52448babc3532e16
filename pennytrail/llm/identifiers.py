"""Detection of direct identifiers (PII) in text: email and IP addresses, card and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple


class Identifier(NamedTuple):
    """A match's code point span (end exclusive) and `value`, normalized for case and separators."""

    kind: str
    start: int
    end: int
    value: str


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _normalize_ip(text: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) < 4 and int(octet) < 256 for octet in octets)
        else None
    )


def _normalize_card(text: str) -> str | None:
    digits = _extract_digits(text)
    if not 12 <= len(digits) <= 19:
        return None
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return digits if (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0 else None


def _normalize_phone(text: str) -> str | None:
    digits = _extract_digits(text)
    return digits if 9 <= len(digits) <= 15 else None


# Maps each kind to a regex that captures the candidate in group 1, and a normalizer that returns
# None if it is invalid. A second regex alternative consumes runs that cannot start a match, which
# keeps the search linear.
_DETECTORS: dict[str, tuple[re.Pattern, Callable[[str], str | None]]] = {
    "email": (
        re.compile(
            r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
        str.lower,
    ),
    "ip": (re.compile(r"([0-9]+(?:\.[0-9]+){3})|[0-9]+"), _normalize_ip),
    "card": (re.compile(r"([0-9](?:[ -]?[0-9])+)"), _normalize_card),
    "phone": (re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"), _normalize_phone),
}

# Cheap bulk prefilters: a text can contain an identifier only if it matches that kind's pattern.
PREFILTER_PATTERNS = {
    "email": r"@[A-Za-z0-9-]+\.",
    "ip": r"\.[0-9]+\.[0-9]+\.[0-9]",
    "card": r"[0-9]([ -]?[0-9]){11}",
    "phone": r"\+[0-9]",
}


def find_identifiers(text: str, kind: str) -> list[Identifier]:
    """Return the leftmost non-overlapping matches for `kind`, dropping any that fail validation."""
    pattern, normalize = _DETECTORS[kind]
    return [
        Identifier(kind, *match.span(), value)
        for match in pattern.finditer(text)
        if match.lastindex and (value := normalize(match[1]))
    ]
