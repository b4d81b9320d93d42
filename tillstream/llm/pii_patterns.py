"""Regex detection of fixed-format PII: email addresses, IPv4 addresses, payment cards, international phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text range from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int


def _extract_digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(found: str) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(found)
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        12 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


# The regex and validator for each kind. The email and ip patterns deliberately consume runs that are not addresses,
# which the validator then rejects. Otherwise the regex engine would retry from every character of the run.
PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda found: "@" in found,
    ),
    "ip": (r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]++)?", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 9 <= len(_extract_digits(found)) <= 15,
    ),
}

# Every valid match lies within one line and contains one of these characters, so other lines can be skipped.
PREFILTER_PATTERN = "[0-9@]"


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, excluding those that fail validation."""
    spans = []
    line_end = 0
    prefilter = re.compile(PREFILTER_PATTERN)
    while hit := prefilter.search(text, line_end):
        line_start = text.rfind("\n", 0, hit.start()) + 1
        line_end = text.find("\n", hit.start())
        line_end = line_end if line_end >= 0 else len(text)
        for kind, (pattern, is_valid) in PATTERNS.items():
            matches = re.compile(pattern).finditer(text, line_start, line_end)
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return spans
