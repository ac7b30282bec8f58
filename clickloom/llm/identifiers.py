"""Detect PII in a single text: identifiers whose format can be validated, and candidates that may be PII."""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

KINDS = ("email", "ip", "card", "phone")
# Every identifier contains one of these characters, so texts without a match can be skipped.
PREFILTER_PATTERN = "[0-9@]"

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@(?:[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IPV4_ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CONTIGUOUS_CARD = re.compile(r"[0-9](?<![0-9A-Za-z][0-9])[0-9]{15,18}(?![0-9A-Za-z])")

# Matches digit groups, or alphanumeric runs optionally joined by separators.
_CANDIDATE = re.compile(
    r"\+?\(?[0-9]++(?:[ ()./-]{1,2}[0-9]++)*(?![A-Za-z@_])|[A-Za-z0-9]++(?:[._%+@/-]++[A-Za-z0-9]++)*+"
)
_PREFILTER = re.compile(PREFILTER_PATTERN)
_NOT_DIGITS = re.compile("[^0-9]+")
_FEWEST_CHARACTERS, _FEWEST_DIGITS = 6, 3


def find_formatted_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for email addresses, IPv4 addresses, card numbers and international phone numbers.

    Matches are leftmost and do not overlap within a kind. A match that fails validation (IP: octets up to 255; card:
    16 to 19 digits passing the Luhn check; phone: 8 to 15 digits) is discarded entirely. Runs in linear time.
    """
    rules = (
        ("ip", _IPV4_ADDRESS, _is_ipv4_address),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    spans = (
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in pattern.finditer(text)
        if is_valid(m[0])
    )
    return [*(("email", *span) for span in _find_emails(text)), *spans]


def find_adjacent_number_spans(
    text: str, matched_spans: list[tuple[str, int, int]]
) -> list[tuple[str, int, int]]:
    """Return card and phone numbers missing from ``matched_spans`` because they are adjacent to another number."""
    cards = [
        ("card", *m.span()) for m in _CONTIGUOUS_CARD.finditer(text) if _is_card(m[0])
    ]
    excluded = sorted(
        span[1:] for span in (*matched_spans, *cards) if span[0] != "phone"
    )
    gaps = zip(
        accumulate((end for _, end in excluded), max, initial=0),
        [*(start for start, _ in excluded), len(text)],
    )
    phones = [
        ("phone", *m.span())
        for gap in gaps
        for m in _PHONE.finditer(text, *gap)
        if _is_phone(m[0])
    ]
    has_no_overlap = _make_no_overlap_check(matched_spans)
    return [span for span in (*cards, *phones) if has_no_overlap(*span[1:])]


def find_candidate_spans(
    text: str, matched_spans: list[tuple[str, int, int]]
) -> Iterator[tuple[int, int]]:
    """Yield spans of 6+ characters that contain 3+ digits or an @ and do not overlap ``matched_spans``."""
    has_no_overlap = _make_no_overlap_check(matched_spans)
    position = 0
    while prefilter_match := _PREFILTER.search(text, position):
        position += len(
            text[position : prefilter_match.start()].rstrip(_LOCAL_PART_CHARS + "/(")
        )
        while position < prefilter_match.end():
            match = _CANDIDATE.search(text, position)
            if not match:
                return
            start, position = match.span()
            is_identifier_like = (
                "@" in match[0] or len(_NOT_DIGITS.sub("", match[0])) >= _FEWEST_DIGITS
            )
            if (
                is_identifier_like
                and position - start >= _FEWEST_CHARACTERS
                and has_no_overlap(start, position)
            ):
                yield start, position


def _make_no_overlap_check(
    matched_spans: list[tuple[str, int, int]],
) -> Callable[[int, int], bool]:
    spans = sorted(span[1:] for span in matched_spans)
    max_ends = [0, *accumulate((end for _, end in spans), max)]
    return lambda start, end: max_ends[bisect_left(spans, (end,))] <= start


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning outwards from each @; a left-to-right search would be quadratic on long words."""
    min_start = 0
    for match in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < match.start() and len(match[0]) > 1:
            yield start, match.end()
            min_start = match.end()
        else:
            min_start = match.start() + 1


def _is_ipv4_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(value: str) -> bool:
    digits = _NOT_DIGITS.sub("", value)
    if not 16 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_phone(value: str) -> bool:
    return 8 <= len(_NOT_DIGITS.sub("", value)) <= 15
