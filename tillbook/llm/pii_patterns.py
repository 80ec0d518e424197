"""Regex-based detection of PII in standard formats. No model is required."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}


class Span(NamedTuple):
    """A PII span [`start`, `end`) in code points; `by_pattern` is false for model-only matches."""

    kind: str
    start: int
    end: int
    by_pattern: bool = True


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def is_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def is_card(value: str) -> bool:
    """Return whether `value` has 14 to 19 digits and a valid Luhn checksum."""
    digits = extract_digits(value)[::-1]
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (
        14 <= len(digits) <= 19
        and (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0
    )


def is_phone(value: str) -> bool:
    return 10 <= len(extract_digits(value)) <= 15


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches per kind that pass validation, in linear time."""
    last_match_end = at_index = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        search_start = max(last_match_end, at_index)
        at_index = domain.start()
        start = search_start + len(
            text[search_start:at_index].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < at_index:
            last_match_end = domain.end()
            yield Span("email", start, last_match_end)
    for kind, is_valid in (("ip", is_address), ("card", is_card), ("phone", is_phone)):
        for match in _NUMERIC_PATTERNS[kind].finditer(text):
            if is_valid(match[0]):
                yield Span(kind, *match.span())
