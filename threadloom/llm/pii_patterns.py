"""Regex patterns and validators for PII that can be identified without context."""

from __future__ import annotations

import re
from collections.abc import Iterator

# Email candidates without a domain are matched and then rejected, and numbers are matched only from
# their first digit. Both keep matching linear-time on very long words.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Every valid match contains at least one of these characters.
_PREFILTER = re.compile(r"[0-9@]")

PATTERN_KINDS = ("email", "ip", "card", "phone")


def match_patterns(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each pattern's leftmost matches that pass validation."""
    if not _PREFILTER.search(text):
        return
    matchers = (
        (_EMAIL, _has_domain),
        (_IP, _is_ip),
        (_CARD, _is_card),
        (_PHONE, _is_phone),
    )
    for kind, (pattern, is_valid) in zip(PATTERN_KINDS, matchers):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def luhn_sum(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def _has_domain(match: str) -> bool:
    return "@" in match


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    return 13 <= len(digits := extract_digits(match)) <= 19 and luhn_sum(digits) == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(extract_digits(match)) <= 15
