"""Regex-based detection of email and IPv4 addresses, card numbers and international phone numbers.

Matches are leftmost and non-overlapping within each kind. A match that fails validation is dropped,
and none of its substrings are retried. Every search runs in linear time on any input.
"""

import re
import string
from collections.abc import Iterator

from snapgraph.llm.pii.spans import Span

# Every match contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_patterns(text: str) -> list[Span]:
    """Return all matches, ordered by kind and then by start offset."""
    return [
        *_find_emails(text),
        *(
            Span("ip", *match.span())
            for match in _IP.finditer(text)
            if _is_ip(match[0])
        ),
        *(
            Span("card", *match.span())
            for match in _CARD.finditer(text)
            if _is_card(match[0])
        ),
        *(
            Span("phone", *match.span())
            for match in _PHONE.finditer(text)
            if _is_phone(match[0])
        ),
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backward from each domain; matching the local part first is quadratic."""
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 16 to 19 digits and passes the Luhn check."""
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15
