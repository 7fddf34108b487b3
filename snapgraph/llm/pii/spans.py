"""PII kinds, the spans that locate them in a text, and span redaction."""

from collections.abc import Iterable
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "ssn", "iban", "secret", "name")


class Span(NamedTuple):
    """A PII match of the given ``kind`` at ``text[start:end]``. Offsets are in code points."""

    kind: str
    start: int
    end: int


def replace_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans share the first one's tag."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
