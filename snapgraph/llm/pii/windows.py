"""Tokenize arbitrarily long text in bounded-size windows without affecting the extracted features.

Short lines are batched into one window. A long line is split into several windows, which overlap by
more tokens than a segment and its feature context can span. Each segment is assigned to the one
window that owns its first token.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from snapgraph.llm.pii.features import MAX_TOKENS, TokenSequence
from snapgraph.llm.support import buffers

WINDOW_CHARACTERS = 1 << 19

_OVERLAP_TOKENS = 2 * MAX_TOKENS


class Window(NamedTuple):
    """A window's ``tokens``, the range it owns (``own``), and its line, token and character offsets."""

    tokens: TokenSequence
    own: range
    first_line: int
    first_token: int
    first_character: int = 0


def iter_windows(
    lines: Sequence[str], size: int = WINDOW_CHARACTERS
) -> Iterator[Window]:
    """Yield windows of about ``size`` characters that cover the lines in order."""
    offsets = buffers.sizes_to_offsets([len(line) + 1 for line in lines])
    line_no = first_token = 0
    while line_no < len(lines):
        end = int(np.searchsorted(offsets, offsets[line_no] + size, side="right")) - 1
        if end > line_no:
            tokens = TokenSequence(lines[line_no:end])
            windows = [Window(tokens, range(len(tokens.line)), line_no, first_token)]
        else:
            windows = _split_long_line(lines[line_no], line_no, first_token, size)
            end = line_no + 1
        for window in windows:
            yield window
        line_no = end
        first_token = window.first_token + len(window.tokens.line)


def _split_long_line(
    line: str, line_no: int, first_token: int, size: int
) -> Iterator[Window]:
    start, width, n_context = 0, size, 0
    while start + width < len(line):
        tokens = TokenSequence([line[start : start + width]])
        owned_range = range(n_context, len(tokens.line) - _OVERLAP_TOKENS)
        if len(owned_range) < 2 * _OVERLAP_TOKENS:
            width *= 2
            continue
        yield Window(tokens, owned_range, line_no, first_token, start)
        # The next window has two boundary tokens before the tokens that overlap with this one.
        overlap_start = owned_range.stop - _OVERLAP_TOKENS
        start = start + int(tokens.start[overlap_start])
        first_token = first_token + overlap_start - 2
        width, n_context = size, _OVERLAP_TOKENS + 2
    tokens = TokenSequence([line[start:]])
    yield Window(
        tokens, range(n_context, len(tokens.line)), line_no, first_token, start
    )
