"""Candidate segment generation and segment-level feature extraction for PII detection.

A token is a run of letters and digits, or any other single character. A segment is up to
``MAX_TOKENS`` tokens of one line, and every segment is a candidate. To keep plain prose cheap to
process, a model can use its weights to prune segments that cannot exceed its score thresholds.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapgraph.llm.pii.given_names import GIVEN_NAMES
from snapgraph.llm.support import buffers
from snapgraph.llm.support.words import HASH_MULTIPLIER, mix64

MAX_TOKENS = 16
N_FEATURES = 1 << 18

# Context words that typically precede PII.
_CUES = {
    "title": "dr frau herr madame monsieur mr mrs ms prof señor señora",
    "greeting": "attn dear hello hi regards sincerely",
    "name": "name",
    "secret": "apikey bearer key secret token",
    "password": "contraseña passphrase passwd password passwort pwd",
}
# Context words that disambiguate a nearby number.
_HINTS = {
    "phone": "call dial fax mobile phone tel telefon telephone",
    "harmless": "build checksum commit invoice isbn order release section sha version",
}
_CUE_ID_BY_WORD = {
    word: cue_id
    for cue_id, words in enumerate([*_CUES.values(), *_HINTS.values()], 1)
    for word in words.split()
}
_CUE_WINDOW = 4
# Words represented by their literal text instead of their word shape.
_LITERAL_WORDS = frozenset(["at", "dot", "is"])

# Access key prefixes of well-known services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza")

_OBFUSCATED_SYMBOL_PATTERN = re.compile(r"[\[(](?i:at|dot)[\])]")
_PUNCTUATION = ".-_@:+()/,"
(
    _EDGE,
    _NUMBER,
    _LOWER,
    _TITLE,
    _GIVEN_NAME,
    _UPPER,
    _MIXED,
    _KEY,
    _OTHER,
    _FIRST_MARK,
) = range(10)
_N_FAMILIES = _FIRST_MARK + len(_PUNCTUATION)
_MOST_DIGITS, _MOST_WIDTH = 24, 10
_POSITION_MULTIPLIERS = mix64(
    np.arange(1, MAX_TOKENS + 1, dtype=np.uint64)
) | np.uint64(1)
_TOKENS_PER_BATCH = 4096
_BOUNDS_AT_ONCE = 1 << 16
# Upper bounds and scores sum the weights in different orders, so allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-3


class _TokenAttributes(NamedTuple):
    family: int
    shape: int
    digits: int
    above_a_byte: bool
    cue: int


_BOUNDARY_TOKEN = _TokenAttributes(_EDGE, 0, 0, False, 0)


@lru_cache(maxsize=1 << 16)
def _describe_token(token: str) -> _TokenAttributes:
    lower = token.lower()
    n_digits = sum(map("0123456789".__contains__, token))
    if not token.isalnum():
        symbol = {"at": "@", "dot": "."}.get(lower[1:-1], token)
        family = (
            _FIRST_MARK + _PUNCTUATION.index(symbol)
            if symbol in _PUNCTUATION
            else _OTHER
        )
        shape = symbol if symbol in _PUNCTUATION + "=\"'" else "?"
    elif token.startswith(KEY_PREFIXES) and len(token) >= 16:
        family, shape = _KEY, "key"
    elif n_digits == len(token):
        family = _NUMBER
        shape = f"digits {min(n_digits, 20)}"
    elif n_digits:
        has_iban_prefix = (
            token[:2].isupper() and token[:2].isalpha() and token[2:4].isdigit()
        )
        family = _MIXED
        shape = f"mixed {min(len(token) // 4, 5)} {has_iban_prefix}"
    elif token[0].isupper() and lower in GIVEN_NAMES:
        family, shape = _GIVEN_NAME, "given name"
    else:
        family = _LOWER if token.islower() else _TITLE if token.istitle() else _UPPER
        shape = lower if lower in _LITERAL_WORDS else f"word {family} {len(token) == 1}"
    is_large = family == _NUMBER and (n_digits > 3 or int(token) > 255)
    return _TokenAttributes(
        family, crc32(shape.encode()), n_digits, is_large, _CUE_ID_BY_WORD.get(lower, 0)
    )


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return alphanumeric and whitespace lookup tables, indexed by code point."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    return np.strings.isalnum(characters), np.strings.isspace(characters)


def _split(text: str) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize ``text`` and return the start and end offsets (in code points) and the tokens."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    is_alnum, is_space = (
        table.take(code_points) for table in _build_character_tables()
    )
    continues_token = np.zeros(len(code_points) + 1, bool)
    continues_token[1:-1] = is_alnum[1:] & is_alnum[:-1]
    for match in _OBFUSCATED_SYMBOL_PATTERN.finditer(text):
        continues_token[match.start() + 1 : match.end()] = True
    start = np.flatnonzero(~(is_space | continues_token[:-1]))
    end = np.flatnonzero(~(is_space | continues_token[1:])) + 1

    encoded = np.frombuffer(text.encode(), np.uint8)
    byte_offsets = np.flatnonzero(np.append(encoded & 0xC0 != 0x80, True))
    bounds = byte_offsets[np.append(0, np.stack([start, end], axis=1))]
    gaps_and_tokens = buffers.to_binary(encoded, bounds).view(pa.string())
    return start, end, gaps_and_tokens.take(np.arange(1, len(gaps_and_tokens), 2))


def _describe_tokens(tokens: pa.Array) -> tuple[list[_TokenAttributes], np.ndarray]:
    """Return a list of attributes and each token's index into it. Ordinary words share a placeholder."""
    encoded = tokens.dictionary_encode()
    words = encoded.dictionary
    special_words = pa.array([*_CUE_ID_BY_WORD, *_LITERAL_WORDS, *GIVEN_NAMES])
    is_special = pc.is_in(pc.ascii_lower(words), special_words)
    is_word = pc.and_(pc.ascii_is_alpha(words), pc.greater(pc.binary_length(words), 1))
    is_ordinary = pc.and_not(is_word, is_special)
    for has_case, placeholder in (
        (pc.ascii_is_lower, "word"),
        (pc.ascii_is_title, "Word"),
    ):
        words = pc.if_else(pc.and_(is_ordinary, has_case(words)), placeholder, words)
    normalized = words.dictionary_encode()
    attributes = [_describe_token(token) for token in normalized.dictionary.to_pylist()]
    return attributes, normalized.indices.take(encoded.indices).to_numpy()


class CandidateSegments(NamedTuple):
    """A batch of token ranges ``[starts, ends)``, with one row of ``features`` per segment."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class TokenSequence:
    """The concatenated tokens of several lines, with two boundary tokens padding each line.

    Token ``i`` is ``lines[line[i]][start[i]:end[i]]``.
    """

    def __init__(self, lines: Sequence[str]):
        start, end, tokens = _split("\n".join(lines))
        attributes, attr_ids = _describe_tokens(tokens)
        offsets = buffers.sizes_to_offsets([len(line) + 1 for line in lines])
        line = buffers.parent_indices(np.searchsorted(start, offsets))
        positions = np.arange(len(line) + 2 * len(lines) + 2)
        token_positions = positions[: len(line)] + 2 * line + 2

        def pad(values: np.ndarray, fill_value: int) -> np.ndarray:
            padded = np.full(len(positions), fill_value, np.int64)
            padded[token_positions] = values
            return padded

        self.line = pad(line, -1)
        self.start = pad(start - offsets[line], -2)
        self.end = pad(end - offsets[line], -1)
        table = np.array([*attributes, _BOUNDARY_TOKEN], np.int64).T
        self._family, self._shape, n_digits, is_large, cue = table.take(
            pad(attr_ids, -1), axis=1
        )
        self._attached = self.start == np.roll(self.end, 1)
        # A token's outline packs all the attributes used by the inner features into 16 bits.
        outline = np.minimum(n_digits, _MOST_DIGITS) * _N_FAMILIES + self._family
        self._outline = 4 * outline + 2 * is_large + self._attached

        # Find each token's nearest preceding cue on the same line, and the distance to it.
        last_cue_or_boundary = np.maximum.accumulate(
            np.where((cue > 0) | (self.line < 0), positions, 0)
        )
        self._cue_distance = positions - np.append(0, last_cue_or_boundary[:-1])
        self._cue = np.where(
            self._cue_distance <= _CUE_WINDOW, cue[positions - self._cue_distance], 0
        )

        is_at_sign = self._family == _FIRST_MARK + _PUNCTUATION.index("@")
        counts = {
            "edges": self.line < 0,
            "digits": n_digits,
            "large": is_large,
            "at_signs": is_at_sign,
            "words": np.isin(self._family, (_LOWER, _TITLE, _GIVEN_NAME, _UPPER)),
            "spaces": ~self._attached,
        }
        self._totals = {
            name: buffers.sizes_to_offsets(values) for name, values in counts.items()
        }

    def candidates(self) -> Iterator[CandidateSegments]:
        """Yield all candidate segments in batches."""
        for low in range(0, len(self.line), _TOKENS_PER_BATCH):
            starts, ends = self._grid(
                np.arange(low, min(low + _TOKENS_PER_BATCH, len(self.line)))
            )
            yield self._describe_segments(
                starts, ends, self._sum("edges", starts, ends) == 0
            )

    def promising(
        self, weights: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[CandidateSegments]:
        """Yield candidates, pruning those whose score cannot exceed any PII kind's threshold."""
        stop = len(self.line) - 2
        for low in range(2, stop, _BOUNDS_AT_ONCE):
            mask = self._may_beat(
                low, min(low + _BOUNDS_AT_ONCE, stop), weights, thresholds
            )
            rows = np.flatnonzero(mask.any(axis=1))
            for offset in range(0, len(rows), _TOKENS_PER_BATCH):
                batch = rows[offset : offset + _TOKENS_PER_BATCH]
                yield self._describe_segments(*self._grid(low + batch), mask[batch])

    def _may_beat(
        self, low: int, high: int, weights: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return a (start, length) mask of segments whose score upper bound exceeds a threshold.

        Opening and closing features are scored per token. Inner features are scored once per group
        of segments with the same cue and outline. Shape and width features contribute their maximum
        possible weight.
        """

        def sum_weights(features: list[np.ndarray]) -> np.ndarray:
            return sum(weights.take(column, axis=0) for column in features)

        first = np.arange(low, high)
        positions = np.arange(low, high + MAX_TOKENS - 1)
        sizes = np.arange(1, 5)[:, None]
        opening_scores = sum_weights(self._opening(first, sizes[:2]))
        closing_scores = sum_weights(
            self._closing(np.minimum(positions, len(self.line) - 3), sizes)
        )
        widths = np.arange(_MOST_WIDTH + 1)[:, None, None]
        slack = sum_weights(
            [_length_feature(widths, sizes, np.arange(_N_FAMILIES))]
        ).max(axis=0)
        slack += weights.max() - thresholds + _ROUNDING_TOLERANCE

        positions = np.minimum(positions, len(self.line) - 1)
        family = self._family[positions]
        attached = self._attached[positions]
        outline = self._outline[positions]
        codes = (2 * family + attached + 1).astype(np.uint64)
        # Group segments by common prefix; each additional token refines the groups.
        group_ids, member_idx = _factorize(
            self._cue[first] << 16 | outline[: len(first)]
        )
        family_hash = (
            codes[member_idx] - attached[member_idx]
        ) * _POSITION_MULTIPLIERS[0]
        family_bits = 1 << family[member_idx]
        mask = np.zeros((MAX_TOKENS, len(first)), bool)
        for step in range(MAX_TOKENS):
            last = slice(step, step + len(first))
            if step:
                parent_ids, (group_ids, member_idx) = group_ids, _factorize(
                    group_ids << 16 | outline[last]
                )
                family_hash = (
                    family_hash[parent_ids[member_idx]]
                    + codes[member_idx + step] * _POSITION_MULTIPLIERS[step]
                )
                family_bits = (
                    family_bits[parent_ids[member_idx]] | 1 << family[member_idx + step]
                )
            end = np.minimum(first[member_idx] + step + 1, len(self.line))
            inner_scores = sum_weights(
                self._inner(first[member_idx], end, family_hash, family_bits)
            )
            inner_scores += slack[min(step, 3)].take(family[member_idx], axis=0)
            inner_scores[(family_bits & 1 << _EDGE) > 0] = -np.inf
            upper_bound = inner_scores.take(group_ids, axis=0)
            upper_bound += opening_scores[min(step, 1)]
            upper_bound += closing_scores[min(step, 3), last]
            mask[step, np.flatnonzero(upper_bound > 0) // weights.shape[1]] = True
        return mask.T

    def _grid(self, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = first[:, None]
        return starts, np.minimum(starts + np.arange(1, MAX_TOKENS + 1), len(self.line))

    def _sum(self, name: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._totals[name][ends] - self._totals[name][starts]

    def _describe_segments(
        self, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray
    ) -> CandidateSegments:
        """Extract features for the segments that ``mask`` selects from a (start, length) grid."""
        family = self._family
        shape = self._shape
        attached = self._attached
        inner_attached = attached[ends - 1] & (ends - 1 > starts)
        shape_hash = _prefix_hashes(2 * shape[ends - 1] + inner_attached)[mask]
        family_hash = _prefix_hashes(2 * family[ends - 1] + inner_attached)[mask]
        family_bits = np.bitwise_or.accumulate(1 << family[ends - 1], axis=1)[mask]

        first = np.broadcast_to(starts, ends.shape)[mask]
        end = ends[mask]
        last, size = end - 1, np.minimum(end - first, 4)
        width = np.minimum((self.end[last] - self.start[first]) // 4, _MOST_WIDTH)
        features = [
            _hash_feature(1, shape_hash),
            _length_feature(width, size, family[first]),
            *self._inner(first, end, family_hash, family_bits),
            *self._opening(first, size),
            *self._closing(last, size),
        ]
        return CandidateSegments(first, end, np.stack(features, axis=1))

    def _inner(
        self,
        first: np.ndarray,
        end: np.ndarray,
        family_hash: np.ndarray,
        family_bits: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the features that depend only on a segment's cue and its token outlines."""
        n_digits = np.minimum(self._sum("digits", first, end), _MOST_DIGITS)
        n_words = np.minimum(self._sum("words", first, end), 3)
        n_spaces = np.minimum(self._sum("spaces", first + 1, end), 5)
        n_at_signs = np.minimum(self._sum("at_signs", first, end), 2)
        return [
            _hash_feature(0, np.zeros_like(first)),
            _hash_feature(2, family_hash),
            _hash_feature(3, family_hash, self._sum("large", first, end) > 0),
            _hash_feature(4, family_bits, n_spaces > 0),
            _hash_feature(5, family_bits, n_digits),
            _hash_feature(6, n_digits, n_words > 0),
            _hash_feature(7, n_spaces, n_words, n_at_signs, n_digits > 0),
            _hash_feature(15, self._cue[first], family_hash),
        ]

    def _opening(self, first: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
        """Return a segment's left-boundary features. ``size`` is its token count, capped at four."""
        family = self._family
        shape = self._shape
        attached = self._attached
        cue = self._cue[first]
        # Look past the adjacent token when no whitespace intervenes, as in ``1.2.3.4.5``.
        outer_family = family[first - 2] * (attached[first] & attached[first - 1])
        return [
            _hash_feature(
                11, family[first], attached[first] * family[first - 1], outer_family
            ),
            _hash_feature(
                14,
                cue,
                (cue > 0) * self._cue_distance[first],
                (cue > 0) * shape[first - 1],
            ),
            _hash_feature(
                9,
                shape[first],
                (size > 1) * (2 * shape[first + 1] + attached[first + 1]),
            ),
        ]

    def _closing(self, last: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
        """Return a segment's right-boundary features. ``size`` is its token count, capped at four."""
        family = self._family
        shape = self._shape
        attached = self._attached
        end = last + 1
        outer_family = family[end + 1] * (attached[end] & attached[end + 1])
        return [
            _hash_feature(12, family[last], attached[end] * family[end], outer_family),
            _hash_feature(
                10, shape[last], (size > 1) * (2 * shape[last - 1] + attached[last])
            ),
            _hash_feature(13, family[last], family[end], attached[end], size),
        ]


def _length_feature(
    width: np.ndarray, size: np.ndarray, family: np.ndarray
) -> np.ndarray:
    return _hash_feature(8, width, size, family)


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal keys and return each key's group ID and the index of one member per group."""
    encoded = pa.array(keys).dictionary_encode()
    group_ids = encoded.indices.to_numpy().astype(np.int64)
    member_idx = np.empty(len(encoded.dictionary), np.int64)
    member_idx[group_ids] = np.arange(len(keys))
    return group_ids, member_idx


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Return the hash of every prefix of each row."""
    return np.cumsum((codes + 1).astype(np.uint64) * _POSITION_MULTIPLIERS, axis=1)


def _hash_feature(template_id: int, *parts: np.ndarray) -> np.ndarray:
    value = np.full(1, template_id + 1, np.uint64)
    for part in parts:
        value = value * HASH_MULTIPLIER + part.astype(np.uint64)
    return (mix64(value) & np.uint64(N_FEATURES - 1)).astype(np.int32)
