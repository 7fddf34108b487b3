"""Semi-Markov conditional random field (Sarawagi and Cohen, 2004).

The model labels whole segments rather than tokens. The score of a line's labelling is the sum of
its entities' feature weights, plus a transition weight for each pair of adjacent entities; tokens
outside entities score zero. Dynamic programming over segments of bounded length selects
boundaries and entity kinds jointly.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from snapgraph.llm.pii.features import (
    MAX_TOKENS,
    N_FEATURES,
    CandidateSegments,
    TokenSequence,
)
from snapgraph.llm.pii.spans import KINDS, Span
from snapgraph.llm.pii.windows import WINDOW_CHARACTERS, Window, iter_windows

# (line, labelled entity spans)
Example = tuple[str, Sequence[Span]]
# (end token, start token, kind index, score)
Segment = tuple[int, int, int, float]

_LINES_PER_STEP = 64
_CHARACTERS_PER_STEP = 1 << 15
_LEARNING_RATE = 0.4
# Negative, so that segments unlike any training example are not predicted as entities.
_INITIAL_WEIGHT = -0.4


@dataclass(frozen=True)
class SemiMarkovCrf:
    """CRF model with ``weights`` per feature and kind, and ``transitions`` between kinds."""

    weights: np.ndarray
    transitions: np.ndarray

    def find(
        self, lines: Sequence[str], window_size: int = WINDOW_CHARACTERS
    ) -> Iterator[tuple[int, Span]]:
        """Yield (line index, span) for each entity in the highest-scoring labelling of each line."""
        locations = {}
        for window in iter_windows(lines, window_size):
            locations.update(self._segments(window))
        for segment in viterbi_decode(list(locations), self.transitions):
            line_index, start, end = locations[segment]
            yield line_index, Span(KINDS[segment[2]], start, end)

    def _segments(
        self, window: Window
    ) -> Iterator[tuple[Segment, tuple[int, int, int]]]:
        """Yield the window's candidate segments, each with its (line, start, end) location."""
        # Prune segments that cannot outscore non-entity tokens even with the best transitions.
        transition_bonus = np.maximum(self.transitions, 0)
        prune_threshold = -(transition_bonus.max(axis=0) + transition_bonus.max(axis=1))
        tokens, owned_range, line_offset, token_offset, char_offset = window
        for starts, ends, features in tokens.promising(self.weights, prune_threshold):
            scores = self.scores(features)
            is_owned = (starts >= owned_range.start) & (starts < owned_range.stop)
            indices, kind = np.nonzero((scores > prune_threshold) & is_owned[:, None])
            start, end = starts[indices], ends[indices]
            segments = (
                end + token_offset,
                start + token_offset,
                kind,
                scores[indices, kind],
            )
            locations = (
                tokens.line[start] + line_offset,
                tokens.start[start] + char_offset,
                tokens.end[end - 1] + char_offset,
            )
            yield from zip(
                *(
                    zip(*(c.tolist() for c in columns))
                    for columns in (segments, locations)
                )
            )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the score of each segment for each entity kind."""
        return sum(self.weights[column] for column in features.T)


def viterbi_decode(
    segments: Sequence[Segment], transitions: np.ndarray
) -> list[Segment]:
    """Select the highest-scoring set of non-overlapping segments using semi-Markov Viterbi."""
    segments = sorted(segments)
    ends = [end for end, *_ in segments]
    path_scores, backpointers = [], []
    # best[n] is the (score, last segment index) of the best path over the first n segments.
    best = [(0.0, -1)]
    for index, (_, start, kind, score) in enumerate(segments):
        adjacent = range(bisect_left(ends, start), bisect_right(ends, start))
        candidates = [
            (path_scores[i] + transitions[segments[i][2], kind], i) for i in adjacent
        ]
        prev_score, prev_index = max([best[adjacent.start], *candidates])
        path_scores.append(prev_score + score)
        backpointers.append(prev_index)
        best.append(max(best[-1], (prev_score + score, index)))

    path, index = [], best[-1][1]
    while index >= 0:
        path.append(segments[index])
        index = backpointers[index]
    return path[::-1]


def fit(examples: Sequence[Example], epochs: int = 1, seed: int = 0) -> SemiMarkovCrf:
    """Train a model on labelled examples by maximum likelihood, using AdaGrad.

    Entities that are not candidate segments (too long, or ending mid-token) are ignored.
    """
    weights = np.full((N_FEATURES, len(KINDS)), _INITIAL_WEIGHT, np.float32)
    model = SemiMarkovCrf(weights, np.zeros((len(KINDS), len(KINDS))))
    grad_sq_sum = np.full_like(weights, 0.1)
    transition_grad_sq_sum = np.full_like(model.transitions, 10)
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for batch in _iter_batches(
            [examples[i] for i in rng.permutation(len(examples))]
        ):
            features, segment_grad, transition_grad = _compute_gradients(model, batch)
            feature_ids, inverse = np.unique(features, return_inverse=True)
            grad = np.zeros((len(feature_ids), len(KINDS)))
            np.add.at(grad, inverse.reshape(features.shape), segment_grad[:, None])
            grad_sq_sum[feature_ids] += grad**2
            weights[feature_ids] += (
                _LEARNING_RATE * grad / np.sqrt(grad_sq_sum[feature_ids])
            )
            transition_grad_sq_sum += transition_grad**2
            model.transitions[:] += (
                _LEARNING_RATE * transition_grad / transition_grad_sq_sum**0.5
            )
    return model


def _iter_batches(examples: Sequence[Example]) -> Iterator[list[Example]]:
    """Yield mini-batches limited by line count and by size after padding to the longest line."""
    batch, max_length = [], 0
    for example in examples:
        max_length = max(max_length, len(example[0]))
        if (
            len(batch) == _LINES_PER_STEP
            or len(batch) * max_length > _CHARACTERS_PER_STEP
        ):
            yield batch
            batch, max_length = [], len(example[0])
        batch.append(example)
    if batch:
        yield batch


def _compute_gradients(
    model: SemiMarkovCrf, batch: Sequence[Example]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return segment features, segment gradients and transition gradients for a batch.

    Each gradient is the observed count minus the expected count.
    """
    tokens = TokenSequence([line for line, _ in batch])
    starts, ends, features = CandidateSegments(
        *map(np.concatenate, zip(*tokens.candidates()))
    )
    line_ids = tokens.line[starts]
    line_start = np.maximum.accumulate(
        np.where(tokens.line < 0, np.arange(len(tokens.line)), 0)
    )
    score_index = (line_ids, starts - line_start[starts] - 1, ends - starts - 1)

    n_positions = (ends - line_start[starts]).max(initial=1)
    scores = np.full((len(batch), n_positions, MAX_TOKENS, len(KINDS)), -np.inf)
    scores[score_index] = model.scores(features)
    segment_probs, expected_transitions = compute_expected_counts(
        scores, model.transitions
    )
    segment_grad = -segment_probs[score_index]
    transition_grad = -expected_transitions

    char_starts = tokens.start[starts]
    char_ends = tokens.end[ends - 1]
    line_bounds = np.searchsorted(line_ids, np.arange(len(batch) + 1))
    kind_by_end = {}
    for (_, spans), low, high in zip(batch, line_bounds, line_bounds[1:]):
        for span in sorted(spans, key=lambda span: span.start):
            is_match = (char_starts[low:high] == span.start) & (
                char_ends[low:high] == span.end
            )
            for i in low + np.flatnonzero(is_match):
                kind = kind_by_end[ends[i]] = KINDS.index(span.kind)
                segment_grad[i, kind] += 1
                if starts[i] in kind_by_end:
                    transition_grad[kind_by_end[starts[i]], kind] += 1
    is_significant = np.abs(segment_grad).max(axis=1, initial=0) > 1e-3
    return features[is_significant], segment_grad[is_significant], transition_grad


def compute_expected_counts(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of each segment and the expected count of each transition.

    ``scores`` is indexed by line, start, length minus one, and kind. Runs the forward-backward
    algorithm in log space, with an extra final label for single tokens outside entities.
    """
    n_lines, n_positions, max_length, n_kinds = scores.shape
    outside_scores = np.full((n_lines, n_positions, max_length, 1), -np.inf)
    outside_scores[:, :, 0] = 0
    scores = np.concatenate([scores, outside_scores], axis=3)
    transition_scores = np.pad(transitions, (0, 1))

    # Forward (alpha) and backward (beta) scores, indexed by the label ending at each position.
    alpha, beta = np.full(
        (2, n_lines, n_positions + max_length + 1, n_kinds + 1), -np.inf
    )
    alpha[:, 0, -1] = beta[:, n_positions] = 0
    # The same scores, indexed by the label of the segment starting at each position.
    alpha_start, beta_start = np.empty((2, n_lines, n_positions, n_kinds + 1))
    for pos in range(n_positions):
        alpha_start[:, pos] = _logsumexp(
            alpha[:, pos, :, None] + transition_scores, axis=1
        )
        lookback = np.arange(min(max_length, pos + 1))
        end_scores = (
            alpha_start[:, pos - lookback] + scores[:, pos - lookback, lookback]
        )
        alpha[:, pos + 1] = _logsumexp(end_scores, axis=1)
    for pos in reversed(range(n_positions)):
        scores[:, pos] += beta[:, pos + 1 : pos + 1 + max_length]
        beta_start[:, pos] = _logsumexp(scores[:, pos], axis=1)
        beta[:, pos] = _logsumexp(
            beta_start[:, pos, None, :] + transition_scores, axis=2
        )

    log_z = beta[:, 0, -1, None, None, None]
    segment_probs = np.exp(alpha_start[:, :, None] + scores - log_z)
    transition_probs = np.exp(
        alpha[:, :n_positions, :, None]
        + transition_scores
        + beta_start[:, :, None]
        - log_z
    )
    return segment_probs[..., :-1], transition_probs.sum(axis=(0, 1))[:-1, :-1]


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_value = np.maximum(values.max(axis=axis, keepdims=True), -1e30)
    return np.log(
        np.exp(values - max_value).sum(axis=axis) + 1e-300
    ) + max_value.squeeze(axis)
