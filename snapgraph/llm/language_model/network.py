"""A log-bilinear language model trained with noise-contrastive estimation (NCE).

Follows Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language
models" (2012). The embeddings of the preceding symbols are summed into a prediction vector, and

    P(symbol | context) = unigram(symbol) * exp(prediction . embedding(symbol)) / Z(context).

Training only discriminates the target symbol from noise samples drawn from the unigram
distribution, so it never computes the normalizer Z. Scoring uses the exact Z over all symbols.
"""

from dataclasses import dataclass

import numpy as np

from snapgraph.llm.support import buffers

_TOKENS_PER_STEP = 8192
# Number of tokens that share one set of noise samples, so scoring them is a matrix product.
_TOKENS_PER_SAMPLE = 64
_LOGITS_PER_BATCH = 1 << 20
# Initial value of the AdaGrad accumulator. Limits the updates to rarely seen symbols.
_INITIAL_ACCUMULATOR = 0.5


@dataclass(frozen=True)
class Settings:
    """Model and training hyperparameters. The model size is independent of the corpus size.

    The vocabulary has up to ``common_tokens`` tokens plus ``ending_classes`` suffix classes. The
    context includes the previous token's symbol. Each entry of ``earlier_symbols`` extends it by
    one more token and sets how many of the most frequent symbols are distinguished at that
    position. This keeps the number of contexts small enough to precompute Z for each one.
    Training texts are split into shards of about ``shard_bytes``. Each shard is used in one of up
    to ``rounds`` rounds, and the per-shard models are averaged after each round. ``smoothing`` is
    added to every token count.
    """

    common_tokens: int = 8192
    ending_classes: int = 1021
    earlier_symbols: tuple[int, ...] = (16,)
    dimensions: int = 16
    noise_samples: int = 16
    learning_rate: float = 0.15
    shard_bytes: int = 4 << 20
    rounds: int = 6
    smoothing: float = 0.1
    seed: int = 0


class Network:
    """A log-bilinear model with all of its embeddings stored in one weight matrix.

    The matrix has one row per output symbol, then one per symbol at each context position. The
    last column holds the row's AdaGrad accumulator (sum of squared gradients), not a weight.
    """

    def __init__(self, unigram: np.ndarray, settings: Settings):
        self.unigram, self.settings = unigram, settings
        n_symbols = len(unigram)
        vocab_sizes = [
            n_symbols,
            *(min(n, n_symbols) for n in settings.earlier_symbols),
        ]
        # Each position has two extra values: out-of-vocabulary and start-of-text padding.
        self.context_shape = tuple(size + 2 for size in vocab_sizes)
        self._first_rows = buffers.sizes_to_offsets([n_symbols, *self.context_shape])[
            1:
        ]
        shape = (self._first_rows[-1], settings.dimensions + 1)
        self.weights = (
            np.random.default_rng(settings.seed).normal(0, 0.05, shape).astype("f4")
        )
        self.weights[:n_symbols] = (
            0  # the untrained model equals the unigram distribution
        )
        self.weights[:, -1] = _INITIAL_ACCUMULATOR

    def contexts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return every token's context, with one row per position, nearest token first."""
        positions, rows = buffers.places(offsets), []
        for lag, size in enumerate(self.context_shape, 1):
            lagged = np.minimum(np.roll(symbols, lag), size - 2)
            rows.append(np.where(positions >= lag, lagged, size - 1))
        return np.array(rows, np.int32)

    def learn(
        self, symbols: np.ndarray, contexts: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run mini-batch AdaGrad updates over the given tokens in random order."""
        order = rng.permutation(len(symbols))
        order = np.resize(order, len(order) + -len(order) % _TOKENS_PER_SAMPLE)
        cdf = np.cumsum(self.unigram)[:-1]
        for start in range(0, len(order), _TOKENS_PER_STEP):
            indices = order[start : start + _TOKENS_PER_STEP].reshape(
                -1, _TOKENS_PER_SAMPLE
            )
            uniform_samples = rng.random((len(indices), self.settings.noise_samples))
            gradient = self.gradient(
                symbols[indices],
                contexts[:, indices],
                np.searchsorted(cdf, uniform_samples),
            )
            self.weights[:, -1] += (
                np.einsum("rd,rd->r", gradient, gradient) / gradient.shape[1]
            )
            gradient *= self.settings.learning_rate / np.sqrt(self.weights[:, -1:])
            self.weights[:, :-1] += gradient

    def gradient(
        self, symbols: np.ndarray, contexts: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the NCE log-likelihood gradient for ``symbols`` against their row of ``noise``.

        The model's unigram factor cancels with that of the noise distribution.
        """
        log_k = np.float32(np.log(noise.shape[1]))
        predicted = self._predict(contexts)
        target_emb = self._at(symbols)
        noise_emb = self._at(noise)
        target_error = (
            1
            - _sigmoid(np.einsum("gtd,gtd->gt", predicted, target_emb) - log_k)[
                ..., None
            ]
        )
        noise_error = _sigmoid(predicted @ noise_emb.transpose(0, 2, 1) - log_k)

        gradient = np.zeros((len(self.weights), self.settings.dimensions), np.float32)
        _scatter_add(gradient, symbols, target_error * predicted)
        _scatter_add(gradient, noise, -(noise_error.transpose(0, 2, 1) @ predicted))
        context_gradient = target_error * target_emb - noise_error @ noise_emb
        for row_offset, context in zip(self._first_rows, contexts):
            _scatter_add(gradient, row_offset + context, context_gradient)
        return gradient

    def log_normalizers(self, contexts: np.ndarray) -> np.ndarray:
        """Return the natural log of Z for each context, using matrix products over all symbols."""
        embeddings = np.ascontiguousarray(self.weights[: len(self.unigram), :-1].T)
        unigram = self.unigram.astype(np.float32)
        predicted = self._predict(contexts)
        batch_size = max(_LOGITS_PER_BATCH // len(unigram), 1)
        log_z = np.empty(len(predicted))
        for start in range(0, len(predicted), batch_size):
            logits = predicted[start : start + batch_size] @ embeddings
            max_logits = logits.max(axis=1, keepdims=True)
            logits -= max_logits
            log_z[start : start + batch_size] = (
                np.log(np.exp(logits, out=logits) @ unigram) + max_logits[:, 0]
            )
        return log_z

    def log_gains(
        self, symbols: np.ndarray, contexts: np.ndarray, log_normalizers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of ``P(symbol | context) / unigram(symbol)`` for each token."""
        gains = -log_normalizers[tuple(contexts)]
        for start in range(0, len(symbols), _TOKENS_PER_STEP):
            batch_slice = slice(start, start + _TOKENS_PER_STEP)
            predicted = self._predict(contexts[:, batch_slice])
            gains[batch_slice] += np.einsum(
                "td,td->t", predicted, self._at(symbols[batch_slice])
            )
        return gains

    def _at(self, indices: np.ndarray) -> np.ndarray:
        return self.weights[:, :-1][indices]

    def _predict(self, contexts: np.ndarray) -> np.ndarray:
        predicted = sum(
            self._at(offset + context)
            for offset, context in zip(self._first_rows, contexts)
        )
        predicted[..., 0] += 1  # makes each symbol's first weight act as its bias
        return predicted


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add(out: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    """Apply ``out[indices] += values``, accumulating over duplicate indices.

    The arrays are flattened because ``np.add.at`` is only fast in one dimension.
    """
    width = out.shape[1]
    np.add.at(
        out.ravel(),
        (indices[..., None] * width + np.arange(width)).ravel(),
        values.ravel(),
    )
