"""A small convolutional text classifier over hashed word embeddings, in NumPy.

Each embedding dimension is looked up with a separate hash of the word or its prefix, so a single collision does
not make two words alike, and words with the same stem share some dimensions. The embeddings are trained jointly
with the filters (Kim, 2014, "non-static"). Instead of using pretrained vectors, the first dimensions are
initialized to the log odds of their buckets, so a few hundred labels suffice; the rest are initialized to zero.
Filters of several widths slide over the whole text and are max-pooled twice: globally, which finds the worst
passage, and over short segments, whose mean measures the density of such passages.
"""

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

from tallyward.llm.words import WordSpans

_ASCII_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# UTF-8 byte sequences for Latin-1 symbols, general punctuation and CJK punctuation.
_OTHER_PUNCTUATION = re.compile(rb"\xc2.|\xe2[\x80\x81].|\xe3\x80.")
_STEM_BYTES = (4, 5, 6, 7, 8)
# Number of dimensions initialized from counts: one per stem length and two for the whole word.
_COUNTED = len(_STEM_BYTES) + 2
_MIXER = 0x9E3779B97F4A7C15
_STRETCH = 32
# Long texts are convolved in blocks of this many windows, which bounds memory use without affecting the result.
_BLOCK = 256 * _STRETCH


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Each dimension has `2 ** hash_bits` buckets. Training runs enough epochs to reach `min_steps`, up to `max_epochs`.
    """

    hash_bits: int = 19
    dimensions: int = 10
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    smoothing: float = 4.0
    min_steps: int = 4000
    max_epochs: int = 12
    output_rate: float = 1.0
    filter_rate: float = 0.03
    embedding_rate: float = 0.1
    seed: int = 0


@dataclass
class TextCnn:
    """A text CNN with `embeddings` of shape (dimensions, buckets) and a `kernel` of (filters, max width, dimensions).

    Narrower filters are zero-padded at the end. `weights` has one row for the global maxima and one for the
    means of the per-segment maxima.
    """

    embeddings: np.ndarray
    kernel: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: Sequence[bytes]) -> list[float]:
        """Return the probability of label 1 for each UTF-8 text."""
        return [
            self.probability(self.peaks(self.embed(buckets)))
            for buckets in hash_words_to_buckets(texts, *self.embeddings.shape)
        ]

    def embed(self, buckets: np.ndarray) -> np.ndarray:
        """Return one embedding column per word, zero-padded to whole segments. A text with no words has one segment."""
        num_words, (_, max_width, dimensions) = buckets.shape[1], self.kernel.shape
        vectors = np.zeros(
            (dimensions, max(-(-num_words // _STRETCH), 1) * _STRETCH + max_width - 1),
            self.kernel.dtype,
        )
        vectors[:, :num_words] = self.embeddings.take(buckets)
        return vectors

    def windows(self, vectors: np.ndarray) -> np.ndarray:
        max_width = self.kernel.shape[1]
        return np.concatenate(
            [
                vectors[:, tap : vectors.shape[1] - max_width + 1 + tap]
                for tap in range(max_width)
            ]
        )

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution output before bias and ReLU, with shape (filters, segments, windows per segment)."""
        return (self.kernel.reshape(len(self.kernel), -1) @ windows).reshape(
            len(self.kernel), -1, _STRETCH
        )

    def peaks(self, vectors: np.ndarray) -> np.ndarray:
        """Return each filter's maximum activation in each segment."""
        overlap = self.kernel.shape[1] - 1
        blocks = (
            vectors[:, start : start + _BLOCK + overlap]
            for start in range(0, vectors.shape[1] - overlap, _BLOCK)
        )
        max_responses = np.hstack(
            [self.responses(self.windows(block)).max(axis=2) for block in blocks]
        )
        return np.maximum(max_responses + self.filter_bias[:, None], 0)

    def probability(self, peaks: np.ndarray) -> float:
        return float(
            np.exp(
                -np.logaddexp(
                    0, -float(np.vdot(_max_mean_pool(peaks), self.weights) + self.bias)
                )
            )
        )


def hash_words_to_buckets(
    texts: Sequence[bytes], dimensions: int, buckets: int
) -> list[np.ndarray]:
    """Return a (dimensions, words) array of bucket indices for each text. Case and punctuation are ignored."""
    lowered = (text.decode().lower().encode() for text in texts)
    words = WordSpans(
        [
            _OTHER_PUNCTUATION.sub(b" ", text).translate(_ASCII_PUNCTUATION)
            for text in lowered
        ]
    )
    base_hashes = words.xxh64(words.starts, words.ends)
    first_bytes = words.first_bytes()
    stem_hashes = [
        (first_bytes & (1 << 8 * length) - 1) * _MIXER for length in _STEM_BYTES
    ]
    word_hashes = (
        base_hashes * pow(_MIXER, power, 2**64)
        for power in range(dimensions - len(stem_hashes))
    )
    bucket_ids = np.empty((dimensions, len(base_hashes)), np.int32)
    for dimension, hashes in enumerate([*stem_hashes, *word_hashes]):
        bucket_ids[dimension] = ((hashes >> 32) * buckets >> 32) + dimension * buckets
    return np.split(bucket_ids, words.bounds, axis=1)[1:-1]


def train(
    texts: Sequence[bytes], labels: Sequence[int], config: TrainingConfig
) -> TextCnn:
    """Fit by stochastic gradient descent on the log loss, one text per step. Training is deterministic.

    Each distinct word is counted once per text, so a stem's count grows with each word form but not with
    repetition. A text's own counts are removed from its embeddings during its training step (leave-one-out).
    Otherwise the filters would overfit to words that were seen only once.
    """
    rng = np.random.default_rng(config.seed)
    num_buckets = 1 << config.hash_bits

    def iter_examples(order: Iterable[int]) -> Iterator[tuple[np.ndarray, int]]:
        """Yield `(buckets, label)`, hashing in batches because buckets take several times the memory of the texts."""
        for batch in batched(order, 64):
            hashed = hash_words_to_buckets(
                [texts[index] for index in batch], config.dimensions, num_buckets
            )
            yield from zip(hashed, (labels[index] for index in batch))

    counts = np.zeros((2, _COUNTED * num_buckets), np.float32)
    for example, label in iter_examples(range(len(texts))):
        counts[label][example[:_COUNTED]] += _bucket_word_counts(example)
    totals = counts.sum(axis=1, dtype=float) + 1
    pseudocounts = (config.smoothing * totals / totals.sum()).astype(np.float32)

    def log_odds_term(label: int, observed: np.ndarray) -> np.ndarray:
        """Return the contribution of one label's observed counts to each bucket's log odds."""
        return np.log1p(observed / pseudocounts[label]) * (1 if label else -1)

    kernel_mask = (
        np.arange(max(config.widths))
        < np.repeat(config.widths, config.filters_per_width)[:, None]
    )
    model = _init_model(
        log_odds_term(0, counts[0]) + log_odds_term(1, counts[1]),
        config,
        kernel_mask,
        rng,
    )
    dense_params = (model.kernel, model.filter_bias, model.weights, model.bias)
    learning_rates = (
        config.filter_rate * kernel_mask[:, :, None],
        config.filter_rate,
        *[config.output_rate] * 2,
    )
    adagrad_sums = [np.full_like(param, 0.1) for param in dense_params]

    epochs = min(-(-config.min_steps // len(texts)), config.max_epochs) if texts else 0
    for example, label in iter_examples(
        index for _ in range(epochs) for index in rng.permutation(len(texts))
    ):
        vectors, num_words, observed = (
            model.embed(example),
            example.shape[1],
            counts[label][example[:_COUNTED]],
        )
        vectors[:_COUNTED, :num_words] += log_odds_term(
            label, observed - _bucket_word_counts(example)
        ) - log_odds_term(label, observed)
        *grad_params, grad_vectors = gradients(model, vectors, label)
        for param, rate, adagrad_sum, grad in zip(
            dense_params, learning_rates, adagrad_sums, grad_params
        ):
            adagrad_sum += np.square(grad)
            param -= rate * grad / np.sqrt(adagrad_sum)
        step = config.embedding_rate * grad_vectors[:, :num_words]
        np.subtract.at(model.embeddings.reshape(-1), example.ravel(), step.ravel())
    return model


def gradients(model: TextCnn, vectors: np.ndarray, label: int) -> tuple:
    """Return the log loss gradients with respect to the kernel, filter bias, weights, bias and input vectors."""
    windows = model.windows(vectors)
    responses = model.responses(windows)
    max_indices = responses.argmax(axis=2, keepdims=True)
    peaks = np.maximum(
        np.take_along_axis(responses, max_indices, axis=2)[:, :, 0]
        + model.filter_bias[:, None],
        0,
    )
    error = model.probability(peaks) - label

    is_global_max = np.arange(peaks.shape[1]) == peaks.argmax(axis=1, keepdims=True)
    grad_max, grad_mean = error * model.weights[:, :, None]
    grad_peaks = (grad_max * is_global_max + grad_mean / peaks.shape[1]) * (peaks > 0)
    grad_responses = np.zeros_like(responses)
    np.put_along_axis(grad_responses, max_indices, grad_peaks[:, :, None], axis=2)
    grad_responses = grad_responses.reshape(len(responses), -1)
    grad_vectors = np.zeros_like(vectors)
    for tap in range(model.kernel.shape[1]):
        grad_vectors[:, tap : tap + windows.shape[1]] += (
            model.kernel[:, tap].T @ grad_responses
        )
    grad_kernel = (grad_responses @ windows.T).reshape(model.kernel.shape)
    return (
        grad_kernel,
        grad_peaks.sum(axis=1),
        error * _max_mean_pool(peaks),
        error,
        grad_vectors,
    )


def _bucket_word_counts(buckets: np.ndarray) -> np.ndarray:
    """Count a text's distinct words in each of its buckets, for the count-initialized dimensions."""
    distinct_word_buckets = (
        np.unique_counts(buckets[:_COUNTED].astype(np.int64) << 32 | buckets[-1]).values
        >> 32
    )
    unique_buckets, word_counts = np.unique_counts(distinct_word_buckets)
    return word_counts.astype(np.float32)[
        unique_buckets.searchsorted(buckets[:_COUNTED])
    ]


def _max_mean_pool(peaks: np.ndarray) -> np.ndarray:
    return np.array([peaks.max(axis=1), peaks.sum(axis=1) / peaks.shape[1]])


def _init_model(
    log_odds: np.ndarray,
    config: TrainingConfig,
    kernel_mask: np.ndarray,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialize with random filters biased towards high log odds. One per width is active even on zero embeddings."""
    kernel = rng.normal(0, 0.3, (*kernel_mask.shape, config.dimensions))
    kernel[:, :, :_COUNTED] = kernel[:, :, :_COUNTED] / 3 + 1 / (
        _COUNTED * kernel_mask.sum(axis=1)[:, None, None]
    )
    kernel *= kernel_mask[:, :, None]
    filter_bias = np.tile(
        np.linspace(0.1, -2, config.filters_per_width), len(config.widths)
    )
    weights = rng.normal(0.1, 0.1, (2, len(kernel)))
    embeddings = np.zeros((config.dimensions, 1 << config.hash_bits), np.float32)
    embeddings[:_COUNTED] = log_odds.reshape(_COUNTED, -1)
    return TextCnn(
        embeddings,
        *(np.array(param, np.float32) for param in (kernel, filter_bias, weights, -3))
    )
