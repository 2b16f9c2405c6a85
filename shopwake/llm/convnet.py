"""A convolutional text classifier based on Kim, "Convolutional Neural Networks for Sentence Classification" (2014).

Each word vector is the sum of the embeddings of the word's hashed features. Filters of several widths are convolved
over the words, max-pooled, and fed to a logistic output layer. Max pooling lets a single passage determine the
prediction regardless of text length.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shopwake.llm.arrays import expand_run_lengths, counts_to_offsets


@dataclass(frozen=True)
class TrainingConfig:
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 6
    steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.01
    # Most embeddings belong to rare words and would overfit to individual documents at the full learning rate.
    embedding_learning_rate: float = 0.001
    seed: int = 0


@dataclass(frozen=True)
class Texts:
    """Concatenated texts: ``rows`` has each word's embedding indices and ``lengths`` has each text's word count."""

    rows: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray) -> "Texts":
        text_idx, word_idx = expand_run_lengths(self.lengths[indices])
        return Texts(
            self.rows[counts_to_offsets(self.lengths)[indices][text_idx] + word_idx],
            self.lengths[indices],
        )


class ConvNet:
    """A binary text classifier. Embedding row 0 is fixed at zero for padding and out-of-vocabulary features."""

    def __init__(self, feature_scores: np.ndarray, config: TrainingConfig):
        """Initialize the parameters, using ``feature_scores`` as the first dimension of embedding rows 1 and up.

        Positive scores indicate the positive class. Max pooling only propagates gradients to the words with the highest
        activation, so a purely random initialization would seldom learn rare features.
        """
        self.training = config
        self._random = np.random.default_rng(config.seed)
        self._width = max(config.widths)
        widths = np.repeat(config.widths, config.filters_per_width)
        # All filters are stored at the maximum width, with weights beyond their own width masked to zero.
        self._filter_mask = (
            np.arange(self._width * config.dimensions)
            < widths[:, None] * config.dimensions
        )

        self.embeddings = self._noise(0.01, len(feature_scores) + 1, config.dimensions)
        self.embeddings[1:, 0], self.embeddings[0] = feature_scores, 0
        self.filters = self._noise(0.1, *self._filter_mask.shape)
        self.filters[:, :: config.dimensions] += 1 / widths[:, None]
        self.filters *= self._filter_mask
        self.filter_biases = np.zeros(len(widths), np.float32)
        self.weights = np.full(len(widths), 2 / len(widths), np.float32)
        self.bias = np.full(1, -2, np.float32)

    def predict(self, texts: Texts) -> np.ndarray:
        """Return the probability of the positive class for each text."""
        _, windows, offsets = self._windows(texts)
        max_activations = np.maximum.reduceat(
            self.filters @ windows.T, offsets[:-1], axis=1
        ).T
        return self._output(np.maximum(max_activations + self.filter_biases, 0))

    def fit(self, texts: Texts, labels: np.ndarray) -> "ConvNet":
        """Minimize the cross-entropy loss with Adam. An empty training set leaves the model unchanged."""
        config = self.training
        parameters = (
            self.embeddings,
            self.filters,
            self.filter_biases,
            self.weights,
            self.bias,
        )
        learning_rates = (config.embedding_learning_rate, *[config.learning_rate] * 4)
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
        for step in range(1, config.steps + 1 if len(labels) else 0):
            batch = self._random.integers(len(labels), size=config.batch_size)
            gradients = self.gradients(texts.take(batch), labels[batch])
            lr_scale = (
                (1 - step / (config.steps + 1))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, grad, lr, (first_moment, second_moment) in zip(
                parameters, gradients, learning_rates, moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                param -= lr * lr_scale * first_moment / (np.sqrt(second_moment) + 1e-6)
        return self

    def gradients(self, texts: Texts, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the mean cross-entropy gradients for the embeddings, filters, filter biases, weights and bias."""
        feature_ids, windows, offsets = self._windows(texts)
        conv_out = self.filters @ windows.T
        max_idx = np.stack(
            [
                start + conv_out[:, start:end].argmax(axis=1)
                for start, end in zip(offsets, offsets[1:])
            ]
        )
        pooled = np.maximum(
            conv_out[np.arange(len(self.filters)), max_idx] + self.filter_biases, 0
        )

        d_logits = (self._output(pooled) - labels) / len(labels)
        d_max = d_logits[:, None] * self.weights * (pooled > 0)
        d_filters = np.einsum("tf,tfw->fw", d_max, windows[max_idx]) * self._filter_mask
        d_words = (d_max[:, :, None] * self.filters).reshape(
            *max_idx.shape, self._width, 1, -1
        )
        d_embeddings = np.zeros_like(self.embeddings)
        np.add.at(
            d_embeddings,
            feature_ids[max_idx[:, :, None] + np.arange(self._width)],
            d_words.astype(np.float32),
        )
        d_embeddings[0] = 0
        return (
            d_embeddings,
            d_filters,
            d_max.sum(axis=0),
            d_logits @ pooled,
            d_logits.sum(keepdims=True),
        )

    def _windows(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the padded feature IDs, the flattened window at each position, and each text's window offset.

        Texts are padded on both sides, so no window spans two texts and an empty text still has a window.
        """
        padding = max(self._width - 1, 1)
        offsets = counts_to_offsets(texts.lengths + padding)
        text_idx, word_idx = expand_run_lengths(texts.lengths)
        feature_ids = np.zeros(
            (offsets[-1] + self._width - 1, texts.rows.shape[1]), np.intp
        )
        feature_ids[offsets[text_idx] + padding + word_idx] = texts.rows
        vectors = sum(
            self.embeddings.take(feature, axis=0) for feature in feature_ids.T
        )
        windows = sliding_window_view(vectors.ravel(), self.filters.shape[1])[
            :: vectors.shape[1]
        ]
        return feature_ids, np.ascontiguousarray(windows), offsets

    def _output(self, pooled: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (pooled.astype(np.float64) @ self.weights + self.bias) / 2
        )

    def _noise(self, scale: float, *shape: int) -> np.ndarray:
        return self._random.normal(0, scale, shape).astype(np.float32)
