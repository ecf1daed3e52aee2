"""A small byte-level CNN classifier, with training and inference in NumPy.

The network embeds a fixed-length window of bytes, applies convolutions of several widths with
global max pooling, and classifies the result with a softmax layer (after Kim, "Convolutional
Neural Networks for Sentence Classification", 2014).
"""

from collections.abc import Iterable, Sequence

import numpy as np
from numpy.lib.stride_tricks import as_strided

# Padding token for texts shorter than the window.
PAD = 256

_WINDOWS_PER_BATCH = 96


class ByteCnn:
    """A byte-level CNN; ``weights`` maps each parameter name to its array."""

    def __init__(
        self,
        num_classes: int,
        widths: Sequence[int] = (1, 2, 3, 5),
        filters: int = 24,
        embedding_dim: int = 8,
        seed: int = 0,
    ):
        rng = np.random.default_rng(seed)

        def init_weights(rows: int, columns: int) -> np.ndarray:
            return rng.normal(0, columns**-0.5, (rows, columns)).astype(np.float32)

        self.widths = tuple(widths)
        num_features = filters * len(widths)
        self.weights = {
            "embedding": init_weights(PAD + 1, embedding_dim),
            **{
                f"filters{width}": init_weights(filters, width * embedding_dim)
                for width in widths
            },
            "filter_bias": np.zeros((num_features, 1), np.float32),
            "output": init_weights(num_classes, num_features),
            "output_bias": np.zeros((num_classes, 1), np.float32),
        }

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return log probabilities, shaped (window, class), for rows of bytes and ``PAD``."""
        pooled = np.empty((len(self.weights["filter_bias"]), len(windows)), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            maxima = [
                conv.max(axis=0) for _, conv in self._convolve(windows[batch_slice])
            ]
            pooled[:, batch_slice] = np.concatenate(maxima)
        return self._classify(pooled)[1].T

    def _convolve(self, windows: np.ndarray) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        """Yield patches and feature maps per width, shaped (position, input or filter, window)."""
        embedded = (
            self.weights["embedding"].take(windows.T, axis=0).transpose(0, 2, 1).copy()
        )
        length, embedding_dim, batch_size = embedded.shape
        for width in self.widths:
            # Each position's inputs are contiguous in this layout, so a strided view avoids a copy.
            shape = (length - width + 1, width * embedding_dim, batch_size)
            patches = as_strided(embedded, shape, embedded.strides, writeable=False)
            yield patches, self.weights[f"filters{width}"] @ patches

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = self.weights["output"] @ features + self.weights["output_bias"]
        logits -= logits.max(axis=0)
        return features, logits - np.log(np.exp(logits).sum(axis=0))

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to each of ``weights``."""
        layers = list(self._convolve(windows))
        features, log_p = self._classify(
            np.concatenate([conv.max(axis=0) for _, conv in layers])
        )
        rows = np.arange(len(windows))
        d_logits = np.exp(log_p)
        d_logits[labels, rows] -= 1
        d_logits /= len(windows)
        d_pooled = (self.weights["output"].T @ d_logits) * (features > 0)
        gradients = {
            "embedding": np.zeros_like(self.weights["embedding"]),
            "filter_bias": d_pooled.sum(axis=1, keepdims=True),
            "output": d_logits @ features.T,
            "output_bias": d_logits.sum(axis=1, keepdims=True),
        }
        # Max pooling backpropagates only to the argmax position.
        per_width = zip(self.widths, layers, np.split(d_pooled, len(self.widths)))
        for width, (patches, conv), d_max in per_width:
            argmax = conv.argmax(axis=0)
            filters = self.weights[f"filters{width}"]
            gradients[f"filters{width}"] = np.einsum(
                "fw,fwi->fi", d_max, patches[argmax, :, rows]
            )
            tokens = windows[rows[:, None], argmax[:, :, None] + np.arange(width)]
            d_inputs = (d_max[:, :, None] * filters[:, None, :]).reshape(
                tokens.size, -1
            )
            for dimension, column in enumerate(d_inputs.T):
                gradients["embedding"][:, dimension] += np.bincount(
                    tokens.ravel(), column, PAD + 1
                )
        return gradients

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        steps: int,
        lr: float = 0.02,
    ):
        """Run ``steps`` Adam updates on (windows, labels) batches, decaying ``lr`` linearly."""
        moment1 = {name: np.zeros_like(values) for name, values in self.weights.items()}
        moment2 = {name: np.zeros_like(values) for name, values in self.weights.items()}
        for step, batch in zip(range(1, steps + 1), batches):
            step_size = (
                lr
                * (1 - (step - 1) / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(*batch).items():
                moment1[name] += 0.1 * (gradient - moment1[name])
                moment2[name] += 0.001 * (gradient**2 - moment2[name])
                self.weights[name] -= (
                    step_size * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
                )
