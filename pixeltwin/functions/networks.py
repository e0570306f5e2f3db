"""Embedding networks. Each is called with a list of images and returns one L2-normalised (or zero) vector per image.

A network's ``digest`` is stored with its embeddings, since embeddings from different networks are not comparable.
"""

from dataclasses import dataclass, field
from hashlib import sha256
from typing import Any

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pixeltwin.functions.pixels import resize
from pixeltwin.functions.vectors import rowwise_matmul, squared_norms, l2_normalize


@dataclass(frozen=True)
class DenseNetwork:
    """Fully connected layers of (weights, biases) over a square greyscale thumbnail, with ReLU between them."""

    side: int
    layers: list[tuple[np.ndarray, np.ndarray]]

    @property
    def length(self) -> int:
        return len(self.layers[-1][1])

    @property
    def digest(self) -> str:
        return sha256(
            b"".join(array.tobytes() for layer in self.layers for array in layer)
        ).hexdigest()

    def __call__(self, images: list[np.ndarray]) -> np.ndarray:
        activations = (
            np.array([resize(image, self.side, self.side).ravel() for image in images])
            / 255
        )
        for layer_index, (weights, biases) in enumerate(self.layers):
            activations = (
                rowwise_matmul(
                    np.maximum(activations, 0) if layer_index else activations, weights
                )
                + biases
            )
        return l2_normalize(activations)


@dataclass(frozen=True)
class RankingNetwork:
    """A small multi-scale convolutional network based on Wang et al., "Deep Ranking", CVPR 2014.

    Each branch takes the standardised greyscale thumbnail at one scale and applies 3x3 filters, ReLU and average
    pooling to a coarse grid. A linear layer combines the branches. ``weights`` holds all parameters as a flat array.
    """

    weights: np.ndarray

    SIDE = 32
    SCALES = (1, 2, 4)
    FILTERS = 8
    GRID = 4
    LENGTH = 32
    _FILTER_WEIGHTS = len(SCALES) * 10 * FILTERS
    _FEATURES = len(SCALES) * GRID * GRID * FILTERS

    @classmethod
    def untrained(cls, seed: int) -> "RankingNetwork":
        rng = np.random.default_rng(seed)
        filters = rng.normal(0, 1 / 3, cls._FILTER_WEIGHTS)
        return cls(
            np.float32(
                [
                    *filters,
                    *rng.normal(0, cls._FEATURES**-0.5, cls._FEATURES * cls.LENGTH),
                ]
            )
        )

    @property
    def length(self) -> int:
        return self.LENGTH

    @property
    def digest(self) -> str:
        return sha256(self.weights.tobytes()).hexdigest()

    def __call__(self, images: list[np.ndarray]) -> np.ndarray:
        return self.embed(
            np.array([resize(image, self.SIDE, self.SIDE) for image in images])
        ).astype(np.float64)

    def embed(self, thumbnails: np.ndarray) -> np.ndarray:
        return self.forward(thumbnails)[0]

    def forward(self, thumbnails: np.ndarray):
        """Return the embeddings and a function that backpropagates their loss gradient to the weights."""
        filters = self.weights[: self._FILTER_WEIGHTS].reshape(
            len(self.SCALES), 10, self.FILTERS
        )
        projection = self.weights[self._FILTER_WEIGHTS :].reshape(
            self._FEATURES, self.LENGTH
        )
        images = thumbnails.astype(np.float32)
        images = (images - images.mean((1, 2), keepdims=True)) / (
            images.std((1, 2), keepdims=True) + 1
        )

        branches, pooled = [], []
        for scale, branch_filters in zip(self.SCALES, filters):
            side = self.SIDE // scale
            downsample = _average_pooling_matrix(side, self.SIDE)
            pool_1d = _average_pooling_matrix(self.GRID, side)
            padded = np.pad(
                downsample @ images @ downsample.T, ((0, 0), (1, 1), (1, 1))
            )
            patches = np.ones((len(images), 10, side * side), np.float32)
            patches[:, :9] = sliding_window_view(
                padded, (side, side), axis=(1, 2)
            ).reshape(len(images), 9, -1)
            activations, pool_2d = np.maximum(branch_filters.T @ patches, 0), np.kron(
                pool_1d, pool_1d
            )
            branches.append((patches, activations, pool_2d))
            pooled.append((activations @ pool_2d.T).reshape(len(images), -1))
        features = np.hstack(pooled)
        projected = rowwise_matmul(features, projection)
        embeddings = l2_normalize(projected)

        def backward(grad: np.ndarray) -> np.ndarray:
            radial_grad = np.einsum("ij,ij->i", grad, embeddings)[:, None]
            grad = (grad - radial_grad * embeddings) / np.sqrt(
                squared_norms(projected) + 1e-12
            )[:, None]
            filter_grads = []
            for (patches, activations, pool_2d), pool_grad in zip(
                branches, np.hsplit(grad @ projection.T, len(branches))
            ):
                conv_grad = (pool_grad.reshape(-1, len(pool_2d)) @ pool_2d).reshape(
                    activations.shape
                ) * (activations > 0)
                filter_grads.append(
                    (patches @ conv_grad.transpose(0, 2, 1)).sum(axis=0).ravel()
                )
            return np.concatenate([*filter_grads, (features.T @ grad).ravel()])

        return embeddings, backward


def _average_pooling_matrix(target_size: int, source_size: int) -> np.ndarray:
    """Return the matrix that average-pools an axis from ``source_size`` down to ``target_size``."""
    return np.repeat(
        np.eye(target_size, dtype=np.float32), source_size // target_size, axis=1
    ) * np.float32(target_size / source_size)


@dataclass
class OnnxNetwork:
    """An ONNX model that embeds float images of shape (batch, 1 or 3, height, width), scaled to [0, 1], in BGR order.

    ``model`` is a broadcast variable holding the model file, so that each executor receives it only once.
    """

    model: Any
    _session: Any = field(default=None, repr=False)

    BATCH = 32

    def __getstate__(self) -> dict:
        return {"model": self.model}

    @property
    def length(self) -> int:
        return self([np.zeros((1, 1), np.uint8)]).shape[1]

    @property
    def digest(self) -> str:
        return sha256(self.model.value).hexdigest()

    def __call__(self, images: list[np.ndarray]) -> np.ndarray:
        if self._session is None:
            import onnxruntime

            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1
            self._session = onnxruntime.InferenceSession(self.model.value, options)
        input_spec = self._session.get_inputs()[0]
        if list(map(type, input_spec.shape[1:])) != [int, int, int] or input_spec.shape[
            1
        ] not in (1, 3):
            raise ValueError(
                f"expected an input of (batch, 1 or 3, height, width), not {input_spec.shape}"
            )
        batch_dim, channels, height, width = input_spec.shape
        batch_size = 1 if batch_dim == 1 else self.BATCH
        embeddings = []
        for start in range(0, len(images), batch_size):
            batch = [
                [
                    image if image.ndim == 2 or channels == 1 else image[..., channel]
                    for channel in range(channels)
                ]
                for image in images[start : start + batch_size]
            ]
            inputs = (
                np.float32(
                    [
                        [resize(plane, height, width) for plane in planes]
                        for planes in batch
                    ]
                )
                / 255
            )
            embeddings.append(
                self._session.run(None, {input_spec.name: inputs})[0].reshape(
                    len(inputs), -1
                )
            )
        return l2_normalize(np.vstack(embeddings).astype(np.float64))
