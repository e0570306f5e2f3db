"""Exact pixel operations on one image: a uint8 array of (height, width) greyscale or (height, width, 3) BGR.

Floats only ever hold exactly representable integers, so matrix products can use BLAS without rounding error.
"""

import numpy as np

# Luma weights for blue, green and red, scaled by 1,000 (ITU-R BT.601).
GREY_WEIGHTS = np.array([114, 587, 299], dtype=np.float32)

_TAPS_CACHE: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}


def to_grey(image: np.ndarray) -> np.ndarray:
    if image.ndim == 2:
        return image
    scaled_luma = image.astype(np.float32, order="C").reshape(-1, 3) @ GREY_WEIGHTS
    return (
        ((scaled_luma.astype(np.int32) + 500) // 1000)
        .astype(np.uint8)
        .reshape(image.shape[:2])
    )


def _get_resize_taps(src_size: int, dst_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the source indexes sampled along an axis and their weights per output pixel, scaled by 2*dst_size."""
    if (src_size, dst_size) not in _TAPS_CACHE:
        scale = 2 * dst_size
        centres = np.clip(
            (2 * np.arange(dst_size) + 1) * src_size - dst_size,
            0,
            scale * (src_size - 1),
        )
        indexes = np.union1d(centres // scale, -(-centres // scale))
        if len(_TAPS_CACHE) >= 1000:
            _TAPS_CACHE.clear()
        _TAPS_CACHE[src_size, dst_size] = indexes, np.maximum(
            scale - np.abs(centres[:, None] - scale * indexes), 0.0
        )
    return _TAPS_CACHE[src_size, dst_size]


def resize(image: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize to a greyscale thumbnail by bilinear interpolation, rounding half up once. Reads only sampled pixels."""
    rows, row_weights = _get_resize_taps(image.shape[0], height)
    columns, column_weights = _get_resize_taps(image.shape[1], width)
    if (len(rows), len(columns)) != image.shape[:2]:
        image = image[rows[:, None], columns]
    total_weight = 4 * height * width
    weighted_sums = (
        row_weights @ to_grey(image).astype(np.float64) @ column_weights.T
    ).astype(np.int64)
    return ((weighted_sums + total_weight // 2) // total_weight).astype(np.uint8)


def _pixel_overlap_weights(src_size: int, dst_size: int) -> np.ndarray:
    """Return each source pixel's overlap with each output pixel. The weights of an output pixel sum to ``src_size``."""
    starts = src_size * np.arange(dst_size)[:, None]
    return np.diff(
        np.clip(dst_size * np.arange(src_size + 1.0), starts, starts + src_size), axis=1
    )


def downsample_by_area(image: np.ndarray, height: int, width: int) -> np.ndarray:
    """Downsample to a greyscale thumbnail by area averaging, rounding half up."""
    grey = to_grey(image)
    sums = (
        _pixel_overlap_weights(grey.shape[0], height)
        @ grey
        @ _pixel_overlap_weights(grey.shape[1], width).T
    ).astype(np.int64)
    return ((2 * sums + grey.size) // (2 * grey.size)).astype(np.uint8)


def gradient_bits(image: np.ndarray, hash_size: int) -> np.ndarray:
    """Return whether each thumbnail pixel's right neighbour is strictly brighter, in row-major order."""
    thumbnail = resize(image, hash_size, hash_size + 1)
    return np.less(thumbnail[:, :hash_size], thumbnail[:, 1:]).ravel()


def difference_hash(image: np.ndarray, hash_size: int, averaged: bool = False) -> str:
    """Return the dHash as hex, where gradient bit i has value 2^i. Area averaging suppresses compression noise."""
    bits = gradient_bits(
        downsample_by_area(image, hash_size, hash_size + 1) if averaged else image,
        hash_size,
    )
    return (
        np.packbits(bits, bitorder="little")[::-1]
        .tobytes()
        .hex()[-((len(bits) + 3) // 4) :]
    )


def brighten(grey: np.ndarray) -> np.ndarray:
    return np.minimum(grey, 235) + 20


def mirror(image: np.ndarray) -> np.ndarray:
    return image[:, ::-1]


def crop(image: np.ndarray) -> np.ndarray:
    return image[image.shape[0] // 10 :, image.shape[1] // 10 :]


def stamp(image: np.ndarray) -> np.ndarray:
    stamped = image.copy()
    stamped[: image.shape[0] // 8, : image.shape[1] // 8] = 255
    return stamped


# Transformations commonly applied to copied images.
EDITS = {"brighten": brighten, "mirror": mirror, "crop": crop, "stamp": stamp}
