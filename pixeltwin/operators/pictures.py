"""Per-image operators. Pixels are decoded and reduced within a single task, so they are never shuffled.

Every operator accepts either input schema: a ``file_bytes`` column, or ``height``, ``width``, ``channels``
and ``pixels`` (an array or binary, top row first, with interleaved BGR channels). Results keep
the requested columns and add ``readable``; computed columns are null where it is false.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from pixeltwin.functions.codecs import decode_images
from pixeltwin.functions.decimals import rounded_decimal
from pixeltwin.functions.hashes import (
    DEFAULT_RADIUS,
    FULL_SIZE,
    HASH_SIZES,
    round_hex_to_float_precision,
)
from pixeltwin.functions.photos import convert_photo_to_bmp
from pixeltwin.functions.pixels import (
    EDITS,
    difference_hash,
    gradient_bits,
    mirror,
    resize,
    to_grey,
)
from pixeltwin.operators.hash_keys import HashFormat
from pixeltwin.operators.relational import aggregate

PIXEL_COLUMNS = ("height", "width", "channels", "pixels")

# Input bytes decoded per chunk: enough to vectorise over small files while limiting memory use for large ones.
DECODE_BYTES = 1 << 20

Images = list[np.ndarray]
_INT_LIST_TYPE = pa.list_(pa.int32())


def _parse_pixel_batch(batch: pa.RecordBatch) -> list[np.ndarray | None]:
    """Parse decoded pixel rows into images, with None for malformed rows. Binary pixels may have an alpha channel."""
    is_binary = pa.types.is_binary(batch["pixels"].type) or pa.types.is_large_binary(
        batch["pixels"].type
    )
    allowed_channels = (1, 3, 4) if is_binary else (1, 3)

    def parse_image(
        height: int | None, width: int | None, channels: int | None, pixels: pa.Scalar
    ) -> np.ndarray | None:
        if (
            not pixels.is_valid
            or channels not in allowed_channels
            or min(height or 0, width or 0) <= 0
        ):
            return None
        if not is_binary and pixels.values.null_count:
            return None
        values = (
            np.frombuffer(pixels.as_buffer(), np.uint8)
            if is_binary
            else pixels.values.to_numpy()
        )
        if (
            len(values) != height * width * channels
            or values.min() < 0
            or values.max() > 255
        ):
            return None
        image = values.astype(np.uint8, copy=False).reshape(height, width, channels)
        return image[..., 0] if channels == 1 else image[..., :3]

    return list(
        map(
            parse_image,
            *(batch[name].to_pylist() for name in PIXEL_COLUMNS[:3]),
            batch["pixels"],
        )
    )


def map_image_batches(
    df: DataFrame,
    keep_columns: Sequence[str],
    output_types: dict[str, pa.DataType],
    compute: Callable[[Images], Sequence],
) -> DataFrame:
    """Apply ``compute`` to batches of readable images. It must return one list of values per output column."""
    is_encoded = "file_bytes" in df.columns
    keep_columns = list(keep_columns)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_size = max(1, len(batch) * DECODE_BYTES // max(batch.nbytes, 1))
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                images = (
                    decode_images(chunk["file_bytes"].to_pylist())
                    if is_encoded
                    else _parse_pixel_batch(chunk)
                )
                readable = np.array([image is not None for image in images])
                images = [image for image in images if image is not None]
                values = compute(images) if images else [[] for _ in output_types]
                indices = pa.array(np.cumsum(readable) - 1, mask=~readable)
                computed = [
                    pa.array(column, dtype).take(indices)
                    for column, dtype in zip(values, output_types.values())
                ]
                columns = [
                    *(chunk[name] for name in keep_columns),
                    *computed,
                    pa.array(readable),
                ]
                yield pa.RecordBatch.from_arrays(
                    columns, [*keep_columns, *output_types, "readable"]
                )

    output_fields = [
        StructField(name, from_arrow_type(dtype))
        for name, dtype in {**output_types, "readable": pa.bool_()}.items()
    ]
    schema = StructType([*(df.schema[name] for name in keep_columns), *output_fields])
    if not is_encoded:
        return df.select(*keep_columns, *PIXEL_COLUMNS).mapInArrow(
            process_batches, schema
        )
    file_bytes_column = convert_photo_to_bmp(
        df.sparkSession, F.col("file_bytes")
    ).alias("file_bytes")
    return df.select(*keep_columns, file_bytes_column).mapInArrow(
        process_batches, schema
    )


def decoded(df: DataFrame, keep_columns: Sequence[str] = ("url",)) -> DataFrame:
    """Add ``height``, ``width``, ``channels`` and binary ``pixels``, always with three channels."""

    def compute(images: Images) -> list:
        bgr_images = [
            image if image.ndim == 3 else np.repeat(image[..., None], 3, axis=2)
            for image in images
        ]
        return [
            *zip(*(image.shape for image in bgr_images)),
            [image.tobytes() for image in bgr_images],
        ]

    output_types = {
        "height": pa.int32(),
        "width": pa.int32(),
        "channels": pa.int32(),
        "pixels": pa.binary(),
    }
    return map_image_batches(df, keep_columns, output_types, compute)


def to_grayscale(df: DataFrame, keep_columns: Sequence[str] = ("url",)) -> DataFrame:
    """Add ``height``, ``width`` and ``grey``, which holds one grayscale value per pixel."""

    def compute(images: Images) -> list:
        grey_images = [to_grey(image) for image in images]
        return [
            *zip(*(grey.shape for grey in grey_images)),
            [grey.ravel().astype(np.int32) for grey in grey_images],
        ]

    return map_image_batches(
        df,
        keep_columns,
        {"height": pa.int32(), "width": pa.int32(), "grey": _INT_LIST_TYPE},
        compute,
    )


def compute_thumbnails(
    df: DataFrame, height: int, width: int, keep_columns: Sequence[str] = ("url",)
) -> DataFrame:
    """Add ``thumbnail``: the grayscale image resized without preserving aspect ratio, in row-major order."""

    def compute(images: Images) -> list:
        return [
            [resize(image, height, width).ravel().astype(np.int32) for image in images]
        ]

    return map_image_batches(df, keep_columns, {"thumbnail": _INT_LIST_TYPE}, compute)


def compute_gradient_bits(
    df: DataFrame, hash_size: int = FULL_SIZE, keep_columns: Sequence[str] = ("url",)
) -> DataFrame:
    """Add ``bits``: whether each thumbnail pixel's right neighbour is brighter, in row-major order."""

    def compute(images: Images) -> list:
        return [[gradient_bits(image, hash_size) for image in images]]

    return map_image_batches(df, keep_columns, {"bits": pa.list_(pa.bool_())}, compute)


def fingerprints(
    df: DataFrame,
    hash_size: int = FULL_SIZE,
    keep_columns: Sequence[str] = ("url",),
    averaged: bool = False,
) -> DataFrame:
    """Add ``hash_hex``, the difference hash."""

    def compute(images: Images) -> list:
        return [[difference_hash(image, hash_size, averaged) for image in images]]

    return map_image_batches(df, keep_columns, {"hash_hex": pa.string()}, compute)


def compute_decimal_fingerprints(
    df: DataFrame, hash_size: int, keep_columns: Sequence[str] = ("url",)
) -> DataFrame:
    """Return ``keep_columns``, ``dhash`` (the rounded hash in decimal) and a failure ``reason`` where it is null."""
    if hash_size > FULL_SIZE:
        raise ValueError(f"hashes larger than size {FULL_SIZE} cannot be rounded")

    def compute(images: Images) -> list:
        return [
            [rounded_decimal(difference_hash(image, hash_size)) for image in images]
        ]

    hashed_df = map_image_batches(df, keep_columns, {"dhash": pa.string()}, compute)
    return hashed_df.selectExpr(*keep_columns, "dhash", _failure_reason_sql("dhash"))


def _failure_reason_sql(hash_column: str) -> str:
    return f"CASE WHEN NOT readable THEN 'unreadable' WHEN {hash_column} IS NULL THEN 'overflow' END AS reason"


def compute_multi_size_fingerprints(
    df: DataFrame,
    hash_sizes: Sequence[int],
    include_mirrored: bool = False,
    keep_columns: Sequence[str] = ("url",),
    averaged: bool = False,
) -> DataFrame:
    """Add ``hashes``, one per size, decoding each image once. Optionally append the mirrored image's hashes."""

    def compute(images: Images) -> list:
        views_per_image = [
            (image, mirror(image)) if include_mirrored else (image,) for image in images
        ]
        return [
            [
                [
                    difference_hash(view, size, averaged)
                    for view in views
                    for size in hash_sizes
                ]
                for views in views_per_image
            ]
        ]

    return map_image_batches(
        df, keep_columns, {"hashes": pa.list_(pa.string())}, compute
    )


def compute_hex_fingerprints(
    df: DataFrame, hash_format: HashFormat, keep_columns: Sequence[str]
) -> DataFrame:
    """Return ``keep_columns``, ``hash_hex`` and a failure ``reason`` where it is null: 'unreadable' or 'overflow'."""
    hashed_df = fingerprints(
        df, hash_format.hash_size, keep_columns, hash_format.averaged
    )
    if hash_format.rounded:
        hashed_df = hashed_df.selectExpr(
            *keep_columns,
            f"{round_hex_to_float_precision('hash_hex')} AS hash_hex",
            "readable",
        )
    return hashed_df.selectExpr(
        *keep_columns, "hash_hex", _failure_reason_sql("hash_hex")
    )


def embeddings(
    df: DataFrame,
    model: Callable[[Images], np.ndarray],
    keep_columns: Sequence[str] = ("url",),
) -> DataFrame:
    """Add ``embedding``, the model's output in double precision."""
    return map_image_batches(
        df,
        keep_columns,
        {"embedding": pa.list_(pa.float64())},
        lambda images: [list(model(images))],
    )


def compute_hashes_and_embeddings(
    df: DataFrame,
    hash_format: HashFormat,
    model: Callable[[Images], np.ndarray],
    keep_columns: Sequence[str] = ("url",),
) -> DataFrame:
    """Add both ``hash_hex`` and ``embedding``, decoding each image once."""

    def compute(images: Images) -> list:
        return [
            [
                difference_hash(image, hash_format.hash_size, hash_format.averaged)
                for image in images
            ],
            list(model(images)),
        ]

    return map_image_batches(
        df,
        keep_columns,
        {"hash_hex": pa.string(), "embedding": pa.list_(pa.float64())},
        compute,
    )


def edit_robustness(
    df: DataFrame, hash_sizes: Sequence[int] = HASH_SIZES, radius: int = DEFAULT_RADIUS
) -> DataFrame:
    """Apply common edits to every image and summarise the Hamming distance to the original per edit and hash size."""

    def compute_distances(image: np.ndarray) -> list[int]:
        grey = to_grey(image)
        original_bits = {size: gradient_bits(grey, size) for size in hash_sizes}
        variants = [edit(grey) for edit in EDITS.values()]
        return [
            np.count_nonzero(gradient_bits(variant, size) != original_bits[size])
            for variant in variants
            for size in hash_sizes
        ]

    distances_df = map_image_batches(
        df,
        ["url"],
        {"moves": _INT_LIST_TYPE},
        lambda images: [list(map(compute_distances, images))],
    )
    edit_size_pairs = [(edit, size) for edit in EDITS for size in hash_sizes]
    stack_args = ", ".join(
        f"'{edit}', {size}, moves[{i}]"
        for i, (edit, size) in enumerate(edit_size_pairs)
    )
    deduplicated_df = distances_df.where("readable").distinct()
    return aggregate(
        deduplicated_df.selectExpr(
            f"stack({len(edit_size_pairs)}, {stack_args}) AS (edit, hash_size, distance)"
        ),
        ["edit", "hash_size"],
        "count(*) AS n_pictures",
        f"count_if(distance <= {radius}) AS n_matched",
        "avg(distance) AS mean_distance",
    )
