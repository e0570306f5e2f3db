"""Decode batches of PNG and BMP files into greyscale or BGR arrays, dropping alpha and skipping colour correction.

JPEG and GIF files are first converted to BMP in the JVM (see ``functions.photos``).
"""

import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Unfilter scanlines in strips of about this many bytes, so a huge image needs little memory beyond its own size.
STRIP_BYTES = 32 << 20

# Samples per pixel for each PNG colour type: grey, RGB, palette, grey with alpha, RGBA.
_PNG_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_PNG_PALETTE = 3

# (first row, first column, row step, column step) of each pass, keyed by interlace method: none or Adam7.
_PNG_PASSES = {
    0: [(0, 0, 1, 1)],
    1: [
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ],
}

_BMP_BIT_FIELDS = 3
_BYTE_MASKS = (0xFF, 0xFF00, 0xFF0000, 0xFF000000)

_DAMAGE = (ValueError, LookupError, OverflowError, struct.error, zlib.error)

# The filter type of each scanline, and the scanline bytes with shape (rows, pixels, bytes per pixel).
Scanlines = tuple[np.ndarray, np.ndarray]


def _unpack_samples(rows: np.ndarray, depth: int, n_samples: int) -> np.ndarray:
    """Unpack the first ``n_samples`` samples from each row of bytes. 16-bit samples are reduced to their high byte."""
    if depth >= 8:
        return rows[:, :: depth // 8][:, :n_samples]
    shifts = np.arange(8 - depth, -1, -depth, dtype=np.uint8)
    return (rows[:, :, None] >> shifts & (2**depth - 1)).reshape(len(rows), -1)[
        :, :n_samples
    ]


def _iter_png_chunks(data: bytes) -> Iterator[tuple[bytes, bytes]]:
    start, chunk_type = len(PNG_SIGNATURE), b""
    while chunk_type != b"IEND":
        length, chunk_type = struct.unpack_from(">I4s", data, start)
        end = start + 8 + length
        if struct.unpack_from(">I", data, end)[0] != zlib.crc32(data[start + 4 : end]):
            raise ValueError("PNG checksum mismatch")
        yield chunk_type, data[start + 8 : end]
        start = end + 4


def _parse_png(data: bytes) -> tuple[list[Scanlines], Callable[[], np.ndarray]]:
    """Decompress a PNG. Return its scanlines and a callback that assembles the image once they are unfiltered."""
    chunks = defaultdict(list)
    for chunk_type, body in _iter_png_chunks(data):
        chunks[chunk_type].append(body)
    width, height, depth, colour_type, _, _, interlace = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"][0]
    )
    samples = _PNG_SAMPLES[colour_type]
    if not (0 < width < 2**31 and 0 < height < 2**31) or depth not in (1, 2, 4, 8, 16):
        raise ValueError("bad PNG header")
    max_bytes = height * width * (2 * samples + 1)
    stream = np.frombuffer(
        zlib.decompressobj().decompress(b"".join(chunks[b"IDAT"]), max_bytes), np.uint8
    )
    blocks, pass_slices = [], []
    for top, left, row_step, column_step in _PNG_PASSES[interlace]:
        n_rows = len(range(top, height, row_step))
        n_columns = len(range(left, width, column_step))
        if n_rows and n_columns:
            stride = 1 + (n_columns * samples * depth + 7) // 8
            lines = stream[: n_rows * stride].reshape(n_rows, stride)
            stream = stream[n_rows * stride :]
            if lines[:, 0].max() > 4:
                raise ValueError("unknown PNG filter")
            blocks.append(
                (
                    lines[:, 0],
                    lines[:, 1:]
                    .reshape(n_rows, -1, max(1, samples * depth // 8))
                    .copy(),
                )
            )
            pass_slices.append(np.s_[top::row_step, left::column_step])

    def assemble() -> np.ndarray:
        image = np.empty((height, width, samples), np.uint8)
        for (_, block), pass_slice in zip(blocks, pass_slices):
            view = image[pass_slice]
            view[:] = _unpack_samples(
                block.reshape(len(block), -1), depth, view[0].size
            ).reshape(view.shape)
        if colour_type == _PNG_PALETTE:
            return (
                np.frombuffer(chunks[b"PLTE"][0], np.uint8)
                .reshape(-1, 3)[:, ::-1]
                .take(image[..., 0], axis=0)
            )
        return (
            image[..., 2::-1]
            if samples >= 3
            else image[..., 0] * (255 // (2 ** min(depth, 8) - 1))
        )

    return blocks, assemble


def _unfilter_scanlines(blocks: Sequence[Scanlines]) -> None:
    """Reverse the PNG scanline filters in place for a batch of similarly sized images.

    Each byte depends on its left, upper and upper-left neighbours, so a whole anti-diagonal can be
    vectorised. The images are stacked along the channel axis, so each step processes the entire batch.
    """
    height = max(block.shape[0] for _, block in blocks)
    width = max(block.shape[1] for _, block in blocks)
    bounds = np.cumsum([0] + [block.shape[2] for _, block in blocks]).tolist()
    canvas = np.zeros((height + 1, width + 1, bounds[-1]), np.int16)
    filter_types = np.zeros((height, bounds[-1]), np.uint8)
    regions = [
        np.s_[1 : b.shape[0] + 1, 1 : b.shape[1] + 1, lo:hi]
        for (_, b), lo, hi in zip(blocks, bounds, bounds[1:])
    ]
    for (filters, block), region in zip(blocks, regions):
        canvas[region] = block
        filter_types[: len(filters), region[2]] = filters[:, None]
    left_weights = np.int16([0, 2, 0, 1, 0])[filter_types]
    up_weights = np.int16([0, 0, 2, 1, 0])[filter_types]
    is_paeth = (filter_types == 4).astype(np.int16)

    flat = canvas.reshape(-1, bounds[-1])
    for diagonal in range(height + width - 1):
        rows = slice(max(0, diagonal - width + 1), min(height, diagonal + 1))
        start, stop = (
            rows.start * width + diagonal,
            (rows.stop - 1) * width + diagonal + 1,
        )
        up_left, up, left, current = (
            flat[start + step : stop + step : width]
            for step in (0, 1, width + 1, width + 2)
        )
        delta_up = up - up_left
        delta_left = left - up_left
        dist_left = np.abs(delta_up)
        dist_up = np.abs(delta_left)
        dist_up_left = np.abs(delta_up + delta_left)
        use_left = (dist_left <= dist_up) & (dist_left <= dist_up_left)
        paeth = (
            up_left
            + use_left * delta_left
            + (~use_left & (dist_up <= dist_up_left)) * delta_up
        )
        current += is_paeth[rows] * paeth + (
            (left_weights[rows] * left + up_weights[rows] * up) >> 1
        )
        current &= 255
    for (_, block), region in zip(blocks, regions):
        block[:] = canvas[region]


def _decode_bmp(data: bytes) -> np.ndarray:
    offset, header_size = struct.unpack_from("<II", data, 10)
    is_core_header = header_size == 12
    width, height, _, depth = struct.unpack_from(
        "<HHHH" if is_core_header else "<iiHH", data, 18
    )
    compression = 0 if is_core_header else struct.unpack_from("<I", data, 30)[0]
    if (
        offset < 14 + header_size
        or width <= 0
        or not height
        or depth not in (1, 4, 8, 24, 32)
    ):
        raise ValueError("bad BMP header")
    channels = [0, 1, 2]
    if compression == _BMP_BIT_FIELDS and depth == 32:
        channels = [
            _BYTE_MASKS.index(mask)
            for mask in reversed(struct.unpack_from("<III", data, 54))
        ]
    elif compression:
        raise ValueError("compressed BMP")
    stride = (width * depth + 31) // 32 * 4
    rows = np.frombuffer(
        data[offset : offset + stride * abs(height)], np.uint8
    ).reshape(abs(height), stride)
    if height > 0:
        rows = rows[::-1]
    if depth > 8:
        return rows[:, : width * depth // 8].reshape(len(rows), width, -1)[
            ..., channels
        ]
    palette = data[14 + header_size : offset]
    entry_size = 3 if is_core_header else 4
    colours = np.frombuffer(
        palette, np.uint8, len(palette) // entry_size * entry_size
    ).reshape(-1, entry_size)[:, :3]
    return colours.take(_unpack_samples(rows, depth, width), axis=0)


def _unfilter_in_strips(filters: np.ndarray, block: np.ndarray) -> None:
    """Unfilter one large image in strips. Each later strip starts with the last decoded row, given filter type 0."""
    step = max(1, STRIP_BYTES // block[0].nbytes)
    _unfilter_scanlines([(filters[:step], block[:step])])
    for top in range(step, len(block), step):
        _unfilter_scanlines(
            [(np.append(0, filters[top : top + step]), block[top - 1 : top + step])]
        )


def decode_images(files: Sequence[bytes | None]) -> list[np.ndarray | None]:
    """Decode each file to an image, or None if it is missing, corrupt or unsupported. Duplicates are decoded once."""
    images = {}
    png_assemblers = {}
    blocks_by_size = defaultdict(list)
    for data in set(files) - {None}:
        with suppress(*_DAMAGE):
            if data.startswith(b"BM"):
                images[data] = _decode_bmp(data)
            elif data.startswith(PNG_SIGNATURE):
                blocks, png_assemblers[data] = _parse_png(data)
                for filters, block in blocks:
                    if filters.any() and block.nbytes > STRIP_BYTES:
                        _unfilter_in_strips(filters, block)
                    elif filters.any():
                        blocks_by_size[
                            tuple((dim // 48).bit_length() for dim in block.shape[:2])
                        ].append((filters, block))
    for blocks in blocks_by_size.values():
        _unfilter_scanlines(blocks)
    for data, assemble in png_assemblers.items():
        with suppress(*_DAMAGE):
            images[data] = assemble()
    return [images.get(data) for data in files]
