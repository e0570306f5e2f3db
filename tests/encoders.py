"""Byte-level image encoders and a simple, unoptimised reference decoder."""

import struct
import zlib

import numpy as np
from pyspark import SparkContext

ADAM7 = [
    (0, 0, 8, 8),
    (0, 4, 8, 8),
    (4, 0, 8, 4),
    (0, 2, 4, 4),
    (2, 0, 4, 2),
    (0, 1, 2, 2),
    (1, 0, 2, 1),
]


def _png_filter_predictor(
    filter_type: int, line, prev_line, i: int, bytes_per_pixel: int
) -> int:
    left = line[i - bytes_per_pixel] if i >= bytes_per_pixel else 0
    up = prev_line[i]
    upper_left = prev_line[i - bytes_per_pixel] if i >= bytes_per_pixel else 0
    if filter_type == 4:
        return min(
            (left, up, upper_left),
            key=lambda value: abs(left + up - upper_left - value),
        )
    return (0, left, up, (left + up) // 2)[filter_type]


def _encode_png_chunk(chunk_type: bytes, body: bytes) -> bytes:
    return (
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
    )


def _pack_samples(samples, depth: int) -> bytes:
    bits = "".join(f"{sample:0{depth}b}" for sample in samples)
    bits += "0" * (-len(bits) % 8)
    return int(bits, 2).to_bytes(len(bits) // 8)


def png(
    samples: np.ndarray,
    palette: np.ndarray | None = None,
    depth: int = 8,
    interlaced: bool = False,
) -> bytes:
    """Encode a (height, width, channels) array in PNG channel order, cycling through all five scanline filters."""
    height, width, n_channels = samples.shape
    colour_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[n_channels]
    raw = bytearray()
    bytes_per_pixel = max(1, n_channels * depth // 8)
    for top, left, row_step, col_step in ADAM7 if interlaced else [(0, 0, 1, 1)]:
        lines = [
            _pack_samples(row.ravel().tolist(), depth)
            for row in samples[top::row_step, left::col_step]
            if row.size
        ]
        for y, line in enumerate(lines):
            prev_line, filter_type = lines[y - 1] if y else bytes(len(line)), (
                y + width
            ) % 5
            raw += bytes(
                [
                    filter_type,
                    *(
                        (
                            line[i]
                            - _png_filter_predictor(
                                filter_type, line, prev_line, i, bytes_per_pixel
                            )
                        )
                        % 256
                        for i in range(len(line))
                    ),
                ]
            )
    compressed = zlib.compress(raw)
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            _encode_png_chunk(
                b"IHDR",
                struct.pack(
                    ">IIBBBBB", width, height, depth, colour_type, 0, 0, interlaced
                ),
            ),
            (
                _encode_png_chunk(b"PLTE", palette.tobytes())
                if palette is not None
                else b""
            ),
            _encode_png_chunk(b"IDAT", compressed[:7]),
            _encode_png_chunk(b"IDAT", compressed[7:]),
            _encode_png_chunk(b"IEND", b""),
        ]
    )


def bmp(
    samples: np.ndarray, top_down: bool = False, palette: np.ndarray | None = None
) -> bytes:
    """Encode a (height, width, bytes per pixel) array in BMP channel order."""
    height, width, bytes_per_pixel = samples.shape
    pixel_data = b"".join(
        row.tobytes() + bytes(-row.size % 4)
        for row in (samples if top_down else samples[::-1])
    )
    colour_table = (
        b"" if palette is None else np.pad(palette, ((0, 0), (0, 1))).tobytes()
    )
    pixel_offset = 54 + len(colour_table)
    info_header = struct.pack(
        "<IiiHHIIiiII",
        40,
        width,
        -height if top_down else height,
        1,
        8 * bytes_per_pixel,
        0,
        len(pixel_data),
        0,
        0,
        0,
        0,
    )
    return (
        b"BM"
        + struct.pack("<III", pixel_offset + len(pixel_data), 0, pixel_offset)
        + info_header
        + colour_table
        + pixel_data
    )


def reference_decode(data: bytes | None) -> np.ndarray | None:
    """Return the BGR pixels of a complete non-interlaced 8-bit PNG or 24-bit BMP, otherwise None."""
    if data and data.startswith(b"BM") and len(data) >= 54:
        pixel_offset, _, width, height = struct.unpack_from("<IIii", data, 10)
        stride = -(-3 * width // 4) * 4
        if len(data) < pixel_offset + stride * abs(height):
            return None
        rows = [
            list(data[pixel_offset + y * stride :][: 3 * width])
            for y in range(abs(height))
        ]
        return np.uint8(rows if height < 0 else rows[::-1]).reshape(-1, width, 3)
    if not (
        data
        and data.startswith(b"\x89PNG")
        and data.endswith(_encode_png_chunk(b"IEND", b""))
    ):
        return None
    chunks, offset = {}, 8
    while offset < len(data):
        size, chunk_type = struct.unpack_from(">I4s", data, offset)
        chunks[chunk_type], offset = (
            chunks.get(chunk_type, b"") + data[offset + 8 : offset + 8 + size],
            offset + 12 + size,
        )
    width, height, _, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    bytes_per_pixel = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[colour_type]
    raw = zlib.decompress(chunks[b"IDAT"])
    lines = [[0] * (width * bytes_per_pixel)]
    for y in range(height):
        filter_type, *line = raw[
            y * (width * bytes_per_pixel + 1) : (y + 1) * (width * bytes_per_pixel + 1)
        ]
        for i in range(len(line)):
            line[i] = (
                line[i]
                + _png_filter_predictor(
                    filter_type, line, lines[-1], i, bytes_per_pixel
                )
            ) % 256
        lines.append(line)
    samples = np.uint8(lines[1:]).reshape(height, width, bytes_per_pixel)
    if colour_type == 3:
        samples = np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[
            samples[..., 0]
        ]
    return samples[..., [2, 1, 0] if samples.shape[2] >= 3 else [0, 0, 0]]


def _encode_protobuf(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""

    def varint(number: int) -> bytes:
        return (
            bytes([number])
            if number < 128
            else bytes([number % 128 + 128]) + varint(number // 128)
        )

    return b"".join(
        (
            varint(8 * n) + varint(v)
            if isinstance(v, int)
            else varint(8 * n + 2) + varint(len(v)) + v
        )
        for n, v in fields
    )


def make_onnx_model(filters: np.ndarray, input_size: int) -> bytes:
    """Return a serialised ONNX model that applies Conv, ReLU and global average pooling."""
    shape = _encode_protobuf(
        (1, _encode_protobuf((2, b"batch"))),
        *(
            (1, _encode_protobuf((1, n)))
            for n in (filters.shape[1], input_size, input_size)
        ),
    )
    nodes = [
        (b"Conv", [b"x", b"w"], b"a"),
        (b"Relu", [b"a"], b"b"),
        (b"GlobalAveragePool", [b"b"], b"y"),
    ]
    graph = _encode_protobuf(
        *(
            (
                1,
                _encode_protobuf(
                    *((1, name) for name in inputs), (2, output), (4, op_type)
                ),
            )
            for op_type, inputs, output in nodes
        ),
        (2, b"ranking"),
        (
            5,
            _encode_protobuf(
                *((1, n) for n in filters.shape),
                (2, 1),
                (8, b"w"),
                (9, filters.tobytes()),
            ),
        ),
        (
            11,
            _encode_protobuf(
                (1, b"x"),
                (2, _encode_protobuf((1, _encode_protobuf((1, 1), (2, shape))))),
            ),
        ),
        (
            12,
            _encode_protobuf(
                (1, b"y"), (2, _encode_protobuf((1, _encode_protobuf((1, 1)))))
            ),
        ),
    )
    return _encode_protobuf((1, 8), (7, graph), (8, _encode_protobuf((2, 13))))


def transcode(content: bytes, image_format: str) -> bytes:
    """Re-encode an image in the given format using Java ImageIO."""
    io = SparkContext._jvm.java.io
    image_io = SparkContext._jvm.javax.imageio.ImageIO
    output_stream = io.ByteArrayOutputStream()
    assert image_io.write(
        image_io.read(io.ByteArrayInputStream(content)), image_format, output_stream
    )
    return bytes(output_stream.toByteArray())
