import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixeltwin.functions import codecs
from pixeltwin.functions.codecs import decode_images
from tests.encoders import bmp, png

IMAGE_SIZES = [(1, 1), (1, 9), (9, 1), (2, 2), (13, 7), (30, 47), (50, 100)]


def random_pixels(*shape: int, top: int = 256) -> np.ndarray:
    return np.random.default_rng(shape).integers(
        0, top, shape, dtype=np.uint8 if top <= 256 else np.uint16
    )


def assert_decodes_to(files, expected):
    for image, expected_image in zip(decode_images(files), expected, strict=True):
        assert image.dtype == np.uint8
        np.testing.assert_array_equal(image, expected_image)


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("depth", [8, 16])
def test_decodes_png_batch_with_mixed_colour_types_and_sizes(interlaced, depth):
    images = [
        random_pixels(*size, n_channels, top=2**depth)
        for size in IMAGE_SIZES
        for n_channels in (1, 2, 3, 4)
    ]
    expected = [
        (img[..., 0] if img.shape[2] < 3 else img[..., [2, 1, 0]]) >> (depth - 8)
        for img in images
    ]
    assert_decodes_to(
        [png(image, depth=depth, interlaced=interlaced) for image in images], expected
    )


@pytest.mark.parametrize("depth", [1, 2, 4, 8])
def test_decodes_low_bit_depth_palette_and_greyscale_pngs(depth):
    palette = random_pixels(2**depth, 3)
    samples = random_pixels(11, 13, 1, top=2**depth)
    files = [
        png(samples, palette, depth),
        png(samples, palette, depth, interlaced=True),
        png(samples, depth=depth),
    ]
    colours = palette[samples[..., 0], ::-1]
    assert_decodes_to(
        files, [colours, colours, samples[..., 0].astype(int) * 255 // (2**depth - 1)]
    )


@pytest.mark.parametrize("top_down", [False, True])
def test_decodes_top_down_and_bottom_up_bmps(top_down):
    palette = random_pixels(256, 3)
    indices = random_pixels(5, 7, 1)
    images = [
        random_pixels(*size, n_channels)
        for size in IMAGE_SIZES
        for n_channels in (3, 4)
    ]
    files = [
        *(bmp(image, top_down) for image in images),
        bmp(indices, top_down, palette),
    ]
    assert_decodes_to(
        files, [*(image[..., :3] for image in images), palette[indices[..., 0]]]
    )


def test_decodes_bmps_with_core_header_or_bitfields():
    image = random_pixels(3, 4, 4)
    core_bmp = (
        b"BM"
        + struct.pack("<IIIIHHHH", 62, 0, 26, 12, 4, 3, 1, 24)
        + image[::-1, :, :3].tobytes()
    )
    header = struct.pack("<IIIIiiHHI20x", 114, 0, 66, 40, 4, -3, 1, 32, 3)
    bitfields_bmp = (
        b"BM"
        + header
        + struct.pack("<III", 0xFF00, 0xFF0000, 0xFF000000)
        + image.tobytes()
    )
    assert_decodes_to([core_bmp, bitfields_bmp], [image[..., :3], image[..., :0:-1]])


@pytest.mark.parametrize("strip_bytes", [1, 500])
def test_unfilters_large_pngs_in_strips(monkeypatch, strip_bytes):
    monkeypatch.setattr(codecs, "STRIP_BYTES", strip_bytes)
    assert_decodes_to(
        [png(random_pixels(30, 47, 3))], [random_pixels(30, 47, 3)[..., ::-1]]
    )


def test_decodes_144_megapixel_png():
    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    header = struct.pack(">IIBBBBB", 12_000, 12_000, 8, 0, 0, 0, 0)
    scanlines = (b"\0" + b"\7" * 12_000) * 12_000
    chunks = (
        encode_chunk(b"IHDR", header),
        encode_chunk(b"IDAT", zlib.compress(scanlines, 1)),
        encode_chunk(b"IEND", b""),
    )
    (image,) = decode_images([codecs.PNG_SIGNATURE + b"".join(chunks)])
    assert image.shape == (12_000, 12_000) and (image == 7).all()


@pytest.mark.parametrize("encode", [png, bmp])
def test_null_and_truncated_files_decode_to_none(encode):
    encoded = encode(random_pixels(5, 5, 3))
    assert all(
        image is None
        for image in decode_images(
            [None, *(encoded[:size] for size in range(len(encoded)))]
        )
    )


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.sampled_from([png, bmp]), st.integers(2, 70), st.binary(min_size=1, max_size=6)
)
def test_corrupt_file_does_not_raise_or_affect_other_files(
    encode, offset, corrupt_bytes
):
    # The corruption is synthetic.
    image = random_pixels(4, 5, 3)
    encoded = encode(image)
    _, intact_image = decode_images(
        [
            encoded[:offset] + corrupt_bytes + encoded[offset + len(corrupt_bytes) :],
            png(image),
        ]
    )
    np.testing.assert_array_equal(intact_image, image[..., ::-1])
