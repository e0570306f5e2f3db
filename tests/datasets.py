"""A small dataset of edge-case rows. All names, keys and corrupt values are synthetic test data."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pixeltwin.sources.tables import SCHEMAS
from tests.encoders import bmp, make_onnx_model, png, transcode

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
}


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def timestamp_at(hours: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def flip_random_bits(value: int, n_flips: int, n_bits: int, rng: random.Random) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(n_bits), n_flips))


def make_related_hashes(n_bits: int, n_chains: int, rng: random.Random) -> list[int]:
    """Return distinct hashes: boundary values and near-duplicate chains, some starting with zeroed high and low bits."""
    hashes = [
        0,
        1,
        2**n_bits - 1,
        2**n_bits - 2,
        2 ** (n_bits - 1),
        2**53 + 1,
        2**53 + 3,
    ]
    for chain in range(n_chains):
        value = (
            rng.getrandbits(n_bits)
            if chain % 3
            else rng.getrandbits(n_bits // 2) << n_bits // 4
        )
        for _ in range(45 if chain == 0 else rng.randint(1, 8)):
            hashes.append(value)
            value = flip_random_bits(
                value,
                8 if chain == 0 else rng.choice([1, 2, 5, 10, 11, 30]),
                n_bits,
                rng,
            )
    return list(dict.fromkeys(hashes))


def _make_pictures(rng: np.random.Generator) -> list[np.ndarray]:
    images = [
        np.zeros((1, 1, 3)),
        np.full((9, 5, 3), 77),
        np.broadcast_to(np.arange(40)[:, None] * 6, (20, 40, 3)),
    ]
    for height, width in [(32, 33)] * 5 + [
        (1, 40),
        (40, 1),
        (17, 90),
        (120, 70),
        (35, 31),
    ]:
        original = rng.integers(0, 230, (height, width, 3))
        perturbed = original.copy()
        perturbed[rng.integers(height, size=3), rng.integers(width, size=3)] = 255
        perturbed[-1, width // 2] = 255
        images += [original, original + 20, perturbed]
    return [np.uint8(image) for image in images]


def _make_file_tables(rng: np.random.Generator) -> dict[str, list[tuple]]:
    images = _make_pictures(rng)
    encoders = [
        lambda img: png(img[..., ::-1]),
        bmp,
        lambda img: png(np.dstack([img[..., ::-1], img[..., :1]])),
        lambda img: bmp(img, top_down=True),
    ]
    contents = [encoders[i % 4](image) for i, image in enumerate(images)]
    contents += [
        png(images[3][..., :1]),
        png(images[3][..., :2]),
        png(images[6][..., :1], np.uint8(rng.integers(0, 256, (256, 3)))),
    ]
    corrupt = [
        None,
        b"",
        b"<html>gone</html>",
        b"BM",
        contents[4][:-1],
        contents[4][:60],
        contents[5][:-1],
    ]
    contents += [contents[3]] * 20 + corrupt
    url_templates = [
        "a/{}.JPEG",
        "b c/é{}.JPEG",
        "{}.jpeg",
        "a/{}.JPEG",
        'not_found,"{}".JPEG',
    ]
    urls = [url_templates[i % 5].format(i) for i in range(len(contents))]
    urls[9] = "usr_upload/taken.JPEG"
    manifest_urls = (
        urls[:-2]
        + [urls[6]] * 30
        + ["", " " + urls[3], urls[3].upper(), "a/lost.JPEG", urls[4], urls[-1]]
    )
    manifest_urls.remove(urls[12])

    payloads = [
        *contents[:30:2],
        *corrupt,
        *(bmp(img[:, ::-1]) for img in images[3:9]),
        *[contents[3]] * 18,
    ]
    payloads += [bmp(np.uint8(rng.integers(0, 256, (20, 20, 3)))) for _ in range(3)]
    file_names = [
        "x.PNG",
        None,
        "",
        "taken.JPEG",
        "png",
        "a.png.exe",
        "a.",
        "b.gif ",
        "c.GİF",
        "same.jpg",
        "same.jpg",
    ]
    owners = ["ANA", None, "ana", "BO"]
    uploads = [
        (i * 3, timestamp_at(i % 7), owners[i % 4], file_names[i % 11], data)
        for i, data in enumerate(payloads)
    ]

    decoded = [
        (f"p{i}", *img.shape, img.ravel().tolist()) for i, img in enumerate(images)
    ]
    decoded += [
        (f"g{i}", *img.shape[:2], 1, img[..., 0].ravel().tolist())
        for i, img in enumerate(images[::3])
    ]
    malformed = [
        (None, 1, 1, [1]),
        (0, 0, 1, []),
        (-1, -1, 1, [1]),
        (1, 1, 2, [1, 2]),
        (1, 1, 4, [1] * 4),
        (1, 2, 1, None),
    ]
    malformed += [
        (1, 2, 1, [1]),
        (1, 2, 1, [1, None]),
        (1, 2, 1, [1, 256]),
        (1, 2, 1, [-1, 2]),
        (2**16, 2**16, 1, []),
    ]
    decoded += [(f"bad{i}", *row) for i, row in enumerate(malformed)]
    unit_specs = [(1, 256)] * 48 + [(2, 48)] * 32
    weights = [
        (7 * i, layer, rng.normal() / 9, (rng.normal(size=n) / 9).tolist())
        for i, (layer, n) in enumerate(unit_specs)
    ]
    return {
        "image_files": [
            (url, timestamp_at(i % 5 - 2), data)
            for i, (url, data) in enumerate(zip(urls, contents))
        ],
        "manifest_lines": [(2 * i - 5, url) for i, url in enumerate(manifest_urls)],
        "uploads": uploads + uploads[::6],
        "pictures": decoded + decoded[::7],
        "model_weights": weights,
    }


def _make_hash_tables(rng: random.Random) -> dict[str, list[tuple]]:
    hashes_1024, hashes_64 = make_related_hashes(1024, 30, rng), make_related_hashes(
        64, 12, rng
    )
    hashes_1024 += [
        2**1024 - 2**970,
        2**1024 - 2**970 - 1,
        hashes_1024[60] >> 900 << 900,
        2**1000 - 1,
    ]
    sample = f"{hashes_1024[8]:0256x}"
    invalid = [
        (32, None),
        (None, sample),
        (8, sample),
        (32, sample[:16]),
        (32, sample[1:] + "\n"),
        (32, sample + "\n"),
    ]
    invalid += [
        (32, "g" + sample[1:]),
        (32, "٣" + sample[2:]),
        (8, "-" + "1" * 15),
        (8, " " + "1" * 15),
        (2**31 - 1, ""),
    ]
    hex_hashes = [(32, f"{h:0256x}") for h in hashes_1024] + [
        (8, f"{h:016x}") for h in hashes_64
    ]
    hot_key = hex_hashes[62]

    urls = [
        f"{rng.choice(['a/', 'B/', 'é/', '/', '', '😀/', 'ｚ/', 'Pool/'])}{i}.JPEG"
        for i in range(300)
    ]
    urls += [f"pool/u{i % 90}-{i}-x.png" for i in range(130)] + [
        "pool/u3",
        "pool/",
        "pool/-x",
        "pool/U4-x",
    ]
    urls += [f"pool/u1-copy{i}.png" for i in range(40)]
    rng.shuffle(urls)
    url_hashes = [(urls[i], *entry) for i, entry in enumerate(hex_hashes)]
    url_hashes += [
        (rng.choice(urls[60:]), *entry)
        for entry in [hot_key] * 150
        + invalid
        + [(n, h.upper()) for n, h in hex_hashes[::9]]
    ]
    url_hashes += [("a/busy.JPEG", *rng.choice(hex_hashes[60:70])) for _ in range(80)]
    rng.shuffle(url_hashes)
    archive = [
        (3 * i - 9, *row, timestamp_at(rng.randint(-3, 3)))
        for i, row in enumerate(url_hashes)
    ]

    query_hashes = [
        (
            32,
            f"{flip_random_bits(h, rng.choice([0, 0, 3, 10, 11, 35]), 1024, rng):0256X}",
        )
        for h in hashes_1024[::2] + hashes_1024[-4:]
    ]
    query_hashes += [
        (8, f"{flip_random_bits(h, rng.choice([0, 3, 10, 25]), 64, rng):016x}")
        for h in hashes_64
    ]
    query_hashes += (
        [hot_key] * 90
        + invalid
        + [(32, f"{rng.getrandbits(1024):0256x}") for _ in range(25)]
    )
    radii = [10] * 6 + [None, -1, -(2**31), 0, 3, 16, 40, 63, 500, 2**31 - 1]
    url_by_hash = {
        (size, hash_hex and hash_hex.lower()): url for url, size, hash_hex in url_hashes
    }
    requests = []
    for i, (size, hash_hex) in enumerate(query_hashes):
        match_url = url_by_hash.get((size, hash_hex and hash_hex.lower()))
        compare_url = rng.choice(
            [None, "unknown", rng.choice(urls), match_url, match_url, "a/busy.JPEG"]
        )
        label = rng.choice(
            [
                None,
                compare_url == match_url,
                compare_url == match_url,
                compare_url == match_url,
                True,
            ]
        )
        requests.append(
            (
                1000 - i,
                timestamp_at(rng.randint(-6, 6) / 2),
                size,
                hash_hex,
                rng.choice(radii),
                compare_url,
                label,
            )
        )

    decimals = [str(int(float(h))) for h in hashes_1024 if h < 2**1023 + 2**1022]
    decimals += [
        str(int(float(flip_random_bits(int(d) >> 975, 3, 45, rng) << 975)))
        for d in decimals[::2]
    ]
    decimals += [decimals[50]] * 120 + [
        "0",
        "10203",
        str(2**1024 - 1),
        str(hashes_1024[70]),
    ]
    decimals += [
        None,
        "",
        "-5",
        "+5",
        "007",
        " 7",
        "7\n",
        "1e300",
        "٣",
        str(2**1024),
        "9" * 400,
    ]
    rng.shuffle(decimals)
    hashed_images = [
        (i * 2, rng.choice([f"old/{i}.JPEG", ' a, "b"\n']), dhash)
        for i, dhash in enumerate(decimals)
    ]
    return {
        "archive_hashes": archive + archive[::20],
        "search_requests": requests + requests[::15],
        "hashed_images": hashed_images,
    }


def _make_owner_tables(rng: random.Random) -> dict[str, list[tuple]]:
    accounts = ["ANA"] * 5 + ["ana", "BO", "CY", "DI", "ADMIN", "", None]
    uids = [f"u{i}" for i in range(110)] + ["", "ü", "😀", "ｚ"]
    owners = [
        (
            uid,
            rng.choice(accounts),
            rng.choice(["x", None]),
            rng.choice([None, timestamp_at(0), timestamp_at(rng.random())]),
        )
        for uid in uids
    ]
    requests = [
        (owner, "image", uid)
        for uid, owner, *_ in owners[::4] + owners[:20:2] + [owners[1]] * 40
    ]
    requests += [
        (
            rng.choice(accounts),
            rng.choice(["image", "Image", None]),
            rng.choice([*uids, None, "U4"]),
        )
        for _ in range(40)
    ]
    requests += [
        (requester, "owner", target)
        for requester in ("ADMIN", "ADMIN", "admin", None)
        for target in ("BO", "ADMIN", None, "ANA", "cy")
    ]
    deletes = [
        (500 - i, timestamp_at(rng.randint(0, 3)), *row)
        for i, row in enumerate(requests + [(None, "image", None)])
    ]
    return {"image_owners": owners, "delete_requests": deletes + deletes[::10]}


def _make_log_table(rng: random.Random) -> list[tuple]:
    hit_template = "[INFO] 1 total images(s) with d: {}, h:0{}"
    timing_template = "[INFO] search took {} seconds to search {} images"
    rows = [(-1, 2**63 - 1, hit_template.format(1, 1)), (-1, -(2**63), "x.JPEG")]
    for run_id in range(25):
        for line_no in range(1, 300 if run_id == 0 else rng.randint(2, 14)):
            messages = [
                hit_template.format(f"{rng.randint(0, 12):02}", rng.getrandbits(90))
            ] * 4 + [f"a/{line_no}.JPEG"] * 3
            seconds = rng.choice([rng.random(), "7.5e-05", "3", "-1", "nan"])
            messages += [
                timing_template.format(
                    seconds, rng.choice(["10", "010", "9" * 19, "7"])
                )
            ] * 3
            messages += [None, "", "[]", "S3 JPEG JPEG", "not_found.JPEG"]
            messages += [
                hit_template.format(1, 2) + "\n",
                hit_template.format("1" * 10, 2),
            ]
            if rng.random() < 0.93:
                rows.append((run_id, line_no, rng.choice(messages)))
    return rows + rows[::11]


def _make_vector_table(rng: np.random.Generator) -> list[tuple]:
    centroids = rng.normal(size=(9, 64))
    labels = rng.integers(0, 9, 330)
    points = (centroids[labels] + 1.6 * rng.normal(size=(330, 64))) / 15
    points[100:180] = points[:80] + rng.normal(size=(80, 64)) * rng.uniform(
        0, 0.06, (80, 1)
    )
    labels[100:180] = labels[:80]
    vectors = [
        (point.tolist(), f"theme{label}") for point, label in zip(points, labels)
    ]
    vectors += (
        [vectors[0]] * 120
        + [([0.0] * 64, None)] * 7
        + [([-0.0] * 64, None), ([1e-30] * 64, "Theme1")]
    )
    vectors += [(invalid, "theme1") for invalid in (None, [], [1.0] * 63, [1.0] * 65)]
    vectors += [
        ([0.1] * 63 + [invalid], "theme1")
        for invalid in (None, float("nan"), float("inf"), float("-inf"))
    ]
    origins = ["corpus"] * 4 + ["upload"]
    return [
        (
            900 - i,
            f"v{i % 400}",
            None if i % 41 == 0 else origins[i % 5],
            label if i % 6 else None,
            timestamp_at(i % 2),
            vector,
        )
        for i, (vector, label) in enumerate(vectors)
    ]


def make_random_image(seed: int) -> np.ndarray:
    return np.kron(
        np.random.default_rng(seed).integers(0, 256, (32, 33, 3)), np.ones((8, 8, 1))
    ).astype(np.uint8)


def make_photo_tables() -> dict[str, list[tuple]]:
    """Build tables of photos, recompressed copies and corrupt files. Requires a running JVM."""
    originals = [
        transcode(bmp(make_random_image(seed)[: 60 + seed, :70]), "jpg")
        for seed in range(8)
    ]
    recompressed = [transcode(content, "jpg") for content in originals]
    greyscale = transcode(
        bmp(
            make_random_image(9)[:50, :40, :1],
            palette=np.uint8(np.arange(256)[:, None].repeat(3, 1)),
        ),
        "jpg",
    )
    edge_cases = [
        greyscale,
        originals[0] + b"trailer",
        png(make_random_image(1)[:61, :70, ::-1]),
        transcode(bmp(make_random_image(1)[:1, :1]), "jpg"),
    ]
    corrupt = [
        None,
        b"",
        b"\xff\xd8\xff",
        originals[2][:300],
        originals[2][:-40],
        originals[2][:-2],
        b"GIF?",
    ]
    contents = [
        *originals[:6],
        *[originals[0]] * 20,
        recompressed[1],
        *edge_cases,
        *corrupt,
    ]
    url_templates = ["_DSC{:04}.JPG", "é/{}.jpg", "Z/{}"]
    uploads = [
        (5 * i, timestamp_at(-i), None, ["_a.JPG", None][i % 2], data)
        for i, data in enumerate(recompressed + edge_cases + corrupt)
    ]
    return {
        "photo_files": [
            (url_templates[i % 3].format(i), timestamp_at(i), data)
            for i, data in enumerate(contents)
        ],
        "photo_uploads": uploads + uploads[::4],
    }


def make_edge_case_tables(seed: int = 5) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    np_rng = np.random.default_rng(seed)
    tables = {
        **_make_file_tables(np_rng),
        **_make_hash_tables(rng),
        **_make_owner_tables(rng),
    }
    tables |= {
        "search_log": _make_log_table(rng),
        "image_vectors": _make_vector_table(np_rng),
    }
    filters = np.float32(np.random.default_rng(seed).normal(size=(2, 12, 3, 3, 3)))
    tables["ranking_networks"] = [
        (7, 12, 12, make_onnx_model(filters[0], 12)),
        (3, 8, 8, make_onnx_model(filters[1], 8)),
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
