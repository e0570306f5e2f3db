"""Brute-force reference implementations, in plain Python, for the queries that have no SQL equivalent.

Each public method of ``BruteForce`` is named after a query and returns its expected rows.
"""

from collections import Counter, defaultdict, deque
from datetime import UTC, datetime
from fractions import Fraction
from functools import cache, cached_property
from hashlib import sha256
from types import SimpleNamespace

import numpy as np
import onnxruntime
import pyarrow.parquet as pq

from tests.encoders import transcode, reference_decode


def grey(image: np.ndarray) -> np.ndarray:
    if image.shape[2] == 1:
        return image[..., 0].astype(int)
    blue, green, red = image.astype(int).transpose(2, 0, 1)
    return (114 * blue + 587 * green + 299 * red + 500) // 1000


@cache
def _interpolation_matrix(source: int, target: int) -> np.ndarray:
    """Return the linear interpolation weights from source pixels to target pixels, scaled by 2 * target."""
    centres = [
        min(
            max(Fraction(2 * x + 1, 2) * source / target - Fraction(1, 2), 0),
            source - 1,
        )
        for x in range(target)
    ]
    return np.array(
        [
            [int(max(0, 1 - abs(centre - s)) * 2 * target) for s in range(source)]
            for centre in centres
        ]
    )


def thumbnail(plane: np.ndarray, height: int, width: int) -> np.ndarray:
    weighted = (
        _interpolation_matrix(plane.shape[0], height)
        @ plane
        @ _interpolation_matrix(plane.shape[1], width).T
    )
    return (2 * weighted + 4 * height * width) // (8 * height * width)


def picture_hash(plane: np.ndarray, n: int = 32) -> int:
    pixels = thumbnail(plane, n, n + 1).tolist()
    return sum(
        1 << (n * y + x)
        for y in range(n)
        for x in range(n)
        if pixels[y][x + 1] > pixels[y][x]
    )


def photo_hash(content: bytes | None, n: int) -> int | None:
    """Hash an area-averaged thumbnail. A JPEG is considered complete if an EOI marker follows its last scan."""
    if content and content.startswith(b"\xff\xd8\xff"):
        content = (
            transcode(content, "png")
            if content.rfind(b"\xff\xd9") > content.rfind(b"\xff\xda") > 0
            else None
        )
    if (image := reference_decode(content)) is None:
        return None
    height, width = image.shape[:2]
    sums = grey(image).repeat(n, axis=0).reshape(n, height, width).sum(axis=1)
    sums = sums.repeat(n + 1, axis=1).reshape(n, n + 1, width).sum(axis=2)
    return picture_hash((2 * sums + height * width) // (2 * height * width), n)


def rounded(value: int) -> int | None:
    try:
        return int(float(value))
    except OverflowError:
        return None


def bucket(value: int) -> str:
    if not value:
        return "empty"
    coeffs = [
        (1556467523, 847534506),
        (2016701386, 1893804260),
        (1041106097, 1133355271),
        (1085317104, 305110797),
    ]
    nonzero_indices = [i for i, digit in enumerate(str(value)) if digit != "0"]
    return "-".join(
        str(min(((1 + i) * a + b) % 2038074743 for i in nonzero_indices))
        for a, b in coeffs
    )


def assign_shards(values: list[int]) -> dict[int, str]:
    buckets = {value: bucket(value) for value in set(values)}
    sizes = Counter(buckets[value] for value in values)
    return {value: key if sizes[key] > 1 else "0" for value, key in buckets.items()}


def apart(a: int, b: int) -> int:
    return (a ^ b).bit_count()


def parse_hash(row) -> int | None:
    text = row.hash_hex or ""
    valid = (row.hash_size, len(text)) in ((8, 16), (32, 256)) and set(text) <= set(
        "0123456789abcdefABCDEF"
    )
    return int(text, 16) if valid else None


def parse_decimal(text: str | None) -> int | None:
    valid = (
        text
        and text.isascii()
        and text.isdigit()
        and str(int(text)) == text
        and int(text) < 2**1024
    )
    return int(text) if valid else None


def top_hits_per_shard(
    probe: int, entries: list[int], shards: dict[int, str]
) -> list[tuple]:
    """Return (distance, dhash, shard, rank in shard) for the two nearest entries per shard, ordered by distance."""
    shard_counts, hits = Counter(), []
    for distance, dhash in sorted(
        (apart(probe, value), str(value))
        for value in entries
        if apart(probe, value) <= 10
    ):
        shard = shards[int(dhash)]
        shard_counts[shard] += 1
        if shard_counts[shard] <= 2:
            hits.append((distance, dhash, shard, shard_counts[shard]))
    return hits


def vector_distances(probe: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.floor(((vectors - probe) ** 2).sum(axis=-1) * 1e6 + 0.5) / 1e6


class Dataset:
    """A dataset directory's tables as Python objects, plus derived data shared by several queries."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    def table(self, name: str, key: str | None = None) -> list[SimpleNamespace]:
        """Return the table's rows, deduplicated and sorted by ``key`` if one is given."""
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        ]
        return (
            [row for _, row in sorted({getattr(row, key): row for row in rows}.items())]
            if key
            else rows
        )

    def hashed(
        self, name: str, key: str, sizes=(32,)
    ) -> list[tuple[SimpleNamespace, int]]:
        rows = [(row, parse_hash(row)) for row in self.table(name, key)]
        return [
            (row, value)
            for row, value in rows
            if value is not None and row.hash_size in sizes
        ]

    @cached_property
    def archived(self) -> list[int]:
        return sorted({value for _, value in self.hashed("archive_hashes", "seq")})

    @cached_property
    def decimals(self) -> list[tuple[SimpleNamespace, int]]:
        return [
            (row, int(row.dhash))
            for row in self.table("hashed_images", "seq")
            if parse_decimal(row.dhash) is not None
        ]

    @cached_property
    def vectors(self) -> list[SimpleNamespace]:
        rows = self.table("image_vectors", "vector_id")
        return [
            row
            for row in rows
            if len(row.embedding or ()) == 64
            and np.isfinite(np.float64(row.embedding)).all()
        ]

    @cached_property
    def planes(self) -> dict[str, np.ndarray]:
        return {
            row.url: grey(np.reshape(row.pixels, (row.height, row.width, row.channels)))
            for row in self.table("pictures", "url")
            if (row.height or 0) > 0 and (row.width or 0) > 0 and row.channels in (1, 3)
            if len(row.pixels or ()) == row.height * row.width * row.channels
            and set(row.pixels) <= set(range(256))
        }

    @cached_property
    def supplied_network(self) -> SimpleNamespace:
        """The latest ONNX model's id and a function that returns its L2-normalized embedding of an image."""
        model = self.table("ranking_networks", "model_id")[-1]
        session = onnxruntime.InferenceSession(model.model_bytes)

        def embed(image: np.ndarray) -> np.ndarray:
            planes = (
                np.broadcast_to(image, (*image.shape[:2], 3))
                .astype(int)
                .transpose(2, 0, 1)
            )
            inputs = (
                np.float32(
                    [
                        [
                            thumbnail(plane, model.input_height, model.input_width)
                            for plane in planes
                        ]
                    ]
                )
                / 255
            )
            vector = np.float64(
                session.run(None, {session.get_inputs()[0].name: inputs})[0].ravel()
            )
            return vector / (np.linalg.norm(vector) or 1)

        return SimpleNamespace(model_id=model.model_id, embed=embed)

    def _decoded(self, name: str, key: str) -> list[SimpleNamespace]:
        rows = self.table(name, key)
        for row in rows:
            row.image = reference_decode(row.file_bytes)
            row.hash = None if row.image is None else picture_hash(grey(row.image))
            row.rounded = None if row.image is None else rounded(row.hash)
        return rows

    @cached_property
    def files(self) -> dict[str, SimpleNamespace]:
        return {row.url: row for row in self._decoded("image_files", "url")}

    @cached_property
    def uploads(self) -> list[SimpleNamespace]:
        return self._decoded("uploads", "upload_id")

    @cached_property
    def listed(self) -> list[SimpleNamespace]:
        """The file for each manifest line, in manifest order, skipping missing and unreadable files."""
        files = (
            self.files.get(line.url) for line in self.table("manifest_lines", "line_no")
        )
        return [file for file in files if file and file.image is not None]

    @cached_property
    def _layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        units = self.table("model_weights", "unit_id")
        layers = [
            [unit for unit in units if unit.layer_no == layer_no] for layer_no in (1, 2)
        ]
        return [
            (np.array([u.weights for u in layer]), np.array([u.bias for u in layer]))
            for layer in layers
        ]

    def embed(self, plane: np.ndarray) -> np.ndarray:
        (w1, b1), (w2, b2) = self._layers
        vector = (
            w2 @ np.maximum(w1 @ (thumbnail(plane, 16, 16).ravel() / 255) + b1, 0) + b2
        )
        return vector / (np.linalg.norm(vector) or 1)


class BruteForce(Dataset):
    def image_decode(self):
        for url, file in self.files.items():
            if file.image is None:
                yield url, False, None, None, None
            else:
                yield url, True, *file.image.shape[:2], sha256(
                    file.image.tobytes()
                ).hexdigest()

    def resize(self):
        return [
            (url, thumbnail(plane, 32, 33).ravel().tolist())
            for url, plane in self.planes.items()
        ]

    def gradient_bits(self):
        return [
            (url, [bit == "1" for bit in f"{picture_hash(plane):01024b}"[::-1]])
            for url, plane in self.planes.items()
        ]

    def dhash(self):
        return [
            (url, n, f"{picture_hash(plane, n):0{n * n // 4}x}")
            for url, plane in self.planes.items()
            for n in (8, 32)
        ]

    def edit_robustness(self):
        distances = defaultdict(list)
        for plane in self.planes.values():
            height, width = plane.shape
            corner_mask = (np.arange(height)[:, None] < height // 8) & (
                np.arange(width) < width // 8
            )
            variants = {
                "brighten": np.clip(plane + 20, 0, 255),
                "mirror": np.fliplr(plane),
            }
            variants |= {
                "crop": plane[height // 10 :, width // 10 :],
                "stamp": np.where(corner_mask, 255, plane),
            }
            for edit, variant in variants.items():
                for n in (8, 32):
                    distances[edit, n].append(
                        apart(picture_hash(plane, n), picture_hash(variant, n))
                    )
        return [
            (*key, len(ds), sum(d <= 10 for d in ds), sum(ds) / len(ds))
            for key, ds in distances.items()
        ]

    def hash_round53(self):
        results = [
            (row.seq, rounded(value))
            for row, value in self.hashed("archive_hashes", "seq", (8, 32))
        ]
        return [
            (seq, None if value is None else str(value), value is None)
            for seq, value in results
        ]

    def dictionary_import(self):
        for row in self.table("hashed_images"):
            if (value := parse_decimal(row.dhash)) is None:
                yield row.seq, row.url, False, None, None
            else:
                yield row.seq, row.url, True, f"{value:0256x}", value.bit_count()

    @cached_property
    def _sharded(self) -> tuple[list[int], dict[int, str], dict[int, str]]:
        entries = [file.rounded for file in self.listed if file.rounded is not None]
        return (
            entries,
            assign_shards(entries),
            {file.rounded: file.url for file in self.listed},
        )

    def build_index(self):
        _, shards, urls = self._sharded
        for line in self.table("manifest_lines"):
            file = self.files.get(line.url)
            if file and (value := file.rounded) is not None:
                yield line.line_no, line.url, "indexed", str(value), bucket(
                    value
                ), shards[value], urls[value]
            else:
                status = (
                    "missing"
                    if not file
                    else "unreadable" if file.image is None else "overflow"
                )
                yield line.line_no, line.url, status, None, None, None, None

    def search_images(self):
        entries, shards, urls = self._sharded
        for upload in self.uploads:
            hits = (
                []
                if upload.rounded is None
                else top_hits_per_shard(upload.rounded, entries, shards)
            )
            for rank, (distance, dhash, shard, _) in enumerate(hits, 1):
                yield upload.upload_id, rank, distance, dhash, shard, urls[int(dhash)]

    def upload_stream_match(self):
        last_hits = {
            upload_id: (rank, url) for upload_id, rank, *_, url in self.search_images()
        }
        for upload in self.uploads:
            n_hits, url = last_hits.get(upload.upload_id, (0, ""))
            if "JPEG" in url and "not_found" not in url:
                yield upload.upload_id, "found", url, n_hits, sha256(
                    self.files[url].file_bytes
                ).hexdigest()
            else:
                status = "rejected" if upload.rounded is None else "not_found"
                yield upload.upload_id, status, "similar_image_not_found", n_hits, None

    def upload_index_append(self):
        entries = [
            (file.url, file.rounded) for file in self.listed if file.rounded is not None
        ]
        for upload in sorted(
            self.uploads, key=lambda upload: (upload.uploaded_at, upload.upload_id)
        ):
            if upload.file_name and upload.rounded is not None:
                url = "usr_upload/" + upload.file_name
                entries = [entry for entry in entries if entry[0] != url] + [
                    (url, upload.rounded)
                ]
        values = [value for _, value in entries]
        urls = {value: url for url, value in entries}
        shards = assign_shards(values)
        return [
            (str(value), count, urls[value], shards[value])
            for value, count in Counter(values).items()
        ]

    def shard_top_k(self):
        entries = [value for _, value in self.decimals]
        urls = {value: row.url for row, value in self.decimals}
        shards = assign_shards(entries)
        for request, value in self.hashed("search_requests", "request_id"):
            hits = (
                []
                if rounded(value) is None
                else top_hits_per_shard(rounded(value), entries, shards)
            )
            for distance, dhash, shard, shard_rank in hits:
                yield request.request_id, shard, shard_rank, distance, dhash, urls[
                    int(dhash)
                ]

    def merge_shard_hits(self):
        urls = {value: row.url for row, value in self.hashed("archive_hashes", "seq")}
        for request, probe in self.hashed("search_requests", "request_id"):
            yield from (
                (request.request_id, "full", url, apart(probe, h))
                for h, url in urls.items()
                if apart(probe, h) <= 10
            )
        yield from (
            (request_id, "rounded", url, distance)
            for request_id, _, _, distance, _, url in self.shard_top_k()
        )

    def build_full_index(self):
        urls_by_hash = defaultdict(list)
        for file in self.listed:
            urls_by_hash[file.hash].append(file.url)
        return [
            (f"{value:0256x}", len(set(urls)), urls[0], urls[-1])
            for value, urls in urls_by_hash.items()
        ]

    @cached_property
    def _catalog(self) -> dict[int, tuple]:
        return {
            int(hash_hex, 16): (hash_hex, n_urls, last_url)
            for hash_hex, n_urls, _, last_url in self.build_full_index()
        }

    def _full_hits(self, probe: int) -> list[tuple]:
        return sorted(
            (apart(probe, value), *row)
            for value, row in self._catalog.items()
            if apart(probe, value) <= 10
        )

    def search_full_index(self):
        readable = (upload for upload in self.uploads if upload.image is not None)
        return [
            (u.upload_id, rank, *hit)
            for u in readable
            for rank, hit in enumerate(self._full_hits(u.hash), 1)
        ]

    def full_index_append(self):
        readable = [upload for upload in self.uploads if upload.image is not None]
        added = sorted(
            (u for u in readable if u.file_name),
            key=lambda u: (u.uploaded_at, u.upload_id),
        )
        hash_by_url, urls_by_hash = {}, defaultdict(list)
        entries = [(f.url, f.hash) for f in self.listed] + [
            (f"usr_upload/{u.file_name}", u.hash) for u in added
        ]
        for url, value in entries:
            hash_by_url.pop(url, None)
            hash_by_url[url] = value
        for url, value in hash_by_url.items():
            urls_by_hash[value].append(url)
        for upload in readable:
            hits = sorted(
                (apart(upload.hash, v), f"{v:0256x}", len(urls), urls[-1])
                for v, urls in urls_by_hash.items()
            )
            yield from (
                (upload.upload_id, rank, *hit)
                for rank, hit in enumerate(hits, 1)
                if hit[0] <= 10
            )

    def jpeg_fingerprints(self):
        for photo, n in (
            (photo, n) for photo in self.table("photo_files") for n in (8, 32)
        ):
            value = photo_hash(photo.file_bytes, n)
            yield photo.url, n, value is not None, (
                None if value is None else f"{value:0{n * n // 4}x}"
            )

    def photo_landing_match(self):
        photos = [
            (photo_hash(row.file_bytes, 8), row.url, row.file_bytes)
            for row in self.table("photo_files")
        ]
        photos = [photo for photo in photos if photo[0] is not None]
        for upload in self.table("photo_uploads", "upload_id"):
            if (probe := photo_hash(upload.file_bytes, 8)) is None:
                yield upload.upload_id, False, None, False, None, None, None
                continue
            distance, _, url, content = min(
                (apart(probe, photo[0]), *photo) for photo in photos
            )
            answer = (
                (True, url, distance, sha256(content).hexdigest())
                if distance <= 10
                else (False, None, None, None)
            )
            yield upload.upload_id, True, f"{probe:016x}", *answer

    def match_export(self):
        for url, count in Counter(
            url for _, rank, *_, url in self.search_full_index() if rank == 1
        ).items():
            yield url, count, len(self.files[url].file_bytes), sha256(
                self.files[url].file_bytes
            ).hexdigest()

    def mirrored_search(self):
        for upload in self.uploads:
            if upload.image is None:
                continue
            probes = {
                False: upload.hash,
                True: picture_hash(np.fliplr(grey(upload.image))),
            }
            hits = [
                (d, mirrored, hash_hex, url)
                for mirrored, probe in probes.items()
                for d, hash_hex, _, url in self._full_hits(probe)
            ]
            if hits:
                distance, mirrored, _, url = min(hits)
                yield upload.upload_id, mirrored, distance, url

    def index_refresh(self):
        cutoff = datetime(2025, 3, 1, tzinfo=UTC)
        return {
            (
                f.url,
                f.modified_at,
                f"{f.hash:0256x}",
                1 if f.modified_at < cutoff else 2,
            )
            for f in self.listed
        }

    def stream_repeat_uploads(self):
        groups = defaultdict(list)
        for upload in sorted(
            self.uploads, key=lambda upload: (upload.uploaded_at, upload.upload_id)
        ):
            groups[upload.hash].append(upload)
        for value, group in groups.items():
            if value is not None and len(group) > 1:
                first = group[0]
                last = group[-1]
                n_owners = len({upload.owner_id for upload in group} - {None})
                yield f"{value:0256x}", len(
                    group
                ), n_owners, first.upload_id, first.owner_id, last.uploaded_at

    def image_embed(self):
        return [
            (url, *component)
            for url, plane in self.planes.items()
            for component in enumerate(self.embed(plane).tolist())
        ]

    @cached_property
    def _stored_vectors(self) -> dict[str, np.ndarray]:
        return {file.url: self.embed(grey(file.image)) for file in self.listed}

    def build_vector_table(self):
        return [
            (url, *component)
            for url, vector in self._stored_vectors.items()
            for component in enumerate(vector.tolist())
        ]

    def upload_vector_search(self):
        vectors = np.array(list(self._stored_vectors.values()))
        for upload in self.uploads:
            if upload.image is not None and len(vectors):
                distances = vector_distances(
                    self.embed(grey(upload.image)), vectors
                ).tolist()
                for rank, (distance, url) in enumerate(
                    sorted(zip(distances, self._stored_vectors))[:10], 1
                ):
                    yield upload.upload_id, rank, url, distance

    def hybrid_search(self):
        answers = {
            u.upload_id: ("unreadable" if u.image is None else "none", None, None, None)
            for u in self.uploads
        }
        answers |= {
            i: ("vector", url, None, d)
            for i, rank, url, d in self.upload_vector_search()
            if rank == 1 and d <= 0.1
        }
        answers |= {
            i: ("hash", url, d, None)
            for i, rank, d, _, _, url in self.search_full_index()
            if rank == 1
        }
        return [(upload_id, *answer) for upload_id, answer in answers.items()]

    def trace_originals(self):
        latest_by_url = {
            row.url: (row.seq, value)
            for row, value in self.hashed("archive_hashes", "seq")
        }
        unvisited, lineage = {value for _, value in latest_by_url.values()}, {}
        for url, (_, root) in sorted(latest_by_url.items(), key=lambda item: item[1]):
            queue = deque([(root, 0)] if root in unvisited else [])
            unvisited.discard(root)
            while queue:
                value, hops = queue.popleft()
                lineage[value] = (url, hops, apart(value, root))
                neighbours = {
                    other for other in unvisited if (value ^ other).bit_count() <= 10
                }
                unvisited -= neighbours
                queue += ((other, hops + 1) for other in neighbours)
        return [(url, *lineage[value]) for url, (_, value) in latest_by_url.items()]

    def rounding_false_matches(self):
        entries = [
            (value, rounded(value))
            for value in self.archived
            if rounded(value) is not None
        ]
        for request, probe in self.hashed("search_requests", "request_id"):
            if (rounded_probe := rounded(probe)) is not None:
                full_hits = {value for value, _ in entries if apart(value, probe) <= 10}
                rounded_hits = {
                    value
                    for value, rounded_value in entries
                    if apart(rounded_value, rounded_probe) <= 10
                }
                yield request.request_id, len(full_hits), len(rounded_hits), len(
                    rounded_hits - full_hits
                ), len(full_hits - rounded_hits)

    def bucket_recall(self):
        buckets = [
            (value, bucket(rounded(value)))
            for value in self.archived
            if rounded(value) is not None
        ]
        same_bucket = defaultdict(list)
        for i, (a, bucket_a) in enumerate(buckets):
            for b, bucket_b in buckets[:i]:
                if (distance := (a ^ b).bit_count()) <= 10:
                    same_bucket[distance].append(bucket_a == bucket_b)
        return [
            (distance, len(flags), sum(flags), sum(flags) / len(flags))
            for distance, flags in same_bucket.items()
        ]
