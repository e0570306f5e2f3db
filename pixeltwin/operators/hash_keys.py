"""Tables of distinct hashes, and the join keys that hashes within a radius are guaranteed to share.

Each hash yields one 64-bit key per mask (see ``functions.masks``). The masks are chosen from the sizes of
both sides of a join: larger tables use more keys to keep false-positive candidates rare.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate
from math import ceil, log, log2
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixeltwin.functions.hashes import (
    FLOAT_PRECISION_BITS,
    FULL_SIZE,
    to_words_struct,
    fold,
    hex_length,
    word_count,
    word_fields,
    hex_to_words,
)
from pixeltwin.functions.masks import (
    MAX_MASKS,
    build_covering_masks,
    estimate_covering_size,
    build_sampling_masks,
)
from pixeltwin.runtime import CountedRows, materialize, estimate_task_count

# Costs relative to checking a single-word candidate inside the join.
KEY_COST = 12
WIDE_CANDIDATE_COST = 100

# Cost of shuffling a key to a tile in Python, relative to checking a single-word candidate there.
TILE_KEY_COST = 500

# Cost, on the same scale, of a key that is generated inside a tile and never shuffled.
LOCAL_KEY_COST = 4

# Key count above which it pays to repartition before generating keys, and the maximum keys generated per task.
SPREAD_ABOVE_KEYS = 500_000
GENERATED_KEYS_PER_TASK = 8_000_000

_WORD_MODULUS = 2**64


@dataclass(frozen=True)
class HashFormat:
    """The size of a hash, whether it was rounded to 53 significant bits, and whether its thumbnail uses area averaging."""

    hash_size: int = FULL_SIZE
    rounded: bool = False
    averaged: bool = False

    @property
    def stored_size(self) -> int:
        """The hash size in storage. Rounding can carry into a higher bit, so rounded hashes always use the full width."""
        return FULL_SIZE if self.rounded else self.hash_size

    @property
    def narrow(self) -> bool:
        """Whether a hash's ``fold`` holds all its distinguishing bits, so it can be used as the id and masked directly."""
        return self.rounded or word_count(self.hash_size) == 1

    @property
    def positions(self) -> list[int]:
        """The bit positions available to masks: those of the id for narrow formats, otherwise those of the full hash."""
        bits = range(self.hash_size**2)
        return (
            [bit % 64 for bit in bits[-(FLOAT_PRECISION_BITS + 1) :]]
            if self.rounded
            else list(bits)
        )


class MaskTier(NamedTuple):
    """Masks for the probes whose radius is at most ``radius`` and greater than the previous tier's."""

    radius: int
    masks: Sequence[int]


@dataclass(frozen=True)
class Hashes:
    """A table of distinct hashes and its row count, with ``hash_hex``, ``words``, ``hash_id`` and any other columns.

    A stored index also includes its precomputed ``keys`` and the tier used to generate them.
    """

    rows: DataFrame
    n_rows: int
    form: HashFormat
    keys: DataFrame | None = None
    tier: MaskTier | None = None

    @classmethod
    def of(cls, df: DataFrame, hash_format: HashFormat = HashFormat()) -> "Hashes":
        """Checkpoint rows that each have a valid lowercase ``hash_hex``. Unrounded hashes get unique ids."""
        return cls(
            *materialize(
                with_search_columns(df, hash_format, "monotonically_increasing_id()")
            ),
            hash_format,
        )

    @classmethod
    def distinct(
        cls, df: DataFrame, hash_format: HashFormat = HashFormat()
    ) -> "Hashes":
        """Deduplicate on ``hash_hex``, so that identical hashes are searched only once."""
        return cls.of(
            hex_encode_hashes(
                unhex_hashes(df.select("hash_hex")).distinct(), hash_format.stored_size
            ),
            hash_format,
        )

    @classmethod
    def stored(cls, df: DataFrame, n_rows: int, hash_format: HashFormat) -> "Hashes":
        """Wrap ``with_search_columns`` output read from Parquet, which loses the non-nullability of the words."""
        words_expr = to_words_struct(word_fields("words", hash_format.stored_size))
        return cls(df.withColumn("words", F.expr(words_expr)), n_rows, hash_format)

    def keyed(self, radius: int) -> "Hashes":
        """Precompute and checkpoint the join keys for radii up to ``radius``, for hashes that are searched repeatedly."""
        tier = choose_index_tier(self.form, radius, self.n_rows)
        return replace(
            self,
            keys=materialize(generate_mask_keys(self.rows, self.form, [tier])).rows,
            tier=tier,
        )

    @cached_property
    def radii(self) -> dict[int, int]:
        """The probe count for each ``radius``, which must be between 0 and the number of bits."""
        return (
            dict(self.rows.groupBy("radius").count().collect()) if self.n_rows else {}
        )


def unhex_hashes(df: DataFrame, columns: Sequence[str] = ("hash_hex",)) -> DataFrame:
    """Decode valid hashes to binary before a shuffle. Binary is half the size, and groups and sorts like lowercase hex."""
    return df.withColumns({column: F.unhex(column) for column in columns})


def hex_encode_hashes(
    df: DataFrame, hash_size: int, columns: Sequence[str] = ("hash_hex",)
) -> DataFrame:
    """Reverse ``unhex_hashes``, stripping the leading zero that it adds to odd-length hex strings."""
    start = 1 + hex_length(hash_size) % 2
    return df.withColumns(
        {column: F.expr(f"lower(substr(hex({column}), {start}))") for column in columns}
    )


def with_search_columns(
    df: DataFrame, hash_format: HashFormat, wide_id_expr: str = "xxhash64(words)"
) -> DataFrame:
    """Add ``words`` and ``hash_id``. Id collisions only add extra candidates to a search."""
    df = df.selectExpr(
        "*", f"{hex_to_words('hash_hex', hash_format.stored_size)} AS words"
    )
    return df.selectExpr(
        "*",
        f"{fold('words', hash_format.stored_size) if hash_format.narrow else wide_id_expr} AS hash_id",
    )


def _cheapest_depth(
    hash_format: HashFormat,
    radius: int,
    n_probes: int,
    n_hashes: int,
    key_cost: int = KEY_COST,
) -> tuple[float, int]:
    """Return the cost and depth of the covering family that best trades off key count against false positives."""
    candidate_cost = 1 if hash_format.narrow else WIDE_CANDIDATE_COST
    options = []
    for depth in range(radius + 2):
        n_masks, expected_collisions = estimate_covering_size(
            len(hash_format.positions), radius, depth
        )
        if n_masks > MAX_MASKS:
            break
        cost = (
            n_masks * (n_probes + n_hashes) * key_cost
            + expected_collisions * n_probes * n_hashes * candidate_cost
        )
        if depth == 0 or expected_collisions < 1:
            options.append((cost, depth))
    # Fall back to brute force (depth 0) only if the radius is so large that no family filters anything out.
    return min(options[1:] or options)


def choose_tiers(
    hash_format: HashFormat, radius_counts: dict[int, int], n_hashes: int
) -> list[MaskTier]:
    """Group the probe radii into tiers, so that a few large-radius probes do not slow down all the others."""
    groups: list[tuple[int, int]] = []
    for radius, n_probes in sorted(radius_counts.items(), reverse=True):
        if groups:
            group_radius, n_group_probes = groups[-1]
            separate_cost = _cheapest_depth(
                hash_format, group_radius, n_group_probes, n_hashes
            )[0]
            separate_cost += _cheapest_depth(hash_format, radius, n_probes, n_hashes)[0]
            if (
                _cheapest_depth(
                    hash_format, group_radius, n_group_probes + n_probes, n_hashes
                )[0]
                <= separate_cost
            ):
                groups[-1] = (group_radius, n_group_probes + n_probes)
                continue
        groups.append((radius, n_probes))
    return [
        MaskTier(
            radius,
            build_covering_masks(
                hash_format.positions,
                radius,
                _cheapest_depth(hash_format, radius, n_probes, n_hashes)[1],
            ),
        )
        for radius, n_probes in reversed(groups)
    ]


def choose_index_tier(hash_format: HashFormat, radius: int, n_hashes: int) -> MaskTier:
    """Return the mask tier for searching a table with a probe batch of the same size."""
    return choose_tiers(hash_format, {radius: n_hashes}, n_hashes)[0]


def choose_tile_tier(
    hash_format: HashFormat,
    radius: int,
    n_probes: int,
    n_hashes: int,
    key_cost: int = TILE_KEY_COST,
) -> MaskTier:
    """Return the mask tier for a search that compares its candidates in tiles."""
    radius = max(0, min(radius, len(hash_format.positions)))
    _, depth = _cheapest_depth(hash_format, radius, n_probes, n_hashes, key_cost)
    return MaskTier(radius, build_covering_masks(hash_format.positions, radius, depth))


def _choose_sampling_tier(
    hashes: Hashes, radius: int, recall: float
) -> MaskTier | None:
    """Return bit-sampling masks with the given recall, or None if an exact covering family costs no more."""
    n_bits = hashes.form.hash_size**2
    if hashes.form.narrow or not 0 < radius < n_bits / 2:
        return None
    max_width = int(log(MAX_MASKS / 8) / -log(1 - radius / n_bits))
    width = min(max_width, n_bits // 4, ceil(log2(hashes.n_rows + 2)) + 4)
    masks = build_sampling_masks(n_bits, radius, width, recall)
    exact_tier = choose_index_tier(hashes.form, radius, hashes.n_rows)
    return MaskTier(radius, masks) if len(masks) < len(exact_tier.masks) else None


def _mask_to_words(mask: int, n_words: int) -> list[int]:
    return [
        ((mask >> 64 * i) + _WORD_MODULUS // 2) % _WORD_MODULUS - _WORD_MODULUS // 2
        for i in reversed(range(n_words))
    ]


def generate_mask_keys(
    df: DataFrame,
    hash_format: HashFormat,
    tiers: Sequence[MaskTier],
    radius_expr: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``(key, hash_id)`` for every row and mask, plus the hash's ``fold`` unless that is already its id.

    If ``radius_expr`` is given, each row uses only the tier for its radius, and the radius is returned as ``reach``.
    The ``keep`` columns are appended. They default to ``weight`` and ``mask_no`` if the input has a ``weight`` column.
    """
    words = (
        ["hash_id"]
        if hash_format.narrow
        else word_fields("words", hash_format.hash_size)
    )
    masks = [_mask_to_words(mask, len(words)) for tier in tiers for mask in tier.masks]
    extra_cols = {"reach": radius_expr} if radius_expr else {}
    if not hash_format.narrow:
        extra_cols["fold"] = fold("words", hash_format.hash_size, twist=13)
    explode_expr = (
        f"posexplode(from_json('{masks}', 'array<array<bigint>>')) AS (mask_no, mask)"
    )
    exploded_df = df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in extra_cols.items())
    ).selectExpr("*", explode_expr)
    if radius_expr and len(tiers) > 1:
        tier_ends = accumulate(len(tier.masks) for tier in tiers)
        cases = (
            f"WHEN reach <= {tier.radius} THEN mask_no >= {end - len(tier.masks)} AND mask_no < {end}"
            for tier, end in zip(tiers, tier_ends)
        )
        exploded_df = exploded_df.filter(f"CASE {' '.join(cases)} END")
    key_expr = f"xxhash64(mask_no, {', '.join(f'{word} & mask[{i}]' for i, word in enumerate(words))}) AS key"
    keep = keep or (["weight", "mask_no"] if "weight" in df.columns else [])
    return exploded_df.selectExpr(key_expr, "hash_id", *extra_cols, *keep)


def is_first_shared_key(tiers: Sequence[MaskTier]) -> str:
    """Return a SQL predicate that holds only for the first key shared by a ``probe`` and a ``corpus`` row.

    Both must be weighted single-word hashes.
    """
    cases, offset = [], 0
    matches_earlier_mask = (
        "mask[0] < probe.mask_no AND mask[1] & (probe.hash_id ^ corpus.hash_id) = 0"
    )
    for tier in tiers:
        masks = [
            [mask_no, *_mask_to_words(mask, 1)]
            for mask_no, mask in enumerate(tier.masks, offset)
        ]
        masks, offset = f"from_json('{masks}', 'array<array<bigint>>')", offset + len(
            masks
        )
        cases.append(
            f"WHEN probe.mask_no < {offset} THEN NOT exists({masks}, mask -> {matches_earlier_mask})"
        )
    return f"CASE {' '.join(cases)} END"


def has_shared_key(hash_format: HashFormat, tier: MaskTier) -> str:
    """Return a SQL predicate that holds if the wide hashes ``probe_words`` and ``words`` match under any mask."""
    word_pairs = list(
        zip(
            word_fields("probe_words", hash_format.hash_size),
            word_fields("words", hash_format.hash_size),
        )
    )
    masks = [_mask_to_words(mask, len(word_pairs)) for mask in tier.masks]
    matches_mask = " AND ".join(
        f"({probe_word} ^ {corpus_word}) & mask[{i}] = 0"
        for i, (probe_word, corpus_word) in enumerate(word_pairs)
    )
    return (
        f"exists(from_json('{masks}', 'array<array<bigint>>'), mask -> {matches_mask})"
    )


def generate_counted_keys(
    hashes: Hashes,
    n_keys: int,
    tiers: Sequence[MaskTier],
    radius_expr: str | None = None,
    keep: Sequence[str] = (),
) -> CountedRows:
    """Return the output of ``generate_mask_keys`` with ``n_keys`` as its row count.

    Hashes are small and occupy few partitions, so they are repartitioned first if they will generate many keys.
    """
    df, spark = hashes.rows, hashes.rows.sparkSession
    if n_keys > max(
        SPREAD_ABOVE_KEYS, 4 * word_count(hashes.form.stored_size) * hashes.n_rows
    ):
        df = df.select(
            [
                name
                for name in df.columns
                if name in ("hash_id", "words", "radius", "weight", *keep)
            ]
        )
        df = df.repartition(
            estimate_task_count(spark, n_keys, GENERATED_KEYS_PER_TASK), "hash_id"
        )
    return CountedRows(
        generate_mask_keys(df, hashes.form, tiers, radius_expr, keep), n_keys
    )


def choose_self_join_tier(hashes: Hashes, radius: int, recall: float = 1.0) -> MaskTier:
    """Return the mask tier for a self-join of the hashes."""
    radius = max(0, min(radius, hashes.form.hash_size**2))
    tier = _choose_sampling_tier(hashes, radius, recall) if recall < 1 else None
    return tier or choose_index_tier(hashes.form, radius, hashes.n_rows)


def generate_self_join_keys(
    hashes: Hashes, radius: int, recall: float = 1.0
) -> CountedRows:
    """Return the join keys for a self-join of the hashes."""
    tier = choose_self_join_tier(hashes, radius, recall)
    return generate_counted_keys(hashes, hashes.n_rows * len(tier.masks), [tier])
