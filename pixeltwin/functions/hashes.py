"""SQL expressions over difference hashes (dHash).

A hash of size n is an integer of n*n bits. Tables store it as lower-case hex, most significant digit
first. Searches operate on *words*: the same bits as a struct of bigints ``w0, w1, ...``, most significant first.
Expressions are unrolled over non-nullable words. Higher-order array functions would fall out of whole-stage code
generation, and bounds and null checks would make the generated methods too large for the JIT compiler.
"""

from collections.abc import Sequence
from math import ceil

# The two supported hash sizes (64 and 1,024 bits), and the default maximum Hamming distance for a match.
SHORT_SIZE = 8
FULL_SIZE = 32
HASH_SIZES = (SHORT_SIZE, FULL_SIZE)
DEFAULT_RADIUS = 10

# Significand precision of a 64-bit float. A rounded hash retains only this many significant bits.
FLOAT_PRECISION_BITS = 53


def hex_length(hash_size: int) -> int:
    return ceil(hash_size * hash_size / 4)


def word_count(hash_size: int) -> int:
    return ceil(hash_size * hash_size / 64)


def is_valid_hash(sizes: Sequence[int] = HASH_SIZES) -> str:
    """Check that ``hash_size`` is one of ``sizes`` and ``hash_hex`` is valid hex of the corresponding length."""
    length_check = " OR ".join(
        f"hash_size = {n} AND octet_length(hash_hex) = {hex_length(n)}" for n in sizes
    )
    return f"(({length_check}) AND unhex(hash_hex) IS NOT NULL)"


def word_fields(words: str, hash_size: int) -> list[str]:
    return [f"{words}.w{i}" for i in range(word_count(hash_size))]


def to_words_struct(values: Sequence[str]) -> str:
    return f"struct({', '.join(f'coalesce({value}, 0L) AS w{i}' for i, value in enumerate(values))})"


def parse_hex_words(hex_expr: str, hash_size: int) -> list[str]:
    width = 16 * word_count(hash_size)
    if width != hex_length(hash_size):
        hex_expr = f"lpad({hex_expr}, {width}, '0')"
    return [
        f"bigint(conv(substr(binary({hex_expr}), {start}, 16), 16, -10))"
        for start in range(1, width, 16)
    ]


def hex_to_words(hex_expr: str, hash_size: int) -> str:
    """Convert a hex-encoded hash to a struct of 64-bit words."""
    return to_words_struct(parse_hex_words(hex_expr, hash_size))


def words_to_hex(words: str, hash_size: int) -> str:
    """Convert a struct of words to lower-case hex. This is the inverse of ``hex_to_words``."""
    parts = (f"lpad(hex({word}), 16, '0')" for word in word_fields(words, hash_size))
    return f"lower(substr(concat({', '.join(parts)}), {16 * word_count(hash_size) - hex_length(hash_size) + 1}))"


def fold(words: str, hash_size: int, twist: int = 0) -> str:
    """XOR-fold a hash into one word. The Hamming distance of two folds is a lower bound on that of the hashes.

    Word i is rotated left by ``i * twist`` bits so that blank side margins do not align across words.
    """
    return _xor_fold(word_fields(words, hash_size), twist)


def xor_fold_to_four_words(words: str, hash_size: int, twist: int) -> str:
    """XOR every fourth word together into a size-16 hash, which can prune at larger radii than a one-word fold."""
    return to_words_struct(
        [
            _xor_fold(word_fields(words, hash_size)[start::4], twist) or "0L"
            for start in range(4)
        ]
    )


def _xor_fold(words: Sequence[str], twist: int) -> str:
    rotations = ((word, i * twist % 64) for i, word in enumerate(words))
    return " ^ ".join(
        f"(shiftleft({w}, {n}) | shiftrightunsigned({w}, {64 - n}))" if n else w
        for w, n in rotations
    )


def _count_differing_bits(left: Sequence[str], right: Sequence[str]) -> str:
    return f"({' + '.join(f'bit_count({a} ^ {b})' for a, b in zip(left, right))})"


def hamming_distance(left: str, right: str, hash_size: int) -> str:
    """Compute the Hamming distance between two hashes stored as word structs."""
    return _count_differing_bits(
        word_fields(left, hash_size), word_fields(right, hash_size)
    )


def hex_hamming_distance(left: str, right: str, hash_size: int) -> str:
    """Compute the Hamming distance between two hex-encoded hashes."""
    return _count_differing_bits(
        parse_hex_words(left, hash_size), parse_hex_words(right, hash_size)
    )


def hex_bit_count(hex_expr: str) -> str:
    """Count the set bits in a hex-encoded hash."""
    return f"int(bitmap_count(unhex({hex_expr})))"


def round_hex_to_float_precision(hex_expr: str) -> str:
    """Round a hash to float64 precision and return it as 256 hex digits, or null if it overflows to 2^1024.

    The leading 15 significant digits fit in a bigint, so a cast through double rounds them half to even.
    Their lowest bit acts as a sticky bit for the remaining digits, which can only break a tie.
    """
    significant = f"trim(LEADING '0' FROM {hex_expr})"
    sticky_bit = f"int(length(trim(BOTH '0' FROM {hex_expr})) > 15)"
    leading = (
        f"bigint(conv(concat('0', left({significant}, 15)), 16, 10)) | {sticky_bit}"
    )
    rounded = f"concat(lower(hex(bigint(double({leading})))), repeat('0', length({significant}) - 15))"
    width = hex_length(FULL_SIZE)
    overflows = f"octet_length({hex_expr}) = {width} AND lower(left({hex_expr}, 14)) >= 'fffffffffffffc'"
    return f"if({overflows}, NULL, lpad({rounded}, {width}, '0'))"
