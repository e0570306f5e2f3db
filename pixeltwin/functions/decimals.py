"""Expressions over decimal-encoded hashes, the format stored in sharded indexes."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

HASH_LIMIT = 2**1024
MAX_DIGITS = len(str(HASH_LIMIT))

# The modulus and the four (a, b) coefficient pairs that Spark's MinHashLSH generates for seed 69.
MINHASH_PRIME = 2038074743
MINHASH_COEFFICIENTS = (
    (1556467523, 847534506),
    (2016701386, 1893804260),
    (1041106097, 1133355271),
    (1085317104, 305110797),
)
EMPTY_BUCKET = "empty"

# About 90% of digits are non-zero, so checking this many lowest-hashing positions almost always yields the MinHash.
_NUM_FAST_PATH_POSITIONS = 4


def is_decimal_hash(expr: str) -> str:
    """Check that a string is ASCII digits only, has no leading zeros and represents a value below 2^1024."""
    is_canonical = rf"{expr} RLIKE r'\A(0|[1-9][0-9]{{0,{MAX_DIGITS - 1}}})\z'"
    return f"({is_canonical} AND (octet_length({expr}) < {MAX_DIGITS} OR {expr} < '{HASH_LIMIT}'))"


def nonzero_digit_positions(expr: str) -> str:
    """Return the zero-based positions of the non-zero digits, counted from the left."""
    return f"filter(transform(split({expr}, ''), (digit, i) -> if(digit = '0', -1, i)), i -> i >= 0)"


def nonzero_digits(expr: str) -> str:
    """Return the non-zero digits from left to right."""
    return f"cast(array_remove(split({expr}, ''), '0') AS array<int>)"


def minhash(expr: str, table_index: int) -> str:
    """Compute one MinHash value over the positions of the non-zero digits, or null if the hash is 0.

    The positions with the smallest hash values are known in advance, so they are checked in order before
    falling back to a scan of all digits.
    """
    a, b = MINHASH_COEFFICIENTS[table_index]
    smallest = sorted(
        (((1 + i) * a + b) % MINHASH_PRIME, i) for i in range(MAX_DIGITS)
    )[:_NUM_FAST_PATH_POSITIONS]
    fast_path = " ".join(
        f"WHEN substr({expr}, {i + 1}, 1) > '0' THEN {value}L" for value, i in smallest
    )
    position_hash = f"((1L + i) * {a} + {b}) % {MINHASH_PRIME}"
    values = f"transform(split({expr}, ''), (digit, i) -> if(digit = '0', NULL, {position_hash}))"
    return f"CASE {fast_path} ELSE array_min({values}) END"


def minhash_values(expr: str) -> list[str]:
    return [
        minhash(expr, table_index) for table_index in range(len(MINHASH_COEFFICIENTS))
    ]


def bucket_key(expr: str, signature: list[str] | None = None) -> str:
    """Concatenate the MinHash values into one key, so hashes share a bucket only if their full signatures match."""
    return f"if({expr} = '0', '{EMPTY_BUCKET}', concat_ws('-', {', '.join(signature or minhash_values(expr))}))"


def rounded_decimal(digits: str) -> str | None:
    """Round a hex hash to float64 precision and return it as a decimal string, or None if it overflows to 2^1024."""
    try:
        return str(int(float(int(digits, 16))))
    except OverflowError:
        return None


def _convert_base(expr: str, convert: Callable[[str], str | None]) -> Column:
    """Convert the base of a numeric string column. Uses a Python UDF because no Spark numeric type holds 1,024 bits."""

    @F.arrow_udf(StringType())
    def change_base(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        converted = [
            value and convert(value) for value in encoded.dictionary.to_pylist()
        ]
        return pa.array(converted, pa.string()).take(encoded.indices)

    return change_base(F.expr(expr))


def hex_to_rounded_decimal(digits: str) -> Column:
    return _convert_base(digits, rounded_decimal)


def decimal_to_hex(expr: str) -> Column:
    """Convert a valid decimal hash to 256 hex digits."""
    return _convert_base(expr, lambda value: f"{int(value):0256x}")
