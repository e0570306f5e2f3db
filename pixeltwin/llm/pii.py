"""Detect PII using regex matching, checksum validation and context-based confidence scoring."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from pixeltwin.llm.spans import find_matches
from pixeltwin.llm.texts import iter_chunks, select_id_and_text

CONTEXT_CHARACTERS = 48
SUPPORT, DOUBT = 0.35, 0.25

# Context words that suggest a dummy value or a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = "example sample dummy fake test placeholder version build serial order invoice tracking isbn"

# Countries whose IBANs end in a full four-character group, keyed by length. Only the length marks where these end.
IBAN_COUNTRIES_BY_LENGTH = {
    16: "BE",
    20: "AT BA EE KZ LT LU MN XK",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    32: "LC",
}


def _build_iban_pattern() -> str:
    """Build a regex that matches compact or grouped IBANs without consuming trailing uppercase letters or digits."""
    fixed_length_patterns = [
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    ]
    fallback_pattern = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"\b(?:{'|'.join(fixed_length_patterns)}|{fallback_pattern})\b"


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Validate an IBAN's length and ISO 7064 mod-97 checksum."""
    compact = iban.replace(" ", "")
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ipv4(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        return ipaddress.IPv6Address(value).is_global
    except ValueError:
        return False


def _is_card_number(value: str, fewest: int = 16, most: int = 19) -> bool:
    return fewest <= len(digits := _extract_digits(value)) <= most and passes_luhn(
        digits
    )


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


class PiiRecogniser(NamedTuple):
    """Detection rule for one PII type. ``confirm`` validates a match, and ``score`` is its base confidence."""

    kind: str
    pattern: str
    hint: str
    confirm: Callable[[str], bool]
    score: float
    supporting_words: str


# Patterns that start with a repeated character class use a lookbehind to avoid retrying inside a long run.
RECOGNISERS = (
    PiiRecogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"@[A-Za-z0-9-]+\.[A-Za-z0-9-]",
        bool,
        0.85,
        "email mail contact correo courriel kontakt",
    ),
    PiiRecogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9](\.[0-9]+){3}",
        _is_ipv4,
        0.6,
        "ip address host client server login",
    ),
    PiiRecogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        r"[0-9]([ -]?[0-9]){15}",
        _is_card_number,
        0.7,
        "card credit debit visa mastercard cvv tarjeta carte kreditkarte",
    ),
    PiiRecogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9][ ().0-9-]{7}",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
        0.65,
        "phone tel telephone mobile call fax teléfono téléphone telefon",
    ),
    PiiRecogniser(
        "iban",
        _build_iban_pattern(),
        r"[A-Z]{2}[0-9]{2}( ?[A-Z0-9]{4}){2}",
        passes_mod97,
        0.8,
        "iban bank account transfer konto compte cuenta",
    ),
    PiiRecogniser(
        "short_card",
        r"(?<![0-9][ -]|[\w+])3[04678](?:[ -]?[0-9])++\b",
        r"3[04678]([ -]?[0-9]){12}",
        partial(_is_card_number, fewest=14, most=15),
        0.4,
        "card credit amex express diners cvv",
    ),
    PiiRecogniser(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        _is_ssn,
        0.25,
        "ssn social security taxpayer",
    ),
    PiiRecogniser(
        "national_phone",
        r"(?<![\w+(.-]|[0-9)] )(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        r"[0-9]{3}[ .-][0-9]{4}",
        bool,
        0.2,
        "phone tel telephone mobile call fax",
    ),
    PiiRecogniser(
        "ipv6",
        r"(?<![\w:])[23][0-9A-Fa-f]{3}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        r"[23][0-9A-Fa-f]{3}:[0-9A-Fa-f]{0,4}:",
        _is_ipv6,
        0.5,
        "ip ipv6 address host client server login",
    ),
)

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)


def _score_match(recogniser: PiiRecogniser, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - CONTEXT_CHARACTERS) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
    context_words = set(re.findall(r"\w+", context.lower()))
    has_positive = not context_words.isdisjoint(recogniser.supporting_words.split())
    has_negative = not context_words.isdisjoint(NEGATIVE_CONTEXT_WORDS.split())
    return round(
        min(
            1.0,
            max(0.0, recogniser.score + SUPPORT * has_positive - DOUBT * has_negative),
        ),
        2,
    )


def detect_pii(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_score: float = 0.3,
    recognisers: tuple[PiiRecogniser, ...] = RECOGNISERS,
) -> DataFrame:
    """Detect PII and return ``(doc_id, spans)`` for every row, without a shuffle.

    Each span is ``(kind, start, end, score)``. Spans are ordered by kind, following ``recognisers``, then by start.
    A match that fails validation is dropped, and its substrings are not retried. Spans of different kinds may overlap.
    With the default ``min_score``, a valid email, ip, card, phone or iban is reported regardless of context, while an
    ssn or national_phone requires a supporting context word. Null and empty texts have no spans.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            spans = [[] for _ in range(len(chunk))]
            for recogniser in recognisers:
                for row, match in find_matches(
                    chunk["text"], recogniser.pattern, recogniser.hint
                ):
                    if not recogniser.confirm(match[0]):
                        continue
                    if (
                        score := _score_match(recogniser, match.string, *match.span())
                    ) >= min_score:
                        spans[row].append((recogniser.kind, *match.span(), score))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                }
            )

    schema = "doc_id long, spans array<struct<kind string, start long, end long, score double>>"
    return select_id_and_text(docs, id_col, text_col).mapInArrow(scan_batches, schema)
