"""Tests for secret scanning and PII detection. All values are fake test data."""

import hashlib
import re

from pixeltwin.llm import queries
from pixeltwin.llm.pii import detect_pii
from pixeltwin.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpora import documents
from tests.support import explain_plan, to_sorted_tuples


def digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def passes_luhn_check(card_digits: list[int]) -> bool:
    return (
        sum(
            (2 * d - 9 * (d > 4)) if i % 2 else d
            for i, d in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(float, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 16 <= len(digits(match)) <= 19
        and passes_luhn_check(digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(digits(match)) <= 15,
    ),
}


def assert_matches_reference_regexes(
    rows, texts: dict[int, str], patterns: dict, sort_key
) -> None:
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        matches = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in patterns.items()
            for match in filter(is_valid, re.finditer(pattern, texts[row.doc_id]))
        ]
        expected_spans = [
            ":".join(map(str, span)) for span in sorted(matches, key=sort_key)
        ]
        assert [
            span for span in row.spans.split(",") if span.partition(":")[0] in patterns
        ] == expected_spans
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in matches)
            for kind in patterns
        )


def test_secret_spans_match_reference_regexes(spark, mixed_dir, mixed_texts):
    assert_matches_reference_regexes(
        queries.secret_scan(spark, mixed_dir).collect(),
        mixed_texts,
        SECRET_PATTERNS,
        lambda span: span[1],
    )


def test_pii_spans_match_reference_regexes(spark, mixed_dir, mixed_texts):
    rows = queries.personal_data(spark, mixed_dir).collect()
    assert_matches_reference_regexes(rows, mixed_texts, PII_PATTERNS, lambda span: 0)


COPIED = "token=Zx81kPq0vLm3"
FORKED = "secret: 9fJ2nB7qWe41"
OWN = "api_key = '" + "3c9e71ab05d4f826" * 2 + "'"
LEAKED_SECRET_ROWS = [
    *((n, f"see {COPIED}", "en", f"owner{n % 20}/repo{n % 40}") for n in range(200)),
    *((200 + n, FORKED, "en", f"fork{n}/repo") for n in range(2)),
    *((210 + n, f"é {OWN} end", "en", f"solo/repo{n}") for n in range(8)),
    (220, "password=changeme", "en", None),
    *[(None, "db://admin:Tr0ub4dor3@host ghp_" + "aB3dE6gH9jK2" * 3, None, None)] * 2,
    (221, None),
    (222, "nothing here"),
]


def test_owner_count_distinguishes_examples_from_live_credentials(spark, as_if_huge):
    rows = scan_secrets(documents(spark, LEAKED_SECRET_ROWS)).collect()
    assert len(rows) == len(LEAKED_SECRET_ROWS)
    fields = "kind", "verdict", "n_sightings", "n_repositories", "n_owners"
    findings = {
        row.doc_id: [
            tuple(finding[name] for name in fields) for finding in row.findings
        ]
        for row in rows
    }
    assert findings[0] == [("assign", "example", 200, 40, 20)]
    assert findings[200] == [("assign", "shared", 2, 2, 2)]
    assert findings[210] == [("assign", "live", 16, 8, 1), ("hex", "live", 16, 8, 1)]
    assert findings[220] == [("assign", "placeholder", 1, 1, 1)]
    assert findings[None] == [
        ("url_password", "live", 2, 1, 1),
        ("service_token", "live", 2, 1, 1),
    ]
    assert findings[221] == findings[222] == []


def test_redacts_only_likely_live_credentials(spark, checkpointed_plans):
    docs = documents(spark, LEAKED_SECRET_ROWS)
    redacted = redact_secrets(docs, length_col="n_chars")
    assert (
        redacted.dtypes == docs.dtypes
        and checkpointed_plans[0].count(") ArrowEvalPython") == 1
    )
    rows = redacted.collect()
    texts = {row.doc_id: row.text for row in rows}
    assert len(rows) == len(LEAKED_SECRET_ROWS) and all(
        row.n_chars == len(row.text or "") for row in rows
    )
    assert [texts[n] for n in (0, 220, 221, 222)] == [
        f"see {COPIED}",
        "password=changeme",
        None,
        "nothing here",
    ]
    assert (
        texts[200] == "secret: <SECRET>" and texts[210] == "é api_key = '<SECRET>' end"
    )
    assert texts[None] == "db://admin:<SECRET>@host <SECRET>"


def test_pii_detection_validates_checksums_and_adjusts_scores_by_context(spark):
    expected = {
        "4111 1111 1111 1111": [("card", 0.7)],
        "my Visa: 4111 1111 1111 1111": [("card", 1.0)],
        "order 4111 1111 1111 1111": [("card", 0.45)],
        "credit card 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", 0.35)],
        "pay GB82 WEST 1234 5698 7654 32 today": [("iban", 0.8)],
        "iban GB82 WEST 1234 5698 7654 33": [],
        "amex 3782 822463 10005": [("short_card", 0.75)],
        "219-09-9999": [],
        "SSN 219-09-9999": [("ssn", 0.6)],
        "SSN 666-09-9999": [],
        "call (202) 555-0143": [("national_phone", 0.55)],
        "call +1 (202) 555-0143": [("phone", 1.0)],
        "from 2a02:1234::17 at 2024:10:10": [("ipv6", 0.5)],
    }
    docs = documents(spark, [*enumerate(expected), (None, None), (None, None)])
    rows = detect_pii(docs).collect()
    actual = {
        row.doc_id: [(span.kind, span.score) for span in row.spans] for row in rows
    }
    assert len(rows) == len(expected) + 2 and actual == {
        None: [],
        **dict(enumerate(expected.values())),
    }


def test_pii_detection_does_not_shuffle(spark):
    assert "Exchange" not in explain_plan(
        detect_pii(spark.range(3).selectExpr("id AS doc_id", "'x' AS text"))
    )


def test_handles_empty_input(spark):
    assert (
        to_sorted_tuples(scan_secrets(documents(spark, [])))
        == to_sorted_tuples(detect_pii(documents(spark, [])))
        == []
    )


def test_iban_span_excludes_trailing_uppercase_words_and_digits(spark):
    # These are not real accounts: they are the standard example IBANs for each country's format.
    ibans = [
        "BE68 5390 0754 7034",
        "ES9121000418450200051332",
        "AT61 1904 3002 3457 3201",
        "GB82WEST12345698765432",
    ]
    cases = [
        (iban, iban + suffix)
        for iban in ibans
        for suffix in ("", " BIC", " 2024", " EUR 12", " I paid")
    ]
    spans_by_doc = dict(
        detect_pii(documents(spark, enumerate(text for _, text in cases))).collect()
    )
    for doc_id, (iban, text) in enumerate(cases):
        assert [
            text[span.start : span.end]
            for span in spans_by_doc[doc_id]
            if span.kind == "iban"
        ] == [iban]
