"""Detect credentials, using the number of distinct owners to separate real leaks from copied examples.

A key shared by many unrelated owners comes from documentation or a template. A high-entropy key with a single
owner is probably real, regardless of how many repositories contain it. Candidates are aggregated by hash only.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Callable
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pixeltwin.llm.spans import find_matches
from pixeltwin.llm.texts import select_id_and_text, sanitize_text
from pixeltwin.operators.relational import aggregate
from pixeltwin.operators.skew import lookup
from pixeltwin.runtime import materialize


class SecretDetector(NamedTuple):
    """Detection rule for one credential type. The secret is the ``value`` group if present, else the whole match."""

    kind: str
    pattern: str
    hint: str
    shortest: int = 0


_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
)

DETECTORS = (
    SecretDetector(
        "assign",
        _ASSIGNMENT_PATTERN + r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        _ASSIGNMENT_PATTERN,
        shortest=6,
    ),
    SecretDetector("access", r"AKIA[A-Z0-9]{16,}", r"AKIA[A-Z0-9]{16}"),
    SecretDetector("hex", r"[0-9a-f]{24,}", r"[0-9a-f]{24}"),
    SecretDetector(
        "service_token",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
        r"gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza",
    ),
    SecretDetector(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}", r"\.eyJ"
    ),
    SecretDetector(
        "url_password",
        r"://[^\s/:@]++:(?P<value>[^\s/@]++)@",
        r"://[^\s/:@]+:[^\s/@]+@",
        shortest=6,
    ),
    SecretDetector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*+(?P<value>[A-Za-z0-9+/=\s]++)-----END [A-Z ]*PRIVATE KEY-----",
        r"PRIVATE KEY-----",
    ),
)

# Substrings that mark a value as a placeholder rather than a real credential.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|change_?me|placeholder|redacted|dummy|your[_-]|password|xxxx|12345678"
MIN_ENTROPY_BITS_PER_CHAR = 2.5

_CANDIDATE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "detector": pa.int32(),
        "kind": pa.string(),
        "end": pa.int32(),
        "value_start": pa.int32(),
        "value_end": pa.int32(),
        "value_hash": pa.binary(),
        "random": pa.bool_(),
    }
)


def _looks_random(value: str) -> bool:
    entropy = -sum(
        n / len(value) * log2(n / len(value)) for n in Counter(value).values()
    )
    return entropy >= MIN_ENTROPY_BITS_PER_CHAR and not re.search(
        _PLACEHOLDER_PATTERN, value
    )


def _find_candidates(texts: pa.Array) -> pa.Array:
    candidates = [[] for _ in range(len(texts))]
    for detector_idx, (kind, pattern, prefilter, min_length) in enumerate(DETECTORS):
        for row, match in find_matches(texts, pattern, prefilter):
            group = "value" if match.re.groupindex else 0
            if len(value := match[group]) >= min_length:
                value_fields = hashlib.blake2b(
                    value.encode(), digest_size=16
                ).digest(), _looks_random(value)
                candidates[row].append(
                    (
                        match.start(),
                        detector_idx,
                        kind,
                        match.end(),
                        *match.span(group),
                        *value_fields,
                    )
                )
    return pa.array(candidates, pa.list_(_CANDIDATE_TYPE))


def _make_scanner_udf() -> Callable[[str], Column]:
    return F.arrow_udf(_find_candidates, from_arrow_type(pa.list_(_CANDIDATE_TYPE)))


def _ownership_columns(repository_col: str, owner_col: str | None) -> dict[str, Column]:
    repository = F.col(repository_col).cast("string")
    owner = (
        F.col(owner_col).cast("string")
        if owner_col
        else F.substring_index(repository, "/", 1)
    )
    return {"repository": repository, "owner": owner}


def _with_findings(
    scanned: DataFrame, passthrough_col: str, min_example_owners: int
) -> DataFrame:
    """Classify the candidates in ``(candidates, repository, owner)`` rows; return ``passthrough_col`` and ``findings``."""
    scanned = materialize(
        scanned.drop("text").withColumn("row", F.monotonically_increasing_id())
    ).rows
    occurrences = scanned.selectExpr("row", "repository", "owner", "inline(candidates)")

    # Every step uses map-side aggregation, so even a candidate found in a third of all documents is not a hot key.
    by_repository = aggregate(
        occurrences, ["value_hash", "owner", "repository"], "count(*) AS n"
    )
    by_owner = aggregate(
        by_repository,
        ["value_hash", "owner"],
        "sum(n) AS n",
        "count(*) AS n_repositories",
    )
    agg_exprs = (
        "sum(n) AS n_sightings",
        "sum(n_repositories) AS n_repositories",
        "count(*) AS n_owners",
    )
    frequencies = aggregate(by_owner, ["value_hash"], *agg_exprs)

    verdict_expr = f"""CASE WHEN n_owners >= {int(min_example_owners)} THEN 'example' WHEN NOT random THEN 'placeholder'
                       WHEN n_owners > 1 THEN 'shared' ELSE 'live' END AS verdict"""
    fields = [
        *_CANDIDATE_TYPE.names[:-1],
        "n_sightings",
        "n_repositories",
        "n_owners",
        verdict_expr,
    ]
    with_counts = lookup(
        occurrences.drop("repository", "owner"), frequencies, ["value_hash"]
    )
    findings = aggregate(
        with_counts,
        ["row"],
        f"sort_array(collect_list(struct({', '.join(fields)}))) AS findings",
    )
    matched = (
        scanned.where("size(candidates) > 0")
        .join(findings, "row")
        .select(passthrough_col, "findings")
    )
    return matched.union(
        scanned.where("size(candidates) = 0").select(passthrough_col, F.array())
    )


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "source",
    owner_col: str | None = None,
    min_example_owners: int = 5,
) -> DataFrame:
    """Scan for credentials and return ``(doc_id, findings)`` for every row. Null and empty texts have no findings.

    Findings are ordered by start, then by position in ``DETECTORS``. Each contains its kind, the match and value
    spans, the value's hash, its occurrence, repository and owner counts across ``docs``, and a verdict:

    - ``example``: found under at least ``min_example_owners`` owners;
    - ``placeholder``: has low entropy or contains a placeholder substring;
    - ``shared``: found under a few owners, for example after a fork;
    - ``live``: found under a single owner.

    If ``owner_col`` is not set, the owner is the repository name up to the first slash. Null counts as a distinct name.
    """
    texts = select_id_and_text(
        docs, id_col, text_col, **_ownership_columns(repository_col, owner_col)
    )
    return _with_findings(
        texts.withColumn("candidates", _make_scanner_udf()("text")),
        "doc_id",
        min_example_owners,
    )


def _mask_findings(text: str, findings: list[dict], mask: str) -> str:
    parts, position = [], 0
    for start, end in sorted(
        (finding["value_start"], finding["value_end"]) for finding in findings
    ):
        if start >= position:
            parts += [text[position:start], mask]
        position = max(position, end)
    return "".join(parts) + text[position:]


def redact_secrets(
    docs: DataFrame,
    text_col: str = "text",
    repository_col: str = "source",
    owner_col: str | None = None,
    min_example_owners: int = 5,
    mask: str = "<SECRET>",
    length_col: str | None = None,
) -> DataFrame:
    """Mask the values that ``scan_secrets`` classifies as ``live`` or ``shared``, preserving all rows and columns.

    Overlapping values are merged into one mask. If ``length_col`` is set, it is updated for each redacted text.
    Documents without candidates, including null texts, pass through unchanged and are not shuffled.
    """

    def redact(texts: pa.Array, findings: pa.Array) -> pa.Array:
        return pa.array(
            [
                _mask_findings(*row, mask)
                for row in zip(texts.to_pylist(), findings.to_pylist())
            ],
            pa.string(),
        )

    ownership_cols = [
        column.alias(name)
        for name, column in _ownership_columns(repository_col, owner_col).items()
    ]
    prepared = docs.select(
        F.struct("*").alias("doc"),
        sanitize_text(text_col).alias("text"),
        *ownership_cols,
    )
    # Mark the UDF nondeterministic, or Catalyst would copy it into the filter and run two Python workers per task.
    scanned = prepared.withColumn(
        "candidates", _make_scanner_udf().asNondeterministic()("text")
    )
    classified = _with_findings(
        scanned.where("size(candidates) > 0"), "doc", min_example_owners
    )

    text = F.col("doc")[text_col]
    leaks = F.filter("findings", lambda finding: finding.verdict.isin("live", "shared"))
    classified = classified.withColumn(
        "redacted", F.arrow_udf(redact, "string")(sanitize_text(text), leaks)
    )
    redacted_doc = F.col("doc").withField(f"`{text_col}`", F.col("redacted"))
    if length_col:
        redacted_doc = redacted_doc.withField(
            f"`{length_col}`",
            F.length("redacted").cast(docs.schema[length_col].dataType),
        )
    cleaned = classified.select(
        F.when(F.size(leaks) > 0, redacted_doc).otherwise(F.col("doc"))
    )
    return (
        prepared.where(F.size(_make_scanner_udf()("text")) == 0)
        .select("doc")
        .union(cleaned)
        .select("doc.*")
    )
