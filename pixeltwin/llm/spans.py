"""Regex matching over full texts, and helpers for match spans (code point offsets, end-exclusive)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F


def find_matches(
    texts: pa.Array, pattern: str, prefilter: str
) -> Iterator[tuple[int, "regex.Match"]]:
    """Yield ``(row, match)`` for the leftmost non-overlapping matches of an ASCII pattern in each text.

    ``prefilter`` is an RE2 pattern that must match wherever ``pattern`` does. Arrow evaluates it on the whole batch
    in linear time, so only the few candidate texts are converted to Python strings.
    """
    compiled = regex.compile(pattern, regex.ASCII)
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, prefilter).to_numpy(zero_copy_only=False)
    ).tolist():
        yield from ((row, match) for match in compiled.finditer(texts[row].as_py()))


def filter_spans_by_kind(spans: Column | str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
