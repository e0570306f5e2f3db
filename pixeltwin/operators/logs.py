"""Format and parse search logs with the schema ``(run_id, line_no, line_text)``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixeltwin.operators.ordering import with_row_number
from pixeltwin.operators.relational import aggregate

# Formats and patterns for search log lines and for the result shown to users.
HIT_FORMAT = "[INFO] %d total images(s) with d: %d, h:%s"
HIT_PATTERN = (
    r"\A\[INFO\] [0-9]{1,9} total images\(s\) with d: ([0-9]{1,9}), h:([0-9]+)\z"
)
TIMING_PATTERN = (
    r"\A\[INFO\] search took ((?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?) "
    r"seconds to search ([0-9]{1,18}) images\z"
)
RESULT_MARKERS = ("JPEG", "S3")
NOT_FOUND = "similar_image_not_found"

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def is_displayed_result(url_col: str) -> str:
    """Return a SQL predicate for results that the upload page displays: a JPEG URL that is not the not-found message."""
    return f"coalesce(contains({url_col}, 'JPEG') AND NOT contains({url_col}, 'not_found'), false)"


def format_report_lines(request_ids: DataFrame, hits: DataFrame) -> DataFrame:
    """Format ranked hits as log lines: two per hit, then a final line with the nearest URL or the not-found message."""
    header_expr = f"format_string('{HIT_FORMAT}', n_urls, distance, hash_hex)"
    hit_lines_expr = f"stack(2, 2 * rank - 1, {header_expr}, 2 * rank, last_url) AS (line_no, line_text)"
    # Count and filter separately, because selecting a URL in the same aggregation would require sorting all the hits.
    hit_counts = aggregate(hits, ["request_id"], "max(rank) AS n_hits")
    nearest_urls = aggregate(
        hits.filter("rank = 1"), ["request_id"], "min(last_url) AS url"
    )
    summary = hit_counts.join(nearest_urls.hint("merge"), "request_id")
    final_lines = request_ids.join(
        summary.hint("merge"), "request_id", "left"
    ).selectExpr(
        "request_id",
        "2 * coalesce(n_hits, 0) + 1 AS line_no",
        f"coalesce(url, '{NOT_FOUND}') AS line_text",
    )
    return hits.selectExpr("request_id", hit_lines_expr).unionByName(final_lines)


def filter_lines_by_marker(
    log_df: DataFrame, markers: Sequence[str] = RESULT_MARKERS
) -> DataFrame:
    """Return each line once for every marker that it contains."""
    exploded_df = log_df.select(
        "run_id",
        "line_no",
        F.explode(F.lit(list(markers))).alias("marker"),
        "line_text",
    )
    return exploded_df.filter("contains(line_text, marker)").distinct()


def get_displayed_results(log_df: DataFrame) -> DataFrame:
    """Return the result shown to the user for each run, which depends only on the run's last line."""
    last_lines = aggregate(
        log_df, ["run_id"], "max_by(line_text, line_no) AS last_line"
    )
    is_displayed = is_displayed_result("last_line")
    return last_lines.selectExpr(
        "run_id",
        f"{is_displayed} AS found",
        f"if({is_displayed}, last_line, '{NOT_FOUND}') AS answer",
    )


def parse_hits(log_df: DataFrame) -> DataFrame:
    """Parse each logged hit together with the URL on the following line.

    Candidate URL lines take the previous line number, so one aggregation both pairs and deduplicates the lines.
    """
    is_header = "startswith(line_text, '[')"
    hit_lines = log_df.filter(
        f"if({is_header}, line_text RLIKE r'{HIT_PATTERN}', line_text != '')"
    ).selectExpr(
        "run_id",
        f"if({is_header}, line_no, try_subtract(line_no, 1)) AS line_no",
        f"if({is_header}, line_text, NULL) AS heading",
        f"if({is_header}, NULL, line_text) AS url",
    )
    hits = aggregate(
        hit_lines, ["run_id", "line_no"], "max(heading) AS heading", "max(url) AS url"
    )
    hits = hits.filter("heading IS NOT NULL").selectExpr(
        "run_id",
        "line_no",
        f"int(regexp_extract(heading, r'{HIT_PATTERN}', 1)) AS distance",
        "substring_index(heading, ':', -1) AS dhash",
        "url",
    )
    hits = with_row_number(hits, ["run_id"], ["line_no"], "hit_no")
    return hits.selectExpr(
        "run_id", "line_no", "int(hit_no) AS hit_no", "distance", "dhash", "url"
    )


def estimate_latency_quantiles(log_df: DataFrame) -> DataFrame:
    """Estimate median and tail search latency per index size, using mergeable quantile sketches."""
    timings = log_df.filter(f"line_text RLIKE r'{TIMING_PATTERN}'").selectExpr(
        "run_id",
        "line_no",
        f"double(regexp_extract(line_text, r'{TIMING_PATTERN}', 1)) AS seconds",
        f"bigint(regexp_extract(line_text, r'{TIMING_PATTERN}', 2)) AS n_images",
    )
    summary = aggregate(
        timings.distinct(),
        ["n_images"],
        "count(*) AS n_searches",
        "max(seconds) AS max_seconds",
        f"percentile_approx(seconds, array({', '.join(map(str, QUANTILES.values()))})) AS quantiles",
    )
    quantile_exprs = (f"quantiles[{i}] AS {name}" for i, name in enumerate(QUANTILES))
    return summary.selectExpr("* EXCEPT (quantiles)", *quantile_exprs)
