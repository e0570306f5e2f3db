"""Queries over the logs of past searches."""

from pyspark.sql import DataFrame, SparkSession

from pixeltwin.operators import logs
from pixeltwin.runtime import new_scratch_path
from pixeltwin.sources.snapshots import publish
from pixeltwin.sources.tables import read_table

RESULT_LINE_FILTER_SQL = """
SELECT DISTINCT run_id, line_no, marker, line_text
FROM search_log, (VALUES ('JPEG'), ('S3')) markers(marker) WHERE contains(line_text, marker)"""

DISPLAYED_MATCH_SQL = """
SELECT DISTINCT run_id, coalesce(contains(line_text, 'JPEG') AND NOT contains(line_text, 'not_found'), false) AS found,
       if(found, line_text, 'similar_image_not_found') AS answer
FROM search_log QUALIFY line_no = max(line_no) OVER (PARTITION BY run_id)"""

LOG_HITS_SQL = r"""
WITH lines AS (SELECT DISTINCT * FROM search_log)
SELECT h.run_id, h.line_no, row_number() OVER (PARTITION BY h.run_id ORDER BY h.line_no)::INT AS hit_no,
       regexp_extract(h.line_text, 'd: ([0-9]+)', 1)::INT AS distance, split_part(h.line_text, 'h:', 2) AS dhash,
       if(n.line_text = '' OR starts_with(n.line_text, '['), NULL, n.line_text) AS url
FROM lines h LEFT JOIN lines n ON n.run_id = h.run_id AND n.line_no = h.line_no::HUGEINT + 1
WHERE regexp_full_match(h.line_text, '\[INFO\] [0-9]{1,9} total images\(s\) with d: [0-9]{1,9}, h:[0-9]+')"""


def result_line_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log lines that contain a result marker."""
    return logs.filter_lines_by_marker(read_table(spark, data_dir, "search_log"))


def displayed_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the result displayed to the user from each search's log, and store the results."""
    results_df = logs.get_displayed_results(read_table(spark, data_dir, "search_log"))
    return publish(new_scratch_path(spark, "answers"), {"answers": results_df}).read(
        "answers"
    )


def log_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse structured hits from the search logs."""
    return logs.parse_hits(read_table(spark, data_dir, "search_log"))


def search_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail search latency for each index size."""
    return logs.estimate_latency_quantiles(read_table(spark, data_dir, "search_log"))
