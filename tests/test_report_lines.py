from pixeltwin.operators.logs import NOT_FOUND, format_report_lines
from tests.support import assert_same_rows, explain_plan


def test_final_report_lines_avoid_sort_aggregate(spark):
    hits = spark.range(6).selectExpr(
        "id % 2 AS request_id",
        "int(3 - id div 2) AS rank",
        "1L AS n_urls",
        "0 AS distance",
        "'ab' AS hash_hex",
    )
    lines = format_report_lines(
        spark.range(3).toDF("request_id"),
        hits.selectExpr("*", "concat('u', rank) AS last_url"),
    )
    final_lines = lines.filter("line_no = 7 OR request_id = 2")
    assert_same_rows(final_lines, [(0, 7, "u1"), (1, 7, "u1"), (2, 1, NOT_FOUND)])
    assert not any(
        ") SortAggregate" in node and "max(rank" in node
        for node in explain_plan(lines).split("\n\n")
    )
