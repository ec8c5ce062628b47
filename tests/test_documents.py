"""JSON edge cases with explicit expected results, because DuckDB parses them differently. All documents are synthetic."""

import pytest

from tests.support import create_df, collect_rows
from tierline.operators.requests import validate_requests


def test_request_validation_handles_json_edge_cases(spark):
    expected_failures = {
        '{"year": 1, "odometer": 5, "year": 2013}': [],
        '{"year": 2013, "odometer": 5, "year": null}': ["year"],
        '{"year": {"a": 1, "a": 2}, "odometer": 5}': ["year"],
        '{"\\u0079ear": 2013, "odometer": 5}': [],
        '{"year": 2013, "odometer": 1e400}': ["odometer"],
        '{"year": 2013, "odometer": "NaN"}': ["odometer"],
        '{"year": "2013\\n", "odometer": 5}': ["year"],
        '{"year": 2013, "odometer": NaN}': ["body"],
        '{"year": 2013, "odometer": 5,}': ["body"],
        '{"year": 2013, "odometer": 05}': ["body"],
    }
    requests_df = create_df(
        spark, "score_requests", [{"body": body} for body in expected_failures]
    )
    assert {
        row["body"]: row["failed_fields"]
        for row in collect_rows(validate_requests(requests_df))
    } == expected_failures
