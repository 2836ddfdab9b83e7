"""Tests for looking up model features in a request. All requests are synthetic."""

import re

from wardlight.operators.requests import parse_requests


def test_request_is_decoded_once_for_all_features(spark):
    payloads = [
        {"b": "2", "other": "x", "a": " 1 "},
        {"A": "1", "b": None},
        {"b": "n/a"},
        {},
        None,
    ]
    calls_df = spark.createDataFrame(
        list(enumerate(payloads)), "call_id bigint, features map<string, string>"
    )
    parsed_df = parse_requests(calls_df, ["a", "b", "a"]).select(
        "call_id", "numbers", "error"
    )
    assert [tuple(row) for row in sorted(parsed_df.collect())] == [
        (0, [1.0, 2.0, 1.0], None),
        (1, [None] * 3, None),
        (2, [None] * 3, "Not a finite number: b"),
        (3, [None] * 3, None),
        (4, [None] * 3, "The request has no features"),
    ]
    assert not re.search(
        r"features#\d+\[lambda",
        parsed_df._jdf.queryExecution().executedPlan().toString(),
    )
