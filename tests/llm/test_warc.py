from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.llm import warc

LAYOUT = "record_id string, url string, captured_at timestamp, status int, headers string, body string, day string"
START = dt.datetime(2025, 3, 1, 12)


def capture(record: str | None, url: str | None, hours: int | None, status: int | None, headers: str | None) -> tuple:
    """A made-up capture ``hours`` after the start."""
    time = None if hours is None else START + dt.timedelta(hours=hours)
    return record, url, time, status, headers, f"page {record}" if status == 200 else None, "own"


@pytest.mark.parametrize(
    "url, plain",
    [
        ("HTTPS://www.Example.org:443/A/?utm_source=x&b=1#top", "example.org/A/?b=1"),
        ("http://example.org/", "example.org"),
        ("example.org/a?ref=1", "example.org/a"),
        (None, None),
    ],
)
def test_canonical_urls(spark, url, plain):
    row = spark.createDataFrame([(url,)], "url string").select(warc.canonical_url(F.col("url"))).first()
    assert row[0] == plain


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        capture("a1", "http://a.org/x", 0, 200, 'ETag: "1"\r\nContent-Type: text/html\r\nAge: 1\r\nage: 2'),
        capture("a2", "https://www.a.org/x/", 1, 304, 'etag: W/"1"\r\nContent-Type: none\r\nAge: 9'),
        capture("a3", "http://a.org/x", 60, 304, 'ETag: "1"'),
        capture("a4", "http://a.org/x", 90, 200, 'ETag: "2"'),
        capture("a5", "http://a.org/x", 90, 304, 'ETag: "2"'),
        capture("a6", "http://a.org/x", 200, 304, 'ETag: "1"'),
        capture("b1", "http://b.org", 5, 304, None),
        capture("b2", "http://b.org", 6, 200, None),
        capture("b3", "http://b.org", 400, 304, None),
        capture("c1", None, 5, 304, None),
        capture("c2", "http://b.org", None, 304, None),
        capture(None, None, None, None, None),
    ]
    captures = spark.createDataFrame(rows, LAYOUT)
    found = {row["record"]: row for row in warc.with_pages(warc.resolve_revisits(captures), captures).collect()}
    assert len(found) == len(rows)
    pages = {record: row["page_record"] for record, row in found.items() if record and row["outcome"] == "resolved"}
    assert pages == {"a2": "a1", "a3": "a1", "a5": "a4", "b3": "b2"}
    assert found["a3"]["page"] == "page a1"
    assert found["a2"]["headers"] == {"etag": 'W/"1"', "content-type": "text/html", "age": "9"}
    assert found["a1"]["headers"]["age"] == "2"
    assert found["a6"]["outcome"] == "validators_differ"
    assert {found[r]["outcome"] for r in ("b1", "c1", "c2")} == {"no_earlier_response"}
    assert warc.resolve_revisits(captures.limit(0)).count() == 0


@pytest.mark.parametrize("hours", [1, 30])
def test_answers_without_the_whole_page_are_passed_over(spark, hours):
    rows = [capture("page", "http://a.org", 0, 200, 'ETag: "1"'), capture("revisit", "http://a.org", 2 * hours, 304, 'ETag: "1"')]
    rows += [capture(f"answer {status}", "http://a.org", hours, status, 'ETag: "2"') for status in (206, 301, 404, 503, None)]
    found = {row["record"]: (row["outcome"], row["page_record"]) for row in warc.resolve_revisits(spark.createDataFrame(rows, LAYOUT)).collect()}
    assert found.pop("page") == ("full", "page")
    assert found.pop("revisit") == ("resolved", "page")
    assert len(found) == 5 and all(result == ("other_status", record) for record, result in found.items())
