"""Typing delivered lines, truncating loads and idempotent appends."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tidemark.operators.ids import number_in_order
from tidemark.plans import loads
from tidemark.plans.store import LayerStore
from tidemark.schemas import LANDED_LINES, RAW_EVENTS
from tidemark.session import new_work_folder
from tidemark.sources.landed import type_lines

LOAD_TS = dt.datetime(2026, 1, 2, 3, 4, 5)

# Delivered text lines, made up for the test: good ones, repeats and every kind of dirt.
LINES = [
    (1, "f1", 1, "100", "7", "paid", "10.50", "2025-12-30", "2025-12-31 01:00:00.123456"),
    (2, "f1", 2, " 101 ", "7", " pending ", "-3", "2025-12-30", "2025-12-31 01:00:00"),
    (3, "f1", 3, "A102", "7", "paid", "1.00", "2025-12-30", "2025-12-31 01:00:00"),
    (4, "f1", 4, "103", "7", "paid", "1,00", "2025-12-30", "2025-12-31 01:00:00"),
    (5, "f1", 5, "104", "7", "paid", "1.000", "2025-12-30", "2025-12-31 01:00:00"),
    (6, "f1", 6, "105", "7", "paid", "12345678901.00", "2025-12-30", "2025-12-31 01:00:00"),
    (7, "f2", 1, "106", "7", "paid", "1.00", "2025/12/30", "2025-12-31 01:00:00"),
    (8, "f2", 2, "107", "7", "paid", "1.00", "2025-02-30", "2025-12-31 01:00:00"),
    (9, "f2", 3, "108", "7", "paid", "1.00", "2025-12-30", "2025-12-31T01:00:00"),
    (10, "f2", 4, "109", "7", "", "1.00", "2025-12-30", "2025-12-31 01:00:00"),
    (11, "f2", 5, "110", None, "paid", "1.00", "2025-12-30", "2025-12-31 01:00:00"),
    (12, "f2", 6, "111", "7", "paid", "1.00", "2025-12-30", "2025-12-31 01:00:00.1234567"),
    (13, "f1", 1, "100", "7", "paid", "10.50", "2025-12-30", "2025-12-31 01:00:00.123456"),
    (14, "f2", 7, "112", "7", "x" * 21, "1.00", "2025-12-31", "2025-12-31 02:00:00"),
    (15, "f2", 8, "113", "7", "shipped", "0", "2025-12-31", "2025-12-31 02:00:00"),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, LANDED_LINES)


def test_first_failing_column_is_the_reason(lines):
    reasons = {r["line_id"]: r["reason"] for r in type_lines(lines).collect()}
    assert reasons[1] is None and reasons[2] is None and reasons[15] is None
    assert reasons[3] == "order_id" and reasons[11] == "customer_id" and reasons[10] == "status" and reasons[14] == "status"
    assert reasons[4] == reasons[5] == reasons[6] == "amount"
    assert reasons[7] == reasons[8] == "business_date"
    assert reasons[9] == reasons[12] == "ingested_at"


def test_typing_trims_spaces_only(lines):
    row = type_lines(lines).where("line_id = 2").first()
    assert row["typed_order_id"] == 101 and row["typed_status"] == "pending" and row["typed_amount"] == Decimal("-3.00")


def test_truncate_load_numbers_accepted_lines_in_order(spark, lines):
    store = LayerStore(spark, new_work_folder(spark, "load-test"))
    loads.truncate_load(store, lines, LOAD_TS)
    again = loads.truncate_load(store, lines, LOAD_TS)
    raw = store.read("raw").orderBy("event_id").collect()
    assert [r["event_id"] for r in raw] == [1, 2, 3, 4] and again.appended == 4
    assert [r["order_id"] for r in raw] == [100, 101, 100, 113]
    assert {r["created_at"] for r in raw} == {LOAD_TS}
    assert store.read("rejected_lines").count() == 2 * 11


def test_append_continues_ids_skips_repeats_and_is_idempotent(spark, lines):
    base = spark.createDataFrame(
        [(40, 1, 1, "paid", Decimal("1.00"), dt.date(2025, 12, 1), dt.datetime(2025, 12, 1), None, "old")], RAW_EVENTS
    )
    store = LayerStore(spark, new_work_folder(spark, "append-test"), raw_base=base)
    first = loads.append_batch(store, lines, LOAD_TS)
    rows = loads.batch_in_log(store, lines).orderBy("event_id").collect()
    assert first.appended == 3 and [r["event_id"] for r in rows] == [41, 42, 43]
    again = loads.append_batch(store, lines, LOAD_TS)
    assert again.appended == 0 and again.rejected == 0 and store.read("raw").count() == 4


def test_append_after_a_stop_gives_the_same_ids(spark, lines):
    store = LayerStore(spark, new_work_folder(spark, "stopped-test"))
    accepted, _ = loads.batch_rows(lines, store.read_raw_lineage(), None, LOAD_TS)
    store.append("raw", accepted.where("line_id = 1"))
    loads.append_batch(store, lines, LOAD_TS)
    ids = {r["order_id"]: r["event_id"] for r in store.read("raw").collect()}
    assert ids == {100: 1, 101: 2, 113: 3} and store.read("raw").count() == 3


def test_later_batch_skips_lines_loaded_before(spark, lines):
    store = LayerStore(spark, new_work_folder(spark, "split-test"))
    loads.append_batch(store, lines.where("line_id <= 6"), LOAD_TS)
    loads.append_batch(store, lines.where("line_id > 6"), LOAD_TS)
    ids = {r["order_id"]: r["event_id"] for r in store.read("raw").collect()}
    assert ids == {100: 1, 101: 2, 113: 3}


def test_numbering_spans_buckets(spark):
    df = spark.range(0, 5000, 3).withColumnRenamed("id", "line_id")
    numbered = number_in_order(df, "line_id", 10, name="n", bucket_width=64)
    got = [r["n"] for r in numbered.orderBy("line_id").collect()]
    assert got == list(range(10, 10 + len(got)))


def test_numbering_orders_sparse_and_negative_values(spark):
    values = sorted({(-1) ** k * k**7 for k in range(300)})
    df = spark.createDataFrame([(v,) for v in reversed(values)], "line_id bigint")
    first = spark.createDataFrame([(5,)], "first int")
    numbered = number_in_order(df, "line_id", first, name="n", bucket_width=1000)
    assert {r["line_id"]: r["n"] for r in numbered.collect()} == {v: k for k, v in enumerate(values, 5)}
    assert number_in_order(df.limit(0), "line_id").count() == 0


def test_upsert_keeps_the_newest_and_repeats_are_no_ops(spark):
    store = LayerStore(spark, new_work_folder(spark, "upsert-test"))
    old = spark.createDataFrame(
        [
            (1, 10, 7, "paid", Decimal("5.00"), dt.date(2025, 12, 1), dt.datetime(2025, 12, 1, 9), None, "a"),
            (2, 11, 7, "paid", Decimal("5.00"), dt.date(2025, 12, 1), dt.datetime(2025, 12, 1, 9), None, "a"),
        ],
        RAW_EVENTS,
    )
    store.overwrite("latest", loads.latest_valid_states(old))
    batch = spark.createDataFrame(
        [
            (3, 10, 7, "canceled", Decimal("5.00"), dt.date(2025, 12, 1), dt.datetime(2025, 12, 1, 10), None, "b"),
            (4, 11, 7, "pending", Decimal("5.00"), dt.date(2025, 12, 1), dt.datetime(2025, 12, 1, 8), None, "b"),
            (5, 12, 7, "paid", Decimal("1.00"), dt.date(2025, 12, 2), dt.datetime(2025, 12, 2, 8), None, "b"),
        ],
        RAW_EVENTS,
    )
    loads.upsert_latest_states(store, batch)
    loads.upsert_latest_states(store, batch)
    state = {r["order_id"]: r["event_id"] for r in store.read("latest").collect()}
    assert state == {10: 3, 11: 2, 12: 5}
