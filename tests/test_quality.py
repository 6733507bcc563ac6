"""Every check is shown bad rows (made up for the test) and must report them."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.helpers import event, events, ts
from tidemark.functions.window import DateWindow
from tidemark.operators import lifecycle, quality, reports
from tidemark.plans.refresh import GateFailed, enforce_gate, gate_checks


@pytest.fixture
def dirty(spark):
    # deliberately corrupted raw events, made up for the test
    rows = [
        event(1, 10, "paid", "5.00"),
        event(2, 11, None, "5.00"),
        event(3, 12, "paid", None),
        event(4, 13, "PAID", "5.00"),
        event(4, 13, "PAID", "5.00"),
        event(5, 14, "cancelled", "5.00"),
        event(6, 15, "paid ", "5.00"),
        event(7, 16, "pending but much longer than twenty", "5.00"),
        event(8, 17, "paid", "5.00", source_file="x" * 51),
        event(9, 18, "paid", "-2.00"),
    ]
    return events(spark, rows)


def test_null_counts_cover_every_required_column(dirty):
    counts = {r["column_name"]: r["null_count"] for r in quality.null_counts(dirty).collect()}
    assert len(counts) == 8
    assert counts["status"] == 1 and counts["amount"] == 1 and counts["event_id"] == 0
    with pytest.raises(quality.CheckFailed):
        quality.enforce(quality.null_counts(dirty).where("null_count > 0"), "not-null")


def test_status_domain_flags_case_spelling_spaces_and_null(dirty):
    window = DateWindow.lookback("2025-11-30", 30)
    bad = {r["event_id"]: r["status"] for r in quality.status_domain_violations(dirty, window).collect()}
    assert bad == {2: None, 4: "PAID", 5: "cancelled", 6: "paid ", 7: "pending but much longer than twenty"}


def test_primary_key_counts_repeated_ids(dirty):
    assert [(r[0], r[1]) for r in quality.primary_key_violations(dirty).collect()] == [(4, 2)]


def test_type_bounds_flag_widths_and_range(spark, dirty):
    found = {(r["event_id"], r["column_name"], r["length"]) for r in quality.type_bound_violations(dirty).collect()}
    assert found == {(7, "status", 35), (8, "source_file", 51)}
    wide = dirty.withColumn("amount", F.col("amount").cast(T.DecimalType(14, 2))).union(
        spark.createDataFrame(
            [(99, 1, 1, "paid", Decimal("10000000000.00"), None, None, None, "f")], dirty.withColumn(
                "amount", F.col("amount").cast(T.DecimalType(14, 2))).schema
        )
    )
    assert (99, "amount", None) in {
        (r["event_id"], r["column_name"], r["length"]) for r in quality.type_bound_violations(wide).collect()
    }


def test_quarantine_lists_every_reason_sorted(dirty):
    reasons = {r["event_id"]: r["reasons"] for r in quality.quarantine_report(dirty).collect()}
    assert reasons[2] == ["null_status"]
    assert reasons[7] == ["status_not_allowed", "status_too_long"]
    assert reasons[8] == ["source_file_too_long"]
    assert 1 not in reasons and 9 not in reasons
    assert quality.loadable(dirty).select("event_id").distinct().count() == 2


def test_audits_find_repeats_and_missing_stamps(spark):
    # a refined layer with a doubled row and a missing stamp, made up for the test
    rows = [(1, 10, 7, "paid", Decimal("5.00"), ts(0).date(), ts(0), "f", ts(1))] * 2 + [
        (2, 11, 7, "paid", Decimal("5.00"), ts(0).date(), ts(0), "f", None)
    ]
    from tidemark.schemas import REFINED_EVENTS

    refined = spark.createDataFrame(rows, REFINED_EVENTS)
    assert quality.repeated_grains(refined).first()["qty"] == 2
    from tidemark.plans.refresh import build_layers

    customer_daily, summary = build_layers(refined)
    stamps = quality.missing_stamps(refined, customer_daily, summary).first()
    assert (stamps["refined_nulls"], stamps["customer_daily_nulls"], stamps["summary_nulls"]) == (1, 0, 0)
    doubled = customer_daily.unionByName(customer_daily)
    assert quality.repeated_customer_days(doubled).first()["qty"] == 2
    assert quality.repeated_days(summary.unionByName(summary)).first()["qty"] == 2


def test_reconciliation_reports_each_kind_of_difference(spark):
    stored = spark.createDataFrame([(1, 5), (2, 6), (3, 7)], "k int, v int")
    recomputed = spark.createDataFrame([(1, 5), (2, 9), (4, 1)], "k int, v int")
    found = {(r[0], r[1]) for r in quality.differences(stored, recomputed, ["k"], ["v"]).collect()}
    assert found == {(2, "values_differ"), (3, "missing_in_recomputed"), (4, "missing_in_stored")}


def test_gate_fails_on_first_empty_layer_and_passes_empty_window():
    enforce_gate(gate_checks({"raw": 0, "refined": 0, "customer_daily": 0, "summary": 0}))
    with pytest.raises(GateFailed, match="customer_daily"):
        enforce_gate(gate_checks({"raw": 5, "refined": 3, "customer_daily": 0, "summary": 0}))


def test_duplicate_groups_keep_nulls_together(spark):
    rows = [event(1, 10, None, "5.00", arrived=ts(0, 9)), event(2, 10, None, "5.00", arrived=ts(0, 11))]
    groups = reports.duplicate_groups(events(spark, rows), DateWindow.lookback("2025-11-30", 30)).collect()
    assert len(groups) == 1 and groups[0]["qty"] == 2 and groups[0]["max_ingested_at"] == ts(0, 11)


def test_arrival_conflicts_match_brute_force(spark):
    rows = [
        event(1, 10, "paid", "1.00", arrived=ts(0, 12)),
        event(2, 10, "paid", "1.00", arrived=ts(0, 9)),
        event(3, 10, "paid", "1.00", arrived=ts(0, 9)),
        event(4, 10, "paid", "1.00", arrived=ts(0, 8)),
        event(4, 10, "paid", "1.00", arrived=ts(0, 8)),
        event(5, 11, "paid", "1.00", arrived=ts(0, 8)),
        event(6, 11, "paid", "1.00", arrived=ts(0, 9)),
    ]
    distinct = {r[0]: r for r in rows}
    inversions = sum(
        1
        for a in distinct.values()
        for b in distinct.values()
        if a[1] == b[1] == 10 and a[0] > b[0] and a[6] < b[6]
    )
    ties = sum(1 for a in distinct.values() for b in distinct.values() if a[1] == b[1] == 10 and a[0] < b[0] and a[6] == b[6])
    found = lifecycle.arrival_order_conflicts(events(spark, rows)).collect()
    assert [(r["order_id"], r["id_inversions"], r["arrival_ties"]) for r in found] == [(10, inversions, ties)]
