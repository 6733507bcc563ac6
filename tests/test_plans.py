"""The physical plans keep filters at the scan and shuffle only where the grain changes."""

from __future__ import annotations

import re


from tests.conftest import tables_dir
from tidemark.functions.window import DateWindow
from tidemark.jobs import layers, trends
from tidemark.plans import replay
from tidemark.plans.store import LayerStore
from tidemark.session import new_work_folder
from tidemark.sources.tables import order_events, refined_events, refresh_runs


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_window_and_validity_reach_the_scan(spark, capsys):
    text = plan(layers.window_daily_status_totals(spark, tables_dir("sf0.001")), capsys)
    pushed = re.search(r"PushedFilters: \[(.*)\]", text).group(1)
    assert "GreaterThanOrEqual(business_date,2025-11-23)" in pushed
    assert "LessThanOrEqual(business_date,2025-11-30)" in pushed
    assert "In(status" in pushed and "IsNotNull(amount)" in pushed
    schema = re.search(r"ReadSchema: (.*)", text).group(1)
    assert "created_at" not in schema and "source_file" not in schema


def test_newest_row_is_cut_before_the_shuffle(spark, capsys):
    text = plan(layers.latest_order_state(spark, tables_dir("sf0.001")), capsys)
    assert "WindowGroupLimit" in text and "Partial" in text and "Final" in text


def test_day_totals_shuffle_once_per_grain(spark, capsys):
    text = plan(layers.window_daily_status_totals(spark, tables_dir("sf0.001")), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 3
    assert "SortAggregate" not in text and "ObjectHashAggregate" not in text


def test_top_k_is_limited_before_the_shuffle(spark, capsys):
    text = plan(trends.top_customers_by_paid_amount(spark, tables_dir("sf0.001")), capsys)
    assert text.count("WindowGroupLimit") >= 2


def test_stored_window_prunes_partitions(spark, capsys):
    store = LayerStore(spark, new_work_folder(spark, "plan-test"))
    store.overwrite("refined", refined_events(spark, tables_dir("sf0.001")))
    text = plan(store.read("refined", DateWindow.lookback("2025-11-30", 2)), capsys)
    assert re.search(r"PartitionFilters: \[.*business_date", text)


def test_no_python_in_the_layer_builds(spark, capsys):
    for df in (layers.window_daily_status_totals(spark, tables_dir("sf0.001")), trends.daily_volume_anomalies(spark, tables_dir("sf0.001"))):
        text = plan(df, capsys)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_per_date_tables_are_broadcast_and_events_keep_their_spread(spark, capsys):
    where = tables_dir("sf0.001")
    text = plan(replay.replay_refresh_runs(refresh_runs(spark, where), order_events(spark, where)), capsys)
    exchanges = re.findall(r"hashpartitioning\(([^)]*)\)", text)
    assert any("order_id" in e and "status" in e and "business_date" in e for e in exchanges)
    assert "BroadcastHashJoin" in text
