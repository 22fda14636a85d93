"""Reports on one small made-up day, with results worked out by hand."""

from __future__ import annotations

import pytest

from builders import at, doc, frame
from riskloom.plans import books, monitoring, sensitivities

DAY, NOON = 20240110, at("12:00")


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("day"))
    frame(spark, [
        doc("a1", vf=at("08:00"), points=[("1Y", 10.0)]),  # superseded at 10:00
        doc("a2", vf=at("10:00"), points=[("1Y", 4.0), ("5Y", None)]),
        doc("a3", vf=at("10:00"), scenario="UP", points=[("1Y", 1.0)]),
        doc("b1", desc="INTRADAY", vf=at("09:00"), points=[("1Y", 5.0)], status="FAILED"),
        doc("c1", trade="T2", vf=at("09:00"), status=None),
        doc("d1", trade=None, measure="PV", vf=at("09:00"), points=[("x", 7.0)]),
        doc("e1", trade="T9", measure="PV", vf=at("13:00"), points=[("x", 2.0)]),
        doc("f1", trade="T3", vf=at("09:00"), vt=at("11:00"), points=[("1Y", 3.0)]),
    ]).write.parquet(f"{folder}/risk_drops.parquet")
    trades = [(1, ("B1", "T1"), 1), (2, ("B2", "T1"), 2), (3, ("B2", "T2"), 1), (4, ("B1", "T3"), 1), (5, ("B1", "T4"), None)]
    spark.createDataFrame(trades, "doc_id long, index struct<bookId string, tradeId string>, tradeVersion long").selectExpr(
        "*", "cast(null as timestamp) as updatedAt").write.parquet(f"{folder}/trade_index.parquet")
    spark.createDataFrame([("B1", "Rates"), ("B2", "Rates"), ("B3", "Credit")], "book_id string, desk string").write.parquet(
        f"{folder}/books.parquet")
    limits = [("B1", "DELTA", 9.0), ("B1", "DELTA", 30.0), ("B1", "DELTA", None), ("B2", "DELTA", 10.0), ("B1", "PV", 0.0)]
    spark.createDataFrame(limits, "book_id string, measure_name string, limit double").write.parquet(f"{folder}/book_limits.parquet")
    return folder


@pytest.mark.parametrize("job, given, expected", [
    (books.book_measure_totals, {"day": DAY, "at": NOON}, {("B1", "DELTA", 3, 10.0), ("B2", "DELTA", 4, 10.0)}),
    (books.scenario_book_totals, {"day": DAY, "at": NOON}, {
        ("B1", "BASE", "DELTA", 2, 9.0), ("B1", "UP", "DELTA", 1, 1.0), ("B2", "BASE", "DELTA", 3, 9.0), ("B2", "UP", "DELTA", 1, 1.0)}),
    (books.desk_risk_totals, {"day": DAY, "at": NOON}, {("Rates", "DELTA", 4, 10.0)}),
    (books.failed_measure_report, {"day": DAY, "at": NOON}, {
        ("B1", "FAILED", "DELTA", 1), ("B2", "FAILED", "DELTA", 1), ("B2", None, "DELTA", 1)}),
    (books.trades_without_risk, {"book_ids": ["B1"], "day": DAY, "at": NOON}, {("T3",), ("T4",)}),
    (books.risk_without_trade, {}, {(DAY, 1, 1)}),
    (books.latest_trade_documents, {}, {("T1", 2, "B2", 2), ("T2", 3, "B2", 1), ("T3", 4, "B1", 1), ("T4", 5, "B1", None)}),
    (books.book_limit_breaches, {}, {("B1", "DELTA", DAY, 10.0, 9.0)}),
    (sensitivities.eod_intraday_reconciliation, {"day": DAY, "at": NOON}, {
        ("T1", "DELTA", 5.0, 5.0, 0.0), ("T2", "DELTA", None, None, None), (None, "PV", 7.0, None, None)}),
    (sensitivities.snapshot_changes, {"day": DAY, "t1": at("08:30"), "t2": NOON}, {
        ("a1", at("08:00"), "removed"), ("a2", at("10:00"), "added"), ("a3", at("10:00"), "added"), ("b1", at("09:00"), "added"),
        ("c1", at("09:00"), "added"), ("d1", at("09:00"), "added")}),
    (sensitivities.measure_value_changes, {"day": DAY, "t1": at("08:30"), "t2": NOON}, {
        ("T1", "EOD", "DELTA", "BASE", "1Y", 10.0, 4.0, -6.0), ("T1", "EOD", "DELTA", "UP", "1Y", None, 1.0, None),
        ("T1", "INTRADAY", "DELTA", "BASE", "1Y", None, 5.0, None), (None, "EOD", "PV", "BASE", "x", None, 7.0, None)}),
    (sensitivities.known_at_all_days, {"at": NOON}, {(DAY, "DELTA", 4, 3), (DAY, "PV", 1, 1)}),
    (monitoring.day_coverage_report, {}, {(DAY, 8, 6, 7, 6)}),
], ids=lambda x: getattr(x, "__name__", ""))
def test_report(spark, base, job, given, expected):
    rows = [tuple(r) for r in job(spark, base, **given).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_reordered_values_are_no_change(spark, tmp_path):
    values = [0.1, 0.2, 0.3, 1e16, -1e16]
    frame(spark, [
        doc("a1", vf=at("08:00"), points=[("1Y", v) for v in values]),
        doc("a2", vf=at("10:00"), points=[("1Y", v) for v in reversed(values)]),
    ]).write.parquet(f"{tmp_path}/risk_drops.parquet")
    assert sensitivities.measure_value_changes(spark, str(tmp_path), DAY, at("08:30"), NOON).collect() == []


def test_desk_changes_count_from_the_latest_earlier_day_of_the_range(spark, tmp_path):
    frame(spark, [
        doc("z", day=20240105, vf=at("08:00", 20240105), points=[("1Y", 100.0)]),  # before the range
        doc("a1", day=20240108, vf=at("08:00", 20240108), points=[("1Y", 10.0)]),  # superseded
        doc("a2", day=20240108, vf=at("10:00", 20240108), points=[("1Y", 4.0)]),
        doc("b1", trade="T5", day=20240108, vf=at("08:00", 20240108), points=[("1Y", 2.0)]),
        doc("b2", trade="T5", day=20240109, vf=at("08:00", 20240109), points=[("1Y", 5.0)]),
        doc("a3", day=20240110, vf=at("08:00"), points=[("1Y", 6.5)]),
        doc("c1", trade="T9", day=20240110, vf=at("08:00"), points=[("1Y", 9.0)]),  # in no book
    ]).write.parquet(f"{tmp_path}/risk_drops.parquet")
    trades = [(1, ("B1", "T1")), (2, ("B2", "T1")), (3, ("B3", "T5"))]
    spark.createDataFrame(trades, "doc_id long, index struct<bookId string, tradeId string>").selectExpr(
        "*", "1L as tradeVersion", "cast(null as timestamp) as updatedAt").write.parquet(f"{tmp_path}/trade_index.parquet")
    spark.createDataFrame([("B1", "Rates"), ("B2", "Rates"), ("B3", "Credit")], "book_id string, desk string").write.parquet(
        f"{tmp_path}/books.parquet")
    found = books.desk_day_over_day_changes(spark, str(tmp_path), 20240108, 20240110)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("Credit", "DELTA", 20240108, 2.0, None, None), ("Credit", "DELTA", 20240109, 5.0, 2.0, 3.0),
        ("Rates", "DELTA", 20240108, 4.0, None, None), ("Rates", "DELTA", 20240110, 6.5, 4.0, 2.5)]
