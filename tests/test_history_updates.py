"""Updates of a stored history and reports on restated risk, on small cases worked out by hand."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from builders import at, doc, frame
from riskloom.cli import main
from riskloom.operators import versioning
from riskloom.plans import books, loads, sensitivities
from riskloom.schema import OPEN
from riskloom.sources import sinks


def store(spark, target, *docs):
    rows = frame(spark, docs).withColumn(loads.DELIVERED_TO, F.col("validTo"))
    sinks.replace_collection(versioning.rebuild_history(rows), target)


def ends(spark, target):
    return sorted((r[0], r[1]) for r in sinks.read_history(spark, target).select(
        "riskSource.sourceIdentifier", "validTo").collect())


def test_withdrawal_reopens_versions_and_empties_days(spark, scratch):
    target = f"{scratch}/history"
    store(spark, target, doc("a", vf=at("09:00"), batch_ts=1), doc("b", vf=at("10:00"), batch_ts=5),
          doc("c", vf=at("11:00"), vt=at("12:00"), batch_ts=None), doc("d", day=20240111, vf=at("10:00"), batch_ts=6),
          doc("e", day=None, vf=at("10:00"), batch_ts=6), doc("f", trade=None, vf=at("09:00"), batch_ts=9))
    expected = [("a", at("11:00")), ("c", at("12:00")), ("f", OPEN)]
    for _ in range(2):
        loads.withdraw_batches(spark, target, 5, 7)
        assert ends(spark, target) == expected


def tables(spark, base, docs, pairs):
    frame(spark, docs).write.parquet(f"{base}/risk_drops.parquet")
    spark.createDataFrame([{"index": {"tradeId": t, "bookId": b}} for t, b in pairs],
                          "index struct<tradeId:string, bookId:string>").write.parquet(f"{base}/trade_index.parquet")


def test_restatement_compares_on_time_with_final_risk(spark, scratch):
    tables(spark, scratch, [
        doc("a", vf=at("10:00"), points=[("1Y", 5.0)], drop_day=20240110),
        doc("b", vf=at("11:00"), points=[("1Y", 7.0), ("2Y", None)], drop_day=20240111),
        doc("c", trade="T2", vf=at("10:00"), drop_day=20240112),
    ], [("T1", "B1"), ("T1", "B1"), ("T1", "B2"), ("T2", "B2"), (None, "B3"), ("T1", None)])
    got = sorted(tuple(r) for r in books.day_restatement_report(spark, scratch).collect())
    assert got == [(20240110, "B1", "DELTA", 1, 1, 5.0, 7.0), (20240110, "B2", "DELTA", 1, 2, 5.0, 7.0)]


def test_stress_losses_rank_the_worst_scenario_first(spark, scratch):
    pv = lambda sid, scenario, value, trade="T1": doc(
        sid, trade, measure="PV", vf=at("10:00"), scenario=scenario, points=[("", value)])
    tables(spark, scratch, [
        pv("a", None, 60.0), pv("b", "BASE", 40.0), pv("c", "UP", 110.0), pv("d", "DOWN", 70.0), pv("e", "GAP", None),
        pv("f", "UP", 1.0, "T2"),
    ], [("T1", "B1"), ("T2", "B1")])
    got = sorted((tuple(r) for r in books.book_stress_losses(spark, scratch).collect()), key=lambda r: r[-1])
    assert got == [(20240110, "B1", "DOWN", 1, -30.0, 1), (20240110, "B1", "UP", 1, 10.0, 2)]


def test_points_are_shared_between_the_nearest_tenors(spark, scratch):
    d = doc("a", vf=at("10:00"), points=[("", 8.0)] * 8)
    for point, value in zip(d["axisDetails"]["axisPoints"], ["0.5", "1", "2", "5", "20", "50", None, "30D"], strict=True):
        point["xAxisPoints"] = {"label": None, "value": value}
    tables(spark, scratch, [d], [])
    got = {r["pillar_years"]: r["total_value"] for r in sensitivities.rebucket_curve_risk(spark, scratch).collect()}
    assert got == {1: pytest.approx(22.0), 5: pytest.approx(10.0), 10: pytest.approx(4.0), 30: pytest.approx(12.0),
                   None: pytest.approx(16.0)}


def test_stream_command_loads_dated_folders_once(spark, scratch):
    def land(day, name, *lines):
        os.makedirs(f"{scratch}/landing/{day}", exist_ok=True)
        with open(f"{scratch}/landing/{day}/{name}", "w") as f:
            f.write("\n".join(lines))

    line = lambda start: json.dumps({"valuationDate": 20240110, "riskSource": {"tradeId": "T1", "sourceIdentifier": str(start)},
                                     "validFrom": start, "validTo": OPEN})
    command = ["stream", "--landing", f"{scratch}/landing", "--history", f"{scratch}/history",
               "--checkpoint", f"{scratch}/checkpoint", "--once"]
    land(20240111, "late.json", line(3), line(3), "{broken")  # made-up lines, one damaged on purpose
    assert main(command) == 0
    land(20240110, "early.json", line(1))
    assert main(command) == main(command) == 0
    got = sinks.read_history(spark, f"{scratch}/history").select("validFrom", "validTo", "drop_day").collect()
    assert sorted(map(tuple, got)) == [(1, 3, 20240110), (3, OPEN, 20240111), (3, OPEN, 20240111)]


def test_later_loads_run_code_that_is_compiled_already(spark, scratch):
    compiled = spark._jvm.org.apache.spark.metrics.source.CodegenMetrics.METRIC_COMPILATION_TIME()
    new = []
    for day in range(20240110, 20240115):
        before = compiled.getCount()
        loads.versioned_load(spark, frame(spark, [doc(f"a{day}", vf=day, drop_day=day)]), scratch, load_col="drop_day")
        new.append(compiled.getCount() - before)
    assert new[-2:] == [0, 0]
