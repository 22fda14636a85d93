"""Jobs without an equivalent SQL statement, checked against brute force or their error bounds."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from builders import at, doc, frame
from riskloom.operators import aggregates, anomalies, joins, versioning
from riskloom.plans import books, monitoring
from riskloom.sources.tables import risk_drops, trade_index


def test_approx_distinct_trades_within_bounds(spark, medium):
    got = {(r[0], r[1]): r[2] for r in monitoring.approx_distinct_trades_per_day(spark, medium).collect()}
    exact = risk_drops(spark, medium).groupBy("valuationDate", "riskSource.bookId").agg(
        F.count_distinct("riskSource.tradeId").alias("n"))
    want = {(r[0], r[1]): r[2] for r in exact.collect()}
    assert got.keys() == want.keys()
    for k, n in want.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n), (k, got[k], n)


def test_approx_quantiles_rank_error(spark, medium):
    got = {r["measure_name"]: r for r in monitoring.approx_measure_quantiles(spark, medium).collect()}
    current = versioning.current_versions(risk_drops(spark, medium))
    values = current.select(F.col("measure.name").alias("m"), F.explode("axisDetails.axisPoints.measureValue").alias("v"))
    by_measure: dict = {}
    for r in values.where("v IS NOT NULL").collect():
        by_measure.setdefault(r["m"], []).append(r["v"])
    assert got.keys() == by_measure.keys()
    for m, v in by_measure.items():
        n = len(v)
        assert got[m]["n_values"] == n
        for q, est in ((0.01, got[m]["p01"]), (0.5, got[m]["p50"]), (0.99, got[m]["p99"])):
            below = sum(1 for x in v if x < est)
            at_most = sum(1 for x in v if x <= est)
            assert below - 0.01 * n - 1 <= q * n <= at_most + 0.01 * n + 1, (m, q)


def test_approx_quantiles_of_current_versions_only(spark, scratch):
    docs = [doc("old", vf=at("09:00"), points=[("1Y", 900.0)]), doc("new", vf=at("10:00"), points=[("1Y", 1.0), ("2Y", 3.0), ("3Y", None)])]
    frame(spark, docs).write.parquet(f"{scratch}/risk_drops.parquet")
    assert [tuple(r) for r in monitoring.approx_measure_quantiles(spark, scratch).collect()] == [("DELTA", 2, 1.0, 1.0, 3.0)]


def test_heavy_trades_bounds(spark, medium):
    got = {r[0]: r[1] for r in monitoring.approx_heavy_trades(spark, medium).collect()}
    counts = {r[0]: r[1] for r in risk_drops(spark, medium).groupBy("riskSource.tradeId").count().collect()}
    total = sum(counts.values())
    for t, c in counts.items():
        share = c / total
        if share >= 0.01:
            assert abs(got[t] - share) <= 0.0025
        if share < 0.005:
            assert t not in got


def _hour(h: int) -> dt.datetime:
    return dt.datetime(2024, 1, 10, h)


def test_late_versions_brute_force(spark):
    # Made-up arrivals: version 3 lands first, then 2 (first copy), 1 and 2 again.
    docs = [doc("v1", vf=1, arrived_at=_hour(5)), doc("v2", vf=2, arrived_at=_hour(6)),
            doc("v3", vf=3, arrived_at=_hour(4)), doc("v2b", vf=2, arrived_at=_hour(4)),
            doc("w", trade="T2", vf=1, arrived_at=_hour(9)), doc("x", trade=None, vf=5, arrived_at=_hour(1)),
            doc("y", trade=None, vf=4, arrived_at=_hour(2))]
    got = {(r["trade_id"], r["valid_from"]): r["newer_count"] for r in aggregates.late_versions(frame(spark, docs)).collect()}
    # Version 2 arrived at 4:00 (its earliest copy), the same time as 3: not later.
    assert got == {("T1", 1): 2, (None, 4): 1}


def test_late_versions_many_versions_per_key(spark):
    # Made-up key with 600 versions arriving in reverse start order: each is late behind all newer ones.
    docs = [doc(f"s{i}", vf=i, arrived_at=dt.datetime(2024, 1, 10) + dt.timedelta(minutes=600 - i)) for i in range(600)]
    got = {r["valid_from"]: r["newer_count"] for r in aggregates.late_versions(frame(spark, docs)).collect()}
    assert got == {i: 599 - i for i in range(599)}


def test_anomaly_scores_match_brute_force(spark, medium):
    scored = anomalies.flag_day_over_day_anomalies(risk_drops(spark, medium)).collect()
    series = anomalies.daily_series(risk_drops(spark, medium)).collect()
    by_series: dict = {}
    for r in series:
        by_series.setdefault(tuple(r[:4]), []).append((r["valuation_date"], r["value"]))
    expected = {}
    for key, pts in by_series.items():
        pts.sort()
        moves = [(d, v - p) for (_, p), (d, v) in zip(pts, pts[1:])]
        if not moves:
            continue
        changes = sorted(c for _, c in moves)
        med = _median(changes)
        mad = _median(sorted(abs(c - med) for c in changes))
        for d, c in moves:
            z = 0.6745 * (c - med) / mad if mad > 0 else None
            expected[key + (d,)] = len(moves) >= 5 and z is not None and abs(z) > 3.5
    got = {tuple(r[:4]) + (r["valuation_date"],): r["is_anomaly"] for r in scored}
    assert got == expected
    assert any(got.values())


def _median(v):
    n = len(v)
    return v[n // 2] if n % 2 else (v[n // 2 - 1] + v[n // 2]) / 2


def test_trade_payload_sizes_brute_force(spark, medium):
    sizes = {r["doc_id"]: r for r in books.trade_payload_sizes(spark, medium).collect()}
    nested = joins.trades_with_documents(trade_index(spark, medium), risk_drops(spark, medium), 20240315, 20240315180000)
    texts = nested.select("doc_id", F.to_json(F.struct(*nested.columns)).alias("j")).collect()
    for r in texts:
        parsed = json.loads(r["j"])
        assert sizes[r["doc_id"]]["payload_bytes"] == len(r["j"].encode("utf-8"))
        assert sizes[r["doc_id"]]["n_measures"] == len(parsed["measures"])
    listed = {r["doc_id"]: r["measures"] for r in books.trades_with_measures(spark, medium).collect()}
    for doc_id, ids in listed.items():
        assert sizes[doc_id]["n_measures"] == len(ids)
    total = books.trade_measures_payload(spark, medium).collect()[0]
    assert total["total_bytes"] == sum(sizes[d]["payload_bytes"] for d in listed)
    assert total["n_documents"] == sum(len(v) for v in listed.values())
    assert abs(total["total_mib"] - total["total_bytes"] / 1048576) < 1e-9


def test_distinct_deliveries_ignores_map_entry_order(spark):
    a = doc("m", vf=1, curve={"name": "C1", "family": "OIS"})
    b = doc("m", vf=1, curve={"family": "OIS", "name": "C1"})
    c = doc("m", vf=1, curve={"family": "OIS", "name": "C2"})
    assert aggregates.distinct_deliveries(frame(spark, [a, b, c])).count() == 2


def test_late_versions_tolerate_unknown_arrival(spark):
    # Made-up versions, one with no arrival time.
    docs = [doc("v1", vf=1, arrived_at=_hour(5)), doc("v2", vf=2, arrived_at=None), doc("v3", vf=3, arrived_at=_hour(4))]
    got = {r["valid_from"]: r["newer_count"] for r in aggregates.late_versions(frame(spark, docs)).collect()}
    assert got == {1: 1}


def test_deliveries_are_told_apart_by_columns_that_are_not_kept(spark):
    zero, minus, other = (doc("a", vf=1, points=[("1Y", v)]) for v in (0.0, -0.0, 1.0))
    no_factor = {**doc("a", vf=1, points=[("1Y", 1.0)]), "riskFactor1": None}
    docs = frame(spark, [zero, minus, other, other, no_factor])
    assert aggregates.distinct_deliveries(docs, ["validFrom"]).collect() == [(1,)] * 3
