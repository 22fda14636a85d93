"""Layouts that skip what a lookup does not need, summaries of days, record formats and published closings."""

from __future__ import annotations

import json

import duckdb
import pytest
from pyspark.sql import functions as F

from builders import at, doc, frame
from riskloom.plans import formats, loads, monitoring
from riskloom.schema import record_schema
from riskloom.sources import sinks
from riskloom.streaming.closings import GROUPS, PUBLICATION, closings_stream, read_closings


def rows_read(df):
    """Rows that the scan of ``df`` takes out of its files, after skipping row groups and pages."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def many(spark, tmp_path_factory):
    """Made-up documents whose batch time, trade and measure have nothing to do with each other."""
    pick = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n))
    return spark.range(40_000).select(
        F.struct((pick(1, 5000) * 2).cast("string").alias("tradeId")).alias("riskSource"),
        F.struct(F.concat(F.lit("m"), pick(2, 30).cast("string")).alias("name")).alias("measure"),
        F.struct(F.when(pick(3, 50) > 0, pick(4, 100_000)).alias("batcTimestamp")).alias("valuationContext"),
        F.repeat(F.sha2(F.col("id").cast("string"), 256), 4).alias("payload"))


def test_one_layout_serves_three_lookups(spark, scratch, many):
    small = {"row_group_bytes": 100_000, "page_rows": 200}
    sinks.write_interleaved(many, f"{scratch}/z", loads.ACCESS_PATHS, filtered=(), **small)
    sinks.write_interleaved(many, f"{scratch}/one", loads.ACCESS_PATHS[:1], filtered=(), **small)
    batch, trade, measure = map(F.col, loads.ACCESS_PATHS)
    total = many.count()
    for wanted in (batch.between(5000, 6000), trade == "4200", measure == "m7"):
        found = spark.read.parquet(f"{scratch}/z").where(wanted)
        assert sorted(map(str, found.collect())) == sorted(map(str, many.where(wanted).collect()))
        assert rows_read(found) < total / 2
    for wanted in (trade == "4200", measure == "m7"):
        assert rows_read(spark.read.parquet(f"{scratch}/one").where(wanted)) > 2 * rows_read(spark.read.parquet(f"{scratch}/z").where(wanted))


def test_arranged_rows_are_interleaved_within_their_tasks(spark, scratch, many):
    by_trade = many.repartition(3, "riskSource.tradeId")
    sinks.write_interleaved(by_trade, scratch, loads.ACCESS_PATHS, filtered=(), row_group_bytes=100_000, page_rows=200, arranged=True)
    stored = spark.read.parquet(scratch)
    assert sorted(map(str, stored.collect())) == sorted(map(str, many.collect()))
    places = stored.select("riskSource.tradeId", "_metadata.file_name").distinct()
    assert places.count() == places.select("tradeId").distinct().count()
    batch, trade, measure = map(F.col, loads.ACCESS_PATHS)
    for wanted in (batch.between(5000, 6000), trade == "4200", measure == "m7"):
        assert rows_read(stored.where(wanted)) < many.count() / 2


def test_bloom_filters_rule_out_row_groups(spark, scratch, many):
    for name, filtered in {"with": ("riskSource.tradeId",), "without": ()}.items():
        sinks.write_interleaved(many, f"{scratch}/{name}", loads.ACCESS_PATHS[:1], filtered, row_group_bytes=100_000)
    lookup = lambda name: spark.read.parquet(f"{scratch}/{name}").where(F.col("riskSource.tradeId").isin("4200", "77"))
    assert sorted(map(str, lookup("with").collect())) == sorted(map(str, lookup("without").collect())) != []
    assert rows_read(lookup("with")) < rows_read(lookup("without")) / 2


def test_every_range_of_days_is_estimated_within_five_percent(spark, medium):
    got = {(r.first_day, r.last_day): r.n_trades for r in monitoring.distinct_trades_any_range(spark, medium).collect()}
    exact = duckdb.sql(f"""
        WITH r AS (SELECT DISTINCT valuationDate AS d, riskSource.tradeId AS t FROM '{medium}/risk_drops.parquet' WHERE valuationDate IS NOT NULL),
        d AS (SELECT DISTINCT d FROM r)
        SELECT a.d, b.d, count(DISTINCT t) FROM d a JOIN d b ON a.d <= b.d JOIN r ON r.d BETWEEN a.d AND b.d GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    assert all(abs(got[a, b] - n) <= (1 if n < 20 else 0.05 * n) for a, b, n in exact)


def test_new_days_and_late_documents_are_summarised_by_themselves(spark, scratch):
    target = f"{scratch}/summaries"
    first = [doc("a", trade="T1"), doc("b", trade="T2"), doc("c", trade=None, day=20240111)]
    later = [doc("d", trade="T2"), doc("e", trade="T3"), doc("f", trade="T1", day=20240112), doc("g", day=None)]
    for docs in (first, later):
        monitoring.summarise_trades(frame(spark, docs), target)
    got = sorted(map(tuple, monitoring.trades_in_ranges(spark.read.parquet(target)).collect()))
    assert got == [(20240110, 20240110, 3), (20240110, 20240111, 3), (20240110, 20240112, 3), (20240111, 20240111, 0),
                   (20240111, 20240112, 1), (20240112, 20240112, 1)]


def test_changed_record_formats(spark, scratch):
    lines = [  # made-up lines with new and misspelt fields and changed types
        (1, '{"validFrom": 1, "measure": {"name": "PV", "propertyMap": {"a": "b", "c": null}}, "scenario": null}'),
        (2, '{"ValidFrom": 1, "validFrom": "1", "measure": {"name": 3, "propertyMap": {"a": 1}, "extra": {"deep": [1]}}}'),
        (3, ' {"validFrom": "2", "measure": [], "axisDetails": {"axisPoints": [{"measureValue": "x"}, 5, {"measureValue": "y", "z": true}]}}\n'),
        (4, '{"ValidFrom": 2'), (5, '{"ValidFrom": 2} x'), (6, '[{"ValidFrom": 2}]'), (7, ""), (8, '{"ValidFrom": NaN}'), (9, '{"ValidFrom": 1.5}')]
    rows = [(day, 20240100 + day, "f", 1, line) for day, line in lines]
    spark.createDataFrame(rows, "line_id long, drop_day int, file_name string, line_no int, line string").write.parquet(f"{scratch}/raw_lines.parquet")
    got = {tuple(r)[:3]: tuple(x % 100 if i else x for i, x in enumerate(tuple(r)[3:])) for r in formats.record_format_changes(spark, scratch).collect()}
    assert got == {
        ("ValidFrom", "number", "unknown"): (2, 2, 9), ("validFrom", "string", "mistyped"): (2, 2, 3),
        ("measure.name", "number", "mistyped"): (1, 2, 2), ("measure.propertyMap.a", "number", "mistyped"): (1, 2, 2),
        ("measure.extra", "object", "unknown"): (1, 2, 2), ("measure", "array", "mistyped"): (1, 3, 3),
        ("axisDetails.axisPoints.measureValue", "string", "mistyped"): (1, 3, 3),
        ("axisDetails.axisPoints", "number", "mistyped"): (1, 3, 3), ("axisDetails.axisPoints.z", "boolean", "unknown"): (1, 3, 3)}
    assert formats.departures(None, record_schema()) == formats.departures(json.dumps({}), record_schema()) == []


def test_closings_are_published_once_and_corrected(spark, scratch):
    landing, target = f"{scratch}/landing", f"{scratch}/closings"

    def deliver(*docs):
        frame(spark, docs).write.mode("append").parquet(landing)
        closings_stream(spark, landing, target, f"{scratch}/checkpoint", available_now=True).awaitTermination()
        found = spark.read.parquet(target)
        last = found.agg(F.max(PUBLICATION)).first()[0]
        return sorted((r.trade_id or "", r.valid_from, r.closed_at) for r in found.where(F.col(PUBLICATION) == last).collect())

    assert deliver(doc("a", vf=1), doc("b", vf=5), doc("c", trade=None, day=None, vf=2), doc("d", vf=None)) == [("T1", 1, 5)]
    assert deliver(doc("e", vf=9), doc("f", trade=None, day=None, vf=3), doc("a", vf=1)) == [("", 2, 3), ("T1", 5, 9)]
    assert deliver(doc("late", vf=3)) == [("T1", 1, 3), ("T1", 3, 5)]
    got = read_closings(spark, target).collect()
    assert sorted((r.trade_id or "", r.valid_from, r.closed_at) for r in got) == [("", 2, 3), ("T1", 1, 3), ("T1", 3, 5), ("T1", 5, 9)]


def test_closings_ask_python_once_for_many_keys(spark, scratch):
    """Keys that differ only in a null, and a day without a date, keep their own closings."""
    landing, target = f"{scratch}/landing", f"{scratch}/closings"
    trades = [None, "", *(f"T{i}" for i in range(2000))]
    for hour in ("09:00", "11:00", "10:00"):
        docs = [doc("a", trade=t, day=day, desc=None, vf=at(hour)) for t in trades for day in (20240110, None)]
        frame(spark, docs).coalesce(1).write.mode("append").parquet(landing)
        closings_stream(spark, landing, target, f"{scratch}/checkpoint", available_now=True).awaitTermination()
    got = {tuple(r) for r in read_closings(spark, target).collect()}
    assert got == {(t, day, None, "DELTA", at(a), at(b)) for t in trades for day in (20240110, None)
                   for a, b in (("09:00", "10:00"), ("10:00", "11:00"))}
    states = spark.read.format("statestore").load(f"{scratch}/checkpoint")
    assert states.count() <= 2 * GROUPS
