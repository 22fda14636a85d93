"""Readers and writers: day folders, raw lines, exports, layouts, staged day rewrites."""

from __future__ import annotations

import json
import os

import pytest

from pyspark.sql import functions as F

from builders import at, doc, frame
from riskloom.operators import versioning
from riskloom.plans import loads
from riskloom.schema import OPEN, RECORD_FIELDS
from riskloom.sources import drops, sinks
from riskloom.sources.tables import risk_drops


def _write_lines(folder, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_day_folders_cross_month_end():
    assert drops.day_folders(20240130, 4) == ["20240130", "20240131", "20240201", "20240202"]


def test_read_daily_json_fixed_schema(spark, scratch):
    # Made-up drop lines: a good one, an unknown field, a quoted number, a wrong-case name, a truncated line.
    _write_lines(f"{scratch}/20240131", [
        json.dumps({"valuationDate": 20240131, "riskSource": {"tradeId": "T1"}, "validFrom": 1, "extra": 5}),
        json.dumps({"valuationDate": 20240131, "validFrom": "2"}),
        json.dumps({"valuationDate": 20240131, "ValidFrom": 3}),
        '{"valuationDate": 2024',
    ])
    _write_lines(f"{scratch}/20240201", [json.dumps({"valuationDate": 20240130, "validFrom": 4})])
    df = drops.read_daily_json(spark, scratch, 20240131, 2)
    rows = sorted(((r["drop_day"], r["valuationDate"], r["validFrom"]) for r in df.collect()), key=str)
    assert (20240201, 20240130, 4) in rows  # the folder never filters the business day
    assert (20240131, 20240131, 1) in rows
    assert sum(1 for r in rows if r[2] is None) == 3
    assert df.columns[: len(RECORD_FIELDS)] == list(RECORD_FIELDS)


def test_read_daily_json_missing_folder_fails(spark, scratch):
    _write_lines(f"{scratch}/20240131", [json.dumps({"valuationDate": 20240131})])
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        drops.read_daily_json(spark, scratch, 20240131, 2).collect()


def test_select_drop_days_missing_day_fails(spark, small):
    table = risk_drops(spark, small)
    with pytest.raises(FileNotFoundError):
        drops.select_drop_days(table, 20230101, 2)


def test_export_is_plain_json_and_refuses_existing_path(spark, scratch):
    docs = frame(spark, [doc("x", vf=at("09:00"), points=[("1Y", 2.5)], curve={"b": "2", "a": "1"})])
    path = f"{scratch}/export"
    sinks.export_json_lines(docs, path)
    lines = [r["value"] for r in spark.read.text(path).collect()]
    parsed = json.loads(lines[0])
    assert parsed["riskSource"] == {"tradeId": "T1", "sourceIdentifier": "x"}  # nulls omitted
    assert "drop_day" not in parsed and parsed["validTo"] == OPEN
    with pytest.raises(Exception, match="already exists"):
        sinks.export_json_lines(docs, path)


def test_staged_overwrite_rewrites_only_touched_days(spark, scratch):
    target = f"{scratch}/history"
    sinks.bulk_append(frame(spark, [doc("a", day=20240101, vf=1), doc("b", day=20240102, vf=1)]), target)
    before = {p for p in os.listdir(target) if p.startswith("valuationDate=20240102")}
    files_before = os.listdir(f"{target}/valuationDate=20240102")
    loads.versioned_load(spark, frame(spark, [doc("c", day=20240101, vf=2)]), target)
    got = {r["riskSource"]["sourceIdentifier"]: r["validTo"] for r in sinks.read_history(spark, target).collect()}
    assert got == {"a": 2, "b": OPEN, "c": OPEN}
    assert before and os.listdir(f"{target}/valuationDate=20240102") == files_before


def test_versioned_load_keeps_null_day_partition(spark, scratch):
    target = f"{scratch}/history"
    loads.versioned_load(spark, frame(spark, [doc("a", day=None, vf=1)]), target)
    loads.versioned_load(spark, frame(spark, [doc("b", day=None, vf=2)]), target)
    got = {r["riskSource"]["sourceIdentifier"]: (r["valuationDate"], r["validTo"]) for r in sinks.read_history(spark, target).collect()}
    assert got == {"a": (None, 2), "b": (None, OPEN)}


def test_replace_collection_drops_untouched_partitions(spark, scratch):
    target = f"{scratch}/history"
    sinks.bulk_append(frame(spark, [doc("old", day=19990101, vf=1)]), target)
    sinks.replace_collection(frame(spark, [doc("new", day=20240101, vf=1)]), target)
    assert [r["riskSource"]["sourceIdentifier"] for r in sinks.read_history(spark, target).collect()] == ["new"]


def test_clustered_layout_orders_files(spark, scratch, small):
    target = f"{scratch}/clustered"
    sinks.write_clustered(risk_drops(spark, small), target)
    day_dir = sorted(d for d in os.listdir(target) if d.startswith("valuationDate=2"))[0]
    for name in os.listdir(f"{target}/{day_dir}"):
        if name.endswith(".parquet"):
            rows = spark.read.parquet(f"{target}/{day_dir}/{name}").select("riskSource.tradeId", "measure.name").collect()
            keys = [(r[0] is not None, r[0] or "", r[1] is not None, r[1] or "") for r in rows]
            assert keys == sorted(keys)


def test_bucketed_layout_is_a_bucketed_table(spark, scratch, small):
    df = loads.trade_bucketed_layout(spark, small, path=f"{scratch}/bucketed", table="risk_by_trade_test")
    assert df.count() == risk_drops(spark, small).count()
    detail = {r["col_name"]: r["data_type"] for r in spark.sql("DESCRIBE TABLE EXTENDED risk_by_trade_test").collect()}
    assert detail.get("Num Buckets") == "64" and "trade_id" in detail.get("Bucket Columns", "")
    spark.sql("DROP TABLE risk_by_trade_test")


def test_history_backfill_is_idempotent(spark, scratch, small):
    target = f"{scratch}/backfill"
    first = sorted(map(tuple, loads.history_backfill(spark, small, target).collect()), key=str)
    second = sorted(map(tuple, loads.history_backfill(spark, small, target).collect()), key=str)
    assert first == second
    again = versioning.rebuild_history(sinks.read_history(spark, target))
    key = ["riskSource.sourceIdentifier", "validFrom", "validTo"]
    stored = sinks.read_history(spark, target)
    assert sorted(map(tuple, again.select(*key).collect()), key=str) == sorted(map(tuple, stored.select(*key).collect()), key=str)


def test_versioned_load_resumes_after_an_interrupted_day(spark, scratch, small):
    from pyspark.sql import functions as F

    from riskloom.sources.drops import conform

    drops = risk_drops(spark, small)
    days = sorted(r[0] for r in drops.select("drop_day").distinct().collect())[:6]
    subset = drops.where(F.col("drop_day").isin(days))
    target = f"{scratch}/history"
    for d in days[:4]:
        loads.versioned_load(spark, conform(subset.where(F.col("drop_day") == d), extra=["drop_day"]), target,
                             load_col="drop_day")
    # The fourth day is applied again, as after a failure, then loading goes on.
    for d in days[3:]:
        loads.versioned_load(spark, conform(subset.where(F.col("drop_day") == d), extra=["drop_day"]), target,
                             load_col="drop_day")
    key = ["riskSource.sourceIdentifier", "validFrom", "validTo", "drop_day"]
    got = sorted(map(tuple, sinks.read_history(spark, target).select(*key).collect()), key=str)
    want = sorted(map(tuple, versioning.replay_batches(subset, "drop_day").select(*key).collect()), key=str)
    assert got == want


def _filled(dtype, path):
    """A made-up value for every leaf of ``dtype`` (maps and arrays non-empty)."""
    from pyspark.sql import types as T

    if isinstance(dtype, T.StructType):
        return {f.name: _filled(f.dataType, f"{path}.{f.name}") for f in dtype.fields}
    if isinstance(dtype, T.ArrayType):
        return [_filled(dtype.elementType, f"{path}[{i}]") for i in range(2)]
    if isinstance(dtype, T.MapType):
        return {f"{path}-b": "2", f"{path}-a": "1"}
    if isinstance(dtype, T.IntegerType):
        return 20240131
    if isinstance(dtype, T.LongType):
        return 20240131120000
    if isinstance(dtype, T.DoubleType):
        return 1.25
    return f"v:{path}:é"


def test_record_with_every_leaf_set_round_trips(spark, scratch):
    from riskloom.schema import RECORD_DDL, record_schema

    schema = record_schema()
    row = {f.name: _filled(f.dataType, f.name) for f in schema.fields}
    df = spark.createDataFrame([row], RECORD_DDL)
    sinks.export_json_lines(df, f"{scratch}/json")
    parsed = drops.parse_documents(spark.read.text(f"{scratch}/json"), "value")
    sinks.bulk_append(parsed, f"{scratch}/pq")
    back = sinks.read_history(spark, f"{scratch}/pq").select(*RECORD_FIELDS).collect()[0].asDict(recursive=True)
    assert back == row


def test_scan_collection_reads_other_formats(spark, scratch):
    docs = frame(spark, [doc("x", vf=1)])
    docs.write.json(f"{scratch}/j")
    back = drops.scan_collection(spark, f"{scratch}/j", "json", {"mode": "PERMISSIVE"})
    assert [r["riskSource"]["sourceIdentifier"] for r in back.collect()] == ["x"]


def test_book_risk_export_round_trips_the_as_of_rows(spark, scratch, small):
    from riskloom.plans import books

    lines = [r["json"] for r in loads.book_risk_export(spark, small, path=f"{scratch}/export").collect()]
    parsed = [json.loads(line) for line in lines]
    got = sorted(((d["riskSource"].get("sourceIdentifier"), d.get("validFrom"), d.get("validTo")) for d in parsed),
                 key=str)
    want = sorted(map(tuple, books.book_risk_as_of(spark, small).select("source_id", "valid_from", "valid_to").collect()),
                  key=str)
    assert got == want and got
    assert all("drop_day" not in d and "arrived_at" not in d and "index" not in d for d in parsed)
    assert all(None not in d.values() for d in parsed)


def test_trade_layout_is_dealt_without_buffering_documents():
    assert 64 * sinks.PARTS <= 200  # Spark's default of spark.shuffle.sort.bypassMergeThreshold
