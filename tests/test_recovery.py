"""Loads survive interruptions and accept clean, empty and half-written input; raw lines are read strictly."""

from __future__ import annotations

import json
import math
import os

import pytest

from builders import at, doc, frame
from riskloom.operators import aggregates as A
from riskloom.plans import loads, monitoring, raw_drops
from riskloom.schema import OPEN
from riskloom.sources import sinks
from riskloom.sources.drops import conform
from riskloom.streaming.loads import VersionedLoader, incremental_load


def ids(df):
    return sorted(r[0] for r in df.select("riskSource.sourceIdentifier").collect())


def batch(spark, *docs):
    return conform(frame(spark, docs), extra=["drop_day"])


@pytest.mark.parametrize("values,total", [([1e-7] * 3, 3e-7), ([1e23, 1.0], 1e23), ([1.0, math.nan], math.nan)])
def test_totals_keep_small_large_and_undefined_values(spark, values, total):
    docs = frame(spark, [doc("a", vf=at("10:00"), points=[("1Y", v) for v in values])])
    got = [A.group_by_scenario(docs).first()["total_value"], A.sum_by_curve_tenor(docs).first()["total_value"]]
    assert all(g == pytest.approx(total, rel=1e-12, nan_ok=True) for g in got)


def _stop_midway(monkeypatch):
    """The next replacement removes the stored day and then stops, as a lost driver would."""

    def stop(df, target):
        spark = df.sparkSession
        df.limit(0).write.mode("overwrite").partitionBy("valuationDate").parquet(target)
        assert not sinks.has_history(spark, target)
        raise RuntimeError("stopped")

    monkeypatch.setattr(sinks, "overwrite_days", stop)


def test_load_after_an_interrupted_replacement_keeps_every_document(spark, scratch, monkeypatch):
    target = f"{scratch}/history"
    first, second = batch(spark, doc("a", vf=at("10:00"))), batch(spark, doc("b", trade="T2", vf=at("11:00"), drop_day=2))
    loads.versioned_load(spark, first, target, "drop_day")
    with monkeypatch.context() as m:
        _stop_midway(m)
        with pytest.raises(RuntimeError):
            loads.versioned_load(spark, second, target, "drop_day")
    loads.versioned_load(spark, second, target, "drop_day")
    assert ids(sinks.read_history(spark, target)) == ["a", "b"]


def test_stream_batch_after_an_interrupted_replacement_keeps_every_document(spark, scratch, monkeypatch):
    loader = VersionedLoader(f"{scratch}/history", "checkpoint")
    loader(batch(spark, doc("a", vf=at("10:00"))), 0)
    with monkeypatch.context() as m:
        _stop_midway(m)
        with pytest.raises(RuntimeError):
            loader(batch(spark, doc("b", vf=at("11:00"))), 1)
    loader(batch(spark, doc("b", vf=at("11:00"))), 1)
    assert ids(sinks.read_history(spark, loader.target)) == ["a", "b"]


def test_empty_batch_and_half_written_target(spark, scratch):
    target = f"{scratch}/history"
    os.makedirs(f"{target}/_temporary")
    loads.versioned_load(spark, batch(spark, doc("a", vf=at("10:00"))), target)
    loads.versioned_load(spark, batch(spark, doc("a")).limit(0), target)
    assert ids(sinks.read_history(spark, target)) == ["a"]


def _line(**changes):
    record = {"valuationDate": 20240110, "riskSource": {"tradeId": "T1", "sourceIdentifier": "a"},
              "measure": {"name": "PV"}, "validFrom": at("10:00"), "validTo": OPEN}
    return json.dumps(record | changes)


def test_quarantine_of_only_good_lines_is_empty(spark, scratch):
    rows = [(1, 20240110, "f", 1, _line())]
    spark.createDataFrame(rows, "line_id long, drop_day int, file_name string, line_no int, line string").write.parquet(
        f"{scratch}/raw_lines.parquet")
    assert raw_drops.raw_lines_quarantine(spark, scratch, f"{scratch}/out").collect() == []


def test_sample_does_not_depend_on_file_splits(spark, small):
    def drawn():
        return sorted(map(str, monitoring.sample_documents(spark, small, fraction=0.1).collect()))

    whole = drawn()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert drawn() == whole and whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _folders(scratch):
    for day, lines in {20240110: [_line(), "broken"], 20240111: [_line(validFrom=at("12:00"))]}.items():
        os.makedirs(f"{scratch}/landing/{day}")
        with open(f"{scratch}/landing/{day}/part.json", "w") as f:
            f.write("\n".join(lines))


@pytest.mark.parametrize("expire,ends", [(True, [at("12:00"), OPEN]), (False, [OPEN, OPEN])])
def test_dated_json_folders_load_day_by_day(spark, scratch, expire, ends):
    _folders(scratch)
    stored = loads.json_folder_load(spark, f"{scratch}/landing", f"{scratch}/history", 20240110, 2, expire)
    assert sorted((r.drop_day, r.valid_to) for r in stored.collect()) == list(zip([20240110, 20240111], ends, strict=True))
    with pytest.raises(FileNotFoundError):
        loads.json_folder_load(spark, f"{scratch}/landing", f"{scratch}/history", 20240111, 2)


def test_stream_takes_the_drop_day_from_the_folder(spark, scratch):
    _folders(scratch)
    incremental_load(spark, f"{scratch}/landing/*", f"{scratch}/history", f"{scratch}/checkpoint", versioned=True,
                     available_now=True, fmt="json").awaitTermination()
    stored = sinks.read_history(spark, f"{scratch}/history").where("validFrom is not null")
    assert sorted(r[0] for r in stored.select("drop_day").collect()) == [20240110, 20240111]
