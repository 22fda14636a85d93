"""Stored histories: loads that touch single measures, archives, and interruptions at any step."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from builders import at, doc, frame
from oracle import assert_same
from riskloom.operators import versioning
from riskloom.plans import loads
from riskloom.schema import OPEN
from riskloom.sources import sinks
from riskloom.sources.drops import conform


def batch(spark, *docs):
    return conform(frame(spark, docs), extra=["drop_day"])


def rows(df):
    return sorted((r[0], r[1]) for r in df.select("riskSource.sourceIdentifier", "validTo").collect())


def stored(spark, target):
    return rows(sinks.read_history(spark, target))


class Stopped(Exception):
    pass


def interrupted(monkeypatch, name, job, before=True):
    """Run ``job`` with a stop before or after the named step, as if the machine that runs it were lost."""
    step = getattr(sinks, name)

    def stop(*args, **more):
        if not before:
            step(*args, **more)
        raise Stopped

    with monkeypatch.context() as m:
        m.setattr(sinks, name, stop)
        with pytest.raises(Stopped):
            job()


def test_append_after_an_interrupted_load_stays(spark, scratch, monkeypatch):
    target = f"{scratch}/history"
    a, b, c, d = (batch(spark, doc(x, trade=x, vf=at("10:00"), drop_day=i)) for i, x in enumerate("abcd"))
    loads.versioned_load(spark, a, target)
    interrupted(monkeypatch, "overwrite_days", lambda: loads.versioned_load(spark, b, target))
    sinks.bulk_append(c, target)
    loads.versioned_load(spark, d, target)
    assert [x for x, _ in stored(spark, target)] == ["a", "b", "c", "d"]


def test_reload_after_an_interrupted_load_discards_it(spark, scratch, monkeypatch):
    target = f"{scratch}/history"
    a, b, c, d = (batch(spark, doc(x, trade=x, vf=at("10:00"))) for x in "abcd")
    loads.versioned_load(spark, a, target)
    interrupted(monkeypatch, "overwrite_days", lambda: loads.versioned_load(spark, b, target))
    sinks.replace_collection(c, target)
    loads.versioned_load(spark, d, target)
    assert [x for x, _ in stored(spark, target)] == ["c", "d"]


def files(target):
    return {os.path.join(d, f) for d, _, names in os.walk(target) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("load", [loads.versioned_load, loads.merge_load])
def test_a_batch_rewrites_only_its_measures(spark, scratch, load):
    target = f"{scratch}/history"
    first = [doc(f"{m}{day}", measure=m, day=day, vf=at("10:00")) for m in ("007", "7", "a/b =", "", None) for day in (20240110, None)]
    load(spark, batch(spark, *first), target, by=sinks.BY_DAY_AND_MEASURE)
    before = files(target)
    load(spark, batch(spark, doc("new", measure="007", vf=at("11:00")), doc("other", measure=None, day=None, vf=at("12:00"))), target)
    gone = before - files(target)
    assert len(gone) == 2 and len(before) == 8  # an empty name and none share a folder
    ends = dict(stored(spark, target))
    assert len(ends) == 12 and {k: v for k, v in ends.items() if v != OPEN} == {"00720240110": at("11:00"), "NoneNone": at("12:00")}
    report = sinks.read_history(spark, target).where(sinks.partitions_filter([(20240110, "007")]))
    assert rows(report) == [("00720240110", at("11:00")), ("new", OPEN)]
    filters = report._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1].split("PushedFilters")[0]
    assert "valuationDate" in filters and "measureName" in filters


def test_rerun_that_is_repeated_after_an_interruption(spark, scratch, monkeypatch):
    target = f"{scratch}/history"
    made = [doc("a", measure="VEGA", vf=at("10:00"), batch_ts=at("10:00")), doc("b", measure="VEGA", vf=at("20:00"), batch_ts=at("20:00")),
            doc("late", measure="VEGA", vf=at("09:00"), batch_ts=at("21:00")), doc("c", measure="PV", vf=at("20:00"), batch_ts=at("20:00"))]
    frame(spark, made).write.parquet(f"{scratch}/risk_drops.parquet")
    job = lambda: loads.measure_rerun_load(spark, scratch, target)
    interrupted(monkeypatch, "overwrite_days", job)
    for _ in range(2):
        assert sorted((r.source_id, r.valid_to) for r in job().collect()) == [
            ("a", at("20:00")), ("b", OPEN), ("c", OPEN), ("late", at("10:00"))]


def history(spark, store, by):
    """Five days' versions, of which the cutoff at noon takes some, none or all."""
    made = [doc("a", vf=at("09:00")), doc("b", vf=at("11:00")), doc("c", vf=at("13:00")), doc("d", trade="T2", vf=at("09:00")),
            doc("e", day=20240111, vf=at("09:00"), vt=99991231), doc("f", day=None, vf=at("09:00"), vt=at("12:00")),
            doc("g", measure="PV", vf=at("09:00"), vt=at("10:00")), doc("h", day=20240112, vf=at("09:00"))]
    sinks.replace_collection(versioning.rebuild_history(batch(spark, *made)), store, by)


OLD = [("a", at("11:00")), ("e", 99991231), ("f", at("12:00")), ("g", at("10:00"))]
LIVE = [("b", at("13:00")), ("c", OPEN), ("d", OPEN), ("h", OPEN)]


@pytest.mark.parametrize("by", [sinks.BY_DAY, sinks.BY_DAY_AND_MEASURE])
@pytest.mark.parametrize("step,before", [(None, None), ("staged_overwrite_days", True), ("_replace", True), ("overwrite_days", True),
                                         ("overwrite_days", False), ("_empty", False), ("_replace", False), ("remove_own_folder", False)])
def test_archive_neither_loses_nor_doubles_documents(spark, scratch, monkeypatch, by, step, before):
    store, archive = f"{scratch}/store", f"{scratch}/archive"
    history(spark, store, by)
    move = lambda: loads.archive_superseded(spark, store, archive, at("12:00"))
    if step:
        interrupted(monkeypatch, step, move, before)
        both = rows(loads.read_archive(spark, store, archive)) + stored(spark, store)
        assert sorted(both) == sorted(OLD + LIVE)
    for _ in range(2):
        move()
        assert (rows(loads.read_archive(spark, store, archive)), stored(spark, store)) == (OLD, LIVE)
        assert len(sinks.children(spark, f"{archive}/_moves")) == 1


def test_archive_and_rerun_reports_match_their_sql(spark, medium, odd):
    for base in (medium, odd):
        assert_same(loads.history_archive_superseded(spark, base), base, loads.HISTORY_ARCHIVE_SUPERSEDED_SQL)
        assert_same(loads.measure_rerun_load(spark, base), base, loads.MEASURE_RERUN_LOAD_SQL)


def test_appended_documents_are_not_sorted_by_day(spark, scratch, monkeypatch):
    """Tasks keep the files of all their days open; else they would hold whole documents in memory to sort them."""
    opened, write = [], DataFrameWriter.parquet

    def parquet(writer, path, *args, **kwargs):
        opened.append(int(writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    days = [20240101 + i for i in range(31)] + [20240201 + i for i in range(29)]
    rows = frame(spark, [doc(str(day), day=day, vf=1) for day in days]).coalesce(1)
    sinks.bulk_append(rows, f"{scratch}/bulk")
    assert len(opened) == 1 and min(opened) >= len(days)
    assert sinks.read_history(spark, f"{scratch}/bulk").count() == len(days)
