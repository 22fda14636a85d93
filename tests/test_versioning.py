"""Versioning rules on hand-built documents, and laws checked on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import at, doc, frame
from riskloom.operators import versioning
from riskloom.operators.filters import filter_known_at
from riskloom.plans import loads
from riskloom.schema import OPEN, summary_columns
from riskloom.sources import sinks
from riskloom.sources.drops import conform
from riskloom.sources.tables import risk_drops

# Rows a..f arrive first, g and h later (all open); see each case below.
FIRST = [
    doc("a", vf=at("09:00"), scenario="UP"),
    doc("b", vf=at("09:00"), scenario="DOWN"),
    doc("c", measure="PV", vf=at("09:00")),
    doc("d", trade="T2", desc=None, vf=at("09:00")),
    doc("e", day=20240109, vf=at("09:00", 20240109)),
    doc("f", trade="T9", measure="PV", vf=at("09:00")),
]
SECOND = [
    doc("g", vf=at("12:00")),
    doc("h", trade="T2", desc=None, vf=at("12:00")),
]


def ends(df):
    return {r["riskSource"]["sourceIdentifier"]: r["validTo"] for r in df.collect()}


def ids(df):
    return sorted(r["riskSource"]["sourceIdentifier"] for r in df.collect())


@pytest.fixture()
def history(spark):
    return versioning.rebuild_history(frame(spark, FIRST + SECOND))


def test_rebuild_closes_whole_versions(history):
    got = ends(history)
    assert got["a"] == got["b"] == at("12:00")
    assert got["d"] == at("12:00")  # null description is a key value of its own
    assert got["c"] == got["e"] == got["f"] == got["g"] == got["h"] == OPEN


def test_snapshot_at_change_instant(spark, history):
    day = history.where(F.col("valuationDate") == 20240110)
    assert ids(filter_known_at(day, at("11:00"))) == ["a", "b", "c", "d", "f"]
    assert ids(filter_known_at(day, at("12:00"))) == ["c", "f", "g", "h"]


def test_snapshot_plan_equals_filtered_history(spark, history):
    docs = frame(spark, FIRST + SECOND)
    for t in (at("08:59"), at("09:00"), at("11:00"), at("12:00"), at("13:00")):
        want = sorted(map(tuple, filter_known_at(history, t).select("riskSource.sourceIdentifier", "validTo").collect()))
        got = sorted(map(tuple, versioning.snapshot_at(docs, t).select("riskSource.sourceIdentifier", "validTo").collect()))
        assert got == want, t


def test_current_versions_plan_equals_filtered_history(spark, history):
    docs = frame(spark, FIRST + SECOND)
    want = ids(history.where(F.col("validTo") == OPEN))
    assert ids(versioning.current_versions(docs)) == want == ["c", "e", "f", "g", "h"]


def test_late_row_through_rebuild_and_last_load_wins(spark):
    late = doc("i", vf=at("10:00"))
    rebuilt = ends(versioning.rebuild_history(frame(spark, FIRST + SECOND + [late])))
    assert rebuilt["a"] == rebuilt["b"] == at("10:00")
    assert rebuilt["i"] == at("12:00") and rebuilt["g"] == OPEN
    # The same late row loaded after g with expiry: last load wins.
    stored = versioning.rebuild_history(frame(spark, FIRST + SECOND))
    expired = ends(versioning.expire_superseded(stored, frame(spark, [late])))
    assert expired["g"] == at("10:00")


def test_replay_of_g_and_h_leaves_zero_length_versions(spark):
    stored = versioning.expire_superseded(frame(spark, FIRST), frame(spark, SECOND)).unionByName(frame(spark, SECOND))
    again = versioning.expire_superseded(stored, frame(spark, SECOND))
    rows = [(r["riskSource"]["sourceIdentifier"], r["validFrom"], r["validTo"]) for r in again.collect()]
    assert sorted(r for r in rows if r[0] == "g") == [("g", at("12:00"), at("12:00"))]


def test_expire_keeps_row_count_and_closed_rows(spark):
    stored = frame(spark, FIRST + [doc("z", vf=at("08:00"), vt=at("08:30")), doc("n", vf=at("08:00"), vt=None),
                                   doc("s", vf=at("08:00"), vt=99991231)])
    out = versioning.expire_superseded(stored, frame(spark, SECOND))
    got = ends(out)
    assert out.count() == stored.count()
    assert got["z"] == at("08:30") and got["n"] is None and got["s"] == 99991231
    assert got["a"] == at("12:00") and got["c"] == OPEN


def test_null_start_closes_nothing(spark):
    docs = frame(spark, [doc("p", vf=None), doc("q", vf=at("09:00")), doc("r", vf=None, vt=None)])
    got = ends(versioning.rebuild_history(docs))
    assert got == {"p": OPEN, "q": OPEN, "r": OPEN}


def test_rebuild_is_idempotent_and_order_free(spark, small):
    drops = risk_drops(spark, small)
    once = versioning.rebuild_history(drops)
    twice = versioning.rebuild_history(once)
    shuffled = versioning.rebuild_history(drops.orderBy(F.rand(7)))
    key = ["riskSource.sourceIdentifier", "validFrom", "validTo", "drop_day"]
    a, b, c = (sorted(map(tuple, d.select(*key).collect()), key=str) for d in (once, twice, shuffled))
    assert a == b == c
    assert once.count() == drops.count()


def test_snapshot_and_current_equal_history_on_odd_rows(spark, odd):
    drops = risk_drops(spark, odd)
    history = versioning.rebuild_history(drops)
    key = ["riskSource.sourceIdentifier", "validFrom", "validTo", "drop_day", "arrived_at"]
    for t in (20240305120000, 20240315200000, 20240501000000):
        want = sorted(map(tuple, filter_known_at(history, t).select(*key).collect()), key=str)
        got = sorted(map(tuple, versioning.snapshot_at(drops, t).select(*key).collect()), key=str)
        assert got == want
    want = sorted(map(tuple, history.where(F.col("validTo") == OPEN).select(*key).collect()), key=str)
    got = sorted(map(tuple, versioning.current_versions(drops).select(*key).collect()), key=str)
    assert got == want


def test_snapshot_shows_one_start_per_key(spark, odd):
    snap = versioning.snapshot_at(risk_drops(spark, odd), 20240315200000)
    per_key = snap.groupBy("riskSource.tradeId", "valuationDate", "valuationContext.description", "measure.name").agg(
        F.count_distinct("validFrom").alias("n")
    )
    assert per_key.where("n > 1").count() == 0


def test_replay_batches_equals_sequential_expiry(spark, small):
    drops = risk_drops(spark, small)
    days = sorted(r[0] for r in drops.select("drop_day").distinct().collect())[:8]
    subset = drops.where(F.col("drop_day").isin(days))
    stored = None
    for d in days:
        batch = subset.where(F.col("drop_day") == d)
        stored = batch if stored is None else versioning.expire_superseded(stored, batch).unionByName(batch)
    key = ["riskSource.sourceIdentifier", "validFrom", "validTo", "drop_day"]
    want = sorted(map(tuple, stored.select(*key).collect()), key=str)
    got = sorted(map(tuple, versioning.replay_batches(subset, "drop_day").select(*key).collect()), key=str)
    assert got == want


def test_stamp_validity(spark):
    out = versioning.stamp_validity(frame(spark, [doc("x", vf=None, vt=None), doc("y", vf=5, vt=99991231)]), 20240501000000)
    assert {(r["validFrom"], r["validTo"]) for r in out.collect()} == {(20240501000000, OPEN)}


def test_hot_key_is_spread_and_fully_closed(spark):
    # One made-up key holding thousands of open rows (one per scenario), then a new version.
    stored = frame(spark, [doc(f"s{i}", vf=at("09:00"), scenario=f"SC{i}") for i in range(3000)])
    out = versioning.expire_superseded(stored, frame(spark, [doc("new", vf=at("10:00"))]))
    assert out.count() == 3000
    assert out.where(F.col("validTo") != at("10:00")).count() == 0
    salts = stored.select(versioning.row_salt(stored).alias("b")).groupBy("b").count().collect()
    assert len(salts) == versioning.SALT_BUCKETS and max(r["count"] for r in salts) < 400


def shuffles(df):
    """The exchanges in a plan that has not run yet."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_history_to_be_stored_is_shuffled_once(spark):
    unclear = [doc("n", vf=None), doc("o", trade=None, vf=at("08:00")), doc("p", trade=None, vf=at("09:00")), doc("q", day=None, vf=1)]
    drops = conform(frame(spark, [*FIRST, *SECOND, *FIRST, *unclear]), extra=["drop_day"])
    stored = versioning.rebuild_arranged(drops)
    assert shuffles(stored) == 1 < shuffles(versioning.rebuild_history(drops))
    got, want = (df.select(*summary_columns()) for df in (stored, versioning.rebuild_history(drops)))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_few_keys_close_stored_versions_without_a_shuffle_of_the_store(spark):
    stored = frame(spark, [*FIRST, doc("nokey", trade=None, vf=at("08:00"))])
    batch = frame(spark, [*SECOND, doc("late", trade=None, vf=None)])
    closed = versioning.close_open_versions(stored, versioning.batch_start_per_key(batch))
    assert ends(closed) == ends(versioning.expire_superseded(stored, batch))


def test_large_batches_shuffle_only_what_they_close(spark, scratch, monkeypatch):
    monkeypatch.setattr(loads, "BROADCAST_KEY_LIMIT", 0)
    others = [doc(f"o{i}", trade=f"O{i}", vf=at("09:00")) for i in range(300)]
    sinks.replace_collection(frame(spark, [
        doc("open", vf=at("09:00")), doc("ended", vf=at("08:00"), vt=at("09:00")), doc("short", vf=at("08:00"), vt=20240110),
        doc("none", trade=None, vf=at("09:00")), doc("null end", vf=at("08:00"), vt=None), *others]), scratch)
    batch = frame(spark, [doc("n1", vf=at("11:00")), doc("n2", vf=at("10:00")), doc("n3", trade=None), doc("n4", trade="N", vf=1)])
    shuffled = []
    monkeypatch.setattr(versioning, "_arranged", lambda rows, arranged=versioning._arranged: shuffled.append(rows.count()) or arranged(rows))
    loads.versioned_load(spark, batch, scratch)
    got = {r[0]: r[1] for r in sinks.read_history(spark, scratch).select("riskSource.sourceIdentifier", "validTo").collect()}
    assert got == {
        "open": at("10:00"), "ended": at("09:00"), "short": 20240110, "none": None, "null end": None,
        "n1": OPEN, "n2": OPEN, "n3": OPEN, "n4": OPEN, **{f"o{i}": OPEN for i in range(300)}}
    assert shuffled == [6]
