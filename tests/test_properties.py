"""Randomised laws of versioning on small generated documents (made up by Hypothesis)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import doc, frame
from riskloom.operators import filters, versioning
from riskloom.operators.filters import filter_known_at
from riskloom.schema import OPEN

STARTS = st.one_of(st.none(), st.integers(min_value=1, max_value=6).map(lambda h: 20240110000000 + h * 10000))
ENDS = st.one_of(st.none(), st.just(OPEN), st.just(99991231), st.integers(1, 7).map(lambda h: 20240110000000 + h * 10000))
DOC = st.tuples(st.sampled_from(["T1", "T2", None]), st.sampled_from(["EOD", None]), STARTS, ENDS,
                st.sampled_from([1, 2, 3]))

COLS = ["riskSource.sourceIdentifier", "validFrom", "validTo"]


def build(spark, rows):
    return frame(spark, [doc(f"s{i}", trade=t, desc=d, vf=vf, vt=vt, drop_day=b) for i, (t, d, vf, vt, b) in enumerate(rows)])


def rows_of(df):
    return sorted(map(tuple, df.select(*COLS).collect()), key=str)


def brute_history(rows):
    out = []
    for i, (t, d, vf, vt, _) in enumerate(rows):
        later = [r[2] for r in rows if (r[0], r[1]) == (t, d) and r[2] is not None and vf is not None and r[2] > vf]
        out.append((f"s{i}", vf, min(x for x in [vt, OPEN, *later] if x is not None)))
    return sorted(out, key=str)


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(DOC, min_size=1, max_size=12))
def test_rebuild_matches_definition_and_snapshots(spark, rows):
    docs = build(spark, rows)
    history = versioning.rebuild_history(docs)
    assert rows_of(history) == brute_history(rows)
    t = 20240110030000
    assert rows_of(versioning.snapshot_at(docs, t)) == rows_of(filter_known_at(history, t))
    assert rows_of(versioning.current_versions(docs)) == rows_of(history.where(F.col("validTo") == OPEN))
    assert rows_of(versioning.rebuild_history(history)) == rows_of(history)
    for fb, ta in ((t, t), (t + 10000, t), (20240110020000, 20240110050000), (t, 20240110010000)):
        want = history.where((F.col("validFrom") < fb) & (F.col("validTo") > ta))
        assert rows_of(versioning.valid_across(docs, fb, ta)) == rows_of(want)
    for start in (20240110020000, t):
        published = filters.versions_started_at(docs, 20240110, start)
        assert rows_of(published) == rows_of(filters.filter_started_at(history, start))


@SETTINGS
@given(st.lists(DOC, min_size=1, max_size=12))
def test_replay_equals_batch_by_batch_loading(spark, rows):
    docs = build(spark, rows)
    stored = None
    for b in sorted({r[4] for r in rows}):
        batch = docs.where(F.col("drop_day") == b)
        stored = batch if stored is None else versioning.expire_superseded(stored, batch).unionByName(batch)
    assert rows_of(versioning.replay_batches(docs, "drop_day")) == rows_of(stored)
