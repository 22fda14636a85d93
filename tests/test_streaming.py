"""Streaming loads survive stops, restarts, retried micro-batches and late files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.operators import versioning
from riskloom.sources import sinks
from riskloom.sources.tables import risk_drops
from riskloom.streaming import loads as S
from riskloom.streaming.monitors import arrival_lag, arrival_lag_stream

KEY = ["riskSource.sourceIdentifier", "validFrom", "validTo", "drop_day"]


def rows(df, cols=KEY):
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


def land(df, landing, parts, order="arrived_at"):
    """Write ``df`` as ``parts`` files, one after another, by drop-day groups."""
    days = sorted(r[0] for r in df.select("drop_day").distinct().collect())
    size = -(-len(days) // parts)
    groups = [days[i:i + size] for i in range(0, len(days), size)]
    return [df.where(F.col("drop_day").isin(g)) for g in groups]


def write(chunks, landing, order="arrived_at"):
    for c in chunks:
        c.coalesce(1).sortWithinPartitions(order).write.mode("append").parquet(landing)


def test_append_stream_restart_and_retry(spark, scratch, small):
    drops = risk_drops(spark, small)
    landing, target, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    chunks = land(drops, landing, 4)
    write(chunks[:2], landing)
    S.incremental_load(spark, landing, target, ckpt, available_now=True, max_files_per_trigger=1).awaitTermination()
    write(chunks[2:], landing)
    S.incremental_load(spark, landing, target, ckpt, available_now=True, max_files_per_trigger=1).awaitTermination()
    # A retried micro-batch rewrites only its own rows.
    S.AppendLoader(target, ckpt)(chunks[0], 0)
    assert rows(sinks.read_history(spark, target)) == rows(drops)


def test_versioned_stream_equals_rebuild_under_late_files(spark, scratch, small):
    drops = risk_drops(spark, small)
    landing, target, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    chunks = land(drops, landing, 4)[::-1]  # newest files land first: everything older is late
    write(chunks[:2], landing)
    S.incremental_load(spark, landing, target, ckpt, versioned=True, available_now=True,
                       max_files_per_trigger=1).awaitTermination()
    write(chunks[2:], landing)
    S.incremental_load(spark, landing, target, ckpt, versioned=True, available_now=True,
                       max_files_per_trigger=1).awaitTermination()
    want = rows(versioning.rebuild_history(drops))
    assert rows(sinks.read_history(spark, target)) == want
    # Retrying an already committed micro-batch changes nothing.
    loader = S.VersionedLoader(target, ckpt)
    loader.merge(spark, chunks[0], 0)
    assert rows(sinks.read_history(spark, target)) == want


def test_scenario_totals_stream(spark, scratch, small):
    drops = risk_drops(spark, small)
    landing, ckpt = f"{scratch}/in", f"{scratch}/ckpt"
    write(land(drops, landing, 3), landing)
    S.scenario_totals_stream(spark, landing, f"{scratch}/h", f"{scratch}/t", ckpt, available_now=True,
                             max_files_per_trigger=1).awaitTermination()
    got = S.read_scenario_totals(spark, f"{scratch}/t")
    from riskloom.operators.aggregates import document_point_total
    current = versioning.current_versions(drops)
    want = current.groupBy(
        F.col("valuationDate").alias("valuation_date"), F.col("scenario.name").alias("scenario_name"),
        F.col("measure.name").alias("measure_name"),
    ).agg(F.count(F.lit(1)).alias("n_documents"), F.sum(document_point_total()).alias("total_value"))
    cols = ["valuation_date", "scenario_name", "measure_name", "n_documents"]
    assert rows(got, cols) == rows(want, cols)
    t_got = {tuple(r[:3]): r[3] for r in got.select(*cols[:3], "total_value").collect()}
    t_want = {tuple(r[:3]): r[3] for r in want.select(*cols[:3], "total_value").collect()}
    assert t_got.keys() == t_want.keys()
    assert t_got == pytest.approx(t_want)


def test_arrival_lag_stream_matches_batch(spark, scratch, small):
    drops = risk_drops(spark, small)
    landing, target, ckpt = f"{scratch}/in", f"{scratch}/lag", f"{scratch}/ckpt"
    chunks = land(drops, landing, 3)
    write(chunks[:2], landing)
    arrival_lag_stream(spark, landing, target, ckpt, available_now=True, max_files_per_trigger=1).awaitTermination()
    write(chunks[2:], landing)
    arrival_lag_stream(spark, landing, target, ckpt, available_now=True, max_files_per_trigger=1).awaitTermination()
    cols = ["hour_start", "n_documents", "n_late"]
    assert rows(spark.read.parquet(target), cols) == rows(arrival_lag(drops), cols)
