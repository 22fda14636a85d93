"""Physical plans: filters reach the scan, nested payloads are pruned, no Python or cross products."""

from __future__ import annotations

import re

import pytest

from riskloom.plans import  sensitivities
from riskloom.sources import sinks


def plan_of(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def risk_schemas(plan: str) -> list[str]:
    return [s for s in re.findall(r"ReadSchema: (struct<[^\n]*)", plan) if "riskSource" in s]


def test_grid_reports_read_only_used_point_fields(spark, small):
    schemas = risk_schemas(plan_of(spark, sensitivities.sum_by_curve_tenor(spark, small)))
    assert schemas and all("zAxisPoint" not in s and "yAxisPoint" not in s for s in schemas)


def test_stored_history_is_partition_pruned(spark, scratch, small):
    from riskloom.operators import versioning
    from riskloom.sources.tables import risk_drops

    target = f"{scratch}/history"
    sinks.replace_collection(versioning.rebuild_history(risk_drops(spark, small)), target)
    day = sinks.read_history(spark, target).where("valuationDate = 20240315")
    plan = plan_of(spark, day)
    assert re.search(r"PartitionFilters: \[[^\n]*valuationDate[^\n]*20240315", plan)


def test_id_semi_join_broadcasts_only_under_the_limit(spark, small):
    from riskloom.operators import joins
    from riskloom.sources.tables import risk_drops, trade_id_lists

    ids = trade_id_lists(spark, small)
    small_plan = plan_of(spark, joins.restrict_to_trades(risk_drops(spark, small), ids, "tradeId"))
    assert "BroadcastHashJoin" in small_plan and "LeftSemi" in small_plan
    # Over the limit nothing is hinted; the session's own size threshold is disabled here to see the fallback.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big_plan = plan_of(spark, joins.restrict_to_trades(risk_drops(spark, small), ids, "tradeId", broadcast_limit=1))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in big_plan


def test_bucketed_lookup_does_not_shuffle_the_stored_side(spark, scratch, small):
    from riskloom.plans import loads

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = loads.bucketed_trade_lookup(spark, small, path=f"{scratch}/b", table="bucketed_lookup_test",
                                         broadcast_limit=0)
        lines = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple").splitlines()
        assert df.count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE IF EXISTS bucketed_lookup_test")
    join = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line and "LeftSemi" in line)
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "bucketed_lookup_test" in line)
    assert join < scan and "Bucketed: true" in lines[scan]
    assert not any("Exchange" in line for line in lines[join + 1:scan])
