"""Sensitivity reports: totals by curve, tenor, scenario and description.

Snapshots are taken on one business day before any grid is exploded, and
grids are exploded only where a report groups by a point attribute.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.validity import known_at
from riskloom.operators import aggregates as A
from riskloom.operators import anomalies, filters, versioning
from riskloom.plans import defaults as D
from riskloom.plans.sql_common import HISTORY_CTE
from riskloom.schema import DESCRIPTION, TRADE_ID
from riskloom.sources.tables import risk_leaves

_CURVE_SQL = (
    "CASE WHEN riskFactor1.curveName IS NULL THEN NULL ELSE "
    "CAST(to_json(map_from_entries(list_sort(map_entries(riskFactor1.curveName)))) AS VARCHAR) END"
)


CURVE = "riskFactor1.curveName"
TENOR_POINTS = ("xAxisPoints.label", "measureValue")


def _day_snapshot(spark: SparkSession, base: str, day: int, at: int, extra=(), points=()) -> DataFrame:
    risk = risk_leaves(spark, base, extra, points)
    return versioning.snapshot_at(filters.filter_valuation_date(risk, day), at)


def sum_by_curve_tenor(spark: SparkSession, base: str) -> DataFrame:
    """Current sensitivities per curve, measure and tenor, over all business days."""
    return A.sum_by_curve_tenor(versioning.current_versions(risk_leaves(spark, base, [CURVE], TENOR_POINTS)))


def _curve_tenor_sql(where: str) -> str:
    return f"""
WITH {HISTORY_CTE},
p AS (
  SELECT {_CURVE_SQL} AS curve, measure.name AS measure_name,
         unnest(axisDetails.axisPoints) AS pt
  FROM h WHERE {where}
)
SELECT curve, measure_name, pt.xAxisPoints.label AS tenor,
       CAST(sum(pt.measureValue) AS DOUBLE) AS total_value,
       count(pt.measureValue) AS n_points
FROM p WHERE pt IS NOT NULL
GROUP BY 1, 2, 3"""


SUM_BY_CURVE_TENOR_SQL = _curve_tenor_sql("h_valid_to = 99991231235959")


def snapshot_curve_tenor_totals(spark: SparkSession, base: str, day: int = D.DAY, at: int = D.AT) -> DataFrame:
    """One day's sensitivities as known at ``at`` per curve, measure and tenor."""
    return A.sum_by_curve_tenor(_day_snapshot(spark, base, day, at, [CURVE], TENOR_POINTS))


SNAPSHOT_CURVE_TENOR_TOTALS_SQL = _curve_tenor_sql(
    "valuationDate = 20240315 AND validFrom <= 20240315200000 AND h_valid_to > 20240315200000"
)


def scenario_day_report(spark: SparkSession, base: str, day: int = D.DAY, at: int = D.AT) -> DataFrame:
    """Per scenario and measure: documents, valued points and total, for one day as known at ``at``."""
    return A.group_by_scenario(_day_snapshot(spark, base, day, at, points=["measureValue"]))


_DOC_VALUES = (
    "list_filter(list_transform(axisDetails.axisPoints, lambda p: p.measureValue), "
    "lambda v: v IS NOT NULL)"
)

SCENARIO_DAY_REPORT_SQL = f"""
WITH {HISTORY_CTE}
SELECT scenario.name AS scenario_name, measure.name AS measure_name, count(*) AS n_documents,
       CAST(sum(coalesce(len({_DOC_VALUES}), 0)) AS BIGINT) AS n_points,
       CAST(sum(list_sum({_DOC_VALUES})) AS DOUBLE) AS total_value
FROM h
WHERE valuationDate = 20240315 AND validFrom <= 20240315200000 AND h_valid_to > 20240315200000
GROUP BY 1, 2"""


def flatten_sensitivity_grid(spark: SparkSession, base: str, day: int = D.DAY, at: int = D.AT) -> DataFrame:
    """One row per grid point of each document known at ``at`` on ``day``."""
    snap = _day_snapshot(spark, base, day, at, points=["xAxisPoints.label", "yAxisPoint.label", "measureValue"])
    points = A.explode_points(
        snap,
        F.col("riskSource.sourceIdentifier").alias("source_id"),
        F.col(TRADE_ID).alias("trade_id"),
        F.col("measure.name").alias("measure_name"),
        F.col("scenario.name").alias("scenario_name"),
    )
    return points.select(
        "source_id",
        "trade_id",
        "measure_name",
        "scenario_name",
        F.col("point_index").cast("int").alias("point_index"),
        F.col("point.xAxisPoints.label").alias("x_label"),
        F.col("point.yAxisPoint.label").alias("y_label"),
        F.col("point.measureValue").alias("measure_value"),
    )


FLATTEN_SENSITIVITY_GRID_SQL = f"""
WITH {HISTORY_CTE},
s AS (
  SELECT riskSource.sourceIdentifier AS source_id, riskSource.tradeId AS trade_id,
         measure.name AS measure_name, scenario.name AS scenario_name,
         axisDetails.axisPoints AS pts
  FROM h
  WHERE valuationDate = 20240315 AND validFrom <= 20240315200000 AND h_valid_to > 20240315200000
)
SELECT source_id, trade_id, measure_name, scenario_name,
       CAST(i - 1 AS INTEGER) AS point_index,
       pts[i].xAxisPoints.label AS x_label, pts[i].yAxisPoint.label AS y_label,
       pts[i].measureValue AS measure_value
FROM s, range(1, len(pts) + 1) r(i)
WHERE pts IS NOT NULL"""


def eod_intraday_reconciliation(spark: SparkSession, base: str, day: int = D.DAY,
                                at: int = D.END_OF_DAY) -> DataFrame:
    """Per trade and measure, end-of-day against intraday totals as known at ``at``.

    Descriptions match exactly; the description is a key column, so the two
    runs are selected before the snapshot is taken.
    """
    day_risk = filters.filter_valuation_date(risk_leaves(spark, base, points=["measureValue"]), day).where(
        F.col(DESCRIPTION).isin("EOD", "INTRADAY")
    )
    snap = versioning.snapshot_at(day_risk, at)
    total = A.document_point_total()
    out = snap.groupBy(F.col(TRADE_ID).alias("trade_id"), F.col("measure.name").alias("measure_name")).agg(
        F.sum(F.when(F.col(DESCRIPTION) == "EOD", total)).alias("eod_value"),
        F.sum(F.when(F.col(DESCRIPTION) == "INTRADAY", total)).alias("intraday_value"),
    )
    return out.withColumn("difference", F.col("eod_value") - F.col("intraday_value"))


EOD_INTRADAY_RECONCILIATION_SQL = f"""
WITH {HISTORY_CTE}
SELECT riskSource.tradeId AS trade_id, measure.name AS measure_name,
       CAST(sum(list_sum({_DOC_VALUES})) FILTER (WHERE valuationContext.description = 'EOD') AS DOUBLE) AS eod_value,
       CAST(sum(list_sum({_DOC_VALUES})) FILTER (WHERE valuationContext.description = 'INTRADAY') AS DOUBLE)
         AS intraday_value,
       eod_value - intraday_value AS difference
FROM h
WHERE valuationDate = 20240315 AND validFrom <= 20240315235959 AND h_valid_to > 20240315235959
  AND valuationContext.description IN ('EOD', 'INTRADAY')
GROUP BY 1, 2"""


def _known_at_either(day_risk: DataFrame, t1: int, t2: int) -> DataFrame:
    """Versioned documents known at ``t1`` or ``t2``, with a flag for each instant."""
    flagged = versioning.rebuild_history(day_risk).withColumns({
        "_in1": F.coalesce(known_at(t1), F.lit(False)), "_in2": F.coalesce(known_at(t2), F.lit(False))})
    return flagged.where(F.col("_in1") | F.col("_in2"))


def measure_value_changes(spark: SparkSession, base: str, day: int = D.DAY, t1: int = D.T1,
                          t2: int = D.T2) -> DataFrame:
    """Per key, scenario and tenor, how one day's known sensitivity moved from ``t1`` to ``t2``.

    The day is versioned once and each document marked as known at either
    instant; one aggregation totals both sides.  A group that holds the same
    values at both instants is dropped, even if adding them in another order
    gave another last digit.
    """
    day_risk = filters.filter_valuation_date(risk_leaves(spark, base, points=TENOR_POINTS), day)
    points = A.explode_points(
        _known_at_either(day_risk, t1, t2),
        F.col(TRADE_ID).alias("trade_id"),
        F.col(DESCRIPTION).alias("description"),
        F.col("measure.name").alias("measure_name"),
        F.col("scenario.name").alias("scenario_name"),
        "_in1",
        "_in2",
    ).where(F.col("point").isNotNull())
    value = F.col("point.measureValue")
    out = points.groupBy(
        "trade_id", "description", "measure_name", "scenario_name", F.col("point.xAxisPoints.label").alias("tenor")
    ).agg(
        F.sum(F.when(F.col("_in1"), value)).alias("value_t1"),
        F.sum(F.when(F.col("_in2"), value)).alias("value_t2"),
        (A.fingerprint(F.when(F.col("_in1"), value)) == A.fingerprint(F.when(F.col("_in2"), value))).alias("_same"),
    )
    changed = ~F.col("_same") & ~F.col("value_t1").eqNullSafe(F.col("value_t2"))
    return out.where(changed).drop("_same").withColumn("change", F.col("value_t2") - F.col("value_t1"))


MEASURE_VALUE_CHANGES_SQL = f"""
WITH {HISTORY_CTE},
p AS (
  SELECT riskSource.tradeId AS trade_id, valuationContext.description AS description,
         measure.name AS measure_name, scenario.name AS scenario_name,
         validFrom <= 20240315090000 AND h_valid_to > 20240315090000 AS in1,
         validFrom <= 20240315210000 AND h_valid_to > 20240315210000 AS in2,
         unnest(axisDetails.axisPoints) AS pt
  FROM h WHERE valuationDate = 20240315
),
g AS (
  SELECT trade_id, description, measure_name, scenario_name, pt.xAxisPoints.label AS tenor,
         list_sum(list_sort(list(pt.measureValue) FILTER (WHERE in1 AND pt.measureValue IS NOT NULL))) AS value_t1,
         list_sum(list_sort(list(pt.measureValue) FILTER (WHERE in2 AND pt.measureValue IS NOT NULL))) AS value_t2
  FROM p WHERE pt IS NOT NULL AND (in1 OR in2)
  GROUP BY 1, 2, 3, 4, 5
)
SELECT *, value_t2 - value_t1 AS change FROM g WHERE value_t1 IS DISTINCT FROM value_t2"""


def snapshot_changes(spark: SparkSession, base: str, day: int = D.DAY, t1: int = D.T1,
                     t2: int = D.T2) -> DataFrame:
    """Documents (source id and start) that entered or left the day's known picture."""
    known = _known_at_either(filters.filter_valuation_date(risk_leaves(spark, base), day), t1, t2)
    sides = known.groupBy(
        F.col("riskSource.sourceIdentifier").alias("source_id"), F.col("validFrom").alias("valid_from")
    ).agg(F.max("_in1").alias("_in1"), F.max("_in2").alias("_in2"))
    return sides.where(F.col("_in1") != F.col("_in2")).select(
        "source_id", "valid_from", F.when(F.col("_in1"), "removed").otherwise("added").alias("change")
    )


SNAPSHOT_CHANGES_SQL = f"""
WITH {HISTORY_CTE},
s AS (
  SELECT riskSource.sourceIdentifier AS source_id, validFrom AS valid_from,
         bool_or(validFrom <= 20240315090000 AND h_valid_to > 20240315090000) AS in1,
         bool_or(validFrom <= 20240315210000 AND h_valid_to > 20240315210000) AS in2
  FROM h WHERE valuationDate = 20240315
  GROUP BY 1, 2
)
SELECT source_id, valid_from, CASE WHEN in1 THEN 'removed' ELSE 'added' END AS change
FROM s WHERE in1 <> in2"""


def known_at_all_days(spark: SparkSession, base: str, at: int = D.ALL_DAYS_AT) -> DataFrame:
    """Documents and keys known at one instant, per business day and measure."""
    snap = versioning.snapshot_at(risk_leaves(spark, base), at)
    return snap.groupBy(F.col("valuationDate").alias("valuation_date"), F.col("measure.name").alias("measure_name")).agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.count_distinct(F.struct(F.col(TRADE_ID), F.col(DESCRIPTION))).alias("n_keys"),
    )


KNOWN_AT_ALL_DAYS_SQL = f"""
WITH {HISTORY_CTE}
SELECT valuationDate AS valuation_date, measure.name AS measure_name, count(*) AS n_documents,
       count(DISTINCT struct_pack(t := riskSource.tradeId, c := valuationContext.description)) AS n_keys
FROM h WHERE validFrom <= 20240320120000 AND h_valid_to > 20240320120000
GROUP BY 1, 2"""


def measure_value_anomaly_flags(spark: SparkSession, base: str) -> DataFrame:
    """Day-over-day moves of each trade's end-of-day sensitivities that break its usual pattern."""
    return anomalies.flag_day_over_day_anomalies(risk_leaves(spark, base, points=["measureValue"]))


def rebucket_curve_risk(spark: SparkSession, base: str, pillars: Sequence[int] = D.PILLARS) -> DataFrame:
    """Current curve sensitivities restated on a few standard tenors, by day, curve and measure.

    A point between two pillars is split in proportion to its distance from each; one outside of them, or on
    one, goes wholly to the nearest.  Points whose tenor is no number of years keep a null pillar, so that a
    group's pillars add up to its total.
    """
    risk = risk_leaves(spark, base, extra=("riskFactor1.curveId",), points=("xAxisPoints.value", "measureValue"))
    points = versioning.current_versions(risk).select(
        F.col("valuationDate").alias("valuation_date"), F.col("riskFactor1.curveId").alias("curve_id"),
        F.col("measure.name").alias("measure_name"), F.explode(A.valued_points()).alias("p"),
    )
    points = points.withColumn("x", A.number(F.col("p.xAxisPoints.value"))).withColumn("v", F.col("p.measureValue"))
    x, v = F.col("x"), F.col("v")

    def share(pillar: int | None, value: Column) -> Column:
        return F.struct(F.lit(pillar).cast("int").alias("pillar_years"), value.alias("value"))

    shares = F.when(x.isNull(), F.array(share(None, v))).when(x <= pillars[0], F.array(share(pillars[0], v)))
    for a, b in pairwise(pillars):
        near = v * (b - x) / (b - a)
        shares = shares.when(x == b, F.array(share(b, v))).when(x < b, F.array(share(a, near), share(b, v - near)))
    shares = shares.otherwise(F.array(share(pillars[-1], v)))
    return (
        points.select("valuation_date", "curve_id", "measure_name", F.inline(shares))
        .groupBy("valuation_date", "curve_id", "measure_name", "pillar_years").agg(F.sum("value").alias("total_value"))
    )


REBUCKET_CURVE_RISK_SQL = f"""
WITH {HISTORY_CTE},
p AS (
  SELECT valuationDate AS valuation_date, riskFactor1.curveId AS curve_id, measure.name AS measure_name,
         unnest(axisDetails.axisPoints) AS p
  FROM h WHERE h_valid_to = 99991231235959
),
q AS (
  SELECT * EXCLUDE (p), p.measureValue AS v, greatest(1, least(30, TRY_CAST(p.xAxisPoints.value AS DOUBLE))) AS x,
         TRY_CAST(p.xAxisPoints.value AS DOUBLE) IS NULL AS unknown
  FROM p WHERE p.measureValue IS NOT NULL
),
w AS (
  SELECT q.*, t.pillar AS pillar_years,
         CASE WHEN x = t.pillar THEN 1 WHEN x > t.below AND x < t.pillar THEN (x - t.below) / (t.pillar - t.below)
              WHEN x > t.pillar AND x < t.above THEN (t.above - x) / (t.above - t.pillar) END AS share
  FROM q, (VALUES (1, NULL, 5), (5, 1, 10), (10, 5, 30), (30, 10, NULL)) t(pillar, below, above) WHERE NOT unknown
  UNION ALL SELECT q.*, NULL, 1 FROM q WHERE unknown
)
SELECT valuation_date, curve_id, measure_name, pillar_years, CAST(sum(v * share) AS DOUBLE) AS total_value
FROM w WHERE share IS NOT NULL GROUP BY 1, 2, 3, 4"""
