"""Reports on how risk developed: through the day, against its trades, and from version to version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.validity import timestamp_to_instant
from riskloom.operators import aggregates as A
from riskloom.operators import versioning
from riskloom.operators.asof import in_force
from riskloom.plans.sql_common import HISTORY_CTE, OPEN_SQL
from riskloom.schema import KEY_NAMES, OPEN, VALID_FROM, VALID_TO, key_columns
from riskloom.sources.tables import risk_leaves, trade_index

#: Sums that documents join and leave again are exact in decimals; in doubles, rests of large values would remain.
EXACT = "decimal(38,12)"


def known_risk_timeline(spark: SparkSession, base: str) -> DataFrame:
    """How each day's known risk built up: documents and total of each measure from instant to instant.

    Every document is one event where it becomes known and one where it ends.  Events of one instant are added up
    first, and running totals over them give what was known from then on.  Totals are null without a value, and
    undefined while a document with an undefined or infinite value is known.
    """
    known = versioning.rebuild_history(risk_leaves(spark, base, points=["measureValue"]))
    known = known.where(F.col("valuationDate").isNotNull() & (F.col(VALID_FROM) < F.col(VALID_TO)))
    value = A.document_point_total()
    exact = F.when(F.abs(value) < 1e25, value).cast(EXACT)
    facts = known.select(
        F.col("valuationDate").alias("valuation_date"), F.col("measure.name").alias("measure_name"), VALID_FROM, VALID_TO,
        F.lit(1).alias("documents"), value.isNotNull().cast("int").alias("valued"), exact.alias("value"),
        (value.isNotNull() & exact.isNull()).cast("int").alias("undefined"))
    amounts = ["documents", "valued", "value", "undefined"]
    events = facts.select("valuation_date", "measure_name", F.inline(F.array(
        F.struct(F.col(VALID_FROM).alias("known_from"), *amounts),
        F.struct(F.col(VALID_TO).alias("known_from"), *[(-F.col(c)).cast(facts.schema[c].dataType).alias(c) for c in amounts]))))
    steps = events.where(F.col("known_from") < OPEN).groupBy("valuation_date", "measure_name", "known_from").agg(
        *[F.sum(c).alias(c) for c in amounts])
    order = Window.partitionBy("valuation_date", "measure_name").orderBy("known_from")
    running = {c: F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) for c in amounts}
    total = F.when(running["undefined"] > 0, F.lit(float("nan"))).when(running["valued"] > 0, running["value"].cast("double"))
    return steps.select(
        "valuation_date", "measure_name", "known_from", F.lead("known_from", 1, OPEN).over(order).alias("known_to"),
        running["documents"].alias("n_documents"), total.alias("total_value"))


_VALUE_SQL = ("list_sum(list_filter(list_transform(axisDetails.axisPoints, lambda p: p.measureValue), "
              "lambda v: v IS NOT NULL))")

KNOWN_RISK_TIMELINE_SQL = f"""
WITH {HISTORY_CTE},
r AS (SELECT valuationDate AS d, measure.name AS m, validFrom AS f, h_valid_to AS t, {_VALUE_SQL} AS v
      FROM h WHERE valuationDate IS NOT NULL AND validFrom < h_valid_to),
k AS (SELECT d, m, f AS k FROM r UNION SELECT d, m, t FROM r WHERE t < {OPEN_SQL})
SELECT k.d AS valuation_date, k.m AS measure_name, k.k AS known_from,
       lead(k.k, 1, {OPEN_SQL}) OVER (PARTITION BY k.d, k.m ORDER BY k.k) AS known_to,
       count(r.f) AS n_documents, CAST(sum(r.v) AS DOUBLE) AS total_value
FROM k LEFT JOIN r ON r.d = k.d AND r.m IS NOT DISTINCT FROM k.m AND r.f <= k.k AND r.t > k.k
GROUP BY k.d, k.m, k.k"""


def stale_trade_risk(spark: SparkSession, base: str) -> DataFrame:
    """Current risk that was computed on another version of its trade than the one in force when it was published.

    Documents are counted by version first, so the lookup sees each trade and instant once.
    """
    risk = versioning.current_versions(risk_leaves(spark, base, ["riskSource.tradeVersion"]))
    used = risk.where("riskSource.tradeId is not null").groupBy(
        *key_columns(), F.col(VALID_FROM).alias("valid_from"), F.col("riskSource.tradeVersion").alias("used_version")
    ).agg(F.count(F.lit(1)).alias("n_documents"))
    trades = trade_index(spark, base).select(
        F.col("index.tradeId").alias("key"),
        timestamp_to_instant(F.to_utc_timestamp("updatedAt", F.current_timezone())).alias("at"),
        F.col("tradeVersion").alias("version"))
    known = in_force(used.select(F.col("trade_id").alias("key"), F.col("valid_from").alias("at")), trades)
    joined = used.join(known, (used["trade_id"] == known["key"]) & (used["valid_from"] == known["at"]), "left")
    return joined.withColumn("version_in_force", F.col("found.version")).where(
        ~F.col("used_version").eqNullSafe(F.col("version_in_force").cast("string"))
    ).select(*KEY_NAMES, "valid_from", "used_version", "version_in_force", "n_documents")


STALE_TRADE_RISK_SQL = f"""
WITH {HISTORY_CTE},
u AS (
  SELECT riskSource.tradeId AS trade_id, valuationDate AS valuation_date, valuationContext.description AS description,
         measure.name AS measure_name, validFrom AS valid_from, riskSource.tradeVersion AS used_version,
         count(*) AS n_documents
  FROM h WHERE h_valid_to = {OPEN_SQL} AND riskSource.tradeId IS NOT NULL GROUP BY ALL
),
f AS (
  SELECT u.* EXCLUDE (n_documents), (
      SELECT t.tradeVersion FROM trade_index t
      WHERE t."index".tradeId = u.trade_id AND CAST(strftime(t.updatedAt, '%Y%m%d%H%M%S') AS BIGINT) <= u.valid_from
      ORDER BY date_trunc('second', t.updatedAt) DESC, t.tradeVersion DESC NULLS LAST LIMIT 1) AS version_in_force, n_documents
  FROM u
)
SELECT * FROM f WHERE used_version IS DISTINCT FROM CAST(version_in_force AS VARCHAR)"""


def scenarios_lost_on_republish(spark: SparkSession, base: str) -> DataFrame:
    """Scenarios that a version lacks although the version before it had them, and when they came back.

    A new version replaces the whole old one, so a scenario left out of it is no longer known.  Risk without a
    scenario is the base case.
    """
    risk = risk_leaves(spark, base).where(F.col(VALID_FROM).isNotNull())
    held = risk.select(*key_columns(), F.col(VALID_FROM).alias("valid_from"),
                       F.coalesce("scenario.name", F.lit("BASE")).alias("scenario_name")).distinct()
    again = F.lead("valid_from").over(Window.partitionBy(*KEY_NAMES, "scenario_name").orderBy("valid_from"))
    held = held.withColumn("restored_from", again)
    versions = versioning.next_version_starts(risk).where("next_valid_from is not null")
    same = [held[c].eqNullSafe(versions[c]) for c in (*KEY_NAMES, "valid_from")]
    lost = F.coalesce(F.col("restored_from") > F.col("next_valid_from"), F.lit(True))
    return held.join(versions, same).where(lost).select(
        *[held[c] for c in KEY_NAMES], F.col("next_valid_from").alias("valid_from"), "scenario_name",
        held["valid_from"].alias("previous_valid_from"), "restored_from")


SCENARIOS_LOST_ON_REPUBLISH_SQL = """
WITH s AS (
  SELECT DISTINCT struct_pack(t := riskSource.tradeId, d := valuationDate, c := valuationContext.description, m := measure.name) AS k,
         validFrom AS f, coalesce(scenario.name, 'BASE') AS n
  FROM risk_drops WHERE validFrom IS NOT NULL
),
v AS (SELECT k, f, lag(f) OVER (PARTITION BY k ORDER BY f) AS p FROM (SELECT DISTINCT k, f FROM s))
SELECT v.k.t AS trade_id, v.k.d AS valuation_date, v.k.c AS description, v.k.m AS measure_name, v.f AS valid_from,
       o.n AS scenario_name, v.p AS previous_valid_from,
       (SELECT min(x.f) FROM s x WHERE x.k = v.k AND x.n = o.n AND x.f > v.f) AS restored_from
FROM v JOIN s o ON o.k = v.k AND o.f = v.p
WHERE NOT EXISTS (SELECT 1 FROM s x WHERE x.k = v.k AND x.f = v.f AND x.n = o.n)"""
