"""Jobs over raw JSON drop lines: parsing, quarantine, and merging into history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import versioning
from riskloom.plans.loads import versioned_load
from riskloom.plans.sql_common import HISTORY_CTE, OPEN_SQL
from riskloom.schema import DROP_DAY, TRADE_ID, VALUATION_DATE
from riskloom.session import work_path
from riskloom.sources import sinks
from riskloom.sources.drops import conform
from riskloom.sources.raw import LINE_META, parse_lines, triage
from riskloom.sources.tables import raw_lines, risk_drops


def parse_raw_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every raw line conformed to the record schema, with its key fields and grid size."""
    parsed = parse_lines(raw_lines(spark, base))
    points = F.col("axisDetails.axisPoints")
    return parsed.select(
        "line_id",
        F.col(TRADE_ID).alias("trade_id"),
        F.col(VALUATION_DATE).alias("valuation_date"),
        F.col("measure.name").alias("measure_name"),
        F.col("validFrom").alias("valid_from"),
        F.col("validTo").alias("valid_to"),
        F.when(points.isNotNull(), F.size(points)).cast("int").alias("n_points"),
    )


# Equivalent SQL: DuckDB's JSON functions with explicit type checks
# standing in for schema-driven parsing (wrong JSON types give null).
_RAW_CTE = """
q AS (
  SELECT line_id, CASE WHEN json_valid(line) THEN line END AS vj FROM raw_lines
),
p AS (
  SELECT line_id, coalesce(json_type(vj) = 'OBJECT', false) AS ok,
         CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS line
  FROM q
),
v AS (
  SELECT line_id, ok,
    CASE WHEN ok AND json_type(line, '$.riskSource.tradeId') = 'VARCHAR'
         THEN json_extract_string(line, '$.riskSource.tradeId') END AS trade_id,
    CASE WHEN ok AND json_type(line, '$.valuationDate') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(line, '$.valuationDate') AS INTEGER) END AS valuation_date,
    CASE WHEN ok AND json_type(line, '$.measure.name') = 'VARCHAR'
         THEN json_extract_string(line, '$.measure.name') END AS measure_name,
    CASE WHEN ok AND json_type(line, '$.validFrom') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(line, '$.validFrom') AS BIGINT) END AS valid_from,
    CASE WHEN ok AND json_type(line, '$.validTo') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(line, '$.validTo') AS BIGINT) END AS valid_to,
    CASE WHEN ok AND json_type(line, '$.axisDetails.axisPoints') = 'ARRAY'
         THEN CAST(json_array_length(line, '$.axisDetails.axisPoints') AS INTEGER) END AS n_points
  FROM p
)"""

PARSE_RAW_LINES_SQL = f"""
WITH {_RAW_CTE}
SELECT line_id, trade_id, valuation_date, measure_name, valid_from, valid_to, n_points FROM v"""


def raw_lines_quarantine(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Split raw lines into loaded documents and a quarantine with one reason per bad line.

    Good lines are appended to a history under ``target/history``; bad lines
    are written, with their file, position, text and reason, to
    ``target/quarantine``.  Returns the quarantine's line ids and reasons.
    """
    target = target or work_path(spark, "raw_lines_quarantine")
    judged = triage(parse_lines(raw_lines(spark, base), keep=(*LINE_META, "line"))).cache()
    try:
        good = judged.where(F.col("reason").isNull())
        sinks.bulk_append(conform(good, extra=[DROP_DAY, "line_id"]), f"{target}/history")
        bad = judged.where(F.col("reason").isNotNull()).select(*LINE_META, "line", "reason")
        bad.write.mode("append").partitionBy("drop_day").parquet(f"{target}/quarantine")
    finally:
        judged.unpersist()
    return spark.read.schema("line_id bigint, reason string").parquet(f"{target}/quarantine").select("line_id", "reason")


RAW_LINES_QUARANTINE_SQL = f"""
WITH {_RAW_CTE}
SELECT line_id,
       CASE WHEN NOT ok THEN 'malformed'
            WHEN valid_from IS NULL THEN 'no_valid_from'
            WHEN valid_to IS NULL OR valid_to NOT BETWEEN 10000000000000 AND 99999999999999 THEN 'bad_valid_to'
            ELSE 'no_day' END AS reason
FROM v
WHERE NOT ok OR valid_from IS NULL OR valid_to IS NULL
   OR valid_to NOT BETWEEN 10000000000000 AND 99999999999999 OR valuation_date IS NULL"""


def raw_drop_versioned_load(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Merge newly delivered raw drop lines into the versioned history.

    The stored history is the rebuilt history of the delivered documents
    (written to ``target`` first when it does not exist yet).  Lines that
    parse with a start and a full 14-digit end form one batch: stored open
    versions of its keys are closed at the batch's earliest start, then the
    batch is appended; only the touched business days are rewritten.
    """
    target = target or work_path(spark, "raw_drop_versioned_load")
    if not sinks.has_history(spark, target):
        stored = versioning.rebuild_arranged(conform(risk_drops(spark, base), extra=[DROP_DAY]))
        sinks.replace_collection(stored, target, arranged=True)
    judged = triage(parse_lines(raw_lines(spark, base)))
    batch = judged.where(
        F.col("well_formed") & F.col("validFrom").isNotNull()
        & F.coalesce(F.col("validTo").between(10_000_000_000_000, 99_999_999_999_999), F.lit(False))
    )
    versioned_load(spark, conform(batch, extra=[DROP_DAY]), target)
    return sinks.read_history(spark, target).select(
        F.col("riskSource.sourceIdentifier").alias("source_id"),
        F.col(TRADE_ID).alias("trade_id"),
        F.col(VALUATION_DATE).alias("valuation_date"),
        F.col("valuationContext.description").alias("description"),
        F.col("measure.name").alias("measure_name"),
        F.col("validFrom").alias("valid_from"),
        F.col("validTo").alias("valid_to"),
    )



RAW_DROP_VERSIONED_LOAD_SQL = f"""
WITH {_RAW_CTE},
{HISTORY_CTE},
nb AS (
  SELECT json_extract_string(p.line, '$.riskSource.sourceIdentifier') AS source_id,
         v.trade_id, v.valuation_date,
         json_extract_string(p.line, '$.valuationContext.description') AS description,
         v.measure_name, v.valid_from, v.valid_to
  FROM v JOIN p USING (line_id)
  WHERE v.ok AND v.valid_from IS NOT NULL AND v.valid_to BETWEEN 10000000000000 AND 99999999999999
),
bs AS (
  SELECT trade_id, valuation_date, description, measure_name, min(valid_from) AS bf, 1 AS hit
  FROM nb GROUP BY ALL
)
SELECT h.riskSource.sourceIdentifier AS source_id, h.riskSource.tradeId AS trade_id,
       h.valuationDate AS valuation_date, h.valuationContext.description AS description,
       h.measure.name AS measure_name, h.validFrom AS valid_from,
       CASE WHEN bs.hit = 1 AND h.h_valid_to = {OPEN_SQL} THEN bs.bf ELSE h.h_valid_to END AS valid_to
FROM h LEFT JOIN bs
  ON bs.trade_id IS NOT DISTINCT FROM h.riskSource.tradeId
 AND bs.valuation_date IS NOT DISTINCT FROM h.valuationDate
 AND bs.description IS NOT DISTINCT FROM h.valuationContext.description
 AND bs.measure_name IS NOT DISTINCT FROM h.measure.name
UNION ALL
SELECT source_id, trade_id, valuation_date, description, measure_name, valid_from, valid_to FROM nb"""
