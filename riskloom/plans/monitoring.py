"""Monitoring jobs: delivery completeness, coverage, skew, data quality, estimates.

These reports size and check the data the other jobs run on: how much risk
each day holds, how late versions arrive, which trades are heavy, and which
delivered validity values cannot be trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.validity import is_full_instant
from riskloom.operators import aggregates as A
from riskloom.operators import versioning
from riskloom.plans import defaults as D
from riskloom.plans.sql_common import HISTORY_CTE
from riskloom.schema import KEY_NAMES, OPEN, TRADE_ID, VALID_FROM, VALID_TO, key_columns, summary_columns
from riskloom.session import work_path
from riskloom.sources.sinks import path_exists
from riskloom.sources.tables import risk_drops, risk_leaves


def day_coverage_report(spark: SparkSession, base: str) -> DataFrame:
    """Per business day: documents, keys, versions and currently open documents.

    Counted in stages (documents per version, versions per key, keys per
    day), each a partial-then-final aggregation, in one read of the rows.
    A document is open if it was delivered open and its version is the
    newest of its key or has no start.
    """
    delivered_open = F.col(VALID_TO).isNull() | (F.col(VALID_TO) >= OPEN)
    per_version = risk_leaves(spark, base).groupBy(*key_columns(), F.col(VALID_FROM).alias("valid_from")).agg(
        F.count("*").alias("docs"), F.count_if(delivered_open).alias("open")
    )
    newest = F.coalesce(F.max_by("open", "valid_from"), F.lit(0))
    unstarted = F.coalesce(F.sum(F.when(F.col("valid_from").isNull(), F.col("open"))), F.lit(0))
    per_key = per_version.groupBy(*KEY_NAMES).agg(
        F.sum("docs").alias("docs"), F.count("*").alias("versions"), (newest + unstarted).alias("open")
    )
    return per_key.groupBy("valuation_date").agg(
        F.sum("docs").alias("n_documents"),
        F.count("*").alias("n_keys"),
        F.sum("versions").alias("n_versions"),
        F.sum("open").alias("n_open"),
    )


DAY_COVERAGE_REPORT_SQL = f"""
WITH {HISTORY_CTE}
SELECT valuationDate AS valuation_date, count(*) AS n_documents,
       count(DISTINCT struct_pack(t := riskSource.tradeId, c := valuationContext.description, m := measure.name)) AS n_keys,
       count(DISTINCT struct_pack(t := riskSource.tradeId, c := valuationContext.description, m := measure.name, f := validFrom)) AS n_versions,
       count(*) FILTER (WHERE h_valid_to = 99991231235959) AS n_open
FROM h GROUP BY 1"""


def version_counts_per_key(spark: SparkSession, base: str) -> DataFrame:
    """Per version key: versions, documents, first and last version starts."""
    return A.count_by_key(risk_drops(spark, base))


VERSION_COUNTS_PER_KEY_SQL = """
SELECT riskSource.tradeId AS trade_id, valuationDate AS valuation_date,
       valuationContext.description AS description, measure.name AS measure_name,
       count(DISTINCT validFrom) AS n_versions, count(*) AS n_documents,
       min(validFrom) AS first_valid_from, max(validFrom) AS last_valid_from
FROM risk_drops GROUP BY 1, 2, 3, 4"""


def late_version_report(spark: SparkSession, base: str) -> DataFrame:
    """Versions that arrived after a newer version of the same key."""
    return A.late_versions(risk_drops(spark, base))


LATE_VERSION_REPORT_SQL = """
WITH v AS (
  SELECT riskSource.tradeId AS trade_id, valuationDate AS valuation_date,
         valuationContext.description AS description, measure.name AS measure_name,
         validFrom AS valid_from, min(arrived_at) AS arrived_at
  FROM risk_drops WHERE validFrom IS NOT NULL GROUP BY 1, 2, 3, 4, 5
)
SELECT v.trade_id, v.valuation_date, v.description, v.measure_name, v.valid_from,
       CAST(v.arrived_at AS TIMESTAMP) AS arrived_at, count(*) AS newer_count
FROM v JOIN v w
  ON w.trade_id IS NOT DISTINCT FROM v.trade_id AND w.valuation_date IS NOT DISTINCT FROM v.valuation_date
 AND w.description IS NOT DISTINCT FROM v.description AND w.measure_name IS NOT DISTINCT FROM v.measure_name
 AND w.valid_from > v.valid_from AND w.arrived_at < v.arrived_at
GROUP BY 1, 2, 3, 4, 5, 6"""

# The kinds of unusable or suspicious validity checked on delivered rows.
INTEGRITY_KINDS = (
    "null_valid_from",
    "null_valid_to",
    "short_valid_to",
    "closed_on_arrival",
    "ends_before_start",
    "null_trade_id",
    "null_day",
)


def history_integrity_check(spark: SparkSession, base: str) -> DataFrame:
    """Delivered rows with unusable or suspicious validity, counted per kind (0 included)."""
    vf, vt = F.col(VALID_FROM), F.col(VALID_TO)
    tests = {
        "null_valid_from": vf.isNull(),
        "null_valid_to": vt.isNull(),
        "short_valid_to": vt < F.lit(10_000_000_000_000),
        "closed_on_arrival": is_full_instant(vt) & (vt != F.lit(OPEN)),
        "ends_before_start": vt <= vf,
        "null_trade_id": F.col(TRADE_ID).isNull(),
        "null_day": F.col("valuationDate").isNull(),
    }
    counts = risk_drops(spark, base).agg(
        *[F.count(F.when(tests[k], 1)).alias(k) for k in INTEGRITY_KINDS]
    )
    stacked = ", ".join(f"'{k}', `{k}`" for k in INTEGRITY_KINDS)
    return counts.selectExpr(f"stack({len(INTEGRITY_KINDS)}, {stacked}) AS (kind, n)")


HISTORY_INTEGRITY_CHECK_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE validFrom IS NULL) AS null_valid_from,
         count(*) FILTER (WHERE validTo IS NULL) AS null_valid_to,
         count(*) FILTER (WHERE validTo < 10000000000000) AS short_valid_to,
         count(*) FILTER (WHERE validTo BETWEEN 10000000000000 AND 99999999999999
                          AND validTo <> 99991231235959) AS closed_on_arrival,
         count(*) FILTER (WHERE validTo <= validFrom) AS ends_before_start,
         count(*) FILTER (WHERE riskSource.tradeId IS NULL) AS null_trade_id,
         count(*) FILTER (WHERE valuationDate IS NULL) AS null_day
  FROM risk_drops
)
UNPIVOT c ON null_valid_from, null_valid_to, short_valid_to, closed_on_arrival,
             ends_before_start, null_trade_id, null_day INTO NAME kind VALUE n"""


def top_trades_by_documents(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    """The ``top`` trade ids carrying the most documents, ranked (ties by trade id)."""
    counts = A.trade_document_counts(risk_drops(spark, base)).where(F.col("trade_id").isNotNull())
    best = counts.orderBy(F.col("n_documents").desc(), F.col("trade_id").asc()).limit(top)
    ranked = Window.orderBy(F.col("n_documents").desc(), F.col("trade_id").asc())
    return best.select(F.row_number().over(ranked).alias("rank"), "trade_id", "n_documents")


TOP_TRADES_BY_DOCUMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_documents DESC, trade_id) AS INTEGER) AS rank, trade_id, n_documents
FROM (SELECT riskSource.tradeId AS trade_id, count(*) AS n_documents FROM risk_drops
      WHERE riskSource.tradeId IS NOT NULL GROUP BY 1)
ORDER BY n_documents DESC, trade_id LIMIT 20"""


def drop_arrival_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per drop folder: documents, batches, business days and the span of arrivals."""
    return risk_drops(spark, base).groupBy("drop_day").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.count_distinct("valuationContext.bactchId").alias("n_batches"),
        F.count_distinct("valuationDate").alias("n_days"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )


DROP_ARRIVAL_SUMMARY_SQL = """
SELECT drop_day, count(*) AS n_documents, count(DISTINCT valuationContext.bactchId) AS n_batches,
       count(DISTINCT valuationDate) AS n_days,
       CAST(min(arrived_at) AS TIMESTAMP) AS first_arrival, CAST(max(arrived_at) AS TIMESTAMP) AS last_arrival
FROM risk_drops GROUP BY 1"""


def approx_distinct_trades_per_day(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct trades per business day and book, from a HyperLogLog++ sketch."""
    return risk_drops(spark, base).groupBy(
        F.col("valuationDate").alias("valuation_date"), F.col("riskSource.bookId").alias("book_id")
    ).agg(F.approx_count_distinct(TRADE_ID, rsd).alias("n_trades"))


def approx_measure_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated 1%, 50% and 99% quantiles of current point values per measure."""
    current = versioning.current_versions(risk_leaves(spark, base, points=["measureValue"]))
    points = A.explode_points(current, F.col("measure.name").alias("measure_name"))
    values = points.select("measure_name", F.col("point.measureValue").alias("v")).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.01, 0.5, 0.99], accuracy)
    return values.groupBy("measure_name").agg(F.count(F.lit(1)).alias("n_values"), q.alias("q")).select(
        "measure_name", "n_values", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99")
    )


def approx_heavy_trades(spark: SparkSession, base: str, min_share: float = 0.0075) -> DataFrame:
    """Trade ids (null included) holding at least ``min_share`` of all documents.

    Per-trade counts come from a partial-then-final aggregation, so a hot
    trade is reduced inside each task; the total is a scalar subquery.
    """
    risk = risk_drops(spark, base)
    total = risk.select(F.count(F.lit(1))).scalar()
    counts = A.trade_document_counts(risk)
    share = F.col("n_documents") / total
    return counts.where(share >= F.lit(min_share)).select("trade_id", share.alias("share_estimate"))


APPROX_HEAVY_TRADES_SQL = """
SELECT riskSource.tradeId AS trade_id, count(*) / (SELECT count(*) FROM risk_drops) AS share_estimate
FROM risk_drops GROUP BY 1 HAVING count(*) / (SELECT count(*) FROM risk_drops) >= 0.0075"""


def sample_documents(spark: SparkSession, base: str, fraction: float = D.SAMPLE_FRACTION,
                     seed: int = D.SAMPLE_SEED) -> DataFrame:
    """A reproducible Bernoulli sample of the delivered documents.

    Each row is drawn by a hash of its file and its place there, so the sample does not depend on how the
    files are split into tasks, and identical rows are drawn independently.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    drawn = F.pmod(place, F.lit(1_000_000_000)) < F.lit(round(fraction * 1_000_000_000))
    return risk_drops(spark, base).where(drawn).select(*summary_columns())


#: Size of the stored summaries, as a power of two; estimates are within 5 % of the exact count.
SUMMARY_SIZE = 14


def summarise_trades(risk: DataFrame, target: str) -> None:
    """Append one small summary of its trades for each business day in ``risk``.

    Summaries of a day can be merged, so late documents are summarised by themselves, and earlier days are not read.
    """
    known = risk.where("valuationDate is not null").groupBy(F.col("valuationDate").alias("day"))
    known.agg(F.hll_sketch_agg(TRADE_ID, SUMMARY_SIZE).alias("trades")).write.mode("append").parquet(target)


def trades_in_ranges(summaries: DataFrame) -> DataFrame:
    """Estimated distinct trades of every range of days, from the summaries alone.

    For each first day, the summaries of the following days are merged one after the other.
    """
    days = summaries.groupBy("day").agg(F.hll_union_agg("trades").alias("trades"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    firsts = days.select("day", F.collect_list("day").over(so_far).alias("firsts")).select("day", F.explode("firsts").alias("first_day"))
    from_first = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = firsts.join(days, "day").select("first_day", F.col("day").alias("last_day"), F.hll_union_agg("trades").over(from_first).alias("trades"))
    return merged.select("first_day", "last_day", F.hll_sketch_estimate("trades").alias("n_trades"))


def distinct_trades_any_range(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """How many different trades had risk in any range of days; the days are summarised first if ``target`` is new."""
    target = target or work_path(spark, "distinct_trades_any_range")
    if not path_exists(spark, target):
        summarise_trades(risk_drops(spark, base), target)
    return trades_in_ranges(spark.read.parquet(target))
