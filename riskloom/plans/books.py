"""Jobs that join books and trades to their risk.

Membership always comes from the trade store.  Documents of member trades
are selected with a semi-join before any versioning or nesting, so the
expensive steps only see the books' own risk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators import aggregates as A
from riskloom.operators import filters, joins, versioning
from riskloom.plans import defaults as D
from riskloom.plans.sql_common import BOOK_MEMBERS_CTE, HISTORY_CTE, SUMMARY_COLUMNS
from riskloom.schema import DROP_DAY, TRADE_ID, summary_columns
from riskloom.sources.tables import books, read_table, risk_drops, risk_leaves, trade_index


def filter_books(spark: SparkSession, base: str, book_ids: Sequence[str] = D.BOOKS) -> DataFrame:
    """Trade documents held in the listed books (exact book ids)."""
    return filters.filter_books(trade_index(spark, base), book_ids).select(
        "doc_id", F.col("index.bookId").alias("book_id"), F.col("index.tradeId").alias("trade_id")
    )


FILTER_BOOKS_SQL = """
SELECT doc_id, "index".bookId AS book_id, "index".tradeId AS trade_id
FROM trade_index WHERE "index".bookId IN ('0300', '300', '0007', '3103')"""


def distinct_trade_ids(spark: SparkSession, base: str, book_ids: Sequence[str] = D.BOOKS) -> DataFrame:
    """The set of trade ids held in the listed books."""
    return A.distinct_trade_ids(trade_index(spark, base), book_ids)


DISTINCT_TRADE_IDS_SQL = f"WITH {BOOK_MEMBERS_CTE}\nSELECT member_trade_id AS trade_id FROM members"


def book_risk_as_of(spark: SparkSession, base: str, book_ids: Sequence[str] = D.BOOKS,
                    from_before: int = D.AT, to_after: int = D.AT) -> DataFrame:
    """History rows of the books' trades valid strictly across the bounds, all days."""
    return joins.book_risk_as_of(
        risk_leaves(spark, base), trade_index(spark, base), book_ids, from_before, to_after
    ).select(*summary_columns())


BOOK_RISK_AS_OF_SQL = f"""
WITH {BOOK_MEMBERS_CTE}, {HISTORY_CTE}
SELECT {SUMMARY_COLUMNS}, h_valid_to AS valid_to
FROM h
WHERE riskSource.tradeId IN (SELECT member_trade_id FROM members)
  AND validFrom < 20240315200000 AND h_valid_to > 20240315200000"""


def book_risk_on_date(spark: SparkSession, base: str, book_ids: Sequence[str] = D.BOOKS,
                      day: int = D.DAY) -> DataFrame:
    """Every delivered row of the books' trades on one day, superseded versions included."""
    return joins.book_risk_on_date(
        risk_leaves(spark, base), trade_index(spark, base), book_ids, day
    ).select(*summary_columns())


BOOK_RISK_ON_DATE_SQL = f"""
WITH {BOOK_MEMBERS_CTE}
SELECT {SUMMARY_COLUMNS}, validTo AS valid_to
FROM risk_drops
WHERE valuationDate = 20240315 AND riskSource.tradeId IN (SELECT member_trade_id FROM members)"""


def book_day_risk_count(spark: SparkSession, base: str, book_ids: Sequence[str] = D.BOOKS,
                        day: int = D.DAY) -> DataFrame:
    """Number of delivered rows of the books' trades on one day (one row, 0 if none)."""
    return joins.count_book_risk(risk_leaves(spark, base), trade_index(spark, base), book_ids, day)


BOOK_DAY_RISK_COUNT_SQL = f"""
WITH {BOOK_MEMBERS_CTE}
SELECT count(*) AS n_documents FROM risk_drops
WHERE valuationDate = 20240315 AND riskSource.tradeId IN (SELECT member_trade_id FROM members)"""


def trades_with_measures(spark: SparkSession, base: str, book_ids: Sequence[str] = D.BOOKS,
                         day: int = D.DAY, at: int = D.PUBLISHED_AT) -> DataFrame:
    """Each book trade with the sorted source ids of its documents published at ``at``."""
    return joins.trades_with_measures(trade_index(spark, base), risk_leaves(spark, base), book_ids, day, at)


TRADES_WITH_MEASURES_SQL = f"""
WITH {HISTORY_CTE},
m AS (
  SELECT riskSource.tradeId AS t, list_sort(list(riskSource.sourceIdentifier)) AS measures
  FROM h WHERE valuationDate = 20240315 AND validFrom = 20240315180000
    AND h_valid_to > 20240315180000 AND riskSource.tradeId IS NOT NULL
  GROUP BY 1
)
SELECT doc_id, "index".tradeId AS trade_id, "index".bookId AS book_id,
       CAST(coalesce(len(m.measures), 0) AS INTEGER) AS n_measures,
       coalesce(m.measures, []::VARCHAR[]) AS measures
FROM trade_index LEFT JOIN m ON "index".tradeId = m.t
WHERE "index".bookId IN ('0300', '300', '0007', '3103')"""


def trades_without_risk(spark: SparkSession, base: str, book_ids: Sequence[str] = D.BOOKS,
                        day: int = D.DAY, at: int = D.AT) -> DataFrame:
    """Trades of the books with no document in the day's snapshot at ``at``."""
    trades = trade_index(spark, base)
    members = A.distinct_trade_ids(trades, book_ids)
    known = joins.snapshot_for_trade_ids(risk_leaves(spark, base), members, day, at, "trade_id")
    return members.join(known, members["trade_id"] == known[TRADE_ID], "left_anti")


TRADES_WITHOUT_RISK_SQL = f"""
WITH {BOOK_MEMBERS_CTE}, {HISTORY_CTE}
SELECT member_trade_id AS trade_id FROM members
WHERE member_trade_id NOT IN (
  SELECT riskSource.tradeId FROM h
  WHERE valuationDate = 20240315 AND validFrom <= 20240315200000 AND h_valid_to > 20240315200000
    AND riskSource.tradeId IS NOT NULL)"""


def risk_without_trade(spark: SparkSession, base: str) -> DataFrame:
    """Per day, current documents whose trade id is null or unknown to the trade store."""
    current = versioning.current_versions(risk_leaves(spark, base))
    known = trade_index(spark, base).select(F.col("index.tradeId").alias("known_trade_id")).distinct()
    known = joins.broadcast_if_small(known, joins.BROADCAST_ID_LIMIT)
    orphans = current.join(known, F.col(TRADE_ID) == known["known_trade_id"], "left_anti")
    null_trade = F.col(TRADE_ID).isNull()
    return orphans.groupBy(F.col("valuationDate").alias("valuation_date")).agg(
        F.count(F.when(null_trade, 1)).alias("n_null_trade"),
        F.count(F.when(~null_trade, 1)).alias("n_unknown_trade"),
    )


RISK_WITHOUT_TRADE_SQL = f"""
WITH {HISTORY_CTE}
SELECT valuationDate AS valuation_date,
       count(*) FILTER (WHERE riskSource.tradeId IS NULL) AS n_null_trade,
       count(*) FILTER (WHERE riskSource.tradeId IS NOT NULL) AS n_unknown_trade
FROM h
WHERE h_valid_to = 99991231235959
  AND (riskSource.tradeId IS NULL OR riskSource.tradeId NOT IN (
       SELECT "index".tradeId FROM trade_index WHERE "index".tradeId IS NOT NULL))
GROUP BY 1"""


def book_trade_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct trades per known book, 0 for books without trades."""
    counts = A.trade_books(trade_index(spark, base)).groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n_trades")
    )
    known = books(spark, base).select("book_id")
    return known.join(counts, "book_id", "left").select(
        "book_id", F.coalesce(F.col("n_trades"), F.lit(0)).cast("long").alias("n_trades")
    )


BOOK_TRADE_COUNTS_SQL = """
SELECT b.book_id, count(DISTINCT t."index".tradeId) AS n_trades
FROM books b LEFT JOIN trade_index t ON t."index".bookId = b.book_id
GROUP BY b.book_id"""


def latest_trade_documents(spark: SparkSession, base: str) -> DataFrame:
    """The latest trade document of each trade id (highest version, then update, then id)."""
    trades = trade_index(spark, base).where(F.col("index.tradeId").isNotNull())
    w = Window.partitionBy(F.col("index.tradeId")).orderBy(
        F.col("tradeVersion").desc_nulls_last(), F.col("updatedAt").desc_nulls_last(), F.col("doc_id").desc()
    )
    return trades.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).select(
        F.col("index.tradeId").alias("trade_id"),
        "doc_id",
        F.col("index.bookId").alias("book_id"),
        F.col("tradeVersion").alias("trade_version"),
    )


LATEST_TRADE_DOCUMENTS_SQL = """
SELECT trade_id, doc_id, book_id, trade_version FROM (
  SELECT "index".tradeId AS trade_id, doc_id, "index".bookId AS book_id, tradeVersion AS trade_version,
         row_number() OVER (PARTITION BY "index".tradeId
                            ORDER BY tradeVersion DESC NULLS LAST, updatedAt DESC NULLS LAST, doc_id DESC) AS rn
  FROM trade_index WHERE "index".tradeId IS NOT NULL)
WHERE rn = 1"""


def book_risk_date_range(spark: SparkSession, base: str, book_ids: Sequence[str] = D.BOOKS,
                         first_day: int = D.RANGE_FIRST_DAY, last_day: int = D.RANGE_LAST_DAY) -> DataFrame:
    """Delivered rows of the books' trades for each calendar day of a range (0 when none)."""
    risk = filters.filter_valuation_days(risk_leaves(spark, base), first_day, last_day)
    docs = joins.restrict_to_trades(risk, joins.book_trade_ids(trade_index(spark, base), book_ids))
    counts = docs.groupBy(F.col("valuationDate").alias("valuation_date")).agg(
        F.count(F.lit(1)).alias("n_documents")
    )
    return calendar_days(spark, first_day, last_day).join(counts, "valuation_date", "left").select(
        "valuation_date", F.coalesce(F.col("n_documents"), F.lit(0)).cast("long").alias("n_documents")
    )


def calendar_days(spark: SparkSession, first_day: int, last_day: int) -> DataFrame:
    """Every calendar day from ``first_day`` to ``last_day`` as ``yyyyMMdd`` ints."""
    def day(d: int):
        return F.to_date(F.lit(str(d)), "yyyyMMdd")

    dates = spark.range(1).select(F.explode(F.sequence(day(first_day), day(last_day))).alias("d"))
    return dates.select(F.date_format("d", "yyyyMMdd").cast("int").alias("valuation_date"))


BOOK_RISK_DATE_RANGE_SQL = f"""
WITH {BOOK_MEMBERS_CTE},
days AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS valuation_date
  FROM range(DATE '2024-03-28', DATE '2024-04-03', INTERVAL 1 DAY) t(d)
)
SELECT days.valuation_date, count(r.valuationDate) AS n_documents
FROM days LEFT JOIN (
  SELECT valuationDate FROM risk_drops
  WHERE riskSource.tradeId IN (SELECT member_trade_id FROM members)) r
  ON r.valuationDate = days.valuation_date
GROUP BY 1"""


def _snapshot(spark: SparkSession, base: str, day: int, at: int, extra=(), points=("measureValue",)) -> DataFrame:
    risk = risk_leaves(spark, base, extra, points)
    return versioning.snapshot_at(filters.filter_valuation_date(risk, day), at)


_SNAPSHOT_CTE = f"""{HISTORY_CTE},
s AS (
  SELECT * FROM h
  WHERE valuationDate = 20240315 AND validFrom <= 20240315200000 AND h_valid_to > 20240315200000
)"""

# Sum of the non-null point values of a document; null when there are none.
_DOC_TOTAL_SQL = (
    "list_sum(list_filter(list_transform(axisDetails.axisPoints, lambda p: p.measureValue), "
    "lambda v: v IS NOT NULL))"
)


def book_measure_totals(spark: SparkSession, base: str, day: int = D.DAY, at: int = D.AT) -> DataFrame:
    """A day's known risk per book and measure; a trade in two books counts in both."""
    snap = _snapshot(spark, base, day, at)
    pairs = joins.broadcast_if_small(A.trade_books(trade_index(spark, base)), joins.BROADCAST_ID_LIMIT)
    docs = snap.join(pairs, snap[TRADE_ID] == pairs["trade_id"], "inner")
    return A.totals_by(docs, F.col("book_id"), F.col("measure.name").alias("measure_name")).select(
        "book_id", "measure_name", "n_documents", "total_value"
    )


BOOK_MEASURE_TOTALS_SQL = f"""
WITH {_SNAPSHOT_CTE},
tb AS (SELECT DISTINCT "index".tradeId AS trade_id, "index".bookId AS book_id FROM trade_index
       WHERE "index".tradeId IS NOT NULL AND "index".bookId IS NOT NULL)
SELECT tb.book_id, s.measure.name AS measure_name, count(*) AS n_documents,
       CAST(sum({_DOC_TOTAL_SQL}) AS DOUBLE) AS total_value
FROM s JOIN tb ON s.riskSource.tradeId = tb.trade_id
GROUP BY 1, 2"""


def scenario_book_totals(spark: SparkSession, base: str, day: int = D.DAY, at: int = D.AT) -> DataFrame:
    """A day's known risk per book, scenario and measure."""
    snap = _snapshot(spark, base, day, at)
    pairs = joins.broadcast_if_small(A.trade_books(trade_index(spark, base)), joins.BROADCAST_ID_LIMIT)
    docs = snap.join(pairs, snap[TRADE_ID] == pairs["trade_id"], "inner")
    return A.totals_by(
        docs,
        F.col("book_id"),
        F.col("scenario.name").alias("scenario_name"),
        F.col("measure.name").alias("measure_name"),
    ).select("book_id", "scenario_name", "measure_name", "n_documents", "total_value")


SCENARIO_BOOK_TOTALS_SQL = f"""
WITH {_SNAPSHOT_CTE},
tb AS (SELECT DISTINCT "index".tradeId AS trade_id, "index".bookId AS book_id FROM trade_index
       WHERE "index".tradeId IS NOT NULL AND "index".bookId IS NOT NULL)
SELECT tb.book_id, s.scenario.name AS scenario_name, s.measure.name AS measure_name,
       count(*) AS n_documents, CAST(sum({_DOC_TOTAL_SQL}) AS DOUBLE) AS total_value
FROM s JOIN tb ON s.riskSource.tradeId = tb.trade_id
GROUP BY 1, 2, 3"""


def desk_risk_totals(spark: SparkSession, base: str, day: int = D.DAY, at: int = D.AT) -> DataFrame:
    """A day's known risk per desk and measure, through trades and their books.

    A trade is counted once per desk even when two of its books share a desk.
    """
    snap = _snapshot(spark, base, day, at)
    trade_desks = (
        A.trade_books(trade_index(spark, base))
        .join(books(spark, base).select("book_id", "desk"), "book_id", "inner")
        .select("trade_id", "desk")
        .distinct()
    )
    trade_desks = joins.broadcast_if_small(trade_desks, joins.BROADCAST_ID_LIMIT)
    docs = snap.join(trade_desks, snap[TRADE_ID] == trade_desks["trade_id"], "inner")
    return A.totals_by(docs, F.col("desk"), F.col("measure.name").alias("measure_name")).select(
        "desk", "measure_name", "n_documents", "total_value"
    )


DESK_RISK_TOTALS_SQL = f"""
WITH {_SNAPSHOT_CTE},
td AS (SELECT DISTINCT t."index".tradeId AS trade_id, b.desk FROM trade_index t
       JOIN books b ON b.book_id = t."index".bookId WHERE t."index".tradeId IS NOT NULL)
SELECT td.desk, s.measure.name AS measure_name, count(*) AS n_documents,
       CAST(sum({_DOC_TOTAL_SQL}) AS DOUBLE) AS total_value
FROM s JOIN td ON s.riskSource.tradeId = td.trade_id
GROUP BY 1, 2"""


def failed_measure_report(spark: SparkSession, base: str, day: int = D.DAY, at: int = D.AT) -> DataFrame:
    """Known documents of a day whose computation did not succeed, per book, status and measure.

    Trades in no book are reported under a null book.
    """
    snap = _snapshot(spark, base, day, at, ["measure.stateStatus"], ()).where(
        F.col("measure.stateStatus").isNull() | (F.col("measure.stateStatus") != F.lit("SUCCESS"))
    )
    pairs = joins.broadcast_if_small(A.trade_books(trade_index(spark, base)), joins.BROADCAST_ID_LIMIT)
    docs = snap.join(pairs, snap[TRADE_ID] == pairs["trade_id"], "left")
    return docs.groupBy(
        F.col("book_id"), F.col("measure.stateStatus").alias("status"), F.col("measure.name").alias("measure_name")
    ).agg(F.count(F.lit(1)).alias("n_documents"))


FAILED_MEASURE_REPORT_SQL = f"""
WITH {_SNAPSHOT_CTE},
tb AS (SELECT DISTINCT "index".tradeId AS trade_id, "index".bookId AS book_id FROM trade_index
       WHERE "index".tradeId IS NOT NULL AND "index".bookId IS NOT NULL)
SELECT tb.book_id, s.measure.stateStatus AS status, s.measure.name AS measure_name, count(*) AS n_documents
FROM s LEFT JOIN tb ON s.riskSource.tradeId = tb.trade_id
WHERE s.measure.stateStatus IS DISTINCT FROM 'SUCCESS'
GROUP BY 1, 2, 3"""


def trade_measures_payload(spark: SparkSession, base: str, book_ids: Sequence[str] = D.BOOKS,
                           day: int = D.DAY, at: int = D.PUBLISHED_AT) -> DataFrame:
    """Total JSON size of the books' trades nested with their documents published at ``at``.

    One row: trades, nested documents, total UTF-8 bytes and MiB.  The size
    is of plain JSON (nulls omitted), so it sizes a client transfer rather
    than any store's internal encoding.
    """
    sized = joins.trade_payloads(trade_index(spark, base), risk_drops(spark, base), day, at, book_ids)
    return sized.agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.coalesce(F.sum("n_measures"), F.lit(0)).cast("long").alias("n_documents"),
        F.coalesce(F.sum("payload_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
    ).withColumn("total_mib", F.col("total_bytes") / F.lit(1024.0 * 1024.0))


def trade_payload_sizes(spark: SparkSession, base: str, day: int = D.DAY, at: int = D.PUBLISHED_AT) -> DataFrame:
    """Per trade document: its published documents and the JSON size of the nested trade."""
    return joins.trade_payloads(trade_index(spark, base), risk_drops(spark, base), day, at).select(
        "doc_id",
        F.col("index.tradeId").alias("trade_id"),
        F.col("index.bookId").alias("book_id"),
        F.col("n_measures").cast("int").alias("n_measures"),
        "payload_bytes",
    )


def book_measure_day_series(spark: SparkSession, base: str, first_day: int = D.RANGE_FIRST_DAY,
                            last_day: int = D.RANGE_LAST_DAY) -> DataFrame:
    """Per book, measure and business day of a range, the day's final (current) risk.

    Days are key columns, so the range narrows the input before versioning;
    a trade in two books counts in both, a trade in none is left out.
    """
    risk = filters.filter_valuation_days(risk_leaves(spark, base, points=("measureValue",)), first_day, last_day)
    current = versioning.current_versions(risk)
    pairs = joins.broadcast_if_small(A.trade_books(trade_index(spark, base)), joins.BROADCAST_ID_LIMIT)
    docs = current.join(pairs, current[TRADE_ID] == pairs["trade_id"], "inner")
    return A.totals_by(
        docs, F.col("book_id"), F.col("measure.name").alias("measure_name"), F.col("valuationDate").alias("valuation_date")
    ).select("book_id", "measure_name", "valuation_date", "n_documents", "total_value")


BOOK_MEASURE_DAY_SERIES_SQL = f"""
WITH {HISTORY_CTE},
tb AS (SELECT DISTINCT "index".tradeId AS trade_id, "index".bookId AS book_id FROM trade_index
       WHERE "index".tradeId IS NOT NULL AND "index".bookId IS NOT NULL)
SELECT tb.book_id, h.measure.name AS measure_name, h.valuationDate AS valuation_date, count(*) AS n_documents,
       CAST(sum({_DOC_TOTAL_SQL}) AS DOUBLE) AS total_value
FROM h JOIN tb ON h.riskSource.tradeId = tb.trade_id
WHERE h.h_valid_to = 99991231235959 AND h.valuationDate BETWEEN 20240328 AND 20240402
GROUP BY 1, 2, 3"""


def book_limit_breaches(spark: SparkSession, base: str) -> DataFrame:
    """Per book and measure, the days whose final known total exceeds the book's limit in size.

    Of several limits for a book and measure the least holds; books without one are left out.  Totals are
    built per trade first, so a trade held in several books is added up once.
    """
    current = versioning.current_versions(risk_leaves(spark, base, points=("measureValue",)))
    by_trade = current.where(F.col("valuationDate").isNotNull()).groupBy(
        F.col(TRADE_ID).alias("trade_id"), F.col("measure.name").alias("measure_name"),
        F.col("valuationDate").alias("valuation_date"),
    ).agg(F.sum(A.document_point_total()).alias("value"))
    limits = read_table(spark, base, "book_limits").groupBy("book_id", "measure_name").agg(
        F.min("limit").alias("limit_value"))
    totals = by_trade.join(A.trade_books(trade_index(spark, base)), "trade_id").groupBy(
        "book_id", "measure_name", "valuation_date").agg(F.sum("value").alias("total_value"))
    return totals.join(limits, ["book_id", "measure_name"]).where(F.abs("total_value") > F.col("limit_value"))


BOOK_LIMIT_BREACHES_SQL = f"""
WITH {HISTORY_CTE},
tb AS (SELECT DISTINCT "index".tradeId AS trade_id, "index".bookId AS book_id FROM trade_index
       WHERE "index".tradeId IS NOT NULL AND "index".bookId IS NOT NULL),
l AS (SELECT book_id, measure_name, min("limit") AS limit_value FROM book_limits GROUP BY 1, 2),
t AS (
  SELECT tb.book_id, h.measure.name AS measure_name, h.valuationDate AS valuation_date,
         sum({_DOC_TOTAL_SQL}) AS total_value
  FROM h JOIN tb ON h.riskSource.tradeId = tb.trade_id
  WHERE h.h_valid_to = 99991231235959 AND h.valuationDate IS NOT NULL GROUP BY 1, 2, 3
)
SELECT t.book_id, t.measure_name, t.valuation_date, t.total_value, l.limit_value
FROM t JOIN l ON l.book_id = t.book_id AND l.measure_name = t.measure_name
WHERE abs(t.total_value) > l.limit_value"""


def desk_day_over_day_changes(spark: SparkSession, base: str, first_day: int = D.RANGE_FIRST_DAY,
                              last_day: int = D.RANGE_LAST_DAY) -> DataFrame:
    """Per desk and measure, each business day's final total and its move from the previous one.

    The total is over the day's current documents of trades in the desk's
    books (a trade counts once per desk).  ``previous_value`` is the desk's
    total on the latest earlier day of the range that has one; the window runs
    over one row per desk, measure and day.
    """
    risk = filters.filter_valuation_days(risk_leaves(spark, base, points=("measureValue",)), first_day, last_day)
    current = versioning.current_versions(risk)
    trade_desks = (
        A.trade_books(trade_index(spark, base))
        .join(books(spark, base).select("book_id", "desk"), "book_id", "inner")
        .select("trade_id", "desk")
        .distinct()
    )
    trade_desks = joins.broadcast_if_small(trade_desks, joins.BROADCAST_ID_LIMIT)
    docs = current.join(trade_desks, current[TRADE_ID] == trade_desks["trade_id"], "inner")
    daily = docs.groupBy(
        "desk", F.col("measure.name").alias("measure_name"), F.col("valuationDate").alias("valuation_date")
    ).agg(F.sum(A.document_point_total()).alias("total_value"))
    w = Window.partitionBy("desk", "measure_name").orderBy("valuation_date")
    return daily.withColumn("previous_value", F.lag("total_value").over(w)).withColumn(
        "change", F.col("total_value") - F.col("previous_value")
    )


DESK_DAY_OVER_DAY_CHANGES_SQL = f"""
WITH {HISTORY_CTE},
td AS (SELECT DISTINCT t."index".tradeId AS trade_id, b.desk FROM trade_index t
       JOIN books b ON b.book_id = t."index".bookId WHERE t."index".tradeId IS NOT NULL),
d AS (
  SELECT td.desk, h.measure.name AS measure_name, h.valuationDate AS valuation_date,
         CAST(sum({_DOC_TOTAL_SQL}) AS DOUBLE) AS total_value
  FROM h JOIN td ON h.riskSource.tradeId = td.trade_id
  WHERE h.h_valid_to = 99991231235959 AND h.valuationDate BETWEEN 20240328 AND 20240402
  GROUP BY 1, 2, 3
)
SELECT desk, measure_name, valuation_date, total_value,
       lag(total_value) OVER (PARTITION BY desk, measure_name ORDER BY valuation_date) AS previous_value,
       total_value - previous_value AS change
FROM d"""


def day_restatement_report(spark: SparkSession, base: str) -> DataFrame:
    """Per day, book and measure: the current risk delivered by the end of that day beside its final figures.

    Each side is totalled per trade before books are joined, so a trade in several books is added up once.
    Counts are 0 and values null where a side has nothing.
    """
    risk = risk_leaves(spark, base, points=("measureValue",), keep=(DROP_DAY,)).where(F.col("valuationDate").isNotNull())

    def side(docs: DataFrame, name: str) -> DataFrame:
        return versioning.current_versions(docs).groupBy(
            F.col(TRADE_ID).alias("trade_id"), F.col("valuationDate").alias("valuation_date"),
            F.col("measure.name").alias("measure_name"),
        ).agg(F.count(F.lit(1)).alias(f"n_{name}"), F.sum(A.document_point_total()).alias(f"{name}_value"))

    on_time = side(risk.where(F.col(DROP_DAY) <= F.col("valuationDate")), "first")
    both = on_time.unionByName(side(risk, "final"), allowMissingColumns=True)
    return both.join(A.trade_books(trade_index(spark, base)), "trade_id").groupBy(
        "valuation_date", "book_id", "measure_name"
    ).agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in ("n_first", "n_final")],
        *[F.sum(v).alias(v) for v in ("first_value", "final_value")],
    )


_ALL_BOOK_MEMBERS = """
m AS (SELECT DISTINCT "index".tradeId AS t, "index".bookId AS book_id FROM trade_index
      WHERE "index".tradeId IS NOT NULL AND "index".bookId IS NOT NULL)"""

DAY_RESTATEMENT_REPORT_SQL = f"""
WITH on_time AS (SELECT * FROM risk_drops WHERE drop_day <= valuationDate),
{HISTORY_CTE.replace("risk_drops", "on_time").replace("h AS", "f AS", 1)},
{HISTORY_CTE},
{_ALL_BOOK_MEMBERS},
u AS (
  SELECT *, {_DOC_TOTAL_SQL} AS v, true AS early FROM f WHERE h_valid_to = 99991231235959
  UNION ALL
  SELECT *, {_DOC_TOTAL_SQL} AS v, false AS early FROM h WHERE h_valid_to = 99991231235959
)
SELECT valuationDate AS valuation_date, book_id, measure.name AS measure_name,
       count(*) FILTER (early) AS n_first, count(*) FILTER (NOT early) AS n_final,
       CAST(sum(v) FILTER (early) AS DOUBLE) AS first_value, CAST(sum(v) FILTER (NOT early) AS DOUBLE) AS final_value
FROM u JOIN m ON m.t = u.riskSource.tradeId
WHERE valuationDate IS NOT NULL
GROUP BY 1, 2, 3"""


def book_stress_losses(spark: SparkSession, base: str, measure: str = "PV") -> DataFrame:
    """Per day and book, what each scenario changes in present value against the base case, worst first.

    A document without a scenario belongs to the base case.  The difference is taken per version key, and only
    where both sides have a value.
    """
    risk = risk_leaves(spark, base, points=("measureValue",)).where(
        (F.col("measure.name") == measure) & F.col("valuationDate").isNotNull())
    key = ("trade_id", "valuation_date", "description")
    values = versioning.current_versions(risk).groupBy(
        F.col(TRADE_ID).alias("trade_id"), F.col("valuationDate").alias("valuation_date"),
        F.col("valuationContext.description").alias("description"),
        F.coalesce("scenario.name", F.lit("BASE")).alias("scenario_name"),
    ).agg(F.sum(A.document_point_total()).alias("value"))
    unstressed = F.max(F.when(F.col("scenario_name") == "BASE", F.col("value"))).over(Window.partitionBy(*key))
    impacts = values.withColumn("impact", F.col("value") - unstressed).where(
        (F.col("scenario_name") != "BASE") & F.col("impact").isNotNull())
    totals = impacts.join(A.trade_books(trade_index(spark, base)), "trade_id").groupBy(
        "valuation_date", "book_id", "scenario_name"
    ).agg(F.count(F.lit(1)).alias("n_keys"), F.sum("impact").alias("total_impact"))
    worst_first = Window.partitionBy("valuation_date", "book_id").orderBy("total_impact", "scenario_name")
    return totals.withColumn("loss_rank", F.row_number().over(worst_first))


BOOK_STRESS_LOSSES_SQL = f"""
WITH {HISTORY_CTE},
{_ALL_BOOK_MEMBERS},
s AS (
  SELECT riskSource.tradeId AS t, valuationDate AS d, valuationContext.description AS c,
         coalesce(scenario.name, 'BASE') AS scenario_name, sum({_DOC_TOTAL_SQL}) AS v
  FROM h WHERE h_valid_to = 99991231235959 AND measure.name = 'PV' AND valuationDate IS NOT NULL GROUP BY ALL
),
i AS (
  SELECT s.t, s.d, s.scenario_name, s.v - b.v AS impact
  FROM s JOIN s b ON b.t = s.t AND b.d = s.d AND b.c IS NOT DISTINCT FROM s.c AND b.scenario_name = 'BASE'
  WHERE s.scenario_name <> 'BASE' AND s.v - b.v IS NOT NULL
),
g AS (
  SELECT d AS valuation_date, book_id, scenario_name, count(*) AS n_keys, CAST(sum(impact) AS DOUBLE) AS total_impact
  FROM i JOIN m ON m.t = i.t GROUP BY 1, 2, 3
)
SELECT *, row_number() OVER (PARTITION BY valuation_date, book_id ORDER BY total_impact, scenario_name) AS loss_rank FROM g"""



def risk_rollup_report(spark: SparkSession, base: str) -> DataFrame:
    """Final risk of each day at four levels: the whole day, desks, books, and scenarios within a book.

    Risk is added up by trade first.  Each trade then counts once in every group that it belongs to, also if it is in
    several books of a desk.  Trades in no known book are left out.
    """
    current = versioning.current_versions(risk_leaves(spark, base, points=["measureValue"]))
    per_trade = current.where(F.col(TRADE_ID).isNotNull()).groupBy(
        F.col(TRADE_ID).alias("trade_id"), F.col("valuationDate").alias("valuation_date"),
        F.col("measure.name").alias("measure_name"), F.col("scenario.name").alias("scenario"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(A.document_point_total()).alias("value"))
    held = A.trade_books(trade_index(spark, base)).join(books(spark, base).select("book_id", "desk"), "book_id")
    none = F.lit(None).cast("string")

    def level(name: str, desk: Column, book: Column) -> Column:
        return F.struct(F.lit(name).alias("level"), desk.alias("desk"), book.alias("book_id"))

    desk, book = F.col("desk"), F.col("book_id")
    groups = held.select("trade_id", F.inline(F.array(
        level("day", none, none), level("desk", desk, none), level("book", desk, book), level("scenario", desk, book)))).distinct()
    scenario = F.when(F.col("level") == "scenario", F.col("scenario")).alias("scenario_name")
    return per_trade.join(groups, "trade_id").groupBy(
        "level", "valuation_date", "desk", "book_id", scenario, "measure_name"
    ).agg(F.sum("n").alias("n_documents"), F.sum("value").alias("total_value"))


_TRADE_BOOKS_SQL = """
tb AS (SELECT DISTINCT "index".tradeId AS t, "index".bookId AS b FROM trade_index
       WHERE "index".tradeId IS NOT NULL AND "index".bookId IS NOT NULL)"""

RISK_ROLLUP_REPORT_SQL = f"""
WITH {HISTORY_CTE}, {_TRADE_BOOKS_SQL},
c AS (SELECT row_number() OVER () AS i, riskSource.tradeId AS t, valuationDate AS d, measure.name AS m, scenario.name AS s,
             list_sum(list_filter(list_transform(axisDetails.axisPoints, lambda p: p.measureValue), lambda v: v IS NOT NULL)) AS v
      FROM h WHERE h_valid_to = 99991231235959),
j AS (SELECT c.*, books.desk AS desk, books.book_id AS b FROM c JOIN tb ON tb.t = c.t JOIN books ON books.book_id = tb.b),
l AS (SELECT DISTINCT i, d, m, v, 'day' AS level, NULL::VARCHAR AS desk, NULL::VARCHAR AS b, NULL::VARCHAR AS s FROM j
      UNION ALL SELECT DISTINCT i, d, m, v, 'desk', desk, NULL, NULL FROM j
      UNION ALL SELECT DISTINCT i, d, m, v, 'book', desk, b, NULL FROM j
      UNION ALL SELECT DISTINCT i, d, m, v, 'scenario', desk, b, s FROM j)
SELECT level, d AS valuation_date, desk, b AS book_id, s AS scenario_name, m AS measure_name, count(*) AS n_documents,
       CAST(sum(v) AS DOUBLE) AS total_value
FROM l GROUP BY ALL"""


def book_change_explain(spark: SparkSession, base: str) -> DataFrame:
    """Why each book's final risk differs from the previous day's: new trades, trades gone, and moves of the others.

    Each trade's value of a day is seen twice, as that day's and as the one before the next day's; one aggregation
    brings the two together.
    """
    current = versioning.current_versions(risk_leaves(spark, base, points=["measureValue"]))
    current = current.where(F.col(TRADE_ID).isNotNull() & F.col("valuationDate").isNotNull())
    days = current.select(F.col("valuationDate").alias("day")).distinct()
    days = days.withColumn("next_day", F.lead("day").over(Window.orderBy("day"))).withColumn("first", F.min("day").over(Window.partitionBy()))
    values = current.groupBy(
        F.col(TRADE_ID).alias("trade_id"), F.col("valuationDate").alias("day"), F.col("measure.name").alias("measure_name")
    ).agg(F.sum(A.document_point_total()).alias("value")).where("value is not null").join(days, "day")
    none = F.lit(None).cast("double")

    def side(day: Column, new: Column, old: Column) -> Column:
        return F.struct(day.alias("valuation_date"), new.alias("new"), old.alias("old"))

    own = side(F.when(F.col("day") != F.col("first"), F.col("day")), F.col("value"), none)
    sides = values.select("trade_id", "measure_name", F.inline(F.array(own, side(F.col("next_day"), none, F.col("value")))))
    sides = sides.where("valuation_date is not null")
    trades = sides.groupBy("trade_id", "measure_name", "valuation_date").agg(F.max("new").alias("new"), F.max("old").alias("old"))

    def total(which: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, value)), F.lit(0.0))

    new, old = F.col("new"), F.col("old")
    parts = trades.join(A.trade_books(trade_index(spark, base)), "trade_id").groupBy("valuation_date", "book_id", "measure_name").agg(
        total(old.isNull(), new).alias("new_value"), total(new.isNull(), -old).alias("gone_value"),
        total(new.isNotNull() & old.isNotNull(), new - old).alias("moved_value"))
    return parts.withColumn("total_change", F.col("new_value") + F.col("gone_value") + F.col("moved_value"))


BOOK_CHANGE_EXPLAIN_SQL = f"""
WITH {HISTORY_CTE}, {_TRADE_BOOKS_SQL},
c AS (SELECT riskSource.tradeId AS t, valuationDate AS d, measure.name AS m, unnest(coalesce(axisDetails.axisPoints, [NULL])).measureValue AS v
      FROM h WHERE h_valid_to = 99991231235959 AND valuationDate IS NOT NULL AND riskSource.tradeId IS NOT NULL),
n AS (SELECT d, lag(d) OVER (ORDER BY d) AS p FROM (SELECT DISTINCT valuationDate AS d FROM h
      WHERE h_valid_to = 99991231235959 AND valuationDate IS NOT NULL AND riskSource.tradeId IS NOT NULL)),
v AS (SELECT b, t, d, m, sum(v) AS v FROM c JOIN tb USING (t) WHERE v IS NOT NULL GROUP BY ALL),
x AS (SELECT n.d, v.b, v.m, v.t, v.v AS new, NULL::DOUBLE AS old FROM v JOIN n ON n.d = v.d WHERE n.p IS NOT NULL
      UNION ALL SELECT n.d, v.b, v.m, v.t, NULL, v.v FROM v JOIN n ON n.p = v.d),
y AS (SELECT d, b, m, t, max(new) AS new, max(old) AS old FROM x GROUP BY ALL)
SELECT d AS valuation_date, b AS book_id, m AS measure_name,
       CAST(coalesce(sum(new) FILTER (WHERE old IS NULL), 0) AS DOUBLE) AS new_value,
       CAST(coalesce(-sum(old) FILTER (WHERE new IS NULL), 0) AS DOUBLE) AS gone_value,
       CAST(coalesce(sum(new - old), 0) AS DOUBLE) AS moved_value, new_value + gone_value + moved_value AS total_change
FROM y GROUP BY ALL"""


def curve_risk_charge(spark: SparkSession, base: str, measure: str = "DELTA", least: float = 0.4, decay: float = 0.03) -> DataFrame:
    """Each book's risk on a curve as one figure, in which neighbouring tenors of opposite sign partly offset each other.

    Two tenors offset the more, the nearer they are in proportion to the shorter one, and never less than ``least``.
    Values are added up by tenor first, so a group holds one pair of numbers for each tenor of its curve.
    """
    risk = risk_leaves(spark, base, extra=("riskFactor1.curveId",), points=("xAxisPoints.value", "measureValue"))
    current = versioning.current_versions(risk.where(F.col("measure.name") == measure))
    points = current.where("valuationDate is not null and riskFactor1.curveId is not null").select(
        F.col(TRADE_ID).alias("trade_id"), F.col("valuationDate").alias("valuation_date"),
        F.col("riskFactor1.curveId").alias("curve_id"), F.inline(A.valued_points()))
    years = A.number(F.col("xAxisPoints.value"))
    by_trade = points.withColumn("x", years).where((F.col("x") > 0) & (F.col("x") < float("inf"))).groupBy(
        "trade_id", "valuation_date", "curve_id", "x").agg(F.sum("measureValue").alias("s"))
    by_tenor = by_trade.join(A.trade_books(trade_index(spark, base)), "trade_id").groupBy(
        "valuation_date", "book_id", "curve_id", "x").agg(F.sum("s").alias("s"))
    curves = by_tenor.groupBy("valuation_date", "book_id", "curve_id").agg(
        F.array_sort(F.collect_list(F.struct("x", "s"))).alias("tenors"), F.sum(F.abs("s")).alias("gross_value"))

    def shared(a: Column, b: Column) -> Column:
        near = F.exp(-decay * F.abs(a["x"] - b["x"]) / F.least(a["x"], b["x"]))
        return F.greatest(F.lit(least), near) * a["s"] * b["s"]

    square = F.aggregate("tenors", F.lit(0.0), lambda total, a: total + F.aggregate(
        "tenors", F.lit(0.0), lambda part, b: part + shared(a, b)))
    return curves.select("valuation_date", "book_id", "curve_id", "gross_value", F.sqrt(F.greatest(square, F.lit(0.0))).alias("charge"))


CURVE_RISK_CHARGE_SQL = f"""
WITH {HISTORY_CTE}, {_TRADE_BOOKS_SQL},
p AS (SELECT riskSource.tradeId AS t, valuationDate AS d, riskFactor1.curveId AS c, unnest(axisDetails.axisPoints) AS p
      FROM h WHERE h_valid_to = 99991231235959 AND measure.name = 'DELTA' AND valuationDate IS NOT NULL AND riskFactor1.curveId IS NOT NULL),
s AS (SELECT d, b, c, TRY_CAST(p.xAxisPoints.value AS DOUBLE) AS x, sum(p.measureValue) AS s
      FROM p JOIN tb USING (t) WHERE p.measureValue IS NOT NULL AND TRY_CAST(p.xAxisPoints.value AS DOUBLE) > 0 GROUP BY ALL),
g AS (SELECT d, b, c, sum(abs(s)) AS gross FROM s GROUP BY ALL),
q AS (SELECT i.d, i.b, i.c, sum(greatest(0.4, exp(-0.03 * abs(i.x - j.x) / least(i.x, j.x))) * i.s * j.s) AS q
      FROM s i JOIN s j ON i.d = j.d AND i.b = j.b AND i.c = j.c GROUP BY ALL)
SELECT d AS valuation_date, b AS book_id, c AS curve_id, CAST(gross AS DOUBLE) AS gross_value, CAST(sqrt(greatest(q, 0)) AS DOUBLE) AS charge
FROM g JOIN q USING (d, b, c)"""
