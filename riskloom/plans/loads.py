"""Load and layout jobs: bulk and versioned loads, backfill, reloads, exports.

Each job writes under a target folder (by default a fresh folder in the
shared checkpoint area, ``spark.checkpoint.dir``) and returns the stored
result read back, so what is returned is what a later reader sees.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import versioning
from riskloom.functions.validity import known_at
from riskloom.operators.joins import (
    BROADCAST_ID_LIMIT,
    book_risk_as_of,
    book_trade_ids,
    broadcast_if_small,
    restrict_to_trades,
)
from riskloom.plans import books
from riskloom.plans import defaults as D
from riskloom.plans.sql_common import HISTORY_CTE, OPEN_SQL, SUMMARY_COLUMNS, delivered_report, history_report
from riskloom.schema import DROP_DAY, MEASURE_NAME, TRADE_ID, VALID_FROM, VALID_TO, VALUATION_DATE, summary_columns
from riskloom.session import work_path
from riskloom.sources import sinks
from riskloom.sources.drops import conform, day_folders, select_drop_days
from riskloom.sources.raw import parse_lines
from riskloom.sources.tables import risk_drops, trade_id_lists, trade_index


#: Column of a stored history that keeps each document's end as delivered.
DELIVERED_TO = "delivered_to"


def versioned_load(spark: SparkSession, batch: DataFrame, target: str, load_col: str | None = None,
                   by: Sequence[str] = sinks.BY_DAY) -> None:
    """Close the stored open versions of the batch's keys, then append the batch.

    Only the partitions that the batch touches are read and rewritten (business
    day and measure are part of the version key, so no other can change); the
    update is staged and then replaces them.  Keys absent from the batch stay
    open.  A late batch still closes newer stored versions: last load wins.

    ``load_col`` names a column identifying the batch (one value per batch,
    such as its drop day).  Stored rows carrying the batch's value are
    dropped first, so applying a batch again after a failure replaces its own
    rows instead of duplicating them; closing is idempotent.  ``by`` is the
    layout where nothing is stored yet.
    """
    _update(spark, batch, target, _appended, load_col, by)


#: Most keys of a batch that are sent to every task that rewrites stored documents.
BROADCAST_KEY_LIMIT = 500_000


def _appended(stored: DataFrame, batch: DataFrame, by: Sequence[str]) -> tuple[DataFrame, bool]:
    """The stored rows closed by the batch, and the batch; and whether they lie as they are to be stored."""
    starts = versioning.batch_start_per_key(batch)
    if starts.count() > BROADCAST_KEY_LIMIT:
        return versioning.append_large_batch(stored, batch, starts), True
    new = sinks.clustered(sinks.laid_out(batch, by), by).select(*batch.columns)
    return versioning.close_open_versions(stored, starts).unionByName(new), True


def _merged(stored: DataFrame, batch: DataFrame, by: Sequence[str]) -> tuple[DataFrame, bool]:
    return versioning.rebuild_arranged(stored.unionByName(batch)), True


def merge_load(spark: SparkSession, batch: DataFrame, target: str, load_col: str | None = None,
               by: Sequence[str] = sinks.BY_DAY) -> list[tuple]:
    """Add a batch to a stored history so that every version ends where the next one starts, whatever came first.

    Late documents may thus be closed on arrival.  Only the partitions that the batch touches are read and
    rewritten; they are returned.  ``load_col`` and ``by`` are those of :func:`versioned_load`.
    """
    return _update(spark, batch, target, _merged, load_col, by)


def _update(spark: SparkSession, batch: DataFrame, target: str,
            merged: Callable[[DataFrame, DataFrame, Sequence[str]], tuple[DataFrame, bool]],
            load_col: str | None, by: Sequence[str]) -> list[tuple]:
    """Replace the partitions that the batch touches by ``merged(stored rows, batch, layout)``."""
    sinks.finish_replacements(spark, target)
    known = sinks.has_history(spark, target)
    by = sinks.stored_by(spark, target) if known else by
    # The batch is read several times (its partitions, its key starts, the append).
    batch = batch.persist()
    try:
        touched = sinks.touched_partitions(batch, by)
        if touched:
            stored = batch.limit(0)
            if known:
                stored = sinks.read_history(spark, target).where(sinks.partitions_filter(touched)).select(*batch.columns)
            if load_col is not None:
                # Compared as text: Spark writes numbers into the code that it compiles, and would compile it for each load.
                load = F.col(load_col).cast("string")
                own = [r[0] for r in batch.select(load).distinct().collect()]
                for value in own:
                    stored = stored.where(~load.eqNullSafe(F.lit(value)))
            rows, arranged = merged(stored, batch, by)
            sinks.staged_overwrite_days(spark, rows, target, by=by, arranged=arranged)
        return touched
    finally:
        batch.unpersist()


def drop_bulk_load(spark: SparkSession, base: str, target: str | None = None,
                   start_day: int = D.DROP_START, num_days: int = D.DROP_DAYS) -> DataFrame:
    """Append consecutive drop days to the history as delivered.

    The days must all have been delivered (a missing one fails the load);
    rows are conformed to the fixed record schema and appended partitioned by
    business day, without expiry or de-duplication.
    """
    target = target or work_path(spark, "drop_bulk_load")
    batch = conform(select_drop_days(risk_drops(spark, base), start_day, num_days), extra=[DROP_DAY])
    sinks.bulk_append(batch, target)
    return sinks.read_history(spark, target).select(*summary_columns(), DROP_DAY)


def drop_versioned_load(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load every drop day, oldest first, each with expiry before append.

    Resumable: when ``target`` already holds loaded days, loading restarts at
    the latest drop day found there (re-applied, replacing its own rows, in
    case it was cut short) and continues with the later ones.
    """
    target = target or work_path(spark, "drop_versioned_load")
    drops = risk_drops(spark, base)
    days = sorted(r[0] for r in drops.select(DROP_DAY).distinct().collect())
    sinks.finish_replacements(spark, target)
    if sinks.has_history(spark, target):
        loaded = sinks.read_history(spark, target).agg(F.max(DROP_DAY)).first()[0]
        if loaded is not None:
            days = [d for d in days if d >= loaded]
    for day in days:
        batch = conform(drops.where(F.col(DROP_DAY) == day), extra=[DROP_DAY])
        versioned_load(spark, batch, target, load_col=DROP_DAY)
    return sinks.read_history(spark, target).select(*summary_columns(), DROP_DAY)


def drop_replay_load(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The history a day-by-day last-load-wins load leaves, built in one pass.

    Gives the same rows as :func:`drop_versioned_load` without a write per
    drop day: each row delivered open is closed by the smallest start of its
    key in the earliest later drop day holding the key.  Suited to backfills
    of many days, where the sequential load would rewrite each day once per
    batch that touches it.
    """
    target = target or work_path(spark, "drop_replay_load")
    replayed = versioning.replay_batches(conform(risk_drops(spark, base), extra=[DROP_DAY]), DROP_DAY)
    sinks.replace_collection(replayed, target, arranged=True)
    return sinks.read_history(spark, target).select(*summary_columns(), DROP_DAY)


def history_backfill(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Rebuild the whole versioned history in one pass and store it by business day.

    The rebuild is order-free and idempotent, and the write replaces the
    target, so rerunning the job leaves the same table.
    """
    target = target or work_path(spark, "history_backfill")
    history = versioning.rebuild_arranged(conform(risk_drops(spark, base), extra=[DROP_DAY]))
    sinks.replace_collection(history, target, arranged=True)
    return sinks.read_history(spark, target).select(*summary_columns())


def stored_day_snapshot(spark: SparkSession, base: str, target: str | None = None, day: int = D.DAY,
                        at: int = D.AT) -> DataFrame:
    """One business day as known at ``at``, answered from the stored history.

    The history is rebuilt and stored by business day (when ``target`` holds
    none yet); the question is then a partition-pruned read of one day and a
    validity filter, with no versioning at query time.  This is how report
    clients would query a maintained history.
    """
    target = target or work_path(spark, "stored_day_snapshot")
    _ensure_history(spark, base, target)
    return history_day_snapshot(spark, target, day, at)


def _ensure_history(spark: SparkSession, base: str, target: str) -> None:
    """Store the rebuilt history at ``target`` unless it holds one."""
    if not sinks.has_history(spark, target):
        history = versioning.rebuild_arranged(conform(risk_drops(spark, base), extra=[DROP_DAY]))
        sinks.replace_collection(history, target, arranged=True)


def stored_book_risk_as_of(spark: SparkSession, base: str, target: str | None = None,
                           book_ids: Sequence[str] = D.BOOKS, from_before: int = D.AT,
                           to_after: int = D.AT) -> DataFrame:
    """Risk of the books' trades valid across the bounds, answered from the stored history.

    The history is stored first when ``target`` holds none; later reports on
    the same target reuse it.  The report is one filtered scan and a semi-join.
    """
    target = target or work_path(spark, "stored_book_risk_as_of")
    _ensure_history(spark, base, target)
    stored = sinks.read_history(spark, target).where(
        (F.col(VALID_FROM) < F.lit(from_before)) & (F.col(VALID_TO) > F.lit(to_after)))
    ids = book_trade_ids(trade_index(spark, base), book_ids)
    return restrict_to_trades(stored, ids).select(*summary_columns())


def json_folder_load(spark: SparkSession, folder: str, target: str, start_day: int, num_days: int,
                     expire: bool = True) -> DataFrame:
    """Load consecutive dated folders of JSON-lines files into the history, one day after the other.

    Each day closes the stored open versions of its keys before it is
    appended; with ``expire`` off it is only appended.  A missing folder fails
    before anything is loaded.  Lines that are not one complete JSON object
    give no document.  Returns the stored history.
    """
    paths = [(int(d), f"{folder.rstrip('/')}/{d}") for d in day_folders(start_day, num_days)]
    missing = [path for _, path in paths if not sinks.path_exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"drop folders missing: {missing}")
    for day, path in paths:
        lines = parse_lines(spark.read.text(path), keep=(), line_col="value").where("well_formed")
        batch = conform(lines.withColumn(DROP_DAY, F.lit(day)), extra=[DROP_DAY])
        if expire:
            versioned_load(spark, batch, target)
        else:
            sinks.bulk_append(batch, target)
    return sinks.read_history(spark, target).select(*summary_columns(), DROP_DAY)


def history_day_snapshot(spark: SparkSession, history: str, day: int, at: int) -> DataFrame:
    """Rows of a stored history for ``day`` known at ``at`` (one pruned partition)."""
    stored = sinks.read_history(spark, history).where(F.col(VALUATION_DATE) == F.lit(day))
    return stored.where(known_at(at)).select(*summary_columns())


def _partitions_holding(stored: DataFrame, chosen: Column, by: Sequence[str]) -> tuple[list[tuple], list[tuple]]:
    """The partitions with rows that ``chosen`` (never null) selects, and those of them that hold no others."""
    held = stored.groupBy(*by).agg(F.max(chosen).alias("some"), F.min(chosen).alias("all")).where("some").collect()
    return [tuple(r)[: len(by)] for r in held], [tuple(r)[: len(by)] for r in held if r["all"]]


def withdraw_batches(spark: SparkSession, target: str, start: int, end: int) -> None:
    """Take the documents of batches run in ``[start, end)`` out of a stored history that keeps ``delivered_to``.

    The versions that they had closed open again, or end where the next remaining one starts.  Only the partitions
    that held such documents are rewritten; repeating a withdrawal changes nothing, also after an interruption.
    """
    sinks.finish_replacements(spark, target)
    stored = sinks.read_history(spark, target)
    ran = F.col("valuationContext.batcTimestamp")
    faulty = F.coalesce((ran >= start) & (ran < end), F.lit(False))
    touched, emptied = _partitions_holding(stored, faulty, sinks.stored_by(spark, target))
    if touched:
        remaining = stored.where(sinks.partitions_filter(touched) & ~faulty).withColumn(VALID_TO, F.col(DELIVERED_TO))
        sinks.staged_overwrite_days(spark, versioning.rebuild_arranged(remaining), target, emptied, arranged=True)


def withdraw_faulty_batches(spark: SparkSession, base: str, target: str | None = None, start: int = D.FAULTY_START,
                            end: int = D.FAULTY_END) -> DataFrame:
    """Withdraw faulty batch runs from the stored history and reopen the versions that they had closed.

    The history is stored first, with the delivered ends beside the computed ones, when ``target`` holds none.
    """
    target = target or work_path(spark, "withdraw_faulty_batches")
    if not sinks.has_history(spark, target):
        drops = conform(risk_drops(spark, base), extra=[DROP_DAY]).withColumn(DELIVERED_TO, F.col(VALID_TO))
        sinks.replace_collection(versioning.rebuild_arranged(drops), target, arranged=True)
    withdraw_batches(spark, target, start, end)
    return sinks.read_history(spark, target).select(*summary_columns())


def archive_superseded(spark: SparkSession, store: str, archive: str, cutoff: int) -> None:
    """Move the documents of a stored history that ended at or before ``cutoff`` to an archive.

    No snapshot at or after the cutoff changes.  The documents are written to a
    part of the archive of their own before they leave the store, and the part
    counts only once a record says that they have left it.  So a document is
    always in one of the two: an interrupted move that had not begun to change
    the store is void, and any other is completed by the next load or move.

    Load late versions that started before the cutoff first; afterwards they
    find no archived version to end at.  A store that is reloaded as a whole
    needs a new archive.
    """
    sinks.finish_replacements(spark, store)
    stored, by = sinks.read_history(spark, store), sinks.stored_by(spark, store)
    ended = F.coalesce(F.col(VALID_TO) <= cutoff, F.lit(False))
    touched, emptied = _partitions_holding(stored, ended, by)
    if touched:
        part = uuid4().hex
        held = stored.where(sinks.partitions_filter(touched))
        sinks.write_partitions(held.where(ended).write, spark, f"{archive}/{MOVE}={part}", by)
        sinks.staged_overwrite_days(spark, held.where(~ended), store, emptied, record=f"{archive}/{MOVES}/{part}", arranged=True)


#: Folder of the records of finished moves in an archive, and the column that numbers its parts.
MOVES, MOVE = "_moves", "move"


def read_archive(spark: SparkSession, store: str, archive: str) -> DataFrame:
    """The archived documents, after completing a move that was interrupted."""
    sinks.finish_replacements(spark, store)
    parts = sinks.children(spark, f"{archive}/{MOVES}")
    if not parts:
        return sinks.read_history(spark, store).limit(0)
    return sinks.read_history(spark, archive, [f"{MOVE}={part}" for part in parts]).drop(MOVE)


def history_archive_superseded(spark: SparkSession, base: str, store: str | None = None, archive: str | None = None,
                               cutoff: int = D.ARCHIVE_CUTOFF) -> DataFrame:
    """Archive what was superseded by ``cutoff``; returns every document with the location where it now lies.

    The history is stored first when ``store`` holds none.
    """
    store = store or work_path(spark, "history_archive_superseded")
    _ensure_history(spark, base, store)
    archive = archive or f"{store}.archive"
    archive_superseded(spark, store, archive, cutoff)
    moved = read_archive(spark, store, archive).select(F.lit("archive").alias("location"), *summary_columns())
    return moved.union(sinks.read_history(spark, store).select(F.lit("store").alias("location"), *summary_columns()))


def measure_rerun_load(spark: SparkSession, base: str, target: str | None = None, measure: str = D.RERUN_MEASURE,
                       ran_from: int = D.RERUN_FROM) -> DataFrame:
    """Load the evening rerun of one measure into the stored history, without touching any other measure.

    The rerun is what batches run at or after the time of day ``ran_from`` (HHmmss) delivered of the measure.  The
    history of all other documents is stored first, by day and measure, when ``target`` holds none.
    """
    target = target or work_path(spark, "measure_rerun_load")
    drops = conform(risk_drops(spark, base), extra=[DROP_DAY])
    rerun = (F.col(MEASURE_NAME) == measure) & (F.col("valuationContext.batcTimestamp") % 1_000_000 >= ran_from)
    drops = drops.withColumn(RERUN, F.coalesce(rerun, F.lit(False)))
    if not sinks.has_history(spark, target):
        history = versioning.rebuild_arranged(drops.where(~F.col(RERUN)))
        sinks.replace_collection(history, target, sinks.BY_DAY_AND_MEASURE, arranged=True)
    merge_load(spark, drops.where(RERUN), target, load_col=RERUN)
    return sinks.read_history(spark, target).select(*summary_columns())


#: Column of a stored history that marks what the rerun delivered, so that loading it again replaces its own rows.
RERUN = "rerun"


#: What the stored history is looked up by: batch time, trade and measure.
ACCESS_PATHS = ("valuationContext.batcTimestamp", TRADE_ID, MEASURE_NAME)


def one_store_lookups(spark: SparkSession, base: str, target: str | None = None, start: int = D.BATCH_START,
                      end: int = D.BATCH_END, trade_ids: Sequence[str] = D.TRADE_IDS[1:], measure: str = "THETA") -> DataFrame:
    """Risk by batch time, by trade and by measure, from one stored copy of the history.

    The copy interleaves the order of all three (written first when ``target`` holds none), so each lookup skips most
    of it.  A document that two lookups find is returned by both.
    """
    target = target or work_path(spark, "one_store_lookups")
    if not sinks.path_exists(spark, f"{target}/_SUCCESS"):
        history = versioning.rebuild_arranged(conform(risk_drops(spark, base), extra=[DROP_DAY]))
        sinks.write_interleaved(history, target, ACCESS_PATHS, arranged=True)
    stored, (batch, trade, name) = spark.read.parquet(target), map(F.col, ACCESS_PATHS)
    lookups = {"batch": (batch >= start) & (batch < end), "trade": trade.isin(list(trade_ids)), "measure": name == measure}
    found = [stored.where(wanted).select(F.lit(lookup).alias("lookup"), *summary_columns()) for lookup, wanted in lookups.items()]
    return reduce(DataFrame.union, found)


def collection_reset_reload(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Discard the stored history entirely and reload every delivered document."""
    target = target or work_path(spark, "collection_reset_reload")
    sinks.replace_collection(conform(risk_drops(spark, base), extra=[DROP_DAY]), target)
    return sinks.read_history(spark, target).select(*summary_columns(), DROP_DAY)


def trade_bucketed_layout(spark: SparkSession, base: str, path: str | None = None,
                          table: str | None = None, buckets: int = 64) -> DataFrame:
    """Store every document in a catalog table bucketed and sorted by trade id."""
    path = path or work_path(spark, "trade_bucketed_layout")
    table = table or "risk_by_trade_" + path.rstrip("/").rsplit("/", 1)[-1]
    sinks.write_bucketed_by_trade(conform(risk_drops(spark, base), extra=[DROP_DAY]), table, path, buckets)
    return spark.table(table).select(*summary_columns())


def bucketed_trade_lookup(spark: SparkSession, base: str, path: str | None = None, table: str | None = None,
                          buckets: int = 64, broadcast_limit: int = BROADCAST_ID_LIMIT) -> DataFrame:
    """Every stored document of the requested trade ids, read from the trade-bucketed layout.

    The layout (a catalog table bucketed and sorted by trade id) is written
    first unless ``table`` names one that exists.  The requested ids are semi-joined on ``trade_id``: a small id
    set is broadcast after a count; a large one is shuffled into the table's
    buckets while the stored side is read bucket by bucket, unshuffled.
    """
    path = path or work_path(spark, "bucketed_trade_lookup")
    table = table or "risk_by_trade_" + path.rstrip("/").rsplit("/", 1)[-1]
    if not spark.catalog.tableExists(table):
        sinks.write_bucketed_by_trade(conform(risk_drops(spark, base), extra=[DROP_DAY]), table, path, buckets)
    ids = trade_id_lists(spark, base).select(F.col("tradeId").alias("trade_id")).where(F.col("trade_id").isNotNull())
    ids = broadcast_if_small(ids.distinct(), broadcast_limit)
    return spark.table(table).join(ids, "trade_id", "left_semi").select(*summary_columns())


def access_path_layout(spark: SparkSession, base: str, target: str | None = None,
                       sort_by: Sequence[str] = (TRADE_ID, MEASURE_NAME)) -> DataFrame:
    """Rewrite every document partitioned by day and ordered by trade id and measure.

    Other access paths (batch timestamp; validTo, validFrom, measure name)
    are the same job with other ``sort_by`` columns.
    """
    target = target or work_path(spark, "access_path_layout")
    sinks.write_clustered(conform(risk_drops(spark, base), extra=[DROP_DAY]), target, sort_by)
    return sinks.read_history(spark, target).select(*summary_columns())


def book_risk_export(spark: SparkSession, base: str, path: str | None = None,
                     book_ids: Sequence[str] = D.BOOKS, from_before: int = D.AT,
                     to_after: int = D.AT) -> DataFrame:
    """Export the books' risk valid across the bounds as JSON lines, one document per line."""
    path = path or work_path(spark, "book_risk_export")
    docs = book_risk_as_of(risk_drops(spark, base), trade_index(spark, base), book_ids, from_before, to_after)
    sinks.export_json_lines(docs, path)
    return spark.read.text(path).select(F.col("value").alias("json"))


# Equivalent SQL of the stored results.
STORED_BOOK_RISK_AS_OF_SQL = books.BOOK_RISK_AS_OF_SQL

STORED_DAY_SNAPSHOT_SQL = (
    f"WITH {HISTORY_CTE}\nSELECT {SUMMARY_COLUMNS},\n  h_valid_to AS valid_to\nFROM h\n"
    "WHERE valuationDate = 20240315 AND validFrom <= 20240315200000 AND h_valid_to > 20240315200000"
)

MEASURE_RERUN_LOAD_SQL = history_report("true")

HISTORY_ARCHIVE_SUPERSEDED_SQL = (
    f"WITH {HISTORY_CTE}\nSELECT CASE WHEN h_valid_to <= 20240401000000 THEN 'archive' ELSE 'store' END AS location,"
    f"{SUMMARY_COLUMNS},\n  h_valid_to AS valid_to\nFROM h"
)

ONE_STORE_LOOKUPS_SQL = f"WITH {HISTORY_CTE}\n" + " UNION ALL ".join(
    f"SELECT '{lookup}' AS lookup,{SUMMARY_COLUMNS},\n  h_valid_to AS valid_to\nFROM h WHERE {wanted}"
    for lookup, wanted in {
        "batch": "valuationContext.batcTimestamp >= 20240310000000 AND valuationContext.batcTimestamp < 20240311000000",
        "trade": "riskSource.tradeId IN ('TR0000000005', 'TR0100000003')",
        "measure": "measure.name = 'THETA'",
    }.items())

DROP_BULK_LOAD_SQL = delivered_report("drop_day BETWEEN 20240329 AND 20240402", ", drop_day")

COLLECTION_RESET_RELOAD_SQL = delivered_report("true", ", drop_day")

HISTORY_BACKFILL_SQL = f"WITH {HISTORY_CTE}\nSELECT {SUMMARY_COLUMNS},\n  h_valid_to AS valid_to\nFROM h"

TRADE_BUCKETED_LAYOUT_SQL = delivered_report("true")

BUCKETED_TRADE_LOOKUP_SQL = delivered_report(
    "riskSource.tradeId IN (SELECT tradeId FROM trade_id_lists WHERE tradeId IS NOT NULL)"
)

ACCESS_PATH_LAYOUT_SQL = delivered_report("true")

_KEPT_BATCHES = """
kept AS (SELECT * FROM risk_drops WHERE NOT coalesce(
  valuationContext.batcTimestamp >= 20240318190000 AND valuationContext.batcTimestamp < 20240320190000, false))"""

WITHDRAW_FAULTY_BATCHES_SQL = (
    f"WITH {_KEPT_BATCHES},\n{HISTORY_CTE.replace('risk_drops', 'kept')}\n"
    f"SELECT {SUMMARY_COLUMNS},\n  h_valid_to AS valid_to\nFROM h"
)

# A row delivered open ends at the smallest start of its key in the earliest
# later drop day that holds the key; every other row keeps its delivered end.
DROP_VERSIONED_LOAD_SQL = DROP_REPLAY_LOAD_SQL = f"""
WITH b AS (
  SELECT riskSource.tradeId AS t, valuationDate AS d, valuationContext.description AS c,
         measure.name AS m, drop_day, min(validFrom) AS bf
  FROM risk_drops GROUP BY ALL
),
n AS (
  SELECT r.*, (SELECT min(b.drop_day) FROM b
               WHERE b.t IS NOT DISTINCT FROM r.riskSource.tradeId AND b.d IS NOT DISTINCT FROM r.valuationDate
                 AND b.c IS NOT DISTINCT FROM r.valuationContext.description
                 AND b.m IS NOT DISTINCT FROM r.measure.name AND b.drop_day > r.drop_day) AS next_day
  FROM risk_drops r
)
SELECT {SUMMARY_COLUMNS},
  CASE WHEN validTo = {OPEN_SQL} AND next_day IS NOT NULL THEN
    (SELECT b.bf FROM b WHERE b.t IS NOT DISTINCT FROM n.riskSource.tradeId
       AND b.d IS NOT DISTINCT FROM n.valuationDate AND b.c IS NOT DISTINCT FROM n.valuationContext.description
       AND b.m IS NOT DISTINCT FROM n.measure.name AND b.drop_day = n.next_day)
  ELSE validTo END AS valid_to,
  drop_day
FROM n"""
