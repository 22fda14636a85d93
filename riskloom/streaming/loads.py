"""Incremental loading of drop files with Structured Streaming.

New drop files are picked up by a file stream source with the fixed record
schema (no inference) and written by ``foreachBatch``.  Progress lives in
the query's checkpoint, so a stopped job resumes after the last committed
micro-batch.  ``foreachBatch`` is at-least-once: a micro-batch may run again
after a failure.  Every row therefore carries the id of the load that wrote
it (checkpoint identity plus batch id), and a micro-batch first replaces
whatever rows its own earlier attempt left.

* Append loading writes each micro-batch into its own ``load_id``
  sub-partition of each business day, so a retry overwrites exactly its own
  files and nothing else.
* Versioned loading keeps the history itself as the state: for the partitions
  a micro-batch touches it reads the stored rows (minus the batch's own
  earlier attempt), adds the batch, rebuilds the versions there and replaces
  just those partitions.  The rebuild is order-free and idempotent, so
  late files, retries and restarts all converge to the same history.  No
  watermark is used: late corrections must be applied, never dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.functions.validity import is_open
from riskloom.operators import aggregates as A
from riskloom.plans.loads import merge_load
from riskloom.schema import DROP_DAY, RECORD_DDL, VALUATION_DATE
from riskloom.sources import sinks
from riskloom.sources.drops import conform
from riskloom.sources.raw import LINE_META, parse_lines, triage

LOAD_ID = "load_id"
DROP_DDL = f"{RECORD_DDL}, drop_day int, arrived_at timestamp"
RAW_LINE_DDL = "line_id bigint, drop_day int, file_name string, line_no int, line string"
EVERY_15_MINUTES = "15 minutes"


def drop_stream(spark: SparkSession, landing: str, fmt: str = "parquet", schema: str = DROP_DDL,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of delivered documents from files landing under ``landing``.

    Documents that carry no drop day get the date of the folder their file landed in.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{8})/[^/]*$", 1)
    day = F.coalesce(F.col(DROP_DAY), F.when(folder != "", folder).cast("int"))
    return reader.load(landing).withColumn(DROP_DAY, day)


def raw_line_stream(spark: SparkSession, landing: str, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw drop lines (id, folder, file, position, text)."""
    return drop_stream(spark, landing, fmt, RAW_LINE_DDL, max_files_per_trigger)


def load_id(checkpoint: str, batch_id: int) -> str:
    """Identity of one micro-batch of one query: stable across retries and restarts."""
    return f"{hashlib.sha1(checkpoint.encode()).hexdigest()[:12]}-{batch_id:09d}"


class AppendLoader:
    """``foreachBatch`` writer appending each micro-batch as delivered."""

    def __init__(self, target: str, checkpoint: str):
        self.target, self.checkpoint = target, checkpoint

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = conform(batch, extra=[DROP_DAY]).withColumn(LOAD_ID, F.lit(load_id(self.checkpoint, batch_id)))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(VALUATION_DATE, LOAD_ID).parquet(self.target))


class VersionedLoader:
    """``foreachBatch`` writer merging each micro-batch into a versioned history.

    ``by`` is the layout of a history that is not stored yet.
    """

    def __init__(self, target: str, checkpoint: str, by: Sequence[str] = sinks.BY_DAY):
        self.target, self.checkpoint, self.by = target, checkpoint, by

    def merge(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> list:
        """Rebuild and replace the partitions the batch touches; return their days."""
        rows = conform(batch, extra=[DROP_DAY]).withColumn(LOAD_ID, F.lit(load_id(self.checkpoint, batch_id)))
        return list({day for day, *_ in merge_load(spark, rows, self.target, LOAD_ID, self.by)})

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.merge(batch.sparkSession, batch, batch_id)


class ScenarioTotalsUpdater(VersionedLoader):
    """Versioned loading plus per-day scenario totals of the current risk.

    After merging a micro-batch, the totals of the business days it touched
    are recomputed from the stored history and replace those days in the
    totals table; other days keep their totals.  Each touched day also gets
    an empty marker row (``n_documents = 0``), so a day left with no current
    risk is still replaced; :func:`read_scenario_totals` drops the markers.
    """

    def __init__(self, history: str, totals: str, checkpoint: str):
        super().__init__(history, checkpoint)
        self.totals = totals

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = self.merge(spark, batch, batch_id)
        if not days:
            return
        current = sinks.read_history(spark, self.target).where(sinks.partitions_filter([(d,) for d in days]))
        current = current.where(is_open())
        totals = current.groupBy(
            F.col(VALUATION_DATE),
            F.col("scenario.name").alias("scenario_name"),
            F.col("measure.name").alias("measure_name"),
        ).agg(
            F.count(F.lit(1)).alias("n_documents"),
            F.sum(A.document_point_total()).alias("total_value"),
        )
        markers = spark.createDataFrame([(d,) for d in days], f"{VALUATION_DATE} int").select(
            VALUATION_DATE,
            F.lit(None).cast("string").alias("scenario_name"),
            F.lit(None).cast("string").alias("measure_name"),
            F.lit(0).cast("long").alias("n_documents"),
            F.lit(None).cast("double").alias("total_value"),
        )
        sinks.staged_overwrite_days(spark, totals.unionByName(markers), self.totals)


def read_scenario_totals(spark: SparkSession, totals: str) -> DataFrame:
    """The stored per-day scenario totals, without the per-day marker rows."""
    return sinks.read_history(spark, totals).where(F.col("n_documents") > 0).select(
        F.col(VALUATION_DATE).alias("valuation_date"), "scenario_name", "measure_name", "n_documents", "total_value"
    )


class RawLineTriage:
    """``foreachBatch`` writer loading good raw lines and quarantining bad ones."""

    def __init__(self, history: str, quarantine: str, checkpoint: str):
        self.history, self.quarantine, self.checkpoint = history, quarantine, checkpoint

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lid = load_id(self.checkpoint, batch_id)
        judged = triage(parse_lines(batch, keep=(*LINE_META, "line"))).withColumn(LOAD_ID, F.lit(lid))
        judged = judged.persist()
        try:
            good = conform(judged.where(F.col("reason").isNull()), extra=[DROP_DAY, "line_id", LOAD_ID])
            (good.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy(VALUATION_DATE, LOAD_ID).parquet(self.history))
            bad = judged.where(F.col("reason").isNotNull()).select(*LINE_META, "line", "reason", LOAD_ID)
            (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy(LOAD_ID).parquet(self.quarantine))
        finally:
            judged.unpersist()


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Quarantined lines with their reasons; empty when every line was good."""
    return spark.read.schema(f"{RAW_LINE_DDL}, reason string, {LOAD_ID} string").parquet(quarantine)


def start(stream: DataFrame | DataStreamWriter, writer, checkpoint: str, name: str | None = None,
          trigger: str = EVERY_15_MINUTES, available_now: bool = False) -> StreamingQuery:
    """Start a ``foreachBatch`` query; ``available_now`` drains what has landed and stops."""
    w = stream.writeStream if isinstance(stream, DataFrame) else stream
    w = w.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()


def incremental_load(spark: SparkSession, landing: str, target: str, checkpoint: str, versioned: bool = False,
                     trigger: str = EVERY_15_MINUTES, available_now: bool = False,
                     max_files_per_trigger: int | None = None, fmt: str = "parquet",
                     by: Sequence[str] = sinks.BY_DAY) -> StreamingQuery:
    """Load new drop files into the history, as delivered or versioned.

    With ``by=BY_DAY_AND_MEASURE``, a versioned load of a new history stores each measure of a day by itself, so
    that later batches rewrite only the measures that they deliver.
    """
    stream = drop_stream(spark, landing, fmt, max_files_per_trigger=max_files_per_trigger)
    writer = VersionedLoader(target, checkpoint, by) if versioned else AppendLoader(target, checkpoint)
    return start(stream, writer, checkpoint, trigger=trigger, available_now=available_now)


def json_folder_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                       trigger: str = EVERY_15_MINUTES, available_now: bool = False,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep a versioned history up to date from JSON-lines files that land in ``landing``'s dated folders.

    Each line that is one complete JSON object gives one document, whose drop day is the folder's date.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    day = F.regexp_extract("_metadata.file_path", r"/(\d{8})/[^/]*$", 1).cast("int")
    lines = reader.text(landing.rstrip("/") + "/" + "[0-9]" * 8).select(day.alias(DROP_DAY), F.col("value").alias("line"))
    documents = parse_lines(lines, keep=(DROP_DAY,)).where("well_formed")
    return start(documents, VersionedLoader(target, checkpoint), checkpoint, trigger=trigger, available_now=available_now)


def scenario_totals_stream(spark: SparkSession, landing: str, history: str, totals: str, checkpoint: str,
                           trigger: str = EVERY_15_MINUTES, available_now: bool = False,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-day scenario totals of the current risk up to date as files land."""
    stream = drop_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    return start(stream, ScenarioTotalsUpdater(history, totals, checkpoint), checkpoint,
                 trigger=trigger, available_now=available_now)


def raw_triage_stream(spark: SparkSession, landing: str, history: str, quarantine: str, checkpoint: str,
                      trigger: str = EVERY_15_MINUTES, available_now: bool = False,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Parse raw lines as they land: good documents to the history, bad lines to quarantine."""
    stream = raw_line_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    return start(stream, RawLineTriage(history, quarantine, checkpoint), checkpoint,
                 trigger=trigger, available_now=available_now)
