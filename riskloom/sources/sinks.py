"""Writers for the risk history and its exports.

The history is Parquet partitioned by ``valuationDate``, or by day and measure
name.  Both are part of the version key, so a new version only ever closes
versions in its own partition, and every update rewrites just the partitions
that a batch touches.  Updates are staged beside the target first and copied
over the touched partitions only once the staged write has succeeded.  If a
copy is interrupted, the next load or append finishes it before it does
anything else; a write that replaces the whole collection discards it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.schema import MEASURE_NAME, RECORD_FIELDS, TRADE_ID, VALUATION_DATE

PARTITION = VALUATION_DATE

# Top-level copy of the measure name; a folder cannot tell an empty name from none.
MEASURE_PARTITION = "measureName"

# The layouts of a stored history.
BY_DAY = (PARTITION,)
BY_DAY_AND_MEASURE = (PARTITION, MEASURE_PARTITION)

# Files that a task may write to at once; each takes megabytes of memory for its columns.
OPEN_FILES = 10

# The same for documents that are appended as they come.  Their tasks meet most days, and sorting documents by day takes
# many times the memory of the files that they fill.
OPEN_FILES_APPENDED = 100

# Parts in which each bucket of the trade layout is written.  With 64 buckets that makes fewer than 200 shuffle
# partitions, up to which Spark writes rows straight to their partitions and need not buffer and spill them.
PARTS = 3


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, oldest first; none if it does not exist."""
    fs, p = _fs(spark, path)
    found = fs.listStatus(p) if fs.exists(p) else []
    return [f.getPath().getName() for f in sorted(found, key=lambda f: f.getModificationTime())]


def has_history(spark: SparkSession, target: str) -> bool:
    """Whether a load has stored any business day; a folder that a failed first write left has none."""
    return any(name.startswith(f"{PARTITION}=") for name in children(spark, target))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder or file this library created earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def stored_by(spark: SparkSession, target: str) -> tuple[str, ...]:
    """The partition columns of a stored history; by day where none is stored yet."""
    days = [name for name in children(spark, target) if name.startswith(f"{PARTITION}=")]
    inside = children(spark, f"{target}/{days[0]}") if days else []
    return BY_DAY_AND_MEASURE if any(name.startswith(f"{MEASURE_PARTITION}=") for name in inside) else BY_DAY


def read_history(spark: SparkSession, target: str, folders: Sequence[str] = ("",)) -> DataFrame:
    """Read a stored history, or some folders of it.

    The day partition comes back as an int column, measure names as text.
    """
    reader, paths = spark.read.option("basePath", target), [f"{target}/{f}" for f in folders]
    df = reader.parquet(*paths)
    if MEASURE_PARTITION in df.columns and df.schema[MEASURE_PARTITION].dataType != T.StringType():
        as_text = [T.StructField(f.name, T.StringType()) if f.name == MEASURE_PARTITION else f for f in df.schema]
        df = reader.schema(T.StructType(as_text)).parquet(*paths)
    return df.withColumn(PARTITION, F.col(PARTITION).cast("int"))


def laid_out(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """``df`` with the top-level columns that the layout needs."""
    if MEASURE_PARTITION not in by:
        return df.drop(MEASURE_PARTITION)
    return df.withColumn(MEASURE_PARTITION, F.when(F.col(MEASURE_NAME) != "", F.col(MEASURE_NAME)))


def touched_partitions(df: DataFrame, by: Sequence[str]) -> list[tuple]:
    """The partitions that the rows of ``df`` belong to (days, or days and measures: few, however many rows)."""
    return [tuple(r) for r in laid_out(df, by).select(*by).distinct().collect()]


def partitions_filter(partitions: Sequence[tuple]) -> Column:
    """Rows of the listed partitions of a stored history; ``None`` selects the null day or measure."""

    def one_of(column: str, values: set) -> Column:
        known = F.col(column).isin([v for v in values if v is not None])
        return known | F.col(column).isNull() if None in values else known

    measures: dict = {}
    for day, *measure in partitions:
        measures.setdefault(day, set()).update(measure)
    days: dict = {}
    for day, names in measures.items():
        days.setdefault(frozenset(names), set()).add(day)
    chosen = [one_of(PARTITION, group) & one_of(MEASURE_PARTITION, names) if names else one_of(PARTITION, group)
              for names, group in days.items()]
    return reduce(Column.__or__, chosen, F.lit(False))


def clustered(df: DataFrame, by: Sequence[str] = BY_DAY) -> DataFrame:
    """Group rows by partition into evenly sized tasks, sorted by trade id within each.

    The ``rebalance`` hint shuffles by partition and lets adaptive execution
    split one that is too large for one task and merge small ones, with no
    sampling pass.  Each task then writes one file per partition it holds, and
    every file is ordered by trade id, so Parquet row-group statistics let
    trade-id lookups skip most of a day.
    """
    cols = [F.col(c) for c in by]
    if "riskSource" in df.columns:
        cols.append(F.col(TRADE_ID))
    return df.hint("rebalance", *by).sortWithinPartitions(*cols)


def write_partitions(writer: DataFrameWriter, spark: SparkSession, path: str, by: Sequence[str],
                     open_files: int = OPEN_FILES) -> None:
    """Write rows into their partitions in the order in which they come.

    A task keeps a file open for each partition that it meets, and sorts only what exceeds ``open_files`` of them;
    sorting whole documents by partition would take many times the memory of the file that they fill.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, open_files)
    try:
        writer.partitionBy(*by).parquet(path)
    finally:
        spark.conf.set(key, before)


def bulk_append(df: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None,
                by: Sequence[str] = BY_DAY) -> None:
    """Append every row, in the layout of ``target``, with no expiry or de-duplication.

    ``by`` is the layout where nothing is stored yet.
    """
    if fmt == "parquet":
        spark = df.sparkSession
        finish_replacements(spark, target)
        by = stored_by(spark, target) if has_history(spark, target) else by
        writer = laid_out(df, by).write.mode("append").options(**(options or {}))
        write_partitions(writer, spark, target, by, OPEN_FILES_APPENDED)
    else:
        df.write.mode("append").format(fmt).options(**(options or {})).save(target)


def replace_collection(df: DataFrame, target: str, by: Sequence[str] = BY_DAY, arranged: bool = False) -> None:
    """Discard everything stored at ``target`` and write ``df`` in its place.

    Static overwrite: partitions the new data does not touch are removed too.
    Rows that are ``arranged`` by day and trade already are written as they lie.
    """
    discard_replacements(df.sparkSession, target)
    rows = laid_out(df, by) if arranged else clustered(laid_out(df, by), by)
    write_partitions(rows.write.mode("overwrite").option("partitionOverwriteMode", "static"), df.sparkSession, target, by)


def overwrite_days(df: DataFrame, target: str) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite)."""
    by = [c for c in BY_DAY_AND_MEASURE if c in df.columns]
    write_partitions(df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic"), df.sparkSession, target, by)


def _empty(spark: SparkSession, target: str, partition: Sequence) -> None:
    """Replace one partition by no rows, which a write of the remaining rows cannot do."""
    folder = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    inside = "/".join(folder(c, None if v is None else str(v)) for c, v in zip(BY_DAY_AND_MEASURE, partition))
    stored = read_history(spark, target)
    stored.limit(0).drop(*BY_DAY_AND_MEASURE[: len(partition)]).write.mode("overwrite").parquet(f"{target}/{inside}")


def staged_overwrite_days(spark: SparkSession, df: DataFrame, target: str, emptied: Sequence[tuple] = (),
                          record: str | None = None, by: Sequence[str] = BY_DAY, arranged: bool = False) -> None:
    """Write ``df`` to a staging folder beside ``target``, then replace its partitions there.

    The partitions listed in ``emptied`` are left without rows.  ``record``
    names a file that is created once the replacement is complete, also if a
    later load has to finish it; other tables can rely on it.  ``by`` is the
    layout where nothing is stored yet.  Rows that are ``arranged`` by day and
    trade already, such as those of the store itself, are written as they lie.

    The staged copy is kept until the overwrite has succeeded.  Callers that
    read ``target`` first call :func:`finish_replacements` before they do.
    """
    by = stored_by(spark, target) if has_history(spark, target) else by
    staging = f"{_staging_root(target)}/{uuid.uuid4().hex}"
    if emptied or record:
        _create(spark, f"{staging}{_STEPS}", json.dumps({"emptied": list(emptied), "record": record}))
    rows = laid_out(df, by) if arranged else clustered(laid_out(df, by), by)
    write_partitions(rows.write.mode("errorifexists"), spark, staging, by)
    _replace(spark, staging, target)
    remove_own_folder(spark, staging)
    remove_own_folder(spark, f"{staging}{_STEPS}")


# Suffix of the file that says what else belongs to a staged replacement.
_STEPS = ".steps.json"


def _create(spark: SparkSession, path: str, text: str = "") -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p)
    out.write(bytearray(text.encode()))
    out.close()


def _replace(spark: SparkSession, staging: str, target: str) -> None:
    """Carry out a staged replacement; doing so again changes nothing."""
    if has_history(spark, staging):
        overwrite_days(read_history(spark, staging), target)
    if path_exists(spark, f"{staging}{_STEPS}"):
        steps = json.loads(spark.read.text(f"{staging}{_STEPS}", wholetext=True).first()[0])
        for partition in steps["emptied"]:
            _empty(spark, target, partition)
        if steps["record"]:
            _create(spark, steps["record"])


def _staging_root(target: str) -> str:
    return target.rstrip("/") + ".staged"


def _unfinished(spark: SparkSession, target: str) -> list[str]:
    """Staged copies that are complete but may not have reached ``target``."""
    found = []
    for name in children(spark, _staging_root(target)):
        staging = f"{_staging_root(target)}/{name}"
        inside = [] if name.endswith(_STEPS) else children(spark, staging)
        if "_SUCCESS" in inside and "_REPLACED" not in inside:
            found.append(staging)
    return found


def finish_replacements(spark: SparkSession, target: str) -> None:
    """Copy what interrupted replacements have staged over ``target`` (again).

    A staged copy counts once its write has succeeded; repeating a
    replacement gives the same partitions.  Finished copies are marked, not removed.
    """
    for staging in _unfinished(spark, target):
        _replace(spark, staging, target)
        _create(spark, f"{staging}/_REPLACED")


def discard_replacements(spark: SparkSession, target: str) -> None:
    """Mark what interrupted replacements have staged as done, because ``target`` is about to be replaced as a whole."""
    for staging in _unfinished(spark, target):
        _create(spark, f"{staging}/_REPLACED")


def export_json_lines(df: DataFrame, path: str, fields: Sequence[str] = RECORD_FIELDS) -> None:
    """Write each row's record fields as one JSON object per text line.

    Null fields are omitted, names and nesting are kept, and the write fails
    if ``path`` already exists.
    """
    line = F.to_json(F.struct(*[F.col(f) for f in fields]))
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_bucketed_by_trade(df: DataFrame, table: str, path: str, buckets: int = 64) -> None:
    """Save a catalog table hash-bucketed and sorted by a top-level copy of the trade id.

    Bucketing needs a top-level column, so ``trade_id`` copies
    ``riskSource.tradeId`` (nulls kept).  Joins and lookups on ``trade_id``
    then read one bucket and need no shuffle of this side.  Rows are dealt to
    their buckets before the write, each bucket in ``PARTS`` parts that split
    a heavy trade, so the number of files does not grow with the input's tasks.
    """
    part = F.pmod(F.xxhash64("riskSource.sourceIdentifier", "validFrom", "scenario.name"), F.lit(PARTS))
    (df.withColumn("trade_id", F.col(TRADE_ID))
       .repartition(buckets * PARTS, F.pmod(F.hash("trade_id"), F.lit(buckets)), part)
       .write.mode("overwrite").format("parquet").option("path", path)
       .bucketBy(buckets, "trade_id").sortBy("trade_id")
       .saveAsTable(table))


def write_clustered(df: DataFrame, target: str, sort_by: Sequence[Column | str] = (TRADE_ID, MEASURE_NAME),
                    partition_by: Sequence[str] = BY_DAY) -> None:
    """Rewrite a table clustered for one access path.

    Rows are rebalanced by partition (adaptive execution splits a large one
    over several tasks) and each task sorts its rows, so every written file is
    ordered by ``sort_by`` inside its partition.
    """
    discard_replacements(df.sparkSession, target)
    sort_cols = [F.col(c) if isinstance(c, str) else c for c in sort_by]
    rows = laid_out(df, partition_by).hint("rebalance", *partition_by)
    rows = rows.sortWithinPartitions(*map(F.col, partition_by), *sort_cols)
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(target)


def _cuts(df: DataFrame, column: str, parts: int) -> list:
    """At most ``parts`` values that split the rows evenly, from Spark's own range partitioning."""
    ranged = df.select(F.col(column).alias("v")).where("v is not null").repartitionByRange(parts, "v")
    return sorted(r.v for r in ranged.groupBy(F.spark_partition_id().alias("part")).agg(F.min("v").alias("v")).collect())


def write_interleaved(df: DataFrame, target: str, columns: Sequence[str], filtered: Sequence[str] = (TRADE_ID,), bits: int = 5,
                      row_group_bytes: int = 8 << 20, page_rows: int = 500, arranged: bool = False) -> None:
    """Rewrite a table so that a filter on any one of ``columns`` reads little of it.

    Each column's values are ranked into 2 ** ``bits`` even parts, and rows are ordered by the interleaved bits of
    their ranks (a Z-order curve).  Rows that are near in all columns lie together, so row groups and pages span a small
    part of each column.  Columns in ``filtered`` also get Bloom filters, which rule out row groups that span a
    value without holding it.

    Rows that are ``arranged`` by day and trade already stay in their tasks, so that they need not be shuffled again;
    the order is then interleaved within each file, and files span few days and trades.
    """
    discard_replacements(df.sparkSession, target)

    def ranked(column: str) -> Column:
        cuts = F.array(*map(F.lit, _cuts(df, column, 1 << bits)))
        return F.size(F.filter(cuts, lambda cut: cut <= F.col(column)))

    place = F.lit(0)
    for i, rank in enumerate(map(ranked, columns)):
        for bit in range(bits + 1):
            place = place + F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1)), bit * len(columns) + i)
    options = {"parquet.block.size": row_group_bytes, "parquet.page.row.count.limit": page_rows}
    for column in filtered:
        options |= {f"parquet.bloom.filter.enabled#{column}": "true", f"parquet.bloom.filter.expected.ndv#{column}": 10_000}
    placed = df.withColumn("_place", place)
    ordered = (placed if arranged else placed.repartitionByRange("_place")).sortWithinPartitions("_place", *columns)
    ordered.drop("_place").write.mode("overwrite").options(**options).parquet(target)
