"""Daily drop folders of JSON-lines risk documents, and stored collections.

A drop is a folder ``<base>/<yyyyMMdd>/`` of JSON-lines files, one document
per line, under the fixed record schema.  The folder date selects files; it
neither sets nor filters the business day inside the documents.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.schema import DROP_DAY, RECORD_DDL, record_schema


def day_folders(start_day: int, num_days: int) -> list[str]:
    """``num_days`` consecutive calendar days from ``start_day``, as ``yyyyMMdd``."""
    start = dt.datetime.strptime(str(start_day), "%Y%m%d").date()
    return [(start + dt.timedelta(days=i)).strftime("%Y%m%d") for i in range(num_days)]


def read_daily_json(spark: SparkSession, base: str, start_day: int, num_days: int,
                    schema: str = RECORD_DDL, mode: str = "PERMISSIVE") -> DataFrame:
    """Read consecutive day folders as one table under a fixed schema.

    No schema is inferred.  A missing folder fails the read
    (``PATH_NOT_FOUND``); a malformed line becomes an all-null row in
    ``PERMISSIVE`` mode.  ``drop_day`` is taken from each file's folder.
    """
    paths = [f"{base.rstrip('/')}/{d}" for d in day_folders(start_day, num_days)]
    df = spark.read.schema(schema).option("mode", mode).json(paths)
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{8})/[^/]*$", 1)
    return df.withColumn(DROP_DAY, folder.cast("int"))


def parse_documents(df: DataFrame, json_col: str, schema: str = RECORD_DDL, keep: Sequence[str] = ()) -> DataFrame:
    """Conform a column of JSON text to the nested record schema.

    Unknown fields are dropped, absent or mistyped fields become null, and
    field names match case-sensitively.
    """
    parsed = F.from_json(F.col(json_col), schema, {"mode": "PERMISSIVE"})
    return df.select(*keep, parsed.alias("_doc")).select(*keep, "_doc.*")


def conform(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Select the record fields, cast to the fixed schema, plus ``extra`` columns."""
    schema = record_schema()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *extra)


def select_drop_days(drops: DataFrame, start_day: int, num_days: int) -> DataFrame:
    """Rows of consecutive drop days from a table of delivered drops.

    Behaves like reading the day folders: every requested day must have been
    delivered, and a missing day raises ``FileNotFoundError`` rather than
    reading as empty.  The check is one small aggregate over the drop days.
    """
    days = [int(d) for d in day_folders(start_day, num_days)]
    selected = drops.where(F.col(DROP_DAY).isin(days))
    present = {r[0] for r in selected.select(DROP_DAY).distinct().collect()}
    missing = [d for d in days if d not in present]
    if missing:
        raise FileNotFoundError(f"drop folders missing: {missing}")
    return selected


def scan_collection(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a stored collection (Parquet by default, or any data source format)."""
    return spark.read.format(fmt).options(**(options or {})).load(source)

