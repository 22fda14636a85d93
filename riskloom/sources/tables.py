"""Readers for the stored tables a risk team works from.

Each table is one Parquet dataset named ``<name>.parquet`` under a base
folder.  Readers stay lazy so that Catalyst prunes nested columns and pushes
filters (day, trade ids, validity bounds) into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.projection import SUMMARY_LEAVES, slim


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base``."""
    return spark.read.parquet(table_path(base, name))


def risk_drops(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered risk document with its drop day and arrival time."""
    return read_table(spark, base, "risk_drops")


def trade_index(spark: SparkSession, base: str) -> DataFrame:
    """Trade documents, one per trade version, with ``index.bookId``/``index.tradeId``."""
    return read_table(spark, base, "trade_index")


def trade_id_lists(spark: SparkSession, base: str) -> DataFrame:
    """Requested trade ids, one row per id per fan-out list."""
    return read_table(spark, base, "trade_id_lists")


def raw_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw JSON lines of delivered drop files, before parsing."""
    return read_table(spark, base, "raw_lines")


def books(spark: SparkSession, base: str) -> DataFrame:
    """The book reference table (a few dozen rows)."""
    return read_table(spark, base, "books")


def risk_leaves(spark: SparkSession, base: str, extra=(), points=(), keep=()) -> DataFrame:
    """Delivered documents reduced to the summary leaves plus ``extra`` leaves.

    ``points`` lists the grid-point fields to keep (none by default); ``keep``
    lists top-level delivery columns such as ``drop_day``.  Reports read
    through this view so the scan reads only the leaf columns they use.
    """
    return slim(risk_drops(spark, base), (*SUMMARY_LEAVES, *extra), points, keep)
