"""Aggregations over risk documents and their sensitivity grids.

Per-document totals over the grid use higher-order array functions, so they
stay inside whole-stage code generation and do not multiply rows; grids are
exploded only where a report groups by a point attribute (tenor).  Every
aggregation is a hash aggregate with a map-side partial step, so a hot trade
or book is reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.maps import row_digest, sorted_map_json
from riskloom.operators.grouped import count_newer_earlier
from riskloom.operators.filters import filter_books
from riskloom.schema import KEY_NAMES, TRADE_ID, VALID_FROM, key_columns

POINTS = "axisDetails.axisPoints"


def fingerprint(c: Column) -> Column:
    """A sum over a group's non-null values that is equal for equal sets of values, in whatever order they are met."""
    return F.coalesce(F.sum(F.when(c.isNotNull(), F.xxhash64(c).cast("decimal(20,0)"))), F.lit(0))


def valued_points(points: Column | str = POINTS) -> Column:
    """The grid points that carry a non-null ``measureValue``."""
    c = F.col(points) if isinstance(points, str) else points
    return F.filter(c, lambda p: p["measureValue"].isNotNull())


def document_point_total(points: Column | str = POINTS) -> Column:
    """Sum of a document's non-null point values; null when it has none."""
    return F.aggregate(
        valued_points(points),
        F.lit(None).cast("double"),
        lambda acc, p: F.coalesce(acc, F.lit(0.0)) + p["measureValue"],
    )


def document_point_count(points: Column | str = POINTS) -> Column:
    """Number of a document's points with a non-null value (0 for a null grid)."""
    c = F.col(points) if isinstance(points, str) else points
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(valued_points(c)))


def number(text: Column) -> Column:
    """The number that a text spells out in digits; null for labels such as ``30D``."""
    text = F.trim(text)
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))


def explode_points(docs: DataFrame, *keep: Column | str) -> DataFrame:
    """One row per grid point with its 0-based position; empty and null grids give none."""
    return docs.select(*keep, F.posexplode(F.col(POINTS)).alias("point_index", "point"))


def distinct_trade_ids(trades: DataFrame, book_ids: Sequence[str]) -> DataFrame:
    """Distinct non-null trade ids held in the listed books."""
    return (
        filter_books(trades, book_ids)
        .select(F.col("index.tradeId").alias("trade_id"))
        .where(F.col("trade_id").isNotNull())
        .distinct()
    )


def trade_books(trades: DataFrame) -> DataFrame:
    """Distinct ``(trade_id, book_id)`` pairs with both ids non-null."""
    return (
        trades.select(F.col("index.tradeId").alias("trade_id"), F.col("index.bookId").alias("book_id"))
        .where(F.col("trade_id").isNotNull() & F.col("book_id").isNotNull())
        .distinct()
    )


def distinct_version_keys(batch: DataFrame) -> DataFrame:
    """The distinct ``(key, validFrom)`` values of a batch; nulls are values."""
    return batch.select(*key_columns(), F.col(VALID_FROM).alias("valid_from")).distinct()


def totals_by(docs: DataFrame, *groups: Column | str) -> DataFrame:
    """Documents, valued points and point total per group."""
    return docs.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.sum(document_point_count()).cast("long").alias("n_points"),
        F.sum(document_point_total()).alias("total_value"),
    )


def group_by_scenario(docs: DataFrame) -> DataFrame:
    """Per scenario and measure: documents, valued points and total sensitivity.

    A null scenario (or null scenario name) is a group of its own, and a
    document without points still counts as a document.
    """
    return totals_by(
        docs, F.col("scenario.name").alias("scenario_name"), F.col("measure.name").alias("measure_name")
    ).select("scenario_name", "measure_name", "n_documents", "n_points", "total_value")


def sum_by_curve_tenor(docs: DataFrame) -> DataFrame:
    """Total sensitivity per curve, measure and tenor label.

    The curve is the ``riskFactor1.curveName`` map as JSON with its entries
    sorted by key, so maps holding the same entries group together.
    """
    points = explode_points(
        docs,
        sorted_map_json("riskFactor1.curveName").alias("curve"),
        F.col("measure.name").alias("measure_name"),
    )
    value = F.col("point.measureValue")
    return points.groupBy("curve", "measure_name", F.col("point.xAxisPoints.label").alias("tenor")).agg(
        F.sum(value).alias("total_value"),
        F.count(value).alias("n_points"),
    )


def count_by_key(records: DataFrame) -> DataFrame:
    """Per version key: versions, documents, and first and last starts."""
    return records.groupBy(*key_columns()).agg(
        F.count_distinct(F.col(VALID_FROM)).alias("n_versions"),
        F.count(F.lit(1)).alias("n_documents"),
        F.min(VALID_FROM).alias("first_valid_from"),
        F.max(VALID_FROM).alias("last_valid_from"),
    ).select(*KEY_NAMES, "n_versions", "n_documents", "first_valid_from", "last_valid_from")


def trade_document_counts(risk: DataFrame) -> DataFrame:
    """Documents per trade id (null trade id included as a value)."""
    return risk.groupBy(F.col(TRADE_ID).alias("trade_id")).agg(F.count(F.lit(1)).alias("n_documents"))


def late_versions(risk: DataFrame) -> DataFrame:
    """Versions that arrived after a newer version of the same key, with how many.

    Documents are first reduced to one row per version (its earliest
    arrival).  Counting, for every version, the newer versions that arrived
    earlier is a dominance count that no built-in aggregate expresses without
    pairing every version with every other, so versions are hash-partitioned
    by key, sorted by start within each partition, and scored by one pandas
    pass per partition that streams the keys in order.
    """
    versions = (
        risk.where(F.col(VALID_FROM).isNotNull())
        .groupBy(*key_columns(), F.col(VALID_FROM).alias("valid_from"))
        .agg(F.min("arrived_at").alias("arrived_at"))
    )
    schema = (
        "trade_id string, valuation_date int, description string, measure_name string, "
        "valid_from bigint, arrived_at timestamp, newer_count bigint"
    )
    ordered = versions.repartition(*KEY_NAMES).sortWithinPartitions(*KEY_NAMES, F.col("valid_from").desc())
    return ordered.mapInPandas(count_newer_earlier, schema).where(F.col("newer_count") > 0)


def distinct_deliveries(df: DataFrame, keep: Sequence[Column | str] = ("*",)) -> DataFrame:
    """One copy of each identical row, comparing every column.

    Maps compare as sets of entries and arrays in order; nulls are equal.
    Spark cannot group on maps, so rows are grouped by a digest of all their
    columns.  Only the columns in ``keep`` are shuffled with it and returned.
    """
    return df.select(*keep, row_digest(df).alias("_digest")).dropDuplicates(["_digest"]).drop("_digest")
