"""Day-over-day anomaly flags for sensitivity series.

A series is one trade's measure under one scenario and run description.  Its
value on a business day is the total of the day's current (final) documents.
The normal pattern of a series is learned from its own day-over-day moves:
the median move and the median absolute deviation around it.  A move is
flagged when its robust z-score, ``0.6745 * (move - median) / MAD``, exceeds
a threshold (3.5 by default), following Iglewicz and Hoaglin's outlier rule.
Series with too few moves, or with no spread at all, flag nothing.

Everything runs as Spark windows partitioned by series; a series holds one
row per business day, so no window partition grows with the number of
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.aggregates import document_point_total
from riskloom.operators.versioning import current_versions
from riskloom.schema import DESCRIPTION, TRADE_ID

SERIES = ("trade_id", "description", "measure_name", "scenario_name")


def daily_series(risk: DataFrame) -> DataFrame:
    """Per series and business day, the total of the day's current documents."""
    current = current_versions(risk).where(F.col(TRADE_ID).isNotNull() & F.col("valuationDate").isNotNull())
    return current.groupBy(
        F.col(TRADE_ID).alias("trade_id"),
        F.col(DESCRIPTION).alias("description"),
        F.col("measure.name").alias("measure_name"),
        F.col("scenario.name").alias("scenario_name"),
        F.col("valuationDate").alias("valuation_date"),
    ).agg(F.sum(document_point_total()).alias("value")).where(F.col("value").isNotNull())


def score_moves(series: DataFrame, threshold: float = 3.5, min_moves: int = 5) -> DataFrame:
    """Day-over-day moves of each series with their robust z-score and flag."""
    by_day = Window.partitionBy(*SERIES).orderBy("valuation_date")
    whole = Window.partitionBy(*SERIES)
    moves = (
        series.withColumn("previous_value", F.lag("value").over(by_day))
        .where(F.col("previous_value").isNotNull())
        .withColumn("change", F.col("value") - F.col("previous_value"))
        .withColumn("median_change", F.median("change").over(whole))
        .withColumn("n_moves", F.count(F.lit(1)).over(whole))
    )
    scored = moves.withColumn(
        "mad_change", F.median(F.abs(F.col("change") - F.col("median_change"))).over(whole)
    ).withColumn(
        "robust_z",
        F.when(
            F.col("mad_change") > 0,
            F.lit(0.6745) * (F.col("change") - F.col("median_change")) / F.col("mad_change"),
        ),
    )
    flagged = (F.col("n_moves") >= min_moves) & F.coalesce(F.abs(F.col("robust_z")) > threshold, F.lit(False))
    return scored.select(
        *SERIES,
        "valuation_date",
        "value",
        "previous_value",
        "change",
        "median_change",
        "mad_change",
        "robust_z",
        flagged.alias("is_anomaly"),
    )


def flag_day_over_day_anomalies(risk: DataFrame, threshold: float = 3.5, min_moves: int = 5) -> DataFrame:
    """Score every day-over-day move of every series and flag the abnormal ones."""
    return score_moves(daily_series(risk), threshold, min_moves)
