"""Streaming monitors over arriving drop files.

The arrival-lag monitor counts, per hour of arrival, the documents that
landed and those whose version had started more than a day earlier.  It is a
windowed streaming aggregation without a watermark, because no arrival may
be dropped as late; its state holds one row per arrival hour, which grows
with elapsed time, not with data volume.  Each trigger rewrites the small
result table in full (complete output mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.validity import instant_to_timestamp
from riskloom.streaming.loads import EVERY_15_MINUTES, drop_stream


def arrival_lag(docs: DataFrame, lag: str = "24 hours") -> DataFrame:
    """Per arrival hour: documents, and those arriving more than ``lag`` after their start.

    Works on a stream or a static DataFrame alike.
    """
    started = instant_to_timestamp("validFrom")
    late = started.isNotNull() & (started < F.col("arrived_at") - F.expr(f"INTERVAL {lag}"))
    return docs.groupBy(F.window("arrived_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.count(F.when(late, 1)).alias("n_late"),
    ).select(F.col("w.start").alias("hour_start"), "n_documents", "n_late")


class _Overwrite:
    def __init__(self, target: str):
        self.target = target

    def __call__(self, result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(self.target)


def arrival_lag_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                       trigger: str = EVERY_15_MINUTES, available_now: bool = False,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the per-hour arrival-lag table at ``target`` up to date as files land."""
    stream = drop_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    w = (arrival_lag(stream).writeStream.outputMode("complete")
         .foreachBatch(_Overwrite(target)).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()
