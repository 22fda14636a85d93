"""As-of lookups between two tables: what was in force at each asked instant.

Asked instants and documents of a key are sorted together once, and the latest document is carried along.  A key
with very many of them is split into months, each of which starts from the latest document of the months before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What an encoded instant is divided by to give its month.
MONTH = 100_000_000


def in_force(asked: DataFrame, documents: DataFrame, block: int = MONTH) -> DataFrame:
    """For each distinct ``(key, at)`` of ``asked``, the latest document of that key at or before the instant.

    ``documents`` has key, at and version; of documents with one instant the highest version counts, null being the
    lowest.  ``found`` is a struct of at and version, null where no document had come by then.  Rows without a key
    or instant take no part.
    """
    document = F.struct("at", "version")
    events = asked.select("key", "at", F.lit(None).cast(documents.select(document.alias("d")).schema[0].dataType).alias("document")).distinct()
    events = events.unionByName(documents.select("key", "at", document.alias("document"))).where("key is not null and at is not null")
    events = events.withColumn("block", F.floor(F.col("at") / block))
    earlier = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = events.groupBy("key", "block").agg(F.max("document").alias("latest")).select(
        "key", "block", F.max("latest").over(earlier).alias("before"))
    so_far = Window.partitionBy("key", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    carried = events.withColumn("latest", F.max("document").over(so_far)).where("document is null")
    return carried.join(blocks, ["key", "block"]).select("key", "at", F.coalesce("latest", "before").alias("found"))
