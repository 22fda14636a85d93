"""Publish, as drops arrive, which versions have been superseded and from when.

The state holds the starts of every version key so far.  When a micro-batch brings new ones, the closings that
they change are published with it: a version's first closing, and a correction where a late version ends it earlier.
Everything else stays silent, so repeated and retried documents publish nothing new.

A business day's keys are dealt to a fixed number of groups with one state each, because a call of Python for every
key would cost far more than the work on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskloom.schema import KEY_NAMES, VALID_FROM, key_columns
from riskloom.streaming.loads import EVERY_15_MINUTES, drop_stream, start

CLOSING_DDL = "trade_id string, valuation_date int, description string, measure_name string, valid_from bigint, closed_at bigint"

#: Partition column of the published closings: the micro-batch that brought them.
PUBLICATION = "publication"


#: Groups that the version keys of one business day are dealt to.
GROUPS = 256

#: What tells the versions of one business day apart; the state holds an array of each.
_KEY = ["trade_id", "description", "measure_name"]
_VERSION = [*_KEY, "valid_from"]
STATE_DDL = "trade_id array<string>, description array<string>, measure_name array<string>, valid_from array<bigint>"


def _closings(versions: pd.DataFrame) -> pd.DataFrame:
    """Each version that a later one of its key supersedes, with that one's start."""
    versions = versions.sort_values("valid_from")
    closed_at = versions.groupby(_KEY, dropna=False, sort=False)["valid_from"].shift(-1)
    return versions.assign(closed_at=closed_at).dropna(subset="closed_at")


def changed_closings(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The closings that new starts change among the version keys of one group (business day, number)."""
    kinds = dict.fromkeys(_KEY, object) | {"valid_from": "Int64"}
    before = pd.DataFrame(dict(zip(_VERSION, state.get if state.exists else [[]] * 4)), columns=_VERSION).astype(kinds)
    versions = pd.concat([before, *(rows[_VERSION].astype(kinds).drop_duplicates() for rows in batches)]).drop_duplicates()
    if len(versions) == len(before):
        return
    state.update(tuple(versions[c].tolist() for c in _VERSION))
    old = _closings(before)
    changed = pd.concat([old, old, _closings(versions)]).drop_duplicates(keep=False).astype(object)
    changed["valuation_date"] = pd.Series([None if pd.isna(group[0]) else group[0]] * len(changed), changed.index, object)
    yield changed[[*KEY_NAMES, "valid_from", "closed_at"]]


def closings_stream(spark: SparkSession, landing: str, target: str, checkpoint: str, trigger: str = EVERY_15_MINUTES,
                    available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish the closings that each micro-batch of drop files brings, in a folder of ``target`` of its own.

    A micro-batch that runs again after a failure replaces what it had published.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/{PUBLICATION}={batch_id}")

    versions = drop_stream(spark, landing, max_files_per_trigger=max_files_per_trigger).where(F.col(VALID_FROM).isNotNull())
    versions = versions.select(*key_columns(), F.col(VALID_FROM).alias("valid_from"))
    versions = versions.withColumn("group", F.pmod(F.xxhash64(*_KEY), F.lit(GROUPS)))
    closings = versions.groupBy("valuation_date", "group").applyInPandasWithState(
        changed_closings, CLOSING_DDL, STATE_DDL, "update", GroupStateTimeout.NoTimeout)
    return start(closings.writeStream.outputMode("update"), publish, checkpoint, trigger=trigger, available_now=available_now)


def read_closings(spark: SparkSession, target: str) -> DataFrame:
    """The closing in force of every superseded version; corrections only ever move it back."""
    published = spark.read.schema(f"{CLOSING_DDL}, {PUBLICATION} bigint").parquet(target)
    return published.groupBy(*KEY_NAMES, "valid_from").agg(F.min("closed_at").alias("closed_at"))
