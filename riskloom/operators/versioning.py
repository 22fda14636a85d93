"""Type-2 versioning of risk documents.

A version key (trade, business day, run description, measure) receives new
versions through the day; each version is a *set* of documents sharing the key
and ``validFrom``.  A version stays known until the next version of its key
starts.  This module computes that closing instant for stored history, for
new batches, and for "as known at" snapshots.

Plans are built for history far larger than memory and for hot keys:

* Versions are first reduced to the distinct ``(key, validFrom)`` pairs with
  a map-side partial aggregation, so the only window runs over one row per
  version rather than one row per document.
* The closing instant is joined back on ``(key, validFrom)``, which spreads a
  heavy key over its versions instead of sending it to a single task.  The
  join is a plain shuffle join, so adaptive execution may broadcast the
  version side when it measures small or split a skewed partition.
* Every filter on a key column (day, trade ids, description, measure) keeps
  whole version groups, so callers apply such filters before versioning and
  Catalyst pushes them into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.maps import contains_map
from riskloom.schema import KEY_NAMES, KEY_PATHS, OPEN, VALID_FROM, VALID_TO, VALUATION_DATE, key_columns

_K = tuple(f"_k_{n}" for n in KEY_NAMES)

# Ways a hot key is split in joins keyed by the version key alone.
SALT_BUCKETS = 16

# Bits of the filter that tells which keys a large batch may hold; they take eight megabytes.
FILTER_BITS = 1 << 26


def row_salt(df: DataFrame, buckets: int = SALT_BUCKETS) -> Column:
    """A deterministic bucket in ``[0, buckets)`` from the row's own (map-free) columns.

    Deterministic so that a recomputed task (after a lost executor) puts each
    row in the same bucket; rows of one hot key spread over the buckets.
    """
    cols = [F.col(f.name) for f in df.schema.fields if not contains_map(f.dataType)]
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def _replicate(df: DataFrame, buckets: int) -> DataFrame:
    """Each row once per salt bucket (the small side of a salted join)."""
    return df.select("*", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("_salt"))


def _with_flat_key(records: DataFrame) -> DataFrame:
    """Records with the version key lifted into private top-level columns."""
    return records.select("*", *[F.col(p).alias(k) for p, k in zip(KEY_PATHS, _K)])


def _key_eq(left: DataFrame, right: DataFrame, names=KEY_NAMES) -> Column:
    cond = None
    for lk, rk in zip(_K, names):
        c = left[lk].eqNullSafe(right[rk])
        cond = c if cond is None else cond & c
    return cond


def version_starts(records: DataFrame) -> DataFrame:
    """Distinct ``(key, validFrom)`` pairs with a non-null start.

    The flat key columns are ``trade_id, valuation_date, description,
    measure_name``; the start is ``valid_from``.
    """
    return (
        records.where(F.col(VALID_FROM).isNotNull())
        .select(*key_columns(), F.col(VALID_FROM).alias("valid_from"))
        .distinct()
    )


def next_version_starts(records: DataFrame) -> DataFrame:
    """Each version with the start of the next version of its key (or null)."""
    w = Window.partitionBy(*KEY_NAMES).orderBy("valid_from")
    return version_starts(records).withColumn("next_valid_from", F.lead("valid_from").over(w))


def rebuild_history(records: DataFrame) -> DataFrame:
    """Close every version at the start of the next version of its key.

    ``validTo`` becomes the least non-null of the delivered ``validTo``,
    ``OPEN`` and the next start.  Arrival order does not matter, documents of
    one version close together, row count and all other columns are
    unchanged, and applying it to its own output changes nothing.  A row with
    a null ``validFrom`` closes nothing and is closed by nothing.  A delivered
    value below ``OPEN`` (8-digit, already closed) is kept when smaller.
    """
    cols = records.columns
    nxt = next_version_starts(records)
    left = _with_flat_key(records)
    joined = left.join(
        nxt,
        _key_eq(left, nxt) & (left[VALID_FROM] == nxt["valid_from"]),
        "left",
    )
    closed = F.least(F.col(VALID_TO), F.lit(OPEN), nxt["next_valid_from"])
    return joined.select(*[closed.alias(VALID_TO) if c == VALID_TO else left[c] for c in cols])


def _same_key() -> WindowSpec:
    """The documents of one key, in the order in which :func:`_arranged` deals them."""
    return Window.partitionBy(VALUATION_DATE, *(k for k, path in zip(_K, KEY_PATHS) if path != VALUATION_DATE))


def _later(order: str, value: Column) -> Column:
    """The least ``value`` of the same key's documents whose ``order`` is greater."""
    return F.min(value).over(_same_key().orderBy(F.col(order).desc()).rangeBetween(Window.unboundedPreceding, -1))


def _arranged(records: DataFrame) -> DataFrame:
    """Records with their flat key, dealt in ranges of business day and trade: the order in which they are stored."""
    return _with_flat_key(records).repartitionByRange(VALUATION_DATE, _K[0])


def rebuild_arranged(records: DataFrame) -> DataFrame:
    """:func:`rebuild_history` for documents that are stored next.

    Documents are many times larger shuffled than stored.  Here they are shuffled once, into ranges of business day
    and trade; these hold each key together, so versions are closed where the documents lie, and can be written as
    they are.  All documents of one trade and day meet in one task.
    """
    following = F.when(F.col(VALID_FROM).isNotNull(), _later(VALID_FROM, F.col(VALID_FROM)))
    closed = F.least(F.col(VALID_TO), F.lit(OPEN), following)
    return _arranged(records).withColumn("_closed", closed).select(
        *[F.col("_closed").alias(VALID_TO) if c == VALID_TO else F.col(c) for c in records.columns])


def snapshot_at(records: DataFrame, at: int) -> DataFrame:
    """The documents known at instant ``at``, with their closing instant.

    Equal to ``rebuild_history(records)`` filtered by ``validFrom <= at <
    validTo``, without a window: per key one aggregation finds the latest
    start at or before ``at`` and the first start after it.  Only documents
    of that latest version can be known at ``at``; the first later start
    closes them.  Documents whose delivered ``validTo`` is null count as
    open.
    """
    cols = records.columns
    bounds = records.groupBy(*key_columns()).agg(
        F.max(F.when(F.col(VALID_FROM) <= at, F.col(VALID_FROM))).alias("known_from"),
        F.min(F.when(F.col(VALID_FROM) > at, F.col(VALID_FROM))).alias("next_valid_from"),
    ).where(F.col("known_from").isNotNull())
    candidates = _with_flat_key(
        records.where(
            (F.col(VALID_FROM) <= at)
            & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > at))
            & F.lit(at < OPEN)
        )
    )
    joined = candidates.join(
        bounds,
        _key_eq(candidates, bounds) & (candidates[VALID_FROM] == bounds["known_from"]),
        "inner",
    )
    closed = F.least(F.col(VALID_TO), F.lit(OPEN), bounds["next_valid_from"])
    return joined.select(*[closed.alias(VALID_TO) if c == VALID_TO else candidates[c] for c in cols])


def valid_across(records: DataFrame, from_before: int, to_after: int) -> DataFrame:
    """Rebuilt history rows with ``validFrom < from_before`` and ``validTo > to_after``.

    When the bounds leave no gap (``from_before - 1 <= to_after``) only the
    latest version started before ``from_before`` can still be valid after
    ``to_after``: the result is the snapshot at ``from_before - 1`` kept where
    it ends after ``to_after``, one aggregation per key and no window.  A
    true window between the bounds needs the full rebuild.
    """
    if from_before - 1 <= to_after:
        return snapshot_at(records, from_before - 1).where(F.col(VALID_TO) > F.lit(to_after))
    rebuilt = rebuild_history(records)
    return rebuilt.where((F.col(VALID_FROM) < F.lit(from_before)) & (F.col(VALID_TO) > F.lit(to_after)))


def current_versions(records: DataFrame) -> DataFrame:
    """Documents of each key's current version, with ``validTo = OPEN``.

    Equal to ``rebuild_history(records)`` filtered by ``validTo == OPEN``:
    a document is current when no later version of its key exists and its
    delivered ``validTo`` is null or at least ``OPEN``.  Documents with a null
    ``validFrom`` are never closed by another version, so they are current
    on the same condition.  One aggregation per key replaces the window.
    """
    cols = records.columns
    # Each key offers two start values to match: its latest start, and null
    # (so that null-start documents pass the same null-safe semi-join).
    latest = (
        records.groupBy(*key_columns())
        .agg(F.max(VALID_FROM).alias("latest_from"))
        .select(*KEY_NAMES, F.explode(F.array(F.col("latest_from"), F.lit(None).cast("long"))).alias("start"))
    )
    candidates = _with_flat_key(
        records.where(F.col(VALID_TO).isNull() | (F.col(VALID_TO) >= OPEN))
    )
    kept = candidates.join(
        latest,
        _key_eq(candidates, latest) & candidates[VALID_FROM].eqNullSafe(latest["start"]),
        "left_semi",
    )
    return kept.select(*[F.lit(OPEN).cast("long").alias(VALID_TO) if c == VALID_TO else F.col(c) for c in cols])


def batch_start_per_key(batch: DataFrame) -> DataFrame:
    """The smallest ``validFrom`` of each key in a batch (null if all are null)."""
    return batch.groupBy(*key_columns()).agg(F.min(VALID_FROM).alias("batch_from"))


def expire_superseded(stored: DataFrame, batch: DataFrame, buckets: int = SALT_BUCKETS) -> DataFrame:
    """Close stored open versions of every key present in ``batch``.

    Each stored row whose key occurs in the batch and whose ``validTo`` is
    exactly ``OPEN`` gets the batch's smallest ``validFrom`` for that key.
    Other rows (closed, null or 8-digit ``validTo``, keys not in the batch)
    are unchanged; the row count is unchanged.  Keys compare null-safely.

    Only open rows can change, so only they take part in the join; the
    rest pass straight through.  The join is on the key alone, so the open
    rows carry a deterministic salt and the per-key batch starts are
    replicated once per salt bucket: a hot key is spread over ``buckets``
    tasks instead of one.
    """
    cols = stored.columns
    is_open = F.col(VALID_TO) == F.lit(OPEN)
    untouched = stored.where(~F.coalesce(is_open, F.lit(False)))
    open_rows = stored.where(is_open)
    starts = _replicate(batch_start_per_key(batch).withColumn("in_batch", F.lit(True)), buckets)
    left = _with_flat_key(open_rows).withColumn("_row_salt", row_salt(open_rows, buckets))
    joined = left.join(starts, _key_eq(left, starts) & (left["_row_salt"] == starts["_salt"]), "left")
    new_to = F.when(F.col("in_batch"), starts["batch_from"]).otherwise(left[VALID_TO])
    closed = joined.select(*[new_to.alias(VALID_TO) if c == VALID_TO else left[c] for c in cols])
    return untouched.unionByName(closed)


def close_open_versions(stored: DataFrame, starts: DataFrame) -> DataFrame:
    """:func:`expire_superseded` for few enough keys to broadcast; the stored rows stay where they are.

    ``starts`` is the result of :func:`batch_start_per_key`.
    """
    left, starts = _with_flat_key(stored), F.broadcast(starts.withColumn("in_batch", F.lit(True)))
    joined = left.join(starts, _key_eq(left, starts) & (left[VALID_TO] == OPEN), "left")
    new_to = F.when(F.col("in_batch"), starts["batch_from"]).otherwise(left[VALID_TO])
    return joined.select(*[new_to.alias(VALID_TO) if c == VALID_TO else left[c] for c in stored.columns])


def _key_filter(starts: DataFrame) -> DataFrame:
    """Bits that are set where the keys of ``starts`` hash to, as rows of 64 words; of one size however many keys there are."""
    bit = _filter_bit(KEY_NAMES)
    marks = starts.select(F.shiftright(bit, 6).alias("word"), bit.alias("bit")).selectExpr(
        "word", "shiftleft(1L, cast(bit % 64 as int)) AS bits")
    blank = starts.sparkSession.range(FILTER_BITS // 64).selectExpr("id AS word", "0L AS bits")
    words = marks.union(blank).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return words.groupBy(F.shiftright("word", 6).alias("_row")).agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("_words"))


def _filter_bit(key: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(FILTER_BITS))


def append_large_batch(stored: DataFrame, batch: DataFrame, starts: DataFrame) -> DataFrame:
    """The rows of :func:`expire_superseded` and the batch, for more keys than can be broadcast: last load wins.

    A filter of the batch's keys finds the stored documents that it may close.  Only these and the batch are shuffled,
    into the order in which they are stored; all others stay where they are.  ``starts`` is the result of
    :func:`batch_start_per_key`.
    """
    bit = _filter_bit(_K)
    judged = _with_flat_key(stored).join(F.broadcast(_key_filter(starts)), F.shiftright(bit, 12) == F.col("_row"))
    held = F.getbit(F.get("_words", (F.shiftright(bit, 6) % 64).cast("int")), (bit % 64).cast("int")) == 1
    may_close = F.coalesce(F.col(VALID_TO) == OPEN, F.lit(False)) & held
    cols = stored.columns
    open_rows = judged.where(may_close).select(*cols, F.lit(False).alias("_new"))
    both = _arranged(open_rows.unionByName(batch.withColumn("_new", F.lit(True))))
    start = F.min(F.when(F.col("_new"), F.col(VALID_FROM))).over(_same_key())
    closed = F.when(~F.col("_new") & F.max("_new").over(_same_key()), start).otherwise(F.col(VALID_TO))
    changed = both.withColumn("_closed", closed).select(*[F.col("_closed").alias(VALID_TO) if c == VALID_TO else F.col(c) for c in cols])
    return judged.where(~may_close).select(*cols).unionByName(changed)


def stamp_validity(records: DataFrame, at: int) -> DataFrame:
    """Replace the validity of freshly read documents: ``[at, OPEN)``.

    The caller passes the load instant, so no clock or time zone is read.
    """
    return records.withColumns(
        {VALID_FROM: F.lit(at).cast("long"), VALID_TO: F.lit(OPEN).cast("long")}
    )


def replay_batches(records: DataFrame, batch_col: str) -> DataFrame:
    """The history a last-load-wins loader leaves after loading every batch in order.

    Equivalent to applying :func:`expire_superseded` then appending, once per
    value of the integer ``batch_col`` in increasing order, but computed in one
    pass: a row delivered open is closed by the smallest ``validFrom`` of its key in
    the earliest later batch holding that key.  Rows of one batch never close
    each other, and late batches may leave ``validTo`` below ``validFrom``.
    Like :func:`rebuild_arranged`, it shuffles the documents once and leaves them as they are stored.
    """
    start = F.struct(F.col(batch_col), F.col(VALID_FROM).isNull(), F.col(VALID_FROM).alias("start"))
    following = F.when(F.col(batch_col).isNotNull(), _later(batch_col, start))
    closed = F.when((F.col(VALID_TO) == OPEN) & F.col("_next").isNotNull(), F.col("_next.start")).otherwise(F.col(VALID_TO))
    return _arranged(records).withColumn("_next", following).select(
        *[closed.alias(VALID_TO) if c == VALID_TO else F.col(c) for c in records.columns])


def version_timeline(records: DataFrame) -> DataFrame:
    """Each version of each key: its start, its closing instant and its document count.

    One row per ``(key, validFrom)`` with a non-null start.  ``valid_to`` is
    the next start of the key (null for the latest version); documents are
    counted in the same partial aggregation that finds the versions, so the
    window runs over one row per version.
    """
    per_version = (
        records.where(F.col(VALID_FROM).isNotNull())
        .groupBy(*key_columns(), F.col(VALID_FROM).alias("valid_from"))
        .agg(F.count(F.lit(1)).alias("n_documents"))
    )
    w = Window.partitionBy(*KEY_NAMES).orderBy("valid_from")
    return per_version.select(
        *KEY_NAMES, "valid_from", F.lead("valid_from").over(w).alias("valid_to"), "n_documents"
    )
