"""Projections and filters over risk documents and trade documents.

All filters are plain column predicates, so Catalyst pushes them into the
Parquet scan (``PushedFilters``) and prunes the nested payload down to the
leaves a query reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.validity import is_open, known_at, started_at, valid_between
from riskloom.operators.versioning import snapshot_at
from riskloom.schema import DESCRIPTION, MEASURE_NAME, TRADE_ID, VALUATION_DATE


def filter_books(trades: DataFrame, book_ids: Sequence[str], book_path: str = "index.bookId") -> DataFrame:
    """Trade documents whose book id is one of ``book_ids``, compared exactly.

    Book ids are strings: ``"0300"`` and ``"300"`` are different books.  A null
    book id never matches and an empty list keeps nothing.
    """
    ids = list(book_ids)
    if not ids:
        return trades.where(F.lit(False))
    return trades.where(F.col(book_path).isin(ids))


def project_paths(df: DataFrame, paths: Sequence[str], keep_nesting: bool = False) -> DataFrame:
    """Select dotted paths.

    Flattened (default), each path becomes a column named by its last segment.
    With ``keep_nesting`` the paths stay inside their parent structs, as a
    document store projection returns them.  A null parent gives null.
    """
    if not keep_nesting:
        return df.select(*[F.col(p).alias(p.split(".")[-1]) for p in paths])
    tree: dict = {}
    for p in paths:
        node = tree
        parts = p.split(".")
        for part in parts[:-1]:
            node = node.setdefault(part, {})
        node[parts[-1]] = None

    def build(node: dict, prefix: str):
        cols = []
        for name, child in node.items():
            path = f"{prefix}.{name}" if prefix else name
            if child is None:
                cols.append(F.col(path).alias(name))
            else:
                parent = F.col(path)
                cols.append(F.when(parent.isNull(), None).otherwise(F.struct(*build(child, path))).alias(name))
        return cols

    return df.select(*build(tree, ""))


def filter_trade_ids(risk: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Documents of a short literal list of trade ids (all days and versions).

    For long lists use :func:`riskloom.operators.joins.snapshot_for_trade_ids`,
    which semi-joins against a DataFrame of ids instead of a literal ``IN``.
    """
    ids = list(ids)
    if not ids:
        return risk.where(F.lit(False))
    return risk.where(F.col(TRADE_ID).isin(ids))


def filter_valuation_date(risk: DataFrame, day: int) -> DataFrame:
    """One business day, with every version and delivery of it."""
    return risk.where(F.col(VALUATION_DATE) == F.lit(day))


def filter_valuation_days(risk: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Business days ``first_day`` to ``last_day`` inclusive (``yyyyMMdd``)."""
    return risk.where(F.col(VALUATION_DATE).between(F.lit(first_day), F.lit(last_day)))


def filter_known_at(history: DataFrame, at: int) -> DataFrame:
    """Rows of a versioned history known at ``at`` (``validFrom <= at < validTo``)."""
    return history.where(known_at(at))


def filter_valid_between(history: DataFrame, from_before: int, to_after: int) -> DataFrame:
    """Rows with ``validFrom < from_before`` and ``validTo > to_after``."""
    return history.where(valid_between(from_before, to_after))


def filter_started_at(history: DataFrame, at: int) -> DataFrame:
    """Rows of versions published exactly at ``at`` and still valid after it."""
    return history.where(started_at(at))


def filter_open(history: DataFrame) -> DataFrame:
    """Rows of versions not yet superseded (``validTo == OPEN``)."""
    return history.where(is_open())


def filter_measures(
    risk: DataFrame,
    name: str | None = None,
    snapshot_code: str | None = None,
    description: str | None = None,
) -> DataFrame:
    """Narrow by measure name, snapshot code and run description.

    Each filter is optional; a given one is an exact text match, so ``delta``
    does not match ``DELTA`` and ``EOD `` does not match ``EOD``.
    """
    if name is not None:
        risk = risk.where(F.col(MEASURE_NAME) == F.lit(name))
    if snapshot_code is not None:
        risk = risk.where(F.col("measure.snapshotcode") == F.lit(snapshot_code))
    if description is not None:
        risk = risk.where(F.col(DESCRIPTION) == F.lit(description))
    return risk


def filter_batch_timestamp(risk: DataFrame, start: int, end: int) -> DataFrame:
    """Documents whose producing batch ran in ``[start, end)`` (encoded instants)."""
    ts = F.col("valuationContext.batcTimestamp")
    return risk.where((ts >= F.lit(start)) & (ts < F.lit(end)))


def day_snapshot(risk: DataFrame, day: int, at: int) -> DataFrame:
    """One business day as it was known at ``at`` (``validFrom <= at < validTo``).

    ``risk`` holds delivered documents; their validity is rebuilt for the day
    (:func:`riskloom.operators.versioning.snapshot_at`) before the rule is applied.
    """
    return snapshot_at(filter_valuation_date(risk, day), at)


def versions_started_at(risk: DataFrame, day: int, at: int) -> DataFrame:
    """Documents of ``day`` whose version was published exactly at ``at`` and outlives it.

    Such a version is the one known at ``at`` whenever it exists, so this is
    the snapshot at ``at`` narrowed to ``validFrom == at``: one aggregation
    per key, no window.
    """
    return day_snapshot(risk, day, at).where(F.col("validFrom") == F.lit(at))


def latest_measures(risk: DataFrame, day: int, at: int, name: str | None = None,
                    snapshot_code: str | None = None, context: str | None = None) -> DataFrame:
    """:func:`day_snapshot` narrowed by measure name, snapshot code and run description.

    Name and description are parts of the version key and narrow the input
    before versioning; the snapshot code is applied to the snapshot.
    """
    narrowed = filter_measures(risk, name=name, description=context)
    return filter_measures(day_snapshot(narrowed, day, at), snapshot_code=snapshot_code)
