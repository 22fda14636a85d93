"""Joins between trades and their risk.

Every join is an equi-join on the trade id.  Book membership always comes
from the trade store (``index.bookId``), never from the possibly stale book
id inside a risk document.

Membership is expressed as a left semi-join from the risk side, so a trade
listed several times never repeats its risk, and the optimizer is free to
pick the physical join: with adaptive execution a small id set is broadcast
once its size has been measured, and a large one (millions of requested ids)
is shuffle-joined without ever reaching the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.filters import filter_books, filter_valuation_date
from riskloom.operators.versioning import snapshot_at, valid_across
from riskloom.functions.validity import started_at
from riskloom.schema import OPEN, RECORD_FIELDS, TRADE_ID, VALID_TO

# Where a trade document keeps its ids.  Some trade stores spell them
# differently (``index.booktradeId``/``index.tradetradeId``); every join
# takes the paths as parameters.
TRADE_PATH = "index.tradeId"
BOOK_PATH = "index.bookId"


def book_trade_ids(trades: DataFrame, book_ids: Sequence[str], trade_path: str = TRADE_PATH,
                   book_path: str = BOOK_PATH) -> DataFrame:
    """Non-null trade ids of the trade documents held in the listed books.

    Repeats are kept; callers use the result as the right side of a semi-join,
    which never duplicates.
    """
    return (
        filter_books(trades, book_ids, book_path)
        .select(F.col(trade_path).alias("member_trade_id"))
        .where(F.col("member_trade_id").isNotNull())
    )


# Largest id set broadcast to every task (about 64 MB of ids); beyond it the
# semi-join shuffles both sides.
BROADCAST_ID_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when a count proves it has at most ``max_rows`` rows.

    The count is one small job over ``df`` only; larger inputs are returned
    unmarked, so the join falls back to a shuffle instead of overloading
    every executor.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def restrict_to_trades(risk: DataFrame, trade_ids: DataFrame, id_col: str | None = None,
                       broadcast_limit: int | None = BROADCAST_ID_LIMIT) -> DataFrame:
    """Risk documents whose trade id equals (exactly) one of ``trade_ids``.

    A left semi-join: each document appears once however often its trade is
    listed, and a null trade id never matches.  The distinct ids are
    broadcast when their count is at most ``broadcast_limit``, so the risk
    side is filtered where it is read and never shuffled; a larger id set is
    shuffle-joined.
    """
    id_col = id_col or trade_ids.columns[0]
    ids = trade_ids.select(F.col(id_col).alias("_member_id")).where(F.col("_member_id").isNotNull()).distinct()
    if broadcast_limit is not None:
        ids = broadcast_if_small(ids, broadcast_limit)
    return risk.join(ids, F.col(TRADE_ID) == ids["_member_id"], "left_semi")


def book_risk_as_of(risk: DataFrame, trades: DataFrame, book_ids: Sequence[str],
                    from_before: int, to_after: int, trade_path: str = TRADE_PATH,
                    book_path: str = BOOK_PATH) -> DataFrame:
    """Whole risk documents of the books' trades valid strictly across the bounds.

    Documents of member trades are selected first; because the trade id is
    part of the version key, versioning that subset gives the same closing
    instants as versioning everything.  Then ``validFrom < from_before`` and
    ``validTo > to_after`` are applied, across all business days.
    """
    members = restrict_to_trades(risk, book_trade_ids(trades, book_ids, trade_path, book_path))
    return valid_across(members, from_before, to_after)


def book_risk_on_date(risk: DataFrame, trades: DataFrame, book_ids: Sequence[str], day: int,
                      trade_path: str = TRADE_PATH, book_path: str = BOOK_PATH) -> DataFrame:
    """Every document (all versions and deliveries) of the books' trades on one day."""
    ids = book_trade_ids(trades, book_ids, trade_path, book_path)
    return restrict_to_trades(filter_valuation_date(risk, day), ids)


def snapshot_for_trade_ids(risk: DataFrame, trade_ids: DataFrame, day: int, at: int,
                           id_col: str | None = None) -> DataFrame:
    """One day as known at ``at`` for a (possibly very large) DataFrame of trade ids.

    The day is versioned as a whole, by the full key, and then restricted: versioning a side that is
    already dealt out by trade id would leave all documents of a heavy trade to one task.
    """
    return restrict_to_trades(snapshot_at(filter_valuation_date(risk, day), at), trade_ids, id_col)


def published_documents(risk: DataFrame, day: int, at: int) -> DataFrame:
    """Documents of ``day`` whose version was published exactly at ``at``.

    A later version always starts after ``at``, so only the delivered
    ``validTo`` can end such a version at or before ``at``; no versioning
    pass is needed to apply the rule.
    """
    return filter_valuation_date(risk, day).where(
        started_at(at, valid_to=F.least(F.col(VALID_TO), F.lit(OPEN)))
    )


def nest_documents(docs: DataFrame, value: Column, name: str = "measures") -> DataFrame:
    """Per trade id, the array of ``value`` over its documents, sorted ascending.

    Aggregates by trade id after the caller's filters, so one trade's array
    holds only its selected documents.
    """
    return docs.groupBy(F.col(TRADE_ID).alias("_nest_trade_id")).agg(
        F.array_sort(F.collect_list(value)).alias(name)
    )


def trades_with_measures(trades: DataFrame, risk: DataFrame, book_ids: Sequence[str], day: int, at: int,
                         trade_path: str = TRADE_PATH, book_path: str = BOOK_PATH) -> DataFrame:
    """Left nest join: each book trade with the source ids of its published documents.

    One row per trade document in the books (a repeated trade id gives several
    rows, each with the same list).  ``measures`` holds the
    ``riskSource.sourceIdentifier`` of every document of that trade whose
    version was published at ``at`` on ``day``, sorted, repeats kept; a trade
    with none, or with a null id, gets ``[]``.
    """
    book_trades = filter_books(trades, book_ids, book_path)
    ids = book_trade_ids(trades, book_ids, trade_path, book_path)
    docs = restrict_to_trades(published_documents(risk, day, at), ids)
    nested = nest_documents(docs, F.col("riskSource.sourceIdentifier"))
    joined = book_trades.join(nested, F.col(trade_path) == nested["_nest_trade_id"], "left")
    measures = F.coalesce(F.col("measures"), F.array().cast("array<string>"))
    return joined.select(
        "doc_id",
        F.col(trade_path).alias("trade_id"),
        F.col(book_path).alias("book_id"),
        F.size(measures).alias("n_measures"),
        measures.alias("measures"),
    )


def trades_with_documents(trades: DataFrame, risk: DataFrame, day: int, at: int,
                          book_ids: Sequence[str] | None = None, trade_path: str = TRADE_PATH,
                          book_path: str = BOOK_PATH) -> DataFrame:
    """Each trade document nested with the whole documents published at ``at`` on ``day``.

    One row per trade document (all trades, or those of ``book_ids``), with
    its own columns plus ``measures``: an array of the published risk
    documents of its trade id (``[]`` when there are none).  Documents are
    selected and semi-joined to the trades before they are nested, so one
    trade's array holds only its own published documents.
    """
    if book_ids is not None:
        trades = filter_books(trades, book_ids, book_path)
    ids = trades.select(F.col(trade_path).alias("_tid"))
    docs = restrict_to_trades(published_documents(risk, day, at), ids)
    record = F.struct(*[F.col(c) for c in RECORD_FIELDS])
    nested = docs.groupBy(F.col(TRADE_ID).alias("_nest_trade_id")).agg(F.collect_list(record).alias("measures"))
    joined = trades.join(nested, F.col(trade_path) == nested["_nest_trade_id"], "left")
    empty = F.array().cast(nested.schema["measures"].dataType)
    return joined.select(*[trades[c] for c in trades.columns], F.coalesce(F.col("measures"), empty).alias("measures"))


def trade_payloads(trades: DataFrame, risk: DataFrame, day: int, at: int, book_ids: Sequence[str] | None = None,
                   trade_path: str = TRADE_PATH, book_path: str = BOOK_PATH) -> DataFrame:
    """Each trade document with n_measures and payload_bytes, the JSON size of what
    :func:`trades_with_documents` nests.

    Documents are sized one by one and the sizes added per trade, so a heavy trade never becomes one row.
    The nested text is the trade's own JSON, the field name with brackets, and the documents with commas.
    """
    if book_ids is not None:
        trades = filter_books(trades, book_ids, book_path)
    docs = restrict_to_trades(published_documents(risk, day, at), trades.select(F.col(trade_path).alias("_tid")))
    size = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in RECORD_FIELDS])))
    sizes = docs.groupBy(F.col(TRADE_ID).alias("_size_trade_id")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(size.cast("long")).alias("_bytes"))
    joined = trades.join(sizes, F.col(trade_path) == sizes["_size_trade_id"], "left")
    own = F.octet_length(F.to_json(F.struct(*[trades[c] for c in trades.columns])))
    n = F.coalesce(F.col("_n"), F.lit(0))
    nested = F.coalesce(F.col("_bytes"), F.lit(0)) + F.greatest(n - 1, F.lit(0))
    return joined.select(*[trades[c] for c in trades.columns], n.alias("n_measures"),
                         (own + len(',"measures":[]') + nested).cast("long").alias("payload_bytes"))


def count_book_risk(risk: DataFrame, trades: DataFrame, book_ids: Sequence[str], day: int,
                    trade_path: str = TRADE_PATH, book_path: str = BOOK_PATH) -> DataFrame:
    """Number of documents :func:`book_risk_on_date` returns (one row, 0 when none)."""
    docs = book_risk_on_date(risk, trades, book_ids, day, trade_path, book_path)
    return docs.agg(F.count(F.lit(1)).alias("n_documents"))
