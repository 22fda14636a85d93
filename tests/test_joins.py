"""Book membership joins on hand-built trades and documents (all values made up)."""

from __future__ import annotations

from builders import at, doc, frame
from riskloom.operators import filters, joins, versioning

TRADE_DDL = "doc_id long, index struct<bookId:string, tradeId:string>"
DOCS = [
    doc("a", vf=at("09:00"), scenario="UP"),
    doc("b", vf=at("09:00"), scenario="DOWN"),
    doc("c", measure="PV", vf=at("09:00")),
    doc("d", trade="T2", desc=None, vf=at("09:00")),
    doc("e", day=20240109, vf=at("09:00", 20240109)),
    doc("f", trade="T9", measure="PV", vf=at("09:00")),
    doc("g", vf=at("12:00")),
    doc("h", trade="T2", desc=None, vf=at("12:00")),
    doc("n", trade=None, vf=at("09:00")),
]


def trades(spark):
    # T1 is listed twice in book 0100; T9 sits in look-alike book 100.
    rows = [(1, ("0100", "T1")), (2, ("0100", "T2")), (3, ("0100", "T3")), (4, ("100", "T9")),
            (5, ("0100", "T1")), (6, (None, "T4")), (7, ("0100", None))]
    return spark.createDataFrame(rows, TRADE_DDL)


def ids(df):
    return sorted(r["riskSource"]["sourceIdentifier"] for r in df.collect())


def test_book_risk_as_of(spark):
    risk = frame(spark, DOCS)
    assert ids(joins.book_risk_as_of(risk, trades(spark), ["0100"], at("12:00"), at("12:00"))) == ["c", "e"]
    assert ids(joins.book_risk_as_of(risk, trades(spark), ["0100"], at("13:00"), at("13:00"))) == ["c", "e", "g", "h"]
    assert ids(joins.book_risk_as_of(risk, trades(spark), [], at("13:00"), at("13:00"))) == []


def test_book_risk_on_date_and_count(spark):
    risk = frame(spark, DOCS)
    assert ids(joins.book_risk_on_date(risk, trades(spark), ["0100"], 20240110)) == ["a", "b", "c", "d", "g", "h"]
    assert joins.count_book_risk(risk, trades(spark), ["0100"], 20240110).collect()[0][0] == 6
    assert joins.count_book_risk(risk, trades(spark), ["0300"], 20240110).collect()[0][0] == 0


def test_trades_with_measures_left_nest(spark):
    out = joins.trades_with_measures(trades(spark), frame(spark, DOCS), ["0100"], 20240110, at("12:00"))
    got = {r["doc_id"]: (r["trade_id"], r["measures"], r["n_measures"]) for r in out.collect()}
    assert got == {1: ("T1", ["g"], 1), 2: ("T2", ["h"], 1), 3: ("T3", [], 0), 5: ("T1", ["g"], 1), 7: (None, [], 0)}


def test_snapshot_for_trade_ids_ignores_repeats_and_padding(spark):
    wanted = spark.createDataFrame([("T1",), ("T1",), ("T2 ",), (None,)], "tradeId string")
    out = joins.snapshot_for_trade_ids(frame(spark, DOCS), wanted, 20240110, at("12:00"))
    assert ids(out) == ["c", "g"]


def test_named_snapshot_operators(spark):
    risk = frame(spark, DOCS)
    assert ids(filters.day_snapshot(risk, 20240110, at("11:00"))) == ["a", "b", "c", "d", "f", "n"]
    assert ids(filters.versions_started_at(risk, 20240110, at("12:00"))) == ["g", "h"]
    # n has a null trade id: a key of its own, still open at 12:00.
    assert ids(filters.latest_measures(risk, 20240110, at("12:00"), name="DELTA", context="EOD")) == ["g", "n"]
    assert ids(filters.latest_measures(risk, 20240110, at("12:00"), snapshot_code="S1")) == []
    assert ids(versioning.current_versions(risk)) == ["c", "e", "f", "g", "h", "n"]


def test_other_trade_id_spellings(spark):
    # Made-up trade store that spells the ids booktradeId / tradetradeId.
    rows = [(1, ("0100", "T1")), (2, ("100", "T9"))]
    other = spark.createDataFrame(rows, "doc_id long, index struct<booktradeId:string, tradetradeId:string>")
    out = joins.book_risk_on_date(frame(spark, DOCS), other, ["0100"], 20240110,
                                  trade_path="index.tradetradeId", book_path="index.booktradeId")
    assert ids(out) == ["a", "b", "c", "g"]
    nested = joins.trades_with_measures(other, frame(spark, DOCS), ["0100"], 20240110, at("12:00"),
                                        trade_path="index.tradetradeId", book_path="index.booktradeId")
    assert [(r["trade_id"], r["measures"]) for r in nested.collect()] == [("T1", ["g"])]
