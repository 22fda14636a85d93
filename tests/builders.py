"""Small risk documents built inside tests.

All values here are made up for the tests; they only exercise the rules of
versioning, joins and parsing.
"""

from __future__ import annotations

from riskloom.schema import OPEN, RECORD_DDL

DROP_DDL = f"{RECORD_DDL}, drop_day int, arrived_at timestamp"


def doc(sid, trade="T1", day=20240110, desc="EOD", measure="DELTA", vf=None, vt=OPEN, scenario="BASE",
        points=None, curve=None, book=None, status="SUCCESS", batch_ts=None, drop_day=None, arrived_at=None,
        snapshot="S0"):
    """One risk document as a dict matching the record schema (unset leaves null)."""
    return {
        "valuationDate": day,
        "riskSource": {"tradeId": trade, "sourceIdentifier": sid, "bookId": book},
        "measure": {"name": measure, "stateStatus": status, "snapshotcode": snapshot, "propertyMap": {}},
        "riskFactor1": {"curveName": curve},
        "axisDetails": None if points is None else {
            "axisPoints": [
                {"xAxisPoints": {"label": label, "value": None}, "measureValue": value} for label, value in points
            ]
        },
        "scenario": {"name": scenario, "volShift": {}},
        "valuationContext": {"description": desc, "batcTimestamp": batch_ts},
        "marketContext": {"marketContextName": "TEST"},
        "validFrom": vf,
        "validTo": vt,
        "drop_day": drop_day,
        "arrived_at": arrived_at,
    }


def frame(spark, docs):
    """A DataFrame of documents with the delivered-drop schema."""
    return spark.createDataFrame(docs, DROP_DDL)


def at(hhmm: str, day: int = 20240110) -> int:
    """Encoded instant of ``hh:mm`` on ``day``."""
    return int(f"{day}{hhmm.replace(':', '')}00")
