"""The nested risk record, the version key and the encoded-time conventions.

A risk document describes one computed measure (a sensitivity grid, a PV, ...)
of one trade on one business day.  Documents are versioned: each carries the
knowledge interval ``[validFrom, validTo)`` during which it was the known
value.  Instants are encoded as ``yyyyMMddHHmmss`` longs and business days as
``yyyyMMdd`` ints; both are only ever compared, never converted, so the
sentinel ``OPEN`` (beyond any timestamp range) stays usable.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# End of the knowledge interval of a version that has not been superseded.
OPEN = 99991231235959

# Path of each part of the version key.  A version of a key is the set of
# documents sharing the key and validFrom (one per scenario, leg or factor).
TRADE_ID = "riskSource.tradeId"
VALUATION_DATE = "valuationDate"
DESCRIPTION = "valuationContext.description"
MEASURE_NAME = "measure.name"
KEY_PATHS = (TRADE_ID, VALUATION_DATE, DESCRIPTION, MEASURE_NAME)

# Flat names used for the key once it is lifted out of the nested record.
KEY_NAMES = ("trade_id", "valuation_date", "description", "measure_name")

VALID_FROM = "validFrom"
VALID_TO = "validTo"

_AXIS = "struct<axisType:string, axisUnit:string>"
_POINT = "struct<label:string, value:string>"
_FACTOR = (
    "struct<riskFactor1Type:string, curveId:string, curveName:map<string,string>, "
    "curveCurrency:string, curveIndex:string, curveTerm:string, volSurface:string, "
    "instrumentId:string, instrumentType:string, instrumentExpiry:string, "
    "instrumentName:string, instrumentSymbol:string, instrumentCurrency:string>"
)

# The fixed record format of a delivered document, field names and their odd
# spellings exactly as delivered.  Every field is nullable: the JSON reader
# never enforces presence, and downstream jobs treat absence as null.
RECORD_DDL = ", ".join(
    [
        "valuationDate int",
        "riskSource struct<bookId:string, alttradeId:string, tradeId:string, "
        "tradeVersion:string, tradeLegId:string, counterpartyId:string, positionId:string, "
        "instrumentId:string, sourceSystemClass:string, sourceSystemName:string, "
        "sourceIdentifier:string, sourceFormatType:string, riskSourceType:string>",
        "measure struct<name:string, class:string, snapshotcode:string, "
        "propertyMap:map<string,string>, tradedRiskCode:string, stateStatus:string, "
        "stateMessage:string, measureTypeTimespan:string, unitName:string, unitAssetType:string>",
        f"riskFactor1 {_FACTOR}",
        f"riskFactor2 {_FACTOR}",
        f"axisDetails struct<xAxis:{_AXIS}, yAxis:{_AXIS}, zAxis:{_AXIS}, "
        f"axisPoints:array<struct<xAxisPoints:{_POINT}, yAxisPoint:{_POINT}, "
        f"zAxisPoint:{_POINT}, measureValue:double>>>",
        "scenario struct<name:string, shift:string, rateShift:string, "
        "volShift:map<string,string>, spotShift:string, csShift:string, curveShift:string, "
        "correlShift:string, volTermShift:string, dividendTermShift:string, shiftType:string>",
        "instructionSet struct<discountingMethodolgy:string, refCcy:string, "
        "quantityMode:string, bucketMode:map<string,string>, pricingMode:string>",
        "valuationContext struct<valuationContextId:string, description:string, "
        "bactchName:string, bactchId:string, batcTimestamp:bigint, transformTimestamp:bigint, "
        "sourceRiskEngineName:string, sourceRiskEngineVersion:string, quaintLibVersion:string, "
        "tradeDataContext:string>",
        "marketContext struct<marketContextName:string, marketContextSetId:string, "
        "marketContextTimestamp:string>",
        "validFrom bigint",
        "validTo bigint",
    ]
)

RECORD_FIELDS = (
    "valuationDate", "riskSource", "measure", "riskFactor1", "riskFactor2", "axisDetails",
    "scenario", "instructionSet", "valuationContext", "marketContext", "validFrom", "validTo",
)


@functools.cache
def record_schema() -> T.StructType:
    """The record format as a ``StructType`` (parsing needs an active session)."""
    return T.StructType.fromDDL(RECORD_DDL)

# Delivery metadata carried beside the record by the drop tables.
DROP_DAY = "drop_day"
ARRIVED_AT = "arrived_at"


def key_columns() -> list[Column]:
    """The version key as flat, named columns."""
    return [F.col(p).alias(n) for p, n in zip(KEY_PATHS, KEY_NAMES)]


def key_match(left: DataFrame, right: DataFrame) -> Column:
    """Null-safe equality of the flat key columns of two frames.

    A null trade id or description is a value of its own: a stored version
    with a null description is closed by a new one with a null description.
    """
    cond = None
    for name in KEY_NAMES:
        c = left[name].eqNullSafe(right[name])
        cond = c if cond is None else cond & c
    return cond


def summary_columns(valid_to: Column | str = VALID_TO) -> list[Column]:
    """The identifying columns every document-level report returns."""
    vt = F.col(valid_to) if isinstance(valid_to, str) else valid_to
    return [
        F.col("riskSource.sourceIdentifier").alias("source_id"),
        F.col(TRADE_ID).alias("trade_id"),
        F.col(VALUATION_DATE).alias("valuation_date"),
        F.col(DESCRIPTION).alias("description"),
        F.col(MEASURE_NAME).alias("measure_name"),
        F.col("scenario.name").alias("scenario_name"),
        F.col(VALID_FROM).alias("valid_from"),
        vt.alias("valid_to"),
    ]

