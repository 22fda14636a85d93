"""Where delivered JSON departs from the agreed record format."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.schema import DROP_DAY, record_schema
from riskloom.sources.tables import raw_lines

JSON_TYPES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array"}


def _expected(kind: T.DataType) -> str:
    if isinstance(kind, (T.StructType, T.MapType)):
        return "object"
    return "array" if isinstance(kind, T.ArrayType) else "string" if isinstance(kind, T.StringType) else "number"


def _compare(value: object, kind: T.DataType | None, path: str, found: set) -> None:
    """Add (path, JSON type, departure) of whatever in ``value`` is not of the agreed ``kind`` (None: no such field)."""
    if value is None:
        return
    json_type = JSON_TYPES[type(value)]
    if kind is None or json_type != _expected(kind):
        found.add((path, json_type, "mistyped" if kind else "unknown"))
    elif isinstance(kind, T.ArrayType):
        for element in value:
            _compare(element, kind.elementType, path, found)
    elif json_type == "object":
        kinds = {f.name: f.dataType for f in kind.fields} if isinstance(kind, T.StructType) else dict.fromkeys(value, kind.valueType)
        for name, inner in value.items():
            _compare(inner, kinds.get(name), f"{path}.{name}" if path else name, found)


def _no_constant(name: str) -> None:
    raise ValueError(name)


def departures(line: str | None, record: T.StructType) -> list[tuple[str, str, str]]:
    """What one line holds beside the format; nothing if it is not one complete JSON object."""
    try:
        value = json.loads(line or "", parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return []
    found: set = set()
    if isinstance(value, dict):
        _compare(value, record, "", found)
    return sorted(found)


def record_format_changes(spark: SparkSession, base: str) -> DataFrame:
    """New or misspelt fields and changed types in raw lines: how many lines have them, and since when."""
    record = record_schema()

    @F.pandas_udf("array<struct<field_path:string,json_type:string,departure:string>>")
    def compared(lines: pd.Series) -> pd.Series:
        return pd.Series([departures(line, record) for line in lines], dtype=object)

    found = raw_lines(spark, base).select(DROP_DAY, F.inline(compared("line")))
    return found.groupBy("field_path", "json_type", "departure").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min(DROP_DAY).alias("first_day"), F.max(DROP_DAY).alias("last_day"))
