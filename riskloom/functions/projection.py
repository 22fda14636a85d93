"""Leaf-level projection of nested risk documents.

Catalyst prunes nested columns for most plans, but not through every
combination of joins and generators (for instance a semi-join below the
versioning join).  Reports therefore project the leaves they use right
above the scan.  The projection keeps the nested shape (``riskSource.tradeId``
stays addressable), so operators work on it unchanged, and Parquet reads
only those leaf columns however the plan above it looks.

Grid points are rebuilt from their fields extracted across the array
(``axisDetails.axisPoints.measureValue`` is an array of values), which is the
form Parquet can prune inside an array of structs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POINTS = "axisDetails.axisPoints"
_GRID = object()


def _tree(paths: Sequence[str]) -> dict:
    tree: dict = {}
    for p in paths:
        node = tree
        parts = p.split(".")
        for part in parts[:-1]:
            node = node.setdefault(part, {})
        node[parts[-1]] = None
    return tree


def _points(point_leaves: Sequence[str]) -> Column:
    """``axisPoints`` rebuilt with only the given fields of each point."""
    names = {p: f"f{i}" for i, p in enumerate(point_leaves)}
    zipped = F.arrays_zip(*[F.col(f"{POINTS}.{p}").alias(n) for p, n in names.items()])
    tree = _tree(point_leaves)

    def element(e: Column) -> Column:
        def build(node: dict, prefix: str) -> list[Column]:
            out = []
            for name, child in node.items():
                path = f"{prefix}.{name}" if prefix else name
                out.append(e[names[path]].alias(name) if child is None else F.struct(*build(child, path)).alias(name))
            return out

        return F.struct(*build(tree, ""))

    return F.transform(zipped, element)


def _build(node: dict, prefix: str, grid: Column | None) -> list[Column]:
    cols = []
    for name, child in node.items():
        path = f"{prefix}.{name}" if prefix else name
        if child is _GRID:
            cols.append(grid.alias(name))
        elif child is None:
            cols.append(F.col(path).alias(name))
        else:
            cols.append(F.struct(*_build(child, path, grid)).alias(name))
    return cols


def slim(df: DataFrame, leaves: Sequence[str], point_leaves: Sequence[str] = (),
         keep: Sequence[str] = ()) -> DataFrame:
    """Only ``leaves`` (dotted paths) and ``keep`` (top-level columns), nesting kept.

    ``point_leaves`` are paths inside a grid point (``measureValue``,
    ``xAxisPoints.label``); when given, ``axisDetails.axisPoints`` holds points
    with just those fields.  Parent structs are always present, with null
    leaves where the delivered parent was null.
    """
    tree = _tree([p for p in leaves if not p.startswith(POINTS)])
    grid = None
    if point_leaves:
        tree.setdefault("axisDetails", {})["axisPoints"] = _GRID
        grid = _points(point_leaves)
    return df.select(*_build(tree, "", grid), *keep)


# Leaves every document-level report reads: identity, version key and validity.
SUMMARY_LEAVES = (
    "riskSource.sourceIdentifier",
    "riskSource.tradeId",
    "valuationDate",
    "valuationContext.description",
    "measure.name",
    "scenario.name",
    "validFrom",
    "validTo",
)

# Fields of a grid point the sensitivity reports read.
POINT_LEAVES = ("xAxisPoints.label", "yAxisPoint.label", "measureValue")
