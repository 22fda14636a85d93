"""Per-partition pandas steps for the few results built-in aggregates cannot express.

Functions here run inside Python workers through ``mapInPandas`` over
partitions that Spark has already clustered and sorted.  The module is
registered with cloudpickle to travel by value, so executors need not have
the package installed for these steps to run.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle


def _newer_earlier_counts(arrivals: np.ndarray) -> np.ndarray:
    """For versions ordered by start, newest first: earlier arrivals among those before."""
    n = len(arrivals)
    if n <= 512:
        earlier = arrivals[None, :] < arrivals[:, None]
        return np.tril(earlier, k=-1).sum(axis=1)
    # Fenwick tree over arrival ranks for long histories.
    ranks = np.searchsorted(np.unique(arrivals), arrivals) + 1
    tree = np.zeros(n + 2, dtype=np.int64)
    out = np.zeros(n, dtype=np.int64)
    for i, r in enumerate(ranks):
        j, s = r - 1, 0
        while j > 0:
            s += tree[j]
            j -= j & -j
        out[i] = s
        j = r
        while j < len(tree):
            tree[j] += 1
            j += j & -j
    return out


def _group_starts(pdf: pd.DataFrame, key_cols) -> np.ndarray:
    """Boolean mask of rows that start a new key; nulls compare equal to nulls."""
    change = np.zeros(len(pdf), dtype=bool)
    for c in key_cols:
        col = pdf[c]
        null = col.isna()
        differs = (col != col.shift()) & ~null & ~null.shift(fill_value=False)
        change |= ((null != null.shift(fill_value=False)) | differs).to_numpy()
    if len(pdf):
        change[0] = True
    return change


def count_newer_earlier(batches, key_cols=("trade_id", "valuation_date", "description", "measure_name")):
    """Score versions streamed in key order, newest start first within a key.

    For each version, counts the versions of its key with a later start that
    arrived strictly earlier.  Input partitions must be clustered by key and
    sorted by start descending; a key split across batches is carried over.
    """
    pending = None
    for pdf in batches:
        if pending is not None:
            pdf = pd.concat([pending, pdf], ignore_index=True)
        if pdf.empty:
            continue
        starts = np.flatnonzero(_group_starts(pdf, key_cols))
        last = starts[-1]
        ready, pending = pdf.iloc[:last], pdf.iloc[last:].reset_index(drop=True)
        if len(ready):
            yield _score(ready, starts[starts < last])
    if pending is not None and len(pending):
        yield _score(pending, np.array([0]))


def _score(pdf: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """``newer_count`` for each key block starting at the given row positions.

    A version without an arrival time is never counted as earlier than
    another and is not scored itself.
    """
    arrived = pdf["arrived_at"]
    known = arrived.notna().to_numpy()
    arrivals = np.full(len(pdf), np.iinfo(np.int64).max, dtype=np.int64)
    arrivals[known] = arrived[known].astype("int64").to_numpy()
    counts = np.zeros(len(pdf), dtype=np.int64)
    bounds = list(starts) + [len(pdf)]
    for a, b in zip(bounds[:-1], bounds[1:]):
        counts[a:b] = _newer_earlier_counts(arrivals[a:b])
    counts[~known] = 0
    out = pdf.copy()
    out["newer_count"] = counts
    return out


cloudpickle.register_pickle_by_value(sys.modules[__name__])
