"""Allow and block urls by host and path rules with a sort-merge range join.

A host's labels are written in reverse (``com.example.blog.``), so everything under a rule's host is one
interval of the sorted keys.  Urls and rules are dealt out to ranges of that order, a rule to each range
that its interval meets, and sorted.  One sweep over a range keeps a stack of the rules that are open at
the current key, outermost first.  Keys also hold the path and a hash of the row, so one busy host, or
one url that is repeated often, is spread over several ranges.

Null urls and urls without ``://`` have an empty host and path and meet no rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import smallest, table

#: (verdict, host, path): a rule holds for the host and its subdomains, for paths that start with its path.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

#: Verdict for urls that no rule covers.
DEFAULT = "allow"

#: Urls sampled for each range boundary.
_SAMPLED = 40


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Behind the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed(host: Column) -> Column:
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Match sorted rows; a rule's row stands before the urls that it may cover."""
    slot, open_rules = None, []  # (reversed host, {path: (length, rule, verdict)})
    for rows in batches:
        out = []
        columns = (rows[c].tolist() for c in ("slot", "key", "host", "path", "verdict"))
        for at, key, host, path, verdict in zip(*columns, strict=True):
            if at != slot:
                slot, open_rules = at, []
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if verdict:
                if not open_rules or open_rules[-1][0] != key:
                    open_rules.append((key, {}))
                found = (len(host) + len(path), host + path, verdict)
                known = open_rules[-1][1]
                known[path] = max(known.get(path, found), found)
                continue
            best = (0, None, DEFAULT)
            for _, by_path in open_rules:
                for n in {len(p) for p in by_path}:
                    rule = by_path.get(path[:n])
                    if rule and rule[0] > best[0]:
                        best = rule
            out.append(best[1:])
        urls = rows[~rows["verdict"].astype(bool)]
        yield urls[["row_id", "host", "path"]].assign(
            rule=pd.Series([r for r, _ in out], index=urls.index, dtype=object),
            verdict=pd.Series([v for _, v in out], index=urls.index, dtype=object),
        )


def judge(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: its id, host, path, the longest rule that holds (else null), and the verdict.

    ``rules`` has the columns verdict, host and path.  Of two equal rules, block wins.
    """
    spark = pages.sparkSession
    url = F.col(url_col)
    urls = pages.select(F.col(id_col).alias("row_id"), host_of(url).alias("host"), path_of(url).alias("path"),
                        F.xxhash64(id_col, url_col).alias("place"))
    urls = urls.withColumn("key", F.concat_ws("\0", _reversed(F.col("host")), "path", F.hex("place")))
    slots = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = sorted(r.key for r in smallest(urls.select("key", "place"), "place", _SAMPLED * slots).collect())
    cuts = np.array(sample[_SAMPLED // 2 :: _SAMPLED], dtype=object)

    @F.pandas_udf("int")
    def slot(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(), side="right"))

    rule_rows = rules.filter(F.col("host") != "").withColumn("key", _reversed(F.col("host"))).withColumn(
        "slot", F.explode(F.sequence(slot("key"), slot(F.concat("key", F.lit("\U0010ffff"))))))
    columns = ["row_id", "slot", "key", "host", "path", "verdict"]
    both = urls.select("row_id", slot("key").alias("slot"), "key", "host", "path", F.lit("").alias("verdict")).union(
        rule_rows.select(F.lit(None).alias("row_id"), "slot", "key", "host", "path", "verdict").select(columns))
    kind = dict(pages.dtypes)[id_col]
    return (
        both.repartition(slots // 4, "slot")
        .sortWithinPartitions("slot", "key", F.col("verdict") == "")
        .mapInPandas(_sweep, f"row_id {kind}, host string, path string, rule string, verdict string")
        .withColumnRenamed("row_id", id_col)
    )


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    return judge(table(spark, base, "pages"), spark.createDataFrame(RULES, "verdict string, host string, path string"))
