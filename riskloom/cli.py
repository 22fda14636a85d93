"""Command-line runner for the jobs in ``riskloom.plans``.

    python -m riskloom list
    python -m riskloom run whole_day_fetch --base /data/risk --param day=20240315 \\
        --param at=20240315200000 --out /shared/reports/day --format parquet
    spark-submit riskloom/cli.py run book_risk_as_of --base /data/risk --param book_ids=0300,300
    python -m riskloom stream --landing /data/drops --history /data/history --checkpoint /shared/checkpoints/drops

``stream`` loads new JSON files from dated folders into a versioned history every 15 minutes until it is stopped;
with ``--once`` it loads what has landed and ends.

Parameters take the type of the job's default: integers stay integers, lists
are comma-separated, and text is passed as is (so book ``0300`` stays
``"0300"``).  Without ``--out`` the first rows are shown.  The session comes
from ``SparkSession.builder``, so cluster settings given to ``spark-submit``
apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from riskloom.plans import books, formats, loads, monitoring, raw_drops, sensitivities, snapshots, timelines
from riskloom.streaming.loads import EVERY_15_MINUTES, json_folder_stream

MODULES = (snapshots, books, sensitivities, monitoring, loads, raw_drops, timelines, formats)


def jobs() -> dict[str, Callable]:
    """Every job ``(spark, base, **params) -> DataFrame`` of the plans modules, by name."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def _typed(fn: Callable, raw: list[str]) -> dict:
    sig = inspect.signature(fn)
    out = {}
    for item in raw:
        key, _, value = item.partition("=")
        if key not in sig.parameters:
            raise SystemExit(f"{fn.__name__} has no parameter {key!r}")
        default = sig.parameters[key].default
        if isinstance(default, bool):
            out[key] = value.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            out[key] = int(value)
        elif isinstance(default, float):
            out[key] = float(value)
        elif isinstance(default, (tuple, list)):
            out[key] = [v for v in value.split(",") if v]
        else:
            out[key] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="riskloom", description="Run a riskloom job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--base", required=True, help="folder holding the stored tables")
    run.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", help="output format (default parquet)")
    stream = sub.add_parser("stream", help="load new JSON files from dated folders as they land")
    stream.add_argument("--landing", required=True, help="folder of the dated folders (yyyymmdd)")
    stream.add_argument("--history", required=True, help="folder of the versioned history")
    stream.add_argument("--checkpoint", required=True, help="folder that keeps the stream's progress")
    stream.add_argument("--every", default=EVERY_15_MINUTES, help="time between loads")
    stream.add_argument("--once", action="store_true", help="load what has landed, then end")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.command == "stream":
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName("riskloom-stream").getOrCreate()
        json_folder_stream(spark, args.landing, args.history, args.checkpoint, args.every, args.once).awaitTermination()
        return 0
    if args.job not in available:
        raise SystemExit(f"unknown job {args.job!r}; see 'riskloom list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"riskloom-{args.job}").getOrCreate()
    fn = available[args.job]
    result = fn(spark, args.base, **_typed(fn, args.param))
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
