"""Run an audit job from the command line, for example with spark-submit.

    spark-submit rowwatch/cli.py daily  /data/dns-extract --as-of 1566324000 --out /reports/daily.json
    spark-submit rowwatch/cli.py run integrity_violations /data/dns-extract --out /reports/violations
    spark-submit rowwatch/cli.py run set_lookup /data/dns-extract --set set_id=59753 --show 20

``daily`` and ``monthly`` run the two scheduled audits; ``run`` runs any plan
by its name (``list`` prints them), with its parameters given by ``--set``.  The
scheduled audits run for the present unless ``--as-of`` names an instant.
Results are written whole to ``--out``, as a folder of Parquet files, or of JSON
lines when the path ends in ``.json``; ``--show N`` prints N rows as a preview.  The session comes from spark-submit's configuration; written
tables go under ``spark.checkpoint.dir`` or ``rowwatch.lake.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowwatch.functions.time import audit_clock
from rowwatch.plans import daily, history, integrity, ledger, profiling, rules, sinks, streams, volume, zones

_MODULES = (daily, history, integrity, ledger, profiling, rules, sinks, streams, volume, zones)


def plans() -> dict[str, Callable[..., DataFrame]]:
    """Every plan function of ``(spark, source_dir, ...)``, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def _write(df: DataFrame, out: str | None, show: int | None) -> None:
    if out is not None:
        writer = df.write.mode("errorifexists")
        (writer.json if out.endswith(".json") else writer.parquet)(out)
    if show is not None:
        df.show(show, truncate=False)


def _parameter(text: str) -> tuple[str, int | str]:
    """``name=value``; a whole number becomes one."""
    name, _, value = text.partition("=")
    return name, int(value) if value.lstrip("-").isdigit() else value


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rowwatch", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable plans")
    for command in ("daily", "monthly"):
        p = sub.add_parser(command, help=f"run the {command} audit")
        p.add_argument("source_dir")
        p.add_argument("--as-of", type=int, help="audit instant, epoch seconds (default: now)")
        p.add_argument("--out")
        p.add_argument("--show", type=int, metavar="N")
    p = sub.add_parser("run", help="run one plan by name")
    p.add_argument("plan")
    p.add_argument("source_dir")
    p.add_argument("--as-of", type=int, help="audit instant, epoch seconds (default: the plan's)")
    p.add_argument("--set", type=_parameter, action="append", default=[], metavar="NAME=VALUE")
    p.add_argument("--out")
    p.add_argument("--show", type=int, metavar="N")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(plans()))
        return 0
    if args.out is None and args.show is None:
        parser.error("give --out for the whole result, --show N for a preview, or both")
    session = spark if spark is not None else SparkSession.builder.appName("rowwatch").getOrCreate()
    name = {"daily": "daily_audit", "monthly": "monthly_audit"}.get(args.command, getattr(args, "plan", None))
    fn = plans().get(name)
    if fn is None:
        parser.error(f"unknown plan {name!r}; see 'list'")
    kwargs = dict(getattr(args, "set", []))
    if args.as_of is not None:
        kwargs["as_of"] = args.as_of
    elif args.command != "run":
        kwargs["as_of"] = audit_clock()
    if unknown := kwargs.keys() - inspect.signature(fn).parameters.keys():
        parser.error(f"plan {name!r} takes no {', '.join(sorted(unknown))}")
    _write(fn(session, args.source_dir, **kwargs), args.out, args.show)
    return 0


if __name__ == "__main__":
    sys.exit(main())
