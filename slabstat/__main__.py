"""Run one job from the command line.

    python -m slabstat list
    python -m slabstat <job> <table folder> [--out <folder>] [--show N] [--master local[8]]

A job is any ``(spark, root)`` function of the ``slabstat.plans`` modules,
named without its ``_job``/``_report`` suffix (``grade_distribution``,
``grade_row_merge``, ``capture_freshness`` ...). With ``--out`` the result is
written as parquet; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from slabstat.plans import crawl, feed, pages, quality, refresh, reports, streams, telemetry, totals

MODULES = (reports, totals, feed, pages, crawl, quality, telemetry, streams, refresh)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] != ["spark", "root"]:
                continue
            for suffix in ("_job", "_report"):
                if name.endswith(suffix):
                    name = name[: -len(suffix)]
                    break
            found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m slabstat", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    table = jobs()
    if args.job == "list":
        for name in sorted(table):
            print(name)
        return
    if args.job not in table or not args.root:
        parser.error(f"unknown job {args.job!r} or missing table folder; try 'list'")
    from slabstat.session import build_session
    spark = build_session(args.master)
    df = table[args.job](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
