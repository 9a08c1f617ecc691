"""Run one report job from the command line.

    python -m larkspur list
    python -m larkspur province_hits_report /data/tables --show 20
    python -m larkspur word_count /data/tables --out /data/reports/words --format parquet

A job is any public function of ``larkspur.plans.*`` taking ``(spark, base_dir)``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import larkspur.plans


def discover_jobs() -> dict[str, object]:
    jobs = {}
    for info in pkgutil.iter_modules(larkspur.plans.__path__):
        module = importlib.import_module(f"larkspur.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m larkspur", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("base_dir", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result to this folder instead of printing")
    parser.add_argument("--format", default="parquet", help="output format for --out")
    parser.add_argument("--master", help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)

    jobs = discover_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in jobs or not args.base_dir:
        parser.error("unknown job or missing base_dir (try 'list')")

    from larkspur.session import build_session

    spark = build_session(args.master)
    result = jobs[args.job](spark, args.base_dir)
    if args.out:
        result.write.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
