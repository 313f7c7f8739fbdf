"""Runs one job from the command line, e.g. with spark-submit.

    python -m rollcall reports.active_members /data/snapshot --q port --write /data/out/ranking
    python -m rollcall changes.record_attendance_marks /data/snapshot --into /data/snapshot

The job is ``<module>.<function>`` of ``rollcall.plans``. Extra ``--name value`` options are
passed to it as keyword arguments. The result is written as Parquet to ``--write``, or its
first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from rollcall.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rollcall", description="Run a rollcall job over a snapshot folder.")
    parser.add_argument("job", help="<module>.<function> of rollcall.plans, e.g. reports.top_members")
    parser.add_argument("location", help="snapshot folder with one Parquet table per name")
    parser.add_argument("--write", help="folder to write the result to as Parquet")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args, extra = parser.parse_known_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"rollcall.plans.{module_name}"), function_name)
    kinds = {name: p.annotation for name, p in inspect.signature(job).parameters.items()}
    options = {}
    for i in range(0, len(extra), 2):
        if not extra[i].startswith("--") or i + 1 >= len(extra):
            parser.error(f"unexpected argument {extra[i]!r}")
        name = extra[i][2:].replace("-", "_")
        options[name] = {"int": int, "float": float}.get(kinds.get(name), str)(extra[i + 1])
    spark = build_session(args.master)
    result = job(spark, args.location, **options)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
