"""Run one job or report from the command line.

    python -m permitflow NAME ROOT [--output PATH] [--format parquet|json|csv] [--master local[8]]

``ROOT`` is a folder with one ``<table>.parquet`` per source table.  Without
``--output`` the first rows are shown.  Jobs that load targets write them
under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from permitflow.plans import (allocation, arms_mirror, arms_register, citizens, cube, current_state, driving_mirror,
                              history_fact, insights, inventory, licence_summary, registers, reports, saved_cube,
                              vehicle_fact, waiting)
from permitflow.session import build_session
from permitflow.streaming import jobs as streams

MODULES = [cube, allocation, reports, registers, inventory, arms_mirror, arms_register, driving_mirror, history_fact,
           vehicle_fact, current_state, licence_summary, citizens, insights, saved_cube, waiting, streams]

# Jobs that need more than (spark, root) are run from Python, not from here.
NOT_RUNNABLE = {"applications_changed_since", "current_state_sync_plan"}


def runnable() -> dict:
    """Public functions of the plan modules that take ``(spark, root)``."""
    import inspect
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "root"] and len(required) == 2 and name not in NOT_RUNNABLE:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    jobs = runnable()
    parser = argparse.ArgumentParser(prog="permitflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("name", choices=sorted(jobs), metavar="NAME", help="job or report to run")
    parser.add_argument("root", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session("permitflow-" + args.name, master=args.master)
    result = jobs[args.name](spark, args.root)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
