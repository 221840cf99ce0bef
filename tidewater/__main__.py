"""Command line: ``python -m tidewater list`` or
``python -m tidewater run JOB DATA_DIR [--param NAME=VALUE ...] [--out FOLDER]
[--show N] [--master URL]``.

``--param`` passes a job's optional parameters (for example
``--param author="Some Name"`` or ``--param target=50000``); whole numbers are
passed as integers.  ``--out`` writes the result as Parquet to a new folder
(an existing folder is an error); without it the first ``--show`` rows are
printed.
"""

from __future__ import annotations

import argparse
import sys

from tidewater.plans.catalog import JOBS
from tidewater.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewater")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a data folder")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", default=None)
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(JOBS.items()):
            print(f"{name:32s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = int(value) if value.lstrip("-").isdigit() else value
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data_dir, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
