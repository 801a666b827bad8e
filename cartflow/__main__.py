"""Run one job from the command line and store its result as Parquet.

    python -m cartflow JOB DATA_DIR OUTPUT_DIR [--master local[*]]

``DATA_DIR`` holds the raw tables as ``<name>.parquet``; the result is written to
``OUTPUT_DIR`` (overwritten). ``python -m cartflow --list`` prints the job names.
"""

from __future__ import annotations

import argparse

from cartflow.jobs import JOBS
from cartflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder of the raw tables")
    parser.add_argument("output_dir", nargs="?", help="where the result is written")
    parser.add_argument("--master", default=None, help="Spark master; the cluster default when omitted")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, job in sorted(JOBS.items()):
            doc = (job.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if not (args.data_dir and args.output_dir):
        parser.error("JOB needs DATA_DIR and OUTPUT_DIR")
    spark = build_session(args.master)
    JOBS[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output_dir)


if __name__ == "__main__":
    main()
