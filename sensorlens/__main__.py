"""Command line: `python -m sensorlens JOB DATA_DIR [--out PATH] [--show N] [filters]`.

Runs one named job over a data folder in a local session; prints the first
rows, or writes the result as Parquet with --out.  The filters apply to the job
`filtered_reports`; those not given are off as soon as one is given.
"""

from __future__ import annotations

import argparse
import sys

from sensorlens.jobs import JOBS
from sensorlens.session import local_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sensorlens", description="Run a sensorlens job over a data folder.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    view = parser.add_argument_group("filters of filtered_reports")
    view.add_argument("--period", nargs=2, metavar=("START", "END"), help="first and last day, as 2004-06-01")
    view.add_argument("--labels", nargs="*", help="classes to keep")
    view.add_argument("--months", nargs="*", type=int, help="months of the year to keep")
    view.add_argument("--hours", nargs=2, type=int, metavar=("FIRST", "LAST"))
    view.add_argument("--min-score", type=float)
    args = parser.parse_args(argv)
    filters = {name: getattr(args, name) for name in ("period", "labels", "months", "hours", "min_score")}
    chosen = any(v is not None for v in filters.values())
    if chosen and args.job != "filtered_reports":
        parser.error("filters apply to filtered_reports only")
    spark = local_session()
    df = JOBS[args.job](spark, args.data_dir, **(filters if chosen else {}))
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
