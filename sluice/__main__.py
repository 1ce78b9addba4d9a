"""Run one job: ``python -m sluice <job> <tables_dir> [--out DIR] [--show N]``.

The result is written as Parquet to ``--out`` (default: a fresh folder under
``spark.checkpoint.dir``; an existing folder is never replaced) and its first
rows are printed.
"""

from __future__ import annotations

import argparse

from sluice.jobs import JOBS
from sluice.session import build
from sluice.workspace import run_folder


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="sluice")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build(master=args.master)
    df = JOBS[args.job](spark, args.tables)
    out = args.out or run_folder(spark, label=f"{args.job}-result")
    df.write.mode("errorifexists").parquet(out)
    spark.read.parquet(out).show(args.show, truncate=80)
    print(f"wrote {out}")


if __name__ == "__main__":
    main()
