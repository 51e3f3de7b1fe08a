"""Run one job from the command line (for example under spark-submit).

    python -m cardlens <job> <feed folder> [--build FOLDER] [--output FOLDER] [--show N]

With ``--build`` the job reads the tables of a finished build there, not the feeds.

With ``--output`` the job's result is written there as Parquet (replacing
any earlier result); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from contextlib import nullcontext

from cardlens.plans import jobs
from cardlens.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
            and not name.startswith("_") and name not in ("write_table", "reading_build")}


def main(argv=None) -> None:
    table = available_jobs()
    parser = argparse.ArgumentParser(prog="cardlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("feeds", help="folder holding the raw feed tables")
    parser.add_argument("--build", help="folder of a finished build to read instead of the feeds")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(app_name=f"cardlens-{args.job}")
    with jobs.reading_build(args.build) if args.build else nullcontext():
        result = table[args.job](spark, args.feeds)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
