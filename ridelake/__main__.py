"""Run one ride job from the command line.

    spark-submit --py-files ridelake.zip ridelake/__main__.py JOB DATA_DIR [--output PATH] [--format parquet]
    python -m ridelake --list

The job reads the tables in DATA_DIR. Its result is written to PATH when
given (overwriting it), otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ridelake.plans import jobs
from ridelake.session import build_session

_HELPERS = {"table_path", "rides", "messages"}


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _HELPERS
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ridelake", description="Run one ride job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding bronze_rides.parquet and the topics")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list:
        for name in names:
            doc = (inspect.getdoc(getattr(jobs, name)) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in names or not args.data_dir:
        parser.error(f"give a job ({', '.join(names)}) and a data folder")
    spark = build_session()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.format(args.format).mode("overwrite").save(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
