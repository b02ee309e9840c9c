"""Run one job from the command line.

    python -m marginlens <job> <raw-folder> [--param name=value ...] [--show N | --out PATH]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to a new folder at PATH (an existing folder is refused).
``python -m marginlens --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marginlens import jobs
from marginlens.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and not name.startswith("_") and name not in ("star_schema", "output_key")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"])


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marginlens", description="Run a marginlens job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder with one <table>.parquet per raw table")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names() or not args.root:
        parser.error("give a job from --list and the folder of raw tables")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(app_name=f"marginlens-{args.job}")
    result = getattr(jobs, args.job)(spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
