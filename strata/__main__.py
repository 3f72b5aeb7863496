"""Run one job from the command line.

    python -m strata JOB BASE_DIR [--output PATH] [--show N]
    python -m strata --list

JOB is a job name of ``strata.plans`` (for example ``structured_refresh`` or
``kpi_by_measure``); BASE_DIR holds the landed tables as Parquet. The result is
written as Parquet to PATH, or its first N rows are printed.
"""

from __future__ import annotations

import argparse

from strata.plans import dashboard, documents, retrieval, structured
from strata.session import build_session
from strata.streaming import documents as document_stream
from strata.streaming import outcomes as outcome_stream

MODULES = [structured, dashboard, documents, retrieval, outcome_stream, document_stream]


def job_names() -> list[str]:
    """Functions of the job modules that take ``(spark, base_dir)``."""
    import inspect
    names = set()
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "base_dir"]):
                names.add(name)
    return sorted(names)


def find_job(name: str):
    if name not in job_names():
        raise SystemExit(f"unknown job: {name}")
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the job names")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return
    if not args.job or not args.base_dir:
        parser.error("JOB and BASE_DIR are required")
    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.base_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
