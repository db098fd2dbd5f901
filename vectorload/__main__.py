"""Run a built-in job from the command line: ``python -m vectorload --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from vectorload.jobs import discover_jobs


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    job_summaries = [
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    ]
    parser = argparse.ArgumentParser(
        prog="vectorload",
        description="Run a job over a folder of Parquet tables.",
        epilog="\n".join(["jobs:", *job_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder of the tables")
    parser.add_argument(
        "--work-dir", help="a new folder for the target, quarantine and receipts"
    )
    parser.add_argument(
        "--output", help="a new folder for the result; without it, some is shown"
    )
    parser.add_argument(
        "--connection",
        action="append",
        metavar="OPTION=VALUE",
        help="an option of a real database, for the jobs that can load into one",
    )
    args = parser.parse_args(argv)

    job = jobs[args.job]
    connection = dict(pair.partition("=")[::2] for pair in args.connection or ())
    job_kwargs = {"work_dir": args.work_dir, "connection": connection}
    job_kwargs = {name: value for name, value in job_kwargs.items() if value}
    if unsupported_args := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {' and no '.join(sorted(unsupported_args))}")

    builder = SparkSession.builder.appName(f"vectorload {args.job}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
