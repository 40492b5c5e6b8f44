"""Run one of the built-in jobs: `python -m tailrace <job> <data folder>`."""

from __future__ import annotations

import argparse
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from tailrace.jobs import Job, discover_jobs


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the named job, and show its result or write it as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tailrace", description="Run a job over an exported dataset."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="job", required=True)
    for name, job in (jobs or discover_jobs()).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the dataset's tables"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result; otherwise it is shown"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tailrace {args.name}").getOrCreate()
    result_df = args.job(spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
