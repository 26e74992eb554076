"""Command-line interface: ``python -m clientlens.llm JOB --data DIR --output DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from clientlens.llm import jobs
from clientlens.session import build_session

JOBS = {
    name: function
    for name, function in inspect.getmembers(jobs, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    job_help_lines = (
        f"  {name:<26}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="clientlens.llm",
        description="Run one job on a corpus of documents.",
        epilog="\n".join(["jobs:", *job_help_lines]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--data", required=True, help="folder with the tables as NAME.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = build_session(f"clientlens {args.job}")
    JOBS[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
