"""Command-line interface: ``python -m clientlens JOB --data DIR --output DIR``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from clientlens.errors import JobError, SettingError
from clientlens.plans.catalog import JOBS
from clientlens.plans.context import Job, location_setting
from clientlens.session import build_session
from clientlens.settings import CONF_PREFIX, ENV_PREFIX, Settings, parse_sql_identifier
from clientlens.sources.schemas import SCHEMAS

log = logging.getLogger("clientlens")

# Secrets have no CLI flags because command-line arguments are visible to all users on the host.
CLI_SETTINGS = [
    setting for setting in fields(Settings) if not setting.metadata["secret"]
]


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _build_parser() -> argparse.ArgumentParser:
    secret_help_lines = [
        f"  {ENV_PREFIX + setting.name.upper():<33}{setting.metadata['about']}"
        for setting in fields(Settings)
        if setting not in CLI_SETTINGS
    ]
    job_help_lines = [
        f"  {name:<33}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    ]
    parser = argparse.ArgumentParser(
        prog="clientlens",
        usage="%(prog)s JOB [--data DIR] [--output DIR] [options]",
        description="Run one client analytics job.",
        epilog="\n".join(
            ["environment:", *secret_help_lines, "", "jobs:", *job_help_lines]
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--data", metavar="DIR", help="folder with the inputs as NAME.parquet"
    )
    parser.add_argument(
        "--save-as",
        type=parse_sql_identifier,
        metavar="TABLE",
        help="publish the result",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--fail-if",
        metavar="CONDITION",
        help="end with status 1 if a result row meets this SQL",
    )
    group = parser.add_argument_group("settings")
    for setting in CLI_SETTINGS:
        help_text = f"{setting.metadata['about']} (default: {setting.default})"
        group.add_argument(_to_cli_flag(setting.name), metavar="VALUE", help=help_text)
    group = parser.add_argument_group("inputs that lie outside the data folder")
    for table in SCHEMAS:
        group.add_argument(_to_cli_flag(location_setting(table)), metavar="PATH")
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = JOBS[args.job](spark, args.data)
    if args.save_as:
        result_df = Job(spark, args.data).publish(args.save_as, result_df)
    if args.show > 0:
        result_df.show(args.show, truncate=60)
    if args.fail_if and not result_df.filter(args.fail_if).isEmpty():
        raise JobError(f"{args.job} has rows where {args.fail_if}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    setting_names = {
        *(setting.name for setting in CLI_SETTINGS),
        *map(location_setting, SCHEMAS),
    }
    overrides = {
        name: value
        for name, value in vars(args).items()
        if name in setting_names and value
    }
    try:
        Settings.parse(overrides.get)
    except SettingError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"clientlens {args.job}")
    for name, value in overrides.items():
        spark.conf.set(CONF_PREFIX + name, value)
    try:
        _run_job(spark, args)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0
