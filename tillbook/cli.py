"""Command-line interface: `python -m tillbook <job> --input <folder> [--output <folder>]`."""

import argparse
import inspect
import logging
import re
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.rules import DEFAULT_RULES, Rules
from tillbook.jobs import JOBS, Job
from tillbook.plans.scenarios import Scenario
from tillbook.session import build_session
from tillbook.sources.files import FORMATS
from tillbook.sources.tables import store
from tillbook.sources.versioned import VersionedTable
from tillbook.streaming.running import TriggerConfig

_THRESHOLDS = asdict(DEFAULT_RULES)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    spark = build_session(f"tillbook {options.command}", dict(options.conf))
    if options.command == "locate":
        table = VersionedTable(spark, options.table)
        print(
            *(table.superseded_paths() if options.superseded else table.paths), sep="\n"
        )
    else:
        _run_job(spark, options).show(options.show, truncate=False)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = JOBS[options.command]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in job_params
    }
    if "pace" in job_params:
        job_kwargs["pace"] = TriggerConfig(options.files_per_batch, options.interval)
    if "rules" in job_params:
        job_kwargs["rules"] = Rules(
            **{name: getattr(options, name) for name in _THRESHOLDS}
        )
    result_df = job(spark, **job_kwargs)
    if options.output_dir and "output_dir" not in job_params:
        return store(
            result_df, f"{options.output_dir}/{options.command}", options.format
        )
    return result_df


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillbook", description="Retail-banking analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            help="a Spark setting: KEY=VALUE",
        )
        return subparser

    for name, job in JOBS.items():
        _add_options(add_command(name, inspect.getdoc(job)), job)

    locate = add_command(
        "locate", "Print the folders that hold a versioned table's rows."
    )
    locate.add_argument("table", help="the table's folder")
    locate.add_argument(
        "--superseded", action="store_true", help="print the unused ones instead"
    )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add the CLI options that match the job function's parameters."""
    job_params = inspect.signature(job).parameters
    add_arg = subparser.add_argument
    add_arg("--input", dest="data_dir", required=True, help="the data folder")
    add_arg("--show", type=int, default=30, help="how many rows of the result to print")
    if "output_dir" in job_params:
        add_arg(
            "--output",
            dest="output_dir",
            required=True,
            help="where the job keeps its tables",
        )
    else:
        add_arg(
            "--output", dest="output_dir", help="store the whole result in this folder"
        )
        add_arg(
            "--format",
            choices=FORMATS,
            default="parquet",
            help="the format to store it in",
        )
    if "as_of" in job_params:
        # Jobs that accept None track the current date; the rest resolve "today" once, at startup.
        date_parser = (
            _parse_date
            if job_params["as_of"].annotation is date
            else _parse_optional_date
        )
        add_arg(
            "--as-of",
            type=date_parser,
            required=True,
            help="the reporting date: YYYY-MM-DD or today",
        )
    if "rules" in job_params:
        for name, default in _THRESHOLDS.items():
            flag = f"--{name.replace('_', '-')}"
            add_arg(
                flag,
                type=partial(_parse_threshold, name),
                default=default,
                help=f"by default {default}",
            )
    if "scenarios" in job_params:
        help_text = "NAME,as_of=DATE[,THRESHOLD=VALUE...], with any of " + ", ".join(
            _THRESHOLDS
        )
        scenario_kwargs = {"dest": "scenarios", "action": "append", "required": True}
        add_arg("--scenario", **scenario_kwargs, type=_parse_scenario, help=help_text)
    if "database" in job_params:
        add_arg(
            "--database",
            required=True,
            help="the database of Spark's catalog to install into",
        )
    if "delivery_id" in job_params:
        add_arg(
            "--delivery-id", help="a name by which a repeated delivery is recognised"
        )
    if "pace" in job_params:
        add_arg(
            "--files-per-batch", type=int, help="the most files to take in one batch"
        )
        add_arg(
            "--interval",
            help="keep running and look for new files this often, as '1 minute'",
        )


def _parse_date(text: str) -> date:
    return _parse_optional_date(text) or date.today()


def _parse_optional_date(text: str) -> date | None:
    return None if text == "today" else date.fromisoformat(text)


def _parse_threshold(name: str, text: str) -> int | Decimal:
    if name not in _THRESHOLDS or not re.fullmatch(r"-?[0-9]+([.][0-9]+)?", text):
        raise argparse.ArgumentTypeError(
            f"{name}={text} doesn't set a threshold to a number"
        )
    return type(_THRESHOLDS[name])(text)


def _parse_scenario(text: str) -> Scenario:
    name, *parts = text.split(",")
    settings = dict(map(_parse_setting, parts))
    if "as_of" not in settings:
        raise argparse.ArgumentTypeError(
            f"scenario {name!r} needs as_of=YYYY-MM-DD or as_of=today"
        )
    as_of = _parse_date(settings.pop("as_of"))
    return Scenario(
        name,
        as_of,
        Rules(**{key: _parse_threshold(key, settings[key]) for key in settings}),
    )


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
