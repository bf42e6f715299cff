"""Command-line interface: `python -m gridcrest <job> --data <folder>`."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Sequence
from dataclasses import replace

from gridcrest import plans, streaming
from gridcrest.session import build_session
from gridcrest.sources.tables import Table


def _parse_yes_no(text: str) -> bool:
    return bool(("no", "yes").index(text))


def _parse_int_list(text: str) -> list[int]:
    return [int(number) for number in text.split(",")]


# Parameters exposed as CLI options for the jobs that accept them.
_JOB_OPTIONS = {
    "output_dir": (
        str,
        "folder for the job's tables; use the same one again to resume or update them",
    ),
    "as_of": (dt.date.fromisoformat, "the day to run for, as yyyy-mm-dd"),
    "since": (dt.datetime.fromisoformat, "UTC time of the previous update"),
    "coverage": (float, "share of outcomes that the bounds should hold"),
    "area": (str, "the XML element that holds the demand forecast of the whole region"),
    "peaks": (int, "how many days of a year count as its peaks"),
    "training_years": (
        int,
        "how many calendar years to learn from, the current one included",
    ),
    "run_days": (int, "for how many days up to --as-of to run"),
    "first_run_at": (
        dt.time.fromisoformat,
        "the UTC time of the day's first run, as hh:mm",
    ),
    "use_history_tables": (
        _parse_yes_no,
        "whether to start from the history tables: yes or no",
    ),
    "series_id": (int, "the series of the landed files whose path names none"),
    "station_id": (int, "the station of the landed files whose path names none"),
    "demand_header": (
        str,
        "match columns by header name, with this one for the area's own demand",
    ),
    "calibration_dir": (
        str,
        "the folder `calibration` of calibrate_peak_chances, to add each day's real chance",
    ),
    "catalog_table": (
        str,
        "the name under which Spark's catalog shows the latest outlook",
    ),
    "target_percents": (
        _parse_int_list,
        "the shares of the real peaks to catch, such as 60,80,100",
    ),
}
# CLI options that override fields of a job's `settings` parameter.
_MODEL_OPTIONS = {
    "trees": (int, "number of boosted trees"),
    "depth": (int, "depth of each tree"),
    "learning_rate": (float, "weight of each tree after the first"),
    "max_rows": (int, "learn from a sample of about this many rows instead of all"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridcrest", description="Predict electricity-demand peaks with Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for package in (plans, streaming):
        for name in package.__all__:
            job = getattr(package, name)
            description = inspect.getdoc(job)
            summary = description.splitlines()[0].replace("%", "%%")
            subparser = subparsers.add_parser(
                name, help=summary, description=description
            )
            subparser.set_defaults(job=job)
            subparser.add_argument(
                "--data", required=True, help="folder with the input tables"
            )
            subparser.add_argument(
                "--save",
                help="write the whole result as a table here instead of previewing it",
            )
            subparser.add_argument(
                "--master", help="Spark master, unless spark-submit sets it"
            )
            defaults = {
                name: parameter.default
                for name, parameter in inspect.signature(job).parameters.items()
            }
            if "settings" in defaults:
                subparser.set_defaults(settings=defaults["settings"])
                defaults |= vars(defaults["settings"])
            for option, (arg_type, help_text) in (
                _JOB_OPTIONS | _MODEL_OPTIONS
            ).items():
                if option in defaults:
                    flag = "--" + option.replace("_", "-")
                    subparser.add_argument(
                        flag, type=arg_type, default=defaults[option], help=help_text
                    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    options = {
        name: value for name, value in vars(args).items() if name in _JOB_OPTIONS
    }
    if "settings" in args:
        options["settings"] = replace(
            args.settings, **{name: getattr(args, name) for name in _MODEL_OPTIONS}
        )
    spark = build_session(args.master)
    result = args.job(spark, args.data, **options)
    if args.save:
        Table(spark, args.save).overwrite(result)
    else:
        result.show()
