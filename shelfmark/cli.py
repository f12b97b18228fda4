"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from shelfmark.catalog import JOBS, Job
from shelfmark.session import build_session
from shelfmark.sources.bi_csv import write_bi_csv

# Keyword arguments for add_argument, keyed by the parameter's type annotation.
_OPTION_TYPES = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence[str]": {"nargs": "+"},
    "Mapping[str, int]": {"type": json.loads, "metavar": "JSON"},
    "Mapping[str, str]": {"type": json.loads, "metavar": "JSON"},
}


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "source", help="a folder of Parquet extracts, a store or a JDBC url"
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=parameter.default,
            help=(
                None
                if required or parameter.default is None
                else "default: %(default)s"
            ),
            **_OPTION_TYPES[parameter.annotation.removesuffix(" | None")],
        )
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="print this many rows of the result",
    )
    output_group.add_argument(
        "--to-parquet", metavar="FOLDER", help="write the whole result to a new folder"
    )
    output_group.add_argument(
        "--to-csv",
        metavar="FOLDER",
        help="write the whole result to a new folder, for a BI tool",
    )


def build_parser(
    jobs: Mapping[str, Job] = JOBS, program: str = "shelfmark"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run one job, and print or write its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    program: str = "shelfmark",
) -> None:
    """Run the job specified on the command line, and print or write its result."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    name, show, to_parquet, to_csv = map(
        options.pop, ("job", "show", "to_parquet", "to_csv")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfmark").setLevel(logging.INFO)

    result = jobs[name](build_session(f"{program} {name}"), **options)
    if to_parquet:
        result.write.parquet(to_parquet)
    elif to_csv:
        write_bi_csv(result, to_csv)
    else:
        result.show(show, truncate=False)
