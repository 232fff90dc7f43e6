"""Command-line interface: ``python -m spendlab JOB DATA_DIR [options]``."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from spendlab.jobs import JOBS
from spendlab.session import build_session
from spendlab.sources.mapping import MappedPath
from spendlab.sources.schemas import SchemaError

_MAX_DISPLAY_ROWS = 100


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "spendlab",
    description: str = "Analyse provider payments.",
) -> None:
    """Run a job and either show its first rows or write the full result to Parquet."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    _add_subcommands(parser, jobs)
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    save_path = options.pop("save")
    if "map" in options:
        options["data_dir"] = MappedPath(options["data_dir"], options.pop("map"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("spendlab").setLevel(logging.INFO)
    try:
        result = jobs[job_name](build_session(f"{program} {job_name}"), **options)
    except SchemaError as error:
        parser.exit(1, f"{program}: {error}\n")
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)


def _add_subcommands(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable]
) -> None:
    """Add a subcommand for each job, exposing its keyword parameters as options."""
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder of input tables, or a .parquet table"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as new Parquet"
        )
        if jobs is JOBS:
            subparser.add_argument(
                "--map",
                type=json.loads,
                default=argparse.SUPPRESS,
                help='the extract\'s own column names, as in {"paid": "amount"}',
            )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=_get_argument_converter(parameter),
                default=argparse.SUPPRESS,
                help=f"default: {_as_json(parameter.default)}",
            )


def _get_argument_converter(parameter: inspect.Parameter) -> Callable[[str], Any]:
    """Return a converter that passes strings through and parses other types as JSON.

    If the default is a dataclass, the JSON object overrides its fields.
    """

    def json_value(text: str) -> Any:
        value = json.loads(text)
        if dataclasses.is_dataclass(parameter.default):
            return dataclasses.replace(parameter.default, **value)
        return value

    return str if parameter.annotation in (str, str | None) else json_value


def _as_json(value: Any) -> str:
    return json.dumps(
        dataclasses.asdict(value) if dataclasses.is_dataclass(value) else value
    )
