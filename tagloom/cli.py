"""Command-line interface: `tagloom JOB DATA_DIR [options]`, with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tagloom.jobs import (
    audit,
    evaluation,
    experiments,
    features,
    labels,
    profile,
    sampling,
    streams,
    study,
    tagging,
    text,
    thresholds,
    training,
)
from tagloom.session import build_session

_JOB_MODULES = (
    audit,
    labels,
    text,
    profile,
    sampling,
    features,
    training,
    study,
    tagging,
    thresholds,
    evaluation,
    experiments,
    streams,
)


def all_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules that take (spark, data_dir), keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job_function(member)
    }


def _is_job_function(member: object) -> bool:
    is_public = inspect.isfunction(member) and not member.__name__.startswith("_")
    return is_public and list(inspect.signature(member).parameters)[:2] == [
        "spark",
        "data_dir",
    ]


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI option for a job's keyword parameter, skipping types that cannot be parsed from the command line."""
    annotation = parameter.annotation
    param_type = (
        get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
    )
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif param_type in (int, float, str):
        kwargs = {"type": param_type}
    elif get_origin(param_type) is Sequence:
        kwargs = {"type": get_args(param_type)[0], "nargs": "+"}
    else:
        return
    flag = "--" + parameter.name.replace("_", "-")
    subparser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tagloom", description="Multi-label text classification and corpus analytics."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in all_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="otherwise print this many rows",
        )
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[2:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    n_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tagloom").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(n_rows, truncate=60)
