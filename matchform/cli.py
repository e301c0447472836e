"""Command-line interface with one subcommand per job and one option per job function parameter."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from types import ModuleType, NoneType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql.streaming import StreamingQuery

from matchform.plans import (
    audits,
    end_to_end,
    evaluation,
    experiments,
    features,
    log,
    pages,
    scoring,
    shooting,
    splits,
    tuning,
    updates,
    workbooks,
)
from matchform.session import build_session
from matchform.sources.tables import OutputFolder
from matchform.streaming import matches as match_streams
from matchform.streaming import pages as page_streams
from matchform.streaming import requests as request_streams

_JOB_MODULES = (
    *(pages, workbooks, shooting, log, audits, features, updates),
    *(splits, experiments, tuning, evaluation, scoring, end_to_end),
    *(match_streams, page_streams, request_streams),
)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Callable]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def _iter_parameters(target: Callable) -> Iterator[tuple[str, Any, Any]]:
    """Yield the name, type and default of each parameter of a job or dataclass, excluding ``spark``."""
    type_hints = get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        if name != "spark":
            yield name, type_hints[name], parameter.default


def _get_value_parser(param_type: Any) -> Callable[[str], Any]:
    if NoneType not in get_args(param_type):
        return param_type
    return lambda text: None if text == "none" else get_args(param_type)[0](text)


def _add_options(
    parser: argparse.ArgumentParser, target: Callable, defaults: Any = None
) -> None:
    """Add one option per parameter, flattening dataclasses. The job's ``defaults`` override the class defaults."""
    for name, param_type, declared_default in _iter_parameters(target):
        default = getattr(defaults, name, declared_default)
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type, default)
            continue
        if param_type is bool:
            type_kwargs = {"action": "store_true"}
        elif get_origin(param_type) is tuple:
            item_types = get_args(param_type)
            type_kwargs = {
                "type": _get_value_parser(item_types[0]),
                "nargs": "+" if ... in item_types else len(item_types),
            }
        else:
            type_kwargs = {"type": _get_value_parser(param_type)}
        required = default is inspect.Parameter.empty
        default_kwargs = (
            {"required": True}
            if required
            else {"default": default, "help": f"default: {default}"}
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}", **type_kwargs, **default_kwargs
        )


def _build_arguments(target: Callable, options: argparse.Namespace) -> dict[str, Any]:
    return {
        name: (
            param_type(**_build_arguments(param_type, options))
            if dataclasses.is_dataclass(param_type)
            else getattr(options, name)
        )
        for name, param_type, _ in _iter_parameters(target)
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser for all jobs, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="matchform", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, job)
        if "output_dir" not in inspect.signature(job).parameters:
            subparser.add_argument(
                "--output-dir", help=f"store the result there as {name}.parquet"
            )
        subparser.add_argument(
            "--local-cores",
            type=int,
            help="run on this machine instead of under spark-submit",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run one job from ``modules``. If no output directory is given, print the first rows of the result."""
    options = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    job = discover_jobs(modules)[options.job]
    job_kwargs = _build_arguments(job, options)
    spark = build_session(options.local_cores)
    result = job(spark, **job_kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif options.output_dir is None:
        result.show()
    elif "output_dir" not in job_kwargs:
        OutputFolder(spark, options.output_dir).write(options.job, result)
