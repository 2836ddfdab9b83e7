"""Command-line interface: ``python -m wardlight JOB DATA_DIR [options]``. Job keyword arguments become options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wardlight.plans import (
    cohort,
    diagnostics,
    evaluation,
    exploration,
    lifecycle,
    monitoring,
    preparation,
    registry,
    scoring,
    training,
)
from wardlight.session import build_session
from wardlight.sources.outputs import FILE_FORMATS, write_table
from wardlight.sources.storage import Location
from wardlight.streaming import drift, service, vitals

Job = Callable[..., DataFrame]

_MODELLING_MODULES = (
    cohort,
    exploration,
    preparation,
    training,
    diagnostics,
    evaluation,
)
_SERVING_MODULES = (scoring, monitoring, registry, lifecycle)
_STREAMING_MODULES = (service, drift, vitals)
_JOB_MODULES = (*_MODELLING_MODULES, *_SERVING_MODULES, *_STREAMING_MODULES)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return jobs by name: the modules' public functions whose positional parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if inspect.getfullargspec(function).args == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES, program: str = "wardlight"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run one job on a folder of input tables."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--result",
            metavar="PATH",
            help="a new path for the result, which is otherwise shown",
        )
        subparser.add_argument(
            "--result-format", choices=FILE_FORMATS, default="parquet"
        )
        for setting, default in (job.__kwdefaults__ or {}).items():
            _add_option(subparser, setting, default)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by the parsed arguments, then write or show its result."""
    if args.result and Location(spark, args.result).exists():
        raise FileExistsError(
            f"{args.result} exists already; name a new path for the result"
        )
    defaults = args.job.__kwdefaults__ or {}
    settings = {
        name: _resolve_setting(name, default, vars(args))
        for name, default in defaults.items()
    }
    result = args.job(spark, args.data_dir, **settings)
    if args.result:
        write_table(result, Location(spark, args.result), args.result_format)
    else:
        result.show(truncate=60)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse the command line, start a Spark session and run one job."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wardlight").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args)


def _add_option(subparser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add an option for a setting, or one per field for a dataclass, inferring the type from the default."""
    if is_dataclass(default):
        for field in fields(default):
            _add_option(subparser, f"{name}.{field.name}", getattr(default, field.name))
        return
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"nargs": "+", "metavar": "NAME"}
    else:
        kwargs = {"type": str if default is None else type(default), "metavar": "VALUE"}
    option = "--" + name.replace("_", "-")
    subparser.add_argument(
        option, dest=name, default=default, help="default: %(default)s", **kwargs
    )


def _resolve_setting(
    name: str, default: object, options: Mapping[str, object]
) -> object:
    if not is_dataclass(default):
        return options[name]
    field_names = (field.name for field in fields(default))
    return replace(
        default,
        **{
            attr: _resolve_setting(f"{name}.{attr}", getattr(default, attr), options)
            for attr in field_names
        },
    )
