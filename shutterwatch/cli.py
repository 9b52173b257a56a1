"""Command-line interface that exposes each job as a subcommand and its keyword arguments as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from shutterwatch import plans, streaming
from shutterwatch.models.closure import ModelSpec
from shutterwatch.session import build_session

Job = Callable[..., DataFrame]

_SPEC_PREFIX = "model_"


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in the job packages that take ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and inspect.getfullargspec(function).args == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build the argument parser. Job options that are not passed are omitted from the parsed namespace."""
    parser = argparse.ArgumentParser(
        prog="shutterwatch", description="Run a job on a folder of input tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("data_dir", help="the folder that holds <table>.parquet")
        subparser.add_argument(
            "--save-to",
            help="write the result to this new Parquet folder instead of showing it",
        )
        type_hints = get_type_hints(job)
        for option, default in (job.__kwdefaults__ or {}).items():
            if type_hints[option] is ModelSpec:
                for field, type_hint in get_type_hints(ModelSpec).items():
                    _add_option(
                        subparser,
                        _SPEC_PREFIX + field,
                        type_hint,
                        getattr(default, field),
                    )
            else:
                _add_option(subparser, option, type_hints[option], default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single job. Spark configuration comes from ``spark-submit``."""
    jobs = discover_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    data_dir = options.pop("data_dir")
    save_to = options.pop("save_to")
    spec_keys = [name for name in options if name.startswith(_SPEC_PREFIX)]
    if spec_keys:
        options["spec"] = ModelSpec(
            **{name.removeprefix(_SPEC_PREFIX): options.pop(name) for name in spec_keys}
        )

    logging.basicConfig(format="%(message)s")
    logging.getLogger("shutterwatch").setLevel(logging.INFO)
    result = job(build_session(), data_dir, **options)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show()


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: Any, default: Any
) -> None:
    """Add an option for a scalar or sequence argument. Other types, such as a transport, are Python-only."""
    if isinstance(type_hint, UnionType):
        type_hint = next(
            member for member in get_args(type_hint) if member is not NoneType
        )
    if type_hint is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif type_hint in (str, int, float):
        kwargs = {"type": type_hint}
    elif get_origin(type_hint) is Sequence:
        kwargs = {"type": get_args(type_hint)[0], "nargs": "*"}
    else:
        return
    option = "--" + name.replace("_", "-")
    parser.add_argument(
        option, default=argparse.SUPPRESS, help=f"default: {default}", **kwargs
    )
