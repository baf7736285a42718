"""Run a job from the command line: ``python -m glomera <job> --source <extracts> [options]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import tomllib
import typing
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from glomera import plans
from glomera.session import create_session
from glomera.settings import Settings, Training
from glomera.sources.catalog import save_table

Job = Callable[..., DataFrame]
_DESCRIPTION = "Spark jobs for chronic kidney disease screening."


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of the modules in :mod:`glomera.plans` as jobs, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not module_info.ispkg:
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and not name.startswith("_"):
                    jobs[name] = function
    return jobs


def read_settings(path: str) -> Settings:
    """Load settings from a TOML file of overrides. Training parameters go under ``[training]``."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    training = Training(**config.pop("training", {}))
    overrides = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in config.items()
    }
    return Settings(**overrides, training=training)


def build_parser(
    jobs: Mapping[str, Job] | None = None, description: str = _DESCRIPTION
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter. Defaults to the screening jobs."""
    parser = argparse.ArgumentParser(prog="glomera", description=description)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (jobs or discover_jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.partition("\n")[0],
            description=docstring,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        output_group.add_argument(
            "--result-table", help="write the result to this new catalog table"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("result", None)
    output_table = options.pop("result_table", None)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("glomera").setLevel(logging.INFO)
    result_df = job(create_session(), **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    elif output_table:
        save_table(result_df, output_table)
    else:
        result_df.show(truncate=80)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    accepted_types = typing.get_args(parameter.annotation) or (parameter.annotation,)
    if bool in accepted_types:
        subparser.add_argument(flag, action="store_true")
    elif Settings in accepted_types:
        subparser.add_argument(
            flag,
            type=read_settings,
            metavar="FILE",
            help="TOML file of settings to change",
        )
    else:
        required = parameter.default is parameter.empty
        arg_type = next(
            candidate for candidate in (int, float, str) if candidate in accepted_types
        )
        help_text = (
            None
            if required or parameter.default is None
            else f"default: {parameter.default}"
        )
        subparser.add_argument(flag, type=arg_type, required=required, help=help_text)
