"""Command-line interface: `tillcast JOB --input FOLDER --output FOLDER [options]`.

Every job is a subcommand, and its keyword parameters are that subcommand's options.
"""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillcast import streaming
from tillcast.plans import (
    accuracy,
    ingest,
    model_upkeep,
    modelling,
    outlook,
    planning,
    quality,
    refresh,
    sales,
    staffing,
    tenants,
)
from tillcast.session import build_session
from tillcast.sources.database import Database
from tillcast.sources.inputs import FILES_PER_BATCH, Source, read_stream

Job = Callable[..., DataFrame]

_BATCH_MODULES = (
    planning,
    sales,
    staffing,
    tenants,
    ingest,
    refresh,
    outlook,
    model_upkeep,
    modelling,
    accuracy,
    quality,
)

# Maps the name of a streaming job's first parameter to the input table it reads.
_STREAMED_TABLES = {
    "bills": "bills",
    "changes": "bill_changes",
    "lines": "bill_export_lines",
}


def get_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name."""
    batch_jobs = {
        name: function
        for module in _BATCH_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
    return {
        **batch_jobs,
        **{name: getattr(streaming, name) for name in streaming.__all__},
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then write its result to Parquet or show the first rows."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session(args.master)
    params = inspect.signature(args.job).parameters
    result_df = args.job(
        **{name: _resolve_argument(name, args, spark) for name in params}
    )
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)


def _resolve_argument(
    name: str, args: argparse.Namespace, spark: SparkSession
) -> object:
    if name == "spark":
        return spark
    if name in _STREAMED_TABLES:
        return read_stream(spark, args.inbox, _STREAMED_TABLES[name], args.batch_files)
    if name == "source":
        return Source(
            *(getattr(args, f"source_{field.name}") for field in fields(Source))
        )
    return getattr(args, name)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast",
        description="Sales forecasts and staffing plans from point-of-sale bills.",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_options(subparser, parameter)
        subparser.add_argument(
            "--result", metavar="FOLDER", help="save the result here, as Parquet"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    add = parser.add_argument
    if parameter.name in _STREAMED_TABLES:
        add(
            "--inbox",
            required=True,
            metavar="FOLDER",
            help="where new Parquet files arrive",
        )
        add(
            "--batch-files",
            type=int,
            default=FILES_PER_BATCH,
            help="most files in one batch",
        )
    elif parameter.name == "source":
        _add_source_options(parser)
    elif parameter.name == "output_dir":
        add(
            "--output",
            dest="output_dir",
            required=True,
            metavar="FOLDER",
            help="where to write",
        )
    elif parameter.kind is parameter.KEYWORD_ONLY:
        add(f"--{parameter.name.replace('_', '-')}", **_option_settings(parameter))


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("inputs")

    def add(flag: str, field: str, help_text: str, **kwargs: object) -> None:
        group.add_argument(flag, dest=f"source_{field}", help=help_text, **kwargs)

    add(
        "--input",
        "folder",
        "holds the tables, as NAME.FORMAT",
        metavar="FOLDER",
        required=True,
    )
    add(
        "--format",
        "file_format",
        "default: %(default)s",
        metavar="FORMAT",
        default="parquet",
    )
    add(
        "--only",
        "tenants",
        "serve these tenants instead of all",
        metavar="TENANT",
        nargs="+",
    )
    add(
        "--time-format",
        "time_format",
        "a further format of open times",
        metavar="PATTERN",
    )
    add(
        "--typed-times", "typed_times", "open times are timestamps", action="store_true"
    )
    add(
        "--bills-table",
        "bills",
        "read bills from a table that a job stored",
        metavar="FOLDER",
    )
    add(
        "--export-files",
        "export_files",
        "read exports from CSV files",
        metavar="FOLDER",
    )
    add(
        "--registry-files",
        "registry_files",
        "read the registry from JSON files",
        metavar="FOLDER",
    )
    add("--model-store", "model_store", "read models from a store", metavar="FOLDER")
    add(
        "--trust-estimators",
        "trust_estimators",
        "load pickled regressors",
        action="store_true",
    )


def _option_settings(parameter: inspect.Parameter) -> dict[str, object]:
    default = parameter.default
    required = parameter.default is parameter.empty
    if parameter.name == "database":
        return {
            "type": _load_database,
            "required": required,
            "help": "JSON file of its settings",
        }
    if parameter.name == "estimator":
        return {
            "type": pkgutil.resolve_name,
            "default": default,
            "metavar": "MODULE:CLASS",
        }
    if isinstance(default, bool):
        return {"action": "store_true"}
    if default is None or required:
        return {"required": required}
    settings = {
        "type": type(default),
        "default": default,
        "help": "default: %(default)s",
    }
    if isinstance(default, tuple):
        settings.update(type=type(default[0]), nargs="+")
    return settings


def _load_database(path: str) -> Database:
    """Load database settings from a JSON file, keeping credentials out of the process list."""
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))
