"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans import (
    cohort,
    end_to_end,
    evaluation,
    events,
    feature_fusion,
    feature_store,
    features,
    fusion,
    images,
    ingest,
    patient_store,
    salvage,
    sampling,
    scoring,
    series,
    serving,
    training,
)
from wardlens.session import ScratchScope, build_session
from wardlens.sources.delimited import scan_csv
from wardlens.sources.schemas import IMAGE_TABLE_SCHEMA
from wardlens.streaming import events as event_streams
from wardlens.streaming import images as image_streams
from wardlens.streaming import scores as score_streams
from wardlens.streaming.feed import Feed

_JOB_MODULES = (
    *(end_to_end, ingest, salvage, cohort, events, series, features, sampling),
    *(images, feature_store),
    *(training, scoring, evaluation, fusion, feature_fusion, serving, patient_store),
    *(event_streams, image_streams, score_streams),
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return public functions whose first parameters are ``spark, data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_job_options(job: Callable) -> list[tuple[inspect.Parameter, type]]:
    """Return the job parameters that can be exposed as CLI options, with their types."""
    params = list(inspect.signature(job).parameters.values())[2:]
    param_types = [
        (typing.get_args(param.annotation) or [param.annotation])[0] for param in params
    ]
    supported_types = (str, int, float, bool, DataFrame, Feed)
    return [
        (param, param_type)
        for param, param_type in zip(params, param_types)
        if param_type in supported_types
    ]


def _add_job_parser(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job).replace("``", "")
    job_parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    job_parser.add_argument("data_dir", help="folder with the input tables")
    job_parser.add_argument(
        "--result", help="new Parquet folder for the result, else it is previewed"
    )
    for param, param_type in _get_job_options(job):
        flag = "--" + param.name.replace("_", "-")
        if param_type is Feed:
            job_parser.add_argument(
                "--inbox", required=True, help="folder in which files arrive"
            )
            job_parser.add_argument(
                "--file-format", choices=["parquet", "csv"], default="parquet"
            )
            job_parser.add_argument("--files-per-batch", type=int)
            job_parser.add_argument(
                "--interval", help="keep running, for example every '1 minute'"
            )
        elif param_type is DataFrame:
            job_parser.add_argument(
                flag, help="path of a Parquet table, or of one named *.csv"
            )
        elif param_type is bool:
            job_parser.add_argument(flag, action="store_true")
        else:
            required = param.default is param.empty
            job_parser.add_argument(
                flag, type=param_type, required=required, default=param.default
            )


def _resolve_argument(
    spark: SparkSession, args: argparse.Namespace, name: str, param_type: type
):
    if param_type is Feed:
        return Feed(args.inbox, args.file_format, args.files_per_batch, args.interval)
    value = getattr(args, name)
    if param_type is not DataFrame or value is None:
        return value
    if not value.rstrip("/").endswith(".csv"):
        return spark.read.parquet(value)
    return scan_csv(
        spark, value, IMAGE_TABLE_SCHEMA, None if name == "images" else ["subject_id"]
    )


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Parse the command-line arguments and run the selected job from ``modules``."""
    parser = argparse.ArgumentParser(prog="wardlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in discover_jobs(modules).items():
        _add_job_parser(subparsers, name, job)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardlens").setLevel(logging.INFO)
    spark, job = build_session(), discover_jobs(modules)[args.job]
    options = {
        param.name: _resolve_argument(spark, args, param.name, param_type)
        for param, param_type in _get_job_options(job)
    }
    with ScratchScope():
        result = job(spark, args.data_dir, **options)
        if args.result:
            result.write.parquet(args.result)
        else:
            result.show()
