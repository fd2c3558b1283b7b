"""Predict users' star ratings for businesses and evaluate the predictions."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stargauge.jobs import predict
from stargauge.jobs.export import ExportNames
from stargauge.jobs.load import load_folder
from stargauge.jobs.options import JobOptions
from stargauge.plans import (
    collaborative,
    delivery,
    evaluation,
    models,
    ratings,
    recommendations,
    streams,
    tuning,
    upkeep,
)
from stargauge.session import build_session
from stargauge.settings import BlendSettings, CfSettings, TreeSettings
from stargauge.sources.delivery import AmbiguousFileError, FileNames, RejectedLinesError
from stargauge.workspace import generate_unique_path

# Maps each ``JobOptions`` field to its dataclass and the suffix of its CLI flags.
_OPTION_GROUPS = {
    "names": (FileNames, "-name"),
    "cf": (CfSettings, ""),
    "trees": (TreeSettings, ""),
    "blend": (BlendSettings, ""),
}

_QUERIES = {
    f"{module.__name__.rpartition('.')[2]}.{name}": query
    for module in (
        collaborative,
        delivery,
        evaluation,
        models,
        ratings,
        recommendations,
        streams,
        tuning,
        upkeep,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

Job = Callable[[SparkSession], object]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its metrics as JSON lines, and return the exit code."""
    parser = argparse.ArgumentParser(prog="stargauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    _add_file_commands(subparsers.add_parser)
    _add_export_command(subparsers.add_parser)
    _add_query_command(subparsers.add_parser)
    arguments = parser.parse_args(argv)
    try:
        job = arguments.make_job(arguments)
    except ValueError as error:
        parser.error(str(error))
    try:
        job(build_session())
    except (
        RejectedLinesError,
        AmbiguousFileError,
        OSError,
        AnalysisException,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _add_file_commands(add_parser: Callable[..., argparse.ArgumentParser]) -> None:
    folder_args = ["folder", "test_file", "output"]
    for name, run, paths, groups, description in [
        (
            "item-cf",
            predict.run_item_cf,
            ["train_file", "test_file", "output"],
            ["cf"],
            "predict from ratings",
        ),
        (
            "model",
            predict.run_model,
            folder_args,
            ["names", "trees"],
            "predict from profiles",
        ),
        (
            "hybrid",
            _hybrid,
            folder_args,
            _OPTION_GROUPS,
            "blend both predictors and report the error",
        ),
        (
            "compare",
            _compare,
            folder_args,
            _OPTION_GROUPS,
            "write and measure all three prediction files",
        ),
        (
            "train",
            predict.run_training,
            ["folder", "models"],
            ["names", "trees"],
            "train and save the model",
        ),
        (
            "score",
            predict.run_saved_model,
            ["models", *folder_args],
            ["names"],
            "predict with a saved model",
        ),
        (
            "rmse",
            _rmse,
            ["prediction_file", "truth_file"],
            [],
            "measure a prediction file",
        ),
        ("load", _load, folder_args, ["names"], "load a data folder into typed tables"),
    ]:
        command = add_parser(name, help=description, description=description)
        command.set_defaults(make_job=partial(_file_job, run, paths, groups))
        for path in paths:
            command.add_argument(path)
        command.add_argument(
            "--strict", action="store_true", help="fail if any line is rejected"
        )
        command.add_argument(
            "--quarantine", metavar="PATH", help="where to keep rejected lines"
        )
        for config_cls, suffix in map(_OPTION_GROUPS.get, groups):
            _add_dataclass_flags(command, config_cls, suffix)


def _add_dataclass_flags(
    command: argparse.ArgumentParser, config_cls: type, suffix: str
) -> None:
    for field in fields(config_cls):
        flag = f"--{field.name.replace('_', '-')}{suffix}"
        help_text = f"default: {field.default}"
        command.add_argument(
            flag,
            dest=field.name,
            type=field.type,
            default=field.default,
            help=help_text,
        )


def _dataclass_from_args(config_cls: type, arguments: argparse.Namespace) -> object:
    return config_cls(
        **{field.name: getattr(arguments, field.name) for field in fields(config_cls)}
    )


def _file_job(
    run: Callable,
    paths: Sequence[str],
    groups: Sequence[str],
    arguments: argparse.Namespace,
) -> Job:
    settings = {
        group: _dataclass_from_args(_OPTION_GROUPS[group][0], arguments)
        for group in groups
    }
    options = JobOptions(
        strict=arguments.strict, quarantine=arguments.quarantine, **settings
    )
    return partial(
        run, options=options, **{path: getattr(arguments, path) for path in paths}
    )


def _add_export_command(add_parser: Callable[..., argparse.ArgumentParser]) -> None:
    description = "write a folder of tables as a data folder and a test file"
    command = add_parser("export", help=description, description=description)
    command.set_defaults(make_job=_export_job)
    command.add_argument("data_dir")
    command.add_argument("output")
    _add_dataclass_flags(command, ExportNames, "-name")


def _export_job(arguments: argparse.Namespace) -> Job:
    names = _dataclass_from_args(ExportNames, arguments)
    export = partial(
        delivery.export_data_folder,
        data_dir=arguments.data_dir,
        output=arguments.output,
        names=names,
    )
    return lambda spark: _print_report(
        export(spark).groupBy("file_name").count().orderBy("file_name")
    )


def _add_query_command(add_parser: Callable[..., argparse.ArgumentParser]) -> None:
    query_help = "\n".join(
        f"  {name}\n      {query.__doc__.splitlines()[0]}"
        for name, query in _QUERIES.items()
    )
    command = add_parser(
        "query",
        help="run a ready-made query on a folder of tables",
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.set_defaults(make_job=_query_job)
    command.add_argument("name", choices=_QUERIES, metavar="name")
    command.add_argument("data_dir")
    command.add_argument("output", help="a new folder for the result, as Parquet")


def _query_job(arguments: argparse.Namespace) -> Job:
    return lambda spark: _QUERIES[arguments.name](
        spark, arguments.data_dir
    ).write.parquet(arguments.output)


def _hybrid(
    spark: SparkSession, folder: str, test_file: str, output: str, options: JobOptions
) -> None:
    result = predict.run_hybrid(spark, folder, test_file, output, options)
    print(json.dumps({"n": result.n, "rmse": result.rmse}))


def _compare(
    spark: SparkSession, folder: str, test_file: str, output: str, options: JobOptions
) -> None:
    _print_report(predict.run_comparison(spark, folder, test_file, output, options))


def _rmse(
    spark: SparkSession, prediction_file: str, truth_file: str, options: JobOptions
) -> None:
    quarantine_path = options.quarantine or generate_unique_path(spark, "rejected")
    _print_report(
        predict.run_rmse(
            spark, prediction_file, truth_file, quarantine_path, options.strict
        )
    )


def _load(
    spark: SparkSession, folder: str, test_file: str, output: str, options: JobOptions
) -> None:
    _print_report(load_folder(spark, folder, test_file, output, options))


def _print_report(report: DataFrame) -> None:
    """Collect a small report to the driver and print it as JSON lines."""
    for row in report.collect():
        print(json.dumps(row.asDict()))
