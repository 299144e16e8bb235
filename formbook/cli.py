"""Run the ETL, the full study, batch prediction or a named query from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formbook.features.splits import SplitDates
from formbook.models.ranker_training import RankerSettings
from formbook.plans.comparison import ModelSettings
from formbook.plans.etl import Deliveries, run_etl
from formbook.plans.race_day import predict_races
from formbook.plans.study import run_study
from formbook.queries import (
    entries,
    evaluation,
    history,
    ingestion,
    models,
    preprocessing,
    profiling,
    streams,
)
from formbook.session import build_session
from formbook.sources.archives import archive_files
from formbook.sources.tables import RACE_ENTRIES_SCHEMA
from formbook.sources.tracks import read_track_sheet

_MODULES = (
    ingestion,
    entries,
    history,
    profiling,
    preprocessing,
    models,
    evaluation,
    streams,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("formbook").setLevel(logging.INFO)
    spark_conf = dict(pair.split("=", 1) for pair in options.conf)
    options.run(build_session(options.master, spark_conf), options).show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="formbook", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    commands = parser.add_subparsers(dest="command", required=True)

    io_args = argparse.ArgumentParser(add_help=False)
    io_args.add_argument(
        "--charts", nargs="+", required=True, help="ZIP files of result charts"
    )
    io_args.add_argument(
        "--cards", nargs="+", required=True, help="ZIP files of pre-race cards"
    )
    io_args.add_argument("--tracks", required=True, help="the track sheet as CSV")
    io_args.add_argument("--output", required=True, help="the folder for the tables")
    io_args.add_argument(
        "--rebuild", action="store_true", help="write finished tables again"
    )

    network_args = argparse.ArgumentParser(add_help=False)
    network_args.add_argument(
        "--network-shards",
        type=int,
        default=RankerSettings.shards,
        help="how many copies of the network, at least, are trained side by side and averaged",
    )

    etl = commands.add_parser(
        "etl", parents=[io_args], help="load archives into tables"
    )
    etl.set_defaults(run=_etl)

    study = commands.add_parser(
        "study", parents=[io_args, network_args], help="load, train and compare"
    )
    for field in fields(SplitDates):
        flag = f"--{field.name.replace('_', '-')}"
        study.add_argument(
            flag, type=date.fromisoformat, default=field.default, metavar="DATE"
        )
    study.set_defaults(run=_study)

    predict = commands.add_parser(
        "predict", help="rank upcoming races with stored boosted trees"
    )
    predict.add_argument(
        "--model", required=True, help="the folder of the stored model"
    )
    predict.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    predict.add_argument(
        "--after", required=True, type=date.fromisoformat, metavar="DATE"
    )
    predict.add_argument(
        "--output", help="a new folder to store the result in, as Parquet"
    )
    predict.set_defaults(run=_predict)

    query = commands.add_parser(
        "query", parents=[network_args], help="run a named query"
    )
    query.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    query.add_argument(
        "--output", help="a new folder to store the result in, as Parquet"
    )
    query.add_argument(
        "--folder", help="where a long query keeps its progress, to resume from"
    )
    query.set_defaults(run=_query)

    commands.add_parser("list", help="list the named queries")
    return parser


def _load_raw_inputs(spark: SparkSession, options: argparse.Namespace) -> Deliveries:
    return Deliveries(
        archive_files(spark, *options.charts),
        archive_files(spark, *options.cards),
        read_track_sheet(spark, options.tracks),
    )


def _etl(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_etl(
        _load_raw_inputs(spark, options), options.output, resume=not options.rebuild
    ).report


def _study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    split_dates = SplitDates(
        options.train_end, options.validation_end, options.test_end
    )
    raw_inputs = _load_raw_inputs(spark, options)
    settings = ModelSettings().with_shards(options.network_shards)
    return run_study(
        raw_inputs,
        options.output,
        split_dates,
        settings,
        not options.rebuild,
        profile=True,
    )


def _predict(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    race_entries = spark.read.schema(RACE_ENTRIES_SCHEMA).parquet(
        f"{options.data_dir}/race_entries.parquet"
    )
    odds = entries.morning_line_odds(spark, options.data_dir)
    return _persist_result(
        predict_races(race_entries, odds, options.model, options.after), options.output
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = get_named_queries()[options.name]
    parameters = inspect.signature(query).parameters
    shards = options.network_shards
    if "settings" in parameters:
        query = partial(
            query, settings=parameters["settings"].default.with_shards(shards)
        )
    elif shards != RankerSettings.shards:
        raise SystemExit(
            f"{options.name} trains no network, so it takes no --network-shards"
        )
    if options.folder is not None:
        if "folder" not in parameters:
            raise SystemExit(
                f"{options.name} keeps no progress, so it takes no --folder"
            )
        query = partial(query, folder=options.folder)
    return _persist_result(query(spark, options.data_dir), options.output)


def _persist_result(result: DataFrame, path: str | None) -> DataFrame:
    if path is None:
        return result
    result.write.parquet(path)
    return result.sparkSession.read.parquet(path)
