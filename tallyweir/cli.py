"""Command-line interface: run the pipeline, run a single query, or list queries, tables and models."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyweir.jobs.stages import RUN_STATUS, outcomes_to_dataframe
from tallyweir.operators.validation import DATE_SETTINGS
from tallyweir.plans import (
    advice,
    anomalies,
    classification,
    forecasts,
    intake,
    lending,
    runs,
    savings,
    streams,
    transactions,
)
from tallyweir.plans.books import Books
from tallyweir.session import build_session
from tallyweir.sources.model_store import ModelStore
from tallyweir.sources.warehouse import Warehouse

_QUERY_MODULES = (
    intake,
    transactions,
    savings,
    lending,
    forecasts,
    classification,
    anomalies,
    advice,
    streams,
    runs,
)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``tallyweir.plans`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _list_queries(_options: argparse.Namespace) -> int:
    for name, query in available_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _build_session_from_options(options: argparse.Namespace) -> SparkSession:
    date_settings = zip(DATE_SETTINGS, (options.first_date, options.last_date))
    return build_session(
        settings={name: value.isoformat() for name, value in date_settings if value}
    )


def _run_stages(options: argparse.Namespace) -> int:
    spark = _build_session_from_options(options)
    pipeline = runs.full_run(
        Books(spark, options.data),
        Warehouse(spark, options.output),
        options.max_fit_rows,
    )
    try:
        outcomes = (
            pipeline.resume()
            if options.resume
            else pipeline.run(options.start, options.only)
        )
    except ValueError as error:
        raise SystemExit(str(error)) from None
    outcomes_to_dataframe(spark, outcomes).show(truncate=80)
    return int(any(outcome.stops_the_run for outcome in outcomes))


def _run_query(options: argparse.Namespace) -> int:
    spark = _build_session_from_options(options)
    query = available_queries()[options.name]
    optional_args = {"output_dir": options.output, "max_fit_rows": options.max_fit_rows}
    kwargs = {
        name: value
        for name, value in optional_args.items()
        if name in inspect.signature(query).parameters
    }
    result_df = query(spark, options.data, **kwargs)
    if options.output:
        result_df = Warehouse(spark, f"{options.output}/results").write(
            options.name, result_df
        )
    result_df.show(truncate=60)
    return 0


def _show_status(options: argparse.Namespace) -> int:
    warehouse = Warehouse(build_session(), options.output)
    print(
        json.dumps(
            {"run": warehouse.read_document(RUN_STATUS), "tables": warehouse.tables()},
            indent=2,
        )
    )
    ModelStore(warehouse).listing().show(truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyweir", description="Personal-finance analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    input_parser.add_argument(
        "--max-fit-rows", type=int, help="most labelled rows that fit one classifier"
    )
    input_parser.add_argument(
        "--first-date", type=date.fromisoformat, help="first valid operation date"
    )
    input_parser.add_argument(
        "--last-date", type=date.fromisoformat, help="last valid operation date"
    )

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )

    run_parser = subparsers.add_parser(
        "run",
        parents=[input_parser],
        help="run the stages from statements to loan decisions",
    )
    run_parser.add_argument("--output", required=True, help="warehouse folder")
    stage_group = run_parser.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--from",
        dest="start",
        type=int,
        default=1,
        help="number of the first stage to run",
    )
    stage_group.add_argument("--only", help="name of the one stage to run")
    stage_group.add_argument(
        "--resume", action="store_true", help="go on from the first unfinished stage"
    )
    run_parser.set_defaults(command=_run_stages)

    query_parser = subparsers.add_parser(
        "query", parents=[input_parser], help="run one query and show its first rows"
    )
    query_parser.add_argument(
        "name",
        choices=available_queries(),
        metavar="name",
        help="see the command 'list'",
    )
    query_parser.add_argument(
        "--output",
        help="warehouse folder; the result is stored in its folder 'results'",
    )
    query_parser.set_defaults(command=_run_query)

    status_parser = subparsers.add_parser(
        "status", help="show a warehouse's last run, tables and models"
    )
    status_parser.add_argument("--output", required=True, help="warehouse folder")
    status_parser.set_defaults(command=_show_status)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code, which is 1 if a required stage failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyweir").setLevel(logging.INFO)
    return options.command(options)
