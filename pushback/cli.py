"""Run the flight delay jobs, streams and queries. Cluster and storage settings come from the Spark session."""

import argparse
import importlib
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from pushback.incremental import clean_layer, route_report, weights
from pushback.incremental.history import History
from pushback.jobs import (
    archive,
    challenger,
    clean_and_report,
    delay_model,
    monthly_extract,
    publish,
    record_history,
    refresh,
    repair,
    retrain,
    score_timetable,
    typed_exports,
)
from pushback.sources.catalog import CatalogDatabase
from pushback.sources.csv_files import read_lines
from pushback.sources.database import Database
from pushback.sources.lake import CLEAN_FLIGHTS, Lake
from pushback.sources.tables import read_with_schema
from pushback.streaming import (
    alerts,
    departure_board,
    exports,
    feed,
    flights,
    timetable,
)
from pushback.streaming.arrivals import FileStreamSource, await_queries

# Read the password from the environment to keep it out of process listings and shell history.
PASSWORD_VARIABLE = "PUSHBACK_DB_PASSWORD"

STREAMS = {
    "monthly": flights.start_monthly_job,
    "mixed-csv": exports.start_mixed_csv,
    "top-routes": flights.start_top_routes,
    "weights": flights.start_weight_refresh,
    "departure-board": departure_board.start_board,
    "current-flights": feed.start_current_flights,
    "corrected-summary": feed.start_corrected_summary,
    "model-monitor": feed.start_model_monitor,
    "alerts": alerts.start_alerts,
    "warnings": timetable.start_warnings,
}

_FORMATS = ("parquet", "csv")
_ROWS_SHOWN = 50


def _build_database(args: Namespace) -> Database:
    properties = dict(setting.split("=", 1) for setting in args.property)
    if PASSWORD_VARIABLE in os.environ:
        properties["password"] = os.environ[PASSWORD_VARIABLE]
    return Database(args.url, properties)


def _run_clean(lake: Lake, args: Namespace):
    """Turn raw CSV files into the clean layer and the four delay reports."""
    clean_and_report.run(lake, args.raw, args.infer_types)
    return clean_and_report.read_overview(lake)


def _run_monthly(lake: Lake, args: Namespace):
    """Write a detail folder and a summary for each month of the year."""
    return monthly_extract.run(lake)


def _run_model(lake: Lake, args: Namespace):
    """Train, tune, evaluate and save the delay model and the risk profiles."""
    delay_model.run(lake, not args.exact_quantiles, args.calibrate)
    return lake.read(delay_model.TEST_METRICS)


def _run_publish(lake: Lake, args: Namespace):
    """Load the risk profiles into a relational database."""
    publish.run(lake, _build_database(args))
    return publish.read_riskiest(lake.spark, _build_database(args))


def _run_catalog(lake: Lake, args: Namespace):
    """Publish the risk profiles as catalog tables."""
    database = CatalogDatabase(args.database, args.location)
    publish.run(lake, database)
    return publish.read_riskiest(lake.spark, database)


def _run_refresh(lake: Lake, args: Namespace):
    """Run clean, monthly, model and publish in order, skipping what is up to date."""
    return refresh.run(lake, args.raw, _build_database(args), args.infer_types)


def _run_score(lake: Lake, args: Namespace):
    """Predict a timetable with the saved model."""
    return score_timetable.run(
        lake, read_with_schema(lake.spark, args.timetable, "planned_flights")
    )


def _run_challenge(lake: Lake, args: Namespace):
    """Train the stacked classifier and compare it with the delay model."""
    challenger.run(lake, lake.read(CLEAN_FLIGHTS))
    return lake.read(challenger.MODEL_COMPARISON)


def _run_ingest(lake: Lake, args: Namespace):
    """Type CSV exports whose headers differ, and quarantine their unreadable lines."""
    archive.ingest(lake, read_lines(lake.spark, args.exports))
    return lake.read(archive.QUARANTINE).groupBy("reason").count()


def _run_backfill(lake: Lake, args: Namespace):
    """Append the CSV exports that are not in the archive yet."""
    archive.backfill_folder(lake, args.exports)
    return archive.read_archive(lake, archive.LEDGER)


def _run_type_exports(lake: Lake, args: Namespace):
    """Build one clean layer from CSV exports whose headers differ, with a type for every extra column."""
    typed_exports.run(lake, args.exports)
    return typed_exports.describe_extra_columns(lake)


def _run_repair(lake: Lake, args: Namespace):
    """Mend codes, times and distances, and save one record per flight."""
    airlines = read_with_schema(lake.spark, args.airlines, "airlines")
    airports = read_with_schema(lake.spark, args.airports, "airports")
    return (
        repair.run(lake, args.flights, airlines, airports).groupBy("repaired").count()
    )


def _run_history(lake: Lake, args: Namespace):
    """Save every version of every flight's record, with the time it was in force."""
    messages = read_with_schema(lake.spark, args.feed, "flight_feed")
    record_history.run(
        lake, read_with_schema(lake.spark, args.flights, "flights"), messages
    )


def _run_retrain(lake: Lake, args: Namespace):
    """Refit on the corrected layer, keep the better model in service, and predict a timetable with it."""
    planned_flights = read_with_schema(lake.spark, args.timetable, "planned_flights")
    return retrain.run(
        lake, read_with_schema(lake.spark, args.flights, "flights"), planned_flights
    )


def _run_merge(lake: Lake, args: Namespace):
    """Merge a load of the status feed into the corrected layer."""
    if args.start:
        clean_layer.start(lake, lake.read(CLEAN_FLIGHTS))
    clean_layer.apply(lake, read_with_schema(lake.spark, args.load, "flight_feed"))
    if args.promote:
        clean_layer.promote(lake)


def _run_update_routes(lake: Lake, args: Namespace):
    """Apply a load of the status feed to the report of all routes."""
    if args.start:
        route_report.start(lake, History.of(lake))
    route_report.apply(
        lake, read_with_schema(lake.spark, args.load, "flight_feed"), History.of(lake)
    )


def _run_update_model(lake: Lake, args: Namespace):
    """Apply a load of the status feed to the saved model."""
    weights.apply(
        lake, read_with_schema(lake.spark, args.load, "flight_feed"), History.of(lake)
    )


def _run_stream(lake: Lake, args: Namespace):
    """Run a streaming job over a folder of arriving files."""
    source = FileStreamSource(
        args.arrivals,
        args.files_per_batch,
        args.poll_interval,
        args.arrivals_format,
        args.schema,
    )
    await_queries(STREAMS[args.stream](lake, source))


_ARGUMENTS = {
    "raw": {"help": "a CSV file or a folder of them, all with the same header"},
    "url": {"help": f"the JDBC address; a password is taken from ${PASSWORD_VARIABLE}"},
    "database": {"help": "the name of the catalog database"},
    "timetable": {"help": "planned flights in Parquet"},
    "exports": {"help": "a folder of CSV files"},
    "load": {"help": "status messages in Parquet"},
    "feed": {"help": "all status messages so far in Parquet"},
    "flights": {"help": "the raw flights in Parquet"},
    "airlines": {"help": "the list of airlines in Parquet"},
    "airports": {"help": "the list of airports in Parquet"},
    "stream": {"choices": STREAMS},
    "arrivals": {"help": "the folder in which files arrive"},
    "--infer-types": {
        "action": "store_true",
        "help": "scan the raw files once more to type their extra columns",
    },
    "--property": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a JDBC property",
    },
    "--location": {
        "help": "where to store the tables, instead of the catalog's warehouse"
    },
    "--exact-quantiles": {
        "action": "store_true",
        "help": "sort the scores for thresholds that every run repeats",
    },
    "--calibrate": {
        "action": "store_true",
        "help": "also fit probabilities, which the alerts need",
    },
    "--start": {
        "action": "store_true",
        "help": "begin anew from the clean layer first",
    },
    "--promote": {
        "action": "store_true",
        "help": "afterwards replace the clean layer with the result",
    },
    "--arrivals-format": {
        "choices": _FORMATS,
        "default": "parquet",
        "help": "of the arriving files",
    },
    "--schema": {
        "help": "the columns of the arriving files, such as 'FL_DATE date, GATE string'"
    },
    "--files-per-batch": {"type": int, "help": "the most files that one batch takes"},
    "--poll-interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
}

_LAKE_COMMANDS = {
    "clean": (_run_clean, ["raw", "--infer-types"]),
    "monthly": (_run_monthly, []),
    "model": (_run_model, ["--exact-quantiles", "--calibrate"]),
    "publish": (_run_publish, ["url", "--property"]),
    "catalog": (_run_catalog, ["database", "--location"]),
    "refresh": (_run_refresh, ["raw", "url", "--property", "--infer-types"]),
    "score": (_run_score, ["timetable"]),
    "challenge": (_run_challenge, []),
    "ingest": (_run_ingest, ["exports"]),
    "backfill": (_run_backfill, ["exports"]),
    "type-exports": (_run_type_exports, ["exports"]),
    "repair": (_run_repair, ["flights", "airlines", "airports"]),
    "history": (_run_history, ["flights", "feed"]),
    "retrain": (_run_retrain, ["flights", "timetable"]),
    "merge": (_run_merge, ["load", "--start", "--promote"]),
    "update-routes": (_run_update_routes, ["load", "--start"]),
    "update-model": (_run_update_model, ["load"]),
    "stream": (
        _run_stream,
        [
            "stream",
            "arrivals",
            "--arrivals-format",
            "--schema",
            "--files-per-batch",
            "--poll-interval",
        ],
    ),
}


def _resolve_query(name: str) -> Callable:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"pushback.plans.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(
            f"pushback.plans has no query {name}"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pushback", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, arguments) in _LAKE_COMMANDS.items():
        command_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        command_parser.set_defaults(job=job)
        command_parser.add_argument("lake", help="the root of the lake")
        for argument in arguments:
            command_parser.add_argument(argument, **_ARGUMENTS[argument])
        command_parser.add_argument(
            "--format", choices=_FORMATS, default="parquet", help="for detail rows"
        )

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a folder of input tables."
    )
    query_parser.add_argument(
        "query",
        type=_resolve_query,
        help="its module and name, such as reports.top_routes",
    )
    query_parser.add_argument("tables", help="the folder of input tables")
    query_parser.add_argument(
        "--output", help="a new folder for the whole result in Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and display or save its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pushback").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"pushback {args.command}").getOrCreate()

    if args.command == "query":
        result = args.query(spark, args.tables)
    else:
        result = args.job(Lake(spark, args.lake, args.format), args)

    if getattr(args, "output", None):
        result.write.parquet(args.output)
    elif result is not None:
        result.show(_ROWS_SHOWN, truncate=False)
