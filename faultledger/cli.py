"""Ingest, clean and report on electricity outage data with Spark."""

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from faultledger.functions.periods import Period, utc_today
from faultledger.jobs import gold, ingest, maintenance, refresh, reports, silver
from faultledger.operators import profiling
from faultledger.operators.gold import REPORTING_YEAR
from faultledger.operators.standard_causes import standard_vocabulary
from faultledger.plans.catalog import Query, get_all_queries
from faultledger.plans.inputs import lake_as_of
from faultledger.session import build_session
from faultledger.sources.datasets import MissingColumnsError, read_dataset
from faultledger.sources.lake import DISCLOSURES, INTERRUPTIONS, Lake
from faultledger.sources.schemas import LINEAGE_COLUMNS, LOADS_SCHEMA
from faultledger.sources.scratch import scratch_scope
from faultledger.sources.tables import MissingTableError
from faultledger.streaming import bursts, episodes, scorecards
from faultledger.streaming.arrivals import read_file_stream
from faultledger.streaming.silver import append_silver, read_silver_stream

STREAMS = ("silver", "trend", "totals", "alerts", "bursts", "episodes", "latest-loads")

# Errors caused by the data or the state of the lake, reported as a message rather than a stack trace.
EXPECTED_ERRORS = (
    AnalysisException,
    MissingColumnsError,
    MissingTableError,
    ingest.IngestError,
    maintenance.MergeError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("faultledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        options.master, dict(options.conf)
    )
    try:
        with scratch_scope(spark):
            options.run(spark, options)
    except EXPECTED_ERRORS as error:
        print(f"faultledger: {error}", file=sys.stderr)
        return 1
    return 0


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest source datasets as a day's bronze snapshots."""
    lake = Lake(spark, options.lake)
    outcomes = ingest.ingest(lake, dict(options.source), options.day)
    _show_tables({"outcomes": ingest.outcomes_to_dataframe(lake, outcomes)}, options)
    ingest.raise_on_failure(outcomes)


def _releases(spark: SparkSession, options: Namespace) -> None:
    """Ingest several releases of the outage dataset, whose schemas may differ, as one bronze snapshot."""
    lake = Lake(spark, options.lake)
    snapshot = ingest.ingest_releases(lake, dict(options.source), options.day)
    _show_tables({"landed": profiling.table_shape(snapshot.read())}, options)


def _silver(spark: SparkSession, options: Namespace) -> None:
    """Clean a day's bronze snapshot into silver and quarantine the rejected records."""
    lake = Lake(spark, options.lake)
    snapshot = silver.build_silver(lake, options.day, _read_vocabulary(spark, options))
    silver.write_quarantine(
        lake, snapshot.day, lake.bronze().snapshot(snapshot.day).read()
    )
    _show_tables(silver.build_cleaning_reports(snapshot), options)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Build silver for every day on which it is missing, incomplete or stale."""
    lake = Lake(spark, options.lake)
    silver.backfill(lake, _read_vocabulary(spark, options))
    _show_tables({"daily_audit": silver.daily_audit(lake)}, options)


def _gold(spark: SparkSession, options: Namespace) -> None:
    """Publish the gold tables from a day's silver snapshot."""
    lake = Lake(spark, options.lake)
    gold.build_gold(lake, options.day, Period.reporting_year(options.year))
    _show_tables(lake.gold().read(), options)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Build bronze, silver and gold for a day, skipping steps completed by an earlier run."""
    lake = Lake(spark, options.lake)
    sources = dict(options.source)
    day = options.day or utc_today()
    refresh.refresh_lake(
        lake,
        sources,
        day,
        _read_vocabulary(spark, options),
        Period.reporting_year(options.year),
    )
    _show_tables(
        {"stored_rows": refresh.count_stored_rows(lake, sources, day)}, options
    )


def _maintain(spark: SparkSession, options: Namespace) -> None:
    """Expire old bronze snapshots, compact the remaining ones, and list the files that can be deleted."""
    lake = Lake(spark, options.lake)
    report_name = maintenance.OBSOLETE_FILES
    outcomes = maintenance.maintain_lake(
        lake, options.retention_days, options.target_mb << 20
    )
    _show_tables(
        {"snapshots": outcomes, report_name: lake.report(report_name).read()}, options
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Write and print the raw, silver or dashboard reports."""
    lake = Lake(spark, options.lake)
    if options.subject == "raw":
        bronze_dfs = (
            lake.bronze(name).snapshot(options.day).read()
            for name in (INTERRUPTIONS, DISCLOSURES)
        )
        report_dfs = reports.build_raw_reports(
            *(df.drop(*LINEAGE_COLUMNS) for df in bronze_dfs)
        )
    elif options.subject == "silver":
        report_dfs = reports.build_silver_reports(lake, options.day)
    else:
        report_dfs = reports.build_dashboard_reports(lake)
    _show_tables(reports.write_reports(lake, report_dfs), options)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a table as files arrive."""
    lake = Lake(spark, options.lake)
    if options.inbox is None:
        if options.job in ("silver", "latest-loads"):
            sys.exit(f"faultledger: the {options.job} stream needs --inbox")
        stream_df = read_silver_stream(lake)
    elif options.job == "latest-loads":
        stream_df = read_file_stream(spark, options.inbox, LOADS_SCHEMA)
    else:
        stream_df = read_file_stream(spark, options.inbox)
    vocabulary = (
        _read_vocabulary(spark, options)
        if options.vocabulary
        else standard_vocabulary(spark)
    )
    start_stream = {
        "silver": partial(append_silver, vocabulary=vocabulary),
        "trend": partial(
            scorecards.follow_monthly_trend, period=Period.reporting_year(options.year)
        ),
        "totals": scorecards.follow_company_totals,
        "alerts": partial(scorecards.follow_unknown_causes, vocabulary=vocabulary),
        "bursts": bursts.follow_bursts,
        "episodes": episodes.follow_episodes,
        "latest-loads": scorecards.follow_latest_loads,
    }[options.job]
    if options.inbox is None:
        start_stream = partial(start_stream, deduplicate=False)
    start_stream(lake, stream_df, every=options.every).awaitTermination()


def _query(query: Query, spark: SparkSession, options: Namespace) -> None:
    query_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_query_parameters(query)
    }
    data_path = (
        lake_as_of(options.data, options.as_of) if options.as_of else options.data
    )
    result_df = query(spark, data_path, **query_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show_tables({query.__name__: result_df}, options)


def _read_vocabulary(spark: SparkSession, options: Namespace) -> DataFrame | None:
    if options.vocabulary is None:
        return None
    return read_dataset(spark, options.vocabulary, required=["alias", "category"])


def _show_tables(tables: Mapping[str, DataFrame], options: Namespace) -> None:
    for name, df in tables.items():
        print(name)
        df.show(options.rows, truncate=150)


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


LAKE_OPTIONS = {
    "subject": {"choices": ("raw", "silver", "dashboard")},
    "job": {"choices": STREAMS},
    "--source": {
        "type": _pair,
        "action": "append",
        "required": True,
        "metavar": "NAME=URI",
    },
    "--day": {
        "type": date.fromisoformat,
        "help": "snapshot day; default: today to land, the latest to read",
    },
    "--vocabulary": {
        "help": "Parquet table of alias and category; default: the built-in one"
    },
    "--year": {
        "type": int,
        "default": REPORTING_YEAR,
        "help": "reporting year of the monthly trend",
    },
    "--retention-days": {
        "type": int,
        "default": maintenance.RETENTION_DAYS,
        "help": "days kept before the latest",
    },
    "--target-mb": {
        "type": int,
        "default": maintenance.TARGET_BYTES >> 20,
        "help": "size to merge files towards",
    },
    "--inbox": {
        "help": "folder in which files arrive; default: follow the lake's silver stream"
    },
    "--every": {
        "help": "how often to look for files, like '1 minute'; default: catch up and end"
    },
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="faultledger", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; default: that of spark-submit, or this machine"
    )
    parser.add_argument(
        "--conf", type=_pair, action="append", default=[], metavar="NAME=VALUE"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to print of each table"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_lake_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *flags: str
    ) -> None:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument("--lake", required=True, help="root of the lake")
        for flag in flags:
            command.add_argument(flag, **LAKE_OPTIONS[flag])
        command.set_defaults(run=handler)

    add_lake_command("ingest", _ingest, "--source", "--day")
    add_lake_command("releases", _releases, "--source", "--day")
    add_lake_command("silver", _silver, "--day", "--vocabulary")
    add_lake_command("backfill", _backfill, "--vocabulary")
    add_lake_command("gold", _gold, "--day", "--year")
    add_lake_command("refresh", _refresh, "--source", "--day", "--vocabulary", "--year")
    add_lake_command("maintain", _maintain, "--retention-days", "--target-mb")
    add_lake_command("report", _report, "subject", "--day")
    add_lake_command(
        "stream", _stream, "job", "--inbox", "--every", "--vocabulary", "--year"
    )

    queries = commands.add_parser("query", help="Run a named query.").add_subparsers(
        required=True, metavar="NAME"
    )
    for name, query in get_all_queries().items():
        _add_query_options(
            queries.add_parser(name, help=query.__doc__.splitlines()[0]), query
        )
    return parser


def _add_query_options(command: ArgumentParser, query: Query) -> None:
    """Add a CLI option for each query-specific parameter, inferring its type from the default value."""
    command.description = query.__doc__
    command.add_argument(
        "--data", required=True, help="folder of published tables, or root of a lake"
    )
    command.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="day of the lake to read; default: the latest",
    )
    command.add_argument(
        "--output", help="new folder to write the result to; default: print it"
    )
    for parameter in _get_query_parameters(query):
        default = parameter.default
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type={int: int, float: float, date: date.fromisoformat}.get(
                type(default), str
            ),
            nargs="+" if isinstance(default, tuple) else None,
            default=default,
            help="default: %(default)s",
        )
    command.set_defaults(run=partial(_query, query))


def _get_query_parameters(query: Query) -> list[inspect.Parameter]:
    """Return the query's parameters, excluding the leading session and data directory."""
    return list(inspect.signature(query).parameters.values())[2:]
