"""Command-line interface with one subcommand per job, for use from a scheduler or a shell."""

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapfold.catalog import discover_queries, get_query_parameters
from snapfold.errors import DataIntegrityError
from snapfold.maintenance.backfill import backfill_stores
from snapfold.operators.compare import multiset_diff
from snapfold.plans.generate import JournalConfig, generate_journal
from snapfold.plans.pending import dry_run
from snapfold.plans.refresh import refresh
from snapfold.plans.spec import SnapshotSpec, account_spec
from snapfold.plans.standard_plans import standard_plans
from snapfold.plans.subscriptions import publish_plans
from snapfold.schema import PLAN_SCHEMA
from snapfold.sources.journal import READ_MODES, STRICT, Journal
from snapfold.sources.stores import StorePaths
from snapfold.streaming.ingest import ingest_job

Command = Callable[[Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit status. Master and resources come from ``spark-submit``."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("snapfold").setLevel(logging.INFO)
    try:
        options.run(options)
    except DataIntegrityError as error:
        print(f"snapfold {options.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _publish_plans(options: Namespace) -> None:
    """Validate a plan list and publish it as the dimension table."""
    spark = _get_spark_session(options)
    if options.source:
        plans = spark.read.json(options.source, PLAN_SCHEMA, mode="FAILFAST")
    else:
        plans = standard_plans(spark)
    publish_plans(plans, options.dimension, options.channels_column)


def _generate(options: Namespace) -> None:
    """Generate daily partitions of synthetic journal records."""
    config = JournalConfig(
        start=options.start,
        days=options.days,
        accounts=options.accounts,
        records_per_day=options.records_per_day,
        seed=options.seed,
        anchor=options.anchor,
    )
    generate_journal(_get_spark_session(options), options.journal, config)


def _refresh(options: Namespace) -> None:
    """Bring the snapshots up to date with the journal."""
    paths = StorePaths(options.journal, options.dimension, options.snapshots)
    spec = replace(
        _build_spec(options), read_mode=options.mode, buckets=options.buckets
    )
    _print_json(
        asdict(
            refresh(_get_spark_session(options), paths, spec, rebuild=options.rebuild)
        )
    )


def _pending(options: Namespace) -> None:
    """Show the pending enriched records and the action the next refresh would take for each."""
    paths = StorePaths(options.journal, options.dimension, options.snapshots)
    _write_or_show(
        dry_run(_get_spark_session(options), paths, _build_spec(options)), options
    )


def _backfill(options: Namespace) -> None:
    """Backfill the requested snapshot versions that are missing from the store."""
    paths = StorePaths(options.journal, options.dimension, options.snapshots)
    published = backfill_stores(
        _get_spark_session(options), paths, options.versions, _build_spec(options)
    )
    _print_json({"published": published})


def _ingest(options: Namespace) -> None:
    """Append enriched records from new journal files to a table, exactly once."""
    spark = _get_spark_session(options)
    spec = _build_spec(options)
    lines = Journal(spark, options.journal).stream_lines()
    job = ingest_job(
        lines, spec.dimension(spark, options.dimension), options.table, spec
    )
    if options.every:
        job.follow(options.progress, options.every).awaitTermination()
    else:
        job.drain(options.progress)


def _status(options: Namespace) -> None:
    """List the committed snapshot versions and the journal dates pending a refresh."""
    spark = _get_spark_session(options)
    versions = _build_spec(options).store(spark, options.snapshots).versions()
    pending_days = Journal(spark, options.journal).days(
        after=max(versions, default=None)
    )
    _print_json({"versions": versions, "pending_days": pending_days})


def _show(options: Namespace) -> None:
    """Show the accounts in the latest snapshot, or in the snapshot as of a given date."""
    store = _build_spec(options).store(_get_spark_session(options), options.snapshots)
    _write_or_show(store.read_as_of(options.as_of).orderBy("id"), options)


def _compare(options: Namespace) -> None:
    """Show the rows that differ between two snapshot versions."""
    store = _build_spec(options).store(_get_spark_session(options), options.snapshots)
    old_df, new_df = (
        store.read(day).drop("snapshot_date") for day in (options.old, options.new)
    )
    _write_or_show(multiset_diff(old_df, new_df).orderBy("id", "new_copies"), options)


def _query(options: Namespace) -> None:
    """Run a named query on a directory of flat tables."""
    query = discover_queries()[options.name]
    kwargs = {
        param.name: getattr(options, param.name)
        for param in get_query_parameters(query)
    }
    _write_or_show(
        query(_get_spark_session(options), options.tables, **kwargs), options
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="snapfold")
    subparsers = parser.add_subparsers(dest="command", required=True)
    parse_date = date.fromisoformat

    store_args = ArgumentParser(add_help=False)
    store_args.add_argument(
        "--trust-unmarked", action="store_true", help="need no _SUCCESS files"
    )
    store_args.add_argument(
        "--channels-column", default="number_of_channels", help="its stored name"
    )
    store_args.add_argument(
        "--tie-break", help="a number in each line that outranks their order"
    )
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument("--output", help="a new Parquet folder for all rows")
    output_args.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    def add_command(
        name: str, handler: Command, *path_args: str, using: Sequence = ()
    ) -> ArgumentParser:
        summary = _get_docstring_summary(handler)
        command = subparsers.add_parser(
            name, help=summary, description=summary, parents=using
        )
        command.set_defaults(run=handler)
        for path_arg in path_args:
            command.add_argument(path_arg, help=f"the {path_arg} folder")
        return command

    command = add_command(
        "publish-plans", _publish_plans, "dimension", using=[store_args]
    )
    command.add_argument(
        "--source", help="plans as JSON Lines (default: the standard plans)"
    )

    command = add_command("generate", _generate, "journal")
    command.add_argument(
        "--start", type=parse_date, default=date.today(), help="default: today"
    )
    command.add_argument(
        "--anchor", type=parse_date, help="the day that terms lie around"
    )
    for name in ("days", "accounts", "records_per_day", "seed"):
        _add_query_option(command, name, getattr(JournalConfig, name), int)

    command = add_command(
        "refresh", _refresh, "journal", "dimension", "snapshots", using=[store_args]
    )
    command.add_argument(
        "--rebuild", action="store_true", help="build from the whole journal"
    )
    command.add_argument(
        "--mode", choices=READ_MODES, default=STRICT, help="how to parse lines"
    )
    command.add_argument(
        "--buckets", type=int, help="keep versions in this many buckets by id"
    )

    add_command(
        "pending",
        _pending,
        "journal",
        "dimension",
        "snapshots",
        using=[store_args, output_args],
    )

    command = add_command(
        "backfill", _backfill, "journal", "dimension", "snapshots", using=[store_args]
    )
    command.add_argument("versions", type=parse_date, nargs="+", help="their dates")

    command = add_command(
        "ingest",
        _ingest,
        "journal",
        "dimension",
        "table",
        "progress",
        using=[store_args],
    )
    command.add_argument(
        "--every", help='keep running, at an interval such as "1 minute"'
    )

    add_command("status", _status, "journal", "snapshots", using=[store_args])

    command = add_command("show", _show, "snapshots", using=[store_args, output_args])
    command.add_argument(
        "--as-of", type=parse_date, default=date.max, help="a past day"
    )

    command = add_command(
        "compare", _compare, "snapshots", using=[store_args, output_args]
    )
    for side in ("old", "new"):
        command.add_argument(
            side, type=parse_date, help=f"the date of the {side} version"
        )

    _add_query_subcommands(add_command("query", _query), using=[output_args])
    return parser


def _add_query_subcommands(parser: ArgumentParser, using: Sequence) -> None:
    """Add one subcommand per query, with a flag for each optional parameter."""
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="name")
    for name, query in sorted(discover_queries().items()):
        command = subparsers.add_parser(
            name,
            help=_get_docstring_summary(query),
            description=inspect.getdoc(query),
            parents=using,
        )
        command.add_argument("tables", help="the folder of <table>.parquet files")
        for param in get_query_parameters(query):
            _add_query_option(command, param.name, param.default, param.annotation)


def _add_query_option(
    command: ArgumentParser, name: str, default: object, value_type: type
) -> None:
    converter = {date: date.fromisoformat, int: int, float: float}.get(value_type, str)
    flag = f"--{name.replace('_', '-')}"
    command.add_argument(
        flag, type=converter, default=default, help=f"default: {default}"
    )


def _get_spark_session(options: Namespace) -> SparkSession:
    builder = SparkSession.builder.appName(f"snapfold {options.command}")
    builder = builder.config("spark.ui.enabled", False)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _build_spec(options: Namespace) -> SnapshotSpec:
    return account_spec(
        options.channels_column, options.tie_break, not options.trust_unmarked
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _print_json(report: dict) -> None:
    print(json.dumps(report, default=str))


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
