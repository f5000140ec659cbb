"""Command-line interface."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from skytally.catalog import all_queries, summary
from skytally.maintenance.repair import repair_store
from skytally.maintenance.retention import purge
from skytally.operators.snapshots import Snapshot, snapshots_of
from skytally.plans.config import EtlConfig, read_config
from skytally.plans.etl import run_etl
from skytally.plans.extract import run_extract
from skytally.plans.load import run_load
from skytally.plans.metastore import catalog_inventory, sync_catalog
from skytally.plans.schedule import run_scheduled_extract
from skytally.plans.transform import (
    read_indicators,
    run_backfill,
    run_transform,
    get_stored_indicator_tables,
)
from skytally.plans.views import register_views, run_query
from skytally.reports.dashboard import run_dashboard
from skytally.session import build_session
from skytally.sources.landed import (
    ExtractInputs,
    read_airports,
    read_arrivals,
    read_polls,
)
from skytally.sources.tables import SnapshotTable
from skytally.streaming.refresh import refresh_indicators

Arguments = argparse.Namespace

_HOUR = "YYYY-MM-DDTHH"
_OPTIONS = {
    "name": {"help": "a name that the list command shows"},
    "statement": {
        "help": "a query over the views `flight` and those of the indicators"
    },
    "--data": {"required": True, "help": "folder of the input tables"},
    "--store": {
        "required": True,
        "help": "folder of the stored flights and indicators",
    },
    "--config": {
        "help": "JSON file of columns and paths; relative paths start at --store"
    },
    "--limit": {"type": int, "help": "store at most this many flights of each poll"},
    "--first": {
        "type": Snapshot.named,
        "metavar": _HOUR,
        "help": "first poll to take, in UTC",
    },
    "--last": {
        "type": Snapshot.named,
        "metavar": _HOUR,
        "help": "last poll to take, in UTC",
    },
    "--polls": {
        "type": Snapshot.named,
        "metavar": _HOUR,
        "nargs": "+",
        "help": "polls to take",
    },
    "--database": {"default": "skytally", "help": "catalog database for the tables"},
    "--require-airline": {
        "action": "store_true",
        "help": "ignore flights without an airline",
    },
    "--every": {
        "help": 'keep running and look for new files this often, such as "5 minutes"'
    },
    "--target": {
        "help": "store for the tables that are left; by default the same store"
    },
    "--days": {"type": int, "default": 3, "help": "calendar dates to keep"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "last date to keep; by default the newest",
    },
    "--output": {"help": "folder for the tables that the query stores"},
    "--save": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
    "--rows": {"type": int, "default": 20, "help": "rows to show of each table"},
}


def _build_config(arguments: Arguments) -> EtlConfig:
    if arguments.config:
        return read_config(build_session(), arguments.config, arguments.store)
    return EtlConfig.under(arguments.store)


def _load_polls(arguments: Arguments) -> ExtractInputs:
    return read_polls(build_session(), arguments.data, arguments.store)


def _get_store_and_indicator_path(arguments: Arguments) -> tuple[SnapshotTable, str]:
    """Return the flight store and the indicator directory."""
    config = _build_config(arguments)
    return config.flights.open(build_session()), config.transform_output


def _show_tables(tables: Mapping[str, DataFrame], num_rows: int) -> None:
    for name, df in tables.items():
        print(name)
        df.show(num_rows, truncate=False)


def _save_or_show(result: DataFrame, arguments: Arguments) -> None:
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.rows, truncate=False)


def _etl(arguments: Arguments) -> None:
    """Extract, transform and show the indicators."""
    polls = _load_polls(arguments)
    config = _build_config(arguments)
    _show_tables(
        run_etl(polls, config, arguments.limit, arguments.require_airline),
        arguments.rows,
    )


def _extract(arguments: Arguments) -> None:
    """Store all landed polls, or a range of them, as snapshots."""
    for table in _build_config(arguments).tables:
        run_extract(
            _load_polls(arguments),
            table,
            arguments.limit,
            arguments.first,
            arguments.last,
        )


def _poll(arguments: Arguments) -> None:
    """Update the stored details and airports, and extract new polls."""
    arrivals = read_arrivals(build_session(), arguments.data)
    tables = _build_config(arguments).tables
    run_scheduled_extract(
        arrivals, arguments.store, tables, arguments.polls, arguments.limit
    )


def _transform(arguments: Arguments) -> None:
    """Compute and store the indicators for the latest snapshot."""
    run_transform(*_get_store_and_indicator_path(arguments), arguments.require_airline)


def _load(arguments: Arguments) -> None:
    """Show the latest stored indicators."""
    tables = run_load(build_session(), _build_config(arguments).load_input)
    if not tables:
        raise SystemExit("No indicator could be read")
    _show_tables(tables, arguments.rows)


def _backfill(arguments: Arguments) -> None:
    """Backfill the indicators for all snapshots."""
    run_backfill(*_get_store_and_indicator_path(arguments), arguments.require_airline)


def _refresh(arguments: Arguments) -> None:
    """Update the indicators for snapshots that changed since the last refresh."""
    checkpoint = f"{arguments.store}/checkpoints/refresh"
    refresh_indicators(
        *_get_store_and_indicator_path(arguments),
        checkpoint,
        arguments.require_airline,
        every=arguments.every,
    )


def _purge(arguments: Arguments) -> None:
    """Purge flights and indicators outside the retention window."""
    flights, indicator_dir = _get_store_and_indicator_path(arguments)
    root = arguments.target or arguments.store
    target = _build_config(Arguments(config=arguments.config, store=root))
    source_paths = {_build_config(arguments).transform_input, indicator_dir}
    if root != arguments.store and source_paths & {
        target.transform_input,
        target.transform_output,
    }:
        raise ValueError(
            "A configuration with absolute paths cannot be purged to another store"
        )
    tables = {target.transform_input: flights}
    for name, table in get_stored_indicator_tables(
        flights.spark, indicator_dir
    ).items():
        tables[f"{target.transform_output}/{name}"] = table
    for path, table in tables.items():
        print(purge(table, path, arguments.days, arguments.as_of).path)


def _repair(arguments: Arguments) -> None:
    """Correct stored continents and distances from airport data, and recompute the indicators."""
    flights, indicator_dir = _get_store_and_indicator_path(arguments)
    airports = read_airports(flights.spark, arguments.data, arguments.store)
    print(
        f"Repaired {len(snapshots_of(repair_store(flights, airports, indicator_dir)))} snapshots"
    )


def _dashboard(arguments: Arguments) -> None:
    """Update the dashboard's tables from the stored indicators, and show the daily digest."""
    digest = run_dashboard(
        build_session(), _build_config(arguments).load_input, arguments.store
    )
    _save_or_show(digest, arguments)


def _register(arguments: Arguments) -> None:
    """Register or update the flight and indicator tables in the catalog."""
    sync_catalog(build_session(), _build_config(arguments), arguments.database)


def _inventory(arguments: Arguments) -> None:
    """Register the tables, and show their row counts per snapshot as queried through SQL."""
    _register(arguments)
    _save_or_show(catalog_inventory(build_session(), arguments.database), arguments)


def _sql(arguments: Arguments) -> None:
    """Query the stored flights and indicators."""
    flights, indicator_dir = _get_store_and_indicator_path(arguments)
    register_views(flights.read(), read_indicators(flights.spark, indicator_dir))
    _save_or_show(run_query(flights.spark, arguments.statement), arguments)


def _query(arguments: Arguments) -> None:
    """Run a named query over the landed tables."""
    query = all_queries().get(arguments.name)
    if query is None:
        raise SystemExit(
            f"There is no query {arguments.name}; the list command shows them all"
        )
    options = {"output": arguments.output, "every": arguments.every}
    options = {name: value for name, value in options.items() if value}
    if unsupported := sorted(
        options.keys() - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(f"Query {arguments.name} does not take --{unsupported[0]}")
    _save_or_show(query(build_session(), arguments.data, **options), arguments)


def _list(_: Arguments) -> None:
    """List the named queries."""
    for name, query in all_queries().items():
        print(f"{name}: {summary(query)}")


_STORE_OPTIONS = ("--store", "--config")
_POLL_OPTIONS = ("--data", "--limit")
_COMMANDS: dict[str, tuple[Callable[[Arguments], None], Sequence[str]]] = {
    "etl": (_etl, [*_POLL_OPTIONS, *_STORE_OPTIONS, "--require-airline", "--rows"]),
    "extract": (_extract, [*_POLL_OPTIONS, *_STORE_OPTIONS, "--first", "--last"]),
    "poll": (_poll, [*_POLL_OPTIONS, *_STORE_OPTIONS, "--polls"]),
    "transform": (_transform, [*_STORE_OPTIONS, "--require-airline"]),
    "load": (_load, [*_STORE_OPTIONS, "--rows"]),
    "backfill": (_backfill, [*_STORE_OPTIONS, "--require-airline"]),
    "refresh": (_refresh, [*_STORE_OPTIONS, "--require-airline", "--every"]),
    "purge": (_purge, [*_STORE_OPTIONS, "--target", "--days", "--as-of"]),
    "repair": (_repair, ["--data", *_STORE_OPTIONS]),
    "dashboard": (_dashboard, [*_STORE_OPTIONS, "--save", "--rows"]),
    "register": (_register, [*_STORE_OPTIONS, "--database"]),
    "inventory": (_inventory, [*_STORE_OPTIONS, "--database", "--save", "--rows"]),
    "sql": (_sql, ["statement", *_STORE_OPTIONS, "--save", "--rows"]),
    "query": (_query, ["name", "--data", "--output", "--every", "--save", "--rows"]),
    "list": (_list, []),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skytally", description="Flight analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skytally").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except (AnalysisException, FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"skytally: {exc}") from exc
    except KeyboardInterrupt:
        raise SystemExit("skytally: stopped") from None
