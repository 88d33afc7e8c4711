"""Command-line interface for scheduled and manual runs: ``python -m tallyhouse COMMAND``."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import plans, streaming
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.plans.full_run import run_warehouse
from tallyhouse.plans.loading.setup import (
    load_dump,
    build_load_report,
    initialize_from_extracts,
)
from tallyhouse.plans.lookups.replies import find_stock
from tallyhouse.plans.marts.profit import refresh_profit_mart
from tallyhouse.plans.marts.stock import STOCK_MART, refresh_stock_mart
from tallyhouse.plans.pool.draws import run_cycle
from tallyhouse.plans.pool.spec import SpecError
from tallyhouse.plans.settings.versions import add_pool, reset_to_defaults
from tallyhouse.plans.visits.increments import export_visits
from tallyhouse.schemas import (
    DUMP_LINES,
    MARKET_BANDS,
    VISIT_POOL,
    VISITS,
    month_partition,
)
from tallyhouse.session import build_session
from tallyhouse.sources.changes import compact
from tallyhouse.sources.scratch import staging
from tallyhouse.sources.tables import FORMAT_OPTIONS, SchemaMismatch, read_tables
from tallyhouse.sources.warehouse import Warehouse, WriteConflict
from tallyhouse.streaming.visits import start_folder_loads

Query = Callable[[SparkSession, str], DataFrame]
Arguments = argparse.Namespace


def find_queries() -> dict[str, Query]:
    """Discover the public functions whose only required parameters are ``spark`` and ``data_dir``."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [p.name for p in parameters if p.default is p.empty]
                if required == ["spark", "data_dir"] and not name.startswith("_"):
                    queries[name] = function
    return dict(sorted(queries.items()))


def _open_warehouse(args: Arguments) -> Warehouse:
    warehouse = Warehouse(build_session(), args.warehouse)
    if not warehouse.snapshot().tables():
        raise SystemExit(
            f"there is no warehouse at {args.warehouse}; `load` or `run` starts one"
        )
    return warehouse


def _queries(args: Arguments) -> None:
    """List the queries and what they return."""
    for name, query in find_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(args: Arguments) -> None:
    """Run a query on a directory of tables and preview the result or write it as Parquet."""
    result_df = find_queries()[args.name](build_session(), args.input)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _run(args: Arguments) -> None:
    """Apply increments, requests and patches, rebuild both marts and process the lookups."""
    run_warehouse(build_session(), args.input, args.warehouse, args.run_id).show(
        truncate=False
    )


def _load(args: Arguments) -> None:
    """Initialize a new warehouse from the text dump or from per-table extracts."""
    warehouse = Warehouse(build_session(), args.warehouse)
    with warehouse.transaction() as tx:
        if args.format == "dump":
            load_dump(tx, *read_tables(tx.spark, args.input, DUMP_LINES, MARKET_BANDS))
        else:
            initialize_from_extracts(tx, args.input, args.format)
    build_load_report(warehouse.snapshot()).show()


def _refresh_marts(args: Arguments) -> None:
    """Rebuild the stock and profit marts."""
    with _open_warehouse(args).transaction() as tx:
        refresh_stock_mart(tx)
        refresh_profit_mart(tx)


def _lookup(args: Arguments) -> None:
    """Show stock mart rows for the given product names, from start (inclusive) to end (exclusive)."""
    months = range(month_partition(args.start), month_partition(args.end) + 1)
    mart_df = _open_warehouse(args).snapshot().read(STOCK_MART, months)
    matches_df = find_stock(mart_df, args.names, args.start, args.end)
    matches_df.orderBy(*STOCK_MART.key).show(args.rows, truncate=False)


def _sql(args: Arguments) -> None:
    """Run a SQL statement on the warehouse tables, exposed as views such as retail_visits."""
    warehouse = _open_warehouse(args)
    warehouse.snapshot().register_views()
    warehouse.spark.sql(args.statement).show(args.rows, truncate=False)


def _add_pool(args: Arguments) -> None:
    """Activate the default sampling settings for a pool."""
    with _open_warehouse(args).transaction() as tx:
        add_pool(tx, args.pool, args.at)


def _reset_settings(args: Arguments) -> None:
    """Reset every pool to the default sampling settings."""
    with _open_warehouse(args).transaction() as tx:
        reset_to_defaults(tx, args.at)


def _cycle(args: Arguments) -> None:
    """Run one sampling cycle: refill the daily pool if needed, then sample visits from it."""
    with _open_warehouse(args).transaction() as tx:
        run_cycle(tx, args.at)


def _watch(args: Arguments) -> None:
    """Ingest CSV increments from a directory, loading each file exactly once."""
    start_folder_loads(
        _open_warehouse(args), args.folder, args.every, args.archive
    ).awaitTermination()


def _export(args: Arguments) -> None:
    """Export visits to a directory as monthly CSV batches, overwriting any previous export."""
    export_visits(_open_warehouse(args).read(VISITS), args.folder)


def _compact(args: Arguments) -> None:
    """Gather each partition of a table, such as retail.visits, into one folder."""
    with _open_warehouse(args).transaction() as tx:
        table = tx.declared(args.table)
        if table is None:
            raise SystemExit(f"the warehouse has no table {args.table}")
        compact(tx, table)


def _unused(args: Arguments) -> None:
    """List directories of superseded table versions, safe to delete when no job is reading or writing."""
    for folder in _open_warehouse(args).unused_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    now = datetime.now(timezone.utc).replace(tzinfo=None)
    at_kwargs = {
        "type": datetime.fromisoformat,
        "default": now,
        "help": "UTC time; now by default",
    }
    rows_kwargs = {"type": int, "default": 50, "help": "how many rows to show"}

    add_command("queries", _queries)
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=find_queries(), metavar="name")
    query_parser.add_argument("input")
    query_parser.add_argument("--output", help="a new folder for the result as Parquet")
    add_command("run", _run, "input", "warehouse", "run_id")
    load_parser = add_command("load", _load, "input", "warehouse")
    load_parser.add_argument(
        "--format", choices=["dump", *FORMAT_OPTIONS], default="parquet"
    )
    add_command("refresh-marts", _refresh_marts, "warehouse")
    lookup_parser = add_command("lookup", _lookup, "warehouse")
    lookup_parser.add_argument("start", type=date.fromisoformat)
    lookup_parser.add_argument("end", type=date.fromisoformat)
    lookup_parser.add_argument("names", nargs="+")
    lookup_parser.add_argument("--rows", **rows_kwargs)
    add_command("sql", _sql, "warehouse", "statement").add_argument(
        "--rows", **rows_kwargs
    )
    add_pool_parser = add_command("add-pool", _add_pool, "warehouse")
    add_pool_parser.add_argument("--pool", default=VISIT_POOL.name)
    add_pool_parser.add_argument("--at", **at_kwargs)
    add_command("reset-settings", _reset_settings, "warehouse").add_argument(
        "--at", **at_kwargs
    )
    add_command("cycle", _cycle, "warehouse").add_argument("--at", **at_kwargs)
    watch_parser = add_command("watch", _watch, "folder", "warehouse")
    watch_parser.add_argument(
        "--every", help='keep running at this interval, such as "30 minutes"'
    )
    watch_parser.add_argument(
        "--archive", help="a folder to move the files of finished batches to"
    )
    add_command("export", _export, "warehouse", "folder")
    add_command("compact", _compact, "warehouse", "table")
    add_command("unused", _unused, "warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        with staging():
            args.action(args)
    except (SchemaMismatch, ConstraintViolation, SpecError, WriteConflict) as error:
        raise SystemExit(str(error)) from error
