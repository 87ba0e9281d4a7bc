"""Command-line interface. Run with ``python -m feedlake <command> ...`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import dataclasses
import datetime
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from feedlake.audits.profile import preview_table
from feedlake.audits.report import audit_feed
from feedlake.plans.chains import feed_to_silver, run_daily
from feedlake.plans.checked_load import load_strict, load_with_quarantine
from feedlake.plans.export import export_tables
from feedlake.plans.purge import purge_former_customers
from feedlake.plans.raw_load import load_raw
from feedlake.plans.silver import build_silver
from feedlake.plans.typed_load import load_resumable, load_typed
from feedlake.schemas import BANK_TABLES, LOANS, SILVER_INPUTS, get_table_spec
from feedlake.session import get_session
from feedlake.sources.bronze import BronzeStore
from feedlake.sources.feeds import read_feed
from feedlake.sources.stores import (
    CatalogStore,
    ConnectorStore,
    FolderStore,
    SwapStore,
    TableStore,
    seed_tables,
)
from feedlake.streaming.jobs import ingest_feed

_STORE_CLASSES = {"catalog": CatalogStore, "connector": ConnectorStore}
_QUERY_PACKAGES = (
    "plans",
    "operators",
    "audits",
    "history",
    "reports",
    "models",
    "streaming",
)
_FEED_HELP = "a feed file, or a folder of them"
_FOLDER_HELP = "a folder of tables"
_STORE_HELP = _FOLDER_HELP + ", catalog:<namespace>, or connector:<table name with {}>"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its report, if any, as a single line of JSON."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("feedlake").setLevel(logging.INFO)
    report = options.run(get_session(dict(options.conf)), options)
    if report is not None:
        print(json.dumps(report, default=dataclasses.asdict))


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"feedlake.{name}.queries") for name in _QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _load_typed(spark: SparkSession, options: argparse.Namespace) -> object:
    """Overwrite the declared tables with the rows of a feed."""
    tables = [get_table_spec(section) for section in options.section] or BANK_TABLES
    store = _create_store(spark, options.target, options)
    with read_feed(spark, options.feed, options.feed_date) as feed:
        if options.progress:
            return load_resumable(spark, feed, store, options.progress, tables)
        if options.on_error == "refuse-file":
            return load_strict(spark, feed, store, tables)
        if options.on_error == "quarantine":
            return load_with_quarantine(spark, feed, store, tables)
        return load_typed(spark, feed, store, tables, on_error=options.on_error)


def _load_raw(spark: SparkSession, options: argparse.Namespace) -> object:
    """Append every section of a feed to a bronze table named after it."""
    store = _create_store(spark, options.target, options, BronzeStore)
    with read_feed(spark, options.feed, options.feed_date) as feed:
        return load_raw(spark, feed, store, load_id=options.load_id)


def _silver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the silver table from stored transactions, accounts and customers."""
    source, target = (
        _create_store(spark, location, options)
        for location in (options.source, options.target)
    )
    build_silver(spark, source, target)


def _feed_to_silver(spark: SparkSession, options: argparse.Namespace) -> object:
    """Build separate typed tables and a silver table for each delivery in a feed."""
    store = FolderStore(spark, options.target, **_storage(options))
    with read_feed(spark, options.feed, options.feed_date) as feed:
        return feed_to_silver(spark, feed, store)


def _daily(spark: SparkSession, options: argparse.Namespace) -> object:
    """Merge a feed into the stored tables and refresh the silver table."""
    store = SwapStore(spark, options.target, **_storage(options))
    if options.start_from:
        table_names = [table.name for table in SILVER_INPUTS]
        seed_tables(
            _create_store(spark, options.start_from, options), store, table_names
        )
    with read_feed(spark, options.feed, options.feed_date) as feed:
        return run_daily(spark, feed, store)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append feed files to the bronze tables as they arrive, each exactly once."""
    store = BronzeStore(spark, options.target, **_storage(options))
    ingest_feed(spark, options.inbox, store, options.checkpoint, options.every)


def _audit(spark: SparkSession, options: argparse.Namespace) -> object:
    """Audit a feed without loading it, write the results and count the findings."""
    with read_feed(spark, options.feed, options.feed_date) as feed:
        return audit_feed(spark, feed, _create_store(spark, options.target, options))


def _preview(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the row count and five untruncated rows of each named table."""
    for name, df in (
        _create_store(spark, options.source, options).read_all(options.table).items()
    ):
        print(f"{name}: {df.count()} rows")
        preview_table(df).show(truncate=False)


def _export(spark: SparkSession, options: argparse.Namespace) -> object:
    """Export the stored tables as feed files."""
    source = _create_store(spark, options.source, options)
    return export_tables(spark, source, options.location, options.quarantine)


def _purge(spark: SparkSession, options: argparse.Namespace) -> object:
    """Delete former customers from the stored tables and the silver table."""
    store = SwapStore(spark, options.target, **_storage(options))
    loans_df = _create_store(spark, options.loans, options).read(LOANS.name)
    return purge_former_customers(store, loans_df, options.closed_before)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact stored tables by merging in their change batches."""
    for name in options.table:
        SwapStore(spark, options.target, **_storage(options)).compact(name)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query on a data directory and show or write its result."""
    result_df = discover_queries()[options.name](spark, options.data)
    if options.target:
        _create_store(spark, options.target, options).overwrite(result_df, options.name)
    else:
        result_df.show()


def _create_store(
    spark: SparkSession,
    location: str,
    options: argparse.Namespace,
    store_class: type[TableStore] = FolderStore,
) -> TableStore:
    prefix, _, rest = location.partition(":")
    if rest and prefix in _STORE_CLASSES:
        store_class = _STORE_CLASSES[prefix]
        location = rest
    return store_class(spark, location, **_storage(options))


def _storage(options: argparse.Namespace) -> dict[str, object]:
    return {"format": options.format, "options": dict(options.option)}


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "feedlake", description="Multi-table bank feeds on Spark."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_command(
        name: str, handler: Callable, **positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument, help_text in positional.items():
            subparser.add_argument(argument, help=help_text)
        subparser.add_argument(
            "--format", default="parquet", help="the tables' Spark data source"
        )
        setting_kwargs = {
            "action": "append",
            "default": [],
            "type": _setting,
            "metavar": "NAME=VALUE",
        }
        subparser.add_argument(
            "--option", **setting_kwargs, help="an option for that data source"
        )
        subparser.add_argument("--conf", **setting_kwargs, help="a Spark setting")
        if "feed" in positional:
            help_text = "the date of all files (default: the date in each file's path)"
            subparser.add_argument(
                "--feed-date", type=datetime.date.fromisoformat, help=help_text
            )
        return subparser

    typed = add_command("load-typed", _load_typed, feed=_FEED_HELP, target=_STORE_HELP)
    sections = [table.section for table in BANK_TABLES]
    typed.add_argument(
        "--section", action="append", default=[], choices=sections, help="only this"
    )
    mode = typed.add_mutually_exclusive_group()
    mode.add_argument(
        "--progress", help="a folder that records finished tables, for a restart"
    )
    mode.add_argument(
        "--on-error",
        choices=["null", "fail", "refuse-file", "quarantine"],
        default="null",
        help="what an unreadable value leads to",
    )

    raw = add_command("load-raw", _load_raw, feed=_FEED_HELP, target=_STORE_HELP)
    raw.add_argument(
        "--load-id", help="a name under which a repeated load adds nothing"
    )
    add_command("silver", _silver, source=_STORE_HELP, target=_STORE_HELP)
    add_command("feed-to-silver", _feed_to_silver, feed=_FEED_HELP, target=_FOLDER_HELP)
    daily = add_command("daily", _daily, feed=_FEED_HELP, target=_FOLDER_HELP)
    daily.add_argument(
        "--start-from", help="typed tables to copy where the target lacks them"
    )
    ingest = add_command(
        "ingest",
        _ingest,
        inbox="the folder in which files arrive",
        target=_FOLDER_HELP,
        checkpoint="a folder that records the files done",
    )
    ingest.add_argument(
        "--every", help="keep looking at this interval, such as '5 minutes'"
    )
    add_command("audit", _audit, feed=_FEED_HELP, target=_STORE_HELP)
    preview = add_command("preview", _preview, source=_STORE_HELP)
    compact = add_command("compact", _compact, target=_FOLDER_HELP)
    for subparser in (preview, compact):
        subparser.add_argument("table", nargs="+", help="the tables' names")
    add_command(
        "export",
        _export,
        source=_STORE_HELP,
        location="the folder to overwrite with feed files",
        quarantine="the folder to overwrite with rows that a feed cannot carry",
    )
    purge = add_command(
        "purge", _purge, target=_FOLDER_HELP, loans="the store with the loans table"
    )
    help_text = "customers go if all their accounts were closed before this day"
    purge.add_argument(
        "closed_before", type=datetime.date.fromisoformat, help=help_text
    )

    query = add_command("query", _query)
    queries = discover_queries()
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__}" for name, query_fn in queries.items()
    )
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of those listed below"
    )
    query.add_argument("data", help="the data folder")
    query.add_argument("--target", help=_STORE_HELP)
    return parser
