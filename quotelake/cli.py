"""Run quote lake jobs. Each command corresponds to one scheduler task."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from quotelake.lake import DEFAULT_TARGET, Lake
from quotelake.plans.batch.job import RunSummary, merge_all, merge_files, run_batch
from quotelake.plans.batch.journal import RETRY_DELAY_SECONDS, RunJournal
from quotelake.plans.bronze.screening import REJECTED_FILES
from quotelake.plans.extract.fetch import fetch_and_land
from quotelake.plans.gold.models import register_lake, run_models
from quotelake.plans.gold.questions import run_read_only_query
from quotelake.plans.gold.refresh import refresh_models
from quotelake.plans.quality.gate import HELD_QUOTES, merge_through_gate
from quotelake.plans.silver.backfill import backfill
from quotelake.plans.silver.changes import apply_changes, deciding_changes
from quotelake.plans.silver.dedupe import dedupe_history
from quotelake.plans.silver.setup import check_storage, create_silver_tables
from quotelake.plans.silver.strict import AMBIGUOUS_BATCHES, merge_strictly
from quotelake.plans.silver.upkeep import compact, find_expired_folders
from quotelake.queries import all_queries
from quotelake.schemas import COIN_CHANGE, QUOTE, to_ddl
from quotelake.session import build_session
from quotelake.sources.market_api import PAGES, PAUSE_SECONDS, HttpTransport
from quotelake.sources.raw import MICRO_BATCH_BYTES
from quotelake.streaming.ingest import follow_raw_pages

# Merge function and quarantine table for each merge mode.
_MERGE_STRATEGIES = {
    "plain": merge_all,
    "strict": merge_strictly,
    "gated": merge_through_gate,
}
_QUARANTINE_TABLES = {"strict": AMBIGUOUS_BATCHES, "gated": HELD_QUOTES}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Failures raise, so the process exits with a non-zero status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotelake").setLevel(logging.INFO)
    options.command(options)


def _check_storage(options: Namespace) -> None:
    """Smoke-test the catalog and a storage location by inserting rows and reading them back."""
    check_storage(build_session(), options.location).show()


def _setup(options: Namespace) -> None:
    """Create the silver tables and bulk-load any existing quotes."""
    lake = _open_lake(options)
    quotes = (
        lake.spark.read.schema(to_ddl(QUOTE)).parquet(options.quotes)
        if options.quotes
        else None
    )
    create_silver_tables(lake, quotes)


def _fetch(options: Namespace) -> None:
    """Fetch a batch from the source API and process it through to the gold tables."""
    transport = HttpTransport(options.url)
    pages = range(1, options.pages + 1)

    def extract(lake: Lake) -> list[str]:
        return fetch_and_land(
            lake, transport, options.run_id, options.source, options.pause, pages
        )

    _run_batch(options, extract)


def _load(options: Namespace) -> None:
    """Load existing raw files and process them through to the gold tables."""
    _run_batch(options, lambda lake: options.locations)


def _merge(options: Namespace) -> None:
    """Merge typed quotes from Parquet files into the history table."""
    merge_fn = _MERGE_STRATEGIES[options.mode]
    _report_summary(
        merge_files(_open_lake(options), options.locations, options.run_id, merge_fn),
        options,
    )


def _stream(options: Namespace) -> None:
    """Stream raw pages into the history table as they land."""
    lake = _open_lake(options)
    follow_raw_pages(
        lake, lake.bronze.watch(options.max_bytes), options.every
    ).awaitTermination()


def _build_models(options: Namespace) -> None:
    """Refresh a target's staging view and gold tables."""
    options.build_models(_open_lake(options), options.target)


def _backfill(options: Namespace) -> None:
    """Backfill a date range from the raw layer, replacing its batches."""
    lake = _open_lake(options)
    backfill(lake, lake.bronze.read(), options.first_day, options.last_day)


def _apply_changes(options: Namespace) -> None:
    """Apply a Parquet change feed to the history table."""
    lake = _open_lake(options)
    change_feed = lake.spark.read.schema(to_ddl(COIN_CHANGE)).parquet(options.feed)
    apply_changes(lake.history, deciding_changes(change_feed))


def _dedupe(options: Namespace) -> None:
    """Deduplicate the history table by coin and batch time, quarantining the removed rows."""
    dedupe_history(_open_lake(options))


def _compact(options: Namespace) -> None:
    """Compact the files that separate loads have added to each table."""
    for table in _open_lake(options).tables():
        compact(table)


def _list_expired(options: Namespace) -> None:
    """List the folders referenced only by expired table versions."""
    for table in _open_lake(options).tables():
        for folder in find_expired_folders(table, options.keep):
            print(folder)


def _versions(options: Namespace) -> None:
    """List each version of the history table with its load and changed date partitions."""
    history = _open_lake(options).history
    for number in range(1, history.version().number + 1):
        version = history.version(number)
        print(
            number,
            version.load or "-",
            *version.days_unlike(history.version(number - 1)),
        )


def _restore(options: Namespace) -> None:
    """Restore the history table to an earlier version."""
    _open_lake(options).history.restore(options.version)


def _run_sql(options: Namespace) -> None:
    """Run a read-only SQL query against the lake's tables and views."""
    lake = _open_lake(options)
    register_lake(lake)
    _write_or_show(
        run_read_only_query(lake.spark, options.text, options.schema), options
    )


def _run_query(options: Namespace) -> None:
    """Run a named query on the input tables in a folder."""
    _write_or_show(
        all_queries()[options.name](build_session(), options.data_dir), options
    )


def _list_queries(options: Namespace) -> None:
    """List the available queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _open_lake(options: Namespace) -> Lake:
    return Lake(build_session(), options.lake)


def _run_batch(options: Namespace, extract: Callable[[Lake], list[str]]) -> None:
    lake = _open_lake(options)
    journal = RunJournal(lake, options.run_id, options.retry_delay)
    stage_args = options.target, options.build_models, _MERGE_STRATEGIES[options.mode]
    _report_summary(
        run_batch(lake, journal, lambda: extract(lake), *stage_args), options
    )


def _report_summary(summary: RunSummary, options: Namespace) -> None:
    print(json.dumps(summary._asdict()))
    if summary.rejected_files:
        raise SystemExit(f"some raw files were not loaded: see {REJECTED_FILES.name}")
    if summary.held_batches:
        raise SystemExit(
            f"some batches were not merged: see {_QUARANTINE_TABLES[options.mode].name}"
        )


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_parser() -> ArgumentParser:
    lake_args, model_args, merge_args, retry_args, output_args = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    lake_args.add_argument("lake", help="the lake's root folder")
    model_args.add_argument(
        "--target", default=DEFAULT_TARGET, help="such as dev or prod"
    )
    model_args.add_argument(
        "--full-refresh",
        dest="build_models",
        action="store_const",
        const=run_models,
        default=refresh_models,
        help="rebuild the gold tables from all days, not only from the changed ones",
    )
    merge_args.add_argument(
        "--run-id", required=True, help="give the same id again to resume a run"
    )
    merge_args.add_argument(
        "--mode",
        choices=_MERGE_STRATEGIES,
        default="plain",
        help="strict holds back ambiguous batches, and gated those with too many bad quotes",
    )
    retry_args.add_argument(
        "--retry-delay", type=float, default=RETRY_DELAY_SECONDS, help="seconds"
    )
    output_args.add_argument(
        "--output", help="a new folder for the result, in place of a preview"
    )

    parser = ArgumentParser(prog="quotelake", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("check-storage", _check_storage).add_argument(
        "location", help="an empty folder"
    )
    add_command("setup", _setup, lake_args).add_argument(
        "--quotes", help="Parquet files to start from"
    )

    fetch_parser = add_command(
        "fetch", _fetch, lake_args, merge_args, retry_args, model_args
    )
    fetch_parser.add_argument("url", help="the markets endpoint")
    fetch_parser.add_argument(
        "--source", default="markets_top", help="the name of the fetched list"
    )
    fetch_parser.add_argument(
        "--pages", type=int, default=len(PAGES), help="how many make up a batch"
    )
    fetch_parser.add_argument(
        "--pause", type=float, default=PAUSE_SECONDS, help="seconds after a page"
    )

    add_command(
        "load", _load, lake_args, merge_args, retry_args, model_args
    ).add_argument("locations", nargs="+")
    add_command("merge", _merge, lake_args, merge_args).add_argument(
        "locations", nargs="+"
    )
    add_command("models", _build_models, lake_args, model_args)

    follow_parser = add_command("follow", _stream, lake_args)
    follow_parser.add_argument("--every", help="keep running, as in '1 minute'")
    follow_parser.add_argument(
        "--max-bytes", type=int, default=MICRO_BATCH_BYTES, help="per micro-batch"
    )

    backfill_parser = add_command("backfill", _backfill, lake_args)
    backfill_parser.add_argument("first_day", type=date.fromisoformat)
    backfill_parser.add_argument("last_day", type=date.fromisoformat)

    add_command("apply-changes", _apply_changes, lake_args).add_argument("feed")
    add_command("dedupe", _dedupe, lake_args)
    add_command("compact", _compact, lake_args)
    add_command("expired", _list_expired, lake_args).add_argument(
        "--keep", type=int, default=100, help="versions"
    )
    add_command("versions", _versions, lake_args)
    add_command("restore", _restore, lake_args).add_argument("version", type=int)

    sql_parser = add_command("sql", _run_sql, lake_args, output_args)
    sql_parser.add_argument("text")
    sql_parser.add_argument("--schema", help="where unqualified names are looked up")

    query_parser = add_command("query", _run_query, output_args)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    add_command("queries", _list_queries)
    return parser
