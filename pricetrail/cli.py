"""Command-line interface. Run with `python -m pricetrail COMMAND` or through spark-submit."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pricetrail.catalog import discover_queries
from pricetrail.plans.history import loading
from pricetrail.plans.offers.snapshot import SnapshotSettings, run_offer_snapshot
from pricetrail.plans.quotes.report import run_stock_report
from pricetrail.schemas import HISTORY_TABLE, STAGING_TABLE
from pricetrail.session import build_session
from pricetrail.settings import QuoteSite
from pricetrail.sources.database import Connection
from pricetrail.sources.offer_store import OfferStore
from pricetrail.sources.publications import PublishedDataset

_SHARED_OPTIONS = {
    "--data": {"help": "folder with the input tables"},
    "--output": {"help": "folder for this job's results"},
    "--store": {"help": "folder of the history and staging tables"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "time of the run, such as 2021-09-22T08:00; repeat it when restarting",
    },
}


def _list(args: argparse.Namespace) -> None:
    """Show the named queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    """Run a named query and publish its rows."""
    df = discover_queries()[args.name](build_session(), args.data)
    dataset = PublishedDataset(df.sparkSession, args.output, dict(df.dtypes))
    dataset.publish(df)
    print(dataset.folder)


def _write_stock_report(args: argparse.Namespace) -> None:
    """Write quotes and trailing averages for each requested ticker."""
    site = QuoteSite(args.base_url, args.max_pages)
    outputs = run_stock_report(
        build_session(),
        args.data,
        args.output,
        site,
        args.strict,
        args.full_warmup,
        args.format,
    )
    print(outputs.quotes.folder)


def _write_offer_snapshot(args: argparse.Namespace) -> None:
    """Write one typed row for each offer that a saved search lists."""
    settings = SnapshotSettings(compat=args.compat)
    snapshot = run_offer_snapshot(
        build_session(), args.data, args.output, args.run_time, settings
    )
    print(*snapshot.offers.folders())


def _scrape_to_history(args: argparse.Namespace) -> None:
    """Take a snapshot of the offers and load it into price history."""
    target = args.store or Connection.from_environment()
    if not target:
        raise SystemExit(
            "give --store, or set PRICETRAIL_DB_URL to load into a database"
        )
    settings = SnapshotSettings(compat=args.compat)
    loading.run_scrape_to_history(
        build_session(), args.data, target, args.output, args.run_time, settings
    ).raise_on_failure()


def _create_tables(args: argparse.Namespace) -> None:
    """Create the history and staging tables if they are absent."""
    loading.create_offer_tables(build_session(), args.store, args.replace)


def _replay_failed_loads(args: argparse.Namespace) -> None:
    """Replay failed loads into price history from their saved runs."""
    connection = Connection.from_environment() if args.to_database else None
    if args.to_database and not connection:
        raise SystemExit("set PRICETRAIL_DB_URL to load into a database")
    store = OfferStore(build_session(), args.store)
    for label in loading.load_rescued(store, args.rescue, connection):
        print(f"loaded {label}")


def _reprocess_quarantined(args: argparse.Namespace) -> None:
    """Null out or truncate invalid values in a load's quarantined offers, then load them."""
    print(
        f"loaded {loading.load_mended(OfferStore(build_session(), args.store), args.label)}"
    )


def _register_tables(args: argparse.Namespace) -> None:
    """Register the store's tables in the Spark catalog as offers and offers_tmp."""
    OfferStore(build_session(), args.store).register(args.database)


def _compact_history(args: argparse.Namespace) -> None:
    """Compact the history table's files and list the expired directories."""
    history = OfferStore(build_session(), args.store).history
    history.pack()
    print(*history.expired_folders(), sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricetrail")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *required: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required:
            subparser.add_argument(option, required=True, **_SHARED_OPTIONS[option])
        return subparser

    add_command("list", _list)
    query = add_command("query", _run_query, "--data", "--output")
    query.add_argument("name", choices=discover_queries(), metavar="NAME")

    report = add_command("stock-report", _write_stock_report, "--data", "--output")
    report.add_argument("--base-url", default=QuoteSite.base_url)
    report.add_argument("--max-pages", type=int, default=QuoteSite.max_pages)
    report.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    report.add_argument(
        "--strict", action="store_true", help="stop on an invalid start date"
    )
    report.add_argument(
        "--full-warmup", action="store_true", help="warm up over 12 months"
    )

    snapshot = add_command(
        "offer-snapshot", _write_offer_snapshot, "--data", "--output", "--run-time"
    )
    scrape = add_command(
        "scrape-to-history", _scrape_to_history, "--data", "--output", "--run-time"
    )
    scrape.add_argument("--store", **_SHARED_OPTIONS["--store"])
    for job in (snapshot, scrape):
        job.add_argument(
            "--compat", action="store_true", help="use the legacy parsing rules"
        )

    create = add_command("create-tables", _create_tables, "--store")
    create.add_argument(
        "--replace", nargs="+", default=(), choices=(HISTORY_TABLE, STAGING_TABLE)
    )
    replay = add_command("load-rescued", _replay_failed_loads, "--store")
    replay.add_argument(
        "--rescue", required=True, help="folder that holds the dated folders"
    )
    replay.add_argument(
        "--to-database",
        action="store_true",
        help="load into PRICETRAIL_DB_URL; the store then takes only the unfit offers",
    )
    reprocess = add_command("load-mended", _reprocess_quarantined, "--store")
    reprocess.add_argument(
        "label", metavar="LOAD_LABEL", help="the load whose unfit offers to mend"
    )
    register = add_command("register-tables", _register_tables, "--store")
    register.add_argument(
        "--database", default="default", help="database in Spark's catalog"
    )
    add_command("pack-history", _compact_history, "--store")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(args)
