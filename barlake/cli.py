"""The command line: ``python -m barlake <command>``."""

import argparse
import logging
import pkgutil
import time
import uuid
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barlake.functions.tickers import MARKET_INDEX
from barlake.operators import accounts, serving, tasks
from barlake.operators.analysis import make_series_transform
from barlake.operators.chunks import DEFAULT_YEARS_BACK, summarize_outcomes
from barlake.operators.targets import as_targets, create_load_request
from barlake.plans import exports, transform
from barlake.plans.backfill import Loader, NothingToResync
from barlake.plans.registry import Registry
from barlake.plans.saved_analyses import export_saved_analyses
from barlake.queries import catalog
from barlake.schemas import ANALYSIS_SAVES, DAILY, FEED_ATTEMPTS, SIGNUPS
from barlake.session import build_session
from barlake.sources.feed import LiveFeed, RecordedFeed
from barlake.sources.lake import Lake
from barlake.sources.task_log import TaskCancelled
from barlake.sources.warehouse import Warehouse
from barlake.streaming.refresh import start_lake_refresh_stream
from barlake.streaming.runner import StreamRun

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_EXPORTS = {
    "csv": exports.export_bars,
    "json": exports.export_documents,
    "features": exports.export_features,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the start of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barlake").setLevel(logging.INFO)
    try:
        result = args.command(build_session(args.local_cores), args)
    except (NothingToResync, TaskCancelled) as error:
        raise SystemExit(str(error)) from None
    if result is not None:
        result.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The commands and their arguments. A command's name and help text are those of its function."""
    parser = argparse.ArgumentParser(
        prog="barlake", description="Load, publish and query exchange price bars."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, on so many cores"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    parser.add_argument(
        "--warehouse",
        metavar="JDBC_URL",
        help="keep Gold in this database instead of the lake",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, lake: bool = True) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.strip("_").replace("_", "-"), help=command.__doc__
        )
        sub.set_defaults(command=command)
        if lake:
            sub.add_argument("lake", help="the folder of the lake")
        return sub

    def add_export(command: Command, limit: int | None) -> argparse.ArgumentParser:
        sub = add(command)
        sub.add_argument("folder")
        sub.add_argument(
            "--limit",
            type=_bar_limit,
            default=limit,
            help="each series' newest so many bars, or 'all'",
        )
        return sub

    for load in (_backfill, _download, _resync, _refresh_open, _repair):
        sub = add(load)
        if load in (_backfill, _download, _refresh_open):
            sub.add_argument("tickers", nargs="+")
        if load in (_backfill, _download, _resync):
            sub.add_argument("--years-back", type=int, default=DEFAULT_YEARS_BACK)
        sub.add_argument(
            "--as-of", type=date.fromisoformat, default=date.today(), metavar="DATE"
        )
        sub.add_argument(
            "--indexes",
            nargs="+",
            default=[MARKET_INDEX],
            help="the tickers that are indexes",
        )
        feed = sub.add_mutually_exclusive_group(required=True)
        feed.add_argument(
            "--feed-url",
            help="the live feed's address, with {market}, {board} and {ticker}",
        )
        feed.add_argument(
            "--recording", help="a Parquet table of recorded feed attempts"
        )

    add(_transform).add_argument("tickers", nargs="*", help="all if none is given")
    add(_catch_up)
    add(_leftovers)
    add(_watch).add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="look again after this pause, for ever",
    )
    add(_tasks)
    add(_cancel).add_argument("task_id", type=uuid.UUID)
    add(_tickers)

    sub = add(_latest)
    sub.add_argument("ticker")
    sub.add_argument("--interval", default=DAILY)
    sub.add_argument("--limit", type=int, default=20)

    add_export(_export, serving.DEFAULT_LIMIT).add_argument(
        "--format", choices=_EXPORTS, default="csv"
    )

    sub = add_export(_analyse, None)
    sub.add_argument(
        "function",
        help="a function of a Spark DataFrame of bars, as package.module:name",
    )
    sub.add_argument(
        "--pandas-adds",
        metavar="COLUMNS",
        help="it takes one pandas series and adds 'gap double'",
    )

    add(_register).add_argument("signups", help="a Parquet table of signups")
    add(_save).add_argument("saves", help="a Parquet table of save requests")
    add(_saved).add_argument("username")

    sub = add_export(_run_saved, None)
    sub.add_argument("--username", help="only this owner's analyses")
    sub.add_argument("--name", help="only the analyses of this name")

    sub = add(_query, lake=False)
    sub.add_argument("name", choices=sorted(catalog()), metavar="name")
    sub.add_argument("snapshot", help="a folder of <table>.parquet")
    sub.add_argument("--output", help="write the result as Parquet to this new folder")
    return parser


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetch the tickers' missing history and publish them."""
    return summarize_outcomes(
        _create_loader(spark, args).backfill(args.tickers, args.years_back).outcomes
    )


def _download(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetch the tickers' missing history without publishing it."""
    request = create_load_request(spark, args.tickers, args.years_back)
    return summarize_outcomes(_create_loader(spark, args).download(request).outcomes)


def _resync(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill every ticker that has raw files."""
    return summarize_outcomes(
        _create_loader(spark, args).resync(args.years_back).outcomes
    )


def _refresh_open(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetch the running month and year again."""
    return summarize_outcomes(
        _create_loader(spark, args)
        .refresh_open_chunks(create_load_request(spark, args.tickers))
        .outcomes
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetch the chunks again whose file is unreadable."""
    return summarize_outcomes(_create_loader(spark, args).repair().outcomes)


def _transform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild Silver and Gold from the raw files."""
    transform.transform(_create_lake(spark, args), args.tickers)


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Republish the tickers for which Gold lags behind Silver."""
    return transform.catch_up(_create_lake(spark, args)).table


def _leftovers(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the paths that earlier jobs left and that no table needs any more."""
    registry = Registry(spark, args.lake)
    for store in (_create_lake(spark, args), registry.owners, registry.analyses):
        for path in store.recover():
            print(path)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take in new raw files as a stream."""
    while True:
        start_lake_refresh_stream(
            _create_lake(spark, args), StreamRun(f"{args.lake}/checkpoints/watch")
        ).awaitTermination()
        if args.every is None:
            return
        time.sleep(args.every)


def _tasks(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the load tasks, waiting ones first."""
    records = tasks.current_records(_create_lake(spark, args).tasks.patches())
    return tasks.queue_view(records).drop("shown").orderBy("queue_no")


def _cancel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stop a running load before its next wave or stage."""
    _create_lake(spark, args).tasks.cancel(str(args.task_id))


def _tickers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the published tickers and their intervals."""
    return serving.published_intervals(_create_lake(spark, args).gold.read()).orderBy(
        "ticker"
    )


def _latest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the newest published bars of one series."""
    gold = _create_lake(spark, args).gold.read(as_targets(spark, [args.ticker]))
    return serving.latest_bars(gold, args.ticker, args.interval, args.limit)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one file per published series."""
    _EXPORTS[args.format](
        _create_lake(spark, args).gold.read(), args.folder, args.limit
    )


def _analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a function on every published series and export the frame it leaves."""
    function = pkgutil.resolve_name(args.function)
    analysis = (
        function
        if args.pandas_adds is None
        else make_series_transform(function, args.pandas_adds)
    )
    return exports.export_analysis(
        _create_lake(spark, args).gold.read(), analysis, args.folder, args.limit
    )


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add owners for a table of signups."""
    Registry(spark, args.lake).register(
        spark.read.schema(SIGNUPS).parquet(args.signups)
    )


def _save(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a table of save requests into the stored analyses."""
    Registry(spark, args.lake).save(
        spark.read.schema(ANALYSIS_SAVES).parquet(args.saves)
    )


def _saved(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List one owner's saved analyses, newest first."""
    registry = Registry(spark, args.lake)
    return accounts.list_analyses(
        registry.analyses.read(), registry.owners.read(), args.username
    ).orderBy("list_no")


def _run_saved(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run saved analyses on every published series and export the columns they add."""
    saved = (
        Registry(spark, args.lake).analyses.read()
        if args.username is None
        else _saved(spark, args)
    )
    if args.name is not None:
        saved = saved.where(saved["analysis_name"] == args.name)
        if saved.isEmpty():
            raise SystemExit(f"There is no analysis {args.name!r}")
    return export_saved_analyses(
        _create_lake(spark, args).gold.read(), saved, args.folder, args.limit
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a ready-made query on a snapshot."""
    result = catalog()[args.name](spark, args.snapshot)
    return result.write.parquet(args.output) if args.output else result


def _bar_limit(text: str) -> int | None:
    return None if text == "all" else int(text)


def _create_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake.at(
        spark, args.lake, Warehouse(spark, args.warehouse) if args.warehouse else None
    )


def _create_loader(spark: SparkSession, args: argparse.Namespace) -> Loader:
    if args.feed_url:
        feed = LiveFeed(args.feed_url)
    else:
        feed = RecordedFeed(spark.read.schema(FEED_ATTEMPTS).parquet(args.recording))
    return Loader(_create_lake(spark, args), feed, args.as_of, indexes=args.indexes)
