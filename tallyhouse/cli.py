"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.jobs import curation, incremental, layers, raw, uploads
from tallyhouse.period import DEFAULT_PERIOD, ReportingPeriod
from tallyhouse.plans import deliveries
from tallyhouse.plans.star import Grain
from tallyhouse.queries.catalog import named_queries
from tallyhouse.session import build_session
from tallyhouse.sources.dataset import read_feeds, stream_feed, write_dataset
from tallyhouse.sources.feeds import (
    DELIVERY_COLUMNS,
    FEEDS,
    FOUNDING_DISTRIBUTORS,
    SALES,
    STOCK,
    FeedError,
)
from tallyhouse.sources.landing import MAX_WHOLE_FILE_BYTES, LandingZone, stream_folder
from tallyhouse.sources.warehouse import TableError, Warehouse
from tallyhouse.streaming.landing import ingest_deliveries
from tallyhouse.streaming.sales import distinct_daily_sales, weekly_marketing
from tallyhouse.streaming.stock import current_stock, sold_out_alerts

log = logging.getLogger("tallyhouse")

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

# Errors with self-explanatory messages, logged without a traceback.
KNOWN_ERRORS = (FeedError, TableError)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _parse_args(argv)
    if args.run is None:
        for name, query in named_queries().items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (*KNOWN_ERRORS, layers.StageFailed) as error:
        is_known_error = isinstance(error, KNOWN_ERRORS) or isinstance(
            error.__cause__, KNOWN_ERRORS
        )
        log.error("%s", error, exc_info=not is_known_error)
        return 1
    return 0


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the raw tables, the star and the marts from the landed files."""
    warehouse = _create_warehouse(spark, args)
    layers.rebuild_all(
        _create_landing_zone(spark, args), warehouse, args.period, Grain(args.grain)
    )
    _show_totals(warehouse, layers.ALL_TABLES)


def _raw(spark: SparkSession, args: Namespace) -> None:
    """Reload raw tables from all deliveries, accepting short records."""
    zone = _create_landing_zone(spark, args)
    warehouse = _create_warehouse(spark, args)
    feeds = [FEEDS_BY_NAME[name] for name in args.feeds]
    if args.infer_schema:
        raw.refresh_raw_inferred(zone, warehouse, feeds)
    else:
        metadata_cols = list(DELIVERY_COLUMNS) if args.with_delivery else []
        raw.refresh_raw(zone, warehouse, feeds, metadata_cols)
    _show_totals(warehouse, [feed.table for feed in feeds])


def _strict(spark: SparkSession, args: Namespace) -> None:
    """Reload one raw table from the named distributors' files, refusing short records too."""
    warehouse = _create_warehouse(spark, args)
    feed = FEEDS_BY_NAME[args.feed]
    load = raw.load_strictly_inferred if args.infer_schema else raw.load_strict
    load(_create_landing_zone(spark, args), warehouse, feed, args.distributors)
    _show_totals(warehouse, [feed.table])


def _star(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the dimensions and facts from the stored raw tables."""
    warehouse = _create_warehouse(spark, args)
    layers.build_star(warehouse, *raw.read_raw_tables(warehouse), Grain(args.grain))
    _show_totals(warehouse, layers.STAR_TABLES)


def _marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the marts from the stored star."""
    warehouse = _create_warehouse(spark, args)
    layers.build_marts(warehouse, args.period)
    _show_totals(warehouse, layers.MART_TABLES)


def _uploads(spark: SparkSession, args: Namespace) -> None:
    """Reload one raw table from all uploads, setting bad records aside instead of failing."""
    warehouse = _create_warehouse(spark, args)
    feed = FEEDS_BY_NAME[args.feed]
    load = uploads.load_by_header if args.by_header else uploads.load_with_quarantine
    load(_create_landing_zone(spark, args), warehouse, feed)
    _show_totals(warehouse, [feed.table, uploads.quarantine_table(feed)])


def _append(spark: SparkSession, args: Namespace) -> None:
    """Append the files that no earlier append has loaded to one raw table."""
    warehouse = _create_warehouse(spark, args)
    feed = FEEDS_BY_NAME[args.feed]
    incremental.append_new_files(_create_landing_zone(spark, args), warehouse, feed)
    _show_totals(warehouse, [feed.table, incremental.ledger_table(feed)])


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Append all feeds' new files and bring the marts up to date, counting every sale once."""
    warehouse = _create_warehouse(spark, args)
    incremental.catch_up(_create_landing_zone(spark, args), warehouse, args.period)
    _show_totals(warehouse, layers.MART_TABLES)


def _skipped(spark: SparkSession, args: Namespace) -> None:
    """List the landed files that the full load or the strict loads leave out, and why."""
    _write_or_show(deliveries.skipped_files(_create_landing_zone(spark, args)), args)


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Split the stored raw sales into a clean table and a quarantine with reasons."""
    warehouse = _create_warehouse(spark, args)
    curation.build_clean_sales(warehouse, *raw.read_raw_tables(warehouse))


def _businesses(spark: SparkSession, args: Namespace) -> None:
    """Consolidate the stored customer codes into one record per business."""
    warehouse = _create_warehouse(spark, args)
    master, sales, _ = raw.read_raw_tables(warehouse)
    curation.build_business_master(warehouse, master, sales, args.period)
    _show_totals(warehouse, [curation.BUSINESSES, curation.BUSINESS_CODES])


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Append one feed's files to its raw table as they land, until stopped."""
    files = stream_folder(spark, args.landing)
    _run_stream(
        ingest_deliveries(
            files, _create_warehouse(spark, args), FEEDS_BY_NAME[args.feed]
        ),
        args,
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the rows landed since a time into the stored customers, stock or marketing mart."""
    warehouse = _create_warehouse(spark, args)
    master, sales, stock = read_feeds(spark, args.data)
    is_new = col("landed_at") >= timestamp_ntz_literal(args.since)
    if args.table == "customers":
        incremental.merge_customers(warehouse, master.where(is_new))
    elif args.table == "stock":
        incremental.merge_stock(warehouse, stock.where(is_new))
    else:
        incremental.refresh_marketing(
            warehouse,
            master,
            sales,
            stock,
            sales.where(is_new),
            args.period,
            Grain(args.grain),
        )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table up to date with the files added to a data folder, until stopped."""
    warehouse = _create_warehouse(spark, args)
    master, _, static_stock = read_feeds(spark, args.data)
    sales, stock = (stream_feed(spark, args.data, feed) for feed in (SALES, STOCK))
    if args.table == "weekly-sales":
        writer = weekly_marketing(sales, warehouse, master, static_stock, args.period)
    elif args.table == "daily-sales":
        writer = distinct_daily_sales(sales, warehouse)
    elif args.table == "stock":
        writer = current_stock(stock, warehouse)
    else:
        writer = sold_out_alerts(sales, stock, warehouse)
    _run_stream(writer, args)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Make a data folder for the named queries from the landed files."""
    write_dataset(_create_landing_zone(spark, args), args.data)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder."""
    _write_or_show(named_queries()[args.name](spark, args.data), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=80)


def _create_landing_zone(spark: SparkSession, args: Namespace) -> LandingZone:
    if args.archive:
        return LandingZone.from_archive(spark, args.archive)
    return LandingZone.from_folder(spark, args.landing, args.whole_file_bytes)


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, catalog=not args.no_catalog)


def _get_reporting_period(args: Namespace) -> ReportingPeriod:
    if args.days is None and args.weeks is None:
        return DEFAULT_PERIOD
    days = args.days or (DEFAULT_PERIOD.first_day, DEFAULT_PERIOD.last_day)
    return ReportingPeriod(*days, *(args.weeks or ()))


def _run_stream(writer: DataStreamWriter, args: Namespace) -> None:
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    writer.trigger(**trigger).start().awaitTermination()


def _show_totals(warehouse: Warehouse, tables: Sequence[str]) -> None:
    layers.control_totals(warehouse, tables).show(truncate=False)


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "days" in args:
        try:
            args.period = _get_reporting_period(args)
        except ValueError as error:
            parser.error(str(error))
    return args


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tallyhouse", description="Sales, stock and debt analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *arg_builders: Callable
    ) -> ArgumentParser:
        options = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        options.set_defaults(run=handler)
        for add_args in arg_builders:
            add_args(options)
        return options

    add_command(
        "rebuild",
        _rebuild,
        _add_source_args,
        _add_target_args,
        _add_period_args,
        _add_grain_args,
    )

    options = add_command("raw", _raw, _add_source_args, _add_target_args)
    options.add_argument(
        "--feeds", nargs="+", choices=FEEDS_BY_NAME, default=list(FEEDS_BY_NAME)
    )
    schema_group = options.add_mutually_exclusive_group()
    schema_group.add_argument(
        "--infer-schema", action="store_true", help="detect names and types"
    )
    schema_group.add_argument(
        "--with-delivery", action="store_true", help="add sender and landed_at"
    )

    options = add_command(
        "strict", _strict, _add_feed_args, _add_source_args, _add_target_args
    )
    options.add_argument(
        "--distributors", nargs="+", type=int, default=FOUNDING_DISTRIBUTORS
    )
    options.add_argument(
        "--infer-schema", action="store_true", help="detect names and types"
    )

    add_command("star", _star, _add_target_args, _add_grain_args)
    add_command("marts", _marts, _add_target_args, _add_period_args)

    options = add_command(
        "uploads", _uploads, _add_feed_args, _add_source_args, _add_target_args
    )
    options.add_argument(
        "--by-header", action="store_true", help="match columns by name"
    )

    add_command("append", _append, _add_feed_args, _add_source_args, _add_target_args)
    add_command(
        "catch-up", _catch_up, _add_source_args, _add_target_args, _add_period_args
    )
    add_command("skipped", _skipped, _add_source_args, _add_output_args)
    add_command("clean", _clean, _add_target_args)
    add_command("businesses", _businesses, _add_target_args, _add_period_args)

    options = add_command(
        "watch", _watch, _add_feed_args, _add_target_args, _add_trigger_args
    )
    options.add_argument(
        "--landing", required=True, help="root folder of the landing zone"
    )

    add_command("export", _export, _add_source_args, _add_data_args)

    options = add_command(
        "merge",
        _merge,
        _add_data_args,
        _add_target_args,
        _add_period_args,
        _add_grain_args,
    )
    options.add_argument("table", choices=["customers", "stock", "marketing"])
    options.add_argument(
        "--since", required=True, type=datetime.fromisoformat, help="UTC time"
    )

    options = add_command(
        "stream",
        _stream,
        _add_data_args,
        _add_target_args,
        _add_period_args,
        _add_trigger_args,
    )
    options.add_argument(
        "table", choices=["weekly-sales", "daily-sales", "stock", "alerts"]
    )

    options = add_command("query", _query, _add_data_args, _add_output_args)
    options.add_argument("name", choices=named_queries(), metavar="NAME")

    subparsers.add_parser("list", help="List the named queries.").set_defaults(run=None)
    return parser


def _add_feed_args(options: ArgumentParser) -> None:
    options.add_argument("feed", choices=FEEDS_BY_NAME)


def _add_source_args(options: ArgumentParser) -> None:
    source_group = options.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--landing", help="root folder of the landing zone")
    source_group.add_argument("--archive", help="Parquet archive of the landing zone")
    options.add_argument(
        "--whole-file-bytes",
        type=int,
        default=MAX_WHOLE_FILE_BYTES,
        help="larger files are read in blocks by many tasks",
    )


def _add_data_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--data", required=True, help="data folder with the delivered rows"
    )


def _add_output_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--output", help="new Parquet folder for the result; else a preview"
    )


def _add_target_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    options.add_argument(
        "--no-catalog", action="store_true", help="create no databases or views"
    )


def _add_period_args(options: ArgumentParser) -> None:
    range_kwargs = {"nargs": 2, "metavar": ("FIRST", "LAST")}
    options.add_argument(
        "--days", type=date.fromisoformat, help="reporting period", **range_kwargs
    )
    options.add_argument(
        "--weeks",
        type=int,
        help="its ISO weeks that weekly tables show",
        **range_kwargs,
    )


def _add_grain_args(options: ArgumentParser) -> None:
    options.add_argument(
        "--grain",
        choices=[grain.value for grain in Grain],
        default=Grain.ROW.value,
        help="row keeps every master row; key keeps one per code, so nothing is multiplied",
    )


def _add_trigger_args(options: ArgumentParser) -> None:
    options.add_argument("--every", default="1 minute", help="time between two looks")
    options.add_argument(
        "--once", action="store_true", help="take what is there and stop"
    )
