"""Load, merge, stream, check and query a sales warehouse."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starmill.jobs import catalog, exports, lineage, loads, publish, snapshot, trusted
from starmill.jobs.steps import LoadFailed
from starmill.plans.layers import Layers, open_layers
from starmill.quality.report import ChecksFailed, quality_report, require_passed
from starmill.reports import MERGES, REPORTS, STREAMS
from starmill.session import build_session
from starmill.sources.delivery import open_delivery
from starmill.storage.dataset import MissingSegmentError
from starmill.storage.warehouse import LAYERS, WarehouseNotLoadedError, Warehouse
from starmill.streaming.runner import StreamJob

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]

EXPORTERS = {"csv": exports.export_csv, "parquet": exports.export_parquet}

# Parsers for report parameter values, keyed by type annotation.
PARAMETER_PARSERS = {int: int, int | None: int, date: date.fromisoformat}

WAREHOUSE_HELP = "root folder of the warehouse"
EXTRACTS_HELP = "folder of typed Parquet extracts"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 for a failed load or check, or a missing warehouse or segment."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, function in {**REPORTS, **MERGES, **STREAMS}.items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return 0
    if options.command == "report":
        try:
            options.parameters = _parse_report_parameters(options.name, options.set)
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmill").setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except (
        LoadFailed,
        WarehouseNotLoadedError,
        ChecksFailed,
        MissingSegmentError,
    ) as error:
        logger.error("%s", error)
        return 1
    return 0


def _load(spark: SparkSession, options: Namespace) -> None:
    """Fully refresh the bronze layer if a source is given, then refresh the silver layer and publish the views."""
    warehouse = _open_warehouse(spark, options)
    if options.delivery:
        loads.refresh_bronze(
            warehouse, open_delivery(spark, options.delivery), options.run_time
        ).raise_on_failure()
    elif options.extracts:
        loads.import_extracts(
            warehouse, options.extracts, options.run_time
        ).raise_on_failure()
    if not options.bronze_only:
        loads.refresh_silver(
            warehouse, warehouse.layers(options.run_time)
        ).raise_on_failure()
        publish.publish_views(warehouse)


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Apply a CRM delta to the warehouse."""
    MERGES[options.name](
        spark, options.extracts, _open_warehouse(spark, options), options.run_time
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Start or resume a streaming job."""
    job = StreamJob(spark, options.folder, options.files_per_batch, options.interval)
    _show_or_export(STREAMS[options.name](spark, options.source, job), options)


def _snapshot(spark: SparkSession, options: Namespace) -> None:
    """Materialize the dimensions and the sales fact as tables alongside their views."""
    snapshot.refresh_star_snapshots(_open_loaded_warehouse(spark, options))


def _check(spark: SparkSession, options: Namespace) -> None:
    """Run the data quality checks and fail if any required check finds violations."""
    report_df = quality_report(spark, _resolve_layers(spark, options))
    _show_or_export(report_df, options)
    require_passed(report_df, options.layers, options.tolerate)


def _publish_trusted(spark: SparkSession, options: Namespace) -> None:
    """Quarantine invalid silver order lines and publish the rest; fail if the failure rate exceeds the limit."""
    warehouse = _open_loaded_warehouse(spark, options)
    previous_version = trusted.trusted_sales(warehouse).current()
    lines_df = trusted.publish_trusted_sales(
        spark, warehouse.layers(options.run_time), warehouse, options.limit
    )
    _show_or_export(lines_df.groupBy("status", "reasons").count(), options)
    if trusted.trusted_sales(warehouse).current() == previous_version:
        raise ChecksFailed(
            "Too many lines fail a check, so the trusted sales were not replaced"
        )


def _lineage(spark: SparkSession, options: Namespace) -> None:
    """Trace bronze rows to their source files and lines."""
    _show_or_export(
        lineage.build_row_lineage(_open_loaded_warehouse(spark, options)).filter(
            options.where
        ),
        options,
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Show or export a table, check, profile or report."""
    _show_or_export(
        REPORTS[options.name](
            spark, _resolve_layers(spark, options), **options.parameters
        ),
        options,
    )


def _catalog(spark: SparkSession, options: Namespace) -> None:
    """List the warehouse's tables and views, or the columns of a given table or view."""
    warehouse = _open_loaded_warehouse(spark, options)
    catalog.attach_warehouse(warehouse)
    listing_df = (
        catalog.list_columns(warehouse, options.table)
        if options.table
        else catalog.list_tables(warehouse)
    )
    _show_or_export(listing_df, options)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run Spark SQL over the warehouse's tables and views."""
    catalog.attach_warehouse(_open_loaded_warehouse(spark, options))
    _show_or_export(spark.sql(options.query), options)


def _list_superseded(spark: SparkSession, options: Namespace) -> None:
    """Print the warehouse, streaming job or export folders that are no longer referenced by any table."""
    if options.warehouse:
        folders = _open_warehouse(spark, options).superseded()
    elif options.job:
        folders = StreamJob(spark, options.job).superseded()
    else:
        folders = exports.superseded_exports(spark, options.export)
    for folder in folders:
        print(folder)


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.prefix)


def _open_loaded_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    warehouse = _open_warehouse(spark, options)
    warehouse.require_loaded()
    return warehouse


def _resolve_layers(spark: SparkSession, options: Namespace) -> Layers:
    if options.warehouse:
        return _open_loaded_warehouse(spark, options).layers(options.run_time)
    return open_layers(spark, options.extracts, options.run_time)


def _show_or_export(df: DataFrame, options: Namespace) -> None:
    if options.output:
        print(EXPORTERS[options.format](df, options.output))
    else:
        df.show(options.rows, truncate=False)


def _parse_report_parameters(
    report_name: str, assignments: Sequence[str]
) -> dict[str, int | date]:
    """Parse NAME=VALUE strings into typed values for the report's parameters after `spark` and `source`."""
    declared_params = dict(
        list(inspect.signature(REPORTS[report_name]).parameters.items())[2:]
    )
    parameters = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in declared_params:
            raise ValueError(
                f"{report_name} has no parameter {name}; it has: {', '.join(declared_params) or 'none'}"
            )
        parameters[name] = PARAMETER_PARSERS[declared_params[name].annotation](
            raw_value
        )
    return parameters


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "list", help="List the names that report, merge and stream accept."
    )

    def add_command(
        name: str, handler: Command, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    load_parser = add_command("load", _load, _add_warehouse_options)
    load_parser.add_argument(
        "--bronze-only", action="store_true", help="stop after the raw layer"
    )
    source_group = load_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--delivery", help="folder of delivered comma-separated files"
    )
    source_group.add_argument("--extracts", help=EXTRACTS_HELP)

    merge_parser = add_command("merge", _merge, _add_warehouse_options)
    merge_parser.add_argument("name", choices=MERGES)
    merge_parser.add_argument("--extracts", required=True, help=EXTRACTS_HELP)

    stream_parser = add_command("stream", _stream, _add_output_options)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--extracts",
        "--delivery",
        dest="source",
        required=True,
        help="folder in which files arrive",
    )
    stream_parser.add_argument(
        "--folder", required=True, help="folder of the job's progress and tables"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )
    stream_parser.add_argument(
        "--interval", help='keep running at this pace, such as "1 minute"'
    )

    add_command("snapshot", _snapshot, _add_warehouse_options)

    check_parser = add_command(
        "check", _check, _add_source_options, _add_output_options
    )
    check_parser.add_argument(
        "--layers",
        nargs="+",
        choices=LAYERS,
        default=LAYERS,
        help="layers whose checks must pass",
    )
    check_parser.add_argument(
        "--tolerate",
        nargs="+",
        default=[],
        metavar="CHECK",
        help="checks that may fail",
    )

    trust_parser = add_command(
        "trust", _publish_trusted, _add_warehouse_options, _add_output_options
    )
    trust_parser.add_argument(
        "--limit",
        type=float,
        default=trusted.DEFAULT_MAX_FAILURE_RATE,
        help="largest share of failing lines",
    )

    lineage_parser = add_command(
        "lineage", _lineage, _add_warehouse_options, _add_output_options
    )
    lineage_parser.add_argument(
        "--where", default="true", help="SQL condition on the rows to show"
    )

    report_parser = add_command(
        "report", _report, _add_source_options, _add_output_options
    )
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help="see the list command"
    )
    report_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the report",
    )

    add_command(
        "catalog", _catalog, _add_warehouse_options, _add_output_options
    ).add_argument("table", nargs="?")
    add_command("sql", _sql, _add_warehouse_options, _add_output_options).add_argument(
        "query"
    )

    target_group = add_command(
        "superseded", _list_superseded, _add_run_options
    ).add_mutually_exclusive_group(required=True)
    target_group.add_argument("--warehouse", help=WAREHOUSE_HELP)
    target_group.add_argument("--job", help="folder of a streaming job")
    target_group.add_argument("--export", help="folder of an export")
    return parser


def _add_warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help=WAREHOUSE_HELP)
    _add_run_options(parser)


def _add_source_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--warehouse", help=WAREHOUSE_HELP)
    source_group.add_argument("--extracts", help=EXTRACTS_HELP)
    _add_run_options(parser)


def _add_run_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--prefix", default="", help="prefix of the warehouse's catalog namespaces"
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="default: now",
    )


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=40, help="rows to show")
    parser.add_argument(
        "--output", help="folder to export all rows to, instead of showing some"
    )
    parser.add_argument(
        "--format", choices=EXPORTERS, default="csv", help="format of the export"
    )
