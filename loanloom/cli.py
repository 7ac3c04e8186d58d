"""Command-line interface for use from any scheduler: `python -m loanloom --warehouse FOLDER COMMAND ...`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from loanloom.catalogue import REPORTS, run_report
from loanloom.entities import ENTITIES
from loanloom.history import customers, positions
from loanloom.jobs import build, database_load, load, merge, nightly, typed_load
from loanloom.payments import ledger, settlement
from loanloom.plans.mart import MART_TABLE
from loanloom.plans.star import CUSTOMER_TABLE, FACT_TABLE, LOCATION_TABLE
from loanloom.quality.deliveries import compare_latest_deliveries
from loanloom.quality.files import csv_file_audit
from loanloom.session import build_session
from loanloom.sources.csv_headers import CsvDialect
from loanloom.sources.database import BATCH_SIZE, Database
from loanloom.sources.deliveries import open_delivery
from loanloom.sources.keyed_table import compact_patches
from loanloom.sources.warehouse import Warehouse
from loanloom.streaming import (
    activity,
    alerts,
    enrichment,
    loan_files,
    portfolio,
    refresh,
)
from loanloom.streaming.runtime import LOAN_FEED_SCHEMA, read_feed

Options = argparse.Namespace
Command = Callable[[Warehouse, Options], DataFrame | None]

_MAX_DISPLAY_ROWS = 50
_LAYER_TABLES = {
    "staging": [entity.staging_table for entity in ENTITIES],
    **build.LAYERS,
}

_ARGUMENTS = {
    "delivery": {
        "help": "folder of one delivery, holding fact_db, customer and location"
    },
    "landing": {"help": "folder that holds the deliveries"},
    "loan_feed": {"help": "Parquet file or folder of loan updates"},
    "customer_feed": {"help": "Parquet file or folder of customer updates"},
    "extracts": {"help": "Parquet file or folder of month-end loan extracts"},
    "ledger": {"help": "Parquet file or folder of the payment ledger"},
    "name": {
        "choices": list(REPORTS),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "Spark SQL"},
    "--run-date": {"type": date.fromisoformat, "help": "YYYY-MM-DD; today by default"},
    "--layers": {
        "nargs": "+",
        "choices": list(build.LAYERS),
        "default": list(build.LAYERS),
        "help": "all by default",
    },
    "--layer": {
        "choices": list(_LAYER_TABLES),
        "default": "staging",
        "help": "staging by default",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a value that cannot be cast, instead of making it null",
    },
    "--delimiter": {"default": ",", "help": "the character between CSV fields"},
    "--single-line": {
        "action": "store_true",
        "help": "no CSV field holds a line break",
    },
    "--date-format": {
        "help": "the form of dates that are not YYYY-MM-DD, such as dd/MM/yyyy"
    },
    "--batch-size": {
        "type": int,
        "default": BATCH_SIZE,
        "help": "rows sent to the database at a time",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "when the built facts were exported, with all earlier updates",
    },
    "--every": {
        "help": "keep running and look for input at this interval, such as '1 minute'"
    },
}
_CSV_OPTIONS = ("--delimiter", "--single-line", "--date-format")


def _get_csv_dialect(options: Options) -> CsvDialect:
    return CsvDialect(options.delimiter, not options.single_line, options.date_format)


def _load(warehouse: Warehouse, options: Options) -> DataFrame:
    """Replace the staging tables from one delivery."""
    log_entries = load.load_staging(
        warehouse, options.delivery, _get_csv_dialect(options)
    )
    if missing := [
        entry.table_name for entry in log_entries.where("files = 0").collect()
    ]:
        raise SystemExit(
            f"nothing was loaded: the delivery has no files for {', '.join(missing)}"
        )
    return log_entries


def _build(warehouse: Warehouse, options: Options) -> DataFrame:
    """Build the star schema and the marts from the staging tables."""
    return build.table_totals(
        build.build_warehouse(
            warehouse, options.run_date, options.layers, options.strict
        )
    )


def _nightly(warehouse: Warehouse, options: Options) -> DataFrame:
    """Load the latest complete delivery and rebuild the warehouse from it."""
    tables = nightly.nightly_refresh(
        warehouse,
        options.landing,
        options.run_date,
        options.strict,
        _get_csv_dialect(options),
    )
    return build.table_totals(tables)


def _reload(warehouse: Warehouse, options: Options) -> None:
    """Load a folder that each export overwrites in place, and rebuild if its files have changed."""
    status = nightly.reload_in_place(
        warehouse,
        options.delivery,
        options.run_date,
        options.strict,
        _get_csv_dialect(options),
    )
    if status == "failed":
        raise SystemExit("nothing was loaded: one of the three folders has no files")
    print(status)


def _audit_files(warehouse: Warehouse, options: Options) -> DataFrame:
    """Report how the loader parses each file in the landing folder."""
    return csv_file_audit(warehouse.spark, options.landing, _get_csv_dialect(options))


def _compare_deliveries(warehouse: Warehouse, options: Options) -> DataFrame:
    """Count the ids added, removed and changed in the latest complete delivery."""
    return compare_latest_deliveries(
        warehouse.spark, options.landing, _get_csv_dialect(options)
    )


def _infer_types(warehouse: Warehouse, options: Options) -> DataFrame:
    """Stage a delivery with inferred column types, alongside the regular staging tables."""
    return typed_load.infer_csv_types(
        warehouse,
        open_delivery(warehouse.spark, options.delivery),
        _get_csv_dialect(options),
    )


def _copy_to_database(warehouse: Warehouse, options: Options) -> DataFrame:
    """Copy one layer's tables to the database configured by spark.loanloom.database.url."""
    database = Database.from_settings(warehouse.spark)
    layer_tables = _LAYER_TABLES[options.layer]
    tables = {table.partition(".")[2]: warehouse.read(table) for table in layer_tables}
    schema = warehouse.catalog_name(layer_tables[0]).partition(".")[0]
    return database_load.load_database(
        warehouse.spark, tables, database, schema, options.batch_size
    )


def _refresh_database(warehouse: Warehouse, options: Options) -> None:
    """Load one delivery into the database configured by spark.loanloom.database.url and build all tables there."""
    if not database_load.refresh_database(
        warehouse.spark,
        options.delivery,
        None,
        options.run_date,
        _get_csv_dialect(options),
    ):
        raise SystemExit("nothing was loaded: one of the three folders has no files")


def _merge(warehouse: Warehouse, options: Options) -> DataFrame:
    """Merge a batch of loan and customer updates into the star schema, the loan mart and the model datasets."""
    loan_feed, customer_feed = map(
        warehouse.spark.read.parquet, (options.loan_feed, options.customer_feed)
    )
    return build.table_totals(
        {
            MART_TABLE: merge.refresh_mart(
                warehouse, loan_feed, customer_feed, options.run_date
            )
        }
    )


def _compact(warehouse: Warehouse, options: Options) -> None:
    """Compact the tables patched by merges to speed up reads."""
    compact_patches(warehouse)


def _load_payments(warehouse: Warehouse, options: Options) -> None:
    """Replace the payment facts from the ledger."""
    ledger.store_payments(warehouse, warehouse.spark.read.parquet(options.ledger))


def _allocate_payments(warehouse: Warehouse, options: Options) -> DataFrame:
    """Allocate the stored payments to the installments of the loans in the extracts."""
    extracts = warehouse.spark.read.parquet(options.extracts)
    return settlement.installment_settlement(
        extracts, warehouse.read(ledger.PAYMENTS_TABLE)
    )


def _load_extracts(warehouse: Warehouse, options: Options) -> None:
    """Add month-end extracts to the history of loan positions."""
    positions.store_positions(warehouse, warehouse.spark.read.parquet(options.extracts))


def _merge_customer_history(warehouse: Warehouse, options: Options) -> None:
    """Merge a batch of customer updates into the SCD Type 2 customer dimension."""
    customers.initialize_history(warehouse, warehouse.read(CUSTOMER_TABLE))
    customers.merge_into_history(
        warehouse, warehouse.spark.read.parquet(options.customer_feed)
    )


def _watch_loads(warehouse: Warehouse, options: Options) -> None:
    """Build the warehouse whenever its load log shows a new completed load."""
    refresh.refresh_on_load(
        warehouse, run_date=options.run_date, every=options.every
    ).awaitTermination()


def _watch_files(warehouse: Warehouse, options: Options) -> None:
    """Append loan files to the table of all deliveries as they land."""
    loan_files.ingest_loan_files(
        warehouse, options.landing, _get_csv_dialect(options), options.every
    ).awaitTermination()


def _watch_feed(warehouse: Warehouse, options: Options) -> None:
    """Stream the loan feed to maintain enriched updates, daily activity, portfolio at risk and default alerts."""
    feed = read_feed(warehouse.spark, options.loan_feed, LOAN_FEED_SCHEMA)
    facts, borrowers, branches = map(
        warehouse.read, (FACT_TABLE, CUSTOMER_TABLE, LOCATION_TABLE)
    )
    facts_version = str(warehouse.info(FACT_TABLE).version)
    active_queries = [
        enrichment.enrich_loan_updates(
            warehouse, feed, borrowers, branches, options.every
        ),
        activity.count_daily_activity(warehouse, feed, options.every),
        portfolio.track_portfolio_at_risk(
            warehouse, feed, facts, options.every, facts_version, options.since
        ),
        alerts.alert_on_default_transitions(warehouse, feed, facts, options.every),
    ]
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(timeout=1)
        ]


def _report(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run a check, report or model on the stored tables."""
    return run_report(warehouse, options.name, options.run_date)


def _sql(warehouse: Warehouse, options: Options) -> DataFrame:
    """Query the stored tables and the cleaning views src_loans, src_customer and src_location."""
    warehouse.register_all()
    build.create_cleaning_views(warehouse)
    return warehouse.spark.sql(options.statement)


_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "load": (_load, ["delivery", *_CSV_OPTIONS]),
    "build": (_build, ["--run-date", "--layers", "--strict"]),
    "nightly": (_nightly, ["landing", "--run-date", "--strict", *_CSV_OPTIONS]),
    "reload": (_reload, ["delivery", "--run-date", "--strict", *_CSV_OPTIONS]),
    "audit-files": (_audit_files, ["landing", *_CSV_OPTIONS]),
    "compare-deliveries": (_compare_deliveries, ["landing", *_CSV_OPTIONS]),
    "infer-types": (_infer_types, ["delivery", *_CSV_OPTIONS]),
    "copy-to-database": (_copy_to_database, ["--layer", "--batch-size"]),
    "refresh-database": (_refresh_database, ["delivery", "--run-date", *_CSV_OPTIONS]),
    "merge": (_merge, ["loan_feed", "customer_feed", "--run-date"]),
    "fold": (_compact, []),
    "load-payments": (_load_payments, ["ledger"]),
    "settle": (_allocate_payments, ["extracts"]),
    "load-extracts": (_load_extracts, ["extracts"]),
    "track-customers": (_merge_customer_history, ["customer_feed"]),
    "watch-loads": (_watch_loads, ["--run-date", "--every"]),
    "watch-files": (_watch_files, ["landing", "--every", *_CSV_OPTIONS]),
    "watch-feed": (_watch_feed, ["loan_feed", "--every", "--since"]),
    "report": (_report, ["name", "--run-date"]),
    "sql": (_sql, ["statement"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanloom", description="A loan-portfolio warehouse on Apache Spark."
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    parser.add_argument(
        "--schema",
        action="append",
        default=[],
        metavar="USUAL=OTHER",
        help="rename a schema",
    )
    parser.add_argument(
        "--output", help="write the command's result as Parquet into this new folder"
    )
    commands = parser.add_subparsers(title="commands", required=True)
    for name, (command, arguments) in _COMMANDS.items():
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("loanloom").setLevel(logging.INFO)
    schemas = {
        default: override
        for default, _, override in (pair.partition("=") for pair in options.schema)
    }
    result = options.command(
        Warehouse(build_session(), options.warehouse, schemas), options
    )
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
