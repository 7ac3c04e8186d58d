"""End-to-end nightly pipeline, from the landing folder to all warehouse tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from loanloom.entities import ENTITIES
from loanloom.jobs.build import build_warehouse
from loanloom.jobs.load import ingest, load_delivery, staged_revision
from loanloom.operators.relational import create_small_dataframe
from loanloom.sources.csv_headers import CsvDialect
from loanloom.sources.deliveries import newest_delivery, open_delivery
from loanloom.sources.warehouse import Warehouse

# Records the load that the warehouse was last built from. Written only after that build completes.
LAST_BUILD_TABLE = "staging.last_build"

log = logging.getLogger(__name__)


def nightly_refresh(
    warehouse: Warehouse,
    landing_dir: str,
    run_date: date | None = None,
    strict: bool = False,
    dialect: CsvDialect = CsvDialect(),
) -> dict[str, DataFrame]:
    """Load the latest complete delivery in `landing_dir`, build the warehouse from it and return its tables.

    If no delivery is complete, the build falls back to previously staged data; a new warehouse gets empty tables.
    """
    delivery = newest_delivery(warehouse.spark, landing_dir, complete=True)
    if delivery.complete:
        load_delivery(warehouse, delivery, dialect)
    else:
        log.warning("there is no complete delivery in %s", landing_dir)
        if not warehouse.tables():
            ingest(warehouse, delivery, ENTITIES, dialect)
    return build_warehouse(warehouse, run_date, strict=strict)


def reload_in_place(
    warehouse: Warehouse,
    export_dir: str,
    run_date: date | None = None,
    strict: bool = False,
    dialect: CsvDialect = CsvDialect(),
) -> str:
    """Load a folder that each nightly export overwrites, and rebuild the warehouse unless it is up to date.

    Returns `rebuilt`, `unchanged` if the warehouse was already built from the same files, or `failed` if any of the
    three entity folders has no files, which leaves all tables unchanged. The next run retries an interrupted build.
    """
    delivery = open_delivery(warehouse.spark, export_dir)
    load_delivery(warehouse, delivery, dialect)
    if not delivery.complete:
        return "failed"
    revision = staged_revision(warehouse)
    if warehouse.label(LAST_BUILD_TABLE) == revision:
        return "unchanged"
    build_warehouse(warehouse, run_date, strict=strict)
    build_record = create_small_dataframe(
        warehouse.spark, [(delivery.name, revision)], "load_id string, revision string"
    )
    warehouse.replace(LAST_BUILD_TABLE, build_record, label=revision)
    return "rebuilt"
