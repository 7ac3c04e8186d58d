"""Rebuild the warehouse whenever the load log shows that a load has completed for all three staging tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanloom.entities import ENTITIES
from loanloom.functions.expressions import aliased_columns
from loanloom.jobs.build import build_warehouse
from loanloom.jobs.load import stream_load_log
from loanloom.operators.lineage import checkpoint
from loanloom.plans.mart import MART_TABLE
from loanloom.sources.warehouse import Warehouse
from loanloom.streaming.runtime import start_stream

SERVED_LOADS_TABLE = "live.served_loads"


def refresh_on_load(
    warehouse: Warehouse,
    load_log: DataFrame | None = None,
    run_date: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Watch the warehouse's load log, rebuild as loads complete, and record processed loads in `SERVED_LOADS_TABLE`.

    To watch an external loader instead, pass `load_log`: a stream of `load_id`, `table_name`, `status` and `event_at`.

    Loads that complete in the same micro-batch share one rebuild. A load is recorded only after its rebuild, so an
    interrupted rebuild is retried on restart. Late events for a processed load can correct its `ready_at` but do not
    trigger a rebuild.
    """
    completed_loads = find_completed_loads(
        stream_load_log(warehouse) if load_log is None else load_log
    )
    join_keys = _load_key_columns(completed_loads)
    warehouse.create(
        SERVED_LOADS_TABLE, completed_loads.selectExpr("*", "0L AS mart_rows").schema
    )

    def process_loads(batch_df: DataFrame, batch_id: int) -> None:
        processed_loads = warehouse.read(SERVED_LOADS_TABLE)
        batch_loads = checkpoint(
            batch_df.join(processed_loads.drop("ready_at"), join_keys, "left")
        )
        if not batch_loads.where("mart_rows IS NULL").isEmpty():
            batch_loads = batch_loads.fillna(
                {"mart_rows": build_warehouse(warehouse, run_date)[MART_TABLE].count()}
            )
        warehouse.replace(
            SERVED_LOADS_TABLE,
            processed_loads.join(batch_loads, join_keys, "left_anti").unionByName(
                batch_loads
            ),
        )

    return start_stream(
        completed_loads,
        warehouse,
        "refresh_on_load",
        process_loads,
        every,
        mode="update",
    )


def find_completed_loads(load_log: DataFrame) -> DataFrame:
    """Return the loads in which every table has completed. `ready_at` is the latest of the tables' first completions."""
    first_completed_at = {
        entity.name: f"min(event_at) FILTER (WHERE table_name = '{entity.name}')"
        for entity in ENTITIES
    }
    return (
        load_log.where("status = 'completed'")
        .groupBy(*_load_key_columns(load_log))
        .agg(*aliased_columns(**first_completed_at))
        .dropna()
        .selectExpr(
            *_load_key_columns(load_log),
            f"greatest({', '.join(first_completed_at)}) AS ready_at",
        )
    )


def _load_key_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a load. The warehouse's own log gives each reload of a folder a new `revision`."""
    return [name for name in ("load_id", "revision") if name in df.columns]
