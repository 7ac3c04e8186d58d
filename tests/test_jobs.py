"""Tests for batch job output after reruns, failures and restarts."""

import logging
import re
from datetime import date

import pytest
from loanloom.jobs.merge import LOAN_QUARANTINE_TABLE, merge_loan_updates, refresh_mart
from loanloom.jobs.nightly import nightly_refresh, reload_in_place
from loanloom.jobs.typed_load import infer_csv_types
from loanloom.plans.datasets import TESTING_TABLE, TRAINING_TABLE
from loanloom.plans.mart import MART_TABLE
from loanloom.plans.star import FACT_TABLE
from loanloom.sources.exports import read_export
from loanloom.sources.keyed_table import compact_patches
from loanloom.sources.warehouse import Warehouse
from tests import samples
from tests.plans import executed_steps
from tests.samples import to_row_counter, make_df, loan, update

RUN_DATE = date(2025, 11, 30)


def get_input_files(warehouse, tables) -> set[str]:
    return {file for table in tables for file in warehouse.read(table).inputFiles()}


def find_scan_steps(steps, path_fragment) -> list:
    return [
        step
        for step in steps
        if step.name.startswith("Scan") and path_fragment in step.description
    ]


def test_merge_ignores_stale_updates_and_is_idempotent(spark, warehouse):
    warehouse.replace(
        FACT_TABLE,
        samples.make_facts_df(spark, [loan("L1"), loan("L1"), loan("L2"), loan("L2")]),
    )
    newer_updates = [
        update(loan("l1", loan_status=None), 1, changed=5),
        update(loan("L2"), 2, changed=None),
    ]
    older_updates = [
        update(loan("L1", loan_status="stale"), 9, changed=4),
        update(loan("L3"), 4, changed=1),
    ]
    for batch in (newer_updates, older_updates + newer_updates[1:]):
        merge_loan_updates(warehouse, make_df(spark, "loan_updates", batch))
    merged = to_row_counter(
        warehouse.read(FACT_TABLE), "loan_id", "loan_status", "update_id"
    )
    assert merged == {
        ("L1", None, 1): 1,
        ("L2", "Active", None): 2,
        ("L3", "Active", 4): 1,
    }
    assert to_row_counter(
        warehouse.read(LOAN_QUARANTINE_TABLE), "update_id", "reason"
    ) == {(2, "no_changed_at"): 1}


def test_incremental_merge_scans_batch_twice_and_skips_unversioned_facts(
    cluster_like, tmp_path
):
    warehouse = Warehouse(cluster_like, str(tmp_path / "warehouse"), publish=False)
    warehouse.replace(
        FACT_TABLE,
        samples.make_facts_df(cluster_like, [loan("L1"), loan("L2"), loan("L2")]),
    )
    null_key_update = update(loan(None), 1, changed=1)
    merge_loan_updates(
        warehouse,
        make_df(
            cluster_like,
            "loan_updates",
            [null_key_update, update(loan("L1"), 2, changed=5)],
        ),
    )
    next_updates = [
        null_key_update,
        update(loan(" "), 3, changed=1),
        update(loan("L1"), 4, changed=4),
    ]
    batch_df = read_export(
        cluster_like,
        samples.write_exports(tmp_path / "feed", loan_updates=next_updates * 2),
        "loan_updates",
    )
    with executed_steps(cluster_like) as steps:
        merge_loan_updates(warehouse, batch_df)
    assert len(
        find_scan_steps(steps, "/loan_updates.parquet")
    ) == 2 and not find_scan_steps(steps, "/fact_tables/a]")
    compact_patches(warehouse)
    merge_loan_updates(warehouse, batch_df)
    assert to_row_counter(warehouse.read(FACT_TABLE), "loan_id", "update_id") == {
        ("L1", 2): 1,
        ("L2", None): 2,
    }
    assert to_row_counter(warehouse.read(LOAN_QUARANTINE_TABLE), "update_id") == {
        (1,): 1,
        (3,): 1,
    }
