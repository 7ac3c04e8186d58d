from types import SimpleNamespace

import pytest

from loanloom.operators.lineage import get_checkpoint_dir
from loanloom.sources.keyed_table import KeyedTable, append_new, compact_patches
from loanloom.sources.warehouse import (
    TableLayout,
    MissingTableError,
    Warehouse,
    resolve_schema_name,
)
from tests.plans import executed_steps
from tests.samples import to_row_counter, stop_before

TABLE = "tests.numbers"


def numbers(spark, *ids, value=0):
    return spark.range(1).selectExpr(
        f"explode(array({', '.join(map(str, ids))})) AS id", f"{value} AS value"
    )


def set_value(table: KeyedTable, *ids: int, value: int) -> None:
    updates_df = numbers(table.warehouse.spark, *ids, value=value)
    table.replace_keys(updates_df, updates_df)


@pytest.fixture
def table(spark, warehouse):
    warehouse.replace(TABLE, numbers(spark, *range(4)), TableLayout("id"))
    return KeyedTable(warehouse, TABLE, "id")


def test_schema_name_is_trimmed_unprefixed_and_falls_back_to_default():
    assert [
        resolve_schema_name(custom, "public") for custom in (" risk ", None, " ")
    ] == ["risk", "public", "public"]
    with pytest.raises(ValueError):
        resolve_schema_name("../elsewhere", "public")


def test_tables_are_visible_to_sql_and_new_warehouse_instance(spark, tmp_path):
    root = str(tmp_path / "it's here")
    writer = Warehouse(spark, root, schemas={"tests": " renamed "})
    writer.replace_partitions(TABLE, numbers(spark, 1, 2), "id")
    writer.replace_partitions(TABLE, numbers(spark, 2, 3, value=9), "id")
    reader = Warehouse(spark, root, schemas={"tests": "renamed"})
    expected = {(1, 0): 1, (2, 9): 1, (3, 9): 1}
    assert (
        to_row_counter(spark.table("renamed.numbers"), "id", "value")
        == to_row_counter(reader.read(TABLE), "id", "value")
        == expected
    )
    assert reader.tables() == [TABLE]


def test_failed_replace_leaves_table_unchanged(spark, warehouse):
    failing_df = spark.range(2).selectExpr("IF(id = 1, raise_error('lost'), id) AS id")
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(TABLE, failing_df)
    with pytest.raises(MissingTableError):
        warehouse.read(TABLE)
    warehouse.replace(TABLE, numbers(spark, 1))
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(TABLE, failing_df)
    assert to_row_counter(warehouse.read(TABLE)) == {(1, 0): 1}


def test_table_can_be_replaced_from_itself_repeatedly(spark, warehouse):
    warehouse.replace(TABLE, numbers(spark, 1))
    for _ in range(3):
        warehouse.replace(
            TABLE, warehouse.read(TABLE).selectExpr("id", "value + 1 AS value")
        )
    assert to_row_counter(warehouse.read(TABLE)) == {(1, 3): 1}


def test_scratch_warehouse_is_created_under_checkpoint_dir(spark):
    assert get_checkpoint_dir(spark).endswith(
        spark.conf.get("spark.checkpoint.dir", "").removeprefix("file://").rstrip("/")
    )
    assert Warehouse.scratch(spark).root.startswith(get_checkpoint_dir(spark))


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_small_update_preserves_base_files_and_is_visible_to_sql(
    spark, warehouse, table
):
    base_files = set(table.read().inputFiles())
    set_value(table, 1, 2, 99, value=5)
    table.replace_keys(numbers(spark, 2, 3), numbers(spark, 2, 2, value=6))
    warehouse.register(TABLE)
    expected = {(0, 0): 1, (1, 5): 1, (2, 6): 2, (99, 5): 1}
    assert (
        to_row_counter(table.read()) == to_row_counter(spark.table(TABLE)) == expected
    )
    assert base_files < set(table.read().inputFiles())
    compact_patches(warehouse)
    warehouse.register(TABLE)
    assert (
        to_row_counter(spark.read.parquet(*table.read().inputFiles()))
        == to_row_counter(spark.table(TABLE))
        == expected
    )


def test_large_changed_key_set_of_wide_table_is_not_broadcast(spark, warehouse):
    wide_df = spark.range(300_000).selectExpr(
        "'L' || id AS id", *(f"'' AS note_{i}" for i in range(20))
    )
    warehouse.replace(TABLE, wide_df, TableLayout("id"))
    table = KeyedTable(warehouse, TABLE, "id")
    replacement_df = wide_df.where("id = 'L0'")
    changed_keys = warehouse.read(TABLE).where("id != 'L1'")
    for _ in range(2):
        table.replace_keys(changed_keys, replacement_df)
    with executed_steps(spark) as plan_nodes:
        assert to_row_counter(table.read(), "id") == {("L0",): 1, ("L1",): 1}
        assert to_row_counter(table.rows_of(changed_keys), "id") == {("L0",): 1}
    assert not [node for node in plan_nodes if "Broadcast" in node.name]


def test_bucket_count_scales_with_partitioned_table_size(
    spark, warehouse, table, monkeypatch
):
    layout = TableLayout("id", ["value"])
    assert warehouse.prepare(TABLE, table.read(), layout).buckets == 1
    monkeypatch.setattr("loanloom.sources.warehouse._BUCKET_BYTES", 100)
    assert warehouse.prepare(TABLE, table.read(), layout).buckets == 3


def test_replace_partition_preserves_column_order_and_is_visible_to_sql(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), schemas={"tests": "parted"})
    for partition in (1, 2, 1):
        warehouse.replace_partition(
            TABLE,
            numbers(spark, partition, value=partition + warehouse.exists(TABLE)),
            "id",
            partition,
        )
        assert to_row_counter(spark.table("parted.numbers")) == to_row_counter(
            warehouse.read(TABLE)
        )
    assert to_row_counter(warehouse.read(TABLE)) == {(1, 2): 1, (2, 3): 1}


@pytest.mark.parametrize(
    "layout", [TableLayout(partition_by=["id"]), TableLayout("value", ["id"])]
)
def test_replace_leaves_no_stale_partitions(cluster_like, tmp_path, layout):
    warehouse = Warehouse(cluster_like, str(tmp_path), publish=False)
    for version in range(3):
        stored_df = warehouse.replace(TABLE, numbers(cluster_like, version), layout)
    assert to_row_counter(stored_df) == {(2, 0): 1}


def test_multi_table_replace_commits_nothing_if_one_write_fails(
    spark, warehouse, table
):
    failing_df = spark.range(1).selectExpr("string(raise_error('lost')) AS id")
    with pytest.raises(Exception, match="lost"):
        warehouse.replace_together(
            {TABLE: numbers(spark, 9), "tests.other": failing_df}
        )
    assert table.read().count() == 4


def test_interrupted_upsert_has_no_effect(warehouse, table):
    set_value(table, 1, value=5)
    with stop_before(warehouse, "commit", TABLE):
        set_value(table, 2, value=6)
    assert dict(table.read().collect()) == {0: 0, 1: 5, 2: 0, 3: 0}
    set_value(table, 3, value=7)
    assert dict(table.read().collect()) == {0: 0, 1: 5, 2: 0, 3: 7}


def test_interrupted_compaction_preserves_data_and_rebuild_drops_patches(
    spark, warehouse, table
):
    set_value(table, 1, value=5)
    with stop_before(warehouse, "commit", TABLE):
        compact_patches(warehouse)
    assert dict(table.read().collect()) == {0: 0, 1: 5, 2: 0, 3: 0}
    for _ in range(2):
        warehouse.replace(TABLE, numbers(spark, 7))
        assert to_row_counter(table.read()) == {(7, 0): 1}


def test_managed_table_with_same_name_is_not_overwritten(spark, tmp_path):
    numbers(spark, 1).write.saveAsTable("default.somebody_elses")
    Warehouse(spark, str(tmp_path)).replace("default.somebody_elses", numbers(spark, 2))
    assert to_row_counter(spark.table("default.somebody_elses")) == {(1, 0): 1}


def test_append_new_deduplicates_rows(spark, warehouse):
    for ids in ((1, 1, 2), (2, 3)):
        append_new(warehouse, TABLE, numbers(spark, *ids), "id")
    assert to_row_counter(warehouse.read(TABLE), "id") == {(1,): 1, (2,): 1, (3,): 1}
