"""Tests comparing skew-resistant operators with naive equivalents when one key holds at least a third of the rows."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations, pairwise, product
from random import Random

import pytest

from loanloom.operators.calendar import accumulate_deltas
from loanloom.operators.components import connected_components
from loanloom.operators.frequent import find_heavy_hitters
from loanloom.operators.joins import bucketed_join, dimension_join, lookup_join
from loanloom.operators.near_text import find_single_edit_edges
from loanloom.operators.ordered import (
    OrderedGroups,
    first_after,
    last_before,
    sum_before,
)
from loanloom.operators.quantiles import exact_quantiles
from loanloom.operators.relational import filter_valid_key, create_small_dataframe
from loanloom.sources.warehouse import TableLayout, Warehouse
from tests.plans import executed_steps
from tests.samples import to_row_counter


@pytest.fixture(scope="module")
def skewed(cluster_like):
    key_expr = "CASE WHEN id % 10 < 6 THEN 7 WHEN id % 10 < 9 THEN NULL ELSE id % 97 END AS key"
    return cluster_like.range(0, 3000, 1, 8).selectExpr(
        key_expr, "id", "IF(id % 1300 < 40, id % 11, NULL) AS value"
    )


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    components: set[frozenset] = set()
    for edge in map(frozenset, edges):
        overlapping = {component for component in components if component & edge}
        components = components - overlapping | {edge.union(*overlapping)}
    return components


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(cluster_like, skewed, how):
    lookup_df = cluster_like.range(60).selectExpr(
        "nullif(id % 40, 0) AS key", "id AS found"
    )
    assert to_row_counter(lookup_join(skewed, lookup_df, "key", how)) == to_row_counter(
        skewed.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(cluster_like, skewed):
    joined_df = lookup_join(skewed, cluster_like.range(100).toDF("key"), "key")
    key_partitions = to_row_counter(joined_df.selectExpr("key", "spark_partition_id()"))
    assert len([partition_id for key, partition_id in key_partitions if key == 7]) > 2


def test_dimension_join_matches_standard_join_when_both_sides_are_skewed(
    cluster_like, skewed
):
    dim_df = cluster_like.range(0, 60, 1, 4).selectExpr(
        "IF(id % 3 = 0, 9, IF(id % 5 = 0, 7, id)) AS key"
    )
    assert to_row_counter(dimension_join(skewed, dim_df, "key")) == to_row_counter(
        skewed.join(dim_df, "key")
    )


def test_bucketed_join_matches_standard_join_without_shuffling_bucketed_table(
    cluster_like, skewed, tmp_path
):
    warehouse = Warehouse(cluster_like, str(tmp_path), publish=False)
    dim_df = cluster_like.range(160).selectExpr(
        "nullif(id % 80, 0) AS key", "id AS found"
    )
    warehouse.replace("tests.dimension", dim_df, TableLayout("key"))
    with executed_steps(cluster_like) as steps:
        actual = to_row_counter(
            bucketed_join(
                skewed, warehouse.read("tests.dimension", by_bucket=True), "key"
            )
        )
    assert actual == to_row_counter(skewed.join(dim_df, "key"))
    # Exclude the hot-key scan, whose rows are replicated for every salt value.
    (bucketed_scan,) = [
        step
        for step in steps
        if "/dimension/a]" in step.description and "Generate" not in step.above
    ]
    assert (
        "Bucketed: true" in bucketed_scan.description
        and "Exchange" not in bucketed_scan.above
    )


def test_bucketed_join_prunes_buckets_in_hot_key_scan(cluster_like, skewed, tmp_path):
    warehouse = Warehouse(cluster_like, str(tmp_path), publish=False)
    string_key_expr = r"'it\'s \\' || key AS key"
    fact_df = skewed.selectExpr(string_key_expr, "id")
    dim_df = cluster_like.range(80).toDF("key").selectExpr(string_key_expr)
    warehouse.replace("tests.dimension", dim_df, TableLayout("key"))
    with executed_steps(cluster_like) as steps:
        actual = to_row_counter(
            bucketed_join(
                fact_df, warehouse.read("tests.dimension", by_bucket=True), "key"
            )
        )
    assert actual == to_row_counter(fact_df.join(dim_df, "key"))
    scans = [
        step
        for step in steps
        if "/dimension/a]" in step.description and "Union" in step.above
    ]
    (hot_key_scan,) = [scan for scan in scans if "Generate" in scan.above]
    assert "SelectedBucketsCount: 1 out of 4" in hot_key_scan.description


def test_bucketed_join_matches_standard_join_when_both_sides_are_skewed(
    cluster_like, skewed
):
    dim_df = cluster_like.range(0, 60, 1, 4).selectExpr(
        "IF(id % 3 = 0, 9, IF(id % 5 = 0, 7, nullif(id, 1))) AS key"
    )
    assert to_row_counter(bucketed_join(skewed, dim_df, "key")) == to_row_counter(
        skewed.join(dim_df, "key")
    )


def test_ordered_groups_match_window_functions_when_keys_span_blocks(skewed):
    ordered_groups = OrderedGroups.of(skewed, ["key"], ["id"])
    assert len(ordered_groups.spanning_hashes) == 2
    windowed = ordered_groups.look(
        total=sum_before("value"),
        before=last_before("value"),
        after=first_after("value"),
    )
    actual_df = windowed.where("id % 3 = 0").look(earlier=sum_before("1")).rows()
    over_clause = "OVER (PARTITION BY key ORDER BY id)"
    reference_df = skewed.selectExpr(
        "*",
        f"sum(coalesce(value, 0)) {over_clause} - coalesce(value, 0)",
        f"lag(value) IGNORE NULLS {over_clause}",
        f"lead(value) IGNORE NULLS {over_clause}",
    )
    assert to_row_counter(actual_df) == to_row_counter(
        reference_df.where("id % 3 = 0").selectExpr(
            "*", f"row_number() {over_clause} - 1"
        )
    )


def test_exact_quantiles_use_nearest_rank(skewed):
    values_by_key = defaultdict(list)
    for key, _, value in skewed.where("value IS NOT NULL").orderBy("value").collect():
        values_by_key[key].append(value)
    expected = {
        key: [group[-(-k * len(group) // 4) - 1] for k in (1, 2, 3)]
        for key, group in values_by_key.items()
    }
    assert (
        dict(exact_quantiles(skewed, ["key"], "value", parts=4).collect()) == expected
    )


def test_heavy_hitter_estimates_stay_within_error_bounds_at_high_cardinality(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 60 = 1 THEN -2 WHEN id % 300 = 2 THEN -3 ELSE id END"
    heavy_hitters = {
        row.value: row
        for row in find_heavy_hitters(
            spark.range(0, 300_000, 1, 5), value_expr, share=0.01
        ).collect()
    }
    assert set(heavy_hitters) == {-1, -2}
    assert heavy_hitters[-1].estimate == pytest.approx(100_000, abs=750)
    assert heavy_hitters[-2].estimate == pytest.approx(5_000, abs=750)
    assert heavy_hitters[-1].total == 300_000


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    edges = [
        *pairwise(range(120)),
        *((500, leaf) for leaf in range(501, 600)),
        (700, 701),
        (701, 702),
        (702, 700),
    ]
    components = defaultdict(set)
    for node, label in connected_components(
        create_small_dataframe(spark, [*edges, (1, 0), (9, 9)], "a int, b int")
    ).collect():
        components[label].add(node)
    assert set(map(frozenset, components.values())) == find_connected_components(edges)


def test_single_edit_edges_yield_same_components_as_pairwise_comparison(spark):
    def is_one_edit_apart(shorter: str, longer: str) -> bool:
        matches = (
            longer[:i] + longer[i + 1 :] in (shorter, shorter[:i] + shorter[i + 1 :])
            for i in range(len(longer))
        )
        return any(matches)

    words = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("aé🙂", repeat=length)
    ]
    rng = Random(3)
    blocks = [rng.sample(words, 14) for _ in range(25)] + [
        rng.sample(words[:12], 2) for _ in range(25)
    ]
    blocks.append(
        ["x" * 900 + "y" * 900, "x" * 900 + "y" * 899, "x" * 898 + "zz" + "y" * 900]
    )
    rows = [
        (block, text, f"{block}:{text}")
        for block, members in enumerate(blocks)
        for text in members
    ]
    expected = [
        (f"{block}:{shorter}", f"{block}:{longer}")
        for block, members in enumerate(blocks)
        for shorter, longer in combinations(sorted(members, key=len), 2)
        if is_one_edit_apart(shorter, longer)
    ]
    edges = find_single_edit_edges(
        create_small_dataframe(spark, rows, "block int, text string, node string")
    ).collect()
    assert find_connected_components(edges) == find_connected_components(expected)


def test_accumulate_deltas_forward_fills_periods_between_changes(spark):
    rows = [(None, 1, 2), (None, 3, -1), (None, 3, 5), (None, 4, -6)]
    deltas_df = create_small_dataframe(spark, rows, "key int, day int, size int")
    assert to_row_counter(
        accumulate_deltas(deltas_df, "key", "day", ["size"]), "day", "size"
    ) == {(1, 2): 1, (2, 2): 1, (3, 6): 1}


def test_single_tab_key_is_valid(spark):
    keys_df = create_small_dataframe(
        spark, [(None,), ("",), ("  ",), ("\t",)], "key string"
    )
    assert to_row_counter(filter_valid_key(keys_df, "key")) == {("\t",): 1}
