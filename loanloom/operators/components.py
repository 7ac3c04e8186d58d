"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame

from loanloom.functions.expressions import aliased_columns
from loanloom.operators.joins import lookup_join
from loanloom.operators.lineage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given `edges` between nodes `a` and `b`, return one row per connected `node` with its `component` label.

    Each iteration contracts every node into the lowest-hash node in its neighborhood, using a new seed. This shrinks
    the graph by a constant factor regardless of topology, so even a long chain takes only O(log n) iterations.
    The label is one of the component's nodes. Self-loops are ignored.
    """
    edges = materialize(_deduplicate_edges(edges))
    contractions: list[DataFrame] = []
    while not edges.isEmpty():
        node_mapping = materialize(_contract_nodes(edges, seed=len(contractions)))
        edges = materialize(
            _deduplicate_edges(
                _relabel(_relabel(edges, "a", node_mapping), "b", node_mapping)
            )
        )
        contractions.append(node_mapping)
    if not contractions:
        return edges.toDF("node", "component")
    # Propagate labels from the smallest graph back to the largest, so each iteration's nodes are processed only once.
    labels = contractions.pop()
    while contractions:
        labels = materialize(_relabel(contractions.pop(), "component", labels))
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_nodes(edges: DataFrame, seed: int) -> DataFrame:
    sort_key_a, sort_key_b = (
        f"named_struct('draw', xxhash64({seed}, {endpoint}), 'node', {endpoint})"
        for endpoint in "ab"
    )
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"least({sort_key_a}, {sort_key_b}) AS first",
        )
        .groupBy("node")
        .agg(*aliased_columns(component="min(first).node"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabeled nodes unchanged."""
    labeled_df = lookup_join(
        df, labels.selectExpr(f"node AS {column}", "component AS label"), column, "left"
    )
    other_columns = (name for name in df.columns if name != column)
    return labeled_df.selectExpr(
        *other_columns, f"coalesce(label, {column}) AS {column}"
    )
