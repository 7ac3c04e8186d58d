"""Helpers for inspecting the physical plans of queries executed in a block of code."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class PlanNode:
    """An operator in an executed plan. `above` holds the names of its ancestors, nearest first."""

    name: str
    description: str
    above: tuple[str, ...]

    def reaches_a_shuffle_before_a_join(self) -> bool:
        return (
            next(
                (name for name in self.above if name == "Exchange" or "Join" in name),
                None,
            )
            == "Exchange"
        )


@contextmanager
def executed_steps(spark: SparkSession) -> Iterator[list[PlanNode]]:
    """Yield a list that is populated on exit with the plan nodes of every query executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plan_nodes = []

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    first_execution_id = get_last_execution_id() + 1
    yield plan_nodes
    for execution_id in range(first_execution_id, get_last_execution_id() + 1):
        graph = status_store.planGraph(execution_id)
        nodes_by_id = {
            node.id(): (node.name(), node.desc())
            for node in _seq_to_list(graph.allNodes())
        }
        parent_ids = {
            edge.fromId(): edge.toId() for edge in _seq_to_list(graph.edges())
        }
        for node_id, (name, description) in nodes_by_id.items():
            ancestors = []
            while (node_id := parent_ids.get(node_id)) is not None:
                ancestors.append(nodes_by_id[node_id][0])
            plan_nodes.append(PlanNode(name, description, tuple(ancestors)))


def fixed_partition_counts(plan_nodes: list[PlanNode]) -> list[int]:
    """Return the partition counts of shuffles that adaptive query execution cannot coalesce."""
    matches = (
        re.search(r"(\d+)\), REPARTITION_BY_NUM", node.description)
        for node in plan_nodes
        if node.name == "Exchange"
    )
    return [int(match[1]) for match in matches if match]


def _seq_to_list(scala_seq: object) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]
