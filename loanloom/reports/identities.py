"""Entity resolution for borrowers registered under multiple customer ids, which understates their exposure."""

from pyspark.sql import DataFrame

from loanloom.functions.expressions import aliased_columns, total
from loanloom.operators.components import connected_components
from loanloom.operators.joins import lookup_join
from loanloom.operators.lineage import materialize
from loanloom.operators.near_text import find_single_edit_edges


def duplicate_borrower_groups(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the ids of duplicate customers, each with its group's minimum id, size and total outstanding balance.

    Two ids are linked if they have the same birth date and their lowercased names are within edit distance 1.
    Each group is a connected component of these links.
    """
    members = connected_components(
        link_duplicate_customers(customers)
    ).withColumnRenamed("node", "customer_id")
    open_loans = lookup_join(
        facts.where("outstanding_balance > 0"), members, "customer_id", "left_semi"
    )
    balances = open_loans.groupBy("customer_id").agg(
        *aliased_columns(owed="sum(outstanding_balance)")
    )
    measures = {
        "group_id": "min(customer_id)",
        "group_size": "count(*)",
        "group_exposure": total("owed"),
    }
    groups = materialize(
        members.join(balances, "customer_id", "left")
        .groupBy("component")
        .agg(*aliased_columns(**measures))
    )
    return lookup_join(members, groups, "component").select("customer_id", *measures)


def link_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) between customer ids. Exact matches link to their minimum id, which represents them."""
    candidates = materialize(
        customers.where("dob IS NOT NULL AND customer_name != ''").selectExpr(
            "customer_id", "dob AS block", "lower(customer_name) AS text"
        )
    )
    names = candidates.groupBy("block", "text").agg(
        *aliased_columns(node="min(customer_id)", greatest_id="max(customer_id)")
    )
    exact_matches = lookup_join(
        candidates, names.where("node < greatest_id"), ["block", "text"]
    )
    return exact_matches.selectExpr("node AS a", "customer_id AS b").union(
        find_single_edit_edges(names)
    )
