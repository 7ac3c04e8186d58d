"""Skew-resistant window functions: running totals and previous/next values within groups of any size.

A standard window sends all rows of a key to one task. This module instead range-partitions rows by (key, order) into
blocks of roughly equal size. Windows are evaluated within each block, and the few keys that span blocks get their
cross-block values from a summary with at most two rows per block.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from loanloom.functions.expressions import aliased_columns
from loanloom.operators.lineage import checkpoint
from loanloom.operators.relational import union_by_name

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class OrderedWindowFunction:
    """A window function over the preceding or following rows with the same key.

    Attributes:
        value: the input SQL expression.
        window: template for the window expression that evaluates `{value}` over the window spec `{order}`.
        summary: template for the aggregate that summarises a whole block.
        merge: template that combines the result from the row's own block (`{near}`) and from other blocks (`{far}`).
    """

    value: str
    window: str
    summary: str
    merge: str = "coalesce({near}, {far})"


def sum_before(value_expr: str) -> OrderedWindowFunction:
    """Build a window function for the sum of `value_expr` over the preceding rows, or 0 if there are none."""
    window = f"sum({{value}}) OVER ({{order}} {_PRECEDING_ROWS_FRAME})"
    return OrderedWindowFunction(
        value_expr,
        window,
        "sum({value})",
        merge="coalesce({near}, 0) + coalesce({far}, 0)",
    )


def last_before(value_expr: str) -> OrderedWindowFunction:
    """Build a window function for the previous non-null value of `value_expr`."""
    window = f"last({{value}}) IGNORE NULLS OVER ({{order}} {_PRECEDING_ROWS_FRAME})"
    return OrderedWindowFunction(
        value_expr,
        window,
        "max_by({value}, {position}) FILTER (WHERE ({value}) IS NOT NULL)",
    )


def first_after(value_expr: str) -> OrderedWindowFunction:
    """Build a window function for the next non-null value of `value_expr`."""
    window = "lead({value}) IGNORE NULLS OVER ({order})"
    return OrderedWindowFunction(
        value_expr,
        window,
        "min_by({value}, {position}) FILTER (WHERE ({value}) IS NOT NULL)",
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, ascending with nulls first. Create with `OrderedGroups.of`."""

    blocked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    spanning_hashes: Sequence[int]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition `df` into blocks. `order` must be unique within each key; null is treated as a regular key."""
        # Range boundaries are sampled, so checkpoint to ensure that all downstream steps use the same blocks.
        partitioned_df = checkpoint(
            df.repartitionByRange(*keys, *order).selectExpr(
                "*", "spark_partition_id() AS _block"
            )
        )
        key_expr = _struct_expr(keys)
        bounds = partitioned_df.groupBy("_block").agg(
            *aliased_columns(
                low=f"xxhash64(min({key_expr}))", high=f"xxhash64(max({key_expr}))"
            )
        )
        blocks_per_key = Counter(
            key_hash
            for block in bounds.collect()
            for key_hash in {block.low, block.high}
        )
        return cls(
            partitioned_df,
            keys,
            order,
            [
                key_hash
                for key_hash, num_blocks in blocks_per_key.items()
                if num_blocks > 1
            ],
        )

    def look(self, **window_functions: OrderedWindowFunction) -> "OrderedGroups":
        """Add one column per window function, named after its keyword argument."""
        block_window = f"PARTITION BY {', '.join(self.keys)}, _block ORDER BY {', '.join(self.order)}"
        block_exprs = {
            name: func.window.format(value=func.value, order=block_window)
            for name, func in window_functions.items()
        }
        df = self.blocked.select("*", *aliased_columns(**block_exprs))
        if self.spanning_hashes:
            df = df.selectExpr("*", f"{_struct_expr(self.keys)} AS _key")
            df = df.join(
                broadcast(self._from_other_blocks(window_functions)),
                ["_key", "_block"],
                "left",
            )
            merged_exprs = {
                name: func.merge.format(near=name, far=f"_far_{name}")
                for name, func in window_functions.items()
            }
        else:
            merged_exprs = {
                name: func.merge.format(near=name, far="NULL")
                for name, func in window_functions.items()
            }
        return replace(
            self,
            blocked=df.select(*self.blocked.columns, *aliased_columns(**merged_exprs)),
        )

    def where(self, condition: str) -> "OrderedGroups":
        """Filter rows by `condition`. Subsequent window functions apply only to the remaining rows."""
        return replace(self, blocked=self.blocked.where(condition))

    def rows(self) -> DataFrame:
        return self.blocked.drop("_block")

    def _from_other_blocks(
        self, window_functions: Mapping[str, OrderedWindowFunction]
    ) -> DataFrame:
        """Compute cross-block window results for keys that span blocks, with at most two rows per block."""
        sort_key = _struct_expr(self.order)
        summary_exprs = {
            name: func.summary.format(value=func.value, position=sort_key)
            for name, func in window_functions.items()
        }
        cross_block_window = "PARTITION BY _key ORDER BY _block"
        cross_block_exprs = {
            f"_far_{name}": func.window.format(value=name, order=cross_block_window)
            for name, func in window_functions.items()
        }
        return (
            self.blocked.selectExpr("*", f"{_struct_expr(self.keys)} AS _key")
            .where(
                f"xxhash64(_key) IN ({', '.join(f'{key_hash}L' for key_hash in self.spanning_hashes)})"
            )
            .groupBy("_key", "_block")
            .agg(*aliased_columns(**summary_exprs))
            .select("_key", "_block", *aliased_columns(**cross_block_exprs))
        )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key_column: str,
    time_column: str,
    event_id_column: str,
) -> DataFrame:
    """Join each event to the `state` in effect for its key at the event time, or null if there is none yet.

    `states` has the columns `key_column`, `time_column` and `state`. A state is effective from its timestamp, inclusive,
    or from the beginning if the timestamp is null. Both inputs are unioned into one sorted timeline, so each event
    matches at most one state.
    """
    timeline = union_by_name([events, states])
    ordered = OrderedGroups.of(
        timeline, [key_column], [time_column, event_id_column]
    ).look(current=last_before("state"))
    return (
        ordered.rows()
        .where(f"{event_id_column} IS NOT NULL")
        .selectExpr(*events.columns, "current AS state")
    )


def _struct_expr(columns: Sequence[str]) -> str:
    return f"struct({', '.join(columns)})"
