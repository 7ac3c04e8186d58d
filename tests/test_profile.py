"""Tests for staging column profiling against hand-computed values."""

from loanloom.operators import sizing
from loanloom.quality.values import staging_column_profile
from tests.plans import executed_steps, fixed_partition_counts
from tests.samples import make_df, loan


def test_profile_counts_are_exact_and_partitions_scale_with_input_size(
    spark, monkeypatch
):
    def get_partition_counts(size: int) -> list[int]:
        # The malformed amounts are synthetic test data.
        loans = [
            loan(f"{prefix}{i}", loan_amount=f"?{i}")
            for i in range(size)
            for prefix in "Ll"
        ]
        tables = {
            "raw_loans": [*loans, loan(None, loan_amount=" ")],
            "raw_customers": [],
            "raw_branches": [],
        }
        with executed_steps(spark) as steps:
            profile_df = staging_column_profile(
                *(make_df(spark, *table) for table in tables.items())
            )
            column_stats = {row[:2]: row[2:] for row in profile_df.collect()}
        assert column_stats["raw_loans", "loan_id"] == (
            2 * size + 1,
            1,
            0,
            0,
            2 * size,
            size,
        )
        assert column_stats["raw_loans", "loan_amount"] == (
            2 * size + 1,
            0,
            1,
            2 * size,
            size + 1,
            0,
        )
        assert column_stats["raw_branches", "region"] == (0,) * 6
        return sorted(fixed_partition_counts(steps))[-2:]

    monkeypatch.setattr(sizing, "_TASK_BYTES", 10_000)
    small_counts = get_partition_counts(50)
    large_counts = get_partition_counts(250)
    assert len(large_counts) == 2 and min(large_counts) > max(small_counts)
