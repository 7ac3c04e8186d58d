"""Tests for the batching, chunking and prefix scan helpers."""

from itertools import accumulate, batched
from operator import add

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from loanloom.llm.columns import iter_chunks, prefix_scan, rebatch_by_group
from loanloom.operators.relational import create_small_dataframe
from tests.llm.corpus import collect_by_doc_id


@pytest.mark.parametrize("batch_rows", [1, 2, 5, 20])
def test_rebatching_preserves_groups_and_rows_across_batch_boundaries(batch_rows):
    keys = [1, 2, 2, 2, 2, 2, 2, 3, 4, 4, 5]
    batches = (
        pa.record_batch({"key": batch_keys}) for batch_keys in batched(keys, batch_rows)
    )
    tables = [table["key"].to_pylist() for table in rebatch_by_group(batches, "key")]
    assert sum(tables, []) == keys and sum(len(set(table)) for table in tables) == 5


def test_chunk_ends_after_row_that_reaches_size_limit():
    texts = pa.array(["", "a", "x" * 3_000_000, None, "b"])
    assert [len(chunk) for chunk in iter_chunks(texts)] == [3, 2]


def test_prefix_scan_computes_running_totals_for_varying_array_lengths(spark):
    arrays = [list(range(1, length + 1)) for length in range(18)]
    df = create_small_dataframe(
        spark, enumerate(arrays), "doc_id long, items array<int>"
    )
    actual = collect_by_doc_id(
        df.withColumn("totals", prefix_scan(col("items"), add)), "totals"
    )
    assert actual == [list(accumulate(items)) for items in arrays]
