"""Convert versioned records into a retract stream, keeping each key's latest version in the state store."""

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def to_retract_stream(records: DataFrame, num_shards: int) -> DataFrame:
    """Emit each `value` with `sign` 1 when it becomes current, and with -1 when a newer version supersedes it.

    `records` must have a `key`, a string `value`, and the integers `time` and `serial` that order the versions, all
    non-null. All distinct values of a key's latest version are current. Stale versions and duplicates have no net effect.

    Keys are hashed into `num_shards` shards, each a single state store entry. A micro-batch therefore reads only the
    shards that contain its keys, and Python is called once per shard instead of once per key.
    """
    sharded = records.selectExpr(
        f"pmod(xxhash64(key), {num_shards}) AS shard", "key", "time", "serial", "value"
    )
    return sharded.groupBy("shard").applyInPandasWithState(
        _update_shard_state,
        "sign int, value string",
        "newest string",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _update_shard_state(
    shard: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    latest_by_key = json.loads(state.get[0]) if state.exists else {}
    previous_values = {}
    for batch in batches:
        for key, *version, value in zip(
            *(batch[name].tolist() for name in ("key", "time", "serial", "value"))
        ):
            current_version, values = latest_by_key.get(key, ([], []))
            previous_values.setdefault(key, values)
            if version > current_version:
                latest_by_key[key] = version, [value]
            elif version == current_version and value not in values:
                latest_by_key[key] = version, [*values, value]
    state.update((json.dumps(latest_by_key),))
    retractions = [
        (-1, value) for values in previous_values.values() for value in values
    ]
    additions = [
        (1, value) for key in previous_values for value in latest_by_key[key][1]
    ]
    yield pd.DataFrame(retractions + additions, columns=["sign", "value"])
