"""Grouped reductions that callers write themselves, for figures that no built-in aggregate has.

A reduction works on states: small Python values that stand for some rows of a group. Each task
reduces its own rows to one state per group, and only states are shuffled. So a group that holds
most of the table is still reduced by all tasks.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

#: Groups whose states a task holds before it passes them on, and states merged at once.
HELD_GROUPS = 50_000
MERGED_AT_ONCE = 1000


@dataclass(frozen=True)
class Reduction:
    """A caller's own aggregate.

    ``start`` makes a state from some rows of one group, a frame with at least one row.
    ``merge`` joins two states into one. ``finish`` makes the group's output values from its last
    state, in the order of ``schema``. Rows reach ``start`` in any order and in portions of any
    size, so the result must not depend on either. A state should stay small, whatever it counts.
    """

    start: Callable[[pd.DataFrame], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Sequence[Any]]
    schema: str


def _merge_states(reduction: Reduction, states: Iterator[bytes]) -> Any:
    merged = pickle.loads(next(states))
    for state in states:
        merged = reduction.merge(merged, pickle.loads(state))
    return merged


def reduce_groups(df: DataFrame, keys: Sequence[str], values: Sequence[str], reduction: Reduction) -> DataFrame:
    """One row for each group of ``keys``, with the columns that ``reduction`` returns.

    Its frames have the columns ``values``. Null keys form a group of their own. A table without
    rows has no groups.
    """
    keys, values = list(keys), list(values)
    key_schema = StructType([df.schema[key] for key in keys])
    state_schema = StructType([*key_schema.fields, StructField("_state", BinaryType())])

    def frame(held: dict) -> pd.DataFrame:
        rows = [(*key, pickle.dumps(state)) for key, state in held.items()]
        return pd.DataFrame(rows, columns=[*keys, "_state"]).astype(object)

    def start(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = {}
        for rows in frames:
            for key, own in rows.groupby(keys, dropna=False, sort=False):
                key = tuple(None if pd.isna(part) else part for part in key)
                state = reduction.start(own[values])
                held[key] = reduction.merge(held[key], state) if key in held else state
            if len(held) > HELD_GROUPS:
                yield frame(held)
                held = {}
        if held:
            yield frame(held)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        state = pickle.dumps(_merge_states(reduction, iter(rows["_state"])))
        return rows[keys].head(1).assign(_state=state)

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        result = reduction.finish(_merge_states(reduction, iter(rows["_state"])))
        own = pd.DataFrame([tuple(result)], columns=names, dtype=object)
        return pd.concat([rows[keys].head(1).reset_index(drop=True), own], axis=1)

    out_schema = StructType([*key_schema.fields, *StructType.fromDDL(reduction.schema).fields])
    names = out_schema.fieldNames()[len(keys) :]
    states = df.select(*keys, *[value for value in values if value not in keys]).mapInPandas(start, state_schema)
    # Every group has a state from each task, so a few are merged first where there are many tasks.
    share = F.floor(F.spark_partition_id() / MERGED_AT_ONCE)
    shares = states.withColumn("_share", share).groupBy(*keys, "_share").applyInPandas(merge, state_schema)
    return shares.groupBy(*keys).applyInPandas(finish, out_schema)
