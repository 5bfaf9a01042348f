"""Ordered changes to a per-key counter, where a change that would take the counter
below zero is rejected whole, computed in parallel even when one key holds most rows.

Whether a change is accepted depends on every earlier decision for its key, so the
obvious plan (one ordered walk per key) puts a hot key in one task. Instead:

1. The changes are range-partitioned by (key, order) and checkpointed, so a hot key's
   changes are spread over consecutive partitions. Only a partition's last key can
   continue in the next partition; its changes there are the partition's last segment.
2. Each partition reports how its last segment moves the counter: from ``need`` (the
   segment's largest drawdown) upwards every change is accepted, so the counter moves by
   ``net``. For small starting counters, the usual ones of a product that is sold out, it
   reports the counter after the segment one by one.
3. The driver chains these reports. Where a segment's starting counter is covered by
   neither, the partitions walk their segments from the counters expected so far, all at
   once, until every start is known. Walks from different starts soon meet, so a second
   pass is rare; each pass settles at least one more segment.
4. Every partition then decides on its own rows from those starts, in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varda.session import materialize

#: Starting counters that the first pass tries besides a key's own. More spare later passes.
TRIED_STARTS = 64

_REPORT = "part int, first_key string, last_key string, start long, net long, need long, starts array<long>, ends array<long>"


def decide_steps(counter: int, steps: np.ndarray) -> tuple[np.ndarray, int]:
    """Accept or reject each step in order; returns the decisions and the final counter."""
    after = counter + np.cumsum(steps)
    if not len(steps) or after.min() >= 0:
        return np.ones(len(steps), bool), int(after[-1]) if len(steps) else counter
    accepted = np.empty(len(steps), bool)
    for i, step in enumerate(steps.tolist()):
        accepted[i] = counter + step >= 0
        if accepted[i]:
            counter += step
    return accepted, counter


def counters_after(steps: np.ndarray, starts: Sequence[int]) -> np.ndarray:
    """The counter after all steps from each of several starting counters."""
    total = np.concatenate([[0], np.cumsum(steps, dtype=np.int64)])
    # enough[k]: smallest counter before step k from which every later step is accepted.
    enough = np.maximum(0, total[:-1] - np.minimum.accumulate(total[::-1])[::-1][1:])
    values, origin = np.unique(np.asarray(starts, np.int64), return_inverse=True)
    for k, step in enumerate(steps):
        if values.min() >= enough[k]:
            values = values + (total[-1] - total[k])
            break
        moved = values + step
        values = np.where(moved >= 0, moved, values)
        if step < 0 and len(values) > 1:
            values, merged = np.unique(values, return_inverse=True)
            origin = merged[origin]
    return values[origin]


def chain_starts(reports: list[dict], ends: dict[int, dict[int, int]]) -> tuple[dict[int, int], list[tuple[int, int]]]:
    """The counter that each continued partition starts from, and the walks still missing.

    ``ends`` holds, per partition, the counter after its last segment for each start that was
    walked. Behind a missing walk the chain goes on from the nearest known one.
    """
    begins: dict[int, int] = {}
    missing = []
    carry_key, carry = None, 0
    for report in sorted(reports, key=lambda r: r["part"]):
        part, begin = report["part"], report["start"]
        if report["first_key"] == carry_key:
            begins[part] = carry
            if report["last_key"] == carry_key:
                begin = carry
        carry_key = report["last_key"]
        if begin >= report["need"]:
            carry = begin + report["net"]
        elif begin in ends[part]:
            carry = ends[part][begin]
        else:
            missing.append((part, begin))
            carry = ends[part][min(ends[part], key=lambda start: abs(start - begin))]
    return begins, missing


def _runs(batch: pd.DataFrame, key: str, delta: str, start: str) -> Iterator[tuple[str, int, np.ndarray]]:
    """(key, counter before its first change, steps) for each run of equal keys."""
    keys = batch[key].astype(str).to_numpy()
    steps = batch[delta].fillna(0).astype("int64").to_numpy()
    firsts = batch[start].fillna(0).astype("int64").to_numpy()
    cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
    for low, high in zip(cuts[:-1], cuts[1:]):
        yield keys[low], int(firsts[low]), steps[low:high]


def accept_counter_changes(
    changes: DataFrame,
    key: str,
    change_id: str,
    order: Sequence[str],
    delta: str,
    start: str,
    partitions: int | None = None,
    tried_starts: int = TRIED_STARTS,
) -> DataFrame:
    """``changes`` plus ``accepted``; see the module description for the plan.

    ``start`` is the counter before a key's first change (null counts as 0); a null
    delta changes nothing. Every input column passes through.
    """
    sort_cols = [key, *order, change_id]
    ranged = changes.repartitionByRange(partitions, *sort_cols) if partitions else changes.repartitionByRange(*sort_cols)
    placed = materialize(ranged.sortWithinPartitions(*sort_cols).withColumn("_part", F.spark_partition_id()))
    slim = placed.select("_part", key, delta, start)

    def report_segments(wanted: dict[int, list[int]] | None) -> list[dict]:
        """Walk each partition's last segment, from the wanted starts or else the first ones."""

        def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            part, first_key, last_key, own_start = None, None, None, 0
            pieces: list[np.ndarray] = []
            for batch in batches:
                if batch.empty:
                    continue
                part = int(batch["_part"].iloc[0])
                for name, first, steps in _runs(batch, key, delta, start):
                    if name != last_key:
                        last_key, own_start, pieces = name, first, []
                        first_key = name if first_key is None else first_key
                    pieces.append(steps)
            if part is None:
                return
            steps = np.concatenate(pieces)
            total = np.cumsum(steps)
            need = max(0, -int(total.min()))
            starts = wanted[part] if wanted else [own_start, *range(min(need, tried_starts))]
            row = [part, first_key, last_key, own_start, int(total[-1]), need, starts, counters_after(steps, starts)]
            yield pd.DataFrame([row], columns=[field.split()[0] for field in _REPORT.split(", ")])

        rows = slim.where(F.col("_part").isin(list(wanted))) if wanted else slim
        return [row.asDict() for row in rows.mapInPandas(report, _REPORT).collect()]

    reports = report_segments(None)
    ends = {r["part"]: dict(zip(r["starts"], r["ends"])) for r in reports}
    begins, missing = chain_starts(reports, ends)
    while missing:
        for walked in report_segments({part: [begin] for part, begin in missing}):
            ends[walked["part"]].update(zip(walked["starts"], walked["ends"]))
        begins, missing = chain_starts(reports, ends)

    names = changes.columns

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, counter = None, 0
        for batch in batches:
            if batch.empty:
                continue
            decisions = []
            for name, first, steps in _runs(batch, key, delta, start):
                if name != current:
                    # Only the first key of a partition can go on from the one before.
                    counter = begins.get(int(batch["_part"].iloc[0]), first) if current is None else first
                    current = name
                accepted, counter = decide_steps(counter, steps)
                decisions.append(accepted)
            yield batch[names].assign(accepted=np.concatenate(decisions))

    return placed.mapInPandas(decide, T.StructType([*changes.schema.fields, T.StructField("accepted", T.BooleanType())]))
