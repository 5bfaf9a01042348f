"""Document updates applied from change tables instead of one call per document.

* ``accept_stock_changes``: changes to a counter applied in order, where a change that
  would take the counter below zero is rejected whole. Acceptance depends on every
  earlier decision for the same key; ``varda.operators.counters`` computes it in
  parallel over range partitions, so a hot key is spread over many tasks.
* ``add_to_set_in_order``: append values to an array unless already present, in change
  order, keeping existing order and repeats.
* ``append_history``: push structs onto an array in change order.
* ``latest_change``: the last change per key, for set-style updates and upserts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varda.operators.counters import accept_counter_changes
from varda.operators.dedup import keep_last

def accept_stock_changes(
    changes: DataFrame,
    key: str,
    change_id: str,
    order: Sequence[str],
    delta: str,
    start: str,
) -> DataFrame:
    """``changes`` plus ``accepted``, for changes applied in ``order`` to a counter per ``key``.

    ``start`` is the counter before the first change (null counts as 0); a null delta
    changes nothing. A change is rejected when the counter after it would be negative.
    Every input column passes through, so no join is needed to re-attach the changes.
    """
    return accept_counter_changes(changes, key, change_id, order, delta, start)


def add_to_set_in_order(
    changes: DataFrame, key: str, value: str, order: Sequence[str], existing: DataFrame, existing_array: str
) -> DataFrame:
    """(key, added): values to append per key, first-change order, absent from the array."""
    first = changes.where(F.col(value).isNotNull()).groupBy(key, value).agg(
        F.min(F.struct(*[F.col(c) for c in order])).alias("_first")
    )
    present = existing.select(key, F.explode(existing_array).alias(value)).where(F.col(value).isNotNull())
    new = first.join(present.distinct(), [key, value], "left_anti")
    collected = new.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_first", value))).alias("_adds"))
    return collected.select(key, F.transform("_adds", lambda x: x[value]).alias("added"))


def append_history(changes: DataFrame, key: str, order: Sequence[str], entry: Column) -> DataFrame:
    """(key, entries, last): entries in change order and the last one, per key."""
    keyed = changes.select(key, F.struct(*[F.col(c) for c in order]).alias("_o"), entry.alias("_e"))
    collected = keyed.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_o", "_e"))).alias("_all"))
    return collected.select(
        key,
        F.transform("_all", lambda x: x["_e"]).alias("entries"),
        F.element_at("_all", -1)["_e"].alias("last"),
    )


def latest_change(changes: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The last change per key in ``order``."""
    return keep_last(changes, [key], list(order))
