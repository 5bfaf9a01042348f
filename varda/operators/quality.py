"""Data-quality checks: required columns, key repeats, value ranges, null keys, audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised before any row is read when required columns are absent."""


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Fail naming every missing required column; extra columns are allowed."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return df


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring on more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("line_count")).where("line_count > 1")


def out_of_range(value: Column, low: float, high: float) -> Column:
    """True below ``low`` or above ``high``; the bounds themselves and null pass."""
    return F.coalesce((value < F.lit(low)) | (value > F.lit(high)), F.lit(False))


def any_null(cols: Sequence[str]) -> Column:
    """True when any of the columns is null."""
    expr = F.lit(False)
    for c in cols:
        expr = expr | F.col(c).isNull()
    return expr


def fail_if(condition: Column, message: str, value: Column) -> Column:
    """``value``, or a task failure with ``message`` on a row where ``condition`` holds.

    Used to reject a load inside the projection that writes it, without an extra pass.
    """
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(value)


def audit_rows(metrics: DataFrame, check_ts: Column) -> DataFrame:
    """Turn a one-row table of named metrics into (check_ts, check_name, metric_value, status)."""
    names = metrics.columns
    stacked = metrics.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("metric_value")) for n in names])
        ).alias("m")
    )
    return stacked.select(
        check_ts.alias("check_ts"),
        F.col("m.check_name").alias("check_name"),
        F.col("m.metric_value").alias("metric_value"),
        F.when(F.col("m.metric_value") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )
