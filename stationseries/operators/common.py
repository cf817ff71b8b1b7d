"""Building blocks shared by the operators.

Statistics over a whole station are computed with a grouped aggregate (partial
aggregation on the map side, so a station holding a large share of the rows
does not land on one task) and joined back by key; adaptive execution picks
broadcast or shuffle for that join at run time from the measured size, and
splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ("station",)


def with_group_stats(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Add per-group aggregates to every row of ``df``."""
    stats = df.groupBy(*keys).agg(*aggs)
    return df.join(stats, list(keys), "left")


def number_rows(df: DataFrame, keys: Sequence[str], order_col: str, tie_cols: Sequence[str] = (),
                name: str = "row_no") -> DataFrame:
    """Number rows from 1 within ``keys`` by ``order_col`` (nulls last), then ``tie_cols``.

    Rows are first counted per (keys, order value); a running sum over those
    counts gives each order value's first number. That running window holds
    one row per distinct order value (for a date, bounded by the calendar), not
    one per row, so a key with very many repeated rows stays cheap. Only rows
    sharing a key and order value are then numbered among themselves.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, order_col).agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(*keys).orderBy(F.col(order_col).asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, -1))
    cols = keys + [order_col]
    starts = counts.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(cols)],
                           F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    cond = [df[c].eqNullSafe(starts[f"_k{i}"]) for i, c in enumerate(cols)]
    joined = df.join(starts, cond, "inner").drop(*[f"_k{i}" for i in range(len(cols))])
    inner = Window.partitionBy(*cols).orderBy(*([F.col(c) for c in tie_cols] or [F.lit(1)]))
    return (joined.withColumn(name, (F.col("_start") + F.row_number().over(inner)).cast("int"))
            .drop("_start"))
