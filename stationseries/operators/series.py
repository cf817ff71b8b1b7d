"""Operators on daily series: densifying, filling, clamping, transforming and splitting.

Input frames hold ``station``, ``date`` and one or more value columns, one row
per station and day. Windows ordered by date are partitioned by station: after
de-duplication a station's series is bounded by its calendar span (a century
is 36,525 rows), whatever the volume of raw data behind it. Whole-station
statistics are grouped aggregates joined back by station.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import station_tasks
from .common import with_group_stats


def by_date():
    """Window over a station's days in date order."""
    return Window.partitionBy("station").orderBy("date")


def before():
    """Running frame up to the day: the last known value so far."""
    return by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def after():
    """Running frame over the days in reverse: the next known value.

    A frame from the current row to the end would make Spark recompute the
    aggregate for every row (quadratic in the series length); the running
    frame of the reversed order is linear.
    """
    return (Window.partitionBy("station").orderBy(F.col("date").desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def prev_known(c: Column | str) -> Column:
    return F.last(c, True).over(before())


def next_known(c: Column | str) -> Column:
    return F.last(c, True).over(after())


def calendar(series: DataFrame) -> DataFrame:
    """Every day from each station's first to last date.

    The stations are dealt to a fixed number of tasks first: their spans are so small that
    adaptive execution would gather them in one task, which then holds all their days."""
    dealt = series.select("station", "date").repartition(station_tasks(series.sparkSession), "station")
    span = dealt.groupBy("station").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    return span.select("station", F.explode(F.sequence("_lo", "_hi")).alias("date"))


def densify_daily(series: DataFrame, value_cols: Sequence[str] = ("value",),
                  present: bool = True) -> DataFrame:
    """One row per station and calendar day between its first and last date;
    added days have null values, and ``present`` tells which days had a row."""
    marked = series.withColumn("_present", F.lit(True))
    out = calendar(series).join(marked, ["station", "date"], "left")
    cols = ["station", "date", *value_cols]
    if present:
        return out.select(*cols, F.coalesce("_present", F.lit(False)).alias("present"))
    return out.select(*cols)


def ffill_bfill(c: str) -> Column:
    """Last known value on or before the day, else the first known after it."""
    return F.coalesce(prev_known(c), next_known(c))


def fill_forward_backward(dense: DataFrame, value_cols: Sequence[str] = ("value",)) -> DataFrame:
    return dense.withColumns({c: ffill_bfill(c) for c in value_cols})


def interpolate_time_expr(c: str) -> Column:
    """Linear interpolation in elapsed days between the neighbouring known
    values; leading nulls stay null, trailing nulls take the last value."""
    known_day = F.when(F.col(c).isNotNull(), F.col("date"))
    prev_d, prev_v = prev_known(known_day), prev_known(c)
    next_d, next_v = next_known(known_day), next_known(c)
    span = F.datediff(next_d, prev_d)
    interior = prev_v + (next_v - prev_v) * F.datediff(F.col("date"), prev_d) / span
    return (F.when(F.col(c).isNotNull(), F.col(c))
            .when(prev_v.isNotNull() & next_v.isNotNull(), interior)
            .otherwise(prev_v))


def interpolate_time(dense: DataFrame, value_cols: Sequence[str] = ("value",)) -> DataFrame:
    return dense.withColumns({c: interpolate_time_expr(c) for c in value_cols})


def rolling_fill_expr(c: str, before: int, after: int) -> Column:
    """Fill a null with the mean of the original known values in a row frame."""
    frame = by_date().rowsBetween(-before, after)
    return F.coalesce(F.col(c), F.avg(c).over(frame))


def fill_trailing_mean(dense: DataFrame, value_cols: Sequence[str] = ("value",)) -> DataFrame:
    """Null becomes the mean of known values in the day and the 6 days before."""
    return dense.withColumns({c: rolling_fill_expr(c, 6, 0) for c in value_cols})


def fill_centered_mean(dense: DataFrame, value_cols: Sequence[str] = ("value",)) -> DataFrame:
    """Null becomes the mean of known values within 3 days either side."""
    return dense.withColumns({c: rolling_fill_expr(c, 3, 3) for c in value_cols})


def fill_mode(dense: DataFrame, flag_cols: Sequence[str], by_month: bool = False) -> DataFrame:
    """Fill each flag alone with its most frequent known value over the
    station's rows (or over its rows in the same calendar month when
    ``by_month``), the smallest on ties, 0 when none is known.

    ``mode`` keeps a value-to-count map per group, so it aggregates partially.
    """
    keys = ["station"] + (["_moy"] if by_month else [])
    df = dense.withColumn("_moy", F.month("date")) if by_month else dense
    modes = [F.mode(c, True).alias(f"_mode_{c}") for c in flag_cols]
    filled = with_group_stats(df, keys, modes)
    out = filled.withColumns({c: F.coalesce(F.col(c), F.col(f"_mode_{c}"), F.lit(0)).cast("int")
                              for c in flag_cols})
    return out.drop(*[f"_mode_{c}" for c in flag_cols], "_moy")


def fill_monthly_mean(dense: DataFrame, value_cols: Sequence[str] = ("value",)) -> DataFrame:
    """Null becomes the station's mean for that calendar month over all years."""
    df = dense.withColumn("_moy", F.month("date"))
    filled = with_group_stats(df, ["station", "_moy"], [F.avg(c).alias(f"_mm_{c}") for c in value_cols])
    return (filled.withColumns({c: F.coalesce(F.col(c), F.col(f"_mm_{c}")) for c in value_cols})
            .drop("_moy", *[f"_mm_{c}" for c in value_cols]))


def clamp(c: Column, lo: Column, hi: Column) -> Column:
    """least(greatest(c, lo), hi) that leaves nulls null."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, lo), hi))


def clip_iqr(series: DataFrame, k: float = 3.0, value_col: str = "value",
             keys: Sequence[str] = ("station",)) -> DataFrame:
    """Clamp values to [Q1 - k*IQR, Q3 + k*IQR] of the group's known values
    (linearly interpolated quartiles); ``clipped`` marks changed values."""
    q = F.percentile(value_col, [0.25, 0.75]).alias("_q")
    df = with_group_stats(series, keys, [q])
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    iqr = q3 - q1
    clamped = clamp(F.col(value_col), q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr)
    return (df.withColumn("clipped", F.coalesce(clamped != F.col(value_col), F.lit(False)))
            .withColumn(value_col, clamped).drop("_q"))


def standardize(series: DataFrame, value_col: str = "value") -> DataFrame:
    """z = (value - mean) / sample std per station; mean and std kept for the inverse."""
    df = with_group_stats(series, ["station"], [F.avg(value_col).alias("mean"),
                                                F.stddev_samp(value_col).alias("std")])
    z = F.when(F.col("std") != 0, (F.col(value_col) - F.col("mean")) / F.col("std"))
    return df.withColumn("z", z)


def destandardize(z: Column, mean: Column, std: Column) -> Column:
    return z * std + mean


def magnitude_log(series: DataFrame, value_col: str = "value") -> DataFrame:
    """Log magnitude y = ln(1 + (|v| + 1)) with the sign kept apart, and back."""
    v = F.col(value_col)
    sign = F.signum(v)
    y = F.log1p(F.abs(v) + 1)
    return series.withColumns({"sign": sign, "y": y, "back": (F.expm1(y) - 1) * sign})


def split_chronological(dense: DataFrame, test_size: float = 0.2) -> DataFrame:
    """First floor(n * (1 - test_size)) rows of each station train, the rest test."""
    if not 0.1 <= test_size <= 0.4:
        raise ValueError("test_size must lie between 0.1 and 0.4")
    share = 1.0 - test_size
    df = with_group_stats(dense, ["station"], [F.count(F.lit(1)).alias("_n")])
    df = df.withColumn("row_no", F.row_number().over(by_date()).cast("int"))
    cut = F.floor(F.col("_n") * F.lit(share))
    return df.withColumn("split", F.when(F.col("row_no") <= cut, "train").otherwise("test")).drop("_n")


def split_at_month(dense: DataFrame, test_size: float = 0.2) -> DataFrame:
    """Move the positional cut to the day nearest the first of the next month.

    c is the date of row floor(n * (1 - test_size)) + 1; m the first of the
    month after c's month. The test set starts at the row nearest m (the later
    on ties). Warnings flag spans under 730 days and test shares that drift by
    more than 0.05 from ``test_size``.
    """
    share = 1.0 - test_size
    numbered = with_group_stats(dense, ["station"], [F.count(F.lit(1)).alias("_n"),
                                                     F.min("date").alias("_first"),
                                                     F.max("date").alias("_last")])
    numbered = numbered.withColumn("_i", F.row_number().over(by_date()))
    cut_row = F.floor(F.col("_n") * F.lit(share)) + 1
    c = numbered.where(F.col("_i") == cut_row).select(
        "station", F.add_months(F.trunc("date", "month"), 1).alias("_m"))
    with_m = numbered.join(c, "station", "left")
    dist = F.abs(F.datediff("date", "_m"))
    start = with_m.groupBy("station").agg(
        F.min_by("date", F.struct(dist, -F.datediff("date", "_m"))).alias("_start"))
    out = with_m.join(start, "station", "left")
    is_test = F.col("_start").isNotNull() & (F.col("date") >= F.col("_start"))
    out = out.withColumn("split", F.when(is_test, "test").otherwise("train"))
    test_rows = F.count_if(F.col("split") == "test").over(Window.partitionBy("station"))
    return out.select(
        "station", "date", "value", "split",
        (F.datediff("_last", "_first") < 730).alias("warn_short"),
        (F.abs(test_rows / F.col("_n") - F.lit(test_size)) > 0.05).alias("warn_share"))
