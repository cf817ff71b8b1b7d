"""Operators on uploaded ENCODED rows and the CANONICAL table made from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import exact_avg, fahrenheit, month_key, parse_ymd, round2
from ..functions.vocab import (CANONICAL_MEASURES, ENCODED_MEASURES, ENCODED_TO_CANONICAL,
                               FAHRENHEIT, SERIES_TARGETS, TEMPERATURES)
from .common import number_rows, with_group_stats

CANONICAL_COLUMNS = ["station", "file_name", "date"] + CANONICAL_MEASURES + FAHRENHEIT
ALL_TEMPERATURES = TEMPERATURES + FAHRENHEIT


def with_dates(uploads: DataFrame) -> DataFrame:
    """Add ``date``, parsed from ``obs_date`` (null when it does not read)."""
    return uploads.withColumn("date", parse_ymd("obs_date"))


def daily_series(uploads: DataFrame, target: str = "temp_day") -> DataFrame:
    """One value per station and date present: the common input of the series jobs.

    Rows whose date does not read are left out. Among several rows of one
    station and date, the greatest file name wins, then the least value
    (nulls last); identical rows thus count once. The choice is a partial
    aggregate, so repeated uploads collapse on the map side.
    """
    if target not in SERIES_TARGETS:
        raise ValueError(f"target must be one of {SERIES_TARGETS}")
    value = F.col(target)
    rank = F.struct(F.col("file_name"), value.isNotNull(), -value)
    return (with_dates(uploads).where(F.col("date").isNotNull())
            .groupBy("station", "date")
            .agg(F.max_by(value, rank).cast("double").alias("value")))


def daily_rows(uploads: DataFrame) -> DataFrame:
    """One whole upload row per station and date (rule of ``daily_series`` on
    temperature), with CANONICAL names: the input of the cleaning jobs. Rows
    still tied after that rule are told apart by their readings in column
    order, the least winning and a missing reading last."""
    t = F.col("temp_day")
    rest = [x for c in ENCODED_MEASURES[1:] for x in (F.col(c).isNotNull(), -F.col(c))]
    rank = F.struct(F.col("file_name"), t.isNotNull(), -t, *rest)
    row = F.struct(*[F.col(c) for c in ENCODED_MEASURES])
    picked = (with_dates(uploads).where(F.col("date").isNotNull())
              .groupBy("station", "date").agg(F.max_by(row, rank).alias("r")))
    return picked.select("station", "date",
                         *[F.col(f"r.{c}").alias(ENCODED_TO_CANONICAL[c]) for c in ENCODED_MEASURES])


def null_profile(uploads: DataFrame) -> DataFrame:
    """Missing values per station and column of ENCODED rows, before filling."""
    parsed = with_dates(uploads)
    names = ["date"] + CANONICAL_MEASURES
    sources = ["date"] + ENCODED_MEASURES
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(s).isNull()).alias(f"_n{i}") for i, s in enumerate(sources)]
    counts = parsed.groupBy("station").agg(*aggs)
    pairs = [F.struct(F.lit(n).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
             for i, n in enumerate(names)]
    return (counts.select("station", F.col("_rows").alias("rows"), F.inline(F.array(*pairs)))
            .where(F.col("nulls") > 0)
            .select("station", "column_name", "nulls", "rows",
                    (F.col("nulls") * 100.0 / F.col("rows")).alias("percent")))


def canonical(uploads: DataFrame, fill: bool = True) -> DataFrame:
    """ENCODED rows to the CANONICAL table.

    Names become English, dates are parsed (a bad date is kept as null), each
    missing measure takes the mean of its column over the station's rows, and
    Fahrenheit columns are added from the filled Celsius values. Rows encoded
    from RAW text hold no nulls, so callers may pass ``fill=False`` to leave
    the station means (an aggregate and a join) out of the plan.
    """
    renamed = with_dates(uploads).select(
        "station", "file_name", "date",
        *[F.col(e).cast("double").alias(c) for e, c in ENCODED_TO_CANONICAL.items()])
    if not fill:
        return renamed.withColumns({f: fahrenheit(F.col(c)) for c, f in zip(TEMPERATURES, FAHRENHEIT)})
    means = [F.avg(c).alias(f"_mean_{c}") for c in CANONICAL_MEASURES]
    filled = with_group_stats(renamed, ["station"], means)
    out = filled.select(
        "station", "file_name", "date",
        *[F.coalesce(F.col(c), F.col(f"_mean_{c}")).alias(c) for c in CANONICAL_MEASURES])
    return out.withColumns({f: fahrenheit(F.col(c)) for c, f in zip(TEMPERATURES, FAHRENHEIT)})


def monthly_averages(canon: DataFrame) -> DataFrame:
    """Mean of every temperature column per station and YYYY-MM, to 2 places."""
    return (canon.where(F.col("date").isNotNull())
            .groupBy("station", month_key(F.col("date")).alias("month"))
            .agg(*[round2(exact_avg(c)).alias(c) for c in ALL_TEMPERATURES]))


def filter_observations(canon: DataFrame, min_day: float | None = None,
                        min_evening: float | None = None, date_from=None,
                        date_to=None) -> DataFrame:
    """Rows meeting optional minimum temperatures and, when both bounds are
    given, an inclusive date range. A null compared value fails."""
    cond: Column | None = None

    def both(a, b):
        return b if a is None else a & b

    if min_day is not None:
        cond = both(cond, F.col("temperature_day") >= F.lit(float(min_day)))
    if min_evening is not None:
        cond = both(cond, F.col("temperature_evening") >= F.lit(float(min_evening)))
    if date_from is not None and date_to is not None:
        cond = both(cond, F.col("date").between(F.lit(date_from).cast("date"),
                                                F.lit(date_to).cast("date")))
    if cond is None:
        return canon
    return canon.where(F.coalesce(cond, F.lit(False)))


def month_stats(canon: DataFrame, year: Column | int, month: Column | int) -> DataFrame:
    """A month's rows with the station's mean and median for that month."""
    start = F.make_date(F.lit(year) if isinstance(year, int) else year,
                        F.lit(month) if isinstance(month, int) else month, F.lit(1))
    rows = canon.where((F.col("date") >= start) & (F.col("date") < F.add_months(start, 1)))
    rows = rows.select("station", "date", "temperature_day", "temperature_day_fahrenheit")
    stats = [F.avg("temperature_day").alias("month_mean_c"),
             F.median("temperature_day").alias("month_median_c"),
             F.avg("temperature_day_fahrenheit").alias("month_mean_f"),
             F.median("temperature_day_fahrenheit").alias("month_median_f")]
    return with_group_stats(rows, ["station"], stats).select(
        "station", "date", "temperature_day", "temperature_day_fahrenheit",
        "month_mean_c", "month_median_c", "month_mean_f", "month_median_f")


def double_text(c: Column) -> Column:
    """Shortest round-trip text of a double (whole numbers keep '.0')."""
    return c.cast("string")


def lookup_date(canon: DataFrame, probe: Column) -> DataFrame:
    """Look one date up per station: out of the data's range, absent, or found
    with the matching rows as (parameter, value) pairs."""
    bounds = canon.groupBy("station").agg(F.min("date").alias("first_date"),
                                          F.max("date").alias("last_date"))
    matches = canon.where(F.col("date") == probe)
    numbered = matches.withColumn(
        "row_no", F.row_number().over(Window.partitionBy("station").orderBy("file_name")).cast("int"))
    params = [c for c in CANONICAL_COLUMNS if c != "station"]
    pairs = [F.struct(F.lit(p).alias("parameter"),
                      (F.col(p) if p == "file_name" else
                       F.date_format(p, "yyyy-MM-dd") if p == "date" else
                       double_text(F.col(p))).alias("value")) for p in params]
    found = numbered.select("station", "row_no", F.inline(F.array(*pairs)))
    in_range = (probe >= F.col("first_date")) & (probe <= F.col("last_date"))
    status = (bounds.join(matches.groupBy("station").agg(F.count(F.lit(1)).alias("_hits")),
                          "station", "left")
              .select("station", "first_date", "last_date",
                      F.when(~F.coalesce(in_range, F.lit(False)), F.lit("out_of_range"))
                      .when(F.col("_hits").isNull(), F.lit("absent"))
                      .otherwise(F.lit("found")).alias("status")))
    return (status.join(found, "station", "left")
            .select("station", "status", "first_date", "last_date",
                    F.when(F.col("status") == "found", F.col("row_no")).alias("row_no"),
                    F.when(F.col("status") == "found", F.col("parameter")).alias("parameter"),
                    F.when(F.col("status") == "found", F.col("value")).alias("value")))


def describe_temperatures(canon: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each
    temperature column per station.

    All statistics of the four columns come from one grouped aggregate with
    partial aggregation. The exact quartiles use Spark's ``percentile``, whose
    buffer is a value-to-count map (so its size follows the distinct values,
    not the rows); the approximate form uses a quantile sketch.
    """
    probs = [0.25, 0.5, 0.75]
    aggs = []
    for i, c in enumerate(ALL_TEMPERATURES):
        q = (F.percentile(c, probs) if exact else F.percentile_approx(c, probs, accuracy))
        aggs += [F.count(c).alias(f"_count{i}"), F.avg(c).alias(f"_mean{i}"),
                 F.stddev_samp(c).alias(f"_std{i}"), F.min(c).alias(f"_min{i}"),
                 q.alias(f"_q{i}"), F.max(c).alias(f"_max{i}")]
    stats = canon.groupBy("station").agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                     F.col(f"_count{i}").alias("count"), F.col(f"_mean{i}").alias("mean"),
                     F.col(f"_std{i}").alias("std"), F.col(f"_min{i}").alias("min"),
                     F.col(f"_q{i}")[0].cast("double").alias("q25"),
                     F.col(f"_q{i}")[1].cast("double").alias("q50"),
                     F.col(f"_q{i}")[2].cast("double").alias("q75"),
                     F.col(f"_max{i}").alias("max")) for i, c in enumerate(ALL_TEMPERATURES)]
    return stats.select("station", F.inline(F.array(*rows)))


def available_years(uploads: DataFrame) -> DataFrame:
    """Distinct years of each station's readable dates."""
    return (with_dates(uploads).where(F.col("date").isNotNull())
            .select("station", F.year("date").alias("year")).distinct())


def ordered_series(canon: DataFrame) -> DataFrame:
    """Date-ordered °C and °F rows of each station, numbered, with the first
    and last month of the station."""
    rows = canon.where(F.col("date").isNotNull()).select("station", "date", "file_name", *ALL_TEMPERATURES)
    # Rows of one date are numbered by file name, then readings, so reruns agree.
    rows = number_rows(rows, ["station"], "date", ["file_name", *ALL_TEMPERATURES])
    months = [month_key(F.min("date")).alias("first_month"),
              month_key(F.max("date")).alias("last_month")]
    return with_group_stats(rows, ["station"], months).select(
        "station", "row_no", "date", *ALL_TEMPERATURES, "first_month", "last_month")


def page_rows(canon: DataFrame, offset: int, size: int = 100) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + size`` in (station, date nulls last,
    file_name) order.

    Instead of a global sort, the page is found by seeking: rows are counted
    per station, the stations that overlap the page are picked, then rows are
    counted per date within those stations, and only the rows of the few dates
    that overlap the page are sorted. Each pick holds at most ``size + 1``
    groups, so it is broadcast.
    """
    lo, hi = offset, offset + size
    per_station = canon.groupBy("station").agg(F.count(F.lit(1)).alias("_n"))
    run = Window.orderBy("station").rowsBetween(Window.unboundedPreceding, -1)
    stations = (per_station.withColumn("_s0", F.coalesce(F.sum("_n").over(run), F.lit(0)))
                .where((F.col("_s0") < hi) & (F.col("_s0") + F.col("_n") > lo))
                .select("station", "_s0"))
    picked = canon.join(F.broadcast(stations), "station")
    per_date = picked.groupBy("station", "_s0", "date").agg(F.count(F.lit(1)).alias("_m"))
    run_d = (Window.partitionBy("station").orderBy(F.col("date").asc_nulls_last())
             .rowsBetween(Window.unboundedPreceding, -1))
    dates = (per_date.withColumn("_d0", F.col("_s0") + F.coalesce(F.sum("_m").over(run_d), F.lit(0)))
             .where((F.col("_d0") < hi) & (F.col("_d0") + F.col("_m") > lo))
             .select(F.col("station").alias("_st"), F.col("date").alias("_dt"), "_d0"))
    chosen = picked.join(F.broadcast(dates), (picked["station"] == dates["_st"])
                         & picked["date"].eqNullSafe(dates["_dt"]))
    # Rows equal in the three keys are ordered by their readings, so a page
    # boundary through them falls the same way on every run.
    w = Window.partitionBy("station", "date").orderBy("file_name", *CANONICAL_MEASURES, *FAHRENHEIT)
    pos = F.col("_d0") + F.row_number().over(w)
    return (chosen.withColumn("_pos", pos).where((F.col("_pos") > lo) & (F.col("_pos") <= hi))
            .orderBy("_pos").select(*CANONICAL_COLUMNS))
