"""Operational reports across sources: which days each station holds, and how
each collection run went."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import parse_ymd
from ..operators import collection as col
from ..session import ship_package
from ..sources.tables import read_table


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station of the station list: its cleaned name and region, and the
    readable days held by RAW exports, by stored diary pages and by uploads,
    with the span they cover together and the days inside it that no source
    holds.

    Days are marked with the sources that hold them in one grouping, which each task
    begins before the shuffle, so repeated exports and fetches cost nothing downstream.
    """
    ship_package(spark)
    sources = {"export": read_table(spark, data_dir, "raw_observations"),
               "page": col.page_raw_rows(col.extract_latest(read_table(spark, data_dir, "diary_pages"))),
               "upload": read_table(spark, data_dir, "weekly_uploads")}
    days = reduce(DataFrame.unionByName, [rows.select("station", parse_ymd("obs_date").alias("date"), F.lit(src).alias("src"))
                                          for src, rows in sources.items()]).where(F.col("date").isNotNull())
    per_day = days.groupBy("station", "date").agg(*[F.max(F.col("src") == src).alias(src) for src in sources])
    counts = per_day.groupBy("station").agg(
        *[F.count_if(src).alias(f"{src}_days") for src in sources],
        F.count(F.lit(1)).alias("days_any"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    stations = read_table(spark, data_dir, "weather_stations").select(
        "station", F.initcap(F.lower(F.trim("name"))).alias("name"), "region")
    out = stations.join(counts, "station", "left")
    missing = F.datediff("last_date", "first_date") + 1 - F.col("days_any")
    return out.select("station", "name", "region", "first_date", "last_date",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("export_days", "page_days", "upload_days", "days_any")],
                      F.coalesce(missing, F.lit(0)).cast("long").alias("missing_days"))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection run: its state (finished, stopped or invalid range),
    months requested, months whose latest stored page was usable, RAW rows
    from pages and from exports, run time in minutes and log levels seen."""
    ship_package(spark)
    runs = read_table(spark, data_dir, "collection_runs")
    pages = read_table(spark, data_dir, "diary_pages")
    manifest = col.month_manifest(runs)
    requested = manifest.groupBy("run_id").agg(
        F.count(F.col("seq")).alias("months_requested"),
        F.max(F.col("status") == "invalid_range").alias("_invalid"))
    coverage = col.ingest_coverage(runs, pages, col.extract_latest(pages)).groupBy("run_id").agg(
        F.count_if(F.col("status") == "ok").alias("months_ok"), F.sum("rows").alias("page_rows"))
    exports = (read_table(spark, data_dir, "raw_observations").groupBy("run_id")
               .agg(F.count(F.lit(1)).alias("export_rows")))
    logs = col.log_level_summary(read_table(spark, data_dir, "run_log"))
    out = (runs.select("run_id", "station", "started_at", "finished_at")
           .join(requested, "run_id", "left").join(coverage, "run_id", "left")
           .join(exports, "run_id", "left").join(logs, "run_id", "left"))
    state = (F.when(F.col("_invalid"), "invalid_range")
             .when(F.col("finished_at").isNull(), "stopped").otherwise("finished"))
    minutes = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 60e6
    return out.select("run_id", "station", state.alias("state"),
                      F.coalesce("months_requested", F.lit(0)).cast("long").alias("months_requested"),
                      F.coalesce("months_ok", F.lit(0)).cast("long").alias("months_ok"),
                      F.coalesce("page_rows", F.lit(0)).cast("long").alias("page_rows"),
                      F.coalesce("export_rows", F.lit(0)).cast("long").alias("export_rows"),
                      minutes.alias("minutes"),
                      F.coalesce("errors", F.lit(0)).cast("long").alias("log_errors"),
                      F.coalesce("warnings", F.lit(0)).cast("long").alias("log_warnings"))



def export_page_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: on days held both by the current export rows and by stored
    pages (the latest fetch of the day across runs), how many days agree on
    every encoded reading, and how many disagree on each kind of reading.
    Runs may write the same reading in different text forms, so the readings
    are compared after encoding."""
    from ..functions.vocab import ENCODED_MEASURES
    from ..operators import raw as raw_ops

    ship_package(spark)
    exports = raw_ops.latest_observations(read_table(spark, data_dir, "raw_observations"))
    exports = raw_ops.encode_raw(exports.withColumn("obs_date", F.date_format("date", "yyyy-MM-dd")),
                                 keys=("station", "date"))
    fetched = col.extract_latest(read_table(spark, data_dir, "diary_pages"))
    rows = (fetched.where(F.col("row_no").isNotNull())
            .withColumn("date", parse_ymd("obs_date")).where(F.col("date").isNotNull()))
    latest = rows.groupBy("station", "date").agg(
        F.max_by(F.struct(*[F.col(c) for c in ("obs_date", *raw_ops.RAW_READINGS)]),
                 F.struct("fetched_at", "run_id")).alias("r"))
    pages = raw_ops.encode_raw(latest.select("station", "date", "r.*"), keys=("station", "date"))
    both = exports.alias("e").join(pages.alias("p"), ["station", "date"])
    groups = {"temperature": ["temp_day", "temp_evening"], "pressure": ["pressure_day", "pressure_evening"],
              "cloud": [c for c in ENCODED_MEASURES if c.startswith("cloud_")],
              "wind": [c for c in ENCODED_MEASURES if c.startswith("wind_")]}
    differs = {g: F.greatest(*[(F.col(f"e.{c}") != F.col(f"p.{c}")).cast("int") for c in cols]) == 1
               for g, cols in groups.items()}
    any_diff = differs["temperature"] | differs["pressure"] | differs["cloud"] | differs["wind"]
    return both.groupBy("station").agg(
        F.count(F.lit(1)).alias("days_compared"), F.count_if(~any_diff).alias("days_agreeing"),
        *[F.count_if(d).alias(f"{g}_differs") for g, d in differs.items()])
