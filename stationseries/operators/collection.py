"""Collection runs, stored diary pages and run logs.

Stored pages are shuffled once, by page key; each page's latest fetch is picked
there and only that one is parsed. A stream can't know which fetch is the last,
so it parses all, and the latest is picked from the extracted rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import parse_month_label, parse_ymd
from ..functions.vocab import RAW_COLUMNS
from ..session import bound_batches, task_count

PAGE_KEY = ["run_id", "station", "year", "month"]

EXTRACTED_SCHEMA = T.StructType(
    [T.StructField("station", T.StringType()), T.StructField("run_id", T.LongType()),
     T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
     T.StructField("fetched_at", T.TimestampType()), T.StructField("http_status", T.IntegerType()),
     T.StructField("has_table", T.BooleanType()),
     T.StructField("row_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

RAW_PAGE_COLUMNS = ["station", "run_id", "year", "month", "row_no", *RAW_COLUMNS]


PAGES_AT_ONCE = 64  # parsed before their rows are handed on: a month's page can hold 70 KB


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from stationseries.sources.diary_html import extract_rows

    marker = (None,) * len(RAW_COLUMNS)
    for whole in batches:
        for start in range(0, whole.num_rows, PAGES_AT_ONCE):
            batch = whole.slice(start, PAGES_AT_ONCE)
            page, row_no, cells, tables = [], [], [], []
            for i, (year, month, status, html) in enumerate(zip(
                    *(batch.column(c).to_pylist() for c in ("year", "month", "http_status", "html")))):
                readable = status == 200 and html is not None
                has_table, rows = extract_rows(html, year, month) if readable else (False, [])
                page += [i] * (len(rows) + 1)
                row_no += [None, *range(1, len(rows) + 1)]
                cells += [marker, *rows]
                tables += [has_table] * (len(rows) + 1)
            of_page = batch.select(["station", "run_id", "year", "month", "fetched_at", "http_status"]).take(pa.array(page, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [*of_page.columns, pa.array(tables, pa.bool_()), pa.array(row_no, pa.int32()), *(pa.array(c, pa.string()) for c in zip(*cells))],
                names=[f.name for f in EXTRACTED_SCHEMA])


def latest_fetches(pages: DataFrame) -> DataFrame:
    """The latest fetch of each page, whatever its status; of fetches at the
    same time, a good one. Only good fetches keep their HTML."""
    good = F.col("http_status") == 200
    order = F.struct("fetched_at", F.coalesce(good, F.lit(False)).alias("good"))
    fetch = F.struct("fetched_at", "http_status", F.when(good, F.col("html")).alias("html"))
    n = task_count(pages.sparkSession)
    return (pages.where(F.col("fetched_at").isNotNull()).select(*PAGE_KEY, order.alias("_order"), fetch.alias("_fetch"))
            .repartition(n, *PAGE_KEY).groupBy(*PAGE_KEY).agg(F.max_by("_fetch", "_order").alias("_fetch"))
            .select(*PAGE_KEY, "_fetch.*"))


def extract_latest(pages: DataFrame) -> DataFrame:
    """The rows of ``extract_pages`` for each page's latest fetch only."""
    bound_batches(pages.sparkSession)
    return latest_fetches(pages).mapInArrow(_extract_batches, EXTRACTED_SCHEMA)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Every fetch as a marker row (``row_no`` null) with its status code and
    whether it holds a diary table; readable fetches (status 200, html present)
    add one row per kept day row, numbered from 1. Parsing is
    CPU-bound, so pages are spread over all tasks by page key first: a stored
    row group can hold thousands of pages, and moving the HTML costs far less
    than parsing it in one task.
    """
    bound_batches(pages.sparkSession)
    fetches = pages.select("station", "run_id", "year", "month", "fetched_at", "http_status", "html")
    n = task_count(pages.sparkSession)
    return fetches.repartition(n, *PAGE_KEY).mapInArrow(_extract_batches, EXTRACTED_SCHEMA)


def latest_extraction(extracted: DataFrame) -> DataFrame:
    """Keep the rows of each page key's latest fetch (whatever its status, so
    a failed latest fetch gives no rows), each once.

    The window and the de-duplication share one hash partitioning on the page
    key (one month of one run, at most 31 rows per fetch), so there is one
    shuffle of extracted rows and none of HTML.
    """
    w = Window.partitionBy(*PAGE_KEY)
    latest = extracted.withColumn("_last", F.max("fetched_at").over(w)).where(
        F.col("fetched_at") == F.col("_last"))
    once = Window.partitionBy(*PAGE_KEY, "row_no").orderBy("fetched_at")
    return latest.withColumn("_copy", F.row_number().over(once)).where(F.col("_copy") == 1) \
        .drop("_last", "_copy")


def page_raw_rows(extracted_latest: DataFrame) -> DataFrame:
    """The RAW table of the pages: day rows only, in the RAW layout."""
    return extracted_latest.where(F.col("row_no").isNotNull()).select(*RAW_PAGE_COLUMNS)


def month_manifest(runs: DataFrame) -> DataFrame:
    """Each requested month of each run; a run with a malformed or reversed
    range gives one row marked invalid."""
    start, end = parse_month_label("start_month"), parse_month_label("end_month")
    valid = start.isNotNull() & end.isNotNull() & (start <= end)
    months = F.when(valid, F.sequence(start, end, F.expr("interval 1 month"))) \
        .otherwise(F.array(F.lit(None).cast("date")))
    exploded = runs.select("run_id", "station", F.when(valid, "ok").otherwise("invalid_range").alias("status"),
                           F.posexplode(months).alias("_pos", "_m"))
    return exploded.select(
        "run_id", "station",
        F.when(F.col("_m").isNotNull(), F.col("_pos") + 1).cast("int").alias("seq"),
        F.year("_m").alias("year"), F.month("_m").alias("month"),
        F.date_format("_m", "MM.yyyy").alias("month_label"), "status")


def ingest_coverage(runs: DataFrame, pages: DataFrame, extracted: DataFrame) -> DataFrame:
    """Per valid run with stored pages and requested month: missing, http_error,
    no_table, empty or ok, with the count of RAW rows extracted."""
    manifest = month_manifest(runs).where(F.col("status") == "ok")
    manifest = manifest.join(pages.select("run_id").distinct(), "run_id", "left_semi")
    fetch = latest_extraction(extracted).groupBy(*PAGE_KEY).agg(
        F.max("http_status").alias("http_status"), F.max("has_table").alias("has_table"),
        F.count("row_no").alias("n_rows"), F.lit(True).alias("_stored"))
    joined = manifest.join(fetch, ["run_id", "station", "year", "month"], "left")
    status = (F.when(F.col("_stored").isNull(), "missing")
              .when(F.col("http_status") != 200, "http_error")
              .when(~F.coalesce(F.col("has_table"), F.lit(False)), "no_table")
              .when(F.col("n_rows") == 0, "empty")
              .otherwise("ok"))
    return joined.select("run_id", "station", "year", "month", status.alias("status"),
                         F.when(status == "ok", F.col("n_rows")).otherwise(F.lit(0)).cast("long")
                         .alias("rows"))


def resume_stopped_runs(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Months still to fetch for every stopped run with a valid range."""
    stopped = runs.where(F.col("finished_at").isNull())
    manifest = month_manifest(stopped).where(F.col("status") == "ok")
    stored = (pages.where(F.col("http_status") == 200)
              .select("run_id", "year", "month").distinct())
    return (manifest.join(stored, ["run_id", "year", "month"], "left_anti")
            .select("run_id", "station", "year", "month", "month_label", "seq"))


def collection_plan(runs: DataFrame, pages: DataFrame, exports: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Ranges of months that each station still lacks.

    A month is done when a valid run that started after its last day holds an export
    row or a good fetch for it. ``as_of`` is the day of the plan, by default that of
    the latest run; only months that ended before it are planned."""
    manifest = month_manifest(runs).where(F.col("status") == "ok")
    asked = manifest.select("run_id", "station", F.make_date("year", "month", F.lit(1)).alias("first"))
    valid = asked.select("run_id", "station").distinct().join(runs.select("run_id", F.to_date("started_at").alias("started")), "run_id")
    held = (exports.select("run_id", F.trunc(parse_ymd("obs_date"), "month").alias("first")).where(F.col("first").isNotNull())
            .union(pages.where(F.col("http_status") == 200).select("run_id", F.make_date("year", "month", F.lit(1)))).distinct())
    done = (held.join(valid, "run_id").where(F.col("started") > F.last_day("first")).select("station", "first").distinct())
    end = as_of if as_of is not None else runs.agg(F.max(F.to_date("started_at"))).scalar()
    last = F.add_months(F.trunc(end, "month"), -1)  # the last month that ended before the day
    span = asked.groupBy("station").agg(F.min("first").alias("start")).where(F.col("start") <= last)
    months = span.select("station", F.explode(F.sequence(F.col("start"), last, F.expr("interval 1 month"))).alias("first"))
    order = Window.partitionBy("station").orderBy("first")
    left = months.join(done, ["station", "first"], "left_anti")
    gaps = left.withColumn("gap", F.add_months("first", -F.row_number().over(order))).groupBy("station", "gap").agg(
        F.min("first").alias("start"), F.max("first").alias("end"), F.count("*").cast("int").alias("months"))
    return gaps.select("station", F.date_format("start", "MM.yyyy").alias("start_month"),
                       F.date_format("end", "MM.yyyy").alias("end_month"), "months")


def log_level_summary(log: DataFrame) -> DataFrame:
    """Lines per run log, and lines that mention each level anywhere."""
    v = F.col("value")
    return log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(v.contains("ERROR")).alias("errors"),
        F.count_if(v.contains("WARNING")).alias("warnings"),
        F.count_if(v.contains("INFO")).alias("info"))
