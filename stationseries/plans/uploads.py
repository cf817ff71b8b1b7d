"""Jobs over uploaded ENCODED files: the CANONICAL table and what is read from it.

Each job takes a session and the folder that holds the stored tables, and
returns a DataFrame. The SQL constants state the same results for DuckDB over
the stored tables (registered as views under their names); the tests compare
the jobs with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.vocab import CANONICAL_MEASURES, ENCODED_MEASURES, FAHRENHEIT, TEMPERATURES
from ..operators import uploads as ops
from ..sources.sinks import job_dir, read_files, write_csv, write_files, write_parquet
from ..sources.tables import read_observations as read_csv_observations
from ..sources.tables import CSV_NULL, read_uploads, write_observations


def canonical_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.canonical(read_uploads(spark, data_dir))


def process_uploads(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Uploaded ENCODED rows to the CANONICAL table.

    Reads the uploads with the declared ENCODED schema, writes the missing-value
    profile taken before filling, then writes the CANONICAL table and returns it.
    Without a shared folder the table is returned unwritten.
    """
    uploads = read_uploads(spark, data_dir)
    canon = ops.canonical(uploads)
    out = job_dir(spark, "process_uploads", output_dir)
    if out is None:
        return canon
    write_parquet(ops.null_profile(uploads), f"{out}/null_profile")
    return write_parquet(canon, f"{out}/canonical")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of missing values per station and column, before filling."""
    return ops.null_profile(read_uploads(spark, data_dir))


def monthly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperatures (°C and °F) per station and month, to 2 places."""
    return ops.monthly_averages(canonical_table(spark, data_dir))


def filter_observations(spark: SparkSession, data_dir: str, min_day: float | None = None,
                        min_evening: float | None = None, date_from: str | None = None,
                        date_to: str | None = None) -> DataFrame:
    """CANONICAL rows meeting optional minimum temperatures and date range."""
    return ops.filter_observations(canonical_table(spark, data_dir), min_day, min_evening,
                                   date_from, date_to)


def _latest_date(canon: DataFrame):
    """The latest date present, as a scalar subquery: the default probe."""
    return canon.agg(F.max("date")).scalar()


def month_stats(spark: SparkSession, data_dir: str, year: int | None = None,
                month: int | None = None) -> DataFrame:
    """A month's day temperatures per station with the month's mean and median.

    Without a year and month, the month of the latest date present is used.
    """
    canon = canonical_table(spark, data_dir)
    if year is not None and month is not None:
        return ops.month_stats(canon, year, month)
    probe = _latest_date(canon)
    return ops.month_stats(canon, F.year(probe), F.month(probe))


def lookup_date(spark: SparkSession, data_dir: str, probe: str | None = None) -> DataFrame:
    """Look one date up per station (by default the latest date present)."""
    canon = canonical_table(spark, data_dir)
    if probe is not None:
        return ops.lookup_date(canon, F.lit(probe).cast("date"))
    return ops.lookup_date(canon, _latest_date(canon))


def describe_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of each temperature column per station (exact quartiles)."""
    return ops.describe_temperatures(canonical_table(spark, data_dir), exact=True)


def approx_describe_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temperature summary with sketched quartiles, for very many stations."""
    return ops.describe_temperatures(canonical_table(spark, data_dir), exact=False)


def available_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct years of each station's readable dates."""
    return ops.available_years(read_uploads(spark, data_dir))


def ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date-ordered series behind each station's whole-period chart."""
    return ops.ordered_series(canonical_table(spark, data_dir))


def page_rows(spark: SparkSession, data_dir: str, offset: int | None = None) -> DataFrame:
    """One page of 100 CANONICAL rows at an offset, in a stable order; by default
    the page in the middle of the table."""
    if offset is None:
        offset = read_uploads(spark, data_dir).count() // 2 // 100 * 100
    return ops.page_rows(canonical_table(spark, data_dir), offset)


def read_observations(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the uploaded rows as headed CSV files, one per uploaded file, and
    read them back with the declared ENCODED schema: the exchange format of
    the uploads, checked by an exact round trip."""
    uploads = read_uploads(spark, data_dir)
    out = job_dir(spark, "read_observations", output_dir)
    if out is None:
        raise RuntimeError("read_observations needs a folder to write (spark.checkpoint.dir)")
    write_observations(uploads, out)
    return read_csv_observations(spark, out)


def export_observations(spark: SparkSession, data_dir: str, table: str = "processed",
                        output_dir: str | None = None, **filters) -> DataFrame:
    """Write the processed, filtered or monthly table as headed CSV files, one
    folder per station, and read them back. ``filters`` are those of
    ``filter_observations``; missing values are written as \\N."""
    jobs = {"processed": canonical_table, "filtered": filter_observations, "monthly": monthly_averages}
    if table not in jobs:
        raise ValueError(f"table must be one of {sorted(jobs)}")
    rows = jobs[table](spark, data_dir, **filters)
    out = job_dir(spark, "export_observations", output_dir)
    if out is None:
        raise RuntimeError("export_observations needs a folder to write (spark.checkpoint.dir)")
    write_csv(rows, out, partition_by=["station"], null_value=CSV_NULL)
    names = [c for c in rows.columns if c != "station"]
    back = (spark.read.schema(rows.select(*names, "station").schema).option("header", True)
            .option("nullValue", CSV_NULL).csv(out))
    return back.select(*rows.columns)


def export_csv(spark: SparkSession, data_dir: str, min_day: float | None = 0, min_evening: float | None = None,
               output_dir: str | None = None) -> DataFrame:
    """Write the processed, filtered and monthly tables as CSV, one file for each
    station and table, and report what the files hold: rows, first and last date."""
    out = job_dir(spark, "export_csv", output_dir)
    if out is None:
        raise RuntimeError("export_csv needs a folder to write (spark.checkpoint.dir)")
    canon = canonical_table(spark, data_dir)
    tables = {"processed": canon, "filtered": ops.filter_observations(canon, min_day, min_evening),
              "monthly": ops.monthly_averages(canon)}
    reports = []
    for name, table in tables.items():
        write_files(table, canon, f"{out}/{name}")
        text = T.StructType([T.StructField(c, T.StringType()) for c in table.columns])
        day = F.try_to_date("date", "yyyy-MM-dd") if "date" in table.columns else F.try_to_date("month", "yyyy-MM")
        reports.append(read_files(spark, f"{out}/{name}", text, header=False).groupBy(F.col("of").alias("station")).agg(
            F.lit(name).alias("dataset"), (F.count("*") - 1).alias("rows"), F.min(day).alias("first_date"), F.max(day).alias("last_date")))
    return reduce(DataFrame.union, reports)


def daily_series(spark: SparkSession, data_dir: str, target: str = "temp_day") -> DataFrame:
    """One value per upload station and date present."""
    return ops.daily_series(read_uploads(spark, data_dir), target)


# ---------------------------------------------------------------- DuckDB SQL

PARSED_DATE_SQL = ("CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
                   "THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END")

_FILLED = ",\n    ".join(
    f"coalesce(CAST({e} AS DOUBLE), avg(CAST({e} AS DOUBLE)) OVER (PARTITION BY station)) AS {c}"
    for e, c in zip(ENCODED_MEASURES, CANONICAL_MEASURES))

CANONICAL_SQL = f"""
WITH canon0 AS (
  SELECT station, file_name, {PARSED_DATE_SQL} AS date,
    {_FILLED}
  FROM weekly_uploads
)
SELECT *, temperature_day * 9 / 5 + 32 AS temperature_day_fahrenheit,
  temperature_evening * 9 / 5 + 32 AS temperature_evening_fahrenheit
FROM canon0
"""

DAILY_SERIES_SQL = f"""
SELECT station, date, CAST(arg_max(temp_day, (file_name, temp_day IS NOT NULL, -temp_day)) AS DOUBLE) AS value
FROM (SELECT *, {PARSED_DATE_SQL} AS date FROM weekly_uploads) u
WHERE date IS NOT NULL
GROUP BY station, date
"""

_ALL_T = TEMPERATURES + FAHRENHEIT

MONTHLY_AVERAGES_SQL = f"""
WITH canon AS ({CANONICAL_SQL})
SELECT station, strftime(date, '%Y-%m') AS month,
  {", ".join(f"round_even(favg({c}) * 100, 0) / 100 AS {c}" for c in _ALL_T)}
FROM canon WHERE date IS NOT NULL
GROUP BY 1, 2
"""

FILTER_OBSERVATIONS_SQL = f"SELECT * FROM ({CANONICAL_SQL}) canon"

MONTH_STATS_SQL = f"""
WITH canon AS ({CANONICAL_SQL}),
probe AS (SELECT date_trunc('month', max(date)) AS m FROM canon),
rows AS (SELECT c.* FROM canon c, probe p WHERE c.date >= p.m AND c.date < p.m + INTERVAL 1 MONTH)
SELECT station, date, temperature_day, temperature_day_fahrenheit,
  avg(temperature_day) OVER w AS month_mean_c,
  median(temperature_day) OVER w AS month_median_c,
  avg(temperature_day_fahrenheit) OVER w AS month_mean_f,
  median(temperature_day_fahrenheit) OVER w AS month_median_f
FROM rows WINDOW w AS (PARTITION BY station)
"""

DESCRIBE_TEMPERATURES_SQL = f"""
WITH canon AS ({CANONICAL_SQL}),
long AS (
  {" UNION ALL ".join(f"SELECT station, '{c}' AS column_name, {i + 1} AS ordinal, {c} AS v FROM canon"
                      for i, c in enumerate(_ALL_T))}
)
SELECT station, column_name, ordinal, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
  min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
  quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY 1, 2, 3
"""

AVAILABLE_YEARS_SQL = f"""
SELECT DISTINCT station, CAST(year(date) AS INTEGER) AS year
FROM (SELECT station, {PARSED_DATE_SQL} AS date FROM weekly_uploads) u
WHERE date IS NOT NULL
"""

NULL_PROFILE_SQL = f"""
WITH u AS (SELECT *, {PARSED_DATE_SQL} AS date FROM weekly_uploads),
long AS (
  SELECT station, 'date' AS column_name, count_if(date IS NULL) AS nulls, count(*) AS rows
  FROM u GROUP BY station
  {" ".join(f"UNION ALL SELECT station, '{c}', count_if({e} IS NULL), count(*) FROM u GROUP BY station"
            for e, c in zip(ENCODED_MEASURES, CANONICAL_MEASURES))}
)
SELECT station, column_name, nulls, rows, 100.0 * nulls / rows AS percent FROM long WHERE nulls > 0
"""

PAGE_ROWS_SQL = f"""
SELECT * FROM ({CANONICAL_SQL}) canon
ORDER BY station, date NULLS LAST, file_name, {", ".join(f"{c} NULLS FIRST" for c in CANONICAL_MEASURES + FAHRENHEIT)}
LIMIT 100 OFFSET (SELECT count(*) // 2 // 100 * 100 FROM weekly_uploads)
"""

ORDERED_SERIES_SQL = f"""
WITH canon AS ({CANONICAL_SQL})
SELECT station, CAST(row_number() OVER (PARTITION BY station ORDER BY date, file_name NULLS FIRST,
    temperature_day NULLS FIRST, temperature_evening NULLS FIRST, temperature_day_fahrenheit NULLS FIRST,
    temperature_evening_fahrenheit NULLS FIRST) AS INTEGER) AS row_no, date,
  temperature_day, temperature_evening, temperature_day_fahrenheit, temperature_evening_fahrenheit,
  strftime(min(date) OVER (PARTITION BY station), '%Y-%m') AS first_month,
  strftime(max(date) OVER (PARTITION BY station), '%Y-%m') AS last_month
FROM canon WHERE date IS NOT NULL
"""

_LOOKUP_PAIRS = "\n  UNION ALL ".join(
    ["SELECT station, row_no, 'file_name' AS parameter, file_name AS value FROM hits",
     "SELECT station, row_no, 'date', strftime(date, '%Y-%m-%d') FROM hits"]
    + [f"SELECT station, row_no, '{c}', CAST({c} AS VARCHAR) FROM hits" for c in CANONICAL_MEASURES + FAHRENHEIT])

LOOKUP_DATE_SQL = f"""
WITH canon AS ({CANONICAL_SQL}),
probe AS (SELECT max(date) AS p FROM canon),
b AS (SELECT station, min(date) AS first_date, max(date) AS last_date FROM canon GROUP BY station),
hits AS (SELECT c.*, CAST(row_number() OVER (PARTITION BY station ORDER BY file_name) AS INTEGER) AS row_no
         FROM canon c, probe WHERE c.date = probe.p),
st AS (
  SELECT b.*, CASE WHEN NOT coalesce(probe.p BETWEEN first_date AND last_date, false) THEN 'out_of_range'
                   WHEN b.station NOT IN (SELECT station FROM hits) THEN 'absent'
                   ELSE 'found' END AS status
  FROM b, probe
),
kv AS (
  {_LOOKUP_PAIRS}
)
SELECT st.station, st.status, st.first_date, st.last_date, kv.row_no, kv.parameter, kv.value
FROM st LEFT JOIN kv ON st.station = kv.station AND st.status = 'found'
"""

READ_OBSERVATIONS_SQL = f"""
SELECT station, file_name, obs_date, {", ".join(ENCODED_MEASURES)} FROM weekly_uploads
"""
