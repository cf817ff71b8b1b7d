"""Jobs over RAW exports: current rows, encoding and monthly averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import month_key
from ..functions.vocab import (CLOUD_LABELS, CLOUD_SUFFIXES, PARTS, RAW_COLUMNS,
                               RAW_READINGS, WIND_DIRECTIONS, WIND_SUFFIXES)
from ..operators import raw as ops
from ..operators import uploads as up
from ..sources.sinks import job_dir, write_parquet
from ..sources.tables import raw_schema, read_table


def upsert_latest(rows: DataFrame, table: str) -> None:
    """Bring the current table at ``table`` up to date with RAW rows.

    The table keeps what was current before; only rows that win over the current
    row of their station and day are added, in the months that they belong to.
    The same rows again therefore change nothing, and no file is ever replaced,
    so readers and a repeated run are safe at any time."""
    new = ops.pick_latest(ops.dated_raw(rows))
    spark = rows.sparkSession
    new.limit(0).withColumn("month", month_key(F.col("date"))).write.mode("append").partitionBy("month").parquet(table)
    current = read_current(spark, table)
    winners = ops.pick_latest(current.unionByName(new))
    added = winners.subtract(current).withColumn("month", month_key(F.col("date")))
    added.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(table)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current row of each station and day of a table kept by ``upsert_latest``."""
    schema = ops.dated_raw(spark.createDataFrame([], raw_schema().add("loaded_at", "timestamp"))).schema
    return ops.pick_latest(spark.read.schema(schema).parquet(table))


def latest_observations(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge all export runs into one current row per station and day.

    The rows go to the current table at ``table``, by default a new one."""
    table = table or job_dir(spark, "latest_observations")
    rows = read_table(spark, data_dir, "raw_observations")
    if table is None:
        return ops.latest_observations(rows)
    upsert_latest(rows, table)
    return read_current(spark, table).select(*ops.CURRENT_COLUMNS)


def encode_raw_observations(spark: SparkSession, data_dir: str, missing: str = "zero") -> DataFrame:
    """Every RAW export row encoded into the ENCODED shape, written as a table;
    missing readings become 0, or stay missing with ``missing="null"``."""
    encoded = ops.encode_raw(read_table(spark, data_dir, "raw_observations"), missing=missing)
    out = job_dir(spark, "encode_raw_observations")
    return encoded if out is None else write_parquet(encoded, out)


def raw_to_monthly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """RAW exports to monthly mean temperatures: current rows, encoded,
    mean-filled per station, °F added, averaged per month, written."""
    current = ops.latest_observations(read_table(spark, data_dir, "raw_observations"))
    encoded = ops.encode_raw(current.withColumn("obs_date", F.date_format("date", "yyyy-MM-dd"))
                             .withColumn("file_name", F.lit(None).cast("string")),
                             keys=("station", "file_name"))
    # Encoded RAW text has no missing values, so the station mean fill is a no-op.
    monthly = up.monthly_averages(up.canonical(encoded, fill=False))
    out = job_dir(spark, "raw_to_monthly_averages")
    return monthly if out is None else write_parquet(monthly, out)


# ---------------------------------------------------------------- DuckDB SQL

RAW_DATE_SQL = ("CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
                "THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END")

LATEST_OBSERVATIONS_SQL = f"""
WITH d AS (SELECT *, {RAW_DATE_SQL} AS date FROM raw_observations),
r AS (
  SELECT *, row_number() OVER (PARTITION BY station, date ORDER BY loaded_at DESC, run_id DESC,
    {", ".join(f"encode({c})" for c in RAW_COLUMNS)}) AS rn
  FROM d WHERE date IS NOT NULL
)
SELECT station, date, run_id, loaded_at, {", ".join(RAW_READINGS)} FROM r WHERE rn = 1
"""

_WS = "[\\s\\x{00a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{0085}\\x{1c}-\\x{1f}]"
_NWS = _WS.replace("[", "[^", 1)


def _temp_sql(c: str) -> str:
    return (f"coalesce(TRY_CAST(replace(replace(replace({c}, '+', ''), '−', '-'), 'Неизвестно', '0') "
            f"AS DOUBLE), 0.0)")


def _encoded_sql() -> str:
    cols = [f"{_temp_sql('temp_day')} AS temp_day",
            "coalesce(TRY_CAST(pressure_day AS DOUBLE), 0.0) AS pressure_day",
            f"{_temp_sql('temp_evening')} AS temp_evening",
            "coalesce(TRY_CAST(pressure_evening AS DOUBLE), 0.0) AS pressure_evening"]
    for part in PARTS:
        cols += [f"CAST(coalesce(cloud_{part} = '{label}', false) AS INTEGER) AS cloud_{part}_{s}"
                 for label, s in zip(CLOUD_LABELS, CLOUD_SUFFIXES)]
    for part in PARTS:
        w = f"coalesce(wind_{part}, '')"
        last = f"regexp_extract({w}, '({_NWS}+){_WS}*$', 1)"
        first = f"regexp_extract({w}, '^{_WS}*({_NWS}+)', 1)"
        cols.append(f"CASE WHEN contains({w}, 'м/с') THEN coalesce(TRY_CAST(replace({last}, 'м/с', '') "
                    f"AS DOUBLE), 0.0) ELSE 0.0 END AS wind_{part}_ms")
        cols += [f"CAST({first} = '{d}' AS INTEGER) AS wind_{part}_{s}"
                 for d, s in zip(WIND_DIRECTIONS, WIND_SUFFIXES)]
    return ",\n  ".join(cols)


ENCODED_COLUMNS_SQL = _encoded_sql()

ENCODE_RAW_OBSERVATIONS_SQL = f"""
SELECT station, run_id, obs_date,
  {ENCODED_COLUMNS_SQL}
FROM raw_observations
"""

RAW_TO_MONTHLY_AVERAGES_SQL = f"""
WITH cur AS ({LATEST_OBSERVATIONS_SQL}),
enc AS (SELECT station, date, {ENCODED_COLUMNS_SQL} FROM cur),
canon AS (
  SELECT station, date,
    coalesce(temp_day, avg(temp_day) OVER (PARTITION BY station)) AS temperature_day,
    coalesce(temp_evening, avg(temp_evening) OVER (PARTITION BY station)) AS temperature_evening
  FROM enc
)
SELECT station, strftime(date, '%Y-%m') AS month,
  round_even(favg(temperature_day) * 100, 0) / 100 AS temperature_day,
  round_even(favg(temperature_evening) * 100, 0) / 100 AS temperature_evening,
  round_even(favg(temperature_day * 9 / 5 + 32) * 100, 0) / 100 AS temperature_day_fahrenheit,
  round_even(favg(temperature_evening * 9 / 5 + 32) * 100, 0) / 100 AS temperature_evening_fahrenheit
FROM canon GROUP BY 1, 2
"""
