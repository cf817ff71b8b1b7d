"""Properties that hold for any input: results do not depend on partitioning or
row order, stations do not affect each other, and plans stay native."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from stationseries.operators import diagnostics as diag
from stationseries.operators import raw as raw_ops
from stationseries.operators import series as ser
from stationseries.operators import uploads as up
from stationseries.plans import  uploads

from conftest import rows_of_spark


def _shuffled(df, parts):
    return df.repartition(parts, F.rand(seed=parts)).sortWithinPartitions(F.rand(seed=3 * parts))


@pytest.mark.parametrize("job", [
    lambda u: up.monthly_averages(up.canonical(u)),
    lambda u: up.daily_series(u),
    lambda u: up.describe_temperatures(up.canonical(u)),
    lambda u: ser.interpolate_time(ser.densify_daily(up.daily_series(u))),
    lambda u: diag.series_moments(up.daily_series(u)),
], ids=["monthly", "daily", "describe", "interpolate", "moments"])
def test_upload_results_ignore_partitioning_and_order(spark, sf001, job):
    uploads_df = spark.read.parquet(f"{sf001}/weekly_uploads.parquet")
    base = rows_of_spark(job(uploads_df))
    for parts in (1, 7):
        assert rows_of_spark(job(_shuffled(uploads_df, parts))) == base


def test_current_rows_ignore_partitioning_and_order(spark, sf001):
    exports = spark.read.parquet(f"{sf001}/raw_observations.parquet")
    base = rows_of_spark(raw_ops.latest_observations(exports))
    assert rows_of_spark(raw_ops.latest_observations(_shuffled(exports, 5))) == base


def test_stations_do_not_affect_each_other(spark, sf001):
    exports = spark.read.parquet(f"{sf001}/raw_observations.parquet")
    daily = raw_ops.latest_observations(exports).select(
        "station", "date", raw_ops.encoded_columns()[0].alias("value"))
    one = daily.select("station").distinct().orderBy("station").first()[0]
    alone = daily.where(F.col("station") == one)
    for job in (lambda d: diag.acf(d), lambda d: ser.clip_iqr(d), lambda d: ser.standardize(d)):
        together = rows_of_spark(job(daily).where(F.col("station") == one))
        assert rows_of_spark(job(alone)) == together


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _global_windows(df) -> int:
    """Window operators without partition keys (a whole table in one task)."""
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    return sum(1 for n in nodes if n["class"].endswith("WindowExec") and not n.get("partitionSpec"))


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(uploads.available_years(spark, sf001))
    read = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "obs_date" in read and "temp_day" not in read


def test_window_check_detects_a_global_window(spark):
    from pyspark.sql import Window

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _global_windows(df) == 1
