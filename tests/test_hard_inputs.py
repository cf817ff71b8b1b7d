"""Readings that are extreme, missing or written in several ways, and the memory
and spread of the per-station kernels. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationseries.functions.expressions import exact_avg
from stationseries.kernels import stl
from stationseries.operators import collection, decompose, diagnostics
from stationseries.plans import raw


def test_mean_survives_values_too_large_for_a_decimal(spark):
    rows = spark.createDataFrame([("a", 1e30), ("a", 1.0), ("b", 0.1), ("b", 0.2), ("b", None), ("c", None)],
                                 "station string, value double")
    got = {r.station: r.mean for r in rows.groupBy("station").agg(exact_avg("value").alias("mean")).collect()}
    assert got == {"a": pytest.approx(5e29), "b": 0.15, "c": None}


def test_station_without_values_is_too_short_for_adf(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(k) for k in range(60)]
    noise = np.random.default_rng(1).normal(size=60)
    rows = [("none", d, None) for d in days] + [("some", d, float(v)) for d, v in zip(days, noise)]
    rows += [("short", d, 1.0 * k) for k, d in enumerate(days[:3])]
    got = {r.station: r for r in decompose.adf_test(
        spark.createDataFrame(rows, "station string, date date, value double")).collect()}
    assert got["some"].status == "ok" and got["some"].slope is not None
    for name in ("none", "short"):
        assert got[name].status == "too_short" and set(got[name][2:]) == {None}


def test_edge_weights_do_not_grow_with_new_lengths():
    stl._edge_kernel.cache_clear()
    for n in range(200, 300):
        stl.loess(np.arange(n, dtype=float)[None, :], 21)
    assert stl._edge_kernel.cache_info().currsize == 1


def test_many_stations_use_every_task(spark):
    rows = spark.range(2000).select(F.col("id").cast("string").alias("station"))

    def where(pdf):
        from pyspark import TaskContext
        return pdf[["station"]].assign(task=TaskContext.get().partitionId())

    counts = [r["count"] for r in diagnostics.per_station(rows, where, "station string, task int").groupBy("task").count().collect()]
    assert len(counts) == 8 and max(counts) < 1.3 * 250


def test_only_the_latest_fetch_is_read(spark):
    at = [dt.datetime(2025, 1, k) for k in (1, 2, 3)]
    rows = [("a", 1, 2024, 1, at[0], 200, "old"), ("a", 1, 2024, 1, at[1], 200, "new"), ("a", 1, 2024, 1, at[1], 200, "new"),
            ("a", 1, 2024, 2, at[0], 200, "old"), ("a", 1, 2024, 2, at[2], 500, "error page"),
            ("a", 1, 2024, 3, at[0], 404, None), ("a", 1, 2024, 3, at[0], 200, "good")]
    pages = spark.createDataFrame(rows, "station string, run_id long, year int, month int, fetched_at timestamp, "
                                        "http_status int, html string")
    latest = collection.latest_fetches(pages)
    assert {(r.month, r.http_status, r.html) for r in latest.collect()} == {(1, 200, "new"), (2, 500, None), (3, 200, "good")}
    assert latest.count() == 3
    plan = collection.extract_latest(pages)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_changed_exports_change_the_current_rows(spark, sf001, tmp_path):
    exports = spark.read.parquet(f"{sf001}/raw_observations.parquet")
    stations = [r.station for r in exports.select("station").distinct().orderBy("station").limit(2).collect()]
    folder = str(tmp_path)
    for name in stations:
        exports.where(F.col("station") == name).write.mode("overwrite").parquet(f"{folder}/raw_observations.parquet")
        spark.catalog.clearCache()
        assert {r.station for r in raw.latest_observations(spark, folder).select("station").distinct().collect()} == {name}
