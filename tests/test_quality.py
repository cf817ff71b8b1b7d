"""Validation, profiles, annotations and file splits of uploads."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from stationseries.sources.sinks import write_files
from stationseries.sources.tables import encoded_schema


def _uploads(spark, rows):
    schema = encoded_schema()
    full = []
    for station, file_name, obs_date, temp, flag in rows:
        vals = [station, file_name, obs_date] + [None] * (len(schema) - 3)
        vals[3] = temp
        vals[schema.names.index("cloud_day_clear")] = flag
        full.append(tuple(vals))
    return spark.createDataFrame(full, schema)


def test_many_small_files_are_written_by_many_tasks(spark, tmp_path):
    rows = spark.range(200).selectExpr("concat('S', id) AS station", "id AS reading")
    write_files(rows, rows, str(tmp_path / "files"))
    names = spark.read.text(str(tmp_path / "files")).select(F.regexp_extract("_metadata.file_name", "part-([0-9]+)", 1).alias("task"))
    assert names.distinct().count() > 8


def test_small_files_lie_where_spark_would_put_them(spark, tmp_path):
    names = ["a", "", None, "a/b", "a=b:c%", "[x]{y}^'\"*?#\\", "é м", "\x01\x7f"]
    rows = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "station string, reading int")
    write_files(rows, rows, f"file:{tmp_path}/ours")
    rows.withColumn("of", F.col("station")).write.partitionBy("of").csv(str(tmp_path / "sparks"))
    ours, sparks = ({f for f in os.listdir(tmp_path / d) if "=" in f} for d in ("ours", "sparks"))
    assert ours == sparks
    assert not list((tmp_path / "ours").rglob("*.crc"))  # Spark's writer leaves these, and is slow on small files
