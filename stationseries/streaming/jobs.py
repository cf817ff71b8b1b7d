"""Streaming versions of the ingestion jobs.

Each reads a stored table as a file stream, runs the same operators as the
batch job, and writes with a checkpoint under the shared folder, so that a
stopped query resumes where it left off:

- encoding appends to a Parquet file sink, which commits each micro-batch
  exactly once;
- page extraction appends every fetch's rows (exactly once) and the current
  extraction of each page is resolved when the table is read, so a late fetch
  replaces an earlier one however late it arrives;
- each batch of exports appends its latest row per station and day to a table
  partitioned by month, and the current row is resolved when that table is
  read, so a replayed batch changes nothing.

``trigger(availableNow=True)`` processes what has arrived and stops; without
it the same queries run continuously.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import collection as col
from ..operators import raw as raw_ops
from ..session import ship_package
from ..sources.sinks import shared_root
from ..sources.tables import raw_schema, table_path


def _root(spark: SparkSession, name: str, data_dir: str) -> str:
    root = shared_root(spark)
    if root is None:
        raise RuntimeError("streaming jobs need spark.checkpoint.dir (a shared folder)")
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{root}/stationseries/streams/{name}/{tag}"


def read_stream(spark: SparkSession, data_dir: str, table: str, batch_bytes: int = 256 << 20) -> DataFrame:
    """A stored table (one file or a folder of files) as a file stream, with the
    schema of the stored files. A batch takes files up to ``batch_bytes``, so that many
    small files need few batches."""
    schema = spark.read.parquet(table_path(data_dir, table)).schema
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{data_dir.rstrip('/')}/{table}*.parquet"))


def _run(writer, available_now: bool):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def stream_encode_raw(spark: SparkSession, data_dir: str, available_now: bool = True) -> DataFrame:
    """Encode RAW exports as they arrive, appending to the ENCODED table."""
    base = _root(spark, "encode_raw", data_dir)
    encoded = raw_ops.encode_raw(read_stream(spark, data_dir, "raw_observations"))
    writer = (encoded.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{base}/checkpoint").option("path", f"{base}/table"))
    _run(writer, available_now)
    return spark.read.parquet(f"{base}/table")


def stream_page_ingest(spark: SparkSession, data_dir: str, available_now: bool = True) -> DataFrame:
    """Extract RAW rows from diary pages as they are stored; the result keeps
    the rows of the latest fetch of each run, station and month."""
    ship_package(spark)
    base = _root(spark, "page_ingest", data_dir)
    extracted = col.extract_pages(read_stream(spark, data_dir, "diary_pages"))
    writer = (extracted.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{base}/checkpoint").option("path", f"{base}/fetches"))
    _run(writer, available_now)
    return col.page_raw_rows(col.latest_extraction(spark.read.parquet(f"{base}/fetches")))


def append_latest(rows: DataFrame, table: str) -> None:
    """Append the latest of these RAW rows per station and day to ``table``.
    Rebalancing by month writes few files for small months and splits large ones."""
    latest = raw_ops.pick_latest(raw_ops.dated_raw(rows)).withColumn("month", F.date_format("date", "yyyy-MM"))
    latest.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(table)


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The current row per station and day of what ``append_latest`` wrote."""
    schema = raw_ops.dated_raw(spark.createDataFrame([], raw_schema().add("loaded_at", "timestamp"))).schema
    return raw_ops.pick_latest(spark.read.schema(schema).parquet(table)).select(*raw_ops.CURRENT_COLUMNS)


def stream_latest_observations(spark: SparkSession, data_dir: str, available_now: bool = True) -> DataFrame:
    """Keep the current row per station and day while RAW exports arrive."""
    base = _root(spark, "latest_by_month", data_dir)
    table = f"{base}/table"
    writer = (read_stream(spark, data_dir, "raw_observations").writeStream
              .option("checkpointLocation", f"{base}/checkpoint")
              .foreachBatch(lambda batch, _: append_latest(batch, table)))
    _run(writer, available_now)
    return read_latest(spark, table)
