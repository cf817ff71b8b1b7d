"""Streaming jobs end where the batch jobs do, and resume without repeats."""

from __future__ import annotations

from stationseries.operators import raw as raw_ops
from stationseries.streaming import jobs


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_encode_equals_batch_and_resumes(spark, sf001):
    first = jobs.stream_encode_raw(spark, sf001)
    batch = raw_ops.encode_raw(spark.read.parquet(f"{sf001}/raw_observations.parquet"))
    _same(first, batch)
    _same(jobs.stream_encode_raw(spark, sf001), batch)


def test_stream_latest_equals_batch(spark, sf001):
    stream = jobs.stream_latest_observations(spark, sf001)
    batch = raw_ops.latest_observations(spark.read.parquet(f"{sf001}/raw_observations.parquet"))
    _same(stream, batch)
    _same(jobs.stream_latest_observations(spark, sf001), batch)


def _split_table(src: str, folder, table: str, sort_col: str):
    """Write a stored table as two files in ``folder``: the earlier half under
    the table's own name, the later half as a second file that arrives later."""
    import pyarrow.parquet as pq

    data = pq.read_table(f"{src}/{table}.parquet").sort_by(sort_col)
    half = data.num_rows // 2
    pq.write_table(data.slice(0, half), str(folder / f"{table}.parquet"))
    return lambda: pq.write_table(data.slice(half), str(folder / f"{table}_late.parquet"))


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path):
    from stationseries.streaming.jobs import read_stream

    table = spark.read.parquet(f"{sf001}/raw_observations.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "data" / "raw_observations.parquet"))
    stream = read_stream(spark, str(tmp_path / "data"), "raw_observations")
    query = (stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state"))
             .trigger(availableNow=True).start(str(tmp_path / "out")))
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == table.count()


def test_many_small_files_need_one_batch(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/raw_observations.parquet")
    table.limit(500).repartition(6).write.parquet(str(tmp_path / "data" / "raw_observations.parquet"))
    query = (jobs.read_stream(spark, str(tmp_path / "data"), "raw_observations").writeStream.format("parquet")
             .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start(str(tmp_path / "out")))
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [500]
