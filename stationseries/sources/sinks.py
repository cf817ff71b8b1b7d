"""Where jobs write their tables.

A job writes into a folder of its own under the cluster's shared folder (or
one given by the caller), named by a fresh run identifier, so that a rerun
never overwrites or removes an earlier result.
"""

from __future__ import annotations

import datetime as _dt
import os
import re
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package, station_tasks


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def shared_root(spark: SparkSession) -> str | None:
    """The shared folder named by the session: ``spark.checkpoint.dir`` (or
    the context's checkpoint folder), else the SQL warehouse folder, which
    every session defines and which clusters keep on shared storage."""
    path = (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir", None))
    return path.rstrip("/") if path else None


def job_dir(spark: SparkSession, job: str, output_dir: str | None = None) -> str | None:
    """A fresh folder for one run of ``job``; None when there is nowhere to write."""
    root = output_dir.rstrip("/") if output_dir else shared_root(spark)
    if root is None:
        return None
    return f"{root}/stationseries/{job}/{new_run_id()}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (never replacing existing data) and read it back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


# Each task moves its own files into place. By default one process moves all of them
# at the end, one after another. Every job
# writes to a new folder, so no reader can meet the files of an unfinished one.
MANY_FILES = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
              quote_all: bool = False, null_value: str | None = None) -> None:
    """Write headed UTF-8 CSV files; ``null_value`` marks missing values so
    that they stay apart from empty text."""
    writer = (df.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8")
              .option("quoteAll", quote_all).options(**MANY_FILES))
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


# Standard CSV: a quote within quotes is doubled, line breaks stay, \\N is a missing value.
CSV_FILE = {"nullValue": "\\N", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system names it; None where it is no mounted folder."""
    if not path.startswith("/"):
        return "/" + path.removeprefix("file:").lstrip("/") if path.startswith("file:/") else None
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    return path if default.startswith("file:") else None


_ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def folder_name(column: str, value: str | None) -> str:
    """The folder of one value of a partition column, as Spark names it."""
    return f"{column}=" + (_ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", value) if value else "__HIVE_DEFAULT_PARTITION__")


def _write_local(root: str, folders: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}.csv"
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for values, group in groupby(rows, key=lambda row: row[:-1]):
            folder = os.path.join(root, *map(folder_name, folders, values))
            os.makedirs(folder, exist_ok=True)
            unfinished = f"{folder}/.{name}.{task.taskAttemptId()}"
            with open(unfinished, "w", encoding="utf-8", newline="") as file:
                file.writelines(f"{row[-1]}\n" for row in group)
            os.replace(unfinished, f"{folder}/{name}")  # a task that runs twice leaves one whole file
        yield from ()
    return run


def write_files(rows: DataFrame, owners: DataFrame, path: str, folders: dict[str, str] | None = None,
                columns: list[str] | None = None, options: dict[str, str] | None = None) -> None:
    """One headed CSV file for each of ``owners``, also where ``rows`` has none for it.

    ``folders`` gives the folder names and the columns whose values they hold,
    by default ``of=<station>``; ``columns`` are those of the files, ``options`` those of
    Spark's CSV writer. A fixed number of tasks shares the files: by their size alone,
    thousands of small ones would go to one task.

    In a mounted folder the tasks write the files themselves: Spark's writer starts a
    process for the permissions of each file and folder there, which takes far longer than
    writing a small file. Spark's writer serves any other storage."""
    folders, columns = folders or {"of": "station"}, columns or rows.columns
    keys = [F.col(column).cast("string").alias(folder) for folder, column in folders.items()]
    heads = owners.select(*keys, F.lit(0).alias("place"), F.lit(",".join(columns)).alias("line")).distinct()
    lines = heads.union(rows.select(*keys, F.lit(1), F.to_csv(F.struct(*columns), options or CSV_FILE)))
    lines = (lines.repartition(station_tasks(rows.sparkSession), *folders).sortWithinPartitions(*folders, "place", "line")
             .select(*folders, "line"))
    root = local_folder(rows.sparkSession, path)
    if root is None:
        lines.write.mode("errorifexists").options(**MANY_FILES).partitionBy(*folders).text(path)
        return
    ship_package(rows.sparkSession)
    os.makedirs(root)  # fails where something was written before
    lines.mapInArrow(_write_local(root, list(folders)), "done int").write.format("noop").mode("overwrite").save()
    open(f"{root}/_SUCCESS", "x").close()


def read_files(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """The rows of ``write_files``, with the value that each file is ``of``;
    without ``header``, the first line of each file is a row too."""
    return (spark.read.schema(T.StructType([*schema.fields, T.StructField("of", T.StringType())]))
            .options(header=header, multiLine=True, **CSV_FILE).csv(path))
