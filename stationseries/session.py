"""Spark session settings that the jobs assume."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with
# skew splitting (one station can hold a large share of the rows), and Arrow
# batches for the few grouped NumPy kernels.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "stationseries", conf: dict | None = None) -> SparkSession:
    """A session with the package's settings; for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.driver.memory"] = "8g"
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to a session made elsewhere."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers once per application, so that
    grouped kernels can import it wherever the driver was started."""
    import shutil
    import tempfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="stationseries-pkg-")
    archive = shutil.make_archive(os.path.join(out, "stationseries"), "zip",
                                  os.path.dirname(pkg), os.path.basename(pkg))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def materialize(df):
    """Cut the lineage of an expensive intermediate result that several
    branches read, so that its kernels run once.

    With a checkpoint folder (the cluster's shared ``spark.checkpoint.dir``)
    the rows are written there, so a lost executor does not force the
    kernels to run again; without one they are persisted.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()


BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python tasks in batches of a few megabytes. Spark counts rows
    only, and 10,000 rows that hold a web page each are hundreds of megabytes."""
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def task_count(spark: SparkSession) -> int:
    """Tasks to spread per-group kernels over: the shuffle partition setting,
    or the default parallelism when that setting is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(int(value), 1)
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism


LEAST_STATION_TASKS = 32


def station_tasks(spark: SparkSession) -> int:
    """Tasks to deal whole stations to: enough to hold few stations each, also
    where the session asks for few shuffle partitions."""
    return max(task_count(spark), LEAST_STATION_TASKS)
