"""Readers for the stored tables, with declared schemas for the file formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions.vocab import ENCODED_MEASURES, RAW_COLUMNS
from .sinks import write_files

TABLES = ("weather_stations", "collection_runs", "diary_pages", "raw_observations",
          "run_log", "weekly_uploads")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def encoded_schema(with_keys: bool = True) -> T.StructType:
    """ENCODED rows: date text, four readings, 24 flags and two speeds."""
    fields = []
    if with_keys:
        fields += [T.StructField("station", T.StringType()), T.StructField("file_name", T.StringType())]
    fields.append(T.StructField("obs_date", T.StringType()))
    for name in ENCODED_MEASURES:
        is_flag = not (name.startswith(("temp_", "pressure_")) or name.endswith("_ms"))
        fields.append(T.StructField(name, T.IntegerType() if is_flag else T.DoubleType()))
    return T.StructType(fields)


def raw_schema(with_keys: bool = True) -> T.StructType:
    """RAW rows: the date and eight readings, all as text."""
    fields = []
    if with_keys:
        fields += [T.StructField("station", T.StringType()), T.StructField("run_id", T.LongType())]
    fields += [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
    return T.StructType(fields)


def read_uploads(spark: SparkSession, data_dir: str, partial: bool = False) -> DataFrame:
    """Uploaded ENCODED rows, checked against the declared schema. A column that
    the table lacks is an error, or with ``partial`` left out."""
    df = read_table(spark, data_dir, "weekly_uploads")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in encoded_schema()
                      if not partial or f.name in df.columns])


def read_encoded_csv(spark: SparkSession, path: str, station: str | None = None) -> DataFrame:
    """Headed ENCODED CSV files (one or many, by glob), read with the declared
    schema rather than inferred; the file name is kept for provenance."""
    from pyspark.sql import functions as F

    df = (spark.read.schema(encoded_schema(with_keys=False))
          .option("header", True).option("enforceSchema", True).csv(path))
    name = F.regexp_extract(F.col("_metadata.file_name"), r"([^/]+)$", 1)
    st = F.lit(station) if station else F.upper(F.regexp_extract(name, r"^(.*)_[0-9]+\.csv$", 1))
    return df.select(st.alias("station"), name.alias("file_name"), *df.columns)


# Marks a missing value in written CSV files, so that it stays apart from an
# empty text (written as "").
CSV_NULL = "\\N"


def write_observations(df: DataFrame, path: str) -> None:
    """Write ENCODED rows as headed UTF-8 CSV, one folder per station and
    uploaded file; empty text is written quoted, missing values as \\N."""
    write_files(df, df, path, {"station": "station", "file_name": "file_name"}, ["obs_date", *ENCODED_MEASURES], {"nullValue": CSV_NULL})


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Headed ENCODED CSV files written by ``write_observations``, read with
    the declared schema (never inferred); station and file name come from the
    folder names."""
    schema = encoded_schema(with_keys=False)
    for key in ("station", "file_name"):
        schema = schema.add(key, T.StringType())
    df = (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8")
          .option("enforceSchema", True).option("nullValue", CSV_NULL).option("basePath", path).csv(path))
    return df.select("station", "file_name", *encoded_schema(with_keys=False).names)
