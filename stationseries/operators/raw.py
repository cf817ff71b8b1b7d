"""Operators on RAW rows: merging export runs, encoding, and the RAW union."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import (first_token, flag, parse_pressure, parse_temperature,
                                     parse_wind_speed, parse_ymd)
from ..functions.vocab import (CLOUD_LABELS, CLOUD_SUFFIXES, PARTS, RAW_COLUMNS, RAW_READINGS,
                               WIND_DIRECTIONS, WIND_SUFFIXES)


CURRENT_COLUMNS = ["station", "date", "run_id", "loaded_at", *RAW_READINGS]


def dated_raw(raw: DataFrame) -> DataFrame:
    """RAW rows with a real date, in the layout of the current table (the
    date text is kept for the final tie-break)."""
    return (raw.withColumn("date", parse_ymd("obs_date")).where(F.col("date").isNotNull())
            .select("station", "date", "run_id", "loaded_at", *RAW_COLUMNS))


def pick_latest(rows: DataFrame) -> DataFrame:
    """The winning row per station and date: largest ``loaded_at``, then
    ``run_id``, then the least RAW text in header order (a missing cell
    after any text).

    One partial aggregate keyed by station and date, so repeated deliveries
    collapse on the map side before the shuffle.
    """
    text = [x for c in RAW_COLUMNS for x in (F.col(c).isNull(), F.col(c))]
    order = F.struct(-F.unix_micros("loaded_at"), -F.col("run_id"), *text)
    row = F.struct("run_id", "loaded_at", *RAW_COLUMNS)
    picked = rows.groupBy("station", "date").agg(F.min_by(row, order).alias("r"))
    return picked.select("station", "date", "r.run_id", "r.loaded_at",
                         *[F.col(f"r.{c}").alias(c) for c in RAW_COLUMNS])


def latest_observations(raw: DataFrame) -> DataFrame:
    """One current row per station and day from all export runs; rows whose
    date does not read are left out."""
    return pick_latest(dated_raw(raw)).select(*CURRENT_COLUMNS)


def encoded_columns(missing: float | None = 0.0) -> list:
    """The 30 ENCODED columns computed from RAW text columns."""
    cols = [parse_temperature("temp_day", missing).alias("temp_day"),
            parse_pressure("pressure_day", missing).alias("pressure_day"),
            parse_temperature("temp_evening", missing).alias("temp_evening"),
            parse_pressure("pressure_evening", missing).alias("pressure_evening")]
    for part in PARTS:
        cols += [flag(F.col(f"cloud_{part}"), label).alias(f"cloud_{part}_{suffix}")
                 for label, suffix in zip(CLOUD_LABELS, CLOUD_SUFFIXES)]
    for part in PARTS:
        wind = F.col(f"wind_{part}")
        cols.append(parse_wind_speed(wind, missing).alias(f"wind_{part}_ms"))
        direction = first_token(wind)
        cols += [flag(direction, d).alias(f"wind_{part}_{s}")
                 for d, s in zip(WIND_DIRECTIONS, WIND_SUFFIXES)]
    return cols


def encode_raw(raw: DataFrame, keys: tuple[str, ...] = ("station", "run_id"), missing: str = "zero") -> DataFrame:
    """RAW text rows to the ENCODED shape: one narrow projection, no shuffle.

    A reading that is missing or does not read becomes 0, or with
    ``missing="null"`` stays missing, so that it can't bias a mean."""
    if missing not in ("zero", "null"):
        raise ValueError("missing must be 'zero' or 'null'")
    return raw.select(*keys, "obs_date", *encoded_columns(0.0 if missing == "zero" else None))


def append_batches(exports: DataFrame, page_rows: DataFrame) -> DataFrame:
    """All RAW rows from exports and from stored pages, duplicates kept."""
    cols = ["station", "run_id", "source", *RAW_COLUMNS]
    return (exports.withColumn("source", F.lit("export")).select(*cols)
            .unionByName(page_rows.withColumn("source", F.lit("page")).select(*cols)))
