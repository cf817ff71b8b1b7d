"""The joint station history and the statistics on it, recounted in plain Python."""

from __future__ import annotations

import datetime as dt
import re
import math
from decimal import Decimal

import pytest

from stationseries.functions.expressions import exact_sum
from stationseries.sources.tables import read_table


ARRIVALS = [("A", "2020-01-1", "export", "2020-02-01", 1, 0, "+1"), ("A", "2020-01-01", "page", "2020-02-01", 9, 1, "2"),
            ("A", "2020-01-01", "export", "2020-02-02", 1, 0, "1"), ("A", "2020-01-01", "page", "2020-02-03", 1, 1, "−3"),
            ("A", "2020-01-01", "page", "2020-02-04", 1, 1, "-3"), ("A", "2020-01-01", "export", "2020-02-05", 1, 0, "1"),
            ("A", "2020-01-02", "page", "2020-02-05", 1, 2, "Неизвестно"), ("A", "2020-02-30", "page", "2020-02-05", 1, 3, "5")]


def in_range(value, low=-60, high=60):
    return value is not None and low <= value <= high


def test_exact_sum_takes_readings_of_any_length(spark):
    values = [0.1, 0.2, -0.3, 1 / 3, 1e-7, None, -0.0, 799.999]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    want = sum(Decimal(repr(v)) for v in values if v is not None)
    assert df.agg(exact_sum("v")).first()[0] == want
    assert df.limit(0).agg(exact_sum("v")).first()[0] == 0
