"""Fixed vocabularies of the weather diaries and their encoded tables.

These values are part of the data format: diary pages show cloudiness as an
icon file, RAW text carries Russian labels and Cyrillic wind directions, and
the ENCODED and CANONICAL tables name one column per label.
"""

from __future__ import annotations

# Cloud icon file names on diary pages and the RAW label each one stands for.
CLOUD_ICONS = {
    "sun.png": "Ясно",
    "sunc.png": "Малооблачно",
    "suncl.png": "Переменная облачность",
    "dull.png": "Пасмурно",
}

# RAW cloud labels in ENCODED column order, with the English column suffixes.
CLOUD_LABELS = ["Ясно", "Малооблачно", "Переменная облачность", "Пасмурно"]
CLOUD_SUFFIXES = ["clear", "partly_cloudy", "variable", "overcast"]

# RAW text for an icon that is not one of the four, and for a cell with no icon.
UNKNOWN = "Неизвестно"
NO_DATA = "Нет данных"

# Wind directions (Cyrillic letters) in ENCODED column order, with suffixes.
WIND_DIRECTIONS = ["С", "СВ", "В", "ЮВ", "Ю", "ЮЗ", "З", "СЗ"]
WIND_SUFFIXES = ["n", "ne", "e", "se", "s", "sw", "w", "nw"]

# Unit that marks a wind speed in RAW text (metres per second).
WIND_UNIT = "м/с"

# RAW wind text of a calm.
CALM = "Штиль"

# Unicode minus sign used in some RAW temperatures.
UNICODE_MINUS = "−"

PARTS = ["day", "evening"]

# RAW reading columns, after obs_date, in export order.
RAW_READINGS = [
    "temp_day", "pressure_day", "cloud_day", "wind_day",
    "temp_evening", "pressure_evening", "cloud_evening", "wind_evening",
]
RAW_COLUMNS = ["obs_date"] + RAW_READINGS


def encoded_measures() -> list[str]:
    """The 30 ENCODED measure names, in file order."""
    cols = ["temp_day", "pressure_day", "temp_evening", "pressure_evening"]
    for part in PARTS:
        cols += [f"cloud_{part}_{s}" for s in CLOUD_SUFFIXES]
    for part in PARTS:
        cols.append(f"wind_{part}_ms")
        cols += [f"wind_{part}_{s}" for s in WIND_SUFFIXES]
    return cols


def canonical_measures() -> list[str]:
    """The 30 CANONICAL measure names, position by position with ENCODED."""
    cols = ["temperature_day", "pressure_day", "temperature_evening", "pressure_evening"]
    for part in PARTS:
        cols += [f"cloudiness_{part}_{s}" for s in CLOUD_SUFFIXES]
    for part in PARTS:
        cols.append(f"wind_speed_{part}")
        cols += [f"wind_direction_{part}_{s}" for s in WIND_SUFFIXES]
    return cols


ENCODED_MEASURES = encoded_measures()
CANONICAL_MEASURES = canonical_measures()
ENCODED_TO_CANONICAL = dict(zip(ENCODED_MEASURES, CANONICAL_MEASURES))

TEMPERATURES = ["temperature_day", "temperature_evening"]
FAHRENHEIT = [f"{c}_fahrenheit" for c in TEMPERATURES]
PRESSURES = ["pressure_day", "pressure_evening"]
WIND_SPEEDS = ["wind_speed_day", "wind_speed_evening"]
CLOUD_FLAGS = [c for c in CANONICAL_MEASURES if c.startswith("cloudiness_")]
DIRECTION_FLAGS = [c for c in CANONICAL_MEASURES if c.startswith("wind_direction_")]
FLAGS = CLOUD_FLAGS + DIRECTION_FLAGS

# Measures that a daily series can be built from (ENCODED names).
SERIES_TARGETS = ["temp_day", "pressure_day", "temp_evening", "pressure_evening",
                  "wind_day_ms", "wind_evening_ms"]
