"""Column names of the raw and processed schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from pedalcast.errors import MissingColumnsError

COUNT_COLUMN = "rented_bike_count"
MEASURE_COLUMNS = (
    "temperature",
    "humidity",
    "wind_speed",
    "visibility",
    "dew_point_temp",
    "solar_radiation",
    "rainfall",
    "snowfall",
)
LABEL_COLUMNS = ("seasons", "holiday", "functioning_day")
FLAG_SOURCE_COLUMNS = {"rain_binary": "rainfall", "snow_binary": "snowfall"}
CALENDAR_LEVELS = {"hour": range(24), "day_of_week": range(7), "month": range(1, 13)}

SAMPLE_COLUMN = "sample"
TRAIN = "train"
VALIDATION = "validation"

# Maps each required column to its header in a CSV delivery.
CSV_HEADERS = {
    "date_text": "Date",
    COUNT_COLUMN: "Rented Bike Count",
    "hour": "Hour",
    "temperature": "Temperature(°C)",
    "humidity": "Humidity(%)",
    "wind_speed": "Wind speed (m/s)",
    "visibility": "Visibility (10m)",
    "dew_point_temp": "Dew point temperature(°C)",
    "solar_radiation": "Solar Radiation (MJ/m2)",
    "rainfall": "Rainfall(mm)",
    "snowfall": "Snowfall (cm)",
    "seasons": "Seasons",
    "holiday": "Holiday",
    "functioning_day": "Functioning Day",
}

# Maps each measure to its column name in the record feed.
FEED_MEASURE_COLUMNS = {
    "temperature": "temperature_c",
    "humidity": "humidity_pct",
    "wind_speed": "wind_speed_ms",
    "visibility": "visibility_10m",
    "dew_point_temp": "dew_point_temp_c",
    "solar_radiation": "solar_radiation_mj",
    "rainfall": "rainfall_mm",
    "snowfall": "snowfall_cm",
}

ZONE_HOUR_KEYS = ("zone_id", "date", "hour")
ROW_KEY_CANDIDATES = (("obs_id",), ("archive_id",), ("file_id", "row_no"))


def require_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return ``columns`` as a list, raising if it is empty or any are missing from ``df``."""
    columns = [columns] if isinstance(columns, str) else list(columns)
    if not columns:
        raise ValueError("at least one column is needed")
    missing = set(columns).difference(df.columns)
    if missing:
        raise MissingColumnsError(missing)
    return columns


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def row_key_columns(df: DataFrame) -> list[str]:
    """Return the first candidate row key present in ``df``, falling back to all columns."""
    existing_columns = set(df.columns)
    return list(
        next(
            (key for key in ROW_KEY_CANDIDATES if existing_columns.issuperset(key)),
            sorted(existing_columns),
        )
    )
