"""Strict date parsing and calendar columns, independent of time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import month, regexp_replace, weekday, when

# The Gregorian calendar has no year 0000.
_DAY_FIRST_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: 00:00:00)?\z"


def parse_day_first_date(text: Column) -> Column:
    """Parse a day/month/year date with optional zero padding; return null if invalid."""
    year_first = regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1")
    return when(text.rlike(_DAY_FIRST_PATTERN), year_first.try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date with an optional 00:00:00 time; return null if invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def calendar_columns(date: Column) -> dict[str, Column]:
    """Derive ``month`` (1 to 12) and ``day_of_week`` (Monday = 0 to Sunday = 6) from a date."""
    return {
        "month": month(date).cast("tinyint"),
        "day_of_week": weekday(date).cast("tinyint"),
    }
