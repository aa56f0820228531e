"""Readers and writers for Parquet tables, including processed tables with a legacy schema."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, floor
from pyspark.sql.types import DataType, LongType, StringType

from pedalcast.errors import DataValidationError, MissingColumnsError
from pedalcast.functions.dates import calendar_columns, parse_iso_date
from pedalcast.functions.values import finite_or_null, positive_indicator
from pedalcast.runtime import session_settings
from pedalcast.schema import FLAG_SOURCE_COLUMNS, MEASURE_COLUMNS
from pedalcast.sources import files

_NANOS_AS_LONG_KEY = "spark.sql.legacy.parquet.nanosAsLong"
_NANOS_PER_DAY = 86_400 * 10**9
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, raising ``FileNotFoundError`` if it does not exist.

    pandas stores dates as nanosecond timestamps, which Spark can only read as longs.
    """
    files.require_exists(spark, path, "table")
    try:
        return spark.read.parquet(str(path))
    except AnalysisException as error:
        if "NANOS" not in str(error):
            raise
    with session_settings(spark, {_NANOS_AS_LONG_KEY: "true"}):
        schema = spark.read.parquet(str(path)).schema
    return spark.read.schema(schema).parquet(str(path))


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the ``_SUCCESS`` marker of a completed write."""
    return files.exists(spark, f"{path}/_SUCCESS")


def require_safe_overwrite(
    spark: SparkSession, path: str, partition_by: str | None = None
) -> None:
    """Raise if ``path`` holds anything but Spark output, so a mistyped path cannot destroy data."""
    for name in files.list_dir(spark, path):
        if not name.startswith(("part-", "_", ".", f"{partition_by}=")):
            raise FileExistsError(f"{path} is not a table to replace: it holds {name}")


def save_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any existing table, and read it back.

    Partitioned writes use concurrent file writers to avoid sorting by the partition column. A
    task only falls back to sorting when it has too many partition values for the writer limit.
    """
    require_safe_overwrite(df.sparkSession, path, partition_by)
    with session_settings(
        df.sparkSession, _CONCURRENT_WRITER_SETTINGS if partition_by else {}
    ):
        df.write.parquet(str(path), mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def load_processed(
    spark: SparkSession,
    path: str,
    *,
    quarantine: str | None = None,
    add_calendar: bool = True,
) -> DataFrame:
    """Load a processed table and normalise it to the current schema.

    String dates are parsed, and rows with invalid dates are written to ``quarantine``. Without a
    quarantine path, they raise ``DataValidationError``. Typed dates are left unchanged.
    Missing month and weekday columns are only derived if ``add_calendar`` is true.
    """
    df = read_table(spark, path)
    date_column = find_date_column(df)
    source_type = df.schema[date_column].dataType
    parsed_date = _as_date(col(date_column), source_type)
    if isinstance(source_type, StringType):
        invalid_df = df.where(parsed_date.isNull())
        if quarantine:
            save_table(invalid_df, quarantine)
        elif invalid_rows := invalid_df.select(date_column).take(1):
            raise DataValidationError(
                f"{path} holds unreadable dates, such as {invalid_rows[0][date_column]!r}"
            )
        df = df.where(parsed_date.isNotNull())
    parsed_df = df.withColumn(date_column, parsed_date).withColumnRenamed(
        date_column, "date"
    )
    return normalize_processed_table(parsed_df, add_calendar=add_calendar)


def find_date_column(df: DataFrame) -> str:
    """Return the name of a processed table's date column, raising if it has none."""
    for name in ("date", "date_text"):
        if name in df.columns:
            return name
    raise MissingColumnsError(["date"])


def normalize_processed_table(df: DataFrame, *, add_calendar: bool = True) -> DataFrame:
    """Replace NaN and infinite measures with null, and add missing calendar and flag columns.

    A flag is only added if its source measure column exists.
    """
    existing_columns = set(df.columns)
    derived_columns = calendar_columns(col("date")) if add_calendar else {}
    derived_columns |= {
        flag: positive_indicator(col(name))
        for flag, name in FLAG_SOURCE_COLUMNS.items()
        if name in existing_columns
    }
    return df.withColumns(
        {
            name: finite_or_null(col(name))
            for name in MEASURE_COLUMNS
            if name in existing_columns
        }
        | {
            name: expr
            for name, expr in derived_columns.items()
            if name not in existing_columns
        }
    )


def _as_date(value: Column, source_type: DataType) -> Column:
    if isinstance(source_type, StringType):
        return parse_iso_date(value)
    if isinstance(source_type, LongType):
        return date_from_unix_date(floor(value / _NANOS_PER_DAY).cast("int"))
    return value
