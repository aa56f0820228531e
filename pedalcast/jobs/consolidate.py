"""Consolidate the legacy archive and the history into one table with the history schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pedalcast.schema import (
    COUNT_COLUMN,
    LABEL_COLUMNS,
    MEASURE_COLUMNS,
    require_columns,
)
from pedalcast.sources import files
from pedalcast.sources.tables import (
    find_date_column,
    load_processed,
    read_table,
    save_table,
)

_SOURCE_ID_COLUMNS = {"archive": "archive_id", "history": "obs_id"}
_REQUIRED_COLUMNS = ("system_id", "zone_id", COUNT_COLUMN, "hour")
_COLUMN_TYPES = {
    "system_id": "bigint",
    "zone_id": "bigint",
    "date": "date",
    COUNT_COLUMN: "bigint",
    "hour": "smallint",
    **dict.fromkeys(MEASURE_COLUMNS, "double"),
    **dict.fromkeys(LABEL_COLUMNS, "string"),
}


def consolidate_history(
    spark: SparkSession,
    archive_path: str,
    history_path: str,
    output_path: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Union both tables with ``source`` and ``source_id`` columns, write to ``output_path`` and
    return the saved table. There is no shuffle, and hours in both tables are not deduplicated.

    String dates are parsed, but no calendar columns are added. Missing, NaN and infinite measures
    become null; all other values are unchanged. Rows with unparseable dates are written to
    ``quarantine_path``, in a subdirectory named after their source. If no quarantine path is set,
    the job fails on such rows and writes nothing.
    """
    source_paths = {"archive": archive_path, "history": history_path}
    files.require_disjoint_paths(
        spark,
        inputs=source_paths.values(),
        outputs=filter(None, [output_path, quarantine_path]),
    )
    for source, path in source_paths.items():
        source_df = read_table(spark, path)
        require_columns(
            source_df,
            [
                find_date_column(source_df),
                _SOURCE_ID_COLUMNS[source],
                *_REQUIRED_COLUMNS,
            ],
        )

    def load_source(source: str) -> DataFrame:
        source_quarantine_path = quarantine_path and f"{quarantine_path}/{source}"
        df = load_processed(
            spark,
            source_paths[source],
            quarantine=source_quarantine_path,
            add_calendar=False,
        )
        missing_cols = {
            name: lit(None) for name in _COLUMN_TYPES if name not in df.columns
        }
        return df.withColumns(missing_cols).select(
            lit(source).alias("source"),
            col(_SOURCE_ID_COLUMNS[source]).cast("bigint").alias("source_id"),
            *[col(name).cast(data_type) for name, data_type in _COLUMN_TYPES.items()],
        )

    return save_table(load_source("archive").union(load_source("history")), output_path)
