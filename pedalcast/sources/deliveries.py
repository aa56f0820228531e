"""Readers for Latin-1 CSV deliveries whose column order varies between files.

Spark's CSV reader applies one header to all files in a scan. Because headers differ between
deliveries, each file is split into lines and fields with column expressions, and its columns are
mapped using its own header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    decode,
    get,
    lit,
    nullif,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    url_decode,
    when,
    xxhash64,
)

from pedalcast.functions.values import parse_decimal, parse_integer, strip
from pedalcast.runtime import with_columns_evaluated_once, spread
from pedalcast.schema import COUNT_COLUMN, CSV_HEADERS, MEASURE_COLUMNS, require_columns
from pedalcast.sources import files
from pedalcast.sources.tables import read_table

ENCODING = "ISO-8859-1"
FILE_ID_COLUMNS = ("file_id", "system_id", "zone_id")

_HEADERS = {**CSV_HEADERS, "remark": "Remark"}
_LINE_END_PATTERN = r"\r?\n"
_FIRST_LINE_PATTERN = rf"\A(?:{_LINE_END_PATTERN})*+([^\n]*?)(?:{_LINE_END_PATTERN}|\z)"
# Possessive quantifiers prevent a stack overflow in the regex engine on long remarks.
_QUOTED_FIELD_PATTERN = r'"([^"]*+(?:""[^"]*+)*+)"'
_FIELD_PATTERN = rf"((?:{_QUOTED_FIELD_PATTERN})?[^,]*+),"


def load_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Load one row per delivery from a ``.parquet`` table of files or from raw CSV files."""
    if str(path).rstrip("/").endswith(".parquet"):
        deliveries_df = read_table(spark, path)
        require_columns(deliveries_df, [*FILE_ID_COLUMNS, "file_name", "csv_bytes"])
        return spread(deliveries_df)
    return read_delivery_folder(spark, path)


def read_delivery_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file under ``path``, which may also be a single file.

    IDs are extracted from partition directories such as ``system_id=3/zone_id=17``. Without a
    matching directory, ``file_id`` defaults to a hash of the file path and the other IDs to null.
    """
    files.require_exists(spark, path, "delivery folder")
    binary_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    decoded_uri = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    non_empty_df = binary_df.select(
        _strip_uri_scheme(decoded_uri).alias("path"), "content"
    )
    # The binaryFile source skips zero-byte files, but empty deliveries must still be reported.
    all_paths_df = files.list_files_recursive(spark, path).select(
        _strip_uri_scheme(col("path")).alias("path")
    )
    empty_df = all_paths_df.join(non_empty_df, "path", "anti").withColumn(
        "content", lit(b"")
    )

    def extract_partition_id(name: str) -> Column:
        return regexp_extract("path", rf"/{name}=(-?[0-9]+)/", 1).try_cast("bigint")

    return non_empty_df.unionByName(empty_df).select(
        coalesce(extract_partition_id("file_id"), xxhash64("path")).alias("file_id"),
        extract_partition_id("system_id").alias("system_id"),
        extract_partition_id("zone_id").alias("zone_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("content").alias("csv_bytes"),
    )


def read_uniform_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share one header as string columns, keeping the raw header names.

    Unlike deliveries, which are validated as whole files, these files are split across tasks and
    can be of any size.
    """
    files.require_exists(spark, path, "CSV input")
    reader = spark.read.options(
        header=True, encoding=ENCODING, escape='"', enforceSchema=False
    )
    return reader.csv(str(path))


def check_headers(deliveries_df: DataFrame) -> DataFrame:
    """Report the missing required headers and the extra headers of each delivery."""
    required = lit(list(CSV_HEADERS.values()))
    missing = array_except(required, "header")
    extra = array_remove(array_except("header", required), "")
    return _with_header(deliveries_df).select(
        "file_id",
        "file_name",
        size("header").alias("n_columns"),
        size(missing).alias("n_missing"),
        array_join(sort_array(missing), "|").alias("missing_headers"),
        array_join(sort_array(extra), "|").alias("extra_headers"),
    )


def parse_deliveries(
    deliveries_df: DataFrame, *, keep_files: bool = False
) -> DataFrame:
    """Parse deliveries that have all required headers into one typed row per non-empty data line.

    Values are not validated, and unparseable ones become null. With ``keep_files``, the output
    includes ``header_complete``, and a delivery with no parsed rows yields a placeholder row
    with a null ``row_no``, so that it can be validated without a second scan.
    """
    field_indices = [
        array_position("header", header).cast("int") - 1 for header in _HEADERS.values()
    ]
    explode = posexplode_outer if keep_files else posexplode
    lines = array_remove(split("text", _LINE_END_PATTERN), "")
    data_lines = when(col("header_complete"), F.slice(lines, 2, octet_length("text")))
    raw_df = (
        _with_header(deliveries_df)
        .withColumn("places", array(*field_indices))
        .withColumn(
            "header_complete", array_min(F.slice("places", 1, len(CSV_HEADERS))) >= 0
        )
        .select(
            *FILE_ID_COLUMNS,
            "header_complete",
            "places",
            explode(data_lines).alias("index", "line"),
        )
        .withColumn("fields", _split_csv_line(col("line")))
    )
    fields = {name: get("fields", get("places", i)) for i, name in enumerate(_HEADERS)}
    raw_df = with_columns_evaluated_once(
        raw_df, {name: nullif(text, lit("")) for name, text in fields.items()}
    )
    typed_df = with_columns_evaluated_once(
        raw_df, {f"_{name}": parse_field(name, col(name)) for name in fields}
    )
    return typed_df.select(
        "file_id",
        (col("index").cast("bigint") + 1).alias("row_no"),
        "system_id",
        "zone_id",
        *[col(f"_{name}").alias(name) for name in fields],
        *(["header_complete"] if keep_files else []),
    )


def parse_field(name: str, text: Column) -> Column:
    """Parse a raw string field into the data type of the column ``name``."""
    if name in MEASURE_COLUMNS:
        return parse_decimal(text)
    if name in (COUNT_COLUMN, "hour"):
        return parse_integer(text, "bigint" if name == COUNT_COLUMN else "int")
    return text


def _with_header(deliveries_df: DataFrame) -> DataFrame:
    first_line = col("first_line")
    header_names = when(first_line != "", transform(_split_csv_line(first_line), strip))
    return (
        deliveries_df.withColumn("text", decode("csv_bytes", ENCODING))
        .withColumn("first_line", regexp_extract("text", _FIRST_LINE_PATTERN, 1))
        .withColumn("header", coalesce(header_names, array()))
    )


def _split_csv_line(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", "$1")
        unescaped = replace(inner, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def _strip_uri_scheme(uri: Column) -> Column:
    return regexp_replace(uri, r"\A[^:/]+:/+", "/")
