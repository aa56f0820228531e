"""Hashes that stand in for randomness, so that retries and reruns agree."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    initcap,
    lit,
    rpad,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

MAX_MODULO = 2**31 - 1
_MD5_HEX_DIGITS = 32
_HEX_DIGITS_PER_LONG = 15


def format_key_like_pandas(value: Column, data_type: DataType) -> Column:
    """A key as pandas prints it, so that a split made there can be reproduced here."""
    text = value.cast("string")
    if isinstance(data_type, DateType):
        return coalesce(concat(text, lit(" 00:00:00")), lit("NaT"))
    if isinstance(data_type, TimestampType | TimestampNTZType):
        microseconds = rpad(text, len("yyyy-MM-dd HH:mm:ss.SSSSSS"), "0")
        return coalesce(when(text.contains("."), microseconds), text, lit("NaT"))
    if isinstance(data_type, NumericType):
        return coalesce(text, lit("nan"))
    if isinstance(data_type, BooleanType):
        text = initcap(text)
    return coalesce(text, lit("None"))


def digest_modulo(digest: Column, modulo: int) -> Column:
    """A hexadecimal MD5 digest, read as one unsigned 128-bit integer, modulo ``modulo``.

    The digest is taken in pieces that fit a long, each weighted by its place value.
    """
    remainder = lit(0)
    for start in range(0, _MD5_HEX_DIGITS, _HEX_DIGITS_PER_LONG):
        piece = conv(substring(digest, start + 1, _HEX_DIGITS_PER_LONG), 16, 10).cast(
            "long"
        )
        digits_after = max(_MD5_HEX_DIGITS - start - _HEX_DIGITS_PER_LONG, 0)
        remainder += piece % modulo * pow(16, digits_after, modulo) % modulo
    return (remainder % modulo).cast("int")


def seeded_hash(seed: int, keys: Sequence[Column]) -> Column:
    """A pseudo-random long that depends on nothing but the seed and the row's keys."""
    return xxhash64(xxhash64(lit(seed).cast("long"), *keys))
