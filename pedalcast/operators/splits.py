"""Train/validation splits and cross-validation folds.

Assignments are derived from row keys, so they are independent of input order and partitioning,
and deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    md5,
    sequence,
    try_divide,
    when,
)

from pedalcast.functions.hashing import (
    MAX_MODULO,
    digest_modulo,
    format_key_like_pandas,
    seeded_hash,
)
from pedalcast.functions.values import column
from pedalcast.operators.shuffling import tickets_at, with_positions
from pedalcast.runtime import with_columns_evaluated_once
from pedalcast.schema import (
    COUNT_COLUMN,
    ROW_KEY_CANDIDATES,
    SAMPLE_COLUMN,
    TRAIN,
    VALIDATION,
    require_columns,
    row_key_columns,
)

FOLD_COLUMN = "fold"

_DUPLICATE_INDEX_COLUMN = "_copy"
_COPIES_PER_ROW = 100_000


def split_samples(
    df: DataFrame,
    method: str,
    *,
    keys: Sequence[str] | None = None,
    train_fraction: float = 0.8,
    sample_column: str = SAMPLE_COLUMN,
    seed: int = 42,
    modulo: int = 100,
    bucket_column: str | None = None,
) -> DataFrame:
    """Split rows using ``method``: ``random`` for :func:`random_split` or ``id_hash`` for
    :func:`hash_split`."""
    common_kwargs = {"train_fraction": train_fraction, "sample_column": sample_column}
    if method == "random":
        return random_split(df, keys, seed=seed, **common_kwargs)
    if method == "id_hash":
        return hash_split(
            df, keys or (), modulo=modulo, bucket_column=bucket_column, **common_kwargs
        )
    raise ValueError(f"the split method must be 'random' or 'id_hash', got {method!r}")


def hash_split(
    df: DataFrame,
    keys: Sequence[str],
    *,
    train_fraction: float = 0.8,
    sample_column: str = SAMPLE_COLUMN,
    modulo: int = 100,
    bucket_column: str | None = None,
) -> DataFrame:
    """Split rows by a stable hash of their keys. Equal keys share a sample, and adding rows never
    reassigns existing ones. The train proportion only approximates ``train_fraction``.
    """
    _validate_train_fraction(train_fraction)
    bucket_name = bucket_column or "_bucket"
    is_train = col(bucket_name) < int(train_fraction * modulo)
    bucketed_df = with_hash_bucket(df, keys, modulo, bucket_name)
    return bucketed_df.withColumn(sample_column, _sample_label(is_train)).drop(
        "_bucket"
    )


def with_hash_bucket(
    df: DataFrame, keys: Sequence[str], modulo: int, name: str
) -> DataFrame:
    """Add a bucket column: the MD5 digest of the underscore-joined keys, modulo ``modulo``."""
    if not 2 <= modulo <= MAX_MODULO:
        raise ValueError(f"the modulo must be from 2 to {MAX_MODULO}, got {modulo}")
    keys = require_columns(df, keys)
    composite_key = concat_ws(
        "_",
        *[format_key_like_pandas(column(key), df.schema[key].dataType) for key in keys],
    )
    hashed_df = with_columns_evaluated_once(df, {"_digest": md5(composite_key)})
    return hashed_df.withColumn(name, digest_modulo(col("_digest"), modulo)).drop(
        "_digest"
    )


def random_split(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    *,
    train_fraction: float = 0.8,
    sample_column: str = SAMPLE_COLUMN,
    seed: int = 42,
) -> DataFrame:
    """Assign exactly ``round(train_fraction * n)`` randomly chosen rows to the train sample.

    Only the random sort key at the split boundary is looked up, so rows with an ID are never
    shuffled. Without an ID, duplicate rows are indexed first and sampled individually. Explicit
    ``keys`` should be unique: rows with equal keys share a sample, even at the boundary.
    """
    _validate_train_fraction(train_fraction)
    df, sort_key = _with_random_sort_key(df, keys, seed)

    def get_validation_start_rank(n_rows: int) -> list[int]:
        n_train = round(train_fraction * n_rows)
        return [n_train] if n_train < n_rows else []

    cuts = tickets_at(df, sort_key, get_validation_start_rank)
    return df.withColumn(
        sample_column, _sample_label(_bucket_index(sort_key, cuts) == 0)
    ).drop(_DUPLICATE_INDEX_COLUMN)


def assign_folds(
    df: DataFrame,
    n_folds: int = 5,
    keys: Sequence[str] | None = None,
    *,
    seed: int = 42,
) -> DataFrame:
    """Randomly assign rows to equal-sized folds; the first ``n mod n_folds`` get one extra row."""
    _validate_n_folds(n_folds)
    df, sort_key = _with_random_sort_key(df, keys, seed)

    def get_fold_start_ranks(n_rows: int) -> list[int]:
        if n_rows < n_folds:
            raise ValueError(f"{n_rows} rows cannot fill {n_folds} folds")
        fold_size, remainder = divmod(n_rows, n_folds)
        return [fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)]

    cuts = tickets_at(df, sort_key, get_fold_start_ranks)
    return df.withColumn(FOLD_COLUMN, _bucket_index(sort_key, cuts)).drop(
        _DUPLICATE_INDEX_COLUMN
    )


def assign_folds_by_group(
    df: DataFrame, by: Sequence[str], n_folds: int = 5, *, seed: int = 42
) -> DataFrame:
    """Assign folds as if :func:`assign_folds` were applied to each group separately. A group with
    fewer rows than folds leaves its last folds empty."""
    _validate_n_folds(n_folds)
    positioned_df = with_positions(
        *_with_random_sort_key(df, None, seed), require_columns(df, by)
    )
    fold_size = floor(col("group_size") / n_folds)
    remainder = col("group_size") % n_folds
    fold_starts = [
        fold * fold_size + least(lit(fold), remainder) for fold in range(1, n_folds)
    ]
    folds_df = positioned_df.withColumn(
        FOLD_COLUMN, _bucket_index(col("position"), fold_starts)
    )
    return folds_df.drop("position", "group_size", _DUPLICATE_INDEX_COLUMN)


def filter_functioning_hours(processed_df: DataFrame) -> DataFrame:
    """Filter out non-functioning days, whose zero counts do not reflect demand."""
    require_columns(processed_df, ["functioning_day"])
    return processed_df.where(col("functioning_day") == "Yes")


def build_modelling_samples(processed_df: DataFrame) -> DataFrame:
    """Build the split shared by all models. Functioning hours are hashed on date and hour, so the
    same hour cannot leak into both samples through different zones."""
    require_columns(processed_df, [COUNT_COLUMN])
    return hash_split(
        filter_functioning_hours(processed_df).where(col(COUNT_COLUMN) >= 0),
        ["date", "hour"],
    )


def filter_sample(samples_df: DataFrame, sample: str) -> DataFrame:
    """Return the rows assigned to ``sample``."""
    require_columns(samples_df, [SAMPLE_COLUMN])
    return samples_df.where(col(SAMPLE_COLUMN) == sample)


def balance_report(samples_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Report size and proportion per group and sample, plus means that should be similar across
    samples."""
    rental_count = col(COUNT_COLUMN).cast("double")
    hourly_df = samples_df.groupBy(*by, SAMPLE_COLUMN, "date", "hour").agg(
        count("*").alias("rows"),
        F.sum(rental_count).alias("rentals"),
        count_if(rental_count == 0).alias("zeros"),
        F.sum("temperature").alias("degrees"),
        count("temperature").alias("readings"),
        F.sum("rain_binary").alias("rainy"),
        F.sum("snow_binary").alias("snowy"),
    )
    n = F.sum("rows")
    return hourly_df.groupBy(*by, SAMPLE_COLUMN).agg(
        n.alias("n"),
        count("*").alias("n_hours"),
        (n / F.sum(n).over(Window.partitionBy(*by))).alias("proportion"),
        (F.sum("rentals") / n).alias("mean_count"),
        (F.sum("zeros") / n).alias("zero_share"),
        try_divide(F.sum("degrees"), F.sum("readings")).alias("mean_temperature"),
        (F.sum("rainy") / n).alias("rain_share"),
        (F.sum("snowy") / n).alias("snow_share"),
    )


def _with_random_sort_key(
    df: DataFrame, keys: Sequence[str] | None, seed: int
) -> tuple[DataFrame, Column]:
    """Return the DataFrame and a seeded sort key, adding a duplicate index if it has no row key."""
    if keys is None and tuple(keys := row_key_columns(df)) not in ROW_KEY_CANDIDATES:
        df, keys = _with_duplicate_index(df), [*keys, _DUPLICATE_INDEX_COLUMN]
    return df, seeded_hash(seed, [column(key) for key in require_columns(df, keys)])


def _with_duplicate_index(df: DataFrame) -> DataFrame:
    """Index duplicate rows by counting and re-exploding them, spreading hot rows across tasks."""
    chunk_start = col(_DUPLICATE_INDEX_COLUMN)
    n_copies = col("_n_copies")
    chunk_end = least(chunk_start + _COPIES_PER_ROW - 1, n_copies)
    return (
        df.groupBy(*map(column, df.columns))
        .agg(count("*").alias("_n_copies"))
        .withColumn(
            _DUPLICATE_INDEX_COLUMN,
            explode(sequence(lit(1), n_copies, lit(_COPIES_PER_ROW))),
        )
        .hint("rebalance")
        .withColumn(_DUPLICATE_INDEX_COLUMN, explode(sequence(chunk_start, chunk_end)))
        .drop("_n_copies")
    )


def _bucket_index(value: Column, cuts: Sequence[int | Column]) -> Column:
    return sum(((value >= cut).cast("int") for cut in cuts), lit(0))


def _sample_label(is_train: Column) -> Column:
    return when(is_train, TRAIN).otherwise(VALIDATION)


def _validate_train_fraction(fraction: float) -> None:
    if not 0 < fraction < 1:
        raise ValueError(
            f"the train fraction must be strictly between 0 and 1, got {fraction}"
        )


def _validate_n_folds(n_folds: int) -> None:
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, got {n_folds}")
