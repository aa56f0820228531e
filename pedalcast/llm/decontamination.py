"""Detect benchmark contamination in training documents with spaced seeds and built-in functions.

A *seed* hashes the tokens at a mask's 1 positions and ignores those at its 0 positions, so it
tolerates substitutions there. Seeds from every document position are joined to the benchmark
seeds, and each candidate match is then verified by comparing the surrounding tokens.

The documents are never shuffled. A fixed-size Bloom filter drops nearly all of their seeds during
the scan, and only the remaining seeds and their few context tokens enter the join.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_or,
    broadcast,
    col,
    count_distinct,
    explode,
    expr,
    get,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from pedalcast.llm.dataflow import bind_once, broadcast_if_small, document_key, indices
from pedalcast.runtime import with_columns_evaluated_once, materialise

TOKEN_PATTERN = r"[\p{L}\p{N}\p{M}]+"

# The Bloom filter has at most 2^22 64-bit words, enough for about 30 million seeds.
_BLOOM_WORD_BITS = 22
_BLOOM_NUM_HASHES = 3


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Texts overlap where ``window`` aligned tokens have at most ``substitutions`` mismatches.

    Tokens are lowercased runs of letters and digits. Positions past the end of a text count as
    mismatches. Benchmark items too short to meet this threshold must match in full, and items
    with fewer than ``shortest_item`` tokens are ignored as common phrases. The masks are
    validated so that at least one matches under every placement of the substitutions, which
    guarantees no false negatives.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = ("111011", "10100111", "110001011")
    shortest_item: int = 8

    def __post_init__(self) -> None:
        if not all(mask[0] == mask[-1] == "1" for mask in self.masks):
            raise ValueError(f"masks must begin and end with 1, got {self.masks}")
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )
        if self.shortest_item < self.shortest_mask:
            raise ValueError("no mask fits into the shortest item")

    @property
    def shortest_mask(self) -> int:
        """The minimum number of tokens that a seed spans."""
        return min(map(len, self.masks))

    @property
    def surroundings(self) -> range:
        """The offsets from a seed's first token that a window containing the seed can cover."""
        return range(self.shortest_mask - self.window, self.window)


def find_overlaps(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlapping document, benchmark item and alignment.

    ``benchmark_df`` has ``item_id`` and ``text``. The result has ``doc_id``, ``item_id`` and the
    document's token span from ``start`` (inclusive) to ``end`` (exclusive).

    Null and empty texts never match, and long texts are not truncated. Duplicate rows in either
    input count once, null ids are preserved, and other columns are ignored.
    """
    return _compute_overlap_spans(documents_df, benchmark_df, rule).select(
        "key.doc_id", "item_id", "start", "end"
    )


def build_contamination_report(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return contamination statistics for every input row, including duplicates.

    The result has ``doc_id``, a ``contaminated`` flag, the number of matched benchmark items
    (``n_items``) and the length of the ``longest_overlap`` in tokens.
    """
    overlap_stats_df = materialise(
        _compute_overlap_spans(documents_df, benchmark_df, rule)
        .groupBy("key")
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            F.max(col("end") - col("start")).alias("longest_overlap"),
        )
    )
    keys_df = documents_df.select(document_key().alias("key"))
    return keys_df.join(broadcast_if_small(overlap_stats_df), "key", "left").select(
        "key.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        *[zeroifnull(name).alias(name) for name in ("n_items", "longest_overlap")],
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    contaminated_keys_df = materialise(
        _compute_overlap_spans(documents_df, benchmark_df, rule)
        .select("key")
        .distinct()
    )
    keyed_df = documents_df.select(
        document_key().alias("key"), struct("*").alias("row")
    )
    return keyed_df.join(
        broadcast_if_small(contaminated_keys_df), "key", "anti"
    ).select("row.*")


def _compute_overlap_spans(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule
) -> DataFrame:
    position = col("position")
    n_tokens = size("tokens")
    context_tokens = array(
        *[get("tokens", position + offset) for offset in rule.surroundings]
    )
    items_df = _tokenize(benchmark_df.select("item_id", "text")).filter(
        n_tokens >= rule.shortest_item
    )
    benchmark_seeds_df = materialise(
        _explode_seeds(items_df.distinct(), rule).select(
            "seed",
            "item_id",
            position.alias("item_position"),
            context_tokens.alias("item_around"),
            least(n_tokens, lit(rule.window - rule.substitutions)).alias("needed"),
        )
    )
    document_seeds_df = _explode_seeds(
        _tokenize(documents_df.select(document_key().alias("key"), "text")), rule
    )
    matches_df = (
        _apply_bloom_filter(document_seeds_df, benchmark_seeds_df)
        .select("seed", "key", "position", "span", context_tokens.alias("around"))
        .join(benchmark_seeds_df, "seed")
        .filter(_max_matching_tokens(rule) >= col("needed"))
    )
    alignment = (position - col("item_position")).alias("alignment")
    return matches_df.groupBy("key", "item_id", alignment).agg(
        F.min(position).alias("start"), F.max(position + col("span")).alias("end")
    )


def _tokenize(texts_df: DataFrame) -> DataFrame:
    tokens = regexp_extract_all(lower("text"), lit(TOKEN_PATTERN), 0)
    token_hashes = transform(tokens, lambda token: xxhash64(token))
    return with_columns_evaluated_once(texts_df, {"tokens": token_hashes}).drop("text")


def _explode_seeds(tokenized_df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one row per position and mask that fits there, with its ``seed`` and mask ``span``."""
    tokens = col("tokens")
    position = col("position")
    seeds = [
        when(
            position + len(mask) <= size(tokens),
            xxhash64(
                lit(mask_index),
                *[tokens[position + offset] for offset in _mask_offsets(mask)],
            ),
        )
        for mask_index, mask in enumerate(rule.masks)
    ]
    return (
        tokenized_df.withColumn(
            "position", explode(indices(size(tokens) - rule.shortest_mask + 1))
        )
        .select("*", posexplode(array(*seeds)).alias("mask", "seed"))
        .filter(col("seed").isNotNull())
        .withColumn("span", lit([len(mask) for mask in rule.masks])[col("mask")])
    )


def _apply_bloom_filter(
    document_seeds_df: DataFrame, benchmark_seeds_df: DataFrame
) -> DataFrame:
    """Prefilter document seeds with a bounded-size, broadcast Bloom filter of the benchmark seeds."""
    word_index = shiftrightunsigned("seed", 64 - _BLOOM_WORD_BITS).alias("word")
    bit_exprs = [
        f"shiftleft(1L, int(shiftright(seed, {6 * i}) & 63))"
        for i in range(_BLOOM_NUM_HASHES)
    ]
    bitmask = expr(" | ".join(bit_exprs))
    bloom_filter_df = benchmark_seeds_df.groupBy(word_index).agg(
        bit_or(bitmask).alias("set_bits")
    )
    probed_df = document_seeds_df.select("*", word_index).join(
        broadcast(bloom_filter_df), "word"
    )
    return probed_df.filter(col("set_bits").bitwiseAND(bitmask) == bitmask)


def _max_matching_tokens(rule: OverlapRule) -> Column:
    """Return the maximum number of matching tokens in any window around a seed match."""

    def count_matches_per_window(flags: Column) -> Column:
        starts = range(rule.window - rule.shortest_mask + 1)
        return array(
            *[sum(flags[start + i] for i in range(rule.window)) for start in starts]
        )

    match_flags = zip_with(
        "around", "item_around", lambda a, b: when(a == b, 1).otherwise(0)
    )
    return array_max(bind_once(match_flags, count_matches_per_window))
