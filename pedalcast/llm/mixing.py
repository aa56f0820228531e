"""Mix sources according to target weights, in blocks with a fixed number of words.

1. Each source's documents are concatenated in pseudorandom order and split into *blocks*.
2. Each output shard samples its number of slots per source from a multinomial distribution.
3. A source's n-th slot is assigned the block at position n of a pseudorandom permutation that
   changes every *epoch*, so no block is repeated until all the others have been used.
4. The slots are joined to the blocks on source and block index.

Only document sizes are shuffled until a caller requests text. The output is deterministic for a
given seed.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrow_udf,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from pedalcast.llm.dataflow import (
    bind_once,
    broadcast_if_small,
    document_key,
    numbered,
    get_shuffle_partitions,
)
from pedalcast.llm.words import mix64, split_words
from pedalcast.operators.skew import with_running_totals
from pedalcast.runtime import materialise, ship_package

SOURCES_PER_TASK = 1_024

_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a corpus mix.

    The mix contains ``volume`` times the corpus word count and uses each source at most
    ``max_epochs`` times. ``weights`` is either a mapping by source name, where unlisted sources
    get 0, or a sequence assigned cyclically to the sources in code point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 1_024
    shard_blocks: int = 4_096
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.volume, self.max_epochs, self.seed) < 0:
            raise ValueError(f"a recipe needs weights, and no negative number: {self}")
        if min(self.block_words, self.shard_blocks) < 1:
            raise ValueError(f"blocks and shards cannot be empty: {self}")

    def weight(self, source: Column, rank: Column) -> Column:
        """Return the weight of the source with the given name and sort rank."""
        if not isinstance(self.weights, Mapping):
            return lit([float(weight) for weight in self.weights])[
                rank % len(self.weights)
            ]
        names = array(*[struct(lit(name).cast("string")) for name in self.weights])
        weights = lit([0.0, *map(float, self.weights.values())])
        return weights[array_position(names, struct(source.alias("col1")))]


class CorpusMix:
    """A weighted mix of ``documents`` (``doc_id``, ``text``, ``source``), defined by ``config``.

    A source's target is its weighted share of the total volume. Any excess over its epoch limit is
    redistributed to the other sources by weight. Targets are met to the nearest word: a partial
    block occurs only at the end of an epoch or where the target is reached.

    A null source is treated as a separate source. Text that is null or has no words has size 0 and
    is never sampled, and long text spans multiple blocks. Rows with null or duplicate ids are
    included, and empty input produces an empty mix. Other columns pass through :meth:`documents`
    unchanged.
    """

    def __init__(self, documents: DataFrame, config: MixConfig):
        ship_package(documents.sparkSession)
        self._documents, self._recipe = documents, config
        size = F.size(split_words(col("text"))).cast("bigint")
        sizes_df = materialise(
            documents.select(*_document_key_columns(), size.alias("size"))
        )
        self._placed = _placed(sizes_df, config)
        self._sources = _compute_source_targets(self._placed, config)
        self._slots = materialise(_slots(self._sources, config))

    def slots(self) -> DataFrame:
        """Return ``source``, ``epoch``, ``block`` and ``n_words`` per ``shard`` and ``slot``."""
        return self._slots.select(
            "shard", "slot", "origin.source", "epoch", "block", "n_words"
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``source`` and ``size`` for each input row, with its source's
        ``source_size`` and ``target``, and the number of words ``taken``, including repeats.
        """
        group_cols = "origin", "key", "ordinal", "size"
        words_taken = zeroifnull(F.sum("length")).alias("taken")
        usage_df = self._excerpts().groupBy(*group_cols).agg(words_taken)
        return usage_df.join(broadcast_if_small(self._sources), "origin").select(
            "key.doc_id", "origin.source", "size", "source_size", "target", "taken"
        )

    def blocks(self) -> DataFrame:
        """Return ``source``, ``words`` and ``doc_ids`` per ``shard`` and ``slot``."""
        span = struct("shard", "slot", "offset", "first", "length")
        spans_by_doc = (
            self._excerpts().filter("length > 0").groupBy("origin", "key", "ordinal")
        )
        texts_df = self._with_rows(spans_by_doc.agg(collect_list(span).alias("cuts")))

        def extract_segments(words: Column) -> Column:
            return transform(
                "cuts", lambda s: s.withField("words", _slice_words(words, s))
            )

        segments = bind_once(split_words(col("row.text")), extract_segments)
        sorted_segments = sort_array(collect_list(struct("offset", "doc_id", "words")))
        return (
            texts_df.select("origin.source", "key.doc_id", inline(segments))
            .groupBy("shard", "slot", "source")
            .agg(
                flatten(sorted_segments["words"]).alias("words"),
                sorted_segments["doc_id"].alias("doc_ids"),
            )
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it. If only part of the text is
        sampled, ``text`` is replaced by the sampled words, joined by spaces."""
        spans = sort_array(collect_list(struct("first", "length")))
        sampled_df = (
            self._excerpts()
            .filter("length > 0")
            .groupBy("origin", "key", "ordinal", "epoch")
            .agg(when(F.sum("length") < F.max("size"), spans).alias("cuts"))
        )

        def build_partial_text(words: Column) -> Column:
            return array_join(
                flatten(transform("cuts", lambda s: _slice_words(words, s))), " "
            )

        full_text = col("row.text")
        text = when(col("cuts").isNull(), full_text).otherwise(
            bind_once(split_words(full_text), build_partial_text)
        )
        rows_df = self._with_rows(sampled_df).select(
            col("row").withField("text", text).alias("row")
        )
        return rows_df.select("row.*")

    def _excerpts(self) -> DataFrame:
        """Return the span each slot reads from a document: ``length`` words starting at ``first``.
        Every input row appears at least once, possibly with length 0."""
        block_size = self._recipe.block_words
        offset = col("offset")
        end = offset + col("size")
        last_offset = greatest(offset, end - 1)
        block_ids = sequence(
            _integer_divide(offset, lit(block_size)),
            _integer_divide(last_offset, lit(block_size)),
        )
        block_start = col("block") * block_size
        start = greatest(offset, block_start)
        length = least(end, block_start + zeroifnull("n_words")) - start
        return (
            self._placed.withColumn("block", explode(block_ids))
            .join(self._slots, ["origin", "block"], "left")
            .withColumns({"first": start - offset, "length": greatest(length, lit(0))})
        )

    def _with_rows(self, df: DataFrame) -> DataFrame:
        rows_df = self._documents.select(
            *_document_key_columns(), struct("*").alias("row")
        )
        return df.join(rows_df.dropDuplicates(["origin", "key"]), ["origin", "key"])


def permute(positions: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each position through its key's pseudorandom permutation of ``range(size)``.

    A Feistel network permutes the range up to the next power of four and is reapplied until the
    result is in range (cycle walking).
    """
    positions, sizes, keys = (
        values.astype(np.uint64) for values in (positions, sizes, keys)
    )
    half_bits = ((np.frexp(sizes.astype(float))[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(positions))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        low_mask = (np.uint64(1) << bits) - 1
        left = positions[pending] >> bits
        right = positions[pending] & low_mask
        for _ in range(_FEISTEL_ROUNDS):
            key = mix64(key + 1)
            left, right = right, left ^ mix64(right ^ key) & low_mask
        positions[pending] = left << bits | right
        pending = pending[positions[pending] >= sizes[pending]]
    return positions.astype(np.int64)


def allocate_shard_slots(
    quotas: np.ndarray, shard_sizes: Iterable[int], seed: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield the number of slots allocated to each source, one array per shard.

    Each shard samples in proportion to the remaining quotas. Slots that exceed a quota are
    resampled among the other sources, so the totals are exact.
    """
    rng = np.random.default_rng(seed)
    remaining = quotas.copy()
    for shard_size in shard_sizes:
        remaining_before = remaining.copy()
        while unfilled := shard_size - (remaining_before - remaining).sum():
            remaining -= np.minimum(
                rng.multinomial(unfilled, remaining / remaining.sum()), remaining
            )
        yield remaining_before - remaining


def _document_key_columns() -> list[Column]:
    return [struct("source").alias("origin"), document_key().alias("key")]


def _placed(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each row's word ``offset`` within its source. Rows are hash-bucketed and sorted in
    parallel, so only the bucket totals go through a single window partition per source.
    """
    sort_hash = xxhash64(lit(config.seed), "key")
    n_buckets = 4 * get_shuffle_partitions(sizes_df.sparkSession)
    bucketed_df = sizes_df.withColumn("range", pmod(sort_hash, lit(n_buckets)))
    bucket_cumsum = F.sum(F.sum("size")).over(
        Window.partitionBy("origin").orderBy("range")
    )
    bucket_offsets_df = bucketed_df.groupBy("origin", "range").agg(
        (bucket_cumsum - F.sum("size")).alias("start")
    )
    bucket_window = Window.partitionBy("origin", "range").orderBy(sort_hash, "key")
    row_cumsum = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return materialise(
        bucketed_df.join(
            broadcast_if_small(materialise(bucket_offsets_df)), ["origin", "range"]
        ).select(
            *sizes_df.columns,
            row_number().over(bucket_window).alias("ordinal"),
            (col("start") + row_cumsum - col("size")).alias("offset"),
        )
    )


def _compute_source_targets(offsets_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, rank and target word count by water-filling.

    Sources reach their limits in ascending order of limit / weight. Capping any prefix of that
    order gives a lower bound on the fill level (words per unit of weight) of the remaining sources.
    The correct prefix gives the exact level, so it is the maximum over all prefixes.
    """
    name = col("origin.source")
    weight = col("weight")
    size = col("source_size")
    sizes_df = offsets_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources_df = numbered(sizes_df, [name.asc_nulls_last()], "rank")
    sources_df = sources_df.withColumn("weight", config.weight(name, col("rank")))
    limit = when(weight > 0, size * float(config.max_epochs)).otherwise(0.0)
    order_by = [try_divide(limit, weight), col("rank")]
    totals_df = with_running_totals(
        sources_df, [], order_by, {"words": size, "limit": limit, "w": weight}
    )
    remaining_words = col("words_total") * config.volume - col("limit_before")
    candidate_level = when(
        weight > 0, try_divide(remaining_words, col("w_total") - col("w_before"))
    )
    fill_level = totals_df.agg(F.max(candidate_level)).first()[0] or 0.0
    return sources_df.withColumn("target", least(limit, weight * fill_level))


def _slots(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Assign a block to every slot of every shard. A source's trailing partial block stays last in
    every epoch, so the number of words preceding a slot can be derived from its index.
    """
    block_size = lit(config.block_words)
    size = col("source_size")
    n_blocks = ceil(size / block_size)
    target_words = col("words")
    quota = _integer_divide(target_words, size) * n_blocks + ceil(
        target_words % size / block_size
    )
    targets_df = sources_df.withColumn(
        "words", F.round("target").cast("bigint")
    ).filter(target_words > 0)
    allocations_df = _assign_slots_to_shards(
        targets_df.select("rank", quota.alias("quota")), config
    )

    @arrow_udf("bigint")
    def permute_blocks(
        positions: pa.Array, sizes: pa.Array, keys: pa.Array
    ) -> pa.Array:
        positions, sizes, keys = (
            np.array(values) for values in (positions, sizes, keys)
        )
        is_full = positions < sizes
        positions[is_full] = permute(positions[is_full], sizes[is_full], keys[is_full])
        return pa.array(positions)

    epoch = _integer_divide(col("turn"), n_blocks)
    position = col("turn") % n_blocks
    epoch_key = xxhash64(lit(config.seed), "origin", epoch)
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(epoch_key, "turn"), "rank", "turn"
    )
    return (
        allocations_df.join(broadcast_if_small(targets_df), "rank")
        .repartition(get_shuffle_partitions(sources_df.sparkSession), "shard")
        .withColumn("turn", explode(sequence("first_turn", "last_turn")))
        .select(
            "shard",
            (row_number().over(shard_window) - 1).alias("slot"),
            "origin",
            epoch.alias("epoch"),
            permute_blocks(
                position, _integer_divide(size, block_size), epoch_key
            ).alias("block"),
            least(
                block_size,
                least(size, target_words - epoch * size) - position * block_size,
            ).alias("n_words"),
        )
    )


def _assign_slots_to_shards(quotas_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's slot range per shard, from ``first_turn`` to ``last_turn`` inclusive.

    Each task samples for up to ``SOURCES_PER_TASK`` sources and fills their share of every shard.
    """
    quotas_df = with_running_totals(
        quotas_df, [], [col("rank")], {"slots": col("quota")}
    )

    def allocate_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches).sort_by("rank")
        ranks = group["rank"].to_numpy()
        quotas = group["quota"].to_numpy()
        n_shards = math.ceil(group["slots_total"][0].as_py() / config.shard_blocks)
        slot_ids = range(
            start := group["slots_before"][0].as_py(), start + quotas.sum()
        )
        shard_sizes = {
            n % n_shards: len(slot_ids[n - start :: n_shards])
            for n in slot_ids[:n_shards]
        }
        shards = sorted(shard_sizes)
        slot_offsets = np.zeros_like(quotas)
        allocations = allocate_shard_slots(
            quotas, map(shard_sizes.get, shards), [config.seed, ranks[0]]
        )
        for shard, counts in zip(shards, allocations, strict=True):
            slot_ranges = {
                "rank": ranks,
                "first_turn": slot_offsets,
                "last_turn": slot_offsets + counts - 1,
            }
            yield pa.record_batch(
                {"shard": np.full(len(quotas), shard)} | slot_ranges
            ).filter(counts > 0)
            slot_offsets = slot_offsets + counts

    groups_df = quotas_df.withColumn(
        "panel", _integer_divide(col("rank"), lit(SOURCES_PER_TASK))
    )
    schema = "shard bigint, rank bigint, first_turn bigint, last_turn bigint"
    return groups_df.groupBy("panel").applyInArrow(allocate_group, schema)


def _slice_words(words: Column, span: Column) -> Column:
    return F.slice(words, span["first"].cast("int") + 1, span["length"].cast("int"))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
