"""Document fingerprints based on closed syncmers (Edgar, 2021), using built-in Spark functions.

A k-mer is a sequence of ``k`` consecutive tokens. It is a closed syncmer, or *anchor*, if its
smallest s-mer (sequence of ``s`` tokens) is its first or last. Selection depends only on the k-mer
itself, so a passage has the same anchors wherever it appears. Every passage of ``2k - s - 1``
tokens contains at least one anchor.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    get,
    inline,
    lead,
    least,
    lit,
    pmod,
    regexp_extract_all,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from pedalcast.functions.values import constant
from pedalcast.llm.dataflow import (
    bind_once,
    hash_sample,
    indices,
    get_shuffle_partitions,
)
from pedalcast.runtime import with_columns_evaluated_once

# Scripts written without spaces, where each character is treated as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{E00}-\x{EFF}\x{3000}-\x{9FFF}"
WORD_TOKEN_PATTERN = (
    rf"[^\x00-\x20{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
)
CHAR_TOKEN_PATTERN = r"(?s)."

ROWS_PER_RANGE = 100_000
_SAMPLES_PER_RANGE = 20


@dataclass(frozen=True)
class Syncmers:
    """Closed-syncmer extractor with k-mer length ``k`` and s-mer length ``s``.

    Tokens are matches of the ``symbol`` regex, and about ``2 / (k - s + 1)`` of token positions
    start an anchor. Short texts have few or no anchors, so their fingerprints are supplemented
    with anchors from the ``finer`` fallback extractor.
    """

    k: int = 8
    s: int = 2
    symbol: str = WORD_TOKEN_PATTERN
    finer: "Syncmers | None" = None

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError(f"s must be positive and less than k, got {self}")

    def anchors(self, text: Column) -> Column:
        """Return a text's anchors in order, each with a zero-based token ``position`` and a ``hash``.

        A text too short to contain an anchor is hashed whole as one. Null text is treated as empty.
        """
        return bind_once(self._symbols(text), self._anchors_among)

    def _symbols(self, text: Column) -> Column:
        tokens = regexp_extract_all(coalesce(text, lit("")), lit(self.symbol), 0)
        return transform(tokens, lambda token: xxhash64(token))

    def _anchors_among(self, tokens: Column) -> Column:
        def hash_ngram(start: Column, length: int) -> Column:
            return xxhash64(
                tokens[start], *[tokens[start + i] for i in range(1, length)]
            )

        def make_anchor(start: Column, hash_value: Column) -> Column:
            return struct(start.alias("position"), hash_value.alias("hash"))

        smer_hashes = transform(
            indices(size(tokens) - self.s + 1), lambda pos: hash_ngram(pos, self.s)
        )
        starts = bind_once(smer_hashes, self._closed_starts)
        kmer_anchors = transform(
            starts, lambda pos: make_anchor(pos, hash_ngram(pos, self.k))
        )
        whole_text_anchor = array(make_anchor(lit(0), xxhash64(tokens)))
        return bind_once(
            kmer_anchors,
            lambda anchors: when(size(anchors) > 0, anchors).otherwise(
                whole_text_anchor
            ),
        )

    def _closed_starts(self, smer_hashes: Column) -> Column:
        last_offset = self.k - self.s

        def is_closed(start: Column) -> Column:
            interior_hashes = [smer_hashes[start + i] for i in range(1, last_offset)]
            min_end_hash = least(smer_hashes[start], smer_hashes[start + last_offset])
            return (
                min_end_hash <= least(*interior_hashes, lit(2**63 - 1))
                if interior_hashes
                else lit(True)
            )

        return F.filter(indices(size(smer_hashes) - last_offset), is_closed)

    def fingerprint(self, text: Column) -> Column:
        """Return the distinct hashes of a text's anchors, in order of first occurrence.

        The full ``finer`` fingerprint is appended when half of the text is too short to guarantee
        an anchor. Beyond that length it is progressively downsampled by hash, so texts of similar
        length remain comparable.
        """
        guaranteed_span = 2 * self.k - self.s - 1

        def compute_hashes(tokens: Column) -> Column:
            anchor_hashes = transform(
                self._anchors_among(tokens), lambda anchor: anchor["hash"]
            )
            if self.finer is None:
                return anchor_hashes
            excess_tokens = size(tokens) - 2 * guaranteed_span
            fallback_hashes = F.filter(
                self.finer.fingerprint(text),
                lambda h: pmod(h, guaranteed_span) >= excess_tokens,
            )
            return concat(
                anchor_hashes,
                when(excess_tokens < guaranteed_span, fallback_hashes).otherwise(
                    array()
                ),
            )

        return array_distinct(bind_once(self._symbols(text), compute_hashes))


WORD_SYNCMERS_WITH_CHAR_FALLBACK = Syncmers(
    finer=Syncmers(16, 4, CHAR_TOKEN_PATTERN, Syncmers(3, 2, CHAR_TOKEN_PATTERN))
)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints."""
    intersection_size = size(array_intersect(left, right))
    return intersection_size / (size(left) + size(right) - intersection_size)


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal values."""
    return array_join(transform(fingerprint, lambda value: F.hex(value)), " ")


def extract_anchors(
    documents_df: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Return one row per anchor in each row's full text: ``doc_id``, ``position`` and ``hash``."""
    return documents_df.select("doc_id", inline(syncmers.anchors(col("text"))))


def locate_passages(
    passages_df: DataFrame, documents_df: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Find full or partial occurrences of passages (``item_id``, ``text``) in the documents.

    Anchors that match at the same ``shift`` between the two texts are grouped into one row, with
    their count and the document's token span from ``start`` (inclusive) to ``end`` (exclusive).
    """
    query_df = passages_df.select(col("item_id").alias("doc_id"), "text")
    query_df = (
        extract_anchors(query_df, syncmers).toDF("item_id", "offset", "hash").distinct()
    )
    matches_df = extract_anchors(documents_df, syncmers).join(query_df, "hash")
    shift = (col("position") - col("offset")).alias("shift")
    return matches_df.groupBy("item_id", "doc_id", shift).agg(
        count_distinct("position").alias("n_anchors"),
        F.min("position").alias("start"),
        (F.max("position") + syncmers.k).alias("end"),
    )


def measure_edit_sensitivity(
    documents_df: DataFrame, syncmers: Syncmers = WORD_SYNCMERS_WITH_CHAR_FALLBACK
) -> DataFrame:
    """Measure how well fingerprints separate edited texts from other texts, for threshold tuning.

    The last quarter of each text is replaced with the start of the next text in id order, wrapping
    around from last to first. Each output row has ``doc_id``, ``text``, ``edited_text``, both
    fingerprints, and the Jaccard similarity to the edited text (``near_edited``) and to the next
    text (``near_next``).

    Null text is treated as empty, and long texts are not truncated. Null ids sort last, ties are
    broken by text, and duplicate rows are preserved. Other columns are ignored.
    """
    text = col("text")
    fingerprint = col("fingerprint")
    texts_df = documents_df.select("doc_id", coalesce(text, lit("")).alias("text"))
    sort_keys = "is_guest", asc_nulls_last("doc_id"), "text"
    range_window = Window.partitionBy("range").orderBy(*sort_keys)
    n_replaced = shiftright(F.length(text), 2)
    replacement = F.left(lead(text).over(range_window), n_replaced)
    # Sort before fingerprinting to keep the fingerprints out of the shuffle and the sort.
    edited_df = (
        _assign_id_ranges(texts_df)
        .repartition("range")
        .sortWithinPartitions("range", *sort_keys)
        .withColumn("fingerprint", syncmers.fingerprint(text))
        .select(
            "*",
            lead(fingerprint).over(range_window).alias("next_fingerprint"),
            concat(F.left(text, F.length(text) - n_replaced), replacement).alias(
                "edited_text"
            ),
        )
        .filter(~col("is_guest"))
    )
    fingerprint_columns = {
        "edited_fingerprint": syncmers.fingerprint(col("edited_text"))
    }
    return with_columns_evaluated_once(edited_df, fingerprint_columns).select(
        "doc_id",
        "text",
        "edited_text",
        "fingerprint",
        "edited_fingerprint",
        jaccard_similarity(fingerprint, col("edited_fingerprint")).alias("near_edited"),
        jaccard_similarity(fingerprint, col("next_fingerprint")).alias("near_next"),
    )


def _assign_id_ranges(texts_df: DataFrame) -> DataFrame:
    """Assign rows to id ranges of roughly equal row count.

    Rows on a range's lower bound are replicated into the previous range and flagged ``is_guest``,
    so every row's successor is available within its own range.
    """
    n_ranges = max(
        4 * get_shuffle_partitions(texts_df.sparkSession),
        texts_df.count() // ROWS_PER_RANGE,
    )
    # Sample the bounds: approximate quantiles round large ids and may not return an actual id.
    ids_df = texts_df.select("doc_id").dropna()
    sampled_ids = (
        hash_sample(ids_df, _SAMPLES_PER_RANGE * n_ranges).toArrow()["doc_id"].sort()
    )
    min_id = ids_df.agg(F.min("doc_id")).first()[0]
    lower_bounds = sorted({min_id, *sampled_ids[::_SAMPLES_PER_RANGE].to_pylist()})
    bounds_array = constant(lower_bounds, "array<bigint>")
    doc_id = col("doc_id")

    def binary_search_step(index: Column, step: Column) -> Column:
        can_advance = get(bounds_array, index + step) <= coalesce(
            doc_id, lit(2**63 - 1)
        )
        return when(can_advance, index + step).otherwise(index)

    steps = [2**n for n in range(math.ceil(math.log2(len(lower_bounds))), -1, -1)]
    assigned_df = texts_df.withColumn(
        "range", aggregate(lit(steps), lit(0), binary_search_step)
    )
    is_lower_bound = doc_id.eqNullSafe(get(bounds_array, "range"))
    replica_flags = when(is_lower_bound, lit([False, True])).otherwise(lit([False]))
    target_range = pmod(
        col("range") - col("is_guest").cast("int"), lit(len(lower_bounds))
    )
    return assigned_df.withColumn("is_guest", explode(replica_flags)).withColumn(
        "range", target_range
    )
