"""Remove passages that occur in an earlier document, using a count-min sketch as a prefilter.

Documents are hash-partitioned once into *blocks* of bounded size. The count-min sketch of their
word windows grows with the corpus, so it is never collected but partitioned into *stripes*:

1. Each block sketches its windows and sends each stripe its slice in sparse form.
2. Each stripe merges those sketches and tells the blocks which windows are candidate duplicates.
3. In a second pass the blocks send only the candidates, and the stripes group them exactly to
   find each window's *owner*: the first document that contains it.
4. The blocks remove the windows owned by an earlier document.

A count-min sketch never underestimates, so no duplicate is missed. A block sends any window at
most twice, so even a passage that makes up a third of the corpus does not skew its stripe.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64, zeroifnull

from pedalcast.llm.words import TokenizedTexts, segment_sums
from pedalcast.runtime import ship_package

WINDOW_WORDS = 50
BLOCK_BYTES = 4 * 2**20
BLOCKS_PER_STRIPE = 3

# The sketch is divided into buckets. An address encodes a bucket and one counter per bucket row.
_SKETCH_DEPTH = 2
_SKETCH_ROW_BITS = 4
_BUCKET_BITS = _SKETCH_DEPTH * _SKETCH_ROW_BITS
# About two windows per bucket, which gives a 2% false positive rate for unique windows.
_TEXT_BYTES_PER_BUCKET = 12
_ROW_OVERHEAD_BYTES = 16

_SKETCH_MESSAGE_SCHEMA = "stripe int, block int, address array<int>"
_WINDOW_MESSAGE_SCHEMA = f"{_SKETCH_MESSAGE_SCHEMA}, check array<bigint>, owner array<bigint>, place array<int>"
_OWNER_MESSAGE_SCHEMA = "stripe int, block int, owner array<bigint>, place array<int>"
_RESULT_SCHEMA = """doc_id bigint, n_words bigint, n_removed bigint,
    removed array<struct<start: bigint, end: bigint>>, kept_text string"""


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove duplicate passages across documents.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans and ``kept_text`` for each
    input row. A word is removed if it lies in a window of ``window_words`` words that also occurs
    in a document with a smaller id. Spans are zero-based, end-exclusive word offsets; the remaining
    words are joined by spaces.

    Null text has no words, and texts are never truncated. Rows with the same id are not
    deduplicated against each other, a null id sorts last, and duplicate rows each produce an output
    row. Other columns are ignored.
    """
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, got {window_words}")
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    row_bytes = zeroifnull(octet_length("text")) + _ROW_OVERHEAD_BYTES
    n_bytes = texts.agg(F.sum(row_bytes)).first()[0] or 1
    n_blocks = max(
        math.ceil(n_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    n_stripes = math.ceil(n_blocks / BLOCKS_PER_STRIPE)
    n_buckets = math.ceil(n_bytes / n_stripes / _TEXT_BYTES_PER_BUCKET)
    layout = _SketchLayout(window_words, n_stripes, n_buckets)

    # All three passes over the blocks reuse the same shuffle.
    block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int")
    sketch_pass, candidate_pass, removal_pass = (
        texts.withColumn("block", block_id).groupBy("block") for _ in range(3)
    )
    sketches = sketch_pass.applyInArrow(
        lambda rows: _build_block_sketch(layout, rows), _SKETCH_MESSAGE_SCHEMA
    )
    candidates = sketches.groupBy("stripe").applyInArrow(
        lambda mail: _merge_sketches(layout, mail), _SKETCH_MESSAGE_SCHEMA
    )
    windows = candidate_pass.cogroup(candidates.groupBy("block")).applyInArrow(
        lambda rows, mail: _emit_candidate_windows(layout, rows, mail),
        _WINDOW_MESSAGE_SCHEMA,
    )
    owners = windows.groupBy("stripe").applyInArrow(
        _find_window_owners, _OWNER_MESSAGE_SCHEMA
    )
    return removal_pass.cogroup(owners.groupBy("block")).applyInArrow(
        lambda rows, mail: _remove_duplicate_windows(layout, rows, mail), _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _SketchLayout:
    window_words: int
    n_stripes: int
    buckets_per_stripe: int

    @property
    def addresses_per_stripe(self) -> int:
        return self.buckets_per_stripe << _BUCKET_BITS


class _BlockWindows:
    """The word windows of a block, in a deterministic order across passes.

    A window is identified by its address and an independent 64-bit checksum. The address space
    grows with the corpus, so the collision probability is below 10^-8 even with 10^13 windows.
    """

    def __init__(self, layout: _SketchLayout, block: pa.Table):
        block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = block["doc_id"]
        self.width = layout.window_words
        self.words = TokenizedTexts.of(block["text"].combine_chunks())
        window_counts = np.maximum(self.words.counts - self.width + 1, 0)
        self.starts = self.words.leading(window_counts)
        self.holders = (
            self.doc_ids.fill_null(2**63 - 1).to_numpy().repeat(window_counts)
        )
        hashes = self.words.span_hashes(self.starts, self.starts + self.width)
        self.addresses = (
            hashes % (layout.n_stripes * layout.addresses_per_stripe)
        ).view(np.int64)

    def checks(self, indices: np.ndarray | slice) -> np.ndarray:
        starts = self.starts[indices]
        return self.words.span_hashes(starts, starts + self.width, seed=1).view(
            np.int64
        )


def _build_block_sketch(layout: _SketchLayout, block: pa.Table) -> pa.Table:
    """Return a block's sketch as the addresses to increment. Counts above two do not matter."""
    addresses = np.sort(_BlockWindows(layout, block).addresses)
    addresses = np.concatenate(
        [addresses[:2], addresses[2:][addresses[2:] != addresses[:-2]]]
    )
    return _route_to_stripes(layout, block, addresses)


def _merge_sketches(layout: _SketchLayout, mail: pa.Table) -> pa.Table:
    """Sum a stripe's counters and return the addresses whose minimum count is above 1."""
    block_ids, addresses = _unpack_messages(mail, "block", "address")
    row_starts = (addresses >> _BUCKET_BITS) << _SKETCH_ROW_BITS
    is_candidate = np.ones(len(addresses), bool)
    for row in range(_SKETCH_DEPTH):
        cells = row_starts + (
            (addresses >> row * _SKETCH_ROW_BITS) & (2**_SKETCH_ROW_BITS - 1)
        )
        counters = np.zeros(layout.buckets_per_stripe << _SKETCH_ROW_BITS, np.uint32)
        np.add.at(counters, cells, np.uint32(1))
        is_candidate &= counters[cells] > 1
    return _pack_messages(
        mail, "stripe", block_ids[is_candidate], address=addresses[is_candidate]
    )


def _emit_candidate_windows(
    layout: _SketchLayout, block: pa.Table, mail: pa.Table
) -> pa.Table:
    """Emit a block's distinct candidate windows, each with its minimum document id in the block."""
    windows = _BlockWindows(layout, block)
    stripe_ids, addresses = _unpack_messages(mail, "stripe", "address")
    candidate_addresses = pa.array(
        stripe_ids * np.int64(layout.addresses_per_stripe) + addresses
    )
    indices = pc.indices_nonzero(
        pc.is_in(windows.addresses, candidate_addresses)
    ).to_numpy()
    addresses = windows.addresses[indices]
    checksums = windows.checks(indices)
    first_indices, owners = _group(
        _pack_window_keys(addresses, checksums), windows.holders[indices]
    )
    fields = {"check": checksums, "owner": owners, "place": indices.astype(np.int32)}
    distinct_fields = {name: values[first_indices] for name, values in fields.items()}
    return _route_to_stripes(layout, block, addresses[first_indices], **distinct_fields)


def _find_window_owners(mail: pa.Table) -> pa.Table:
    """For each window in a stripe, find the minimum id of any document that contains it."""
    block_ids, *key_parts, doc_ids, indices = _unpack_messages(
        mail, "block", "address", "check", "owner", "place"
    )
    _, owners = _group(_pack_window_keys(*key_parts), doc_ids)
    return _pack_messages(mail, "stripe", block_ids, owner=owners, place=indices)


def _remove_duplicate_windows(
    layout: _SketchLayout, block: pa.Table, mail: pa.Table
) -> pa.Table:
    """Remove the windows owned by an earlier document from a block's documents."""
    windows = _BlockWindows(layout, block)
    _, owners, indices = _unpack_messages(mail, "stripe", "owner", "place")
    window_keys = _pack_window_keys(windows.addresses, windows.checks(slice(None)))
    owner_indices = (
        pc.index_in(window_keys, window_keys.take(indices)).fill_null(-1).to_numpy()
    )
    (matched,) = (owner_indices >= 0).nonzero()
    starts = windows.starts[
        matched[owners[owner_indices[matched]] < windows.holders[matched]]
    ]
    coverage_deltas = np.zeros(len(windows.words.codes) + 1, np.int8)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + layout.window_words] -= 1
    return _drop_flagged_words(
        windows.doc_ids, windows.words, coverage_deltas[:-1].cumsum() > 0
    )


def _route_to_stripes(
    layout: _SketchLayout, block: pa.Table, addresses: np.ndarray, **fields: np.ndarray
) -> pa.Table:
    stripe_ids, local_addresses = np.divmod(addresses, layout.addresses_per_stripe)
    return _pack_messages(
        block, "block", stripe_ids, address=local_addresses.astype(np.int32), **fields
    )


def _pack_window_keys(addresses: np.ndarray, checksums: np.ndarray) -> pa.Array:
    key_buffer = pa.py_buffer(np.column_stack([addresses, checksums]).ravel())
    return pa.Array.from_buffers(pa.binary(16), len(checksums), [None, key_buffer])


def _group(window_keys: pa.Array, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, and for each entry its key's minimum doc id."""
    codes = window_keys.dictionary_encode().indices.to_numpy()
    first_indices = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    min_doc_ids = doc_ids[first_indices]
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return first_indices, min_doc_ids[codes]


def _pack_messages(
    source: pa.Table, sender_col: str, recipients: np.ndarray, **fields: np.ndarray
) -> pa.Table:
    """Pack messages from the block or stripe of ``source`` into one row of arrays per recipient."""
    order = recipients.argsort(kind="stable")
    recipients = recipients[order].astype(np.int32)
    first_indices = np.flatnonzero(np.diff(recipients, prepend=-1))
    offsets = np.append(first_indices, len(order)).astype(np.int32)
    header = {
        sender_col: pa.repeat(source[sender_col][0], len(first_indices)),
        "stripe" if sender_col == "block" else "block": recipients[first_indices],
    }
    payload = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in fields.items()
    }
    return pa.table(header | payload)


def _unpack_messages(mail: pa.Table, sender_col: str, *fields: str) -> list[np.ndarray]:
    """Flatten messages into an array of sender ids followed by one array per field."""
    lengths = pc.list_value_length(mail[fields[0]]).to_numpy()
    payload = [pc.list_flatten(mail[name]).to_numpy() for name in fields]
    return [mail[sender_col].to_numpy().repeat(lengths), *payload]


def _drop_flagged_words(
    doc_ids: pa.ChunkedArray, words: TokenizedTexts, is_removed: np.ndarray
) -> pa.Table:
    """Drop the flagged words from each text and build the result rows."""
    prev_removed = np.append(False, is_removed)
    next_removed = np.append(is_removed, False)
    is_boundary = prev_removed != next_removed
    is_boundary[words.bounds] = True
    starts = np.flatnonzero(is_boundary & next_removed)
    ends = np.flatnonzero(is_boundary & prev_removed)
    span_offsets = starts.searchsorted(words.bounds).astype(np.int32)
    doc_starts = words.bounds[:-1].repeat(np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )

    n_removed = segment_sums(is_removed, words.bounds)
    kept_offsets = np.append(0, (words.counts - n_removed).cumsum()).astype(np.int32)
    kept_words = words.vocabulary.take(words.codes[~is_removed])
    separator = pa.scalar(" ", kept_words.type)
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept_text": pc.binary_join(
                pa.ListArray.from_arrays(kept_offsets, kept_words), separator
            ),
        }
    )
