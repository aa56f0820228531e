"""Words, meaning runs of anything but ASCII white space, as columns and as arrays inside tasks."""

import itertools
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


def split_words(text: Column) -> Column:
    """The words of a text; a missing text has none."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of whole texts of about ``CHUNK_BYTES``, so that a task's working arrays stay small."""
    ends = pc.binary_length(texts).fill_null(0).to_numpy().cumsum()
    cuts = np.flatnonzero(np.diff(ends // CHUNK_BYTES)) + 1
    for start, end in itertools.pairwise([0, *cuts, len(texts)]):
        yield texts[start:end]


def mix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit numbers one to one, so that every bit depends on all the others."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sums of whole numbers or flags between neighbouring bounds."""
    return np.diff(np.concatenate([[0], values.cumsum()])[bounds])


class TokenizedTexts(NamedTuple):
    """The words of several texts in one row. Those of text ``i`` lie between ``bounds[i]`` and
    ``bounds[i + 1]``, each as its place in the vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts; a missing one has no words."""
        pieces = pc.ascii_split_whitespace(texts.fill_null(""))
        flat = pieces.flatten()
        is_word = pc.binary_length(flat).to_numpy() > 0
        encoded = flat.filter(is_word).dictionary_encode()
        bounds = np.concatenate([[0], is_word.cumsum()])[pieces.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def leading(self, counts: np.ndarray) -> np.ndarray:
        """The places of the first ``counts[i]`` words of each text ``i``."""
        skipped = self.bounds[:-1] - (counts.cumsum() - counts)
        return np.arange(counts.sum()) + skipped.repeat(counts)

    def span_hashes(
        self, starts: np.ndarray, ends: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """A 64-bit hash of the words of each span, in constant time whatever its length."""
        spellings = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = map(xxhash.xxh3_64_intdigest, spellings, itertools.repeat(seed))
        terms = np.fromiter(hashes, np.uint64, len(spellings))[self.codes]
        terms *= _powers(_HASH_BASE, len(terms))
        sums = np.concatenate([np.zeros(1, np.uint64), terms.cumsum()])
        shifts = _powers(pow(_HASH_BASE, -1, 2**64), len(terms))
        return mix64((sums[ends] - sums[starts]) * shifts[starts])


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
