"""Secret detection: high-recall regexes extract candidates and a random forest classifies them.

The forest is trained on labelled findings. Its features include a candidate's length, character
class transitions and dictionary coverage, and the words in its path and surrounding context.
The raw candidate is never used as a feature, so the model does not store any secrets.
"""

import math
import re
import zlib
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    floor,
    inline,
    lit,
    log2,
    sha2,
    struct,
)

from pedalcast.llm.dataflow import hash_sample
from pedalcast.llm.words import TokenizedTexts, iter_text_chunks
from pedalcast.runtime import materialise, ship_package

DICTIONARY_SIZE = 50_000
MAX_FINDINGS = 20_000
N_TREES = 60
CONTEXT_CHARS = 48
NEIGHBOURS = 3

# Patterns run separately so that a long match, such as a URL, does not hide a key inside it.
_CANDIDATE_PATTERNS = [
    re.compile(pattern, re.ASCII)
    for pattern in (
        # A quoted value in an assignment, or a long run of characters typical of keys.
        r"""[=:] ?["']([^\s"']{8,})["']|(?<![\w+/-])([\w+/-]{16,}={0,2})""",
        # An unquoted value, up to the next whitespace.
        r"""[=:][ \t]*([^\s"']\S{7,})""",
        # One of several unquoted values, as in a query string or connection string.
        r"""[=:][ \t]*([^\s"'&;,=:]{8,})(?![^\s"'&;,])""",
    )
]
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+|[=:]")
_CHAR_CLASSES = "aA9."
_SHORTEST_WORD, _LONGEST_WORD = 3, 20
_N_HASH_BUCKETS = 32
_BINS_PER_DOUBLING = 8

# Keywords that suggest a credential, and keywords that suggest a benign value or path.
_SECRET_KEYWORDS = {
    "api",
    "auth",
    "bearer",
    "credential",
    "key",
    "passwd",
    "password",
    "secret",
    "token",
}
_BENIGN_KEYWORDS = {
    "checksum",
    "commit",
    "digest",
    "docs",
    "example",
    "hash",
    "sha",
    "tests",
    "uuid",
}


@dataclass(frozen=True)
class SecretScanner:
    """A random forest and its training dictionary. Without a forest, all candidates are flagged."""

    dictionary: frozenset[str]
    forest: RandomForestClassificationModel | None

    def judge(self, findings: DataFrame) -> DataFrame:
        """Classify findings, adding or replacing the ``probability`` and ``is_secret`` columns."""
        if self.forest is None:
            scored_df = findings.withColumn("probability", lit(1.0))
        else:
            features_df = findings.select(
                struct("*").alias("row"), _features(findings, self.dictionary)
            )
            secret_probability = vector_to_array("probability")[1]
            scored_df = self.forest.transform(features_df).select(
                col("row").withField("probability", secret_probability).alias("row")
            )
            scored_df = scored_df.select("row.*")
        return scored_df.withColumn("is_secret", col("probability") >= 0.5)

    def scan(self, documents: DataFrame, path: str = "path") -> DataFrame:
        """Classify all candidates from :func:`find_candidates` and return redacted results:
        ``doc_id``, ``start``, ``length``, ``sha256``, ``probability`` and ``is_secret``.
        """
        return self.judge(find_candidates(documents, path)).select(
            "doc_id",
            "start",
            F.length("candidate").alias("length"),
            sha2("candidate", 256).alias("sha256"),
            "probability",
            "is_secret",
        )


def find_candidates(documents: DataFrame, path: str = "path") -> DataFrame:
    """Return one row per potential secret: ``doc_id``, ``path``, ``candidate``, its zero-based
    character offset ``start``, and the context ``before`` and ``after`` it. Requires no shuffle.

    ``path`` names the column holding the document's source path. Null or empty texts yield no
    findings, texts are never truncated, and duplicate rows yield duplicate findings. Null ids and
    paths are preserved, and other columns are ignored. Findings may overlap.
    """
    ship_package(documents.sparkSession)
    fields = {
        "start": pa.int64(),
        **dict.fromkeys(["candidate", "before", "after"], pa.string()),
    }

    @arrow_udf(
        "array<struct<start: bigint, candidate: string, before: string, after: string>>"
    )
    def extract_candidates(texts: pa.Array) -> pa.Array:
        candidates = [list(_iter_candidates(text.as_py() or "")) for text in texts]
        return pa.array(candidates, pa.list_(pa.struct(fields)))

    return documents.select(
        "doc_id", col(path).alias("path"), inline(extract_candidates("text"))
    )


def build_corpus_dictionary(
    documents: DataFrame, size: int = DICTIONARY_SIZE
) -> frozenset[str]:
    """Return the ``size`` most frequent words in the corpus, lowercased. Only ASCII alphabetic
    words that occur more than once are included; ties are broken alphabetically."""
    ship_package(documents.sparkSession)
    word_pattern = rf"^[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}$"

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
        ):
            words = TokenizedTexts.of(texts)
            normalised = pc.ascii_trim(pc.ascii_lower(words.vocabulary), ".,;:!?\"'()")
            counts = pa.record_batch(
                {"word": normalised, "n": np.bincount(words.codes)}
            )
            yield counts.filter(pc.match_substring_regex(normalised, word_pattern))

    counts_df = documents.select("text").mapInArrow(
        count_words, "word string, n bigint"
    )
    totals_df = materialise(
        counts_df.groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")
    )
    # Prefilter by frequency so that each partition does not send ``size`` words to the top-k merge.
    frequency_bin = floor(log2("n") * _BINS_PER_DOUBLING)
    histogram = sorted(totals_df.groupBy(frequency_bin).count().collect(), reverse=True)
    cumulative = zip(
        histogram, accumulate(n_words for _, n_words in histogram), strict=True
    )
    min_bin = next((row[0] for row, n_words in cumulative if n_words >= size), 0)
    top_words_df = (
        totals_df.filter(frequency_bin >= min_bin)
        .orderBy(desc("n"), "word")
        .limit(size)
    )
    return frozenset(row["word"] for row in top_words_df.collect())


def train_scanner(
    findings: DataFrame,
    dictionary: Collection[str],
    *,
    max_findings: int = MAX_FINDINGS,
    seed: int = 0,
) -> SecretScanner:
    """Train a scanner on findings whose ``label`` is 1 for a secret and 0 for a false positive.

    Samples up to ``max_findings`` distinct findings by hash, dropping those without a label or
    candidate. Unless both classes are present, no forest is trained and all candidates are flagged.
    """
    dictionary = frozenset(dictionary)
    columns = "candidate", "before", "after", "path", col("label").cast("double")
    valid_df = (
        findings.select(*columns)
        .filter("label IN (0, 1) AND candidate != ''")
        .distinct()
    )
    sample_df = hash_sample(valid_df, max_findings)
    train_df = materialise(sample_df.select("label", _features(sample_df, dictionary)))
    if train_df.select("label").distinct().count() < 2:
        return SecretScanner(dictionary, None)
    forest = RandomForestClassifier(numTrees=N_TREES, maxDepth=10, seed=seed)
    return SecretScanner(dictionary, forest.fit(train_df))


def _iter_candidates(text: str) -> Iterator[tuple[int, str, str, str]]:
    matches = (
        match for pattern in _CANDIDATE_PATTERNS for match in pattern.finditer(text)
    )
    for start, end in sorted({match.span(match.lastindex) for match in matches}):
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        yield start, text[start:end], before, text[end : end + CONTEXT_CHARS]


def _features(findings: DataFrame, dictionary: frozenset[str]) -> Column:
    ship_package(findings.sparkSession)
    broadcast_dictionary = findings.sparkSession.sparkContext.broadcast(dictionary)

    @arrow_udf("array<double>")
    def compute_features(rows: pa.Array) -> pa.Array:
        features = [
            _extract_features(broadcast_dictionary.value, **row)
            for row in rows.to_pylist()
        ]
        return pa.array(features, pa.list_(pa.float64()))

    names = "candidate", "before", "after", "path"
    text_columns = [
        coalesce(col(name).cast("string"), lit("")).alias(name) for name in names
    ]
    return array_to_vector(compute_features(struct(*text_columns))).alias("features")


def _extract_features(
    dictionary: frozenset[str], candidate: str, before: str, after: str, path: str
) -> list[float]:
    length = max(len(candidate), 1)
    classes = [_char_class(character) for character in candidate]
    transitions = Counter(pairwise(classes))
    codepoint_deltas = Counter(
        ord(second) - ord(first) for first, second in pairwise(candidate)
    )
    entropy = -sum(
        n / length * math.log2(n / length) for n in Counter(candidate).values()
    )
    return [
        length,
        entropy,
        codepoint_deltas[0] / length,
        codepoint_deltas[1] / length,
        *[transitions[pair] / length for pair in product(_CHAR_CLASSES, repeat=2)],
        _dictionary_coverage(candidate.lower(), dictionary) / length,
        *_bag_of_words_features(_NAME_PART_PATTERN.findall(before)[-NEIGHBOURS:]),
        *_bag_of_words_features(_NAME_PART_PATTERN.findall(after)[:NEIGHBOURS]),
        *_bag_of_words_features(_NAME_PART_PATTERN.findall(path)),
    ]


def _char_class(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "9" if character.isdigit() else "."


def _dictionary_coverage(text: str, dictionary: frozenset[str]) -> int:
    """Return the maximum number of characters covered by non-overlapping dictionary words."""
    coverage = [0] * (len(text) + 1)
    for end in range(1, len(text) + 1):
        starts = range(max(end - _LONGEST_WORD, 0), end - _SHORTEST_WORD + 1)
        with_word = [
            coverage[start] + end - start
            for start in starts
            if text[start:end] in dictionary
        ]
        coverage[end] = max([coverage[end - 1], *with_word])
    return coverage[-1]


def _bag_of_words_features(words: list[str]) -> list[float]:
    """Return binary features for secret keywords, benign keywords and each word hash bucket."""
    lowered = {word.lower() for word in words}
    buckets = {zlib.crc32(word.encode()) % _N_HASH_BUCKETS for word in lowered}
    flags = [
        lowered & _SECRET_KEYWORDS,
        lowered & _BENIGN_KEYWORDS,
        *[n in buckets for n in range(_N_HASH_BUCKETS)],
    ]
    return [float(bool(flag)) for flag in flags]
