"""Count tokens under a unigram vocabulary without materialising the tokens.

An Aho-Corasick automaton finds the pieces that occur in a word, and a Viterbi pass tracks only
the best score and its token count at each position. The rules match the ``tokenizers`` library's
unigram model with the Metaspace pre-tokenizer:

* Spaces become ``▁``, which is prepended to the text if absent. Each marker starts a word.
* Scores are summed in double precision. Ties are broken in favour of the longest final piece.
* An out-of-vocabulary character scores 10 below the lowest-scoring piece. A run of them counts
  as one token per UTF-8 byte if byte fallback is enabled, and as one unknown token otherwise.
"""

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass
from operator import itemgetter
from pathlib import Path
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from pedalcast.llm.words import iter_text_chunks, segment_sums
from pedalcast.runtime import ship_package

SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0
WORD_CACHE_SIZE = 500_000
MAX_CACHED_WORD_LENGTH = 32


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their scores. Special tokens are excluded and treated as plain text."""

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Read a unigram ``tokenizer.json``, or the pieces and scores of a SentencePiece model.

        A normaliser that the file names is not applied; normalise the texts first. A SentencePiece
        BPE model has ranks for scores, which become log-probabilities by Zipf's law. That defines
        a unigram tokenizer over the same pieces, whose counts are near those of the merges.
        """
        if Path(path).suffix != ".json":
            return cls._from_sentencepiece(str(path))
        tokenizer = json.loads(Path(path).read_text("utf-8"))
        model = tokenizer["model"]
        if model.get("type") != "Unigram":
            raise ValueError(f"{path} does not hold a unigram model")
        special_tokens = {
            token["content"] for token in tokenizer.get("added_tokens", [])
        }
        scores = {
            piece: score
            for piece, score in model["vocab"]
            if piece not in special_tokens
        }
        return cls(scores, model.get("byte_fallback", False))

    @classmethod
    def _from_sentencepiece(cls, path: str) -> Self:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = [
            i for i in piece_ids if not any(check(i) for check in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        if all(score.is_integer() for score in scores.values()):
            total = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece: -math.log(rank * total) for rank, piece in enumerate(scores, 1)
            }
        return cls(scores, any(map(model.is_byte, piece_ids)))


def count_tokens(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add or replace the ``n_tokens`` column. Requires no shuffle.

    Null or empty texts have zero tokens, and neither texts nor words are truncated. Each row
    is counted independently, regardless of its other columns.
    """
    if not any(vocabulary.scores):
        raise ValueError("the vocabulary has no pieces")
    ship_package(documents.sparkSession)
    broadcast_counter = documents.sparkSession.sparkContext.broadcast(
        _CachedTokenCounter(vocabulary)
    )

    @arrow_udf("bigint")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    broadcast_counter.value.of_texts(chunk)
                    for chunk in iter_text_chunks(texts)
                ]
            )
        )

    return documents.withColumn("n_tokens", n_tokens("text"))


class _CachedTokenCounter(dict):
    """Maps a word, without its leading space marker, to its token count.

    Each worker caches short words until the cache is full; frequent words tend to appear early.
    """

    def __init__(self, vocabulary: UnigramVocabulary):
        super().__init__()
        self.byte_fallback = vocabulary.byte_fallback
        self.unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self.characters = frozenset(
            piece for piece in vocabulary.scores if len(piece) == 1
        )
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.pieces.add_word(piece, (len(piece), score, True))
        self.pieces.make_automaton()

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalised = pc.replace_substring(texts.fill_null(""), SPACE_MARKER, " ")
        words = pc.split_pattern(normalised, " ")
        encoded = words.flatten().dictionary_encode()
        offsets = words.offsets.to_numpy()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        codes = encoded.indices.to_numpy()
        counts = np.fromiter(
            map(self.__getitem__, unique_words), np.int64, len(unique_words)
        )[codes]
        # Ignore the empty string that splitting produces before a leading space.
        counts[offsets[:-1]] *= unique_words[codes[offsets[:-1]]] != ""
        return segment_sums(counts, offsets)

    def __missing__(self, word: str) -> int:
        count = self._viterbi(SPACE_MARKER + word)
        if len(self) < WORD_CACHE_SIZE and len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count

    def _viterbi(self, word: str) -> int:
        """Count a word's tokens. Ties rely on match order: by end position, then longest first."""
        matches = self.pieces.iter(word)
        if not self.characters.issuperset(word):
            unknown_match = 1, self.unknown_score, False
            unknown_positions = [
                i for i, char in enumerate(word) if char not in self.characters
            ]
            matches = sorted(
                [*matches, *[(i, unknown_match) for i in unknown_positions]],
                key=itemgetter(0),
            )
        best_scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * (len(word) + 1)
        unknown_ends = set()
        for last, (length, score, is_piece) in matches:
            end = last + 1
            if (total := best_scores[end - length] + score) > best_scores[end]:
                best_scores[end] = total
                if is_piece:
                    counts[end] = counts[end - length] + 1
                elif self.byte_fallback:
                    counts[end] = counts[last] + len(word[last].encode())
                else:
                    counts[end] = counts[last] + (last not in unknown_ends)
                    unknown_ends.add(end)
        return counts[-1]
