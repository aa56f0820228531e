import itertools
import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from pedalcast.llm import queries
from pedalcast.llm.token_counts import UnigramVocabulary, count_tokens
from tests.llm.corpora import (
    documents,
    generate_text,
    to_sorted_tuples,
    with_clashing_columns,
)


def public_vocabulary_path():
    return Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def public_vocabulary():
    return UnigramVocabulary.from_file(public_vocabulary_path())


def build_tokenizer(vocabulary):
    byte_pieces = (
        [f"<0x{byte:02X}>" for byte in range(256)] if vocabulary.byte_fallback else []
    )
    pieces = [
        *[(piece, 0.0) for piece in ["<unk>", *byte_pieces]],
        *vocabulary.scores.items(),
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


def reference_token_counts(vocabulary, rows):
    tokenizer = build_tokenizer(vocabulary)
    return to_sorted_tuples(
        (doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in rows
    )


@pytest.mark.parametrize(("seed", "byte_fallback"), [(0, False), (1, True), (2, False)])
def test_counts_match_tokenizer_for_ties_and_unknown_characters(
    spark, seed, byte_fallback
):
    rng = random.Random(seed)
    pieces = [
        "".join(piece)
        for n in (2, 3, 4)
        for piece in itertools.product("▁abcé", repeat=n)
    ]
    scores = {
        piece: -float(len(piece) + (rng.random() < 0.2))
        for piece in rng.sample(pieces, 150)
    }
    vocabulary = UnigramVocabulary(scores | dict.fromkeys("▁ab", -1.0), byte_fallback)
    rows = [
        (n, "".join(rng.choices("aaabbbcé😀 ", k=rng.randint(0, 40))))
        for n in range(1_500)
    ]
    result_df = count_tokens(documents(spark, rows), vocabulary).select(
        "doc_id", "n_tokens"
    )
    assert to_sorted_tuples(result_df.collect()) == reference_token_counts(
        vocabulary, rows
    )


def test_handles_edge_case_rows(spark, public_vocabulary):
    texts = [None, "", " ", "  a   b ", "▁x▁", "a\n\tb\r\n", "日本語 𓀀"]
    texts += ["ab" * 30_000, generate_text(1, 20_000)]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    input_df = with_clashing_columns(documents(spark, rows), "n_tokens")
    result_df = count_tokens(input_df, public_vocabulary)
    assert result_df.columns == input_df.columns
    counts = result_df.select("doc_id", "n_tokens").collect()
    assert to_sorted_tuples(counts) == reference_token_counts(public_vocabulary, rows)
    assert count_tokens(documents(spark, []), public_vocabulary).count() == 0


def test_from_file_loads_unigram_json_and_rejects_bpe_json(tmp_path):
    vocabulary = UnigramVocabulary({"▁": -1.5, "a": -2.0, "▁a": -2.5})
    tokenizer = build_tokenizer(vocabulary)
    tokenizer.add_special_tokens(["<unk>"])
    tokenizer.save(str(tmp_path / "unigram.json"))
    assert UnigramVocabulary.from_file(tmp_path / "unigram.json") == vocabulary
    Tokenizer(models.BPE()).save(str(tmp_path / "merges.json"))
    with pytest.raises(ValueError, match="unigram"):
        UnigramVocabulary.from_file(tmp_path / "merges.json")


def test_query_matches_reference_tokenizer(spark, small_dir, public_vocabulary):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.token_counts(spark, small_dir).collect()
    assert to_sorted_tuples(actual) == reference_token_counts(public_vocabulary, rows)
    bpe_tokenizer = SentencePieceProcessor(model_file=str(public_vocabulary_path()))
    n_bpe_tokens = sum(len(bpe_tokenizer.encode(text)) for _, text in rows)
    assert sum(n_tokens for _, n_tokens in actual) == pytest.approx(
        n_bpe_tokens, rel=0.05
    )
