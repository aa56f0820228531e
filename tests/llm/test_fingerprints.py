import functools
import hashlib
import struct

import pytest
import xxhash
from pyspark.sql.functions import lit

from pedalcast.llm import queries
from pedalcast.llm.fingerprints import (
    CHAR_TOKEN_PATTERN,
    Syncmers,
    extract_anchors,
    measure_edit_sensitivity,
    locate_passages,
)
from tests.llm.corpora import (
    documents,
    generate_text,
    has_python_operator,
    to_sorted_tuples,
    with_clashing_columns,
)


def chained_hash(parts):
    """Reproduce Spark's multi-column ``xxhash64``, where each value's hash seeds the next."""
    digest = 42
    for part in parts:
        content = part.encode() if isinstance(part, str) else struct.pack("<q", part)
        digest = xxhash.xxh64_intdigest(content, digest)
    return digest - 2**64 * (digest >= 2**63)


def reference_fingerprints(tokens, k=8, s=2):
    hashes = [chained_hash([token]) for token in tokens]
    anchors = []
    for start in range(len(hashes) - k + 1):
        smer_hashes = [
            chained_hash(hashes[n : n + s]) for n in range(start, start + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append((start, chained_hash(hashes[start : start + k])))
    return anchors or [(0, chained_hash(hashes))]


@functools.cache
def fingerprint(text):
    hashes = set()
    for tokens, k, s, span in [
        (text, 3, 2, 3),
        (text, 16, 4, 27),
        (text.split(), 8, 2, 13),
    ]:
        hashes = {value for value in hashes if value % span >= len(tokens) - 2 * span}
        hashes |= {value for _, value in reference_fingerprints(tokens, k, s)}
    return hashes


def jaccard(*texts):
    left, right = map(fingerprint, texts)
    return len(left & right) / len(left | right)


@pytest.mark.parametrize(
    ("syncmers", "split"),
    [
        (Syncmers(), str.split),
        (Syncmers(12, 4, CHAR_TOKEN_PATTERN), list),
        (Syncmers(2, 1), str.split),
    ],
)
def test_anchors_match_brute_force(spark, syncmers, split):
    texts = [generate_text(1, 300), "la " * 30, "too short", "", None, "😀 é\n" * 9]
    result = extract_anchors(documents(spark, enumerate(texts)), syncmers)
    expected = [
        (doc_id, *anchor)
        for doc_id, text in enumerate(texts)
        for anchor in reference_fingerprints(split(text or ""), syncmers.k, syncmers.s)
    ]
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(expected)


def test_tokenises_unspaced_scripts_by_character(spark):
    text = "".join(map(chr, range(0x4E00, 0x4E64)))
    (anchors,) = spark.range(1).select(Syncmers().anchors(lit(text))).first()
    assert list(map(tuple, anchors)) == reference_fingerprints(text)


def test_locates_every_thirteen_word_passage(spark):
    words = generate_text(1, 200).split()
    rows = [(start, " ".join(words[start : start + 13])) for start in range(188)]
    passages = documents(spark, rows, "item_id bigint, text string")
    corpus = documents(
        spark,
        [(1, f"{generate_text(2, 7)} {' '.join(words)}"), (2, generate_text(3, 200))],
    )
    result = locate_passages(passages, corpus).select("item_id", "doc_id", "shift")
    assert sorted(map(tuple, result.collect())) == [
        (start, 1, start + 7) for start in range(188)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [
            *[(n * n - 50, generate_text(n, n)) for n in range(60)],
            *[(-50, None), (14, "😀😀😀😀 é"), (14, "😀😀😀😀 é"), (5_000, "")],
            *[(None, generate_text(70, 30)), (2**62, generate_text(71, 20_000))],
        ],
        [(2**62 + 7 * n, generate_text(n, 30)) for n in range(300)],
        [(3, generate_text(1, 40))],
        [(None, generate_text(1, 40)), (None, generate_text(2, 40))],
        [],
    ],
    ids=["odd rows", "huge ids", "one row", "no ids", "no rows"],
)
def test_edits_and_similarities_match_brute_force(spark, rows):
    sorted_rows = sorted((n is None, n or 0, text or "", n) for n, text in rows)
    expected = []
    for (*_, text, doc_id), (*_, next_text, _) in zip(
        sorted_rows, sorted_rows[1:] + sorted_rows[:1]
    ):
        edited = text[: len(text) - len(text) // 4] + next_text[: len(text) // 4]
        expected.append(
            (doc_id, edited, jaccard(text, edited), jaccard(text, next_text))
        )
    result = measure_edit_sensitivity(
        with_clashing_columns(documents(spark, rows), "fingerprint")
    )
    result = result.select("doc_id", "edited_text", "near_edited", "near_next")
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(expected)


def test_short_texts_are_more_similar_to_edited_copies_than_to_other_texts(spark):
    texts = ["dock", "No bikes.", *[generate_text(n, n) for n in range(1, 45)]]
    rows = measure_edit_sensitivity(documents(spark, enumerate(texts))).collect()
    assert len(rows) == len(texts)
    assert [row["text"] for row in rows if row["near_edited"] <= row["near_next"]] == []


def test_query_distinguishes_edits_from_other_documents_without_python_udfs(
    spark, small_dir
):
    result = queries.fingerprint_likeness(spark, small_dir)
    rows = sorted(result.collect())
    assert not has_python_operator(result)
    assert sum(row["near_edited"] > row["near_next"] for row in rows) > 0.95 * len(rows)
    first, second = (
        spark.read.parquet(f"{small_dir}/documents.parquet").sort("doc_id").take(2)
    )
    n_replaced = len(first["text"]) // 4
    edited = first["text"][:-n_replaced] + second["text"][:n_replaced]
    assert rows[0]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
