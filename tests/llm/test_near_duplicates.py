import itertools
import random
import string

import pyarrow as pa
import pytest

from pedalcast.llm import equivalent_sql, queries
from pedalcast.llm.components import connected_components
from pedalcast.llm.dataflow import scratch_tables
from pedalcast.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from pedalcast.llm.shingles import SimilarityConfig
from tests.llm.corpora import (
    documents,
    generate_text,
    replace_words,
    to_sorted_tuples,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_table, run_sql

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_near_duplicates(rows):
    shingle_sets, groups = [shingles(text) for _, text in rows], list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 75 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    for (doc_id, _), doc_shingles, group in zip(rows, shingle_sets, groups):
        member_ids = [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        min_id = min(member_ids, default=None)
        yield doc_id, len(doc_shingles), min_id, doc_id == min_id


def test_groups_match_reference_for_edge_cases_and_exact_threshold(spark):
    base_words = generate_text(1, 104).split()
    long_text = generate_text(2, 60_000)
    chain_words = generate_text(3, 400).split()
    texts = [
        " ".join(base_words),
        " ".join(base_words[:79]),
        " ".join(base_words[26:]),
        long_text,
        replace_words(long_text, range(0, 60_000, 100)),
        *[" ".join(chain_words[start : start + 100]) for start in range(290, -1, -10)],
        *["Two  Words", "two\twords\n", "two words more", "É", "é", "a b"],
        *[None, None, "", " \n\t\x0b\x0c\r", "la " * 50, "la la la la la"],
    ]
    rows = [*enumerate(texts), (None, texts[0]), (None, generate_text(4, 9))]
    rows += [(3, generate_text(5, 9)), (1, texts[1])]
    groups_df = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, rows), "kept")
    )
    assert to_sorted_tuples(groups_df.collect()) == to_sorted_tuples(
        reference_near_duplicates(rows)
    )
    assert {(1, 75, 0, False), (2, 74, 2, True)} <= set(map(tuple, groups_df.collect()))


def test_dense_clusters_preserve_all_links(spark):
    rng = random.Random(0)
    template = generate_text(1, 120)
    shared_passage = generate_text(2, 90)
    texts = [
        replace_words(template, rng.sample(range(120), rng.randint(1, 5)), f"v{n % 3}")
        for n in range(90)
    ]
    texts += [
        f"{shared_passage} {generate_text(100 + n // 2, 40)} end{n}" for n in range(60)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    groups_df = find_near_duplicate_groups(documents(spark, rows), block_rows=12)
    assert to_sorted_tuples(groups_df.collect()) == to_sorted_tuples(
        reference_near_duplicates(rows)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 80)
    rows = [(7, text), (7, text), (9, text + " x"), (None, text), (1, None), (2, None)]
    input_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "text").collect()) == [
        (1, None),
        (2, None),
        (7, text),
    ]


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_sketch_filter_keeps_pairs_at_threshold():
    config = SimilarityConfig()
    for seed in range(300):
        words = generate_text(seed, 404).split()
        shingle_sets = list(
            config.shingle_sets(pa.array([" ".join(words), " ".join(words[:304])]))
        )
        assert list(config.spanning_links(shingle_sets)) == [(1, 0)]


def test_config_rejects_too_small_sketch_size():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(sketch_size=2)


def test_connected_components_of_shuffled_path_graph(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(path)] + [
        (51, 50)
    ] * 2
    with scratch_tables(spark) as store:
        roots_df = connected_components(
            documents(spark, edges, "node bigint, root bigint"), store
        )
        assert dict(roots_df.collect()) == dict.fromkeys(range(1, 40), 0) | {51: 50}


def test_query_matches_equivalent_sql(spark, small_dir):
    expected = run_sql(small_dir, equivalent_sql.NEAR_DUPLICATE_GROUPS)
    assert_same_table(
        queries.near_duplicate_groups(spark, small_dir).toArrow(), expected
    )
    assert not all(expected["kept"].to_pylist())
