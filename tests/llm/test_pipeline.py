from collections import Counter

import pytest

import corpus_pipeline
from pedalcast.llm import queries
from pedalcast.sources.tables import save_table
from tests.llm.corpora import (
    documents,
    generate_text,
    to_sorted_tuples,
    with_clashing_columns,
)
from tests.llm.test_near_duplicates import reference_near_duplicates

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def staged(spark, docs_df, data_dir, output_dir):
    """Run the pipeline stages in order and return the collected rows after each one."""
    results, input_dtypes = [], docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = save_table(stage(spark, docs_df, data_dir), str(output_dir / name))
        results.append(docs_df.collect())
    return results


def sorted_doc_ids(rows):
    return sorted(row["doc_id"] for row in rows)


def test_each_stage_takes_effect_and_full_run_matches(spark, small_dir, tmp_path):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    filtered, deduplicated, decontaminated, mixed, sharded = staged(
        spark, docs_df, small_dir, tmp_path
    )
    assert docs_df.count() > len(filtered) > len(deduplicated) > len(decontaminated)

    scores_df = queries.quality_scores(spark, small_dir)
    assert sorted_doc_ids(filtered) == sorted_doc_ids(
        scores_df.filter("predicted = 1").collect()
    )
    assert sorted_doc_ids(deduplicated) == sorted(
        doc_id
        for doc_id, *_, is_kept in reference_near_duplicates([r[:2] for r in filtered])
        if is_kept
    )
    contaminated_ids = sorted_doc_ids(
        queries.benchmark_contamination(spark, small_dir)
        .filter("contaminated")
        .collect()
    )
    assert sorted_doc_ids(decontaminated) == [
        doc_id
        for doc_id in sorted_doc_ids(deduplicated)
        if doc_id not in contaminated_ids
    ]

    n_words_before, n_words_after = (
        sum(len(row["text"].split()) for row in rows)
        for rows in (decontaminated, mixed)
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, abs=10)
    assert max(Counter(sorted_doc_ids(mixed)).values()) == 2 and set(
        sorted_doc_ids(mixed)
    ) <= set(sorted_doc_ids(decontaminated))
    assert all(row["n_chars"] == len(row["text"]) for row in mixed)

    assert to_sorted_tuples(row[:-2] for row in sharded) == to_sorted_tuples(mixed)
    assert {row["shard"] for row in sharded} == set(range(16))
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, small_dir).collect()
    ) == to_sorted_tuples(sharded)


def test_all_stages_handle_edge_case_rows(spark, small_dir, tmp_path):
    text = generate_text(1, 60)
    rows = [(-1, text, None, None, None)] * 2 + [
        (None, generate_text(2, 40_000), "en", "a", 1)
    ]
    rows += [(-2, None, "en", "a", 0), (-3, "", "en", "b", 0)]
    docs_df = with_clashing_columns(documents(spark, rows, SCHEMA), "shard", "document")
    results = staged(spark, docs_df, small_dir, tmp_path)
    assert list(map(len, results)) == [5, 4, 4, 4, 4]
    assert Counter(row["doc_id"] for row in results[-1]) == {-1: 2, None: 2}


def test_all_stages_handle_empty_table(spark, small_dir, tmp_path):
    assert staged(spark, documents(spark, [], SCHEMA), small_dir, tmp_path) == [[]] * 5
