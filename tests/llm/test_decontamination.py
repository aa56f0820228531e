import itertools
import random

import pytest
import regex

from pedalcast.llm import queries
from pedalcast.llm.decontamination import (
    TOKEN_PATTERN,
    OverlapRule,
    build_contamination_report,
    drop_contaminated,
    find_overlaps,
)
from tests.llm.corpora import (
    documents,
    generate_text,
    has_python_operator,
    replace_words,
    to_sorted_tuples,
    with_clashing_columns,
)


def benchmark(spark, rows):
    return documents(spark, rows, "item_id bigint, text string")


def has_overlap(text, item):
    """Return whether at least 10 tokens in a 13-token window match under any alignment."""
    text, item = text.split(), item.split()
    for shift in range(-len(item), len(text)):
        matches = [
            0 <= n + shift < len(text) and text[n + shift] == w
            for n, w in enumerate(item)
        ]
        if any(sum(matches[n : n + 13]) >= 10 for n in range(len(item))):
            return True
    return False


def test_tolerates_any_three_substitutions_but_not_four(spark):
    item = generate_text(1, 13)
    substitutions = [
        positions for n in (3, 4) for positions in itertools.combinations(range(13), n)
    ]
    rows = [
        (n, f"a b {replace_words(item, positions)} c")
        for n, positions in enumerate(substitutions)
    ]
    overlaps = find_overlaps(documents(spark, rows), benchmark(spark, [(1, item)]))
    assert not has_python_operator(overlaps)
    assert sorted(row["doc_id"] for row in overlaps.collect()) == list(range(286))


def test_overlaps_match_brute_force_on_random_texts(spark):
    rng = random.Random(0)
    texts, items = (
        [
            (n, " ".join(rng.choices("abcd", k=rng.randint(10, 40))))
            for n in range(count)
        ]
        for count in (80, 8)
    )
    overlaps = find_overlaps(documents(spark, texts), benchmark(spark, items)).collect()
    expected = {
        (n, m) for n, text in texts for m, item in items if has_overlap(text, item)
    }
    assert {row[:2] for row in overlaps} == expected
    assert 10 < len(expected) < 320


def test_handles_edge_case_rows(spark):
    item = generate_text(1, 30)
    short_item = generate_text(2, 8)
    too_short_item = generate_text(3, 7)
    items = [
        (1, item),
        (1, item),
        (None, short_item),
        (3, too_short_item),
        (4, None),
        (5, ""),
    ]
    rows = [
        (1, f"{generate_text(4, 50_000)} {item.upper().replace(' ', ',%% ')}"),
        (1, "clean"),
        (2, f"{short_item} {item}"),
        (2, f"{short_item} {item}"),
        (None, short_item),
        (3, f"{too_short_item} {replace_words(short_item, [7])}"),
        (4, None),
        (5, ""),
    ]
    input_df = with_clashing_columns(documents(spark, rows), "item_id", "tokens")
    items = with_clashing_columns(benchmark(spark, items), "doc_id")
    flagged = [(1, True, 1, 30), (2, True, 2, 30), (2, True, 2, 30), (None, True, 1, 8)]
    clean = [(doc_id, False, 0, 0) for doc_id in (1, 3, 4, 5)]
    assert to_sorted_tuples(
        build_contamination_report(input_df, items).collect()
    ) == to_sorted_tuples(flagged + clean)
    assert (1, 1, 50_000, 50_030) in map(
        tuple, find_overlaps(input_df, items).collect()
    )
    decontaminated_df = drop_contaminated(input_df, items)
    assert decontaminated_df.columns == input_df.columns
    assert to_sorted_tuples(
        decontaminated_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples([rows[1], *rows[5:]])


def test_handles_empty_tables(spark):
    text = generate_text(1, 20)
    assert (
        build_contamination_report(
            documents(spark, []), benchmark(spark, [(1, text)])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(documents(spark, [(1, text)]), benchmark(spark, [])).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("11111",))


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, small_dir
):
    def load_normalised_texts(table_name):
        rows = spark.read.parquet(f"{small_dir}/{table_name}.parquet").collect()
        return {
            row[0]: " ".join(regex.findall(TOKEN_PATTERN, row["text"].lower()))
            for row in rows
        }

    items = load_normalised_texts("benchmark").values()
    expected = {
        n: any(item in text for item in items)
        for n, text in load_normalised_texts("documents").items()
    }
    result = queries.benchmark_contamination(spark, small_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(result.collect()) == expected
    assert any(expected.values())
