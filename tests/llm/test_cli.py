"""CLI tests. All texts, messages and credentials here are synthetic."""

import json

import pytest

from pedalcast.llm.cli import main
from pedalcast.llm.resharding import ShardedCorpus
from tests.llm.corpora import documents, generate_text

TEXTS = {1: generate_text(1, 60), 2: generate_text(1, 60), 3: generate_text(3, 60)}


@pytest.fixture
def stored(spark, tmp_path):
    def write_table(name, rows, schema):
        documents(spark, rows, schema).coalesce(1).write.parquet(
            path := str(tmp_path / name)
        )
        return path

    return write_table


@pytest.fixture
def corpus(stored):
    rows = [(n, text, "web" if n < 3 else "books") for n, text in TEXTS.items()]
    return stored("corpus", rows, "doc_id bigint, text string, source string")


@pytest.fixture
def run(spark, tmp_path):
    def run_and_collect(command, *inputs, options=()):
        main([command, *inputs, output := str(tmp_path / command), *options])
        return sorted(spark.read.parquet(output).collect(), key=lambda row: row[0])

    return run_and_collect


def test_removes_duplicate_documents_and_passages(run, corpus):
    assert [row["doc_id"] for row in run("drop-copies", corpus)] == [1, 3]
    assert [row["n_removed"] for row in run("cut-repeats", corpus)] == [0, 60, 0]


def test_drops_documents_with_benchmark_passages(run, corpus, stored):
    benchmark = stored(
        "benchmark", [(1, generate_text(1, 20))], "item_id bigint, text string"
    )
    assert [row["doc_id"] for row in run("decontaminate", corpus, benchmark)] == [3]


def test_filters_out_low_quality_documents(run, stored):
    rows = [
        (n, generate_text(n, 60) if n % 2 else "$$$ buy " * (5 + n), n % 2)
        for n in range(20)
    ]
    labelled = stored("labelled", rows, "doc_id bigint, text string, quality int")
    filtered = run("filter-quality", labelled, labelled)
    assert [row["doc_id"] for row in filtered] == list(range(1, 20, 2))


def test_reports_secret_offset_and_length(run, stored):
    secret = "9f3b7c1d" + "e5a20846" * 4
    rows = [(1, f'token = "{secret}"', "a.py")]
    source = stored("code", rows, "doc_id int, text string, file string")
    schema = "candidate string, before string, after string, path string, label int"
    labelled_findings = [
        (secret, "token", "", "a.py", 1),
        ("example_value", "see", "", "b.md", 0),
    ]
    inputs = source, stored("findings", labelled_findings, schema)
    (finding,) = run("scan-secrets", *inputs, options=["--path-column", "file"])
    assert (finding["start"], finding["length"]) == (9, 40)


def test_computes_fingerprints_and_token_counts(run, corpus, tmp_path):
    anchors = run("fingerprint", corpus)
    original, duplicate, unrelated = (
        {row[1:] for row in anchors if row[0] == n} for n in TEXTS
    )
    assert original == duplicate != unrelated
    pieces = [[letter, -1.0] for letter in "▁aeioubdklmnrst"]
    tokenizer_path = tmp_path / "tokenizer.json"
    tokenizer_path.write_text(
        json.dumps({"model": {"type": "Unigram", "vocab": pieces}})
    )
    assert [
        row["n_tokens"] for row in run("count-tokens", corpus, str(tokenizer_path))
    ] == [360] * 3


def test_build_chats_strips_quoted_text(run, stored):
    rows = [(1, 0, "user", TEXTS[1]), (1, 1, "staff", f"> {TEXTS[1]}\nYes.")]
    messages = stored(
        "messages", rows, "conv_id int, turn int, role string, text string"
    )
    (chat,) = run("build-chats", messages)
    assert [(m["parent_turn"], m["body"]) for m in chat["messages"]][1:] == [
        (0, "Yes.")
    ]


def test_mix_includes_only_specified_sources(run, corpus):
    mixed = run("mix", corpus, options=["books=1", "--max-epochs", "2"])
    assert [row["doc_id"] for row in mixed] == [3, 3]


def test_reshard_splits_single_file_into_balanced_shards(spark, corpus, tmp_path):
    main(["reshard", corpus, output := str(tmp_path / "shards"), "3"])
    rows = ShardedCorpus.load(spark, output).rows().collect()
    assert sorted(row["shard"] for row in rows) == [0, 1, 2]


def test_rejects_existing_output_and_missing_input(corpus, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["fingerprint", corpus, corpus])
    assert "exists already" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["fingerprint", str(tmp_path / "absent"), str(tmp_path / "anchors")])
    assert "absent" in capsys.readouterr().err
