"""Predefined corpus queries over a directory with ``documents``, ``labels`` and ``benchmark``."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2

from pedalcast.llm import decontamination, fingerprints, near_duplicates, quality
from pedalcast.llm.mixing import CorpusMix, MixConfig
from pedalcast.llm.repeated_passages import remove_repeated_passages
from pedalcast.llm.resharding import ShardedCorpus, document_bytes
from pedalcast.llm.token_counts import UnigramVocabulary, count_tokens
from pedalcast.plans.catalog import location, table
from pedalcast.runtime import new_run_dir
from pedalcast.sources import files

N_SHARDS = 16
ROW_GROUP_BYTES = 128 * 2**20
DEFAULT_MIX_CONFIG = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
VOCABULARY_FILE = "piece_bpe_32k.model"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept after deduplication."""
    return near_duplicates.find_near_duplicate_groups(read_documents(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after rebalancing into shards of equal byte size."""
    text = col("document.text")
    sharded_df = build_balanced_shards(spark, location(data_dir, "documents")).rows()
    return sharded_df.select(
        "document.doc_id",
        document_bytes(text).alias("size"),
        crc32(coalesce(text, lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def fingerprint_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and similarity to an edited copy and the next document."""
    return fingerprints.measure_edit_sensitivity(
        table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        length("text").cast("bigint").alias("n_chars"),
        sha2("edited_text", 256).alias("edited_sha256"),
        fingerprints.format_fingerprint(col("fingerprint")).alias("fingerprint"),
        fingerprints.format_fingerprint(col("edited_fingerprint")).alias(
            "edited_fingerprint"
        ),
        "near_edited",
        "near_next",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    counts_df = count_tokens(
        read_documents(spark, data_dir), UnigramVocabulary.from_file(path)
    )
    return counts_df.select("doc_id", "n_tokens")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, allowing word substitutions."""
    benchmark_df = table(spark, data_dir, "benchmark")
    return decontamination.build_contamination_report(
        read_documents(spark, data_dir), benchmark_df
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the default mix samples from each document, with its source's target."""
    usage_df = CorpusMix(read_documents(spark, data_dir), DEFAULT_MIX_CONFIG).usage()
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-word passages that appear in earlier documents."""
    cleaned_df = remove_repeated_passages(table(spark, data_dir, "documents"))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_words", "n_removed", digest)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with a third of the labels held out."""
    features_df = quality.compute_text_statistics(read_documents(spark, data_dir))
    score_fn = quality.fit_to_labels(
        features_df, read_training_labels(spark, data_dir)
    ).score
    scored_df = features_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        score_fn(col("statistics")).alias("score"),
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out split."""
    return table(spark, data_dir, "labels").filter(~_is_held_out())


def build_balanced_shards(spark: SparkSession, table_path: str) -> ShardedCorpus:
    """Split a Parquet table into ``N_SHARDS`` equal shards. Rewritten files go to shared storage."""
    corpus = ShardedCorpus.adopt(spark, table_path, N_SHARDS)
    return corpus.reshard([1] * N_SHARDS, new_run_dir(spark, "shards"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table.

    A single small file may have only one row group, so it is repartitioned across all cores.
    """
    documents = table(spark, data_dir, "documents")
    path = location(data_dir, "documents")
    if (
        files.is_file(spark, path)
        and files.total_size_bytes(spark, path) <= ROW_GROUP_BYTES
    ):
        return documents.repartition(spark.sparkContext.defaultParallelism)
    return documents


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
