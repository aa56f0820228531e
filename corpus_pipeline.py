"""Five-stage pipeline that turns raw documents into balanced training shards.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from pedalcast.llm import decontamination, near_duplicates, quality
from pedalcast.llm.mixing import CorpusMix
from pedalcast.llm.queries import (
    DEFAULT_MIX_CONFIG,
    build_balanced_shards,
    read_training_labels,
)
from pedalcast.llm.resharding import write_shuffled
from pedalcast.plans.catalog import table
from pedalcast.runtime import new_run_dir
from pedalcast.sources.tables import save_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model to the labels and drop documents that score below its threshold."""
    model = quality.fit_to_labels(
        quality.compute_text_statistics(docs), read_training_labels(spark, sf_dir)
    )
    return quality.drop_low_quality(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Documents may be dropped, truncated or repeated."""
    mixed_df = CorpusMix(docs, DEFAULT_MIX_CONFIG).documents()
    if "n_chars" not in mixed_df.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(mixed_df.schema["n_chars"].dataType)
    )


def balance_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents in random order and rebalance the files into shards of equal byte size.

    Adds ``shard`` and ``slot`` columns, replacing any existing columns with those names.
    """
    write_shuffled(docs, shuffled_path := new_run_dir(spark, "corpus"))
    sharded_df = build_balanced_shards(spark, shuffled_path).rows()
    doc_with_shard = (
        col("document").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    return sharded_df.select(doc_with_shard.alias("document")).select("document.*")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", balance_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, saving each output as Parquet in the shared directory."""
    run_dir = new_run_dir(spark, "pipeline")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs
