"""Reshard a stored corpus with minimal data movement.

A shard is a list of Parquet files, tracked in a *manifest*. Files are measured in *blocks* of
consecutive rows. A minimum-cost flow from the current shard sizes to the new capacities determines
how many bytes move between shards; each shard keeps its leading blocks and transfers trailing ones.
Only files that lose a block are reread and rewritten. The rest stay in place; nothing is deleted.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    broadcast,
    col,
    count,
    expr,
    floor,
    format_string,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    row_number,
    shiftright,
    size,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from pedalcast.functions.values import constant
from pedalcast.llm.dataflow import broadcast_if_small, numbered
from pedalcast.llm.transport import solve_min_cost_flow
from pedalcast.operators.skew import with_running_totals
from pedalcast.runtime import create_local_dataframe, materialise
from pedalcast.sources import files

BLOCKS_PER_SHARD = 1_024
TARGET_FILE_BYTES = 128 * 2**20
MIN_FILES = 64

_SHARD_FOLDER = "corpus_shard"
_PART_FOLDER = "corpus_part"
# The file pruning bitmap has one 64-bit word per file, clamped to between 32 KB and 1 MB in total.
_FEWEST_BITMAP_WORDS = 2**12
_MOST_BITMAP_WORDS = 2**17


def document_bytes(text: Column) -> Column:
    """Return the size of a text: its UTF-8 byte length (0 if null) plus one separator byte."""
    return (zeroifnull(octet_length(text)) + 1).cast("bigint")


def write_shuffled(
    documents: DataFrame, table: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Write documents to a new table in a deterministic pseudorandom order.
    Duplicates of a document are spread out rather than written next to each other."""
    n_bytes = documents.agg(F.sum(document_bytes(col("text")))).first()[0] or 0
    n_files = max(math.ceil(n_bytes / file_bytes), MIN_FILES)
    rows = documents.select(
        xxhash64("doc_id", "text").alias("key"), struct("*").alias("row")
    )
    duplicate_rank = row_number().over(Window.partitionBy("key").orderBy("key"))
    partitioned = rows.repartition(n_files, "key").withColumn(
        "ticket", xxhash64("key", duplicate_rank)
    )
    partitioned.sortWithinPartitions("ticket").select("row.*").write.parquet(table)


@dataclass(frozen=True)
class ShardedCorpus:
    """A sharded set of Parquet files with a ``text`` column. The manifest has one row per file:
    its ``folder``, ``path``, ``shard``, ``n_rows`` and ``first_slot`` (its row offset in the shard).

    Rows are identified by their index within their file, so nulls, duplicate rows and extra columns
    of any name are preserved unchanged. An empty table produces empty shards.
    """

    manifest: DataFrame
    schema: StructType
    n_shards: int

    @classmethod
    def adopt(cls, spark: SparkSession, table: str, n_shards: int) -> Self:
        """Register a Parquet table in place, assigning files to shards round-robin in path order."""
        schema = spark.read.option("recursiveFileLookup", True).parquet(table).schema
        if spark.read.parquet(table).schema != schema:
            raise ValueError(
                f"{table} keeps columns in its folder names, which shards would lose"
            )
        data_files = numbered(_list_data_files(spark, schema, table), ["path"], "place")
        data_files = data_files.withColumn(
            "shard", (col("place") % n_shards).cast("int")
        )
        return cls(_build_manifest(data_files), schema, n_shards)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the corpus that :meth:`reshard` wrote to ``folder``."""
        layout = files.read_json(spark, f"{folder}/layout.json")
        manifest = spark.read.parquet(f"{folder}/manifest")
        return cls(manifest, StructType.fromJson(layout["schema"]), layout["n_shards"])

    def rows(self) -> DataFrame:
        """Return each row as a ``document`` struct, with its ``shard`` and zero-based ``slot``."""
        return self._read(self.manifest).select("shard", "slot", "document")

    def reshard(
        self,
        capacities: Sequence[float],
        folder: str,
        *,
        costs: np.ndarray | None = None,
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> Self:
        """Rebalance into shards proportional to ``capacities``, writing changes to a new ``folder``.

        Each new shard starts with the files of the old shard with the same index.
        ``costs[old, new]`` is the cost of moving one byte, by default 1 between different shards.
        A block is assigned by its midpoint, so a shard's size is off by at most half a block per
        split point. A block is about a thousandth of a shard, or one document if that is larger:
        documents are never split.
        """
        if not capacities or min(capacities) < 0 or not sum(capacities):
            raise ValueError(
                f"capacities cannot be negative or all zero, got {capacities}"
            )
        spark = self.manifest.sparkSession
        n_rows = self.manifest.agg(F.sum("n_rows")).first()[0] or 1
        rows_per_block = math.ceil(n_rows / (BLOCKS_PER_SHARD * len(capacities)))
        blocks = self._routed(self._blocks(rows_per_block), capacities, costs)

        moved_blocks = blocks.filter(col("new_shard") != col("shard"))
        affected_files = materialise(
            self.manifest.join(moved_blocks, ["shard", "first_slot"], "semi")
        )
        affected_blocks = blocks.join(affected_files, ["shard", "first_slot"], "semi")
        self._rewrite(
            affected_files,
            _assign_output_parts(affected_blocks, file_bytes),
            rows_per_block,
            f"{folder}/data",
        )

        shard = regexp_extract("path", rf".*/{_SHARD_FOLDER}_*=(\d+)/", 1).cast("int")
        new_files = _list_data_files(spark, self.schema, f"{folder}/data").withColumn(
            "shard", shard
        )
        unchanged_files = self.manifest.join(
            affected_files, "path", "anti"
        ).withColumnRenamed("first_slot", "place")
        manifest = _build_manifest(
            unchanged_files.unionByName(new_files, allowMissingColumns=True)
        )
        manifest.write.parquet(f"{folder}/manifest")
        # Write the layout file last: it is the commit marker for the folder.
        layout = {"schema": self.schema.jsonValue(), "n_shards": len(capacities)}
        files.write_json(spark, f"{folder}/layout.json", layout)
        return self.load(spark, folder)

    def _read(self, manifest: DataFrame) -> DataFrame:
        folders = [
            row["folder"] for row in manifest.select("folder").distinct().collect()
        ]
        file_offsets = broadcast_if_small(
            manifest.select("path", "shard", "first_slot")
        )
        rows = _scan_with_file_metadata(
            manifest.sparkSession, self.schema, folders
        ).filter(_file_pruning_predicate(manifest))
        return rows.join(file_offsets, "path").withColumn(
            "slot", col("first_slot") + col("row")
        )

    def _blocks(self, rows_per_block: int) -> DataFrame:
        """Return each block, keyed by its first slot, with its size and byte offset in its shard."""
        grouped_rows = self._read(self.manifest).groupBy(
            "shard", "first_slot", _block_start_slot(rows_per_block)
        )
        blocks = grouped_rows.agg(
            F.sum(document_bytes(col("document.text"))).alias("n_bytes")
        )
        return with_running_totals(
            blocks, ["shard"], [col("block")], {"bytes": col("n_bytes")}
        )

    def _routed(
        self, blocks: DataFrame, capacities: Sequence[float], costs: np.ndarray | None
    ) -> DataFrame:
        """Assign each block a ``new_shard`` according to the minimum-cost flow."""
        bytes_by_shard = dict(blocks.groupBy("shard").sum("n_bytes").collect())
        sizes = [bytes_by_shard.get(shard, 0) for shard in range(self.n_shards)]
        bytes_per_share = sum(sizes) / sum(capacities)
        byte_capacities = [
            math.floor(bytes_per_share * share) + (share > 0) for share in capacities
        ]
        cost_matrix = (
            1 - np.eye(len(sizes), len(byte_capacities)) if costs is None else costs
        )
        transfer_rows = []
        for shard, flows in enumerate(
            solve_min_cost_flow(sizes, byte_capacities, cost_matrix)
        ):
            targets = sorted(np.flatnonzero(flows).tolist(), key=shard.__ne__)
            transfer_rows.append((shard, targets, flows[targets].cumsum().tolist()))
        schema = "shard int, targets array<int>, ends array<bigint>"
        transfers = broadcast(
            create_local_dataframe(blocks.sparkSession, transfer_rows, schema)
        )
        midpoint = col("bytes_before") + shiftright("n_bytes", 1)
        new_shard = col("targets")[size(F.filter("ends", lambda end: end <= midpoint))]
        routed = blocks.join(transfers, "shard").withColumn("new_shard", new_shard)
        return materialise(
            routed.select("shard", "first_slot", "block", "n_bytes", "new_shard")
        )

    def _rewrite(
        self,
        affected_files: DataFrame,
        parts: DataFrame,
        rows_per_block: int,
        folder: str,
    ) -> None:
        """Write one file per part, naming the partition columns to avoid clashes with data columns."""
        existing_names = {name.lower() for name in self.schema.names}
        partition_cols = [
            _unique_column_name(name, existing_names)
            for name in (_SHARD_FOLDER, _PART_FOLDER)
        ]
        rows = self._read(affected_files).select(
            "shard", "slot", _block_start_slot(rows_per_block), "document"
        )
        (
            rows.join(broadcast_if_small(parts), ["shard", "block"])
            .repartition("new_shard", "part")
            .sortWithinPartitions("new_shard", "part", "bytes_before", "slot")
            .select(
                col("new_shard").alias(partition_cols[0]),
                col("part").alias(partition_cols[1]),
                "document.*",
            )
            .write.option("maxRecordsPerFile", 0)
            .parquet(folder, partitionBy=partition_cols)
        )


def _assign_output_parts(blocks: DataFrame, file_bytes: int) -> DataFrame:
    """Order the blocks in each new shard, unmoved ones first, and group them into file-sized parts."""
    order = [col("shard") != col("new_shard"), col("shard"), col("block")]
    block_offsets = with_running_totals(
        blocks, ["new_shard"], order, {"bytes": col("n_bytes")}
    )
    part = format_string("%09d", floor(col("bytes_before") / file_bytes)).alias("part")
    return materialise(
        block_offsets.select("shard", "block", "new_shard", "bytes_before", part)
    )


def _build_manifest(data_files: DataFrame) -> DataFrame:
    """Compute each file's ``first_slot`` in its shard, ordering by ``place`` (nulls last), then path."""
    order = [asc_nulls_last("place"), col("path")]
    file_offsets = with_running_totals(
        data_files, ["shard"], order, {"rows": col("n_rows")}
    )
    first_slot = col("rows_before").alias("first_slot")
    return materialise(
        file_offsets.select("folder", "path", "shard", "n_rows", first_slot)
    )


def _list_data_files(spark: SparkSession, schema: StructType, folder: str) -> DataFrame:
    data_files = (
        _scan_with_file_metadata(spark, schema, [folder])
        .groupBy("path")
        .agg(count("*").alias("n_rows"))
    )
    return data_files.withColumn("folder", lit(folder))


def _scan_with_file_metadata(
    spark: SparkSession, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    df = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*folders)
    metadata = df.metadataColumn("_metadata")
    return df.select(
        metadata["file_path"].alias("path"),
        metadata["row_index"].alias("row"),
        struct("*").alias("document"),
    )


def _file_pruning_predicate(manifest: DataFrame) -> Column:
    """Build a predicate that matches every ``path`` in the manifest, with few false positives.
    Spark pushes it down to the file listing, so files that do not match are never opened.
    """
    n_words = min(max(manifest.count(), _FEWEST_BITMAP_WORDS), _MOST_BITMAP_WORDS)
    word_index = pmod(shiftright(xxhash64("path"), 6), lit(n_words))
    bit_mask = expr("shiftleft(1L, int(xxhash64(path) & 63))")
    words_by_index = dict(manifest.groupBy(word_index).agg(bit_or(bit_mask)).collect())
    bitmap = constant(
        [words_by_index.get(i, 0) for i in range(n_words)], "array<bigint>"
    )
    return bitmap[word_index].bitwiseAND(bit_mask) != 0


def _block_start_slot(rows_per_block: int) -> Column:
    return (col("slot") - col("row") % rows_per_block).alias("block")


def _unique_column_name(name: str, existing_names: set[str]) -> str:
    return (
        _unique_column_name(f"{name}_", existing_names)
        if name in existing_names
        else name
    )
