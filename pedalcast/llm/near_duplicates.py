"""Find near-duplicate documents with bottom-k MinHash sketches, verified on full shingle sets.

1. All documents with an identical shingle set are collapsed into one *node*.
2. Each node is added to the posting lists of the rarest values in its sketch.
3. Posting lists with the same minimum node, their *hub*, are merged into a *candidate group*.
4. Candidate groups are compared in tiles of bounded size. Each tile filters pairs by their union
   sketches, verifies the remaining pairs exactly, and returns only enough edges to connect them.

A candidate group too large for one tile is split into blocks that each include the hub, which
connects a large cluster of near-duplicates at linear cost. Only the nodes left outside the group's
main component are then compared against all blocks, so posting lists are never truncated.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pedalcast.llm.components import connected_components
from pedalcast.llm.dataflow import (
    Materializer,
    broadcast_if_small,
    document_key,
    indices,
    scratch_tables,
)
from pedalcast.llm.shingles import SimilarityConfig
from pedalcast.runtime import materialise, ship_package

BLOCK_ROWS = 750
BLOCK_BYTES = 4 * 2**20


def find_near_duplicate_groups(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in the row's connected component, and ``kept`` is true when
    it equals the row's ``doc_id``. Text that is null or has no words never matches. Null ids sort
    last, rows that share an id are still compared by their own text, and duplicate rows each
    produce an output row. Text is never truncated, and other columns are ignored.
    """
    doc_id = col("key.doc_id")
    component_id = col("keeper.doc_id")
    return _assign_group_representatives(documents, config, block_rows).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group, the one with the minimum id, preserving all columns."""
    representatives_df = (
        _assign_group_representatives(documents, config, BLOCK_ROWS)
        .filter("key = keeper")
        .select("key")
    )
    rows_df = documents.select(document_key().alias("key"), struct("*").alias("row"))
    return (
        rows_df.dropDuplicates(["key"])
        .join(representatives_df.distinct(), "key", "semi")
        .select("row.*")
    )


def _assign_group_representatives(
    documents: DataFrame, config: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Return each row's key and shingle count, with the minimum key of its group as ``keeper``."""
    ship_package(documents.sparkSession)
    texts_df = documents.select(document_key().alias("key"), "text")
    with scratch_tables(documents.sparkSession) as store:
        sketches_df = store(_compute_sketches(texts_df, config, block_rows))
        nodes_df = store(
            sketches_df.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min(struct("key", "load", "sketch")).alias("first"))
            .select("digest", "first.*", monotonically_increasing_id().alias("node"))
        )
        candidates_df = store(
            _build_candidate_groups(store(_build_inverted_index(nodes_df, config)))
        )
        candidate_keys_df = store(
            nodes_df.select("key", "node").join(candidates_df, "node", "semi")
        )
        texts_df = texts_df.join(broadcast_if_small(candidate_keys_df), "key").select(
            "node", "text"
        )
        roots_df = _find_component_roots(
            candidates_df, store(texts_df.dropDuplicates(["node"])), config, store
        )

        components_df = store(
            _with_root(nodes_df.select("node", "digest", "key"), roots_df)
        )
        representatives_df = components_df.join(
            components_df.groupBy("root").agg(F.min("key").alias("keeper")), "root"
        )
        representative = coalesce("keeper", "key").alias("keeper")
        assigned_df = sketches_df.join(
            representatives_df.select("digest", "keeper"), "digest", "left"
        )
        return materialise(assigned_df.select("key", "n_shingles", representative))


def _compute_sketches(
    texts_df: DataFrame, config: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Compute each row's sketch, shingle set size and digest, and byte cost in a block (``load``)."""

    @arrow_udf("digest binary, n_shingles bigint, sketch array<bigint>")
    def sketch_batch(batch: pa.Array) -> pa.Array:
        digests, sizes, sketches = [], [], []
        for hashes in config.shingle_sets(batch):
            digests.append(xxhash.xxh3_128_digest(hashes))
            sizes.append(len(hashes))
            sketches.append(hashes[: config.sketch_size].copy())
        fields = (
            pa.array(digests),
            pa.array(sizes),
            pa.array(sketches, pa.list_(pa.int64())),
        )
        return pa.StructArray.from_arrays(fields, ["digest", "n_shingles", "sketch"])

    row_bytes = greatest(octet_length("text"), lit(BLOCK_BYTES // block_rows))
    sketches_df = texts_df.select(
        "key", row_bytes.alias("load"), sketch_batch("text").alias("summary")
    )
    return sketches_df.select("key", "load", "summary.*")


def _build_inverted_index(nodes_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build posting lists so that any two nodes with enough sketch overlap share at least one list.

    This is prefix filtering: sketches that share ``n`` values still share one after each drops its
    ``n - 1`` most frequent values. Boilerplate therefore generates no candidates unless it makes up
    a large part of a document.
    """
    min_overlap = ceil(size("sketch") * config.least_estimate).cast("int")
    values_df = nodes_df.select("node", explode("sketch").alias("value"))
    frequencies_df = values_df.groupBy("value").count().filter("count > 1")
    rarest_first = sort_array(collect_list(struct("count", "value")))["value"]
    shared_values_df = (
        values_df.join(frequencies_df, "value")
        .groupBy("node")
        .agg(rarest_first.alias("values"))
    )
    prefix = F.slice("values", 1, greatest(size("values") - col("needed") + 1, lit(0)))
    with_overlap_df = shared_values_df.join(
        nodes_df.select("node", "load", min_overlap.alias("needed")), "node"
    )
    return with_overlap_df.select("node", "load", explode(prefix).alias("value"))


def _build_candidate_groups(postings_df: DataFrame) -> DataFrame:
    list_stats_df = postings_df.groupBy("value").agg(
        F.min("node").alias("hub"), count("*").alias("length")
    )
    candidates_df = postings_df.join(list_stats_df.filter("length > 1"), "value")
    return candidates_df.select("hub", "node", "load").distinct()


def _find_component_roots(
    candidates_df: DataFrame,
    texts_df: DataFrame,
    config: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Compute connected components over the near-duplicate edges within all candidate groups."""
    block_counts_df = candidates_df.groupBy("hub").agg(
        _required_block_count(F.sum("load")).alias("n_blocks")
    )
    candidates_df = store(candidates_df.join(block_counts_df, "hub"))
    n_blocks = col("n_blocks")
    is_hub = col("node") == col("hub")
    tile_ids = when(is_hub, indices(n_blocks)).otherwise(array(_assign_block(n_blocks)))
    assignments_df = candidates_df.select(
        "hub", "node", explode(tile_ids).alias("tile")
    )
    edges_df = _verify_candidate_pairs(
        assignments_df.withColumn("root", col("node")), texts_df, config
    )
    roots_df = connected_components(edges_df, store)

    multi_block_df = candidates_df.filter((n_blocks > 1) & ~is_hub)
    if multi_block_df.isEmpty():
        return roots_df
    edges_df = _verify_candidate_pairs(
        _build_outlier_tiles(store(_with_root(multi_block_df, roots_df))),
        texts_df,
        config,
    )
    return connected_components(roots_df.union(edges_df), store)


def _build_outlier_tiles(candidates_df: DataFrame) -> DataFrame:
    """Build tiles that pair each node outside its group's main component with all other members."""
    component_sizes_df = candidates_df.groupBy("hub", "root").agg(
        F.sum("load").alias("load")
    )
    block_counts_df = component_sizes_df.groupBy("hub").agg(
        F.max(struct("load", "root"))["root"].alias("main"),
        _required_block_count(F.max("load")).alias("n_inner"),
        _required_block_count(F.sum("load") - F.max("load")).alias("n_outer"),
    )
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    in_main_component = col("root") == col("main")
    block_id = when(in_main_component, n_outer + _assign_block(n_inner)).otherwise(
        _assign_block(n_outer)
    )
    tile_ids = transform(
        indices(when(in_main_component, n_outer).otherwise(n_outer + n_inner)),
        lambda other_id: greatest(block_id, other_id) * n_outer
        + least(block_id, other_id),
    )
    outlier_groups_df = candidates_df.join(block_counts_df.filter(n_outer > 0), "hub")
    return outlier_groups_df.select(
        "hub", "node", "root", explode(tile_ids).alias("tile")
    )


def _verify_candidate_pairs(
    assignments_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges between the component roots of near-duplicates assigned to the same tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("root")
        roots = tile["root"].to_pylist()
        shingle_sets = list(config.shingle_sets(tile["text"].combine_chunks()))
        pairs = {(roots[i], roots[j]) for i, j in config.spanning_links(shingle_sets)}
        edges = [{"node": node, "root": root} for node, root in pairs if node != root]
        return pa.Table.from_pylist(
            edges, pa.schema({"node": pa.int64(), "root": pa.int64()})
        )

    tiles = assignments_df.join(texts_df, "node").groupBy("hub", "tile")
    return tiles.applyInArrow(find_edges, "node bigint, root bigint")


def _with_root(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    return nodes_df.join(roots_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _required_block_count(total_bytes: Column) -> Column:
    return ceil(total_bytes / BLOCK_BYTES)


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks)
