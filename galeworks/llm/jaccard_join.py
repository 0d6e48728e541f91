"""Near-duplicate detection using a Jaccard similarity self-join on word shingles.

1. Collapse documents with identical word sequences into one weighted representative.
2. Truncate each LSH tree at the safe prefix length and find the nodes that contain multiple
   representatives. Texts in none of these nodes have no candidates and are not compared.
3. Assign each representative to one bounded-size block, bucketed by the largest nearby node.
4. For buckets that span many blocks, compare each text with the bucket's centre. Texts close enough
   to it form a clique: all pairs are provably similar, so link counts can be derived from a sum.
5. Pair two blocks into a tile if they share any node and are not in the same clique. Each pair of
   texts therefore appears in at most one tile.
6. Search each tile's tries in one task and verify the candidates exactly. The task emits a link
   count and a local root per text instead of the pairs, and the roots are merged into clusters.

Exact duplicates and cliques take linear work. Texts whose similarity is close to the threshold
must be verified pairwise; that work is distributed across tiles of two blocks each.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from galeworks.llm.batches import map_texts
from galeworks.llm.components import connected_components
from galeworks.llm.corpus import (
    DOC_KEY_TYPE,
    doc_key,
    deduplicate_documents,
    unique_column_name,
    text_column,
)
from galeworks.llm.hot_keys import join_salted, with_key_aggregates
from galeworks.llm.lsh_forest import (
    HASH_MULTIPLIER,
    LSHForest,
    Shingles,
    similarity_clique_mask,
    search,
)
from galeworks.runtime import (
    broadcast_if_small,
    materialize,
    register_pickle_by_value,
    repartition_for_compute,
)

register_pickle_by_value(__name__)

TEXTS_PER_BLOCK = 500
WORDS_PER_TEXT = 500
# Up to this many blocks, searching all of a node's tiles is cheaper than clique detection.
SMALL_BLOCK_COUNT = 8
NUM_PIVOTS = 7
NO_CLIQUE = 0


def _compute_sketches(docs: DataFrame, forest: LSHForest) -> DataFrame:
    """Compute each row's word-sequence digest, word count, and node in every LSH tree."""
    prefix_length = forest.safe_prefix()

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingles = Shingles(batch["text"], forest)
        nodes = np.arange(forest.trees, dtype=np.uint64) << 16
        for digit in np.moveaxis(shingles.labels(prefix_length), 2, 0):
            nodes = (nodes + digit) * HASH_MULTIPLIER
        offsets = np.arange(len(batch) + 1) * forest.trees
        return {
            "wording": shingles.wordings(),
            "n_words": shingles.words.sizes,
            "nodes": pa.ListArray.from_arrays(offsets, nodes.ravel().view(np.int64)),
        }

    schema = "wording binary, n_words bigint, nodes array<bigint>"
    return materialize(
        map_texts(docs.select(doc_key(), text_column()), sketch_batch, schema, ["doc"])
    )


def _select_representatives(sketches: DataFrame) -> DataFrame:
    """Return the smallest document key and the document count for each non-empty word sequence."""
    non_empty_docs = sketches.where(col("n_words") > 0).distinct()
    duplicate_groups = non_empty_docs.groupBy("wording", "n_words", "nodes")
    return materialize(
        duplicate_groups.agg(F.min("doc").alias("doc"), count("*").alias("copies"))
    )


def _assign_buckets(shared_nodes: DataFrame) -> DataFrame:
    """Assign each text a bucket (``home``): the largest node of any text it shares a node with.

    The extra hop packs the outliers of a near-duplicate group into full blocks. If they were spread
    over many small blocks, every full block would have to be replicated to each of them.
    """
    largest_nodes = shared_nodes.groupBy("doc").agg(
        F.max(struct("crowd", "node")).alias("own")
    )
    neighbor_nodes = with_key_aggregates(
        materialize(shared_nodes.join(largest_nodes, "doc")),
        "node",
        "doc",
        {"hub": (F.max, "own")},
    )
    return neighbor_nodes.groupBy("doc").agg(F.max("hub")["node"].alias("home"))


def _assign_blocks(bucketed: DataFrame, block_texts: int) -> DataFrame:
    """Hash-partition each bucket (``home``) by size, adding the ``blocks`` count and ``block`` ID."""
    load_agg = {"load": (F.sum, greatest("n_words", lit(WORDS_PER_TEXT)))}
    return materialize(
        with_key_aggregates(materialize(bucketed), "home", "doc", load_agg)
        .withColumn("blocks", ceil(col("load") / (block_texts * WORDS_PER_TEXT)))
        .withColumn("block", xxhash64("home", pmod(xxhash64("doc"), col("blocks"))))
        .drop("load")
    )


@dataclass(frozen=True)
class BlockLayout:
    """Shared LSH nodes (``shared``) and block assignments (``placed``) for texts with candidates."""

    texts: DataFrame
    shared: DataFrame
    placed: DataFrame
    block_texts: int

    @classmethod
    def of(cls, docs: DataFrame, representatives: DataFrame, block_texts: int) -> Self:
        """Assign a block to every representative that shares a node, without detecting cliques."""
        doc_nodes = representatives.select("doc", explode("nodes").alias("node"))
        node_size_agg = {"crowd": (F.sum, lit(1))}
        shared_nodes = materialize(
            with_key_aggregates(
                doc_nodes, "node", "doc", node_size_agg, col("crowd") > 1
            )
        )
        doc_stats = representatives.select(
            "doc", "n_words", "copies", lit(NO_CLIQUE).alias("clique")
        )
        texts = deduplicate_documents(docs.select("doc_id", "text"), "doc").select(
            "doc", text_column()
        )
        block_assignments = _assign_blocks(
            _assign_buckets(shared_nodes).join(doc_stats, "doc"), block_texts
        )
        return cls(texts, shared_nodes, block_assignments, block_texts)

    def with_cliques(self, forest: LSHForest) -> Self:
        """Move the mutually similar texts in each large bucket into dedicated blocks."""
        large_bucket_docs = self.placed.where(col("blocks") > SMALL_BLOCK_COUNT).select(
            "doc", "home", "block"
        )
        if large_bucket_docs.isEmpty():
            return self

        def select_clique_members(block: pa.Table) -> pa.Table:
            is_pivot = block["is_witness"].to_numpy()
            in_clique = similarity_clique_mask(
                block["text"].combine_chunks(), is_pivot, forest
            )
            return block.select(["doc", "home"]).filter(pa.array(in_clique & ~is_pivot))

        rank = row_number().over(
            Window.partitionBy("home").orderBy(xxhash64("doc"), "doc")
        )
        pivots = large_bucket_docs.withColumn("rank", rank).where(
            col("rank") <= NUM_PIVOTS
        )
        replicated_pivots = pivots.select("doc", "home").join(
            large_bucket_docs.drop("doc").distinct(), "home"
        )
        block_assignments = large_bucket_docs.withColumn(
            "is_witness", lit(False)
        ).unionByName(replicated_pivots.withColumn("is_witness", lit(True)))
        texts = self.texts.join(
            broadcast_if_small(large_bucket_docs.select("doc")), "doc", "left_semi"
        )
        assigned_texts = texts.join(block_assignments.hint("shuffle_hash"), "doc")
        clique_members = _apply_per_group(
            assigned_texts,
            ["block"],
            select_clique_members,
            f"doc {DOC_KEY_TYPE}, home bigint",
        )
        bucketed = (
            self.placed.drop("clique")
            .join(clique_members.toDF("doc", "clique"), "doc", "left")
            .fillna({"clique": NO_CLIQUE})
            .withColumn("home", xxhash64("home", "clique"))
        )
        return replace(self, placed=_assign_blocks(bucketed, self.block_texts))

    def clique_links(self) -> DataFrame:
        """Return each clique member's ``node``, ``root`` (smallest member) and in-clique ``links`` count."""
        clique_members = self.placed.where(col("clique") != NO_CLIQUE)
        aggregations = {"root": (F.min, "doc"), "documents": (F.sum, "copies")}
        link_count = (col("documents") - col("copies")).alias("links")
        members_with_totals = with_key_aggregates(
            clique_members, "clique", "doc", aggregations
        )
        return members_with_totals.select(col("doc").alias("node"), "root", link_count)

    def tiles(self) -> DataFrame:
        """Return the ``left`` and ``right`` block pairs to search, excluding pairs within a clique."""
        node_blocks = (
            self.shared.join(self.placed, "doc")
            .select("node", "clique", "block")
            .distinct()
        )
        return (
            node_blocks.toDF("node", "own", "left")
            .join(node_blocks.select("node", "clique").distinct(), "node")
            .where((col("own") != col("clique")) | (col("own") == NO_CLIQUE))
            .join(node_blocks.toDF("node", "clique", "right"), ["node", "clique"])
            .where(col("left") <= col("right"))
            .select("left", "right")
            .distinct()
        )

    def search_tiles(
        self, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the texts of each tile."""
        block = explode(array_distinct(array("left", "right")))
        block_assignments = self.placed.select("doc", "copies", "block").hint(
            "shuffle_hash"
        )
        tiles = self.tiles().withColumn("block", block)
        tile_texts = self.texts.join(block_assignments, "doc").join(tiles, "block")
        return _apply_per_group(tile_texts, ["left", "right"], func, schema)


def _apply_per_group(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    groups = repartition_for_compute(df, keys).groupBy(*keys)
    return groups.applyInArrow(lambda group: func(group).cast(arrow_schema), schema)


def _find_tile_pairs(
    tile: pa.Table, forest: LSHForest
) -> tuple[pa.Table, tuple[np.ndarray, ...]]:
    """Return the tile's rows sorted by document key, and the similar pairs among them."""
    keys = pa.Table.from_struct_array(tile["doc"])
    sorted_tile = tile.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )
    in_left_block = pc.equal(sorted_tile["block"], sorted_tile["left"]).to_numpy()
    return sorted_tile, search(
        sorted_tile["text"].combine_chunks(), in_left_block, forest
    )


def _local_roots(num_nodes: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges ``(first, second)``."""
    roots = np.arange(num_nodes)
    while not np.array_equal(roots[first], roots[second]):
        np.minimum.at(roots, first, roots[second])
        np.minimum.at(roots, second, roots[first])
        roots = roots[roots]
    return roots


def _cluster_representatives(
    docs: DataFrame, sketches: DataFrame, forest: LSHForest, block_texts: int
) -> DataFrame:
    """Return each representative's cluster ``root`` document and link count."""

    def summarize_tile(tile: pa.Table) -> pa.Table:
        texts, (first, second, _) = _find_tile_pairs(tile, forest)
        duplicate_counts = texts["copies"].to_numpy()
        tile_link_counts = np.zeros(len(texts), np.int64)
        np.add.at(tile_link_counts, first, duplicate_counts[second])
        np.add.at(tile_link_counts, second, duplicate_counts[first])
        roots = texts["doc"].take(_local_roots(len(texts), first, second))
        summary = pa.table(
            {"node": texts["doc"], "root": roots, "links": tile_link_counts}
        )
        return summary.filter(pa.array(tile_link_counts > 0))

    representatives = _select_representatives(sketches)
    schema = f"node {DOC_KEY_TYPE}, root {DOC_KEY_TYPE}, links bigint"
    layout = BlockLayout.of(docs, representatives, block_texts).with_cliques(forest)
    edges = materialize(
        layout.search_tiles(summarize_tile, schema).union(layout.clique_links())
    )
    roots = connected_components(edges.where(col("node") != col("root"))).toDF(
        "doc", "root"
    )
    link_counts = edges.groupBy(col("node").alias("doc")).agg(
        F.sum("links").alias("links")
    )
    return (
        representatives.join(roots, "doc", "left")
        .join(link_counts, "doc", "left")
        .select(
            "wording",
            "doc",
            coalesce("root", "doc").alias("root"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )
    )


def cluster_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest(), block_texts: int = TEXTS_PER_BLOCK
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``class_id`` and ``n_links`` per row.

    Two documents are linked if the Jaccard similarity of their shingle sets meets the forest's
    threshold. ``n_links`` counts the other documents linked to this one, including exact
    duplicates. A cluster is a connected component of links, and ``class_id`` is its smallest
    ``doc_id``. There are no false positives, and true links are found with at least the forest's
    recall.

    A text shorter than the shingle size is treated as one shingle. A null or blank text has no
    links and forms a singleton cluster. Duplicate rows of one document are not linked to each
    other. Long texts are not truncated; a block holds about ``block_texts`` texts, or fewer if
    they are long.
    """
    sketches = _compute_sketches(docs, forest)
    clusters = _cluster_representatives(docs, sketches, forest, block_texts).drop("doc")
    return join_salted(
        sketches.select("doc", "wording"), clusters, "wording", "doc", "left"
    ).select(
        "doc.doc_id",
        coalesce("root", "doc")["doc_id"].alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def find_similar_pairs(
    docs: DataFrame, forest: LSHForest = LSHForest(), block_texts: int = TEXTS_PER_BLOCK
) -> DataFrame:
    """Return similar pairs of distinct texts as ``doc_id``, ``other_id`` and ``jaccard``.

    ``doc_id`` is the earlier document in key order, and exact duplicates are represented by their
    first document. The output has one row per link, so prefer :func:`cluster_near_duplicates` for
    a corpus with large near-duplicate groups.
    """

    def list_pairs(tile: pa.Table) -> pa.Table:
        texts, (first, second, jaccard) = _find_tile_pairs(tile, forest)
        doc_ids = pc.struct_field(texts["doc"], "doc_id")
        earlier_ids = doc_ids.take(np.minimum(first, second))
        later_ids = doc_ids.take(np.maximum(first, second))
        return pa.table(
            {"doc_id": earlier_ids, "other_id": later_ids, "jaccard": jaccard}
        )

    representatives = _select_representatives(_compute_sketches(docs, forest))
    schema = "doc_id bigint, other_id bigint, jaccard double"
    return BlockLayout.of(docs, representatives, block_texts).search_tiles(
        list_pairs, schema
    )


def drop_near_duplicates(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster, preserving all columns.

    Null and blank texts match nothing and are retained. Duplicate rows are reduced to one.
    """
    sketches = _compute_sketches(docs, forest)
    roots = _cluster_representatives(docs, sketches, forest, TEXTS_PER_BLOCK).where(
        col("doc") == col("root")
    )
    blank_docs = sketches.where(col("n_words") == 0).select("doc").distinct()
    key_col = unique_column_name(docs, "doc")
    retained_keys = (
        roots.select("doc").union(blank_docs).toDF(key_col).hint("shuffle_hash")
    )
    return (
        deduplicate_documents(docs, key_col)
        .join(retained_keys, key_col, "left_semi")
        .drop(key_col)
    )
