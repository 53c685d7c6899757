"""Exact Jaccard similarity self-join on word shingles, using count-vector R-trees.

An R-tree of the whole corpus would not fit in one task, so documents are first partitioned into
cells that co-locate similar documents. Cells are packed into *tiles*. Each tile is indexed and
searched with an R-tree, and candidate pairs that pass its bound are verified on their full sets.

Large cells are split into chunks, with the cell's leader replicated to each chunk. When clustering,
members already connected to the leader need not be compared with each other; only the unmatched
members (flagged ``stray``) are compared against the other chunks. Each tile then emits one edge per
document, which avoids a quadratic number of pairs among duplicates.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscore.llm.components import connected_components
from hearthscore.llm.frames import salted_lookup_join
from hearthscore.llm.prefix_cells import assign_cells
from hearthscore.llm.shards import SHARD_BYTES, Shards
from hearthscore.llm.shingle_sets import ShingleSets
from hearthscore.runtime import stage

TILE_SHINGLES = 250_000

_GROUPS_SCHEMA = "cell bigint, chunk bigint, doc_id bigint, root bigint, stray boolean"
_PAIRS_SCHEMA = "class_id bigint, other_class_id bigint, similarity double"


class SimilarPairs(NamedTuple):
    """Result of a Jaccard similarity join.

    Documents with identical shingle sets form an equivalence class, identified by its smallest id.
    ``members`` maps ``doc_id`` to ``class_id``. ``pairs`` has one row per pair of similar classes,
    with columns ``class_id``, ``other_class_id`` and ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = SHARD_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest
    id in its connected component). ASCII letters are lowercased, and a text with fewer than
    ``shingle_words`` words becomes a single shingle.

    A null or blank text has no shingles and no edges. A null id has no edges and a null component.
    Rows with the same id share a component. Other columns are ignored. ``shard_bytes`` and
    ``tile_shingles`` only control partitioning; texts are never truncated.
    """
    join = _JaccardJoin(docs, shingle_words, threshold, shard_bytes, tile_shingles)
    chunk_edges_df = join.search(
        join.members, ["cell", "chunk"], _cluster_tile, _GROUPS_SCHEMA
    )
    multi_chunk_df = join.members.filter("chunks > 1")
    unmatched_df = multi_chunk_df.join(
        chunk_edges_df.filter("stray"), ["cell", "chunk", "doc_id"], "left_semi"
    )
    edges_df = chunk_edges_df.union(
        join.visit(multi_chunk_df, unmatched_df, _cluster_tile, _GROUPS_SCHEMA)
    )
    components_df = connected_components(
        join.classes.union(edges_df.select("doc_id", "root"))
    )
    return join.profiles.join(
        components_df, F.col("doc_id") == F.col("node"), "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def jaccard_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = SHARD_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> SimilarPairs:
    """Return every matching pair of distinct shingle sets with its similarity.

    Matching follows :func:`jaccard_components`. Rows with a null id or no words belong to no class.
    The pair count is quadratic in the size of a near-duplicate cluster, so prefer
    :func:`jaccard_components` when only cluster membership is needed.
    """
    join = _JaccardJoin(docs, shingle_words, threshold, shard_bytes, tile_shingles)
    pairs_df = join.visit(join.members, join.members, _find_tile_pairs, _PAIRS_SCHEMA)
    return SimilarPairs(join.classes, pairs_df.distinct())


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep the document with the smallest id in each :func:`jaccard_components` cluster.

    All columns are preserved, and rows with a null id are retained. The result is also deduplicated
    on ``doc_id`` and ``text``.
    """
    duplicate_ids_df = (
        jaccard_components(docs, **kwargs)
        .filter("component_id < doc_id")
        .select("doc_id")
    )
    deduped_df = docs.join(
        duplicate_ids_df, docs["doc_id"] == duplicate_ids_df["doc_id"], "left_anti"
    )
    return deduped_df.dropDuplicates(["doc_id", "text"])


class _JaccardJoin:
    """Shared state and tile execution for a Jaccard self-join.

    ``classes`` groups documents with identical shingle sets. ``members`` assigns the representative
    of each class (its smallest id) to cells and chunks.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        threshold: float,
        shard_bytes: int,
        tile_shingles: int,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )
        self._rule = width, Fraction(threshold).limit_denominator(1_000_000)
        self._tile_shingles = tile_shingles
        self.profiles = stage(assign_cells(docs, *self._rule, shard_bytes), "sets")

        valid_df = self.profiles.filter("doc_id IS NOT NULL AND n_shingles > 0")
        min_exprs = [
            F.min(name).alias(name)
            for name in ("doc_id", "n_shingles", "own_cell", "cells")
        ]
        distinct_sets_df = stage(
            valid_df.groupBy("digest").agg(*min_exprs), "different-sets"
        )
        class_ids_df = distinct_sets_df.select(
            "digest", F.col("doc_id").alias("class_id")
        )
        classes_df = salted_lookup_join(
            valid_df.select("digest", "doc_id"), class_ids_df, "digest", spread="doc_id"
        )
        self.classes = classes_df.drop("digest")

        members_df = distinct_sets_df.select(
            "doc_id", "n_shingles", "own_cell", F.explode("cells").alias("cell")
        )
        members_df = salted_lookup_join(
            members_df, self._pieces(members_df, "chunks"), "cell", spread="doc_id"
        )
        chunk_ids = F.when(
            F.expr("cell = own_cell"), _all_chunk_ids("chunks")
        ).otherwise(_hashed_chunk_id("chunks"))
        self.members = stage(
            members_df.withColumn("chunk", F.explode(chunk_ids)), "cells"
        )

    def search(
        self,
        members_df: DataFrame,
        partition_cols: list[str],
        tile_fn: Callable,
        schema: str,
    ) -> DataFrame:
        """Join in the texts, partition into tiles by ``partition_cols`` and apply ``tile_fn``."""
        members_df = stage(members_df, "tiles")
        total_shingles = members_df.agg(F.sum("n_shingles")).first()[0]
        if not total_shingles:
            return members_df.sparkSession.createDataFrame([], schema).limit(0)
        members_df = members_df.join(
            self.profiles.select("doc_id", "text").dropna(), "doc_id"
        )
        tiles = Shards.by(
            members_df,
            F.xxhash64(*partition_cols),
            total_shingles / self._tile_shingles,
        )
        return stage(tiles.apply(partial(tile_fn, *self._rule), schema), "verified")

    def visit(
        self, members_df: DataFrame, probe_df: DataFrame, tile_fn: Callable, schema: str
    ) -> DataFrame:
        """Apply ``tile_fn`` to every combination of member chunk and probe batch in each cell."""
        batch_counts_df = self._pieces(probe_df, "batches")
        members_df = salted_lookup_join(
            members_df, batch_counts_df, "cell", spread="doc_id"
        )
        members_df = members_df.withColumn(
            "batch", F.explode(_all_chunk_ids("batches"))
        )
        probe_df = salted_lookup_join(
            probe_df, batch_counts_df, "cell", spread="doc_id"
        )
        probe_df = probe_df.withColumn("chunk", F.explode(_all_chunk_ids("chunks")))
        probe_df = probe_df.withColumn("batch", F.explode(_hashed_chunk_id("batches")))
        return self.search(
            members_df.unionByName(probe_df),
            ["cell", "chunk", "batch"],
            tile_fn,
            schema,
        )

    def _pieces(self, members_df: DataFrame, output_col: str) -> DataFrame:
        num_splits = F.ceil(F.sum("n_shingles") / self._tile_shingles)
        return members_df.groupBy("cell").agg(num_splits.alias(output_col))


def _all_chunk_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _hashed_chunk_id(count_col: str) -> Column:
    return F.array(F.pmod(F.xxhash64("doc_id", F.lit(count_col)), count_col))


def _distinct_shingle_sets(
    tile: pa.Table, width: int
) -> tuple[ShingleSets, np.ndarray]:
    """Return the shingle sets of a tile's distinct texts, in order, and each row's set index."""
    encoded_texts = tile["text"].combine_chunks().dictionary_encode()
    return (
        ShingleSets(encoded_texts.dictionary, width),
        encoded_texts.indices.to_numpy(),
    )


def _cluster_tile(width: int, threshold: Fraction, tile: pa.Table) -> dict:
    tile = tile.sort_by("doc_id")
    shingle_sets, set_indices = _distinct_shingle_sets(tile, width)
    cluster_ids = shingle_sets.similar_groups(threshold)[set_indices]
    _, first_rows, cluster_ids = np.unique(
        cluster_ids, return_index=True, return_inverse=True
    )
    roots = tile["doc_id"].to_numpy()[first_rows[cluster_ids]]
    cells = tile["cell"].to_numpy()
    is_leader = cells == tile["own_cell"].to_numpy()
    leader_roots = dict(zip(cells[is_leader], roots[is_leader]))
    is_unmatched = [leader_roots.get(cell) != root for cell, root in zip(cells, roots)]
    passthrough_cols = {name: tile[name] for name in ("cell", "chunk", "doc_id")}
    return passthrough_cols | {"root": roots, "stray": is_unmatched}


def _find_tile_pairs(width: int, threshold: Fraction, tile: pa.Table) -> dict:
    tile = tile.sort_by("doc_id")
    shingle_sets, set_indices = _distinct_shingle_sets(tile, width)
    doc_ids = tile["doc_id"].to_numpy()[np.unique(set_indices, return_index=True)[1]]
    query_indices, match_indices, similarities = zip(
        *shingle_sets.similar_pairs(threshold)
    )
    return {
        "class_id": doc_ids[
            np.repeat(query_indices, [len(matches) for matches in match_indices])
        ],
        "other_class_id": doc_ids[np.concatenate(match_indices)],
        "similarity": np.concatenate(similarities),
    }
