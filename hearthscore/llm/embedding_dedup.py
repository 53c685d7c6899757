"""Near-duplicate embedding detection using sorted random projections (SimHash; Charikar, 2002).

Each pass sorts the vectors by a SimHash key, which places similar vectors close together, and
compares each vector with a sliding window of its successors. Only a short sketch of additional
SimHash bits is shuffled in each pass; the full vector is joined in to compute the exact cosine
similarity only if its window contains a similar sketch. When a run of vectors with the same key
prefix exceeds the window, all of its pairs are compared in tiles. A pair with the same prefix is
therefore always compared, regardless of how many vectors share its label.

Verified edges are merged into connected components. For a large group these edges are only a
spanning subset, so each vector's neighbors within its component are then counted exactly, in
tiles, without materializing the full edge list.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscore.llm.arrays import find_run_offsets
from hearthscore.llm.components import connected_components, merge_roots
from hearthscore.llm.frames import fingerprint, salted_lookup_join, with_global_rank
from hearthscore.llm.shards import Shards
from hearthscore.runtime import stage

TILE_VECTORS = 2_048

_KEY_BITS = 64
_SKETCH_KEYS = 4
# Fraction of the false-negative budget allocated to the sketch prefilter rather than the passes.
_SKETCH_MISSES = 0.001
# Extra prefix bits so that most runs fit in a window and avoid tiling. Not required for recall.
_CROWDING_BITS = 2
_WINDOWS_PER_BLOCK = 8
_TILES_PER_SHARD = 4
_PLACES = "block bigint, pass int, space bigint, rank bigint, point bigint"
_LINKS = "vec_id bigint, root bigint"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    window: int = 256,
    recall: float = 0.999,
    seed: int = 0,
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity >= ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links``, ``component_id`` (the smallest id in
    its connected component) and ``kept`` (whether the row has that id). Pairs below the threshold
    are never linked. The number of passes is chosen so that an isolated pair at the threshold is
    found with probability ``recall``, regardless of how the other vectors are distributed. The cost
    of a dense cluster is quadratic in its size.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or
    contains a null or non-finite element. Vectors of different dimensions are never linked. Rows
    with a duplicate id are treated as separate vectors in one component. Other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and window be positive"
        )
    is_valid = F.expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    rows = vectors.select("vec_id", "label", "embedding").select(
        "vec_id",
        "embedding",
        F.xxhash64("label", F.size("embedding")).alias("space"),
        F.when(is_valid, fingerprint("label", "embedding")).alias("digest"),
    )
    # Deduplicate identical vectors into a single point with a copy count.
    points = rows.dropna(subset="digest").groupBy("digest", "space")
    min_aggs = [F.min(name).alias(name) for name in ("vec_id", "embedding")]
    points = stage(points.agg(*min_aggs, F.count("*").alias("copies")), "points")
    components = connected_components(
        _find_edges(points, threshold, window, recall, seed, tile_vectors)
    )
    roots = components.select("component_id", "component_id").distinct()
    linked_points = points.join(
        components.union(roots).toDF("vec_id", "component_id"), "vec_id"
    )
    neighbor_counts = _count_neighbors(linked_points, threshold, tile_vectors)
    results = points.join(neighbor_counts, "digest", "left").select(
        "digest",
        (F.coalesce("partners", "copies") - 1).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    rows = salted_lookup_join(
        rows.select("vec_id", "digest"), results, "digest", spread="vec_id", how="left"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return rows.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def passes_for_recall(
    num_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Return the number of passes for a pair to share a key prefix with probability ``recall``."""
    collision_prob = (1 - math.acos(threshold) / math.pi) ** _prefix_bits(
        num_vectors, window
    )
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Return the Hamming distance exceeded by at most ``miss_rate`` of pairs at the threshold."""
    bits = _SKETCH_KEYS * _KEY_BITS
    p_flip = math.acos(threshold) / math.pi
    pmf = [
        math.comb(bits, n) * p_flip**n * (1 - p_flip) ** (bits - n)
        for n in range(bits, 0, -1)
    ]
    return int(np.count_nonzero(np.cumsum(pmf) > miss_rate))


def _prefix_bits(num_vectors: int, window: int) -> float:
    return math.log2(max(num_vectors / window, 1)) + _CROWDING_BITS


def _find_edges(
    points: DataFrame,
    threshold: float,
    window: int,
    recall: float,
    seed: int,
    tile_vectors: int,
) -> DataFrame:
    """Return spanning edges for the matches found in windows and oversized runs in all passes."""
    num_points, max_space_size = (
        points.groupBy("space").count().agg(F.sum("count"), F.max("count")).first()
    )
    sketch_miss_rate = _SKETCH_MISSES * (1 - recall)
    num_passes = passes_for_recall(
        max_space_size or 0, threshold, window, recall + sketch_miss_rate
    )
    block_size = _WINDOWS_PER_BLOCK * window
    join_keys = ["point", "space"]

    @F.arrow_udf("array<bigint>")
    def simhash_udf(embeddings: pa.Array) -> pa.Array:
        return _compute_simhash_keys(embeddings, num_passes + _SKETCH_KEYS, seed)

    def shard_by_block(rows: DataFrame, num_rows: int) -> Shards:
        return Shards.by(rows, F.col("block"), num_rows / block_size / _TILES_PER_SHARD)

    points = points.select(
        F.col("digest.high").alias("point"), "space", "vec_id", "embedding"
    )
    signatures = stage(
        points.select(*join_keys, simhash_udf("embedding").alias("keys")), "keys"
    )
    sort_keys = signatures.select(
        *join_keys, F.posexplode(F.slice("keys", 1, num_passes)).alias("pass", "key")
    )
    sketches = signatures.select(
        *join_keys, F.slice("keys", num_passes + 1, _SKETCH_KEYS).alias("sketch")
    )
    ranked = with_global_rank(sort_keys, ["pass", "space", "key", "point"]).drop("key")
    # Blocks of consecutive ranks overlap by one window so that no pair is missed at a boundary.
    block_ids = F.expr(
        f"explode(sequence(rank DIV {block_size}, (rank + {window}) DIV {block_size}))"
    )
    block_rows = ranked.join(sketches, join_keys).withColumn("block", block_ids)

    prefilter = partial(
        _prefilter_windows, max_hamming_distance(threshold, sketch_miss_rate), window
    )
    candidates = stage(
        shard_by_block(block_rows, num_passes * (num_points or 0)).apply(
            prefilter, _PLACES
        ),
        "close",
    )
    candidate_shards = shard_by_block(
        candidates.join(points, join_keys).drop("point"), candidates.count()
    )
    edges = candidate_shards.apply(partial(_scan_windows, threshold, window), _LINKS)

    prefix = F.shiftright(
        "key", _KEY_BITS - math.floor(_prefix_bits(max_space_size or 0, window))
    )
    runs = sort_keys.select(
        *join_keys, F.xxhash64("pass", "space", prefix).alias("run")
    )
    run_sizes = runs.groupBy("space", "run").agg(F.count("*").alias("size"))
    oversized_runs = stage(run_sizes.filter(F.col("size") > window + 1), "runs")
    if oversized_runs.isEmpty():
        return edges
    grouped_points = _group_oversized_runs(runs, oversized_runs).join(points, join_keys)
    return edges.union(
        _find_group_edges(stage(grouped_points, "crowds"), threshold, tile_vectors)
    )


def _group_oversized_runs(runs: DataFrame, oversized_runs: DataFrame) -> DataFrame:
    """Assign the points of each oversized run to a ``group`` and add the group's ``size``.

    A dense cluster produces an oversized run in every pass, so the runs of a space are merged when
    that yields fewer pairs. This caps the cost per space at one all-pairs comparison of the points
    in its oversized runs.
    """
    members = stage(
        salted_lookup_join(runs, oversized_runs.drop("space"), "run", spread="point"),
        "members",
    )
    unmerged_pair_counts = oversized_runs.groupBy("space").agg(
        F.sum(F.pow("size", 2)).alias("pairs")
    )
    merged_sizes = members.groupBy("space").agg(F.count_distinct("point").alias("pool"))
    merged_sizes = merged_sizes.join(unmerged_pair_counts, "space").filter(
        "pow(pool, 2) <= pairs"
    )
    members = salted_lookup_join(
        members, merged_sizes, "space", spread="point", how="left"
    )
    group_expr = "if(pool IS NULL, run, space) AS group"
    size_expr = "coalesce(pool, size) AS size"
    return members.selectExpr("point", "space", group_expr, size_expr).distinct()


def _find_group_edges(
    grouped_points: DataFrame, threshold: float, tile_vectors: int
) -> DataFrame:
    """Compare all pairs in each group, one tile per pair of chunks, and return spanning edges."""
    tile_rows = (
        grouped_points.withColumn("chunks", F.ceil(F.col("size") / tile_vectors))
        .selectExpr(
            "*",
            "pmod(point, chunks) AS chunk",
            "explode(sequence(0, chunks - 1)) other",
        )
        .withColumn(
            "tile",
            F.expr("xxhash64(group, least(chunk, other), greatest(chunk, other))"),
        )
        .select("tile", "chunk", "other", "vec_id", "embedding")
    )
    shards = Shards.by(
        tile_rows, F.col("tile"), tile_rows.count() / tile_vectors / _TILES_PER_SHARD
    )
    return shards.apply(partial(_scan_tiles, threshold), _LINKS)


def _count_neighbors(
    points: DataFrame, threshold: float, tile_vectors: int
) -> DataFrame:
    """For each point, count the rows in its component that meet the threshold, including its own.

    Core points lie within half the threshold angle of their component's centroid, so they all match
    each other. Only pairs involving a non-core (``rim``) point are compared, one tile per pair of
    chunks.
    """
    points = _with_core_flag(
        points.withColumn("group", F.xxhash64("component_id", "space")), threshold
    )
    group_stats = points.groupBy("group").agg(
        F.ceil(F.count_if(~F.col("in_core")) / tile_vectors).alias("rim"),
        F.ceil(F.count_if("in_core") / tile_vectors).alias("core"),
        F.expr("sum(if(in_core, copies, 0)) AS core_copies"),
    )
    points = stage(
        salted_lookup_join(points, group_stats, "group", spread="digest"), "groups"
    )
    tile_rows = (
        points.filter("rim > 0")
        .selectExpr(
            "*",
            "if(in_core, rim + pmod(digest.low, core), pmod(digest.low, rim)) AS chunk",
            "explode(sequence(0, if(in_core, rim, rim + core) - 1)) AS other",
        )
        .withColumn(
            "tile",
            F.expr("xxhash64(group, least(chunk, other), greatest(chunk, other))"),
        )
        .select(
            "tile", "chunk", "other", "digest", "component_id", "copies", "embedding"
        )
    )
    shards = Shards.by(
        tile_rows, F.col("tile"), tile_rows.count() / tile_vectors / _TILES_PER_SHARD
    )
    core_counts = points.filter("in_core").selectExpr(
        "digest", "component_id", "core_copies partners"
    )
    schema = (
        "digest struct<high: bigint, low: bigint>, component_id bigint, partners bigint"
    )
    partial_counts = shards.apply(
        partial(_count_tile_neighbors, threshold), schema
    ).union(core_counts)
    return partial_counts.groupBy("digest", "component_id").agg(
        F.sum("partners").alias("partners")
    )


def _with_core_flag(points: DataFrame, threshold: float) -> DataFrame:
    coordinates = points.select(
        "group", F.posexplode("embedding").alias("axis", "value")
    )
    centroids = (
        coordinates.groupBy("group", "axis")
        .agg(F.avg("value").alias("value"))
        .groupBy("group")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "centre"
            )
        )
    )

    def dot_sql(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * y), 0d, (s, x) -> s + x)"

    norm_product = (
        f"sqrt({dot_sql('embedding', 'embedding')} * {dot_sql('centre', 'centre')})"
    )
    cosine = F.nanvl(
        F.expr(f"try_divide({dot_sql('embedding', 'centre')}, {norm_product})"),
        F.lit(0.0),
    )
    in_core = F.coalesce(
        cosine > math.cos(math.acos(threshold) / 2) + 1e-9, F.lit(False)
    )
    with_centroids = salted_lookup_join(points, centroids, "group", spread="digest")
    return stage(with_centroids.withColumn("in_core", in_core).drop("centre"), "cores")


def _normalize_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _iter_runs(rows: pa.Table, *names: str) -> Iterator[tuple[int, pa.Table]]:
    offsets = find_run_offsets(*(rows[name].to_numpy() for name in names))
    for start, end in zip(offsets, offsets[1:]):
        yield start, rows[start:end]


def _compute_simhash_keys(embeddings: pa.Array, num_keys: int, seed: int) -> pa.Array:
    dims = pc.list_value_length(embeddings).to_numpy()
    keys = np.empty((len(embeddings), num_keys), np.int64)
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        unit_vectors = _normalize_embeddings(embeddings.take(rows))
        rng = np.random.default_rng(seed)
        for key_idx in range(num_keys):
            sign_bits = unit_vectors @ rng.normal(size=(dim, _KEY_BITS)) > 0
            keys[rows, key_idx] = np.packbits(sign_bits, axis=1).view(">i8").ravel()
    return pa.ListArray.from_arrays(np.arange(len(keys) + 1) * num_keys, keys.ravel())


def _iter_window_pairs(
    values: np.ndarray,
    window: int,
    is_close: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs at most ``window`` apart whose values satisfy ``is_close``."""
    for start in range(0, len(values), window):
        batch = values[start : start + 2 * window]
        left_idx, right_idx = np.nonzero(is_close(batch[:window], batch))
        in_window = (left_idx < right_idx) & (right_idx - left_idx <= window)
        yield start + left_idx[in_window], start + right_idx[in_window]


def _prefilter_windows(distance: int, window: int, rows: pa.Table) -> dict:
    """Keep rows whose sketch is within Hamming ``distance`` of another sketch in the window."""

    def is_close(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        bit_diffs = (
            np.bitwise_count(a[:, None] ^ b) for a, b in zip(left.T, right.T.copy())
        )
        return sum(bit_diffs, np.uint16(0)) <= distance

    rows = rows.sort_by([("block", "ascending"), ("rank", "ascending")])
    is_candidate = np.zeros(rows.num_rows, bool)
    for offset, run in _iter_runs(rows, "block", "pass", "space"):
        sketches = pc.list_flatten(run["sketch"]).to_numpy().view(np.uint64)
        for left_idx, right_idx in _iter_window_pairs(
            sketches.reshape(-1, _SKETCH_KEYS), window, is_close
        ):
            is_candidate[offset + left_idx] = is_candidate[offset + right_idx] = True
    return dict(zip(rows.column_names, rows.filter(is_candidate).columns))


def _scan_windows(threshold: float, window: int, rows: pa.Table) -> dict:
    rows = rows.sort_by([("block", "ascending"), ("rank", "ascending")])
    ids, nodes = np.unique(rows["vec_id"].to_numpy(), return_inverse=True)
    roots = np.arange(len(ids))
    for offset, run in _iter_runs(rows, "block", "pass", "space"):
        unit_vectors = _normalize_embeddings(run["embedding"])
        for left_idx, right_idx in _iter_window_pairs(
            unit_vectors, window, lambda a, b: a @ b.T >= threshold
        ):
            merge_roots(roots, nodes[offset + left_idx], nodes[offset + right_idx])
    is_non_root = ids != ids[roots]
    return {"vec_id": ids[is_non_root], "root": ids[roots[is_non_root]]}


def _scan_tiles(threshold: float, rows: pa.Table) -> dict:
    rows = rows.sort_by("tile")
    ids, nodes = np.unique(rows["vec_id"].to_numpy(), return_inverse=True)
    roots = np.arange(len(ids))
    for offset, tile in _iter_runs(rows, "tile"):
        unit_vectors = _normalize_embeddings(tile["embedding"])
        chunks = tile["chunk"].to_numpy()
        other_chunks = tile["other"].to_numpy()
        left = np.flatnonzero(chunks <= other_chunks)
        right = np.flatnonzero(chunks >= other_chunks)
        left_idx, right_idx = np.nonzero(
            unit_vectors[left] @ unit_vectors[right].T >= threshold
        )
        merge_roots(
            roots, nodes[offset + left][left_idx], nodes[offset + right][right_idx]
        )
    is_non_root = ids != ids[roots]
    return {"vec_id": ids[is_non_root], "root": ids[roots[is_non_root]]}


def _count_tile_neighbors(threshold: float, rows: pa.Table) -> dict:
    rows = rows.sort_by([("tile", "ascending"), ("chunk", "ascending")])
    neighbor_counts = []
    for _, tile in _iter_runs(rows, "tile"):
        unit_vectors = _normalize_embeddings(tile["embedding"])
        copies = tile["copies"].to_numpy()
        chunks = tile["chunk"].to_numpy()
        other_chunks = tile["other"].to_numpy()
        if chunks[0] == other_chunks[0]:
            neighbor_counts.append(
                (unit_vectors @ unit_vectors.T >= threshold) @ copies
            )
        else:
            split_idx = np.count_nonzero(chunks < other_chunks)
            adjacency = (
                unit_vectors[:split_idx] @ unit_vectors[split_idx:].T >= threshold
            )
            neighbor_counts += [
                adjacency @ copies[split_idx:],
                copies[:split_idx] @ adjacency,
            ]
    key_columns = {name: rows[name] for name in ("digest", "component_id")}
    return key_columns | {"partners": np.concatenate(neighbor_counts)}
