"""Exact top-k inner product search with coarse-to-fine pruning on segment statistics.

Split two vectors into segments of length ``n``. Given each segment's mean ``m`` and standard
deviation ``s``, their squared distance is at least ``sum(n * ((m - m') ** 2 + (s - s') ** 2))``
(Hwang, Han and Ahn, 2012). The statistics preserve a vector's norm, so this lower bound on the
distance gives the upper bound ``sum(n * (m * m' + s * s'))`` on the inner product. A candidate is
pruned if its bound is below the query's current k-th best score; candidates that pass every level
are scored exactly.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.shipping import ship_library
from reelstats.operators.joins import get_shuffle_partitions
from reelstats.sources.scratch import materialize_and_aggregate

# A task holds one query block and one candidate block, each with at most this many components.
BLOCK_COMPONENTS = 1 << 20
MIN_SEGMENT_LENGTH = 2
SEGMENT_GROWTH = 4

_TILE_QUERIES = 64
_TILE_CANDIDATES = 2048
_MAX_GATHER_ELEMENTS = 1 << 18
# Above this fraction of unpruned pairs in a tile, a dense matrix product is cheaper than a gather.
_DENSE_THRESHOLD = 0.05
# Bounds are padded by this fraction of the product of the norms, well above any rounding error.
_ROUNDING_TOLERANCE = 1e-9
_NO_SCORE = np.iinfo(np.int64).min


def quantize(rows: DataFrame, scale: int, vector: str = "embedding") -> DataFrame:
    """Quantize each vector component ``x`` to ``floor(scale * x)``.

    Rows whose vector is null, or contains a null or non-finite component, are dropped.
    """
    components = F.col(vector).cast("array<double>")
    all_finite = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return rows.where(all_finite).withColumn(
        vector, F.transform(components, lambda x: F.floor(x * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` candidates per integer vector as ``query_id, rank, vec_id, score``.

    Ties are broken by ascending id, and a query with fewer than ``k`` candidates returns them all.
    Candidates with the query's own id are excluded, as are rows with a null id, vector or
    component. Shorter vectors are zero-padded. Duplicate candidates are ranked separately, and
    duplicate queries each get their own results. Other columns are ignored, and the result is
    empty if either input is. Fails if a score could overflow 64 bits.
    """
    ship_library(queries.sparkSession)
    query_side = _Side.of(queries, key, vector)
    candidate_side = _Side.of(candidates, key, vector)
    width = max(query_side.width, candidate_side.width, 1)
    query_blocks = query_side.num_blocks(width)
    candidate_blocks = candidate_side.num_blocks(width)
    block_keys = ["query_block", "candidate_block"]
    num_tasks = min(
        query_blocks * candidate_blocks * 2, get_shuffle_partitions(queries)
    )
    left = query_side.dealt(
        "query_block", query_blocks, "candidate_block", candidate_blocks
    )
    right = candidate_side.dealt(
        "candidate_block", candidate_blocks, "query_block", query_blocks
    )
    local_top_k = (
        left.repartition(num_tasks, *block_keys)
        .groupBy(block_keys)
        .cogroup(right.repartition(num_tasks, *block_keys).groupBy(block_keys))
        .applyInArrow(
            lambda queries, candidates: _search_cell(queries, candidates, width, k),
            "row long, query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    )
    ranked = local_top_k.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _Side:
    """Materialized vectors with unique row ids, so duplicate ids or vectors don't skew blocks."""

    rows: DataFrame
    num_rows: int
    width: int

    @staticmethod
    def of(rows: DataFrame, key: str, vector: str) -> "_Side":
        valid_rows = rows.select(
            F.col(key).cast("long").alias("id"),
            F.col(vector).cast("array<long>").alias("vector"),
        ).where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        staged, sizes = materialize_and_aggregate(
            valid_rows.withColumn("row", F.monotonically_increasing_id()),
            num_rows=F.count("*"),
            width=F.coalesce(F.max(F.size("vector")), F.lit(0)),
        )
        return _Side(staged, sizes["num_rows"], sizes["width"])

    def num_blocks(self, width: int) -> int:
        return max(1, math.ceil(self.num_rows * width / BLOCK_COMPONENTS))

    def dealt(
        self, block_col: str, num_blocks: int, other_col: str, num_other: int
    ) -> DataFrame:
        """Hash each row to one block and replicate it for every block of the other side."""
        block = F.pmod(F.hash("row"), F.lit(num_blocks))
        other_blocks = F.explode(F.sequence(F.lit(0), F.lit(num_other - 1)))
        return self.rows.select(
            "*", block.alias(block_col), other_blocks.alias(other_col)
        )


@dataclass(frozen=True)
class Vectors:
    """Integer vectors with their ids and coarse-to-fine segment statistics."""

    ids: np.ndarray
    components: np.ndarray
    levels: list[np.ndarray]

    @staticmethod
    def of(ids: np.ndarray, components: np.ndarray) -> "Vectors":
        lengths = [MIN_SEGMENT_LENGTH]
        while lengths[0] * SEGMENT_GROWTH <= components.shape[1]:
            lengths.insert(0, lengths[0] * SEGMENT_GROWTH)
        return Vectors(
            ids,
            components,
            [_segment_statistics(components, length) for length in lengths],
        )

    def __getitem__(self, rows: slice) -> "Vectors":
        return Vectors(
            self.ids[rows],
            self.components[rows],
            [level[rows] for level in self.levels],
        )


def _segment_statistics(components: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so inner products are upper bounds."""
    padded = np.pad(
        components.astype(np.float64), [(0, 0), (0, -components.shape[1] % length)]
    )
    segments = padded.reshape(len(padded), -1, length) * math.sqrt(length)
    slack = np.linalg.norm(padded, axis=1, keepdims=True) * math.sqrt(
        _ROUNDING_TOLERANCE
    )
    return np.hstack([segments.mean(axis=2), segments.std(axis=2), slack])


def prune_by_upper_bound(
    queries: Vectors, candidates: Vectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and candidate indices of pairs whose bounds all meet the query's threshold."""
    mask = queries.ids[:, None] != candidates.ids
    for left, right in zip(queries.levels, candidates.levels):
        if np.count_nonzero(mask) > _DENSE_THRESHOLD * mask.size:
            mask &= left @ right.T >= thresholds[:, None]
        else:
            rows, cols = np.nonzero(mask)
            mask[rows, cols] = (
                _inner_products(left, rows, right, cols) >= thresholds[rows]
            )
    return np.nonzero(mask)


def _inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left_rows), left.dtype)
    step = max(1, _MAX_GATHER_ELEMENTS // left.shape[1])
    for chunk in (
        slice(start, start + step) for start in range(0, len(products), step)
    ):
        products[chunk] = np.einsum(
            "ij,ij->i", left[left_rows[chunk]], right[right_rows[chunk]]
        )
    return products


def _search_top_k(
    queries: Vectors, candidates: Vectors, k: int
) -> tuple[np.ndarray, ...]:
    """Search tile by tile; return query indices, candidate ids and scores of each top ``k``."""
    query_idx, ids, scores = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), _NO_SCORE)
    start = 0
    while start < len(candidates.ids):
        # Start with small tiles to establish a pruning threshold early.
        tile = candidates[start : start + min(max(start, k), _TILE_CANDIDATES)]
        start += len(tile.ids)
        left, right = prune_by_upper_bound(queries, tile, thresholds)
        products = _inner_products(queries.components, left, tile.components, right)
        tile_matches = np.stack([left, tile.ids[right], products])[
            :, products >= thresholds[left]
        ]
        merged = np.hstack([[query_idx, ids, scores], tile_matches])
        merged = merged[:, np.lexsort((merged[1], -merged[2], merged[0]))]
        ranks = np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0])
        query_idx, ids, scores = merged[:, ranks < k]
        kth_best = merged[:, ranks == k - 1]
        thresholds[kth_best[0]] = kth_best[2]
    return query_idx, ids, scores


def _search_cell(
    queries: pa.Table, candidates: pa.Table, width: int, k: int
) -> pa.Table:
    results = [np.empty((4, 0), np.int64)]
    if len(queries) and len(candidates) and k > 0:
        query_vecs = _to_vectors(queries, width)
        candidate_vecs = _to_vectors(candidates, width)
        norms = [
            np.linalg.norm(v.components, axis=1).max()
            for v in (query_vecs, candidate_vecs)
        ]
        if math.prod(norms) >= 2.0**62:
            raise OverflowError("the vectors are too long for 64-bit inner products")
        rows = queries["row"].to_numpy()
        for start in range(0, len(rows), _TILE_QUERIES):
            idx, ids, scores = _search_top_k(
                query_vecs[start : start + _TILE_QUERIES], candidate_vecs, k
            )
            results.append(
                np.stack([rows[start + idx], query_vecs.ids[start + idx], ids, scores])
            )
    return pa.table(
        list(np.hstack(results)), names=["row", "query_id", "vec_id", "score"]
    )


def _to_vectors(block: pa.Table, width: int) -> Vectors:
    components = np.zeros((len(block), width), np.int64)
    present = (
        np.arange(width) < pc.list_value_length(block["vector"]).to_numpy()[:, None]
    )
    components[present] = pc.list_flatten(block["vector"]).to_numpy()
    return Vectors.of(block["id"].to_numpy(), components)
