"""Exact top-k vector search with pruning based on segment means and standard deviations.

Based on Hwang, Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding".
Summed over segments of n components, n * ((mean - mean')^2 + (std - std')^2) is a lower bound on
the squared distance between two vectors. Combined with their norms, it also gives an upper bound on
their inner product. Finer segments give tighter bounds, and only candidates that pass every
resolution reach the final exact scoring step.
"""

from math import ceil
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, size
from pyspark.sql.types import IntegralType

from txwatch.llm.arrays import enumerate_groups
from txwatch.llm.frames import deduplicate_by_id
from txwatch.session import shuffle_partitions

Metric = Literal["inner_product", "euclidean"]

# Growth factor of the segment count between resolutions. The finest has two components per segment.
_REFINEMENT = 4
# At each resolution, the candidates with the highest upper bounds (seeds) set the pruning
# threshold. The seed count is a multiple of k plus a fraction of the remaining candidates.
_SEEDS_PER_RESULT = 4
_SEED_FRACTION = 0.03
# Tolerance added to the bounds, relative to the norms. Far larger than any rounding error.
_ROUNDING_MARGIN = 1e-9
_INT64_INFO = np.iinfo(np.int64)


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    metric: Metric = "inner_product",
    exclude_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Return up to `k` nearest neighbours per query as `query_id`, `rank`, `vec_id` and `score`.

    The score is the inner product or the negative squared distance, and ties go to the smaller id.
    Integer vectors get exact long scores, clamped to the int64 range.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Short vectors are zero-padded. Queries and
    corpus are split into blocks of about `block_bytes`, and every pair of blocks is searched.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(
            "k must be positive, and the metric inner_product or euclidean"
        )
    element_types = (
        df.schema[vector_column].dataType.elementType for df in (queries, corpus)
    )
    numeric_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    queries, corpus = (
        _select_valid_vectors(df, id_column, vector_column, numeric_type)
        for df in (queries, corpus)
    )
    (n_queries, query_dim), (n_vectors, corpus_dim) = (
        df.agg(count("*"), F.max(size("vector"))).first() for df in (queries, corpus)
    )
    dim = max(query_dim or 1, corpus_dim or 1)
    block_rows = max(1, block_bytes // (8 * dim))
    n_partitions = shuffle_partitions(corpus.sparkSession)
    query_blocks = max(1, ceil(n_queries / block_rows))
    corpus_blocks = max(ceil(n_vectors / block_rows), ceil(n_partitions / query_blocks))

    def group_by_tile(
        df: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other: int
    ):
        replicated = df.selectExpr(
            "*",
            f"int(pmod(xxhash64(id), {n_blocks})) AS {block_col}",
            f"explode(sequence(0, {n_other - 1})) AS {other_col}",
        )
        tile_keys = ("query_block", "corpus_block")
        return replicated.repartition(n_partitions, *tile_keys).groupBy(*tile_keys)

    def search(query_table: pa.Table, corpus_table: pa.Table) -> pa.Table:
        blocks = _VectorBlock(query_table, dim), _VectorBlock(corpus_table, dim)
        return _search_tile(*blocks, k, metric, exclude_own_id)

    tile_top_k = (
        group_by_tile(
            queries, "query_block", query_blocks, "corpus_block", corpus_blocks
        )
        .cogroup(
            group_by_tile(
                corpus, "corpus_block", corpus_blocks, "query_block", query_blocks
            )
        )
        .applyInArrow(search, f"query_id long, vec_id long, score {numeric_type}")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str, numeric_type: str
) -> DataFrame:
    vectors = rows.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast(f"array<{numeric_type}>").alias("vector"),
    )
    finite = vectors.filter("forall(vector, x -> abs(double(x)) < double('inf'))")
    return deduplicate_by_id(finite, "id", "vector")


class _VectorBlock:
    """A matrix of vectors with precomputed norms and coarse-to-fine segment statistics."""

    def __init__(self, rows: pa.Table, dim: int) -> None:
        vectors = rows["vector"].combine_chunks()
        components = vectors.flatten().to_numpy()
        self.ids = rows["id"].to_numpy()
        self.vectors = np.zeros((len(vectors), dim), components.dtype)
        self.vectors[enumerate_groups(vectors.value_lengths().to_numpy())] = components
        values = self.vectors.astype(np.float64, copy=False)
        self.norms = np.linalg.norm(values, axis=1)
        resolutions = [max(dim // 2, 1)]
        while resolutions[0] >= _REFINEMENT:
            resolutions.insert(0, resolutions[0] // _REFINEMENT)
        self.statistics = [
            _segment_statistics(values, n_segments) for n_segments in resolutions
        ]


def _segment_statistics(vectors: np.ndarray, n_segments: int) -> np.ndarray:
    """Compute segment means and deviations, scaled to preserve norms and lower-bound distances."""
    starts = np.arange(n_segments) * vectors.shape[1] // n_segments
    sizes = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    sum_squares = np.add.reduceat(
        (vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack([means * np.sqrt(sizes), np.sqrt(sum_squares)])


def _search_tile(
    queries: _VectorBlock,
    corpus: _VectorBlock,
    k: int,
    metric: Metric,
    exclude_own_id: bool,
) -> pa.Table:
    query_ids, vec_ids, scores = [], [], []
    for query_idx, query_id in enumerate(queries.ids):
        candidates = np.flatnonzero((corpus.ids != query_id) | (not exclude_own_id))
        candidates = _prune_candidates(
            queries, query_idx, corpus, candidates, k, metric
        )
        exact_scores = _compute_scores(queries, query_idx, corpus, candidates, metric)
        # Bitwise NOT reverses the id order and, unlike negation, cannot overflow.
        top_indices = np.lexsort((~corpus.ids[candidates], exact_scores))[::-1][:k]
        query_ids += [query_id] * len(top_indices)
        vec_ids += corpus.ids[candidates[top_indices]].tolist()
        scores += exact_scores[top_indices].tolist()
    return pa.table(
        {
            "query_id": np.array(query_ids, np.int64),
            "vec_id": np.array(vec_ids, np.int64),
            "score": np.array(scores, corpus.vectors.dtype),
        }
    )


def _prune_candidates(
    queries: _VectorBlock,
    query_idx: int,
    corpus: _VectorBlock,
    candidates: np.ndarray,
    k: int,
    metric: Metric,
) -> np.ndarray:
    """Return the `candidates` whose upper bounds do not rule them out of the query's top k."""
    query_norm = queries.norms[query_idx]
    threshold = -np.inf
    for query_stats, corpus_stats in zip(
        queries.statistics, corpus.statistics, strict=True
    ):
        n_seeds = _SEEDS_PER_RESULT * k + int(_SEED_FRACTION * len(candidates))
        if len(candidates) <= n_seeds:
            break
        candidate_norms = corpus.norms[candidates]
        upper_bounds = corpus_stats.take(candidates, axis=0) @ query_stats[query_idx]
        if metric == "euclidean":
            upper_bounds = 2 * upper_bounds - query_norm**2 - candidate_norms**2
        upper_bounds += _ROUNDING_MARGIN * (query_norm + candidate_norms) ** 2
        if corpus.vectors.dtype == np.int64:
            upper_bounds = upper_bounds.clip(min=_INT64_INFO.min)
        seeds = candidates[np.argpartition(upper_bounds, -n_seeds)[-n_seeds:]]
        threshold = max(
            threshold,
            np.sort(_compute_scores(queries, query_idx, corpus, seeds, metric))[-k],
        )
        candidates = candidates[~(upper_bounds < threshold)]
    return candidates


def _compute_scores(
    queries: _VectorBlock,
    query_idx: int,
    corpus: _VectorBlock,
    indices: np.ndarray,
    metric: Metric,
) -> np.ndarray:
    query = queries.vectors[query_idx]
    vectors = corpus.vectors.take(indices, axis=0)
    score_bound = (queries.norms[query_idx] + corpus.norms[indices].max(initial=0)) ** 2
    may_overflow = query.dtype == np.int64 and score_bound > _INT64_INFO.max / 2
    if may_overflow:
        query = query.astype(object)
        vectors = vectors.astype(object)
    scores = (
        -((vectors - query) ** 2).sum(axis=1)
        if metric == "euclidean"
        else vectors @ query
    )
    return (
        scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        if may_overflow
        else scores
    )
