import numpy as np
import pyarrow as pa
import pytest

from tests.builders import create_dataframe
from tests.comparison import assert_matches_sql, assert_same_rows, rows
from tests.llm.corpora import create_corpus_database
from txwatch.llm import queries, search
from txwatch.llm.search import top_k


def vectors(spark, input_rows, element_type="long"):
    return create_dataframe(
        spark, input_rows, f"vec_id long, embedding array<{element_type}>"
    )


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
@pytest.mark.parametrize("kind", ["long", "double"])
def test_matches_brute_force_across_blocks(spark, metric, kind):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-2, 3, (900, 37)).cumsum(axis=1)
    matrix[::3] = matrix[0]
    corpus_df = vectors(
        spark, enumerate(matrix.astype(kind.replace("long", "int")).tolist()), kind
    )
    neighbors_df = top_k(
        corpus_df.filter("vec_id % 4 = 0"),
        corpus_df,
        3,
        metric=metric,
        block_bytes=60_000,
    )
    expected = []
    for query_id in range(0, len(matrix), 4):
        is_distance = metric == "euclidean"
        scores = (
            -((matrix - matrix[query_id]) ** 2).sum(1)
            if is_distance
            else matrix @ matrix[query_id]
        )
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        score_type = float if kind == "double" else int
        expected += [
            (query_id, rank, i, score_type(scores[i]))
            for rank, i in enumerate(ranked_ids[:3], 1)
        ]
    assert_same_rows(rows(neighbors_df), expected)


def test_bounds_prune_most_candidates_for_smooth_vectors():
    random_walks = np.random.default_rng(2).normal(size=(2000, 64)).cumsum(axis=1)
    block = search._VectorBlock(
        pa.table({"id": range(2000), "vector": random_walks.tolist()}), 64
    )
    assert (
        len(
            search._prune_candidates(
                block, 0, block, np.arange(1, 2000), 5, "euclidean"
            )
        )
        < 100
    )


def test_handles_invalid_and_ragged_vectors_and_breaks_ties_by_id(spark):
    nan, inf = float("nan"), float("inf")
    valid_rows = [(1, [1.0, 1.0]), (2, [2.0]), (2, [2.0]), (3, [0.0, 2.0]), (4, [])]
    invalid_rows = [
        (5, None),
        (6, [None, 9.0]),
        (7, [nan, 9.0]),
        (8, [inf, 9.0]),
        (None, [9.0, 9.0]),
    ]
    corpus_df = vectors(spark, valid_rows + invalid_rows, "double").selectExpr(
        "*", "0 AS score", "0 AS id"
    )
    neighbors_df = top_k(corpus_df.filter("vec_id IN (1, 5, 7)"), corpus_df, 5)
    assert rows(neighbors_df) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, 0.0)]


def test_integer_scores_are_exact_beyond_double_precision_and_saturate_on_overflow(
    spark,
):
    corpus_df = vectors(spark, [(1, [2**30, 0]), (2, [2**30, 1]), (3, [2**62, 0])])
    neighbors_df = top_k(
        vectors(spark, [(1, [2**30, 1])]), corpus_df, 3, exclude_own_id=False
    )
    assert rows(neighbors_df) == [
        (1, 1, 3, 2**63 - 1),
        (1, 2, 2, 2**60 + 1),
        (1, 3, 1, 2**60),
    ]


def test_empty_queries_or_corpus_returns_no_rows(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1])])
    assert (
        rows(top_k(empty_df, single_row_df, 5))
        == rows(top_k(single_row_df, empty_df, 5))
        == []
    )


def test_job_matches_reference_sql(spark, sample_data):
    result_df = queries.nearest_embeddings(spark, sample_data)
    assert_matches_sql(
        result_df, queries.NEAREST_EMBEDDINGS_SQL, create_corpus_database(sample_data)
    )
