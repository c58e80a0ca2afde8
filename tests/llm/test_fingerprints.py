import random
from collections import Counter

import pytest

from tests.builders import create_dataframe
from tests.comparison import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from txwatch.llm.fingerprints import estimate_similarity, with_fingerprints


def generalised_jaccard(left: str, right: str) -> float:
    left_counts = Counter(left.lower().split())
    right_counts = Counter(right.lower().split())
    return (left_counts & right_counts).total() / (left_counts | right_counts).total()


def test_sample_collision_rate_approximates_generalised_jaccard(spark):
    rng = random.Random(1)
    pairs = [
        ("a", "a a a a"),
        ("a " * 900 + "b", "a " * 300 + "b"),
        ("a b", "c"),
        ("É b", "B é"),
    ]
    pairs += [
        (generate_text(rng, 200, size), generate_text(rng, 150, size))
        for size in (3, 30, 300, 3000)
    ]
    df = create_dataframe(spark, pairs, "a string, b string")
    fingerprints_df = with_fingerprints(df, {"a": "of_a", "b": "of_b"}, samples=4096)
    for left, right, estimate in rows(
        fingerprints_df.select("a", "b", estimate_similarity("of_a", "of_b"))
    ):
        assert estimate == pytest.approx(generalised_jaccard(left, right), abs=0.03)


def test_fingerprint_depends_only_on_text_not_partitioning(spark):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 50, 40) for _ in range(50))]
    single_partition_df = with_fingerprints(
        create_documents_df(spark, texts).coalesce(1)
    )
    repartitioned_df = with_fingerprints(
        create_documents_df(spark, texts).repartition(7)
    )
    assert rows(single_partition_df) == rows(repartitioned_df)
    fingerprints = dict(rows(single_partition_df, "text", "fingerprint"))
    assert (
        fingerprints[None] == fingerprints[""] == fingerprints[" \t\r\n"] == "0" * 512
    )
    assert len(set(fingerprints.values())) == len(texts) - 2


def test_long_text_is_not_truncated(spark):
    rng = random.Random(3)
    prefix = generate_text(rng, 100_000)
    df = create_dataframe(
        spark,
        [(prefix, f"{prefix} {generate_text(rng, 100_000)}")],
        "a string, b string",
    )
    fingerprints_df = with_fingerprints(df, {"a": "a", "b": "b"}, term_words=5)
    assert fingerprints_df.select(estimate_similarity("a", "b")).first()[
        0
    ] == pytest.approx(0.5, abs=0.15)


def test_preserves_all_rows_and_overwrites_existing_output_column(spark):
    df = create_dataframe(
        spark, [(None, "a", 1)] * 2, "doc_id long, text string, fingerprint int"
    )
    first, second = rows(with_fingerprints(df, samples=2))
    assert first == second and len(first[2]) == 8
    assert rows(with_fingerprints(df.limit(0))) == []
    assert rows(with_fingerprints(create_documents_df(spark, [None]), samples=1)) == [
        (0, None, "0000")
    ]
