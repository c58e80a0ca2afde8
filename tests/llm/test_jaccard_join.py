import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.builders import create_dataframe
from tests.comparison import assert_matches_sql, sort_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_database,
    create_documents_df,
    apply_random_edits,
    generate_text,
    words_of,
)
from txwatch.llm import jaccard_join, pigeonhole, queries
from txwatch.llm.jaccard_join import JaccardJoin
from txwatch.llm.pigeonhole import ShingleConfig


def get_shingles(text: str | None, size: int) -> set[tuple]:
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_similar_pairs(
    texts: dict, shingling: ShingleConfig
) -> set[tuple[int, int]]:
    shingles = {
        doc_id: get_shingles(text, shingling.words) for doc_id, text in texts.items()
    }
    return {
        (a, b)
        for a, b in combinations(sorted(texts), 2)
        if shingles[a]
        and len(shingles[a] & shingles[b])
        >= shingling.threshold * len(shingles[a] | shingles[b])
    }


def brute_force_components(texts: dict, shingling: ShingleConfig) -> list[tuple]:
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in brute_force_similar_pairs(texts, shingling):
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    shingle_counts = {
        doc_id: len(get_shingles(text, shingling.words))
        for doc_id, text in texts.items()
    }
    return sort_rows(
        (doc_id, shingle_counts[doc_id], min(components[doc_id])) for doc_id in texts
    )


def generate_near_threshold_corpus(seed: int) -> dict[int, str | None]:
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "WORD", "one Two", "One two"]
    for length in (3, 6, 9, 14, 22, 35, 60, 110, 400):
        text = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, text, rng.randrange(length // 20 + 2))
            for _ in range(6)
        ]
        texts += [
            " ".join(text.split()[: length * twelfths // 12])
            for twelfths in range(7, 13)
        ]
    cluster_text = generate_text(rng, 90)
    chain_words = generate_text(rng, 200).split()
    texts += [
        apply_random_edits(rng, cluster_text, rng.randrange(6)) for _ in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 7)]
    texts += [generate_text(rng, rng.randrange(60), vocabulary=2) for _ in range(40)]
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    "shingling",
    [
        ShingleConfig(),
        ShingleConfig(2, Fraction(1, 2)),
        ShingleConfig(1, Fraction(9, 10)),
    ],
    ids=str,
)
def test_components_and_links_match_brute_force(
    spark, as_if_huge, monkeypatch, shingling
):
    monkeypatch.setattr(jaccard_join, "_TILE_SHINGLES", 3000)
    texts = generate_near_threshold_corpus(shingling.words)
    join = JaccardJoin(create_documents_df(spark, texts).repartition(3), shingling)
    assert rows(join.components()) == brute_force_components(texts, shingling)

    canonical_ids = dict(rows(join.membership()))
    assert all(texts[doc_id] == texts[canonical_ids[doc_id]] for doc_id in texts)
    canonical_pairs = (
        {canonical_ids[a], canonical_ids[b]}
        for a, b in brute_force_similar_pairs(texts, shingling)
    )
    expected = {tuple(sorted(pair)) for pair in canonical_pairs if len(pair) == 2}
    assert rows(join.links(), "left_id", "right_id") == sort_rows(expected)


def test_incomplete_segment_allocation_loses_no_links(spark, monkeypatch):
    monkeypatch.setattr(pigeonhole, "_SPARE_SEGMENTS", 0)
    rng = random.Random(5)
    shingling = ShingleConfig(1, Fraction(1, 2))
    originals = [generate_text(rng, rng.randrange(3, 7)) for _ in range(150)]
    texts = dict(
        enumerate(
            [*originals, *(apply_random_edits(rng, text, 1) for text in originals)]
        )
    )
    components_df = JaccardJoin(
        create_documents_df(spark, texts), shingling
    ).components()
    assert rows(components_df) == brute_force_components(texts, shingling)


def test_allocation_avoids_probing_inverted_lists_of_common_passage(spark):
    rng = random.Random(6)
    common_passage = generate_text(rng, 60)
    docs = create_documents_df(
        spark, [f"{common_passage} {generate_text(rng, 60)}" for _ in range(40)]
    )
    sets_df = docs.selectExpr("*", "116L AS n_shingles", "154L AS reach")
    assert (
        pigeonhole.build_inverted_lists(sets_df, ShingleConfig())
        .filter("probes")
        .isEmpty()
    )


def test_links_at_exact_threshold_and_handles_edge_case_rows(spark):
    input_rows = [
        (5, "a b c d e f g h", 0),
        (5, "a b c d e f g h", 0),
        (6, "A b\nc d e f G", 0),
        (7, "a b c d e f", 0),
        (8, "É", 0),
        (9, "é", 0),
        (None, "a b c d e f g h", 0),
    ]
    docs = create_dataframe(spark, input_rows, "id int, body string, doc_id long")
    components_df = JaccardJoin(docs, id_column="id", text_column="body").components()
    assert rows(components_df) == [
        (5, 4, 5),
        (6, 3, 5),
        (7, 2, 7),
        (8, 1, 8),
        (9, 1, 9),
    ]


def test_empty_input_returns_no_components(spark):
    assert rows(JaccardJoin(create_documents_df(spark, [])).components()) == []


def test_rejects_threshold_below_one_half():
    with pytest.raises(ValueError, match="threshold"):
        ShingleConfig(threshold=Fraction(1, 3))


def test_near_duplicate_groups_match_reference_sql(spark, sample_data):
    result_df = queries.near_duplicate_groups(spark, sample_data)
    assert_matches_sql(
        result_df,
        queries.NEAR_DUPLICATE_GROUPS_SQL,
        create_corpus_database(sample_data),
    )
