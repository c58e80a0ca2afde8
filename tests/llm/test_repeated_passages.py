import random

import pytest

from tests.builders import create_dataframe
from tests.comparison import assert_matches_sql, collect_records, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_database,
    create_documents_df,
    apply_random_edits,
    generate_text,
    words_of,
)
from txwatch.llm import queries, repeated_passages
from txwatch.llm.repeated_passages import remove_repeated_passages


def brute_force_dedup(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen_ngrams, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        duplicate_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for j in range(window)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
        seen_ngrams.update(ngrams)
    return deduplicated


def generate_overlapping_corpus(seed: int) -> dict[int, str | None]:
    rng = random.Random(seed)
    long_text = generate_text(rng, 1500)
    passage = generate_text(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        apply_random_edits(rng, long_text, 20),
    ]
    texts += [
        f"{generate_text(rng, 9)} {passage}\n{generate_text(rng, 9)}" for _ in range(60)
    ]
    texts += [apply_random_edits(rng, passage, 3) for _ in range(20)]
    texts += [generate_text(rng, rng.randrange(200), vocabulary=2) for _ in range(40)]
    return dict(
        zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts, strict=True)
    )


@pytest.mark.parametrize("window", [1, 4, 13])
def test_matches_brute_force(spark, as_if_huge, monkeypatch, window):
    monkeypatch.setattr(repeated_passages, "_SHARD_WORDS", 500)
    texts = generate_overlapping_corpus(window)
    expected = brute_force_dedup(texts, window)
    records = collect_records(
        remove_repeated_passages(
            create_documents_df(spark, texts).repartition(5), window
        )
    )
    assert {row["doc_id"]: words_of(row["text"]) for row in records} == expected
    for row in records:
        assert row["n_words"] == len(words_of(texts[row["doc_id"]]))
        assert row["n_removed"] == row["n_words"] - len(expected[row["doc_id"]])
        assert row["n_removed"] == sum(span["n_words"] for span in row["removed_spans"])
        assert row["n_removed"] or row["text"] == texts[row["doc_id"]]


def test_deduplicates_overlapping_excerpts_across_chunk_boundaries(spark, as_if_large):
    source_words = generate_text(random.Random(2), 600).split()
    excerpts = (
        source_words[start:end]
        for start in range(235, 275)
        for end in (*range(262, 290), 600)
    )
    texts = dict(enumerate(["\n\t".join(source_words), *map(" ".join, excerpts)]))
    records = collect_records(
        remove_repeated_passages(create_documents_df(spark, texts))
    )
    assert {r["doc_id"]: words_of(r["text"]) for r in records} == brute_force_dedup(
        texts, 13
    )


def test_removes_very_long_duplicate_passage_and_keeps_surrounding_words(spark):
    text = generate_text(random.Random(3), 400_000)
    result_df = remove_repeated_passages(
        create_documents_df(spark, [text, f"before {text} after"])
    )
    assert rows(result_df, "n_removed", "text") == [
        (0, text),
        (400_000, "before after"),
    ]


def test_preserves_remaining_whitespace_and_intra_document_repeats(spark):
    texts = ["a b c a b c", " x\n\na  b\tc y\n", "A b c", "a b", "z a b c"]
    result_df = remove_repeated_passages(create_documents_df(spark, texts), window=3)
    assert rows(result_df, "doc_id", "text", "removed_spans") == [
        (0, "a b c a b c", []),
        (1, " x\n\ny\n", [{"first_word": 1, "n_words": 3}]),
        (2, "A b c", []),
        (3, "a b", []),
        (4, "z ", [{"first_word": 1, "n_words": 3}]),
    ]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    input_rows = [
        (1, "a b", "x", 7, 7),
        (1, "a b", "x", 7, 7),
        (2, "a b c", None, 8, 8),
    ]
    schema = "id int, body string, passages string, row int, n_removed int"
    docs_df = create_dataframe(spark, [*input_rows, (None, "a b", "z", 9, 9)], schema)
    result_df = remove_repeated_passages(
        docs_df, window=2, id_column="id", text_column="body"
    )
    assert rows(result_df, "id", "body", "passages", "row", "n_removed") == [
        (1, "a b", "x", 7, 0),
        (2, "c", None, 8, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_passages(create_documents_df(spark, []))) == []


def test_job_matches_reference_sql(spark, sample_data):
    result_df = queries.deduplicated_passages(spark, sample_data)
    assert_matches_sql(
        result_df,
        queries.DEDUPLICATED_PASSAGES_SQL,
        create_corpus_database(sample_data),
    )
