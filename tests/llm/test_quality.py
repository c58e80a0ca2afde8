import pytest

from tests.builders import create_dataframe
from tests.comparison import collect_records, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    create_documents_df,
    words_of,
)
from txwatch.llm import queries
from txwatch.llm.quality import classify, with_site_priors
from txwatch.llm.url_filter import extract_host, extract_section

SCORED_SCHEMA = (
    "doc_id long, host string, path string, has_words boolean, log_odds double"
)
LABELS_SCHEMA = "doc_id long, quality int"


def score_sites(
    spark, site_counts: dict[tuple[str, str], tuple[int, int]]
) -> dict[tuple, dict]:
    """Score one neutral document per site, given each site's (good, bad) document counts."""
    scored_rows = [
        (*site, True, log_odds)
        for site, (good_count, bad_count) in site_counts.items()
        for log_odds in [0.0] + [9.0] * good_count + [-9.0] * bad_count
    ]
    scored_df = create_dataframe(
        spark, [(doc_id, *row) for doc_id, row in enumerate(scored_rows)], SCORED_SCHEMA
    )
    neutral_rows = collect_records(
        with_site_priors(scored_df, base_rate=0.5).filter("log_odds = 0")
    )
    return {(row["host"], row["path"]): row for row in neutral_rows}


def test_classifies_held_out_documents_accurately(spark, sample_data):
    docs_df, labels_df = (
        queries.table(spark, sample_data, name) for name in ("documents", "labels")
    )
    training_df = labels_df.filter("doc_id % 2 = 0")
    classified_df = classify(
        docs_df, training_df, host="source", path="lang", max_training_rows=180
    )
    predictions = dict(rows(classified_df, "doc_id", "keep"))
    true_labels = read_column_by_key(sample_data, "labels", "doc_id", "quality")
    is_correct = [
        predictions[doc_id] == bool(quality)
        for doc_id, quality in true_labels.items()
        if doc_id % 2
    ]
    assert len(predictions) == docs_df.count()
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_site_prior_determines_neutral_score_with_shrinkage_for_sparse_sites(
    spark, as_if_large
):
    site_counts = {
        ("good", "a"): (95, 5),
        ("good", "b"): (90, 10),
        ("good", "spam"): (5, 45),
        ("good", "new"): (0, 0),
        ("bad", "a"): (5, 95),
        ("sparse", "a"): (0, 1),
        ("unseen", "a"): (0, 0),
    }
    quality = {
        site: row["quality"] for site, row in score_sites(spark, site_counts).items()
    }
    assert quality["good", "a"] > 0.9 and quality["bad", "a"] < 0.1
    assert quality["good", "spam"] < 0.2 < 0.7 < quality["good", "new"] < 0.8
    assert quality["bad", "a"] < quality["sparse", "a"] < quality["unseen", "a"]
    assert quality["unseen", "a"] == pytest.approx(195 / 351, abs=0.01)


def test_sites_within_sampling_noise_get_corpus_rate(spark):
    site_counts = {
        (f"host{i}", path): (30 + i % 2, 10) for i in range(6) for path in "ab"
    }
    rates = [row["path_rate"] for row in score_sites(spark, site_counts).values()]
    assert max(rates) - min(rates) < 1e-6


@pytest.mark.parametrize(
    "labels", [[], [(3, 1), (3, 1), (3, None), (None, 0), (4, 7), (0, 0)]]
)
def test_rejects_only_blank_texts_without_negative_examples(spark, labels):
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "string(NULL) AS site", "0 AS quality"
    )
    classified_df = classify(
        docs_df.union(docs_df),
        create_dataframe(spark, labels, LABELS_SCHEMA),
        host="site",
        path="site",
    )
    assert rows(classified_df, "doc_id", "keep") == list(
        enumerate(bool(words_of(t)) for t in EDGE_CASE_TEXTS)
    )


def test_accepts_host_and_path_extracted_from_urls(spark):
    pages = [
        (1, "a", "https://A.test/blog/2025/x?y"),
        (2, "b", "https://a.test/x"),
        (3, "c", None),
    ]
    docs_df = create_dataframe(spark, pages, "doc_id long, text string, url string")
    empty_labels_df = create_dataframe(spark, [], LABELS_SCHEMA)
    classified_df = classify(
        docs_df, empty_labels_df, host=extract_host("url"), path=extract_section("url")
    )
    assert rows(classified_df, "host", "path") == [
        ("", ""),
        ("a.test", ""),
        ("a.test", "/blog/"),
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    labels_df = create_dataframe(spark, [(1, 1)], LABELS_SCHEMA)
    assert rows(classify(docs_df, labels_df, host="text", path="text")) == []
