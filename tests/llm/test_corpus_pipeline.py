import random

import pytest

import corpus_pipeline
from tests.builders import create_dataframe
from tests.comparison import collect_records, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    create_documents_df,
    words_of,
)
from txwatch.llm.frames import settle

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_remove_low_quality_and_duplicate_text_and_preserve_clean_docs(
    spark, small_data
):
    input_rows = rows(spark.read.parquet(f"{small_data}/documents.parquet"))
    quality_labels = read_column_by_key(small_data, "labels", "doc_id", "quality")
    quality_words = [
        word
        for row in input_rows
        if quality_labels.get(row[0])
        for word in row[1].split(" ")
    ]
    rng = random.Random(1)
    # Synthetic data: new texts sampled from high-quality documents, plus full and partial copies.
    clean, other, unique = (" ".join(rng.sample(quality_words, 300)) for _ in range(3))
    passage = " ".join(clean.split(" ")[100:160])
    injected_texts = {
        9001: clean,
        9002: other,
        9003: clean,
        9004: f"{clean} indeed",
        9005: f"{passage} {unique}",
        9006: "BUY!! NOW!! " * 100,
        9007: passage,
    }
    input_rows += [
        (doc_id, text, "en", "src0", len(text))
        for doc_id, text in injected_texts.items()
    ]
    docs, ids_by_stage = create_dataframe(spark, input_rows, DOCUMENTS_SCHEMA), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = settle(stage(spark, docs, small_data))
        assert docs.dtypes == create_dataframe(spark, [], DOCUMENTS_SCHEMA).dtypes
        ids_by_stage.append(
            [row[0] for row in rows(docs.filter("doc_id > 9000"), "doc_id")]
        )
    assert ids_by_stage == [
        [9001, 9002, 9003, 9004, 9005, 9007],
        [9001, 9002, 9005, 9007],
        [9001, 9002, 9005],
    ]
    actual = rows(docs.filter("doc_id > 9000"), "doc_id", "text", "n_chars")
    assert actual == [
        (9001, clean, len(clean)),
        (9002, other, len(other)),
        (9005, unique, len(unique)),
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_column_conflicts_and_empty_input(
    spark, small_data, name, stage
):
    conflicting_cols = [
        "keep",
        "component_id",
        "n_removed",
        "others",
        "length",
        "`a.b`",
    ]
    null_exprs = [
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
    ]
    docs = create_documents_df(
        spark, dict(enumerate(EDGE_CASE_TEXTS)) | {None: "no id"}
    )
    docs = docs.selectExpr(
        "*", *null_exprs, *(f"7 AS {column}" for column in conflicting_cols)
    )
    result = collect_records(stage(spark, docs.union(docs), small_data))
    ids = [row["doc_id"] for row in result if row.get("piece", 0) == 0]
    if name == "quality_classifier":
        assert len(set(ids)) == len(ids) and all(
            words_of(EDGE_CASE_TEXTS[doc_id]) for doc_id in ids
        )
    else:
        assert ids == list(range(len(EDGE_CASE_TEXTS)))
    if name != "best_fit_packing":
        assert all(row in collect_records(docs) for row in result)
    assert rows(stage(spark, docs.limit(0), small_data)) == []


def test_run_returns_packed_chunks_of_retained_documents(spark, small_data):
    chunks = collect_records(corpus_pipeline.run(spark, small_data))
    quality_labels = read_column_by_key(small_data, "labels", "doc_id", "quality")
    assert chunks and all(quality_labels.get(chunk["doc_id"], 1) for chunk in chunks)
    assert all(
        len(c["ids"]) == 4 * c["length"] <= 4 * (4096 - c["offset"]) for c in chunks
    )
