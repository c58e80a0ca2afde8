import zlib
from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import create_dataframe
from tests.comparison import sort_rows, collect_records, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    create_documents_df,
    generate_text,
)
from txwatch.llm import queries, tokens
from txwatch.llm.packing import pack, assemble_sequences, tokenize_and_chunk
from txwatch.llm.packing_plan import plan_sequences
from txwatch.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from txwatch.llm.tokens import LibraryEncoder, read_tokenizer

CHUNKS_SCHEMA = "doc_id long, piece int, length long"


@cache
def encoders(name: str) -> tuple[LibraryEncoder, Tokenizer]:
    return LibraryEncoder(read_tokenizer(name)), Tokenizer.from_str(
        read_tokenizer(name)
    )


def expected_chunks(texts: dict, capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in texts.items():
        ids = [
            *encoders(WORD_TOKENIZER)[1]
            .encode(text or "", add_special_tokens=False)
            .ids,
            1,
        ]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk_tokens = np.array(ids[start : start + capacity], "<u4")
            chunks.append(
                (doc_id, chunk_index, start, len(chunk_tokens), chunk_tokens.tobytes())
            )
    return chunks


def count_gapless_sequences(packed_chunks: list[dict], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None)
@given(
    st.sampled_from([WORD_TOKENIZER, BYTE_TOKENIZER]), st.lists(st.text(), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(name, parts):
    encoder, reference = encoders(name)
    texts = [" ".join(parts), *parts]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 2000)
    encoder, reference = encoders(WORD_TOKENIZER)
    for seed in range(30):
        text = generate_text(Random(seed), 100, vocabulary=300)
        assert encoder.encode(pa.array([text]))[0].as_py() == reference.encode(text).ids


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 20) | st.integers(1, 10**11)),
    st.integers(2, 61),
    st.integers(1, 20),
)
def test_plan_assigns_each_chunk_once_and_has_bounded_size(counts, large_from, groups):
    histogram = np.array([counts.get(length, 0) for length in range(61)])
    plan = plan_sequences(histogram, large_from, groups)
    assigned_counts = Counter()
    for run in plan:
        assert run.count > 0 and 0 <= run.free == 60 - sum(
            a * b for a, b in run.contents
        )
        for length, copies in run.contents:
            assigned_counts[length] += copies * run.count
    assert assigned_counts == counts and len(plan) <= 5 * 60


def test_configuration_packing_outperforms_best_fit_on_adversarial_input():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 600, 600, 600, 1200
    assert (
        sum(run.count for run in plan_sequences(histogram, large_from=100, groups=5))
        == 1100
    )
    assert (
        sum(run.count for run in plan_sequences(histogram, large_from=20, groups=5))
        == 900
    )


def test_edge_case_texts_split_only_over_capacity_and_round_trip_through_sequences(
    spark,
):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "a " * 63, "a " * 64]))
    chunks_df = tokenize_and_chunk(
        create_documents_df(spark, texts), WORD_TOKENIZER, capacity=64, end_id=1
    )
    assert rows(chunks_df) == sort_rows(expected_chunks(texts, 64))
    packed_df = pack(chunks_df, 64)
    ids = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert len(ids) == count_gapless_sequences(collect_records(packed_df), 64)
    assert all(
        ids[c["sequence_id"]].startswith(c["ids"], 4 * c["offset"])
        for c in collect_records(packed_df)
    )


def test_pack_handles_ties_null_ids_and_column_conflicts(spark, as_if_large):
    input_rows = [(None, 0, 3)] * 20 + [(1, 0, 7)] * 20
    chunks_df = create_dataframe(spark, input_rows, CHUNKS_SCHEMA).selectExpr(
        "*", "5 rank", "5 salt", "5 AS offset"
    )
    packed_chunks = collect_records(pack(chunks_df, 10))
    assert count_gapless_sequences(packed_chunks, 10) == 20
    assert [(chunk["rank"], chunk["salt"]) for chunk in packed_chunks] == [(5, 5)] * 40


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length"):
        pack(create_dataframe(spark, [(1, 0, length)], CHUNKS_SCHEMA), 10)


def test_empty_input_returns_no_sequences(spark):
    assert (
        rows(pack(queries.chunk_documents(create_documents_df(spark, [])), 4096)) == []
    )


def test_packing_layout_uses_minimum_number_of_sequences(spark, sample_data):
    expected = expected_chunks(
        read_column_by_key(sample_data, "documents", "doc_id", "text"), 4096
    )
    layout_df = queries.packing_layout(spark, sample_data)
    checksummed = [(*chunk, zlib.crc32(ids)) for *chunk, ids in expected]
    assert rows(
        layout_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(checksummed)
    min_sequences = -(-sum(chunk[3] for chunk in expected) // 4096)
    assert count_gapless_sequences(collect_records(layout_df), 4096) == min_sequences
