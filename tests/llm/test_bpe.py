import hashlib
import json
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import create_dataframe
from tests.comparison import sort_rows, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, read_column_by_key, create_documents_df
from txwatch.llm import bpe, queries
from txwatch.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from txwatch.llm.tokens import read_tokenizer

EDGE_CASE_FRAGMENTS = st.lists(
    st.sampled_from([*"a's ltd1.-=\n\t\u00a0\x85\x1cé漢", "<|endoftext|>", "ing"])
)


@cache
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))


@cache
def vocabulary() -> bpe.BpeTokenizer:
    return bpe.BpeTokenizer(read_tokenizer(BYTE_TOKENIZER))


def library_ids(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(st.text() | EDGE_CASE_FRAGMENTS.map("".join))
def test_encode_matches_reference_tokenizer(text):
    assert vocabulary().encode(pa.array([text])).to_pylist() == [library_ids(text)]


def test_unicode_pretokenization_matches_reference_tokenizer():
    characters = [chr(code) for code in range(0x33000) if not 0xD800 <= code < 0xE000]
    texts = [
        "'s".join(characters[start : start + 16])
        for start in range(0, len(characters), 16)
    ]
    assert vocabulary().encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300)))
def test_decode_matches_reference_tokenizer(ids):
    decoded = vocabulary().decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library().decode(ids, skip_special_tokens=False)]


def test_encode_does_not_emit_tokens_unreachable_by_merges():
    config = json.loads(read_tokenizer(BYTE_TOKENIZER)) | {"added_tokens": []}
    tokens = ["a", "b", "c", "bc", "ab", "abc"]
    merges = [["b", "c"], ["a", "b"], ["ab", "c"]]
    config["model"] |= {"vocab": {t: i for i, t in enumerate(tokens)}, "merges": merges}
    encoded = bpe.BpeTokenizer(json.dumps(config)).encode(pa.array(["abc", "abab"]))
    assert encoded.to_pylist() == [[0, 3], [4, 4]]


def test_round_trip_handles_edge_cases_and_duplicate_rows(spark):
    docs = create_documents_df(spark, EDGE_CASE_TEXTS).selectExpr("*", "'taken' AS ids")
    result_df = bpe.decode(bpe.encode(docs.union(docs), BYTE_TOKENIZER), BYTE_TOKENIZER)
    expected = [
        (i, text or "", library_ids(text)) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert rows(result_df) == sort_rows(expected * 2)
    assert rows(bpe.round_trip(docs, BYTE_TOKENIZER)) == sort_rows(expected)
    assert rows(bpe.encode(docs.limit(0), BYTE_TOKENIZER)) == []


def test_decode_skips_null_and_unknown_ids(spark):
    df = create_dataframe(
        spark, [([64, None, -1, 10**6, 65],), (None,)], "ids array<int>"
    )
    assert rows(bpe.decode(df, BYTE_TOKENIZER), "text") == [("",), ("ab",)]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(create_documents_df(spark, []), WORD_TOKENIZER)


def test_round_trip_job_matches_reference_tokenizer(spark, sample_data):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids := library_ids(text)),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in read_column_by_key(
            sample_data, "documents", "doc_id", "text"
        ).items()
    ]
    assert rows(queries.token_round_trip(spark, sample_data)) == sort_rows(expected)
