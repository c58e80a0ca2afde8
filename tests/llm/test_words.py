import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import create_dataframe
from tests.comparison import rows
from tests.llm.corpora import words_of
from txwatch.llm.frames import split_into_blocks, deduplicate_by_id
from txwatch.llm.words import Words

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "é", "\x00", " ", "\n", "\x0b", "\u00a0", "abcdefgh", "x" * 31]
)
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=6
)


@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words(pa.array(texts))
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.spellings().to_pylist() == [
        w.encode() for text in texts for w in words_of(text)
    ]


@given(TEXTS, st.integers(1, 4))
def test_window_hashes_are_equal_iff_words_are_equal(texts, window_size):
    text_indices, positions, hashes = Words(pa.array(texts)).windows(
        window_size, whole_if_shorter=True
    )
    ngrams = [
        tuple(words_of(texts[t])[p : p + window_size])
        for t, p in zip(text_indices, positions, strict=True)
    ]
    assert len(ngrams) == sum(
        max(len(w) - window_size + 1, bool(w)) for w in map(words_of, texts)
    )
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_split_preserves_rows_and_only_single_row_blocks_exceed_limit():
    batch = pa.record_batch({"text": ["x" * 10] * 50 + ["y" * 1000] + [""] * 9})
    blocks = list(split_into_blocks([batch], limit=100))
    assert pa.Table.from_batches(blocks) == pa.Table.from_batches([batch])
    assert all(block.nbytes <= 100 or block.num_rows == 1 for block in blocks)


def test_deduplicate_by_id_keeps_row_with_max_content(spark):
    input_rows = [(1, "a", 1), (1, "b", 2), (1, None, 3), (2, None, 4), (None, "c", 5)]
    df = create_dataframe(spark, input_rows, "count long, id string, chosen int")
    assert rows(deduplicate_by_id(df, "count", "id")) == [(1, "b", 2), (2, None, 4)]
