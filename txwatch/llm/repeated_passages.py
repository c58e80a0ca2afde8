"""Substring deduplication: remove passages that already appear in an earlier document.

Sliding-window fingerprints identify candidate passages and their positions in earlier documents.
The candidates are compiled into Aho-Corasick automata, sharded by the documents that may contain
them. Each document is then scanned against its shards to find exact word-level matches.
"""

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    regexp_extract_all,
    struct,
)

from txwatch.functions.columns import evaluate_once
from txwatch.llm.arrays import offsets, runs
from txwatch.llm.frames import (
    apply_arrow_udf,
    salted_lookup_join,
    deduplicate_by_id,
    settle,
    text_of,
)
from txwatch.llm.matching import Records, match_across_documents, make_records
from txwatch.llm.words import WORD, Words, estimate_word_count

# Windows per source span (`stretch`). A passage stays within one span, limiting automaton depth.
_STRETCH_WINDOWS = 256
# Limits each automaton to about 70 MB.
_SHARD_WORDS = 200_000
# Words are encoded as a few digits of this many bits, since automaton nodes keep children in lists.
_DIGIT_BITS = 5

_SPAN = pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())])
_OUTCOME = """struct<kept: string, n_words: long, n_removed: long,
    removed_spans: array<struct<first_word: long, n_words: long>>>"""


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of `window` words that also appears in a document with a smaller id.

    Returns the documents with their remaining text, plus `n_words` (before removal), `n_removed`
    and `removed_spans`, overwriting any columns with those names. Passages are matched against the
    original input, and repeats within a single document are kept. Whitespace after a removed span
    is removed with it. Texts with no removals, including nulls, are returned unchanged. Rows with
    a null id are dropped, and duplicate ids resolve to the maximum text.

    Only exact matches are removed. Given N windows, a fingerprint collision causes a repeated
    window to be missed with probability below N / 2^64.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    docs = deduplicate_by_id(docs, id_column, text_column)
    new_cols = ["n_words", "n_removed", "removed_spans"]
    nested = docs.drop(*new_cols).select(
        col(id_column).cast("long").alias("doc_id"), struct("*").alias("row")
    )
    raw_text = col("row")[text_column]
    texts = nested.select("doc_id", text_of(raw_text).alias("text"))
    # The collected list is bounded: a document has at most one passage per window.
    candidates = (
        find_candidate_passages(texts, window)
        .groupBy("doc_id")
        .agg(collect_list(struct("passage", "source_id")).alias("passages"))
    )
    result = apply_arrow_udf(
        _remove_passages_in_block,
        _OUTCOME,
        col("doc_id"),
        text_of(raw_text),
        col("passages"),
    )
    deduped = nested.join(candidates, "doc_id", "left").withColumn(
        "outcome", evaluate_once(result)
    )
    row = col("row").withField(f"`{text_column}`", coalesce("outcome.kept", raw_text))
    return deduped.withColumn("row", row).select(
        "row.*", *(f"outcome.{name}" for name in new_cols)
    )


def find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Find each candidate `passage` a `doc_id` may share with an earlier document, `source_id`."""
    matches = match_across_documents(
        texts,
        emit=partial(_emit_fingerprints, window=window),
        combine=_link_to_earliest,
        summarise=partial(_merge_adjacent_windows, window=window),
        schema="doc_id long, source_id long, stretch int, first_word int, n_words int",
        expected_records=estimate_word_count(texts),
    )
    spans = settle(_extract_source_spans(texts, matches, window))
    prefix_sql = "substring_index(wording, ' ', first_word + n_words)"
    return salted_lookup_join(
        matches, spans, ["source_id", "stretch"], by="doc_id"
    ).selectExpr(
        "doc_id",
        "source_id",
        f"substring_index({prefix_sql}, ' ', -n_words) AS passage",
    )


def _extract_source_spans(
    texts: DataFrame, matches: DataFrame, window: int
) -> DataFrame:
    """Extract the text (`wording`) of each (`source_id`, `stretch`) span that contains a match.

    This keeps the output per source close to its text size, however many matches reference it.
    """
    source_spans = matches.groupBy("source_id").agg(
        collect_set("stretch").alias("stretches")
    )
    words = F.slice(
        "words", col("stretch") * _STRETCH_WINDOWS + 1, _STRETCH_WINDOWS + window - 1
    )
    return (
        source_spans.join(texts.withColumnRenamed("doc_id", "source_id"), "source_id")
        .withColumn("words", evaluate_once(regexp_extract_all("text", lit(WORD), 0)))
        .withColumn("stretch", explode("stretches"))
        .select("source_id", "stretch", array_join(words, " ").alias("wording"))
    )


def _emit_fingerprints(block: pa.RecordBatch, window: int) -> Records:
    text_idx, pos, fingerprint = Words(block["text"]).windows(window)
    return make_records(fingerprint, block["doc_id"].to_numpy()[text_idx], pos)


def _link_to_earliest(windows: Records) -> tuple[Records, Records]:
    """Keep each fingerprint's windows in its earliest document and link later ones to the first."""
    fingerprint, doc_id, pos = windows
    starts, group = runs(fingerprint)
    source_id = np.minimum.reduceat(doc_id, starts)[group]
    is_later = doc_id != source_id
    source_pos = np.minimum.reduceat(
        np.where(is_later, np.iinfo(np.int64).max, pos), starts
    )
    later = np.flatnonzero(is_later)
    links = make_records(
        doc_id[later], source_id[later], pos[later], source_pos[group[later]]
    )
    return windows.compress(~is_later, axis=1), links


def _merge_adjacent_windows(links: Records, window: int) -> pa.RecordBatch:
    """Merge linked windows that are consecutive in both documents into passages."""
    links = links.take(np.lexsort((links[2], links[0])), axis=1)
    doc_id, source_id, pos, source_pos = links
    row_idx = np.arange(len(pos))
    span_idx, first_word = np.divmod(source_pos.astype(np.int32), _STRETCH_WINDOWS)
    starts, _ = runs(doc_id, source_id, span_idx, pos - row_idx, source_pos - row_idx)
    passages = pa.table(
        {
            "doc_id": doc_id[starts],
            "source_id": source_id[starts],
            "stretch": span_idx[starts],
            "first_word": first_word[starts],
            "n_words": (np.diff(starts, append=len(pos)) + window - 1).astype(np.int32),
        }
    )
    distinct = passages.group_by(passages.column_names, use_threads=False).aggregate([])
    return distinct.combine_chunks().to_batches()[0]


def _remove_passages_in_block(
    doc_ids: pa.Array, texts: pa.Array, suspected: pa.Array
) -> pa.Array:
    """Remove repeated passages from a block of documents. `kept` is null for unchanged texts."""
    words = Words(texts)
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
    for first, end in _find_repeated_spans(
        doc_ids.to_pylist(), words, suspected.flatten()
    ):
        coverage_deltas[first] += 1
        coverage_deltas[end] -= 1
    is_removed = np.cumsum(coverage_deltas[:-1]) > 0
    n_removed = np.diff(offsets(is_removed)[words.first])

    cleaned = [None] * len(texts)
    spans = [[] for _ in texts]
    for i in np.flatnonzero(n_removed):
        word_slice = slice(words.first[i], words.first[i + 1])
        edges = np.flatnonzero(
            np.diff(is_removed[word_slice], prepend=False, append=False)
        )
        spans[i] = [
            (first, end - first) for first, end in edges.reshape(-1, 2).tolist()
        ]
        start, end = words.text_starts[i], words.text_starts[i + 1] - 1
        bounds = [start, *np.append(words.starts[word_slice], end)[edges], end]
        cleaned[i] = b"".join(
            words.data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
        )
    return pa.StructArray.from_arrays(
        [
            pa.array(cleaned, pa.string()),
            words.counts,
            n_removed,
            pa.array(spans, pa.list_(_SPAN)),
        ],
        ["kept", "n_words", "n_removed", "removed_spans"],
    )


def _find_repeated_spans(
    doc_ids: list[int], words: Words, quoted: pa.Array
) -> Iterator[tuple[int, int]]:
    """Yield the half-open word range of each passage repeated from an earlier document."""
    passages = (
        pa.Table.from_struct_array(quoted)
        .group_by("passage", use_threads=False)
        .aggregate([("source_id", "min")])
    )
    if not passages.num_rows:
        return
    passage_words = Words(passages["passage"].combine_chunks())
    source_ids = passages["source_id_min"].to_pylist()
    lengths = passage_words.counts.tolist()
    vocabulary = passage_words.spellings().unique()
    n_digits = -(-len(vocabulary).bit_length() // _DIGIT_BITS)
    patterns, haystacks = (
        _encode_words_as_digits(w, vocabulary, n_digits) for w in (passage_words, words)
    )

    shard_starts, _ = runs(passage_words.first[:-1] // _SHARD_WORDS)
    for shard in np.split(np.arange(len(patterns)), shard_starts[1:]):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_idx in shard.tolist():
            automaton.add_word(patterns[passage_idx], passage_idx)
        automaton.make_automaton()
        for doc_id, offset, haystack in zip(
            doc_ids, words.first.tolist(), haystacks, strict=False
        ):
            for last_digit_idx, passage_idx in automaton.iter(haystack):
                if source_ids[passage_idx] < doc_id:
                    end = offset + (last_digit_idx + 1) // n_digits
                    yield end - lengths[passage_idx], end


def _encode_words_as_digits(
    words: Words, vocabulary: pa.Array, n_digits: int
) -> list[str]:
    """Encode each text as fixed-width word ids. Out-of-vocabulary words share a single id."""
    word_ids = (
        pc.index_in(words.spellings(), vocabulary).fill_null(len(vocabulary)).to_numpy()
    )
    base = 1 << _DIGIT_BITS
    encoded = np.empty((len(word_ids), n_digits), np.uint8)
    for digit in range(n_digits):
        encoded[:, digit] = (word_ids >> digit * _DIGIT_BITS) % base + base
    # A word's first digit uses a separate character range, so matches start on word boundaries.
    encoded[:, 0] += base
    joined = encoded.tobytes().decode("ascii")
    bounds = (words.first * n_digits).tolist()
    return [joined[start:end] for start, end in zip(bounds, bounds[1:], strict=False)]
