"""Byte-pair encoding (BPE) by dynamic programming over prefixes, and decoding.

A token sequence is a valid BPE encoding if and only if every adjacent pair re-encodes to itself.
Each prefix of a word therefore has a unique last token: of the tokens ending there, found with an
Aho-Corasick automaton, it is the one compatible with the preceding token.

Reads byte-level BPE files from the `tokenizers` library and produces the same ids and texts.
"""

import json
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from txwatch.llm.arrays import offsets
from txwatch.llm.frames import apply_arrow_udf, cache_per_worker, text_of
from txwatch.llm.tokens import IDS, CachedWordEncoder, read_tokenizer

# Byte-level pre-tokenization: splits text into words that are encoded independently.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Regex engines disagree on whether recently added Unicode characters are letters.
_UNASSIGNED_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\pC]"
# Bytes that map to themselves in a tokenizer file. The rest are mapped in order from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    ids_column: str = "ids",
) -> DataFrame:
    """Add or replace `ids_column` with each text's token ids. Null text gives an empty array.

    Special tokens in the text are recognized, but none are inserted. All rows are kept.
    """
    get_tokenizer = cache_per_worker(
        docs.sparkSession, BpeTokenizer, _load_validated_tokenizer(tokenizer_path)
    )
    ids = apply_arrow_udf(
        lambda texts: get_tokenizer().encode(texts), "array<int>", text_of(text_column)
    )
    return docs.withColumn(ids_column, ids)


def decode(
    df: DataFrame,
    tokenizer_path: str,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Add or replace `text_column` with the text decoded from each row's token ids.

    Special tokens are included. Null and unknown ids are skipped, a null array gives an empty
    string, and invalid UTF-8 is replaced with U+FFFD.
    """
    get_tokenizer = cache_per_worker(
        df.sparkSession, BpeTokenizer, _load_validated_tokenizer(tokenizer_path)
    )
    texts = apply_arrow_udf(
        lambda ids: get_tokenizer().decode(ids), "string", col(ids_column)
    )
    return df.withColumn(text_column, texts)


def round_trip(
    docs: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    ids_column: str = "ids",
) -> DataFrame:
    """Apply `encode` then `decode`, replacing the text, in one Python worker per task, not two."""
    get_tokenizer = cache_per_worker(
        docs.sparkSession, BpeTokenizer, _load_validated_tokenizer(tokenizer_path)
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_tokenizer().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, get_tokenizer().decode(ids)], ["ids", "text"]
        )

    result = apply_arrow_udf(
        encode_and_decode, "struct<ids: array<int>, text: string>", text_of(text_column)
    )
    output_columns = {
        text_column: col(ids_column)["text"],
        ids_column: col(ids_column)["ids"],
    }
    return docs.withColumn(ids_column, result).withColumns(output_columns)


def _load_validated_tokenizer(tokenizer_path: str) -> str:
    tokenizer_json = read_tokenizer(tokenizer_path)
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ["dropout", "continuing_subword_prefix", "end_of_word_suffix"]),
        model.get("ignore_merges"),
        *(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        ),
    )
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


class BpeTokenizer:
    """A byte-level BPE tokenizer that encodes and decodes batches of texts."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        vocab = config["model"]["vocab"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        unicode_to_byte = {
            0x100 + index: byte for index, byte in enumerate(unprintable)
        }
        token_bytes = [b""] * (max([*vocab.values(), *self._special.values()]) + 2)
        for token, token_id in vocab.items():
            token_bytes[token_id] = token.translate(unicode_to_byte).encode(
                "latin-1", "ignore"
            )
        for token, token_id in self._special.items():
            token_bytes[token_id] = token.encode()
        self._spellings = pa.array(token_bytes, pa.binary())

        self._made_by = {
            token_id: (-1, token_id, token_id)
            for t, token_id in vocab.items()
            if len(t) == 1
        }
        self._rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            # Skip unreachable merges, which are always preempted by earlier ones.
            if all(part in self._made_by for part in pair) and self._compatible(*pair):
                self._made_by[vocab[left + right]] = (rank, *pair)
                self._rank[pair] = rank

        self._suffixes = ahocorasick.Automaton()
        for token_id in self._made_by:
            token_text = token_bytes[token_id].decode("latin-1")
            self._suffixes.add_word(token_text, (token_id, len(token_text)))
        self._suffixes.make_automaton()
        longest_first = sorted(self._special, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._words = regex.compile(_PRETOKENIZE_PATTERN)
        self._memory = CachedWordEncoder(
            lambda words: pa.array(map(self._encode_word, words), IDS)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        has_unassigned_chars = pc.match_substring_regex(
            texts, _UNASSIGNED_CHAR_PATTERN
        ).to_pylist()
        words = [
            pa.array(words, pa.large_binary())
            for words in map(self._split, texts.to_pylist(), has_unassigned_chars)
        ]
        return self._memory.encode(
            pa.concat_arrays(words), offsets(list(map(len, words)))
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        empty_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(empty_id).to_numpy()
        token_bytes = self._spellings.take(
            np.where(flat_ids < 0, empty_id, flat_ids.clip(max=empty_id))
        )
        starts = offsets(ids.value_lengths().fill_null(0).to_numpy()).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(starts, token_bytes), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _split(self, text: str, has_unassigned_chars: bool) -> list[str]:
        words = []
        for part in self._specials.split(text):
            if part in self._special:
                words.append(part)
            elif has_unassigned_chars:
                spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(part)
                words += [part[start:end] for _, (start, end) in spans]
            else:
                words += self._words.findall(part)
        return words

    def _encode_word(self, word: bytes) -> list[int]:
        if (special_id := self._special.get(word.decode())) is not None:
            return [special_id]
        last_token = [-1] * (len(word) + 1)
        backpointers = [0] * (len(word) + 1)
        for last_byte, (token, length) in self._suffixes.iter(word.decode("latin-1")):
            end = last_byte + 1
            if last_token[end] < 0:
                start = end - length
                if not start or self._compatible(last_token[start], token):
                    last_token[end], backpointers[end] = token, start
        ids, end = [], len(word)
        while end:
            ids.append(last_token[end])
            end = backpointers[end]
        return ids[::-1]

    def _compatible(self, left: int, right: int) -> bool:
        """Check that encoding the two tokens' concatenated bytes yields the same two tokens.

        Undoes the merges adjacent to the boundary, latest first. At each step, the pair spanning
        the boundary must not have a merge that ranks before the one just undone.
        """
        merge_ranks = self._rank
        token_merges = self._made_by
        rank_limit = inf
        left_rank, _, left_part = token_merges[left]
        right_rank, right_part, _ = token_merges[right]
        while merge_ranks.get((left, right), inf) >= rank_limit:
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_part
                left_rank, _, left_part = token_merges[left]
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                rank_limit, right = right_rank + 1, right_part
                right_rank, right_part, _ = token_merges[right]
            else:
                return True
        return False
