"""Encode text as token ids using a Hugging Face `tokenizers` file."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from txwatch.llm.arrays import offsets
from txwatch.llm.words import Words

IDS = pa.list_(pa.int32())

# Memory budget for the word encoding cache in each Python worker.
_MEMORY_BYTES = 64 << 20
_WORDS_PER_CALL = 512
_WORDS_AND_SPACES = " Two  words,\tit's\n\n12 \x0b\x0c\rÉté. "


def read_tokenizer(path: str) -> str:
    """Read a tokenizer file, resolving relative paths against `TOKENIZER_DIR` if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


class CachedWordEncoder:
    """Encodes pre-tokenized texts, keeping each word's token ids in a size-limited cache."""

    def __init__(self, encode_words: Callable[[list[bytes]], pa.Array]) -> None:
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], IDS)

    def encode(self, words: pa.Array, text_offsets: np.ndarray) -> pa.Array:
        """Return token ids per text, given a flat array of words and each text's offset into it."""
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            # Evict the newer half, since the earliest entries tend to be the most frequent words.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        dict_encoded = words.dictionary_encode()
        ids_by_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )

    def _ids_of(self, unique_words: pa.Array) -> pa.Array:
        # Build the hash table on the batch's words, not the larger cache, to keep it small.
        matches = pc.index_in(self._words, unique_words)
        cache_idx = np.full(len(unique_words), -1)
        cache_idx[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        new_ids = self._encode_words(unique_words.take(misses).to_pylist())
        self._words = pa.concat_arrays([self._words, unique_words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_idx)


class LibraryEncoder:
    """Encodes full texts with the `tokenizers` library, without adding special tokens.

    If the tokenizer discards whitespace, words are cached and only cache misses are tokenized.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = CachedWordEncoder(self._encode_words)
        per_word_ids = (
            self._encode_words(_WORDS_AND_SPACES.encode().split()).flatten().to_pylist()
        )
        self._drops_white_space = per_word_ids == self._encode_text(_WORDS_AND_SPACES)

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._drops_white_space:
            return pa.array(map(self._encode_text, texts.to_pylist()), IDS)
        words = Words(texts)
        return self._memory.encode(words.spellings(), words.first)

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        ids, counts = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = [word.decode() for word in words[start : start + _WORDS_PER_CALL]]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            np.add.at(counts, start + np.array(encoded.word_ids, np.int64), 1)
        return pa.ListArray.from_arrays(
            offsets(counts).astype(np.int32), pa.array(ids, pa.int32())
        )
