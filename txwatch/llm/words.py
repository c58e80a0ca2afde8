"""Vectorised word splitting and hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from txwatch.llm.arrays import enumerate_groups, splitmix64, offsets

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_BYTES_PER_WORD = 6
# Words up to this length use vectorised hashing, eight bytes at a time.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# The base of the rolling hash. It is odd, so it has an inverse modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15


def estimate_word_count(df: DataFrame) -> int:
    """Estimate the word count of the `text` column for partition sizing. Triggers a full scan."""
    return (df.agg(F.sum(octet_length("text"))).first()[0] or 0) // _BYTES_PER_WORD


class Words:
    """The words in a batch of non-null texts, indexed consecutively across the batch.

    Attributes:
        data: the concatenated UTF-8 texts, each surrounded by spaces.
        text_starts: byte offset of each text in `data`, followed by an end offset.
        starts, ends: start and end byte offsets of each word in `data`.
        first: index of each text's first word, followed by the total word count.
        counts: number of words in each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.data = b" ".join([b"", *encoded, b" " * 8])
        self.text_starts = 1 + offsets(np.array([len(text) + 1 for text in encoded]))
        codes = np.frombuffer(self.data, np.uint8)
        is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
        self._edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def text(self, index: int) -> bytes:
        return self.data[self.text_starts[index] : self.text_starts[index + 1] - 1]

    def spellings(self) -> pa.Array:
        """Return the UTF-8 bytes of each word."""
        boundaries = np.append(self._edges, len(self.data))
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)],
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = splitmix64(
            splitmix64(lengths)
            ^ uint64_view[self.starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[remaining.clip(max=8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def windows(
        self, size: int, *, whole_if_shorter: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word position and hash of each n-gram of `size` words in a text.

        With `whole_if_shorter`, a non-empty text with fewer than `size` words yields one window.
        """
        sizes = (
            self.counts.clip(1, size)
            if whole_if_shorter
            else np.full_like(self.counts, size)
        )
        text_idx, position = enumerate_groups((self.counts - sizes + 1).clip(min=0))
        hashes = self.hashes()
        powers, inverses = (
            np.cumprod(np.full(len(hashes), base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
        start = self.first[text_idx] + position
        return (
            text_idx,
            position,
            splitmix64((sums[start + sizes[text_idx]] - sums[start]) * inverses[start]),
        )


def count_hashes_per_text(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return distinct (text index, hash) pairs with counts. `text_idx` must be sorted ascending."""
    boundaries = np.flatnonzero(np.diff(text_idx)) + 1
    hashes = np.concatenate([np.sort(group) for group in np.split(hashes, boundaries)])
    is_run_start = np.ones(len(text_idx), bool)
    is_run_start[1:] = hashes[1:] != hashes[:-1]
    is_run_start[boundaries] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        text_idx[run_starts],
        hashes[run_starts],
        np.diff(run_starts, append=len(text_idx)),
    )
