"""Weighted MinHash document fingerprints using consistent weighted sampling.

Based on Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching". Each text is a
bag of terms weighted by count. Two texts produce the same sample with probability equal to their
generalized Jaccard similarity: the sum of the minimum weights over the sum of the maximum weights.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    length,
    lit,
    regexp_extract_all,
    size,
    try_divide,
    zip_with,
)

from txwatch.functions.columns import evaluate_once
from txwatch.llm.arrays import splitmix64, runs
from txwatch.llm.frames import BLOCK_BYTES, apply_arrow_udf, text_of
from txwatch.llm.words import Words, count_hashes_per_text

# Each sample is stored as a 16-bit hash, so the collision probability is 1 in 65,536.
_SAMPLE_BITS = 16
_SAMPLE_DIGITS = _SAMPLE_BITS // 4
# Fixed-point scale used to compare logarithms as integers.
_RANK_SCALE = 2.0**36


def with_fingerprints(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    *,
    samples: int = 128,
    term_words: int = 1,
) -> DataFrame:
    """Add or replace columns with whole-text fingerprints. All rows are kept.

    A fingerprint has four hexadecimal digits per sample and depends only on the text and these
    arguments. It is all zeros if the text is null or has no words.

    Args:
        columns: maps each text column to its fingerprint column. Defaults to `text` ->
            `fingerprint`. Columns in the same call share the computation for common terms.
        samples: signature length. Similarity is estimated to within about 0.5 / sqrt(samples).
        term_words: shingle size in lowercased words. A shorter text is treated as a single term.
    """
    if samples < 1 or term_words < 1:
        raise ValueError("A fingerprint needs a sample, and a term needs a word")
    columns = columns or {"text": "fingerprint"}
    compute = partial(_fingerprint_columns, samples=samples, term_words=term_words)
    limit = BLOCK_BYTES * len(columns)
    fingerprints = apply_arrow_udf(
        compute, "array<string>", *map(text_of, columns), limit=limit
    )
    temp_column, *_ = names = list(columns.values())
    output_columns = {name: col(temp_column)[index] for index, name in enumerate(names)}
    return docs.withColumn(temp_column, evaluate_once(fingerprints)).withColumns(
        output_columns
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate text similarity as the fraction of matching samples in two fingerprints."""
    sample_pattern = lit(f".{{{_SAMPLE_DIGITS}}}")
    left_samples, right_samples = (
        regexp_extract_all(side, sample_pattern, 0) for side in (left, right)
    )
    match_count = size(
        array_remove(
            zip_with(left_samples, right_samples, lambda a, b: a.eqNullSafe(b)), False
        )
    )
    return try_divide(match_count * _SAMPLE_DIGITS, length(left))


def _fingerprint_columns(*columns: pa.Array, samples: int, term_words: int) -> pa.Array:
    texts = pa.concat_arrays(columns).dictionary_encode()
    words = Words(pc.utf8_lower(texts.dictionary))
    text_ids, _, term_hashes = words.windows(term_words, whole_if_shorter=True)
    signatures = _compute_minhash_signatures(
        *count_hashes_per_text(text_ids, term_hashes), len(texts.dictionary), samples
    )
    hex_signatures = np.array(
        [signature.tobytes().hex() for signature in signatures], object
    )
    row_signatures = hex_signatures[
        texts.indices.to_numpy().reshape(len(columns), -1).T
    ]
    return pa.array(row_signatures.tolist(), pa.list_(pa.string()))


def _compute_minhash_signatures(
    text_ids: np.ndarray,
    term_hashes: np.ndarray,
    weights: np.ndarray,
    n_texts: int,
    samples: int,
) -> np.ndarray:
    """Return the label of the weighted term with the minimum draw, for each text and sample."""
    # A draw depends only on the term and its weight, so compute it once per distinct pair.
    _, unique_indices, inverse = np.unique(
        term_hashes + splitmix64(weights), return_index=True, return_inverse=True
    )
    term_hashes = term_hashes[unique_indices]
    log_weights = np.log(weights[unique_indices])
    starts, _ = runs(text_ids)
    signatures = np.zeros((n_texts, samples), ">u2")
    for sample, seed in enumerate(splitmix64(np.arange(samples))):
        min_draws = np.minimum.reduceat(
            _draw_weighted_samples(term_hashes ^ seed, log_weights).take(inverse),
            starts,
        )
        signatures[text_ids[starts], sample] = min_draws & (1 << _SAMPLE_BITS) - 1
    return signatures


def _draw_weighted_samples(seeds: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """Return each weighted term's draw in the high bits and its sample label in the low bits."""
    step_bits = splitmix64(seeds)
    scale_bits = splitmix64(step_bits)
    phase_bits = splitmix64(scale_bits)
    step = _sample_gamma(step_bits)
    phase = (phase_bits >> 11).view(np.int64) * 2.0**-53
    level = np.floor(log_weights / step + phase)
    log_draw = np.log(_sample_gamma(scale_bits)) - step * (level - phase + 1)
    label = (phase_bits.view(np.int64) + level.astype(np.int64)) & (
        1 << _SAMPLE_BITS
    ) - 1
    return (log_draw * _RANK_SCALE).astype(np.int64) << _SAMPLE_BITS | label


def _sample_gamma(bits: np.ndarray) -> np.ndarray:
    """Sample Gamma(2, 1) as the sum of two exponential variates, one from each 32-bit half."""
    halves = bits.view(np.uint32) + 0.5
    return -np.log(halves[::2] * halves[1::2] * 2.0**-64)
