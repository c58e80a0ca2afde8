"""Candidate generation for a Jaccard join by partitioning the shingle universe.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins". Sets of similar size form a band, whose shingles are hashed into the same segments. Two
similar sets differ in at most H shingles. The larger set allocates H + 1 probe units across its
segments, at most two each, so by the pigeonhole principle some segment has fewer differences than
units. The first unit probes the segment's exact subset and the second its 1-deletion neighborhood.
Units are allocated to the segments with the shortest inverted lists.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.llm.arrays import enumerate_groups, splitmix64, offsets, runs
from txwatch.llm.matching import (
    Records,
    compute_key_mask,
    match_across_documents,
    make_records,
)
from txwatch.llm.words import Words, count_hashes_per_text, estimate_word_count

# Signature flags: subset with one shingle deleted; indexed; used as a probe; from a segment that
# can take two units; placeholder for all the records of a hot signature.
_DELETION = 1
_INDEXED = 2
_PROBES = 4
_TAKES_TWO = 8
_CROWD = 16
# A signature with more records than this in one task is a hot key and is never accumulated there.
_CROWD_SIZE = 64
# Extra segments, so that even a tiny set nearly always fills enough of them to allocate its units.
_SPARE_SEGMENTS = 16
# Each of two bands emits one deletion per shingle and one subset per two or three shingles.
_SIGNATURES_PER_SHINGLE = 3


@dataclass(frozen=True)
class ShingleConfig:
    """Shingle size in `words` and inclusive Jaccard `threshold`. Text is ASCII-lowercased."""

    words: int = 5
    threshold: Fraction = Fraction(3, 4)

    def __post_init__(self) -> None:
        if self.words < 1 or not Fraction(1, 2) <= self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be from 1/2 to 1"
            )

    def hashed(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each text's distinct shingles."""
        words = Words(pc.ascii_lower(texts))
        text_idx, _, hashes = words.windows(self.words, whole_if_shorter=True)
        return count_hashes_per_text(text_idx, hashes)[:2]

    def exact(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the unhashed shingles of `text` as tuples of words."""
        words = text.encode().lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.words, len(words)))), strict=False)
        )

    def links(self, overlap: int, left_size: int, right_size: int) -> bool:
        union_size = left_size + right_size - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def band_starts(self) -> np.ndarray:
        """Return each band's minimum size. Smaller matches are in the same or previous band."""
        starts = [1]
        while starts[-1] < 1 << 32:
            starts.append(max(starts[-1] // self.threshold, starts[-1] * 9 // 8) + 1)
        return np.array(starts)


def count_shingles(texts: DataFrame, shingling: ShingleConfig) -> DataFrame:
    """Return `n_shingles` and `reach` for each `doc_id` with at least one word.

    `reach` is an upper bound on the size of a matching set. It follows from the fact that a shingle
    unique to one document cannot be in any intersection.
    """
    expected_records = estimate_word_count(texts)
    counts = match_across_documents(
        texts,
        emit=partial(
            _emit_shingles, shingling=shingling, mask=compute_key_mask(expected_records)
        ),
        combine=_count_shared,
        finish=_count_unique,
        summarise=_sum_shingle_counts,
        schema="doc_id long, n_shingles long, n_shared long",
        expected_records=expected_records,
    )
    numerator, denominator = shingling.threshold.as_integer_ratio()
    reach_expr = (
        f"n_shared * {numerator + denominator} div {numerator} - n_shingles AS reach"
    )
    return counts.selectExpr("doc_id", "n_shingles", reach_expr)


def build_inverted_lists(docs: DataFrame, shingling: ShingleConfig) -> DataFrame:
    """Build inverted lists as rows of `doc_id`, `list_id` and the flags `probes` and `is_listed`.

    In every similar pair, one set probes a list that contains the other. Short lists with the same
    members share an id. `docs` must have `text` and the columns returned by `count_shingles`.
    """
    expected_signatures = (
        docs.agg(F.sum("n_shingles")).first()[0] or 0
    ) * _SIGNATURES_PER_SHINGLE
    return match_across_documents(
        docs.select("doc_id", "text", "reach"),
        emit=partial(
            _emit_signatures,
            shingling=shingling,
            mask=compute_key_mask(expected_signatures),
        ),
        combine=_split_hot_signatures,
        finish=partial(_probe_signatures, mask=compute_key_mask(expected_signatures)),
        summarise=_allocate_probes,
        schema="doc_id long, list_id long, probes boolean, is_listed boolean",
        expected_records=2 * expected_signatures,
        block_bytes=1 << 20,
    )


def _emit_shingles(
    block: pa.RecordBatch, shingling: ShingleConfig, mask: np.uint64
) -> Records:
    doc_idx, hashes = shingling.hashed(block["text"])
    return make_records(hashes & mask, block["doc_id"].to_numpy()[doc_idx], False)


def _count_shared(shingles: Records) -> tuple[Records, Records]:
    """Deduplicate records by shingle and count the shared shingles of each document."""
    key, doc_id, is_counted = shingles
    starts, group = runs(key)
    is_shared = np.diff(starts, append=len(key)) > 1
    distinct_doc_ids, counts = np.unique(
        doc_id[is_shared[group] & (is_counted == 0)], return_counts=True
    )
    deduplicated = make_records(
        key[starts], doc_id[starts], is_counted[starts] | is_shared
    )
    return deduplicated, make_records(distinct_doc_ids, True, counts)


def _count_unique(shingles: Records) -> Records:
    _, doc_id, is_counted = shingles
    distinct_doc_ids, counts = np.unique(doc_id[is_counted == 0], return_counts=True)
    return make_records(distinct_doc_ids, False, counts)


def _sum_shingle_counts(findings: Records) -> pa.RecordBatch:
    doc_id, is_shared, count = findings
    starts, _ = runs(doc_id)
    return pa.record_batch(
        {
            "doc_id": doc_id[starts],
            "n_shingles": np.add.reduceat(count, starts),
            "n_shared": np.add.reduceat(count * is_shared, starts),
        }
    )


def _emit_signatures(
    block: pa.RecordBatch, shingling: ShingleConfig, mask: np.uint64
) -> Records:
    """Emit (signature, doc_id, flags, slot, slack) records.

    The slot is twice the segment index, plus one for the band below the set's own. The slack is the
    number of probe units that the set can leave unallocated.
    """
    numerator, denominator = shingling.threshold.as_integer_ratio()
    doc_id = block["doc_id"].to_numpy()
    reach = block["reach"].to_numpy()
    doc_idx, hashes = shingling.hashed(block["text"])
    size = np.bincount(doc_idx, minlength=len(doc_id))
    band_starts = shingling.band_starts()
    own_band = np.searchsorted(band_starts, size, "right") - 1

    parts = []
    for is_lower in (0, 1):
        band = (own_band - is_lower).clip(min=0)
        band_min = band_starts[band]
        band_max = band_starts[band + 1] - 1
        n_segments = band_max * (denominator - numerator) // numerator + _SPARE_SEGMENTS
        cell_offsets = offsets(n_segments)
        cell = (
            cell_offsets[doc_idx] + (hashes >> 1).astype(np.int64) % n_segments[doc_idx]
        )
        cell_sizes = np.bincount(cell, minlength=cell_offsets[-1])
        cell_doc_idx, segment = enumerate_groups(n_segments)
        subset_hash = splitmix64(band)[cell_doc_idx]
        np.add.at(subset_hash, cell, hashes)

        max_match_size = np.minimum.reduce([size, reach, band_max])
        is_probe = (own_band >= is_lower) & (max_match_size >= band_min)
        is_probe &= max_match_size * denominator >= size * numerator
        required_units = (size + max_match_size) * (denominator - numerator) // (
            denominator + numerator
        ) + 1
        # Empty subsets are common to all sets, so never allocate a unit that would probe one.
        slack = (
            np.add.reduceat(cell_sizes.clip(max=2), cell_offsets[:-1]) - required_units
        )
        indexed_flag = _INDEXED * ((reach >= size) & (not is_lower))
        doc_flags = indexed_flag | _PROBES * (is_probe & (slack >= 0))

        non_empty = np.flatnonzero(cell_sizes)
        deletable = np.flatnonzero(cell_sizes[cell] > 1)
        for cells, deleted_hash, type_flags in (
            (non_empty, np.uint64(0), _TAKES_TWO * (cell_sizes[non_empty] > 1)),
            (cell[deletable], hashes[deletable], _TAKES_TWO | _DELETION),
        ):
            row_idx = cell_doc_idx[cells]
            signature = splitmix64(subset_hash[cells] - deleted_hash) & mask
            slot = 2 * segment[cells] + is_lower
            parts.append(
                make_records(
                    signature,
                    doc_id[row_idx],
                    doc_flags[row_idx] | type_flags,
                    slot,
                    slack[row_idx],
                )
            )
        # A set that cannot allocate all its units falls back to probing the whole band's list.
        band_flags = indexed_flag | _PROBES * (is_probe & (slack < 0))
        parts.append(
            make_records(splitmix64(band) & mask, doc_id, band_flags, is_lower, 0)
        )
    return np.hstack(
        [part.compress(part[2] & (_INDEXED | _PROBES), axis=1) for part in parts]
    )


def _split_hot_signatures(signatures: Records) -> tuple[Records, Records]:
    """Replace each hot signature with one placeholder and emit hits on lists derived from its key."""
    key, _, flags, *_ = signatures
    starts, group = runs(key)
    frequency = np.add.reduceat(np.where(flags & _CROWD, _CROWD_SIZE + 1, 1), starts)
    is_hot = (frequency > _CROWD_SIZE)[group]
    hot_records = signatures.compress(is_hot, axis=1)
    length = frequency[group[is_hot]]
    hits = _build_hit_records(
        hot_records,
        (2 * hot_records[0], 2 * hot_records[0] + 1),
        (length, length),
        is_sought=True,
    )
    placeholders = starts[frequency > _CROWD_SIZE]
    flags[placeholders], is_hot[placeholders] = _CROWD, False
    return signatures.compress(~is_hot, axis=1), hits


def _probe_signatures(signatures: Records, mask: np.uint64) -> Records:
    """Emit hits counting the other sets that index each signature as a subset and as a deletion."""
    starts, group = runs(signatures[0])
    signatures = signatures.compress(
        np.diff(starts, append=len(group))[group] > 1, axis=1
    )
    key, doc_id, flags, *_ = signatures
    starts, group = runs(key)

    def count_others(selected: np.ndarray) -> np.ndarray:
        return np.add.reduceat(selected.astype(np.int64), starts)[group] - selected

    is_deletion = (flags & _DELETION) > 0
    is_probe = (flags & _PROBES) > 0
    member_masks = [
        (flags & (_INDEXED | _DELETION)) == _INDEXED | type_flag
        for type_flag in (0, _DELETION)
    ]
    list_ids = [
        np.add.reduceat(splitmix64(doc_id) * is_member, starts)[group] & mask
        for is_member in member_masks
    ]
    is_sought = (
        np.where(
            is_deletion, count_others(is_probe & ~is_deletion), count_others(is_probe)
        )
        > 0
    )
    return _build_hit_records(
        signatures,
        list_ids,
        [count_others(is_member) for is_member in member_masks],
        is_sought,
    )


def _build_hit_records(signatures: Records, list_ids, lengths, is_sought) -> Records:
    """Build (doc_id, list_id, unit, cost, slot, slack, allows_two_units) records.

    `list_ids` and `lengths` describe the subset list and the deletion list of each signature.
    Unit 0 means the document is indexed in the list; 1 and 2 identify the unit that would probe it.
    """
    _, doc_id, flags, slot, slack = signatures
    is_subset = (flags & _DELETION) == 0
    allows_two_units = (flags & _TAKES_TWO) > 0
    is_listed = ((flags & _INDEXED) > 0) & is_sought
    is_probe = (flags & _PROBES) > 0
    subset_lists, deletion_lists = zip(list_ids, lengths, strict=True)
    parts = []
    for unit, condition, (list_id, length) in (
        (0, is_listed & is_subset, subset_lists),
        (0, is_listed & ~is_subset, deletion_lists),
        (1, is_probe & is_subset, subset_lists),
        (2, is_probe & is_subset & allows_two_units, deletion_lists),
        (2, is_probe & ~is_subset, subset_lists),
    ):
        idx = np.flatnonzero(condition & ((length > 0) | (unit == 0)))
        parts.append(
            make_records(
                doc_id[idx],
                list_id[idx],
                unit,
                length[idx],
                slot[idx],
                slack[idx],
                allows_two_units[idx],
            )
        )
    return np.hstack(parts)


def _allocate_probes(hits: Records) -> pa.RecordBatch:
    """Drop each set's costliest probe units, up to its slack. Units with no hit are free and kept."""
    index_hits = hits.compress(hits[2] == 0, axis=1)
    probe_hits = hits.compress(hits[2] > 0, axis=1)
    probe_hits = probe_hits.take(
        np.lexsort((probe_hits[4], probe_hits[4] % 2, probe_hits[0])), axis=1
    )
    doc_id, _, unit, cost, slot, slack, allows_two_units = probe_hits
    starts, segment = runs(doc_id, slot)
    _, budget_group = runs(doc_id[starts], slot[starts] % 2)

    # The second unit requires the first, so it never costs less and is dropped first.
    first_cost = np.add.reduceat(cost * (unit == 1), starts)
    second_cost = np.add.reduceat(cost * (unit == 2), starts).clip(min=first_cost)
    two_unit_segments = np.flatnonzero(allows_two_units[starts])
    unit_segments = np.concatenate([two_unit_segments, np.arange(len(starts))])
    unit_costs = np.concatenate([second_cost[two_unit_segments], first_cost])
    unit_segments = unit_segments[
        np.lexsort((unit_segments, -unit_costs, budget_group[unit_segments]))
    ]
    _, cost_rank = enumerate_groups(np.bincount(budget_group[unit_segments]))
    dropped = unit_segments[cost_rank < slack[starts][unit_segments]]
    allocated_units = (
        1 + allows_two_units[starts] - np.bincount(dropped, minlength=len(starts))
    )

    selected_hits = np.hstack(
        [
            index_hits[:3],
            probe_hits[:3].compress(unit <= allocated_units[segment], axis=1),
        ]
    )
    doc_id, list_id, unit = selected_hits.take(np.lexsort(selected_hits[:2]), axis=1)
    starts, _ = runs(list_id, doc_id)
    return pa.record_batch(
        {
            "doc_id": doc_id[starts],
            "list_id": list_id[starts],
            "probes": np.maximum.reduceat(unit, starts) > 0,
            "is_listed": np.minimum.reduceat(unit, starts) == 0,
        }
    )
