"""Weighted word shingles and their DartMinHash signatures.

See Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020. Each element seeds a Poisson
process that generates points (*darts*) in a (weight, rank) plane. A dart hits a set if it lies
below the set's weight for that element. Each dart is hashed to one signature coordinate, and each
coordinate keeps its lowest-ranked dart. The probability that two sets agree on a coordinate is
exactly their weighted Jaccard similarity, and the cost scales with elements *plus* coordinates.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardmill.llm.batches import (
    Words,
    chain,
    ngram_hashes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
)

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(18)])


@dataclass(frozen=True)
class WeightedSets:
    """Sets of 64-bit ``elements`` with positive ``weights``, stored contiguously in flat arrays."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, width: int) -> "WeightedSets":
        """Build each text's set of lowercased word shingles, sorted by hash and weighted by count.

        A text with fewer than ``width`` words, even zero, produces one shingle of all its words.
        """
        words = Words.of(pc.utf8_lower(texts))
        sizes = np.maximum(words.counts, width)
        starts = sizes_to_offsets(sizes)[:-1]
        padded = np.zeros(sizes.sum(), np.uint64)
        padded[concat_ranges(starts, words.counts)] = words.hashes()
        shingles = ngram_hashes(padded, width)[concat_ranges(starts, sizes - width + 1)]

        shingle_offsets = sizes_to_offsets(sizes - width + 1)
        for text_shingles in np.split(shingles, shingle_offsets[1:-1]):
            text_shingles.sort()
        is_run_start = np.ones(len(shingles) + 1, bool)
        is_run_start[1:-1] = shingles[1:] != shingles[:-1]
        is_run_start[shingle_offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            shingles[run_starts[:-1]],
            np.diff(run_starts),
            run_starts.searchsorted(shingle_offsets),
        )

    def __getitem__(self, set_slice: slice) -> "WeightedSets":
        offsets = self.offsets[set_slice.start : set_slice.stop + 1]
        span = slice(offsets[0], offsets[-1])
        return WeightedSets(
            self.elements[span], self.weights[span], offsets - offsets[0]
        )

    @property
    def totals(self) -> np.ndarray:
        """The total weight of each set. All sets must be non-empty."""
        return np.add.reduceat(self.weights, self.offsets[:-1])


def compute_signatures(
    sets: WeightedSets, signature_length: int, seed: int = 0
) -> np.ndarray:
    """Return each set's signature: the hash of the lowest-ranked dart at each coordinate.

    The initial rank limit usually fills every coordinate. Sets with an empty coordinate are retried
    with a higher limit, which leaves already filled coordinates unchanged.
    """
    num_sets = len(sets.offsets) - 1
    sizes = np.diff(sets.offsets)
    min_ranks = np.full(num_sets * signature_length, np.inf)
    signatures = np.zeros(num_sets * signature_length, np.uint64)
    rank_limits = signature_length * (math.log(signature_length) + 2) / sets.totals
    pending_sets = np.arange(num_sets)
    while len(pending_sets):
        element_idx = concat_ranges(sets.offsets[pending_sets], sizes[pending_sets])
        set_idx = pending_sets[parent_indices(sizes[pending_sets])]
        element_seeds = chain(sets.elements[element_idx], seed)
        hit_idx, ranks, darts = _generate_darts(
            element_seeds, sets.weights[element_idx], rank_limits[set_idx]
        )

        slots = set_idx[hit_idx] * signature_length + (
            (darts >> 32) * signature_length >> 32
        ).astype(np.int64)
        np.minimum.at(min_ranks, slots, ranks)
        is_min_rank = ranks == min_ranks[slots]
        signatures[slots[is_min_rank]] = darts[is_min_rank]
        pending_sets = np.flatnonzero(
            np.isinf(min_ranks).reshape(num_sets, -1).any(axis=1)
        )
        rank_limits *= 2
    return signatures.reshape(num_sets, signature_length)


def _generate_darts(
    element_seeds: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, rank and hash of every dart below its weight and rank limits.

    Both axes are split at 0, 1, 3, 7 and so on. Region ``(nu, rho)`` has area ``2**(nu + rho)`` and
    is divided into ``2**rho`` columns by ``2**nu`` rows. The number of darts in each cell follows
    a Poisson(1) distribution.
    """
    region_results = []
    weight_candidates = np.arange(len(element_seeds))
    for nu in range(math.ceil(math.log2(weights.max() + 1))):
        active = weight_candidates = weight_candidates[
            weights[weight_candidates] > 2**nu - 1
        ]
        for rho in range(
            math.ceil(math.log2(rank_limits[weight_candidates].max() + 1))
        ):
            active = active[rank_limits[active] > 2**rho - 1]
            width = 2.0 ** (nu - rho)
            height = 2.0 ** (rho - nu)
            x_limits = (weights[active] - (2**nu - 1)) / width
            y_limits = (rank_limits[active] - (2**rho - 1)) / height
            num_columns = np.minimum(np.ceil(x_limits), 2**rho).astype(np.int64)
            num_cells = num_columns * np.minimum(np.ceil(y_limits), 2**nu).astype(
                np.int64
            )

            element_idx = parent_indices(num_cells)
            row, column = np.divmod(
                concat_ranges(0, num_cells), num_columns[element_idx]
            )
            cell_seeds = chain(
                chain(element_seeds[active], nu << 8 | rho)[element_idx],
                row << 32 | column,
            )
            dart_counts = _POISSON_CDF.searchsorted(cell_seeds / 2.0**64)
            cell_idx = parent_indices(dart_counts)
            darts = chain(cell_seeds[cell_idx], concat_ranges(0, dart_counts))
            element_idx = element_idx[cell_idx]
            x = column[cell_idx] + (darts >> 32) / 2.0**32
            y = row[cell_idx] + (darts & 0xFFFFFFFF) / 2.0**32
            is_hit = (x < x_limits[element_idx]) & (y < y_limits[element_idx])
            region_results.append(
                (
                    active[element_idx[is_hit]],
                    2**rho - 1 + y[is_hit] * height,
                    darts[is_hit],
                )
            )
    element_idx, ranks, darts = map(np.concatenate, zip(*region_results))
    return element_idx, ranks, splitmix64(darts)


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Split each signature into ``bands`` equal LSH bands and hash each to a signed 64-bit key."""
    banded = signatures.reshape(len(signatures), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), banded.shape[:2])
    for row in range(banded.shape[2]):
        keys = chain(keys, banded[:, :, row])
    return keys.view(np.int64)
