"""Shingle sets and their parity sketches, implemented in NumPy.

Each shingle in a set flips the sketch bit selected by its hash. Shingles shared by two sets cancel out, so the
Hamming distance between two sketches never exceeds the size of the sets' symmetric difference. A similarity
threshold bounds that difference by some d. When split into more than d blocks, the sketches of two similar sets
can therefore differ in at most d blocks.

A narrow sketch is stored for computing distances. Block matching uses a sketch 2 ** 64 bits wide, so unrelated
sets rarely collide at any corpus size; each block is represented as the XOR of its set bits' positions.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import (
    GOLDEN_RATIO,
    hash_spans,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    sorted_unique_per_segment,
    span_indices,
    unpack_binary_array,
    find_word_spans,
)

NARROW_SKETCH_BITS = 2048
# The low bits of a block key encode its size band.
NUM_BANDS = 64
# Multiplier on the block count required by the pigeonhole principle, so the most frequent blocks can be skipped.
SPARE_BLOCKS = 1.5

_BAND_UPPER_BOUNDS = np.ceil(4 * 1.4 ** np.arange(NUM_BANDS)).astype(np.int64)
_IS_WORD_BYTE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class ShingleSets:
    """The sorted 64-bit hashes of the distinct shingles of each text in a batch."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build `width`-word shingles, splitting on ASCII whitespace and lowercasing A-Z; shorter texts yield one."""
        data, offsets = unpack_binary_array(texts)
        starts, lengths, offsets = find_word_spans(_IS_WORD_BYTE[data], offsets)
        word_hashes = hash_spans(_LOWER_CASE[data], starts, lengths)
        # Zero-pad each text so that a short text's shingle does not include words from the next text.
        padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
        shingles = padded
        for shift in range(1, width):
            shingles = shingles[:-1] * GOLDEN_RATIO + padded[shift:]
        counts = np.maximum(np.diff(offsets) - width + 1, np.diff(offsets) > 0)
        positions = span_indices(offsets[:-1] + width * np.arange(len(counts)), counts)
        return cls(
            *sorted_unique_per_segment(
                mix64(shingles[positions]), lengths_to_offsets(counts)
            )
        )

    def __getitem__(self, number: int) -> np.ndarray:
        return self.hashes[self.offsets[number] : self.offsets[number + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def ids(self) -> np.ndarray:
        """A content hash of each set."""
        return segment_sums(self.hashes, self.offsets).view(np.int64)

    def narrow_sketches(self) -> np.ndarray:
        """Return one row of `NARROW_SKETCH_BITS` bits per set, packed into bytes."""
        bit_indices = (
            offsets_to_segment_ids(self.offsets) * NARROW_SKETCH_BITS
            + self.hashes.view(np.int64) % NARROW_SKETCH_BITS
        )
        flip_counts = np.bincount(
            bit_indices, minlength=len(self.sizes) * NARROW_SKETCH_BITS
        )
        return np.packbits(flip_counts.astype(np.uint8) & 1).reshape(
            -1, NARROW_SKETCH_BITS // 8
        )

    def blocks(self, threshold: Fraction) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split each non-empty set's wide sketch into blocks, once per size band in which it could match.

        Two sets are compared in the smaller set's band. All sketches in a band use the same block boundaries.

        Returns:
            For each block: its key, its set's index, and the number of blocks a match must share in that band.
        """
        sizes, (numerator, denominator) = self.sizes, threshold.as_integer_ratio()
        own_band, min_band = np.searchsorted(
            _BAND_UPPER_BOUNDS, [sizes, -(-sizes * numerator // denominator)]
        )
        band_counts = np.where(sizes > 0, own_band - min_band + 1, 0)
        set_index = np.repeat(np.arange(len(sizes)), band_counts)
        band = span_indices(min_band, band_counts)
        size = sizes[set_index]
        band_max_size = _BAND_UPPER_BOUNDS[band]
        block_counts = (
            SPARE_BLOCKS
            * (
                max_symmetric_difference(
                    band_max_size, band_max_size * denominator // numerator, threshold
                )
                + 1
            )
        ).astype(int)
        max_match_size = np.where(
            band == own_band[set_index], size * denominator // numerator, band_max_size
        )
        min_shared_blocks = block_counts - max_symmetric_difference(
            size, max_match_size, threshold
        )

        bit_indices = self.hashes[span_indices(self.offsets[set_index], size)]
        offsets = lengths_to_offsets(block_counts)
        block_indices = (
            (bit_indices >> np.uint64(33)).view(np.int64)
            * np.repeat(block_counts, size)
            >> 31
        ) + np.repeat(offsets[:-1], size)
        keys = mix64(
            span_indices(np.ones_like(block_counts), block_counts).view(np.uint64)
        )
        np.bitwise_xor.at(keys, block_indices, bit_indices)
        keys = mix64(keys).view(np.int64) & -NUM_BANDS | np.repeat(band, block_counts)
        return (
            keys,
            np.repeat(set_index, block_counts),
            np.repeat(min_shared_blocks.astype(np.int32), block_counts),
        )


def max_symmetric_difference(
    size: np.ndarray, other_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the largest symmetric difference at which sets of these sizes still meet the Jaccard `threshold`."""
    numerator, denominator = threshold.as_integer_ratio()
    return (size + other_size) * (denominator - numerator) // (denominator + numerator)


def hamming_distances(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Hamming distances between pairs of rows in a matrix of unsigned 64-bit words."""
    distances = np.zeros(len(left), np.int64)
    for words in np.ascontiguousarray(sketches.T):
        distances += np.bitwise_count(words[left] ^ words[right])
    return distances
