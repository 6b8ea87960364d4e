"""Represent texts as bags of hashed words and character n-grams (Bojanowski et al., 2017)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import (
    GOLDEN_RATIO,
    hash_spans,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_word_spans,
)
from starmart.llm.columns import iter_slices

# Each bag is padded with this many zero-vector features so that very short texts score close to the prior.
PADDING = 50

_SPACE = ord(" ")
# Highest code point of any Unicode whitespace character.
_MAX_WHITESPACE_CODEPOINT = 0x3000


@dataclass(frozen=True)
class SubwordHasher:
    """Maps the words of a text and their character n-grams to the rows of an embedding table.

    Attributes:
        ngram_lengths: N-gram lengths in characters, at least 3. Word boundary markers count as characters.
        separators: Characters that delimit words, in addition to whitespace.
        word_pairs: Whether to include word bigrams as features. All bigrams of two identical words share one
            row, so repetition is detected even for unseen words.
    """

    ngram_lengths: tuple[int, ...]
    lower_case: bool = False
    separators: str = ""
    word_pairs: bool = False
    bucket_bits: int = 21

    @cached_property
    def _is_separator(self) -> np.ndarray:
        characters = map(
            chr, range(max([_MAX_WHITESPACE_CODEPOINT, *map(ord, self.separators)]) + 2)
        )
        return np.array(
            [
                character.isspace() or character in self.separators
                for character in characters
            ]
        )

    def features(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each feature type, the hash buckets of all occurrences and each text's offset into them."""
        padded = [
            f" {text} "
            for text in (pc.utf8_lower(texts) if self.lower_case else texts).to_pylist()
        ]
        offsets = lengths_to_offsets([len(text) for text in padded])
        codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        in_word = ~self._is_separator.take(codepoints, mode="clip")
        codepoints = np.where(in_word, codepoints, np.uint32(_SPACE))

        starts, lengths, word_offsets = find_word_spans(in_word, offsets)
        word_hashes = hash_spans(
            codepoints.view(np.uint8),
            codepoints.itemsize * starts,
            codepoints.itemsize * lengths,
        )
        yield self._bucket(word_hashes), word_offsets
        if self.word_pairs:
            previous_hashes = np.append(np.uint64(0), word_hashes)
            previous_hashes[word_offsets] = 0
            yield self._bucket(mix64(word_hashes - previous_hashes[:-1])), word_offsets

        ngram_hashes = codepoints * GOLDEN_RATIO
        is_valid = np.ones(len(codepoints), bool)
        for n in range(2, max(self.ngram_lengths) + 1):
            ngram_hashes = (
                (ngram_hashes ^ ngram_hashes >> np.uint64(32))[:-1]
                + codepoints[n - 1 :]
            ) * GOLDEN_RATIO
            is_valid = is_valid[:-1] & (n == 2 or in_word[n - 2 : -1])
            if n in self.ngram_lengths:
                positions = np.flatnonzero(is_valid)
                yield self._bucket(ngram_hashes[positions]), np.searchsorted(
                    positions, offsets
                )

    def bags(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and the fraction of its features in each."""
        for chunk in iter_slices(texts):
            keys = [
                offsets_to_segment_ids(offsets) << self.bucket_bits | buckets
                for buckets, offsets in self.features(chunk)
            ]
            keys, counts = np.unique(np.concatenate(keys), return_counts=True)
            boundaries = np.searchsorted(
                keys, np.arange(1, len(chunk)) << self.bucket_bits
            )
            buckets = (keys & (1 << self.bucket_bits) - 1).astype(np.int32)
            for text_buckets, text_counts in zip(
                np.split(buckets, boundaries), np.split(counts, boundaries)
            ):
                yield text_buckets, (
                    text_counts / (text_counts.sum() + PADDING)
                ).astype(np.float32)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bucket_bits)).view(np.int64)
