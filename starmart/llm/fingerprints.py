"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

The lexicon contains terms with mid-range document frequency. A text's distinct lexicon terms are sorted and
hashed, so word order, stop words and occasional typos have no effect. Changing one lexicon term changes that
hash, so random subsets of the lexicon are hashed too, each `SUBSET_DECAY` times the size of the previous one.
The more similar two texts are, the denser the subsets on which their hashes match, regardless of text length.
"""

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    hash_segments,
    hash_spans,
    mix64,
    sorted_unique_per_segment,
    unpack_binary_array,
    find_word_spans,
)
from starmart.llm.columns import (
    map_slices,
    iter_slices,
    text_or_empty,
    temp_column_name,
)
from starmart.operators.keys import KeySet, count_by_key, join_lookup
from starmart.storage.scratch import checkpoint_with_metrics

# Selects terms with a document frequency between 1 in 20 and 1 in 20,000.
IDF_BAND = (math.log(20), math.log(20_000))
NUM_SUBSETS = 48
SUBSET_DECAY = 0.85
# Limits the broadcast to 32 MB.
MAX_BROADCAST_TERMS = 4_000_000

_MAX_BUFFERED_POSTINGS = 4_000_000
_IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


class Lexicon:
    """The corpus terms whose inverse document frequency, ln(documents / document frequency), is in `idf_band`.

    A term is a lowercased run of ASCII letters, digits and non-ASCII characters, identified by a 64-bit hash.
    Texts are deduplicated first, so duplicates cannot inflate document frequencies. Null is treated as empty.
    """

    def __init__(
        self,
        documents: DataFrame,
        text: str = "text",
        idf_band: tuple[float, float] = IDF_BAND,
    ):
        texts, num_texts = _deduplicate_texts(documents, text)
        partial_counts = texts.mapInArrow(_count_terms, "term long, documents long")
        idf = F.log(F.lit(num_texts) / F.sum("documents"))
        terms_in_band = (
            partial_counts.groupBy("term")
            .agg(idf.alias("idf"))
            .filter(F.col("idf").between(*idf_band))
        )
        self.terms, metrics = checkpoint_with_metrics(
            terms_in_band.select("term"), size="count(*)"
        )
        self.size: int = metrics["size"]

    @cached_property
    def broadcast(self) -> Broadcast:
        """The terms broadcast as a sorted array. Check `size` first, as they must fit in memory."""
        terms = np.sort(self.terms.toArrow()["term"].to_numpy().view(np.uint64))
        return self.terms.sparkSession.sparkContext.broadcast(terms)


def add_fingerprint(
    df: DataFrame,
    lexicon: Lexicon,
    text: str = "text",
    name: str = "fingerprint",
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add a fingerprint column of `NUM_SUBSETS` hashes, the first of which covers the full lexicon.

    A hash is 0 if the text has no terms in that subset. Identical texts get identical fingerprints, and null is
    treated as empty. A text with no lexicon terms falls back to a hash of its bytes, so it matches only exact
    duplicates. All rows and columns are preserved, except that an existing column `name` is overwritten.
    A lexicon larger than `max_broadcast_terms` is joined instead of broadcast, with the same result.
    """
    hashes_col = temp_column_name("hashes")
    content = text_or_empty(text)
    if lexicon.size <= max_broadcast_terms:
        broadcast_terms = lexicon.broadcast
        hashed = df.withColumn(
            hashes_col,
            map_slices(
                lambda t: _hash_texts(t, broadcast_terms.value), content, "array<long>"
            ),
        )
    else:
        digest_col = temp_column_name("digest")
        keyed = df.withColumn(digest_col, F.md5(content))
        postings = keyed.select(
            digest_col,
            F.explode(map_slices(_extract_term_lists, content, "array<long>")).alias(
                "term"
            ),
        )
        matched_terms = (
            join_lookup(postings, lexicon.terms, ["term"])
            .groupBy(digest_col)
            .agg(F.collect_set("term").alias("terms"))
        )
        hashes_by_digest = matched_terms.select(
            digest_col,
            F.arrow_udf(_hash_term_lists, "array<long>")("terms").alias(hashes_col),
        )
        hashed = join_lookup(keyed, hashes_by_digest, [digest_col], "left").drop(
            digest_col
        )
    fallback = F.concat(
        F.array(F.xxhash64(content)),
        F.array_repeat(F.lit(0).cast("long"), NUM_SUBSETS - 1),
    )
    return hashed.withColumn(
        name, F.when(F.col(hashes_col)[0] != 0, F.col(hashes_col)).otherwise(fallback)
    ).drop(hashes_col)


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' lexicon terms from their fingerprints.

    At similarity J, about ln(1 - J) / ln(SUBSET_DECAY) subsets contain a shared term and no unshared ones.
    Solving for J gives the estimate. It is exactly 1 if and only if the full-lexicon hashes match.
    """
    num_matches = F.size(
        F.array_remove(F.zip_with(left, right, lambda a, b: (a == b) & (a != 0)), False)
    )
    return F.when(left[0] == right[0], 1.0).otherwise(
        1 - F.pow(SUBSET_DECAY, num_matches)
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as hyphen-separated hexadecimal hashes."""
    return F.array_join(F.transform(fingerprint, lambda value: F.hex(value)), "-")


def _deduplicate_texts(documents: DataFrame, text: str) -> tuple[DataFrame, int]:
    """Return the distinct texts and their count. Only texts with duplicate hashes are compared in full."""
    texts = documents.select(text_or_empty(text).alias("text")).withColumn(
        "hash", F.xxhash64("text")
    )
    hash_counts, metrics = checkpoint_with_metrics(
        count_by_key(texts, ["hash"], "copies"), total="count(*)"
    )
    duplicate_hashes = KeySet(hash_counts.filter("copies > 1").select("hash"))
    return (
        duplicate_hashes.remove_from(texts)
        .unionByName(duplicate_hashes.select_from(texts).distinct())
        .select("text"),
        metrics["total"],
    )


def _extract_distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack_binary_array(pc.utf8_lower(texts))
    starts, lengths, offsets = find_word_spans(_IS_TERM_BYTE[data], offsets)
    return sorted_unique_per_segment(hash_spans(data, starts, lengths), offsets)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate document frequencies, so each task emits only a few rows for a common term."""

    def aggregate_postings(postings: list[np.ndarray]) -> pa.RecordBatch:
        terms, counts = np.unique(np.concatenate(postings), return_counts=True)
        return pa.record_batch({"term": terms.view(np.int64), "documents": counts})

    buffer, num_buffered = [], 0
    for batch in batches:
        for texts in iter_slices(batch["text"]):
            buffer.append(_extract_distinct_terms(texts)[0])
            num_buffered += len(buffer[-1])
            if num_buffered >= _MAX_BUFFERED_POSTINGS:
                yield aggregate_postings(buffer)
                buffer, num_buffered = [], 0
    if buffer:
        yield aggregate_postings(buffer)


def _extract_term_lists(texts: pa.Array) -> pa.Array:
    terms, offsets = _extract_distinct_terms(texts)
    return pa.ListArray.from_arrays(offsets, terms.view(np.int64))


def _hash_term_lists(lists: pa.Array) -> pa.Array:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    terms = lists.flatten().to_numpy().astype(np.uint64)
    return _hash_subsets(*sorted_unique_per_segment(terms, offsets - offsets[0]))


def _hash_texts(texts: pa.Array, lexicon: np.ndarray) -> pa.Array:
    terms, offsets = _extract_distinct_terms(texts)
    matched_indices = np.flatnonzero(
        len(lexicon)
        and lexicon.take(np.searchsorted(lexicon, terms), mode="clip") == terms
    )
    return _hash_subsets(
        terms[matched_indices], np.searchsorted(matched_indices, offsets)
    )


def _hash_subsets(terms: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Hash each text's sorted terms once per subset. A multiplicative hash determines subset membership."""
    hashes = np.empty((len(offsets) - 1, NUM_SUBSETS), np.uint64)
    for subset, multiplier in enumerate(
        mix64(np.arange(1, NUM_SUBSETS + 1, dtype=np.uint64)) | np.uint64(1)
    ):
        members = np.flatnonzero(
            terms * multiplier <= np.uint64(int(SUBSET_DECAY**subset * 2**64) - 1)
        )
        hashes[:, subset] = hash_segments(
            terms[members], np.searchsorted(members, offsets)
        )
    return pa.ListArray.from_arrays(
        np.arange(len(offsets)) * NUM_SUBSETS, hashes.view(np.int64).ravel()
    )
