"""Exact Jaccard self-join on word shingles using parity sketches, returning similarity groups or pairs.

Texts with identical shingle sets are deduplicated. Distinct sets are assigned to candidate buckets by
`sketch_buckets`, pairs are pruned by sketch distance, and the rest are verified on their shingles. When computing
groups, buckets are not expanded into all pairs. They are processed iteratively, with more probes and a larger pair
budget each time, and sets that are already connected are never compared. A large group of near-duplicates
therefore costs about one pair per member. A bucket is resolved once it forms a single group or all its pairs have
been evaluated, so no edge between groups is missed.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    iter_chunk_ranges,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack,
    flag_group_starts,
    span_indices,
    unpack_binary_array,
)
from starmart.llm.columns import (
    SLICE_BYTES,
    map_slices,
    text_or_empty,
    temp_column_name,
)
from starmart.llm.parity_sketch import (
    ShingleSets,
    hamming_distances,
    max_symmetric_difference,
)
from starmart.llm.sketch_buckets import build_candidate_buckets
from starmart.operators.graph import connected_components
from starmart.operators.keys import KeySet, keep_first, join_lookup
from starmart.storage.scratch import checkpoint, checkpoint_with_metrics

SHINGLE_WORDS = 5
THRESHOLD = 0.8

FIRST_PROBES = 32
# The probes per bucket and the pair budget per group both grow by this factor each iteration.
GROWTH = 64
# One task compares about this many probes with as many members at a time.
TILE = 512

_UNLIMITED = 1 << 62


class SimilarPairs(NamedTuple):
    """The result of a similarity join, without enumerating pairs that have identical shingle sets.

    Attributes:
        members: Each row's `doc_id`, and its `representative`: the smallest id with the same set of shingles.
        links: Representatives `left_id` and `right_id`, the smaller first, and the `jaccard` of their sets.
    """

    members: DataFrame
    links: DataFrame


def similarity_groups(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace and A-Z is lowercased; a text with fewer than `width` words is one shingle.
    Shingles and sets are identified by 64-bit hashes. A null, empty or blank text has no shingles and never matches.
    A row with a null id never matches either, and its component is null. There is one output row per input row,
    even for duplicate ids. Other columns are ignored. The input is scanned three times, so materialise it first.

    Returns:
        `doc_id`, `n_shingles`, and `component_id`: the smallest id in the document's connected component.
    """
    return _assign_similarity_groups(documents, width, threshold, id_column, text).drop(
        "text_hash"
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each of the `similarity_groups`, preserving all columns.

    Unmatched documents are kept. Rows with the same id and text are deduplicated.
    """
    key_cols = [id_column, temp_column_name("text_hash")]
    keyed = documents.withColumn(key_cols[1], F.xxhash64(text_or_empty(text)))
    key_stats = (
        _assign_similarity_groups(documents, width, threshold, id_column, text)
        .groupBy(
            F.col("doc_id").alias(key_cols[0]), F.col("text_hash").alias(key_cols[1])
        )
        .agg(
            F.expr("bool_and(doc_id = component_id) AS stays"),
            F.count("*").alias("rows"),
        )
    )
    duplicates = checkpoint(key_stats.filter("NOT stays OR rows > 1"))
    deduplicated = KeySet(duplicates.select(*key_cols)).remove_from(keyed)
    repeated_keys = KeySet(duplicates.filter("stays").select(*key_cols))
    if repeated_keys.size:
        deduplicated = deduplicated.unionByName(
            keep_first(
                repeated_keys.select_from(keyed), key_cols, [F.to_json(F.struct("*"))]
            )
        )
    return deduplicated.drop(key_cols[1]).to(documents.schema)


def find_similar_pairs(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> SimilarPairs:
    """Return each similar pair of distinct sets once, with its exact similarity; see `similarity_groups`.

    A row with no words or a null id is its own representative. An id shared by several texts gets the pairs of
    all of them. The number of pairs can be quadratic in group size, so prefer `similarity_groups` in that case.
    """
    ratio = _threshold_to_fraction(width, threshold)
    profiles, members, sets = _generate_candidates(
        documents, width, ratio, id_column, text
    )
    singletons = members.withColumn("label", F.col("set_id"))
    tiles = _build_tiles(
        singletons, checkpoint(_find_unresolved_buckets(singletons, _UNLIMITED)), sets
    )
    edges = _verify(
        checkpoint(_select_candidate_pairs(tiles, ratio, _UNLIMITED).distinct()),
        sets,
        width,
        ratio,
    )

    min_ids = checkpoint(
        profiles.groupBy("set_id").agg(F.min("doc_id").alias("smallest"))
    )
    for side in "ab":
        edges = join_lookup(edges, min_ids.toDF(side, f"id_{side}"), [side])
    return SimilarPairs(
        join_lookup(profiles, min_ids, ["set_id"]).select(
            "doc_id", _component_id().alias("representative")
        ),
        edges.selectExpr(
            "least(id_a, id_b) AS left_id",
            "greatest(id_a, id_b) AS right_id",
            "jaccard",
        ),
    )


def _assign_similarity_groups(
    documents: DataFrame, width: int, threshold: float, id_column: str, text: str
) -> DataFrame:
    ratio = _threshold_to_fraction(width, threshold)
    profiles, members, sets = _generate_candidates(
        documents, width, ratio, id_column, text
    )
    labels = _label_components(members, sets, width, ratio)
    labelled = join_lookup(profiles, labels, ["set_id"], "left").withColumn(
        "label", F.coalesce("label", "set_id")
    )
    min_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("smallest"))
    component = _component_id().alias("component_id")
    return join_lookup(labelled, min_ids, ["label"]).select(
        "doc_id", "text_hash", "n_shingles", component
    )


def _component_id() -> Column:
    return F.expr("IF(n_shingles > 0 AND doc_id IS NOT NULL, smallest, doc_id)")


def _threshold_to_fraction(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    return Fraction(threshold).limit_denominator()


def _generate_candidates(
    documents: DataFrame, width: int, threshold: Fraction, id_column: str, text: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's `set_id`, the candidate bucket members, and the sets those members refer to."""

    def compute_profiles(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.of(texts, width)
        return pa.StructArray.from_arrays(
            [sets.ids, sets.sizes], ["set_id", "n_shingles"]
        )

    texts = documents.select(
        F.col(id_column).alias("doc_id"), text_or_empty(text).alias("text")
    )
    profiled = texts.withColumn(
        "set",
        map_slices(
            compute_profiles, F.col("text"), "struct<set_id: long, n_shingles: long>"
        ),
    )
    profiles, metrics = checkpoint_with_metrics(
        profiled.selectExpr("doc_id", "xxhash64(text) AS text_hash", "set.*"),
        shingles="nvl(sum(n_shingles), 0)",
    )
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    members = checkpoint(
        build_candidate_buckets(
            texts_with_id.select("text"), width, threshold, metrics["shingles"]
        )
    )
    return profiles, members, _fetch_sets(members, profiles, texts_with_id, width)


def _fetch_sets(
    members: DataFrame, profiles: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Return one `text`, with its set `size` and narrow `sketch`, for each `set_id` in a candidate bucket."""

    def compute_sketches(chunk: pa.Array) -> pa.Array:
        sets = ShingleSets.of(chunk, width)
        bits = sets.narrow_sketches()
        sketches = pack(bits.ravel(), bits.shape[1] * np.arange(len(bits) + 1))
        return pa.StructArray.from_arrays(
            [sets.ids, sets.sizes, sketches], ["set_id", "size", "sketch"]
        )

    representatives = (
        profiles.dropna()
        .groupBy("set_id")
        .agg(F.expr("min(struct(doc_id, text_hash)) AS holder"))
    )
    representative_keys = KeySet(
        checkpoint(
            representatives.join(members.select("set_id").distinct(), "set_id").select(
                "holder.*"
            )
        )
    )
    matched_texts = representative_keys.select_from(
        texts.withColumn("text_hash", F.xxhash64("text"))
    )
    deduplicated = keep_first(
        matched_texts, representative_keys.keys.columns, ["doc_id"]
    )
    sketch_struct = map_slices(
        compute_sketches,
        F.col("text"),
        "struct<set_id: long, size: long, sketch: binary>",
    )
    return checkpoint(
        deduplicated.withColumn("set", sketch_struct).select("text", "set.*")
    )


def _label_components(
    members: DataFrame, sets: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Assign each `set_id` in `sets` a `label` identifying its connected component."""
    labels = sets.selectExpr("set_id", "set_id AS label")
    labelled = members.withColumn("label", F.col("set_id"))
    for iteration in count():
        buckets, metrics = checkpoint_with_metrics(
            _find_unresolved_buckets(labelled, FIRST_PROBES * GROWTH**iteration),
            open="count(*)",
        )
        if not metrics["open"]:
            return labels
        pairs = checkpoint(
            _select_candidate_pairs(
                _build_tiles(labelled, buckets, sets), threshold, GROWTH**iteration
            ).distinct()
        )
        edges, metrics = checkpoint_with_metrics(
            _verify(pairs, sets, width, threshold).select("a", "b"), links="count(*)"
        )
        if metrics["links"]:
            components = connected_components(edges).selectExpr(
                "node AS label", "component"
            )
            merged = join_lookup(labels, components, ["label"], "left")
            labels = checkpoint(
                merged.selectExpr("set_id", "coalesce(component, label) AS label")
            )
        unresolved_keys = (
            buckets.filter("probe_share < 1")
            .select("key")
            .union(pairs.select("undone").dropna())
            .distinct()
        )
        labelled = checkpoint(
            join_lookup(labelled.drop("label"), unresolved_keys, ["key"]).join(
                labels, "set_id"
            )
        )


def _find_unresolved_buckets(members: DataFrame, num_probes: int) -> DataFrame:
    """Return the buckets that span multiple groups, deduplicated by membership, with their probe settings.

    Probes are sampled from outside a bucket's largest group, whose members need not be compared with each other.
    """
    groups = members.groupBy("key", "label").agg(
        F.expr("count(*) size"), F.expr("bit_xor(xxhash64(set_id)) digest")
    )
    buckets = groups.groupBy("key").agg(
        F.expr("sum(size) AS members"),
        F.expr("sum(size) - max(size) AS outsiders"),
        F.expr("max_by(label, size) AS largest"),
        F.expr("bit_xor(digest) AS digest"),
    )
    return keep_first(
        buckets.filter("outsiders > 0"), ["digest", "members"], ["key"]
    ).selectExpr(
        "key",
        "largest",
        f"least(1, {num_probes}D / outsiders) AS probe_share",
        f"int(ceil(least(outsiders, {num_probes}D) / {TILE})) AS probe_blocks",
        f"int(ceil(members / {TILE})) AS member_blocks",
    )


def _build_tiles(members: DataFrame, buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Build one row of `entries` per (probe block, member block) combination in each bucket."""
    is_probe = "label != largest AND pmod(set_id, shiftleft(1L, 52)) < probe_share * shiftleft(1L, 52)"
    member_tiles_expr = "transform(sequence(0, probe_blocks - 1), i -> array(0, i, pmod(hash(set_id), member_blocks)))"
    probe_tiles_expr = "transform(sequence(0, member_blocks - 1), j -> array(1, pmod(hash(set_id), probe_blocks), j))"
    return (
        join_lookup(members, buckets, ["key"])
        .join(sets.drop("text"), "set_id")
        .withColumn("is_probe", F.expr(is_probe))
        .withColumn(
            "seat",
            F.expr(
                f"explode(concat({member_tiles_expr}, IF(is_probe, {probe_tiles_expr}, array())))"
            ),
        )
        .groupBy("key", F.expr("seat[1]"), F.expr("seat[2]"))
        .agg(
            F.expr(
                "collect_list(struct(seat[0] = 1 AS asks, is_probe, set_id, label, size, sketch)) AS entries"
            )
        )
        .select("key", "entries")
    )


def _select_candidate_pairs(
    tiles: DataFrame, threshold: Fraction, pair_budget: int
) -> DataFrame:
    """Return the pairs to verify, plus separate rows with the keys of buckets that have deferred pairs."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["entries"].offsets.to_numpy()).astype(np.int64)
            for start, end in iter_chunk_ranges(lengths_to_offsets(sizes**2), TILE**2):
                yield from _compare_tiles(
                    batch[start:end], threshold, pair_budget
                ).to_batches()

    return tiles.mapInArrow(
        compare_batches, "a long, b long, label_a long, label_b long, undone long"
    )


def _compare_tiles(
    tiles: pa.RecordBatch, threshold: Fraction, pair_budget: int
) -> pa.Table:
    entries = tiles["entries"].flatten()
    tile_id = offsets_to_segment_ids(tiles["entries"].offsets.to_numpy())
    *fields, sketches = entries.flatten()
    on_probe_side, is_probe, set_id, label, size = (
        field.to_numpy(zero_copy_only=False) for field in fields
    )
    probes = np.flatnonzero(on_probe_side)
    members = np.flatnonzero(~on_probe_side)
    member_offsets = np.searchsorted(tile_id[members], np.arange(len(tiles) + 1))
    pairs_per_probe = np.diff(member_offsets)[tile_id[probes]]
    left = np.repeat(probes, pairs_per_probe)
    right = members[span_indices(member_offsets[tile_id[probes]], pairs_per_probe)]

    # A pair of probes appears twice, once in each order; keep only one.
    is_new_pair = (label[left] != label[right]) & ~(
        is_probe[right] & (set_id[left] > set_id[right])
    )
    left = left[is_new_pair]
    right = right[is_new_pair]
    distance = hamming_distances(
        unpack_binary_array(sketches, np.uint64)[0].reshape(len(tile_id), -1),
        left,
        right,
    )
    is_candidate = np.maximum(
        distance, abs(size[left] - size[right])
    ) <= max_symmetric_difference(size[left], size[right], threshold)
    left = left[is_candidate]
    right = right[is_candidate]
    distance = distance[is_candidate]

    # Break ties by id rather than input order, so a retried task selects the same pairs.
    is_selected = np.zeros(len(left), bool)
    tie_breaker = set_id[left] ^ set_id[right]
    for side in left, right:
        order = np.lexsort((tie_breaker, distance, label[side], tile_id[side]))
        positions = np.arange(len(order))
        group_starts = np.maximum.accumulate(
            positions * flag_group_starts(tile_id[side][order], label[side][order])
        )
        is_selected[order[positions - group_starts < pair_budget]] = True
    a, b = np.where(set_id[left] < set_id[right], [left, right], [right, left])[
        :, is_selected
    ]
    pairs = pa.table(
        {"a": set_id[a], "b": set_id[b], "label_a": label[a], "label_b": label[b]}
    )
    unresolved_keys = pa.table(
        {"undone": tiles["key"].take(np.unique(tile_id[left[~is_selected]]))}
    )
    return pa.concat_tables([pairs, unresolved_keys], promote_options="default")


def _verify(
    pairs: DataFrame, sets: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return labels `a` and `b` and the exact `jaccard` for pairs whose shingle sets meet the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_chunk_ranges(
                unpack_binary_array(batch["text_a"])[1]
                + unpack_binary_array(batch["text_b"])[1],
                SLICE_BYTES,
            ):
                chunk = batch[start:end]
                left, right = ShingleSets.of(chunk["text_a"], width), ShingleSets.of(
                    chunk["text_b"], width
                )
                differences = [
                    len(np.setxor1d(left[row], right[row], True))
                    for row in range(len(chunk))
                ]
                is_similar = differences <= max_symmetric_difference(
                    left.sizes, right.sizes, threshold
                )
                total_sizes = left.sizes + right.sizes
                jaccard = (total_sizes - differences) / (total_sizes + differences)
                yield pa.record_batch(
                    {"a": chunk["label_a"], "b": chunk["label_b"], "jaccard": jaccard}
                ).filter(is_similar)

    for side in "ab":
        pairs = join_lookup(
            pairs, sets.selectExpr(f"set_id AS {side}", f"text AS text_{side}"), [side]
        )
    return pairs.select("label_a", "label_b", "text_a", "text_b").mapInArrow(
        verify_batches, "a long, b long, jaccard double"
    )
