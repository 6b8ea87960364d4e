from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import jaccard_join, sketch_buckets
from starmart.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_groups,
)
from starmart.llm.parity_sketch import NUM_BANDS, ShingleSets, hamming_distances
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    random_sentence,
    table,
    random_words,
)
from tests.support import collect_sorted


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts, width, threshold_pct):
    shingle_sets = [shingles(text, width) for text in texts]
    component_ids = list(range(len(shingle_sets)))
    for a, b in combinations(range(len(shingle_sets)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_pct * len(shingle_sets[a] | shingle_sets[b]):
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in range(len(shingle_sets))
    ]


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for _ in range(num_edits):
        start = rng.randrange(len(edited) + 1)
        edited[start : start + rng.randint(0, 2)] = random_words(rng, rng.randint(0, 2))
    return edited


def make_near_duplicate_texts(rng):
    """Generate texts near the similarity threshold through chained and independent edits, plus short, mostly boilerplate texts."""
    texts, boilerplate = [], random_words(rng, 40)
    for length in 1, 3, 4, 9, 20, 45, 110, 400:
        variants = [random_words(rng, length)]
        for _ in range(12):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + length // 25)
                )
            )
        texts += variants
    base_words = random_words(rng, 90)
    texts += [apply_random_edits(rng, base_words, rng.randint(1, 4)) for _ in range(80)]
    texts += [boilerplate + random_words(rng, rng.randint(2, 12)) for _ in range(40)]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 300),
    st.integers(0, 40),
    st.integers(0, 40),
    st.sampled_from([50, 80, 85, 100]),
)
def test_sketches_have_no_false_negatives(
    num_shared, num_left_only, num_right_only, threshold_pct
):
    tokens = [f"w{i}" for i in range(num_left_only + num_shared + num_right_only)]
    shingle_sets = ShingleSets.of(
        pa.array(
            [
                " ".join(tokens[: num_left_only + num_shared]),
                " ".join(tokens[num_left_only:]),
            ]
        ),
        1,
    )
    assert (
        hamming_distances(shingle_sets.narrow_sketches().view(np.uint64), [0], [1])[0]
        <= num_left_only + num_right_only
    )
    if 100 * num_shared >= threshold_pct * len(tokens):
        keys, set_indices, required_matches = shingle_sets.blocks(
            Fraction(threshold_pct, 100)
        )
        in_band = keys % NUM_BANDS == min(
            (keys[set_indices == i] % NUM_BANDS).max() for i in (0, 1)
        )
        matching_keys = np.intersect1d(
            keys[in_band & (set_indices == 0)], keys[in_band & (set_indices == 1)]
        )
        assert (
            len(matching_keys) >= required_matches[in_band].max()
            and required_matches.min() >= 1
        )


def test_groups_match_brute_force(spark, rng):
    texts = make_near_duplicate_texts(rng)
    assert collect_sorted(
        similarity_groups(documents(spark, texts), 4, 0.85)
    ) == brute_force_clusters(texts, 4, 85)


def test_groups_match_brute_force_with_many_passes_and_tiles(
    spark, rng, monkeypatch, tiny_batches
):
    for name, value in {"FIRST_PROBES": 1, "GROWTH": 12, "TILE": 5}.items():
        monkeypatch.setattr(jaccard_join, name, value)
    monkeypatch.setattr(sketch_buckets, "BLOCKS_AT_ONCE", 2000)
    texts = make_near_duplicate_texts(rng)
    assert collect_sorted(
        similarity_groups(documents(spark, texts))
    ) == brute_force_clusters(texts, 5, 80)


def test_pairs_and_similarities_match_brute_force(spark, rng, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE", 20)
    texts = [None, "", *make_near_duplicate_texts(rng)]
    shingle_sets = [shingles(text, 5) for text in texts]
    members = [
        (doc_id, shingle_sets.index(doc_shingles) if doc_shingles else doc_id)
        for doc_id, doc_shingles in enumerate(shingle_sets)
    ]
    representatives = sorted(
        {representative for doc_id, representative in members if shingle_sets[doc_id]}
    )
    similarities = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(representatives, 2)
    ]

    rows = [*enumerate(texts), (None, texts[2]), (2, texts[2])]
    result = find_similar_pairs(
        table(
            spark, f"{DOCUMENT_SCHEMA}, jaccard string", [(*row, "j") for row in rows]
        )
    )
    assert collect_sorted(result.links) == [
        link for link in similarities if link[2] >= 0.8
    ]
    assert collect_sorted(result.members) == [
        (None, None),
        *sorted([*members, members[2]]),
    ]


def test_large_near_duplicate_group_verifies_few_pairs_per_document(
    spark, rng, monkeypatch
):
    pair_counts = []
    original_verify = jaccard_join._verify

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.filter("a IS NOT NULL").count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", count_and_verify)
    base_words = random_words(rng, 200)
    texts = [
        " ".join([*apply_random_edits(rng, base_words, 1), str(doc_id)])
        for doc_id in range(1500)
    ]
    groups_df = similarity_groups(documents(spark, texts))
    assert collect_sorted(groups_df.groupBy("component_id").count()) == [(0, 1500)]
    assert sum(pair_counts) < 10 * len(texts)


def test_threshold_boundary_tokenization_and_edge_case_rows(spark, rng):
    numbered_words = [f"n{i}" for i in range(24)]
    long_text = " ".join(f"w{i}" for i in range(200_000))
    rows = [
        (None, "one two", 0),
        (1, None, 0),
        (2, "", 0),
        (3, " \t\n", None),
        (4, "ONE\x0btwo ", 0),
        (5, "one two", 0),
        (5, "one two", 0),
        (6, "one two", 0),
        (7, "É", 0),
        (8, "é", 0),
        (9, " ".join(numbered_words[:23]), 0),
        (10, " ".join(numbered_words[:20]), 0),
        (11, " ".join(numbered_words[4:23]), 0),
        (12, long_text, 0),
        (13, f"{random_sentence(rng, 5)} {long_text}", 0),
    ]
    groups_df = similarity_groups(
        table(spark, f"{DOCUMENT_SCHEMA}, component_id int", rows), 4, 0.85
    )
    assert collect_sorted(groups_df) == [
        (None, 1, None),
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 7),
        (8, 1, 8),
        (9, 20, 9),
        (10, 17, 9),
        (11, 16, 11),
        (12, 199_997, 12),
        (13, 200_002, 12),
    ]


def test_keeps_one_document_per_group(spark, rng):
    text = random_sentence(rng, 80)
    other_text = random_sentence(rng, 80)
    rows = [
        ("a", 3, text),
        ("b", 1, f"{text} More."),
        *[("c", 2, other_text)] * 2,
        ("d", 4, None),
        ("e", None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, f"stays string, {DOCUMENT_SCHEMA}", rows)
    )
    assert deduplicated_df.columns == ["stays", "doc_id", "text"]
    assert collect_sorted(deduplicated_df, "stays", "doc_id") == [
        ("b", 1),
        ("c", 2),
        ("d", 4),
        ("e", None),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    assert [df.collect() for df in find_similar_pairs(documents(spark, []))] == [[], []]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        similarity_groups(documents(spark, []), threshold=0)
