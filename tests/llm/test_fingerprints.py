import math
import re
from collections import Counter
from itertools import combinations
from statistics import mean

import pytest
from pyspark.sql import functions as F

from starmart.llm.fingerprints import (
    NUM_SUBSETS,
    Lexicon,
    add_fingerprint,
    estimate_jaccard_similarity,
)
from starmart.operators import keys
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, table
from tests.support import collect_sorted

ALL_TERMS = (0, math.inf)


def collect_fingerprints(df, lexicon, **options):
    return [
        tuple(fingerprint)
        for _, fingerprint in collect_sorted(
            add_fingerprint(df, lexicon, **options), "doc_id", "fingerprint"
        )
    ]


def test_fingerprints_match_iff_terms_in_idf_band_match(spark, rng):
    mid_frequency_terms = ["Alpha", "beta", "GAMMA", "délta", "e5", "alpha"]
    texts = [
        ", ".join(["the", f"typo{doc_id}", *rng.choices(mid_frequency_terms, k=3)])
        for doc_id in range(60)
    ]
    term_sets = [set(re.findall(r"\w+", text.lower())) for text in texts]
    doc_frequencies = Counter(term for doc_terms in term_sets for term in doc_terms)
    band_terms = {
        term
        for term, count in doc_frequencies.items()
        if 0.1 <= math.log(len(texts) / count) <= 3
    }

    docs_df = documents(spark, texts)
    lexicon = Lexicon(docs_df, idf_band=(0.1, 3))
    fingerprints = collect_fingerprints(docs_df, lexicon)
    assert lexicon.size == len(band_terms) == 5
    for a, b in combinations(range(len(texts)), 2):
        assert (fingerprints[a] == fingerprints[b]) == (
            term_sets[a] & band_terms == term_sets[b] & band_terms
        )


@pytest.mark.parametrize("shared, own", [(30, 10), (300, 100), (190, 5), (0, 100)])
def test_estimate_approximates_jaccard_similarity_across_lengths(spark, shared, own):
    texts = [
        " ".join(
            [
                *(f"p{pair}s{n}" for n in range(shared)),
                *(f"p{pair}{side}{n}" for n in range(own)),
            ]
        )
        for pair in range(60)
        for side in "ab"
    ]
    docs_df = documents(spark, texts)
    fingerprinted_df = add_fingerprint(docs_df, Lexicon(docs_df, idf_band=ALL_TERMS))
    similarities_df = fingerprinted_df.groupBy(F.expr("doc_id DIV 2")).agg(
        estimate_jaccard_similarity(F.min("fingerprint"), F.max("fingerprint"))
    )
    assert mean(value for _, value in similarities_df.collect()) == pytest.approx(
        shared / (shared + 2 * own), abs=0.08
    )


@pytest.mark.parametrize("max_broadcast_keys", [keys.MAX_BROADCAST_KEYS, 0])
def test_duplicate_documents_do_not_change_lexicon(
    spark, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    texts = ["", *(f"the pair{i // 2} own{i}" for i in range(30))]
    lexicon = Lexicon(documents(spark, [*texts, None, texts[2], *[texts[1]] * 15]))
    assert lexicon.size == 30
    assert collect_sorted(lexicon.terms) == collect_sorted(
        Lexicon(documents(spark, texts)).terms
    )


def test_broadcast_and_join_paths_agree_on_edge_case_rows(spark):
    long_text = " ".join(f"w{i % 5000}" for i in range(300_000))
    texts = [
        None,
        "",
        "unknown words",
        "other words",
        "w1 w2",
        "w1 w2",
        long_text,
        f"{long_text} last",
    ]
    docs_df = table(
        spark,
        f"{DOCUMENT_SCHEMA}, fingerprint int, term int",
        [(n, text, 1, None) for n, text in enumerate(texts)],
    )
    lexicon = Lexicon(documents(spark, [None, texts[-1]]), idf_band=ALL_TERMS)
    fingerprints = collect_fingerprints(docs_df, lexicon)
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
    ]
    assert {len(fingerprint) for fingerprint in fingerprints} == {NUM_SUBSETS}
    assert collect_fingerprints(docs_df, lexicon, max_broadcast_terms=0) == fingerprints


def test_handles_empty_input(spark):
    lexicon = Lexicon(documents(spark, []))
    assert collect_fingerprints(documents(spark, []), lexicon) == []
    assert (
        len(set(collect_fingerprints(documents(spark, ["a", "b", "a"]), lexicon))) == 2
    )
