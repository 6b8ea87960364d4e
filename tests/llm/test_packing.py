from collections import Counter

import numpy as np
import pytest

from starmart.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    pack_chunks,
    place,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, random_sentence, table
from tests.support import collect_sorted

PIECE_SCHEMA = "doc_id long, piece int, length long"


def count_tokens_per_sequence(packed_df, capacity) -> Counter:
    token_counts = Counter()
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length or 0
    assert all(size <= capacity for size in token_counts.values())
    return token_counts


def test_pairs_large_items_and_uses_best_fit_for_small_items():
    # Bin:      A   B   B   C   C   A   D  C
    lengths = [70, 60, 40, 55, 35, 30, 30, 9]
    assert place(lengths, 100) == (
        [0, 1, 1, 2, 2, 0, 3, 2],
        [0, 0, 60, 0, 55, 70, 0, 90],
    )


def test_rejects_length_exceeding_capacity():
    with pytest.raises(ValueError):
        place([101], 100)


def test_pooled_packing_is_efficient_and_independent_of_partitioning(spark, rng):
    chunks_df = table(
        spark,
        PIECE_SCHEMA,
        [(n, 0, min(2048, int(rng.lognormvariate(6, 1)) + 1)) for n in range(8000)],
    )
    packed_df = pack_chunks(chunks_df, 2048, pool_size=2000)
    token_counts = count_tokens_per_sequence(packed_df, 2048)
    assert len(token_counts) < 1.005 * token_counts.total() / 2048
    assert collect_sorted(packed_df) == collect_sorted(
        pack_chunks(chunks_df.repartition(7), 2048, pool_size=2000)
    )


def test_documents_can_be_reconstructed_from_sequences(
    spark, rng, vocabulary, library_tokenizer
):
    texts = [
        None,
        "",
        "a " * 15,
        "a " * 16,
        "a " * 31,
        random_sentence(rng, 5000),
        *(random_sentence(rng, n % 9) for n in range(60)),
    ]
    packed_df = pack_chunks(
        split_into_chunks(documents(spark, texts), vocabulary, 16, 0), 16
    )
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    restored_tokens = [[] for _ in texts]
    for doc_id, chunk_index, start, length, sequence_id, offset in collect_sorted(
        packed_df.drop("ids")
    ):
        assert start == 16 * chunk_index == len(restored_tokens[doc_id]) and length > 0
        restored_tokens[doc_id] += sequences[sequence_id][offset : offset + length]
    assert restored_tokens == [
        [*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark, vocabulary):
    docs_df = table(
        spark,
        f"{DOCUMENT_SCHEMA}, length string, ids int",
        [(None, "a b", "x", 1), *[(1, "a", None, 1)] * 2],
    )
    assert collect_sorted(
        split_into_chunks(docs_df, vocabulary, 8, 0), "doc_id", "length"
    ) == [(None, 3), (1, 2), (1, 2)]
    chunks_df = table(
        spark,
        f"{PIECE_SCHEMA}, offset string",
        [(None, None, 5, "x"), (1, 0, None, "x"), *[(2, 0, 4, None)] * 2],
    )
    assert sorted(count_tokens_per_sequence(pack_chunks(chunks_df, 8), 8).values()) == [
        5,
        8,
    ]
    assert (
        pack_chunks(split_into_chunks(docs_df.limit(0), vocabulary, 8, 0), 8).collect()
        == []
    )
