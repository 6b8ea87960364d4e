"""Tests for the predefined queries on the sample corpus."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

from starmart.llm import queries, sql
from tests.support import assert_matches_sql, connect, data_folder, collect_sorted


@pytest.fixture(scope="module")
def texts(sample_folder):
    return dict(
        connect(sample_folder)
        .execute("SELECT doc_id, text FROM documents ORDER BY doc_id")
        .fetchall()
    )


@pytest.fixture(scope="module")
def token_ids(texts, library_tokenizer):
    return {
        doc_id: library_tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    "query", [queries.nearest_embeddings, queries.similar_documents]
)
def test_query_matches_reference_sql(spark, sample_folder, query):
    assert_matches_sql(
        query(spark, sample_folder), getattr(sql, query.__name__.upper()), sample_folder
    )


def test_shard_manifest(spark, sample_folder, texts):
    manifest = collect_sorted(queries.document_shards(spark, sample_folder))
    shard_sizes = Counter()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert [row[:3] for row in manifest] == expected
    for _, size, _, _, shard, _, _ in manifest:
        shard_sizes[shard] += size
    assert max(
        abs(shard_sizes[shard] - shard_sizes.total() / 16) for shard in range(16)
    ) <= max(row[1] for row in expected)


@pytest.mark.parametrize(
    "query, label, folds, fold",
    [
        (queries.toxicity_scores, "toxic", 4, 2),
        (queries.quality_scores, "quality", 5, 0),
    ],
)
def test_accuracy_on_held_out_labels(spark, query, label, folds, fold):
    folder = data_folder("sf0.1")
    labels = dict(
        connect(folder).execute(f"SELECT doc_id, {label} FROM labels").fetchall()
    )
    scored_rows = query(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in scored_rows
    )
    for label_value in 0, 1:
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label_value
        ]
        assert np.mean([row.predicted == label_value for row in held_out_rows]) > 0.9


def test_line_dedup_keeps_each_line_exactly_once(spark, sample_folder, texts):
    def count_non_blank_lines(doc_texts):
        return Counter(
            line
            for text in doc_texts
            for line in map(str.strip, text.split("\n"))
            if line
        )

    before = count_non_blank_lines(texts.values())
    after = count_non_blank_lines(
        row.text
        for row in queries.without_repeated_lines(spark, sample_folder).collect()
    )
    assert max(before.values()) > 1 and after == dict.fromkeys(before, 1)


def test_packing_manifest(spark, sample_folder, token_ids):
    expected = []
    for doc_id, ids in token_ids.items():
        for chunk_index, start in enumerate(range(0, len(ids) + 1, 2048)):
            chunk_tokens = np.array([*ids, 0][start : start + 2048], "<u4")
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk_tokens),
                    zlib.crc32(chunk_tokens),
                )
            )
    manifest = collect_sorted(queries.packed_documents(spark, sample_folder))
    assert [row[:5] for row in manifest] == expected
    assert (
        len({row[5] for row in manifest})
        < 1.01 * sum(row[3] for row in expected) / 2048
    )


def test_token_round_trip(spark, sample_folder, token_ids, library_tokenizer):
    assert collect_sorted(queries.token_round_trip(spark, sample_folder)) == [
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(library_tokenizer.decode(ids, False).encode()).hexdigest(),
        )
        for doc_id, ids in token_ids.items()
    ]
