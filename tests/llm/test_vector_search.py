import math

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import vector_search
from starmart.llm.vector_search import VectorIndex, quantize_vector, top_inner_products
from tests.llm.corpus import table
from tests.support import collect_sorted

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id) for score, vec_id in scores
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    "spread, blocks",
    [(1, {}), (40, {"index_block": 90, "query_block": 7}), (10**10, {})],
)
def test_top_k_matches_brute_force_with_many_ties(spark, rng, spread, blocks):
    vectors = [[round(rng.gauss(0, spread)) for _ in range(9)] for _ in range(400)]
    rows = [
        (i - 50, vectors[0] if i % 3 == 0 else vector)
        for i, vector in enumerate(vectors)
    ]
    result_df = top_inner_products(
        table(spark, VECTOR_SCHEMA, rows),
        table(spark, VECTOR_SCHEMA, rows[::10]),
        5,
        **blocks,
    )
    assert collect_sorted(result_df) == list(brute_force_top_k(rows, rows[::10], 5))


@pytest.mark.parametrize("size", [0, 200])
def test_index_is_searchable_after_save_and_load(
    spark, rng, tmp_path, monkeypatch, size
):
    monkeypatch.setattr(vector_search, "LEAST_QUERY_BLOCK", 10)
    rows = [
        (vec_id, [rng.randint(-9, 9) for _ in range(6)]) for vec_id in range(size + 30)
    ]
    index_rows, query_rows = rows[:size], rows[size:]
    VectorIndex.build(table(spark, VECTOR_SCHEMA, index_rows), block=70).save(
        str(tmp_path / "index")
    )
    result_df = VectorIndex.load(spark, str(tmp_path / "index")).search(
        table(spark, VECTOR_SCHEMA, query_rows), 3
    )
    assert collect_sorted(result_df) == list(
        brute_force_top_k(index_rows, query_rows, 3)
    )


def test_search_prunes_most_candidates_before_exact_scoring(monkeypatch):
    vectors = np.floor(np.random.default_rng(0).normal(0, 8, (5000, 64))).astype(
        np.int64
    )
    arrow_table = pa.table(
        {
            "id": np.arange(5000),
            "vector": list(vectors),
            "block": np.zeros(5000, np.int32),
        }
    )
    scored_counts = []
    original_exact_scores = vector_search._exact_scores
    monkeypatch.setattr(
        vector_search,
        "_exact_scores",
        lambda *args: scored_counts.append(len(args[0]))
        or original_exact_scores(*args),
    )
    index_block = vector_search._index_block(arrow_table)
    query_block = vector_search._pack_block(arrow_table[:50])
    vector_search._search_block(
        index_block.to_struct_array()[0], query_block.to_struct_array()[0], 20
    )
    assert sum(scored_counts) < 0.05 * 50 * 5000


def test_search_handles_edge_case_rows_and_column_name_collisions(spark):
    valid_rows = [
        (1, [1, 2, 3]),
        (2, [4]),
        (3, []),
        (4, [-128, 128]),
        (5, [-(2**63), 2**63 - 1]),
    ]
    invalid_rows = [(None, [9]), (6, None), (7, [1, None]), (2, [4]), (2, [5])]
    df = table(
        spark,
        f"{VECTOR_SCHEMA}, score string, block int",
        [(*row, "s", 1) for row in valid_rows + invalid_rows],
    )
    assert collect_sorted(top_inner_products(df, df, 20)) == list(
        brute_force_top_k(valid_rows, valid_rows, 20)
    )
    assert top_inner_products(df.limit(0), df, 1).collect() == []
    assert top_inner_products(df, df.limit(0), 1).collect() == []
    assert top_inner_products(df.limit(1), df.limit(1), 1).collect() == []


def test_quantize_vector_floors_components_and_requires_finite_values(spark):
    vectors = [[0.5, -0.001, 0.999], [1.0, None], [math.nan], [-math.inf], None, []]
    df = table(spark, "n int, embedding array<float>", enumerate(vectors))
    quantized_rows = collect_sorted(df.select("n", quantize_vector("embedding", 64)))
    assert [vector for _, vector in quantized_rows] == [[32, -1, 63], *[None] * 4, []]
