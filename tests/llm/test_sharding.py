from collections import Counter, defaultdict

import pytest

from starmart.llm.sharding import shard_by_bytes, write_shards
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, random_sentence, table
from tests.support import get_physical_plan, collect_sorted


def assert_contiguous_slots(sharded_df):
    assignments = collect_sorted(sharded_df, "shard", "slot")
    counts = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


@pytest.mark.parametrize("shards", [3, 16])
def test_shard_sizes_are_within_tolerance_despite_duplicate_skew(spark, rng, shards):
    duplicate_text = random_sentence(rng, 8)
    texts = [
        duplicate_text if doc_id % 3 == 0 else random_sentence(rng, rng.randint(1, 15))
        for doc_id in range(12_000)
    ]
    sharded_df = shard_by_bytes(documents(spark, texts), shards)
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for _, text, shard, _ in sharded_df.collect():
        shard_sizes[shard] += len(text.encode()) + 1
        shards_by_text[text].add(shard)
    assert sorted(shard_sizes) == list(range(shards))
    assert all(
        size == pytest.approx(shard_sizes.total() / shards, rel=0.01)
        for size in shard_sizes.values()
    )
    assert {text for text in shards_by_text if len(shards_by_text[text]) > 1} == {
        duplicate_text
    }
    assert_contiguous_slots(sharded_df)


def test_sharding_shuffles_once_and_is_independent_of_partitioning(spark, rng):
    docs_df = documents(spark, [random_sentence(rng, 5) for _ in range(300)])
    sharded_df = shard_by_bytes(docs_df, 4)
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    assert collect_sorted(sharded_df) == collect_sorted(
        shard_by_bytes(docs_df.repartition(5), 4)
    )


def test_output_files_preserve_slot_order(spark, rng, tmp_path):
    write_shards(
        shard_by_bytes(
            documents(spark, [random_sentence(rng, 5) for _ in range(200)]), 2
        ),
        str(tmp_path / "out"),
    )
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    slots = [
        row.slot for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert len(files) > 1 and slots == list(range(len(slots)))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, None),
        (1, None),
        (2, ""),
        (3, "é" * 1_000_000),
        (4, "twin"),
        (4, "twin"),
    ]
    docs_df = table(
        spark,
        f"{DOCUMENT_SCHEMA}, key string, shard string",
        [(*row, "k", "s") for row in rows],
    )
    sharded_df = shard_by_bytes(docs_df, 16)
    assert collect_sorted(sharded_df, "doc_id", "text", "key") == [
        (*row, "k") for row in rows
    ]
    assert all(0 <= shard < 16 for (shard,) in collect_sorted(sharded_df, "shard"))
    assert_contiguous_slots(sharded_df)


def test_handles_empty_input(spark):
    assert shard_by_bytes(documents(spark, []), 16).collect() == []
