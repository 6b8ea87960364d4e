"""Tests for the CLI on a small corpus of synthetic texts, turns and labels."""

import os
from pathlib import Path

import pytest

from starmart.llm.__main__ import main
from starmart.llm.bpe import DEFAULT_VOCABULARY
from tests.llm.corpus import DOCUMENT_SCHEMA, random_sentence, table
from tests.support import collect_sorted


@pytest.fixture
def texts(rng):
    return [random_sentence(rng, 30) for _ in range(4)] * 2


@pytest.fixture
def run(spark, tmp_path, texts):
    """Return a function that runs a command on the corpus or an earlier command's output and reads the result."""
    schema = f"{DOCUMENT_SCHEMA}, toxic int, quality int, vec_id long, embedding array<float>, conv_id long, turn int"
    rows = [
        (n, text, n % 2, 1 - n % 2, n, [n, 1.0], n // 4, n, "user")
        for n, text in enumerate(texts)
    ]
    table(spark, f"{schema}, role string", rows, 1).write.parquet(
        str(tmp_path / "corpus")
    )

    def run_command(command, *options, source="corpus"):
        main([command, *map(str, [tmp_path / source, tmp_path / command, *options])])
        return spark.read.parquet(str(tmp_path / command))

    return run_command


def test_shard_fingerprint_and_format_chats_commands(run):
    assert collect_sorted(run("shard", "--shards", 2).groupBy("shard").count()) == [
        (0, 4),
        (1, 4),
    ]
    assert run("fingerprint").select("fingerprint").distinct().count() == 4
    assert collect_sorted(run("format-chats"), "conv_id", "part") == [(0, 0), (1, 0)]


def test_scores_match_labels(run, tmp_path):
    toxic_df = run("score-toxicity", "--labels", tmp_path / "corpus").filter(
        "toxicity > 0.5"
    )
    high_quality_df = run("score-quality", "--labels", tmp_path / "corpus").filter(
        "quality > 0.5"
    )
    assert collect_sorted(toxic_df, "doc_id") == [(1,), (3,), (5,), (7,)]
    assert collect_sorted(high_quality_df, "doc_id") == [(0,), (2,), (4,), (6,)]


@pytest.mark.parametrize("command", ["dedup-lines", "dedup-documents"])
def test_dedup_keeps_first_occurrence(run, texts, command):
    assert collect_sorted(run(command).filter("text != ''"), "doc_id", "text") == list(
        enumerate(texts[:4])
    )


def test_search_uses_prebuilt_index(run, tmp_path):
    run("index")
    matches_df = run("search", "--index", tmp_path / "index", "--k", 1)
    assert collect_sorted(matches_df, "query_id", "vec_id") == [
        (0, 1),
        *((n, 7) for n in range(1, 7)),
        (7, 6),
    ]


def test_token_commands_with_byte_and_word_bpe(run, texts):
    byte_bpe_path, word_bpe_path = (
        Path(os.environ["TOKENIZER_DIR"], name)
        for name in ("byte_bpe_50k.json", DEFAULT_VOCABULARY)
    )
    run("encode", "--vocabulary", byte_bpe_path)
    assert collect_sorted(
        run("decode", "--vocabulary", byte_bpe_path, source="encode"), "doc_id", "text"
    ) == list(enumerate(texts))
    [sequence] = run("pack", "--vocabulary", word_bpe_path).collect()
    assert sorted(sequence.doc_ids) == list(range(8))
