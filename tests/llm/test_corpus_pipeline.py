"""Tests for the pipeline stages on the sample corpus and synthetic edge-case documents."""

import pytest

import corpus_pipeline
from starmart.llm import queries
from starmart.storage.scratch import checkpoint
from tests.llm.corpus import random_sentence, table, random_words
from tests.support import collect_sorted

COLUMNS = "doc_id long, text string, n_chars long, removed_lines string, score string"


@pytest.fixture(scope="module", autouse=True)
def models_trained_once(spark, sample_folder):
    with pytest.MonkeyPatch.context() as patch:
        for name in "toxicity_model", "quality_model":
            model = getattr(queries, name)(spark, sample_folder)
            patch.setattr(queries, name, lambda *_, model=model: model)
        yield


def make_docs_with_extra_columns(spark, rows):
    return table(
        spark,
        COLUMNS,
        [
            (doc_id, text, text and len(text) or None, "own", None)
            for doc_id, text in rows
        ],
    )


def test_each_stage_processes_previous_stage_output(spark, sample_folder, monkeypatch):
    stage_dfs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "checkpoint",
        lambda df: stage_dfs.append(checkpoint(df)) or stage_dfs[-1],
    )
    packed_df = corpus_pipeline.run(spark, sample_folder)
    docs_df, labels_df = (
        queries.read_table(spark, sample_folder, name)
        for name in ("documents", "labels")
    )
    assert (
        all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs[:-1])
        and packed_df is stage_dfs[-1]
    )

    def collect_ids(df):
        return set(collect_sorted(df, "doc_id"))

    non_toxic_ids, high_quality_ids, line_dedup_ids, near_dedup_ids, packed_ids = map(
        collect_ids, stage_dfs
    )
    assert (
        collect_ids(docs_df)
        > non_toxic_ids
        > high_quality_ids
        > line_dedup_ids
        >= near_dedup_ids
        == packed_ids
    )
    clean_ids, toxic_ids, low_quality_ids = (
        collect_ids(labels_df.filter(condition))
        for condition in ("toxic = 0 AND quality = 1", "toxic = 1", "quality = 0")
    )
    assert len(clean_ids & high_quality_ids) > 0.97 * len(clean_ids)
    assert len(toxic_ids & non_toxic_ids) < 0.2 * len(toxic_ids) and len(
        low_quality_ids & high_quality_ids
    ) < 0.1 * len(low_quality_ids)


def test_line_dedup_recounts_characters_and_drops_only_emptied_documents(
    spark, rng, sample_folder
):
    line = random_sentence(rng, 30)
    docs_df = make_docs_with_extra_columns(
        spark, [(1, line), (2, f"\n{line}"), (3, f"{line}\né"), (4, None), (5, "")]
    )
    deduplicated_df = corpus_pipeline.remove_repeated_lines(
        spark, docs_df, sample_folder
    )
    assert collect_sorted(deduplicated_df) == collect_sorted(
        make_docs_with_extra_columns(spark, [(1, line), (3, "é"), (4, None), (5, "")])
    )


def test_drops_near_duplicates_without_shared_lines(spark, rng, sample_folder):
    text = " ".join(random_words(rng, 100))
    docs_df = make_docs_with_extra_columns(
        spark, [(2, text), (1, f"{text} more"), (3, random_sentence(rng, 100))]
    )
    assert collect_sorted(
        corpus_pipeline.drop_near_duplicates(spark, docs_df, sample_folder), "doc_id"
    ) == [(1,), (3,)]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, rng, sample_folder, name, stage
):
    docs_df = make_docs_with_extra_columns(
        spark,
        [
            (None, None),
            (1, None),
            (2, ""),
            (3, "twin"),
            (3, "twin"),
            (4, random_sentence(rng, 60_000)),
        ],
    )
    result_df = stage(spark, docs_df, sample_folder)
    if stage is corpus_pipeline.pack:
        assert collect_sorted(
            result_df.filter("piece = 0"), "doc_id"
        ) == collect_sorted(docs_df, "doc_id")
    else:
        assert result_df.dtypes == docs_df.dtypes and set(
            collect_sorted(result_df)
        ) <= set(collect_sorted(docs_df))
    assert stage(spark, docs_df.limit(0), sample_folder).collect() == []
