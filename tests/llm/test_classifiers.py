import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import classifier, quality, toxicity
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    random_sentence,
    table,
    random_words,
)
from tests.support import collect_sorted

# Synthetic insults, plus misspellings that never appear in the training data.
INSULTS = ["snorkwaddle", "grumplefritz"]
MISSPELLED = ["snorkwadle", "SN0RKWADDLE", "grumplefrittz", "gr*mplefritz"]

LABEL_SCHEMA = "doc_id long, toxic int, quality int"


def make_fast_recipe(recipe):
    return replace(
        recipe, hasher=replace(recipe.hasher, bucket_bits=16), min_steps=1500
    )


def make_text_with_word(rng, word):
    words = random_words(rng, 40)
    words[rng.randrange(40)] = word
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(1)
    texts = [
        (
            make_text_with_word(rng, rng.choice(INSULTS))
            if doc_id % 4 == 0
            else random_sentence(rng, 40)
        )
        for doc_id in range(400)
    ]
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(doc_id % 4 == 0), None) for doc_id in range(400)],
    )
    return toxicity.train_toxicity_model(
        documents(spark, texts), labels_df, make_fast_recipe(toxicity.RECIPE)
    )


def test_drops_unseen_misspellings_and_keeps_clean_texts(spark, rng, toxicity_model):
    clean_texts = [random_sentence(rng, 40) for _ in range(50)]
    docs_df = documents(
        spark, [*clean_texts, *(make_text_with_word(rng, word) for word in MISSPELLED)]
    )
    assert collect_sorted(toxicity.drop_toxic(docs_df, toxicity_model)) == list(
        enumerate(clean_texts)
    )


def test_score_is_softmax_of_mean_embedding_logits(spark, rng, toxicity_model):
    model = toxicity_model
    texts = [
        random_sentence(rng, 9),
        make_text_with_word(rng, "snorkw"),
        "",
        "ünï cödé 中文",
    ]
    bags = model.hasher.bags(pa.array(texts))
    embeddings = np.zeros((2**16, model.output.shape[1]))
    embeddings[model.buckets] = model.embeddings
    logits = [
        model.output @ (weights @ embeddings[buckets]) + model.bias
        for buckets, weights in bags
    ]
    scores = [
        score
        for _, _, score in collect_sorted(
            toxicity.score_toxicity(documents(spark, texts), model)
        )
    ]
    assert scores == pytest.approx(
        [np.exp(pair[1]) / np.exp(pair).sum() for pair in logits], rel=1e-3
    )


def test_save_and_load_preserve_scores(spark, rng, toxicity_model, tmp_path):
    toxicity_model.save(spark, str(tmp_path / "model"))
    loaded_model = classifier.SubwordClassifier.load(spark, str(tmp_path / "model"))
    docs_df = documents(
        spark, [random_sentence(rng, 9), make_text_with_word(rng, INSULTS[0])]
    )
    assert collect_sorted(
        toxicity.score_toxicity(docs_df, loaded_model)
    ) == collect_sorted(toxicity.score_toxicity(docs_df, toxicity_model))


def test_quality_filter_generalizes_to_unseen_words(spark, rng):
    def make_low_quality_text(kind):
        words = random_words(rng, 40)
        return [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(word for word in words[:5] for _ in range(8)),
        ][kind]

    texts = [
        random_sentence(rng, 40) if doc_id % 2 else make_low_quality_text(doc_id % 3)
        for doc_id in range(400)
    ]
    labels_df = table(
        spark, LABEL_SCHEMA, [(doc_id, None, doc_id % 2) for doc_id in range(300)]
    )
    model = quality.train_quality_model(
        documents(spark, texts), labels_df, make_fast_recipe(quality.CLASSIFIER_CONFIG)
    )
    assert collect_sorted(
        quality.drop_low_quality(documents(spark, texts), model), "doc_id"
    ) == list(zip(range(1, 400, 2)))


@pytest.mark.parametrize("score", [toxicity.score_toxicity, quality.score_quality])
def test_handles_edge_case_rows_and_column_name_collisions(
    spark, rng, toxicity_model, score
):
    clean_text = random_sentence(rng, 100_000)
    texts = [
        None,
        "",
        " \n",
        "twin",
        "twin",
        clean_text,
        f"{clean_text} {' '.join(INSULTS * 2000)}",
    ]
    docs_df = table(
        spark,
        f"{DOCUMENT_SCHEMA}, score string, place int",
        [(None, text, "x", n) for n, text in enumerate(texts)],
    )
    scores = [
        value
        for _, value in collect_sorted(
            score(docs_df, toxicity_model, "score"), "place", "score"
        )
    ]
    assert 0 < scores[0] == scores[1] == scores[2] < 1 and scores[3] == scores[4]
    assert scores[5] < 0.3 < scores[6]
    assert score(docs_df.limit(0), toxicity_model).collect() == []


def test_training_sample_is_bounded_and_ignores_partitioning_and_invalid_labels(spark):
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [(None, "nameless"), *((n, f"{n:03}" * (1 + 4 * (n % 2))) for n in range(100))]
        * 2,
    )
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [(None, 1, 1), (0, None, 1), (1, 7, 1), *((n, n % 2, 1) for n in range(2, 100))]
        * 2,
    )
    recipe = replace(toxicity.RECIPE, sample_documents=10, sample_bytes=60)
    first_sample, second_sample = (
        collect_sorted(
            classifier.sample_training_data(
                docs_df.repartition(num_partitions),
                labels_df.repartition(num_partitions),
                "toxic",
                recipe,
            )
        )
        for num_partitions in (1, 5)
    )
    assert (
        first_sample == second_sample
        and [label for label, _, _ in first_sample] == [0] * 10 + [1] * 4
    )


@pytest.mark.parametrize(
    "train, recipe",
    [
        (toxicity.train_toxicity_model, toxicity.RECIPE),
        (quality.train_quality_model, quality.CLASSIFIER_CONFIG),
    ],
)
@pytest.mark.parametrize(
    "labels, low, high", [([], 0.5, 0.5), ([(0, 1, 1), (1, 1, 1)], 0.8, 1)]
)
def test_training_handles_missing_classes(spark, train, recipe, labels, low, high):
    docs_df = documents(spark, ["some words", None])
    model = train(docs_df, table(spark, LABEL_SCHEMA, labels), make_fast_recipe(recipe))
    assert all(
        low <= score <= high
        for (score,) in collect_sorted(docs_df.select(model.probability("text")))
    )
