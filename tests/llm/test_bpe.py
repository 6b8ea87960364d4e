import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import backtracking
from starmart.llm.arrays import lengths_to_offsets
from starmart.llm.bpe import DEFAULT_VOCABULARY, ByteBpe, WordBpe, decode, encode
from tests.llm.corpus import DOCUMENT_SCHEMA, random_sentence, table
from tests.support import collect_sorted

TEXT_FRAGMENTS = [
    *"astAZ'  \t\n\x0b\x1c\x00\x8509.!<|>éÉßÞ×İΣǅ́ 中😀٣½",
    "'ll",
    "'RE",
    "</w>",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def lossless():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return ByteBpe(path), Tokenizer.from_file(str(path))


def ids_of(encoded: bytes) -> list[int]:
    return np.frombuffer(encoded, "<u4").tolist()


def replay_merges(word, merges):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    word = list(word)
    while candidates := [
        (ranks[pair], position)
        for position, pair in enumerate(pairwise(word))
        if pair in ranks
    ]:
        rank, position = min(candidates)
        word[position : position + 2] = [merges[rank][2]]
    return word


@pytest.mark.parametrize("stretch", [3, 256])
def test_backtracking_matches_reference_bpe_on_random_merges(rng, monkeypatch, stretch):
    monkeypatch.setattr(backtracking, "STRETCH", stretch)
    for _ in range(25):
        token_by_pair = {}
        for _ in range(40):
            token_by_pair.setdefault(
                tuple(int(rng.random() ** 2 * (3 + len(token_by_pair))) for _ in "lr"),
                3 + len(token_by_pair),
            )
        merges = [(*pair, token) for pair, token in token_by_pair.items()]
        words = [
            rng.choices(range(3), [5, 2, 1], k=rng.randint(0, 40)) for _ in range(100)
        ]
        encoder = backtracking.BacktrackingEncoder(range(3), merges)
        tokens, offsets = encoder.encode(
            np.array(sum(words, [])), lengths_to_offsets([len(word) for word in words])
        )
        assert [tokens[start:end].tolist() for start, end in pairwise(offsets)] == [
            replay_merges(word, merges) for word in words
        ]


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_encode_and_decode_match_library_tokenizer(
    vocabulary, library_tokenizer, texts
):
    expected = [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert list(map(ids_of, encoded.to_pylist())) == expected
    assert vocabulary.decode(encoded).to_pylist() == [
        library_tokenizer.decode(ids, False) for ids in expected
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)),
    st.lists(st.integers(0, 300)),
)
def test_byte_bpe_matches_library_tokenizer_and_round_trips(
    lossless, texts, arbitrary_ids
):
    vocabulary, tokenizer = lossless
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert list(map(ids_of, encoded.to_pylist())) == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in texts
    ]
    assert vocabulary.decode(encoded).to_pylist() == texts
    arbitrary_encoded = pa.array([np.array(arbitrary_ids, "<u4").tobytes()])
    assert vocabulary.decode(arbitrary_encoded).to_pylist() == [
        tokenizer.decode(arbitrary_ids, False)
    ]


def test_byte_bpe_round_trips_documents(spark, rng, lossless):
    texts = [
        None,
        "",
        " \n",
        "It's  Twin\r\n\té ",
        random_sentence(rng, 20_000),
        " " * 5_000,
    ]
    decoded_df = decode(
        encode(table(spark, DOCUMENT_SCHEMA, enumerate(texts), 1), lossless[0]),
        lossless[0],
    )
    assert collect_sorted(decoded_df, "doc_id", "decoded") == [
        (doc_id, text or "") for doc_id, text in enumerate(texts)
    ]


def test_handles_edge_case_rows_and_column_name_collisions(
    spark, rng, vocabulary, library_tokenizer, tiny_batches
):
    texts = [
        None,
        "",
        " \n",
        "Twin",
        "Twin",
        random_sentence(rng, 100_000),
        "a" * 200_000,
        random_sentence(rng, 9000).replace(" ", ""),
    ]
    docs_df = table(
        spark,
        f"{DOCUMENT_SCHEMA}, ids int, decoded int",
        [(n, text, 1, None) for n, text in enumerate(texts)],
        1,
    )
    for doc_id, _, ids, decoded in collect_sorted(
        decode(encode(docs_df, vocabulary), vocabulary)
    ):
        expected = library_tokenizer.encode(
            texts[doc_id] or "", add_special_tokens=False
        ).ids
        assert ids_of(ids) == expected and decoded == library_tokenizer.decode(
            expected, False
        )
    assert decode(encode(docs_df.limit(0), vocabulary), vocabulary).collect() == []


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    encoded_df = table(
        spark,
        "ids binary",
        [(None,), (np.array([0, 2**32 - 1, 49407], "<u4").tobytes(),)],
    )
    assert collect_sorted(decode(encoded_df, vocabulary), "decoded") == [
        ("",),
        ("! <|endoftext|>",),
    ]


def test_rejects_incompatible_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        WordBpe(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="as they are"):
        ByteBpe(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
