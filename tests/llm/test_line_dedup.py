from itertools import takewhile

import pytest

from starmart.llm import suffix_array
from starmart.llm.line_dedup import remove_repeated_lines, find_repeated_line_runs
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, random_sentence, table
from tests.support import collect_sorted

SEQUENCE_SCHEMA = "sequence long, symbols array<int>"


def common_prefix_length(left, right) -> int:
    return len(list(takewhile(lambda pair: pair[0] == pair[1], zip(left, right))))


def longest_previous_matches(sequences):
    """For each suffix, yield its sequence ID, position and longest common prefix length with any earlier suffix."""
    suffixes = [
        (sequence_id, position, symbols[position:])
        for sequence_id, symbols in sequences
        for position in range(len(symbols))
    ]
    for index, (sequence_id, position, suffix) in enumerate(suffixes):
        yield sequence_id, position, max(
            (
                common_prefix_length(suffix, earlier)
                for _, _, earlier in suffixes[:index]
            ),
            default=0,
        )


def brute_force_deduplicate(texts, min_bytes):
    lines_by_doc = [text.split("\n") for text in texts]
    non_blank_lines = [
        [
            (line_index, line.strip())
            for line_index, line in enumerate(lines)
            if line.strip()
        ]
        for lines in lines_by_doc
    ]
    removed_indices = [set() for _ in texts]
    for doc_id, position, length in longest_previous_matches(
        enumerate([line for _, line in lines] for lines in non_blank_lines)
    ):
        run = non_blank_lines[doc_id][position : position + length]
        if run and sum(len(line.encode()) for _, line in run) >= min_bytes:
            removed_indices[doc_id] |= set(range(run[0][0], run[-1][0] + 1))
    return [
        (
            doc_id,
            "\n".join(
                line
                for line_index, line in enumerate(lines)
                if line_index not in removed_indices[doc_id]
            ),
            len(removed_indices[doc_id]),
        )
        for doc_id, lines in enumerate(lines_by_doc)
    ]


@pytest.fixture
def sequences(rng):
    random_sequences = [
        rng.choices(range(3), [6, 3, 1], k=rng.randint(1, 14)) for _ in range(30)
    ]
    return list(enumerate([*random_sequences, random_sequences[0], [0] * 9, []]))


def test_suffix_ranks_and_lcp_match_brute_force(spark, sequences, monkeypatch):
    monkeypatch.setattr(suffix_array, "FEW_TIES", 5)
    sequences_df = table(spark, SEQUENCE_SCHEMA, sequences)
    sorted_suffixes = sorted(
        ([*symbols[position:], -1 - sequence_id], sequence_id, position)
        for sequence_id, symbols in sequences
        for position in range(len(symbols))
    )
    expected = [
        (
            rank,
            sequence_id,
            position,
            common_prefix_length(suffix, sorted_suffixes[rank - 1][0]) if rank else 0,
        )
        for rank, (suffix, sequence_id, position) in enumerate(sorted_suffixes)
    ]
    assert (
        collect_sorted(
            suffix_array.compute_lcp(
                suffix_array.build_suffix_array(sequences_df), sequences_df
            )
        )
        == expected
    )


def test_finds_repeats_across_suffix_array_blocks(spark, sequences, monkeypatch):
    monkeypatch.setattr(suffix_array, "BLOCK_FAN_IN", 6)
    longest_repeat_by_end = {}
    for sequence_id, position, length in longest_previous_matches(sequences):
        if length:
            longest_repeat_by_end.setdefault(
                (sequence_id, position + length), (sequence_id, position, length)
            )
    repeats_df = suffix_array.find_maximal_repeats(
        table(spark, SEQUENCE_SCHEMA, sequences), block_suffixes=7
    )
    assert collect_sorted(repeats_df) == sorted(longest_repeat_by_end.values())


def test_line_dedup_matches_brute_force(spark, rng):
    line_pool = [
        "a",
        "bb",
        " bb\r",
        "ccc",
        "é" * 4,
        "",
        "  ",
        "a line that is long enough alone",
    ]
    texts = [
        "\n".join(
            rng.choice(line_pool) if rng.random() < 0.9 else random_sentence(rng, 4)
            for _ in range(rng.randint(1, 12))
        )
        for _ in range(60)
    ]
    texts += texts[:5]
    assert collect_sorted(
        remove_repeated_lines(documents(spark, texts), 12)
    ) == brute_force_deduplicate(texts, 12)


def test_keeps_only_first_occurrence_of_frequent_short_line(spark):
    # Synthetic data: a 30-byte footer between unique lines.
    footer = "Subscribe to our news updates!"
    texts = [
        f"Top of page {doc_id}\n{footer}\nEnd of page {doc_id}" for doc_id in range(300)
    ]
    rows_without_footer = [
        (doc_id, f"Top of page {doc_id}\nEnd of page {doc_id}", 1)
        for doc_id in range(1, 300)
    ]
    assert collect_sorted(remove_repeated_lines(documents(spark, texts))) == [
        (0, texts[0], 0),
        *rows_without_footer,
    ]


def test_ignores_short_runs_only_when_min_bytes_is_set(spark):
    menu = "Home\nAbout us\nProducts and services\nContact\nTerms of use"
    texts = [f"First page.\n{menu}", f"{menu}\nSecond page.", "Third page.\nHome"]
    runs_df = find_repeated_line_runs(documents(spark, texts))
    assert collect_sorted(runs_df, "document.id", "first_line", "last_line") == [
        (1, 0, 4),
        (2, 1, 1),
    ]
    runs_df = find_repeated_line_runs(documents(spark, texts), min_bytes=50)
    assert collect_sorted(runs_df, "document.id", "first_line", "last_line") == [
        (1, 0, 4)
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    line = "x" * 60
    repeated_line = "y" * 60
    long_line = "z" * 2_000_000
    rows = [
        (None, f"{line}\nnameless", 1, "a"),
        (1, None, 2, None),
        (2, "", 3, "c"),
        (3, f"kept\n{line}\n{long_line}", 4, "d"),
        (3, f"kept\n{line}\n{long_line}", 4, "d"),
        (4, "\n".join([repeated_line] * 20), 5, "e"),
        (5, long_line, 6, "f"),
    ]
    result_df = remove_repeated_lines(
        table(spark, f"{DOCUMENT_SCHEMA}, removed_lines int, document string", rows)
    )
    assert collect_sorted(result_df) == [
        (None, f"{line}\nnameless", 0, "a"),
        (1, None, 0, None),
        (2, "", 0, "c"),
        (3, f"kept\n{long_line}", 1, "d"),
        (3, f"kept\n{long_line}", 1, "d"),
        (4, repeated_line, 19, "e"),
        (5, "", 1, "f"),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
