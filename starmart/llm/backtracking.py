"""Backtracking byte-pair encoding that avoids replaying the merges (van Antwerpen and Neubeck, 2024).

A token sequence is the encoding of its text if and only if every adjacent pair is compatible, meaning that
encoding the pair's text alone yields the same two tokens. The encoder tries the longest match at each position,
falls back to shorter ones if it is incompatible with the previous token, and backtracks when none remain.
Dead-end positions are never revisited, so encoding takes linear time. Each step is vectorised across all words
in a batch.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from starmart.llm.arrays import GOLDEN_RATIO, span_indices

NONE = -1
# Longer words are split into chunks of this many symbols, encoded in parallel and repaired at the boundaries.
STRETCH = 256

_SLOT_BITS = 20


def _pack_pair(left: int, right: int) -> int:
    return left << 31 | right


def _pack_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _pack_pair(left.astype(np.int64), right)


class Automaton:
    """Aho-Corasick automaton over reversed tokens. Scans words backwards for the longest match at each position."""

    def __init__(self, token_symbols: dict[int, tuple[int, ...]]):
        # Build the trie breadth-first so that the failure link targets of each new state are already complete.
        children: dict[int, int] = {}
        failure, longest = [0], [NONE]
        token_states = dict.fromkeys(token_symbols, 0)
        for depth in range(1, max(map(len, token_symbols.values())) + 1):
            token_states = {
                token: state
                for token, state in token_states.items()
                if len(token_symbols[token]) >= depth
            }
            for token, state in token_states.items():
                symbol = token_symbols[token][-depth]
                if _pack_pair(state, symbol) not in children:
                    # Every symbol is a token, so beyond depth 1 the failure links always reach a valid transition.
                    fallback = failure[state]
                    while fallback and _pack_pair(fallback, symbol) not in children:
                        fallback = failure[fallback]
                    failure.append(children.get(_pack_pair(fallback, symbol), 0))
                    longest.append(longest[failure[-1]])
                    children[_pack_pair(state, symbol)] = len(children) + 1
                token_states[token] = children[_pack_pair(state, symbol)]
                if len(token_symbols[token]) == depth:
                    longest[token_states[token]] = token
        self._edges = pd.Index(np.fromiter(children, np.int64))
        self._failure = np.array(failure, np.int32)
        self._longest = np.array(longest, np.int32)

    def longest_tokens(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the longest token that starts at each position in the given spans and ends within its span."""
        matches = np.full(len(symbols) + 1, NONE, np.int32)
        positions, states = ends - 1, np.zeros_like(ends)
        while len(positions):
            # Edge n leads to state n + 1, so a missing edge (-1) maps to the root state 0.
            children = (
                self._edges.get_indexer(_pack_pairs(states, symbols[positions])) + 1
            )
            has_edge = children > 0
            matches[positions] = self._longest[children]
            states = np.where(has_edge, children, self._failure[states])
            positions = positions - has_edge
            active = np.flatnonzero(positions >= starts)
            positions = positions[active]
            states = states[active]
            starts = starts[active]
        return matches


class CompatibilityTable:
    """Checks whether two tokens can be adjacent. Results are computed lazily and stored in a fixed-size cache."""

    def __init__(self, merges: np.ndarray, size: int):
        self._merges = pd.Index(_pack_pairs(merges[:, 0], merges[:, 1]))
        self._left, self._right, self._rank = np.full((3, size), NONE, np.int32)
        merged = merges[:, 2]
        self._left[merged], self._right[merged], self._rank[merged] = (
            merges[:, 0],
            merges[:, 1],
            np.arange(len(merged)),
        )
        self._verdicts: np.ndarray | None = None

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self._verdicts is None:
            self._verdicts = np.full(1 << _SLOT_BITS, NONE, np.int64)
        pairs = _pack_pairs(left, right)
        slots = (
            pairs.view(np.uint64) * GOLDEN_RATIO >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)
        entries = self._verdicts[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            compatible = self.stay_apart(
                left[misses], right[misses], np.full(len(misses), len(self._merges))
            )
            self._verdicts[slots[misses]] = entries[misses] = (
                pairs[misses] << 1 | compatible
            )
        return (entries & 1).astype(bool)

    def stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return True for each token pair whose boundary is not crossed by a merge with rank below `rank_limit`.

        Undoes the merges that built both tokens in reverse rank order. Each pair exposed at the boundary must
        not take priority over the merge just undone. Ties in rank go to the leftmost merge.
        """
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            boundary_rank = self._merges.get_indexer(_pack_pairs(left, right))
            would_merge = (boundary_rank != NONE) & (boundary_rank < rank_limit)
            compatible[pending[would_merge]] = False
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            left_is_later = left_rank > right_rank
            rank_limit = np.where(left_is_later, left_rank, right_rank + 1)
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
            active = np.flatnonzero(~would_merge & (right != NONE))
            pending = pending[active]
            left = left[active]
            right = right[active]
            rank_limit = rank_limit[active]
        return compatible


class BacktrackingEncoder:
    """BPE encoder over the base alphabet `symbols`, with merges given as (left, right, result) in rank order."""

    def __init__(self, symbols: Sequence[int], merges: Sequence[tuple[int, int, int]]):
        merge_table = np.array(merges, np.int32).reshape(-1, 3)
        vocab_size = max(*symbols, merge_table.max(initial=0)) + 1
        self._table = CompatibilityTable(merge_table, vocab_size)
        reachable = self._table.stay_apart(
            merge_table[:, 0], merge_table[:, 1], np.arange(len(merge_table))
        )

        # Skip unreachable tokens: a token whose own text encodes to something else can never be produced.
        seen = set(symbols)
        token_symbols = {symbol: (symbol,) for symbol in symbols}
        for (left, right, token), is_reachable in zip(merges, reachable.tolist()):
            if token in seen or left not in seen or right not in seen:
                raise ValueError("Each merge must make a new token out of earlier ones")
            seen.add(token)
            if is_reachable and left in token_symbols and right in token_symbols:
                token_symbols[token] = token_symbols[left] + token_symbols[right]

        token_ids = {sequence: token for token, sequence in token_symbols.items()}
        self._length = np.zeros(vocab_size, np.int32)
        self._shorter = np.full(vocab_size, NONE, np.int32)
        for token, sequence in token_symbols.items():
            prefixes = (sequence[:length] for length in range(len(sequence) - 1, 0, -1))
            self._length[token] = len(sequence)
            self._shorter[token] = next(
                (token_ids[prefix] for prefix in prefixes if prefix in token_ids), NONE
            )
        self._automaton = Automaton(token_symbols)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of words and return the flat token ids and per-word offsets."""
        is_word_boundary = np.zeros(len(symbols) + 1, bool)
        is_word_boundary[offsets] = True
        num_splits = np.maximum(np.diff(offsets) - 1, 0) // STRETCH
        splits = np.repeat(offsets[:-1], num_splits) + STRETCH * span_indices(
            np.ones_like(num_splits), num_splits
        )
        bounds = np.sort(np.concatenate([np.flatnonzero(is_word_boundary), splits]))
        end_tokens = np.full(len(symbols) + 1, NONE, np.int32)
        self._encode_spans(symbols, bounds[:-1], bounds[1:], end_tokens)

        radius = 2
        while len(splits):
            splits = self._mend(
                symbols, offsets, splits[~is_word_boundary[splits]], radius, end_tokens
            )
            radius *= 2
        end_positions = np.flatnonzero(end_tokens != NONE)
        return end_tokens[end_positions], np.searchsorted(
            end_positions, offsets, "right"
        )

    def _encode_spans(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        end_tokens: np.ndarray,
    ) -> None:
        """Encode each span independently, writing each token to `end_tokens` at its end position."""
        longest = self._automaton.longest_tokens(symbols, starts, ends)
        dead_end = np.zeros(len(symbols) + 1, bool)
        pos, tokens = starts, longest[starts]
        while len(pos):
            prev_tokens = end_tokens[pos]
            next_pos = pos + self._length[tokens]
            valid = ~dead_end[next_pos]
            interior = np.flatnonzero(valid & (pos > starts))
            valid[interior] = self._table.allows(
                prev_tokens[interior], tokens[interior]
            )
            end_tokens[next_pos[valid]] = tokens[valid]
            pos = np.where(valid, next_pos, pos)
            tokens = np.where(valid, longest[next_pos], self._shorter[tokens])

            active = pos < ends
            backtrack = np.flatnonzero(active & (tokens == NONE))
            dead_end[pos[backtrack]], end_tokens[pos[backtrack]] = True, NONE
            tokens[backtrack] = prev_tokens[backtrack]
            pos[backtrack] -= self._length[prev_tokens[backtrack]]
            active = np.flatnonzero(active)
            pos = pos[active]
            tokens = tokens[active]
            starts = starts[active]
            ends = ends[active]

    def _mend(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        splits: np.ndarray,
        radius: int,
        end_tokens: np.ndarray,
    ) -> np.ndarray:
        """Re-encode `radius` tokens on both sides of each incompatible split point and return the new split points."""
        bounds = np.append(0, np.flatnonzero(end_tokens != NONE))
        indices = np.searchsorted(bounds, splits)
        indices = indices[
            ~self._table.allows(end_tokens[splits], end_tokens[bounds[indices + 1]])
        ]
        if not len(indices):
            return indices
        word_indices = np.searchsorted(offsets, bounds[indices])
        starts = np.maximum(
            bounds.take(indices - radius, mode="clip"), offsets[word_indices - 1]
        )
        ends = np.minimum(
            bounds.take(indices + radius, mode="clip"), offsets[word_indices]
        )
        disjoint = starts[1:] >= ends[:-1]
        starts = starts[np.append(True, disjoint)]
        ends = ends[np.append(disjoint, True)]
        end_tokens[span_indices(starts + 1, ends - starts)] = NONE
        self._encode_spans(symbols, starts, ends, end_tokens)
        return np.union1d(starts, ends)
