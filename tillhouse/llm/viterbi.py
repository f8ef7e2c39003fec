"""Streaming Viterbi segmentation, vectorized across many strings.

A unigram model scores each piece by its log-probability. A BPE model has merge ranks instead, but
its output is the unique segmentation in which every adjacent pair of pieces, re-encoded in
isolation, yields the same two pieces. BPE transitions therefore score zero where this holds and are
disallowed elsewhere, so the same search reproduces the BPE output exactly.

Each string occupies one vector lane, and each step reads one character per lane. A lane stores its
scores and backpointers in a small ring buffer. The boundaries where a piece may still start lie
within the maximum piece length, and everything before their paths converge is committed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import pairwise
from math import inf

import numpy as np

from tillhouse.llm.buffers import value_change_mask

# Result sentinels for a character that does not end a piece and for an out-of-vocabulary character.
INSIDE, UNKNOWN = -1, 0
# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

_NUMBER_BITS, _SLOT_BITS = 21, 22
_MAX_PIECE_LENGTH = 62


class Segmenter:
    """Splits strings into a model's pieces, which are indexed from 1 in the order of ``scores``."""

    def __init__(self, scores: Mapping[str, float], by_merging: bool):
        # A lone surrogate never occurs in valid text, so it can represent any unknown character.
        self._pieces = ["\ud800", *scores]
        self._score_of = scores
        self._scores = np.array(
            [min(scores.values()) - UNKNOWN_PENALTY, *scores.values()]
        )
        self.lengths = np.array([*map(len, self._pieces)])
        self.longest = int(self.lengths.max())
        if self.longest > _MAX_PIECE_LENGTH:
            raise ValueError(f"pieces may have at most {_MAX_PIECE_LENGTH} characters")
        self._may_follow = _PairCache(self._stay_apart) if by_merging else None

        # A state is the longest suffix of the text read so far that is a prefix of some piece.
        proper_prefixes = {piece[:end] for piece in scores for end in range(len(piece))}
        self._states = sorted(proper_prefixes | scores.keys())
        self._state_of = {text: idx for idx, text in enumerate(self._states)}
        self._next_state = _PairCache(self._after)
        piece_to_idx = {piece: idx for idx, piece in enumerate(self._pieces)}
        suffix_pieces, open_start_masks = [], []
        for text in self._states:
            suffixes = [text[start:] for start in range(len(text) + 1)]
            suffix_pieces.append(
                [
                    piece_to_idx[suffix]
                    for suffix in suffixes[:-2]
                    if suffix in piece_to_idx
                ]
            )
            suffix_pieces[-1].append(piece_to_idx.get(text[-1:], UNKNOWN))
            open_start_masks.append(
                sum(
                    1 << len(suffix) for suffix in suffixes if suffix in proper_prefixes
                )
            )
        self._endings = np.array(
            [piece for pieces in suffix_pieces for piece in pieces]
        )
        self._ending_offsets = np.cumsum([0, *map(len, suffix_pieces)])
        self._open_starts = np.array(open_start_masks)

    def split(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the piece ending at each code point of the strings delimited by ``offsets``."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths)
        # Strings are sorted longest first, so the active lanes at any position form a prefix.
        active_counts = np.append(
            np.cumsum(np.bincount(lengths)[::-1])[::-1], 0
        ).tolist()
        paths = _BestPathBuffer(self, offsets[order], len(code_points))
        states = np.zeros(len(order), np.int64)
        for position, (num_active, num_remaining) in enumerate(
            pairwise(active_counts[1:]), 1
        ):
            current_chars = code_points[paths.starts[:num_active] + (position - 1)]
            states = self._next_state(states[:num_active], current_chars)
            self._extend(paths, position, states)
            if num_remaining < num_active:
                paths.commit(
                    np.arange(num_remaining, num_active),
                    np.full(num_active - num_remaining, position),
                )
            if num_remaining and position % self.longest == 0:
                paths.commit_converged(
                    position, self._open_starts[states[:num_remaining]]
                )
        return paths.result

    def _extend(
        self, paths: _BestPathBuffer, position: int, states: np.ndarray
    ) -> None:
        """Record each lane's best piece ending at ``position``, preferring the longest on ties."""
        ending_offsets = self._ending_offsets[states]
        candidate_counts = self._ending_offsets[states + 1] - ending_offsets
        group_offsets = candidate_counts.cumsum() - candidate_counts
        lanes = np.arange(len(states)).repeat(candidate_counts)
        pieces = self._endings[
            (ending_offsets - group_offsets)[lanes] + np.arange(len(lanes))
        ]
        start_cells = paths.cells(position - self.lengths[pieces], lanes)
        path_scores = paths.scores.take(start_cells)
        if self._may_follow:
            path_scores[
                self._may_follow(paths.pieces.take(start_cells), pieces) == 0
            ] = -inf
        else:
            path_scores += self._scores[pieces]
        best_scores = np.maximum.reduceat(path_scores, group_offsets)
        best_indices = np.flatnonzero(path_scores == best_scores[lanes])
        paths.record(
            position,
            best_scores,
            pieces[best_indices[value_change_mask(lanes[best_indices])]],
        )

    def _after(self, state: int, code_point: int) -> int:
        text = self._states[state] + chr(code_point)
        while text not in self._state_of:
            text = text[1:]
        return self._state_of[text]

    def _stay_apart(self, previous_piece: int, piece: int) -> bool:
        pair = [self._pieces[previous_piece], self._pieces[piece]]
        symbols = list("".join(pair))
        get_score = self._score_of.get
        scores = [get_score(left + right, -inf) for left, right in pairwise(symbols)]
        while scores and (best_score := max(scores)) > -inf:
            idx = scores.index(best_score)
            symbols[idx] += symbols.pop(idx + 1)
            del scores[idx]
            if idx:
                scores[idx - 1] = get_score(symbols[idx - 1] + symbols[idx], -inf)
            if idx < len(scores):
                scores[idx] = get_score(symbols[idx] + symbols[idx + 1], -inf)
        return symbols == pair


class _BestPathBuffer:
    """Per-lane ring buffers with the score and last piece of the best path to each recent boundary."""

    def __init__(self, segmenter: Segmenter, starts: np.ndarray, size: int):
        self._lengths = segmenter.lengths
        self._longest = segmenter.longest
        self.starts = starts
        self.scores = np.zeros((self._longest + 1, len(starts)))
        self.pieces = np.full(self.scores.shape, UNKNOWN)
        self.result = np.full(size, INSIDE, np.int32)
        self._committed = np.zeros(len(starts), np.int64)

    def cells(self, positions: np.ndarray, lanes: np.ndarray) -> np.ndarray:
        capacity, num_lanes = self.scores.shape
        return positions % capacity * num_lanes + lanes

    def record(self, position: int, scores: np.ndarray, pieces: np.ndarray) -> None:
        row = position % len(self.scores)
        self.scores[row, : len(scores)], self.pieces[row, : len(pieces)] = (
            scores,
            pieces,
        )

    def commit(self, lanes: np.ndarray, ends: np.ndarray) -> None:
        """Backtrack from ``ends`` to each lane's last committed boundary, writing to ``result``."""
        previous_ends, self._committed[lanes] = self._committed[lanes], ends
        while (is_pending := ends > previous_ends).any():
            lanes = lanes[is_pending]
            ends = ends[is_pending]
            previous_ends = previous_ends[is_pending]
            pieces = self.pieces.take(self.cells(ends, lanes))
            self.result[self.starts[lanes] + ends - 1] = pieces
            ends = ends - self._lengths[pieces]

    def commit_converged(self, position: int, survivor_masks: np.ndarray) -> None:
        """Commit each lane up to the point where its survivor paths converge.

        Bit d of each mask in ``survivor_masks`` marks the boundary at ``position - d``.
        """
        convergence_points = np.full(len(survivor_masks), position)
        while len(lanes := np.flatnonzero(survivor_masks > 1)):
            piece_lengths = self._lengths[
                self.pieces.take(self.cells(convergence_points[lanes], lanes))
            ]
            updated_masks = survivor_masks[lanes] & ~1 | 1 << piece_lengths
            trailing_zeros = np.frexp(updated_masks & -updated_masks)[1] - 1
            survivor_masks[lanes] = updated_masks >> trailing_zeros
            convergence_points[lanes] -= trailing_zeros
        self.commit(np.arange(len(convergence_points)), convergence_points)
        self._keep(
            np.arange(convergence_points.min(), position + 1), len(convergence_points)
        )

    def _keep(self, positions: np.ndarray, num_lanes: int) -> None:
        """Resize the buffers to fit uncommitted boundaries plus those added before the next commit."""
        capacity = len(positions) + self._longest
        buffers = []
        for old_buffer in (self.scores, self.pieces):
            buffers.append(np.zeros((capacity, num_lanes), old_buffer.dtype))
            buffers[-1][positions % capacity] = old_buffer[
                positions % len(old_buffer), :num_lanes
            ]
        self.scores, self.pieces = buffers


class _PairCache:
    """Applies a function of two small integers elementwise, memoized in a fixed-size cache."""

    def __init__(self, compute: Callable[[int, int], int]):
        self._compute = compute
        self._slots = np.full(1 << _SLOT_BITS, -1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << _NUMBER_BITS | right
        slot_indices = keys * 0x2545F4914F6CDD1D >> (64 - _SLOT_BITS)
        entries = self._slots[slot_indices]
        if len(misses := np.flatnonzero(entries >> _NUMBER_BITS != keys)):
            uncached_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results = [
                self._compute(*divmod(key, 1 << _NUMBER_BITS))
                for key in uncached_keys.tolist()
            ]
            entries[misses] = (uncached_keys << _NUMBER_BITS | results)[inverse]
            self._slots[slot_indices[misses]] = entries[misses]
        return entries & (1 << _NUMBER_BITS) - 1
