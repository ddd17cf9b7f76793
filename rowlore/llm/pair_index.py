"""Vectorized BPE merging over a batch of words, using an inverted index of token pair positions."""

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa

from rowlore.llm.arrays import to_list_array, sizes_to_offsets, flatten_bytes
from rowlore.llm.vocabulary import NO_RANK, Vocabulary

_WORD_SEPARATOR = -1


def merge_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Apply the BPE merges and return the token ids of each word."""
    data, offsets = flatten_bytes(words)
    tokens = vocabulary.byte_ids[data]
    last_byte_positions = offsets[1:][np.diff(offsets) > 0] - 1
    tokens[last_byte_positions] = vocabulary.last_byte_ids[data[last_byte_positions]]
    tokens = _PairIndex(
        np.insert(tokens, offsets, _WORD_SEPARATOR), vocabulary
    ).merge_all()
    is_token = tokens != _WORD_SEPARATOR
    return to_list_array(
        tokens[is_token], sizes_to_offsets(is_token)[offsets + np.arange(len(offsets))]
    )


class _PairIndex:
    """A doubly linked list of tokens with separators between words, plus an index of mergeable pairs.

    The index maps each pair's merge rank to the position of its left token. Entries invalidated by an adjacent
    merge are deleted lazily: they are checked against ``rank_at`` when their rank is processed.
    """

    def __init__(self, tokens: np.ndarray, vocabulary: Vocabulary):
        self.tokens, self.vocabulary = tokens, vocabulary
        positions = np.arange(len(tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.rank_at = np.full(len(tokens), NO_RANK, np.int32)
        self.occurrences: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        for batch in np.array_split(positions[:-1], 1 + len(positions) // 2**18):
            self._file_pairs_at(batch)

    def merge_all(self) -> np.ndarray:
        """Apply merges, lowest rank first. The merged token replaces the left token, and a separator the right."""
        while self.active_ranks:
            rank = heappop(self.active_ranks)
            positions = np.concatenate(self.occurrences.pop(rank))
            positions = positions[self.rank_at[positions] == rank]
            if len(positions):
                self._merge(rank, positions)
        return self.tokens

    def _merge(self, rank: int, left_pos: np.ndarray) -> None:
        left_token, right_token, merged_token = self.vocabulary.merges[rank].tolist()
        if left_token == right_token:
            left_pos = self._without_overlaps(np.unique(left_pos))
        right_pos = self.after[left_pos]
        next_pos = self.after[right_pos]
        self.tokens[left_pos], self.tokens[right_pos], self.rank_at[right_pos] = (
            merged_token,
            _WORD_SEPARATOR,
            NO_RANK,
        )
        self.after[left_pos], self.before[next_pos] = next_pos, left_pos
        self._file_pairs_at(np.concatenate([self.before[left_pos], left_pos]))

    def _without_overlaps(self, left_pos: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated token, keeping every other pair from the left."""
        indices = np.arange(len(left_pos))
        is_run_start = np.concatenate(
            [[True], self.after[left_pos[:-1]] != left_pos[1:]]
        )
        return left_pos[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _file_pairs_at(self, positions: np.ndarray) -> None:
        ranks = self.vocabulary.ranks_of(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        self.rank_at[positions] = ranks
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = (
            (ranks != np.concatenate([[NO_RANK], ranks[:-1]])).nonzero()[0].tolist()
        )
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self.occurrences:
                self.occurrences[rank] = []
                heappush(self.active_ranks, rank)
            self.occurrences[rank].append(positions[start:end])
