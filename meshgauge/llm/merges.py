"""BPE merge rules, used to validate candidate encodings and to compute exact ones."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd

_NO_MERGE_RANK = np.iinfo(np.int32).max

# Vectorized merging takes one pass per merge, so its cost is quadratic in the word length.
_MAX_VECTORIZED_WORD_LENGTH = 64


class MergeRules:
    """The rules ``left[rank] + right[rank] -> merged[rank]``, applied lowest rank first.

    Raises:
        ValueError: If a token is produced by more than one rule, or is used before it is
            produced. Neither occurs in a vocabulary generated by BPE training.
    """

    def __init__(
        self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, size: int
    ) -> None:
        self._left = left
        self._right = right
        self._merged = merged
        self._size = size
        self._pairs = pd.Index(left * size + right)
        ranks = np.arange(len(merged))
        self._made_at = np.full(size, -1)
        self._made_at[merged] = ranks
        max_input_ranks = np.maximum(self._made_at[left], self._made_at[right])
        if (self._made_at[merged] != ranks).any() or (max_input_ranks >= ranks).any():
            raise ValueError(
                "the merges do not build each token once, from earlier tokens"
            )

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE-encoding each token pair's bytes preserves the token boundary.

        The merges that built the two tokens are undone in reverse order. A pair is incompatible
        if the subtokens at the boundary match a rule that precedes the merge just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = np.full(len(left), _NO_MERGE_RANK)
        while len(pair_idx):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[pair_idx[crosses_boundary]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            latest_rank = np.maximum(left_rank, right_rank)
            active = np.flatnonzero(~crosses_boundary & (latest_rank >= 0))
            undo_right = (right_rank >= left_rank)[active]
            pair_idx = pair_idx[active]
            latest_rank = latest_rank[active]
            left = np.where(undo_right, left[active], self._right[latest_rank])
            right = np.where(undo_right, self._left[latest_rank], right[active])
            # Merges of equal rank apply left to right, so a merge across the boundary takes
            # precedence over one to its right.
            rank_limit = latest_rank + undo_right
        return is_compatible

    def merge(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply the rules to each non-empty word of single-byte tokens.

        Each output token is stored at the position of its first byte; other positions are -1.
        """
        result = np.full(len(tokens), -1)
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_short = lengths <= _MAX_VECTORIZED_WORD_LENGTH
        self._merge_in_step(tokens, starts[is_short], lengths[is_short], result)
        if not is_short.all():
            rules = dict(zip(self._pairs.tolist(), enumerate(self._merged.tolist())))
            for start, end in zip(starts[~is_short], offsets[1:][~is_short]):
                result[start:end] = self._merge_by_heap(
                    tokens[start:end].tolist(), rules
                )
        return result

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. The bitmask maps -1 (no rule) to ``_NO_MERGE_RANK``."""
        return self._pairs.get_indexer(left * self._size + right) & _NO_MERGE_RANK

    def _merge_in_step(
        self,
        tokens: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        result: np.ndarray,
    ) -> None:
        """Merge short words with vectorized operations, writing the tokens to ``result``.

        Words of equal length form the rows of a matrix. Each merge moves a row to the matrix
        with one fewer column.
        """
        max_width = lengths.max(initial=0)
        words = np.empty((0, max_width), np.int64)
        ranks, positions = words.copy(), words.copy()
        for width in range(max_width, 0, -1):
            new_positions = starts[lengths == width, None] + np.arange(width)
            new_words = tokens[new_positions]
            new_ranks = np.full(new_words.shape, _NO_MERGE_RANK)
            adjacent_pairs = new_words[:, :-1].ravel(), new_words[:, 1:].ravel()
            new_ranks[:, :-1].flat = self._ranks(*adjacent_pairs)
            words, ranks = np.vstack([words, new_words]), np.vstack([ranks, new_ranks])
            positions = np.vstack([positions, new_positions])

            col = ranks.argmin(axis=1)
            merge_idx = np.arange(len(words)) * width + col
            done = ranks.ravel()[merge_idx] == _NO_MERGE_RANK
            result[positions[done]] = words[done]
            keep_mask = np.repeat(~done, width)
            words, ranks, merge_idx, col = (
                words.ravel(),
                ranks.ravel(),
                merge_idx[~done],
                col[~done],
            )
            words[merge_idx] = self._merged[ranks[merge_idx]]
            keep_mask[merge_idx + 1] = False
            ranks[merge_idx] = _NO_MERGE_RANK
            inner_idx = merge_idx[col + 2 < width]
            ranks[inner_idx] = self._ranks(words[inner_idx], words[inner_idx + 2])
            inner_idx = merge_idx[col > 0]
            ranks[inner_idx - 1] = self._ranks(words[inner_idx - 1], words[inner_idx])
            words, ranks, positions = (
                values.ravel()[keep_mask].reshape(len(merge_idx), width - 1)
                for values in (words, ranks, positions)
            )

    def _merge_by_heap(
        self, word: list[int], rules: dict[int, tuple[int, int]]
    ) -> list[int]:
        """Merge a single long word using a linked list and a min-heap of candidate merges."""
        end = len(word)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_rule(pos: int) -> tuple[int, int] | None:
            if pos < 0 or word[pos] < 0 or next_pos[pos] == end:
                return None
            return rules.get(word[pos] * self._size + word[next_pos[pos]])

        heap = [(rule, pos) for pos in range(end) if (rule := get_rule(pos))]
        heapq.heapify(heap)
        while heap:
            rule, pos = heapq.heappop(heap)
            if rule != get_rule(pos):
                continue
            word[pos], word[next_pos[pos]] = rule[1], -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for affected_pos in (prev_pos[pos], pos):
                if rule := get_rule(affected_pos):
                    heapq.heappush(heap, (rule, affected_pos))
        return word
