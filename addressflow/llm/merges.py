"""Byte-pair encoding (BPE) merges, applied lowest rank first with ties broken left to right."""

import heapq
import json

import numpy as np
import pandas as pd

from addressflow.llm.arrays import parent_indices
from addressflow.llm.tokenizer import TokenizerFile, spell

# Words up to this many bytes use the vectorized path, which takes one iteration per merge.
SHORT_WORD = 48


class MergeTable:
    """Ranked merge rules for a byte-level vocabulary with an optional end-of-word suffix."""

    def __init__(self, tokenizer: TokenizerFile):
        model = json.loads(tokenizer.definition)["model"]
        options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            model["type"] != "BPE"
            or any(map(model.get, options))
            or not tokenizer.splits_words
        ):
            raise ValueError(
                "the tokenizer must be plain byte-level BPE that merges within words"
            )
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        byte_chars = spell(bytes(range(256)))
        self._inner = np.array([vocab[char] for char in byte_chars])
        self._last = np.array([vocab[char + word_suffix] for char in byte_chars])
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [_pair_key(vocab[left], vocab[right]) for left, right in pairs]
        )
        self._merged = np.array([vocab[left + right] for left, right in pairs])

    def merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words and return the token ids and the word index of each token.

        Tokens are ordered within each word, but the output is not sorted by word.
        """
        symbols = self._inner[data]
        lengths = np.diff(offsets)
        symbols[offsets[1:] - 1] = self._last[data[offsets[1:] - 1]]
        words = parent_indices(offsets)
        short = lengths[words] <= SHORT_WORD
        parts = [
            (symbols[:0], words[:0]),
            *self._merge_together(symbols[short], words[short]),
        ]
        for word in np.flatnonzero(lengths > SHORT_WORD):
            token_ids = self._merge_long(
                symbols[offsets[word] : offsets[word + 1]].tolist()
            )
            parts.append((np.array(token_ids), np.full(len(token_ids), word)))
        token_ids, words = zip(*parts)
        return np.concatenate(token_ids), np.concatenate(words)

    def _merge_together(self, symbols: np.ndarray, words: np.ndarray):
        """Apply one merge per word in each iteration, yielding words once fully merged."""
        no_merge = len(self._pairs)

        def lookup_ranks(left: np.ndarray) -> np.ndarray:
            right = np.minimum(left + 1, len(words) - 1)
            pair_ranks = self._pairs.get_indexer(
                _pair_key(symbols[left], symbols[right])
            )
            is_same_word = (words[left] == words[right]) & (left < right)
            return np.where((pair_ranks >= 0) & is_same_word, pair_ranks, no_merge)

        ranks = lookup_ranks(np.arange(len(words)))
        while len(words):
            starts = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
            min_keys = np.minimum.reduceat(ranks << 32 | np.arange(len(words)), starts)
            rank, pos = min_keys >> 32, min_keys & 0xFFFFFFFF
            is_active = np.repeat(rank < no_merge, np.diff(np.r_[starts, len(words)]))
            yield symbols[~is_active], words[~is_active]

            pos = pos[rank < no_merge]
            rank = rank[rank < no_merge]
            symbols[pos], ranks[pos], is_active[pos + 1] = self._merged[rank], -1, False
            symbols, words, ranks = (
                symbols[is_active],
                words[is_active],
                ranks[is_active],
            )
            merged = np.flatnonzero(ranks < 0)
            for changed in (merged, merged[merged > 0] - 1):
                ranks[changed] = lookup_ranks(changed)

    def _merge_long(self, symbols: list[int | None]) -> list[int]:
        """Merge a single word in O(n log n) using a linked list and a priority queue of pairs."""
        end = len(symbols)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))
        heap = []

        def get_pair(left: int) -> int | None:
            has_pair = left >= 0 and symbols[left] is not None and next_pos[left] < end
            return (
                _pair_key(symbols[left], symbols[next_pos[left]]) if has_pair else None
            )

        def push_pair(left: int) -> None:
            if (pair := get_pair(left)) is not None and pair in self._pairs:
                heapq.heappush(heap, (self._pairs.get_loc(pair), left, pair))

        for left in range(end):
            push_pair(left)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            if get_pair(left) == pair:
                right = next_pos[left]
                symbols[left], symbols[right] = int(self._merged[rank]), None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_pair(prev_pos[left])
                push_pair(left)
        return [symbol for symbol in symbols if symbol is not None]


def _pair_key(left, right):
    return left * 1_000_000_007 + right
