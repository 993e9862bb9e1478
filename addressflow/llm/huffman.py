"""Length-limited canonical Huffman coding, vectorized over blocks of symbols."""

from functools import cached_property

import numpy as np

from addressflow.llm.arrays import lengths_to_offsets, span_indices

# A code must fit in a 32-bit window at any bit offset within a byte.
MAX_CODE_LENGTH = 24
_LENGTH_BITS = 5


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``limit`` bits; unused symbols get 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    if not 0 < limit <= MAX_CODE_LENGTH or len(used) > 1 << limit:
        raise ValueError(
            f"{len(used)} symbols cannot have codes of at most {limit} bits"
        )
    # Each level merges the symbols, by weight, with the packages (pairs) of the previous level.
    levels, weights = [], counts[:0]
    for _ in range(limit):
        items = np.concatenate([counts[used], weights[:-1:2] + weights[1::2]])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(used))
        weights = items[order]

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used) - 2, len(used))
    for is_symbol in reversed(levels):
        n_symbols = int(is_symbol[:n_selected].sum())
        lengths[used[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


class CanonicalCode:
    """The canonical Huffman code for ``lengths``: codes are ordered by length, then by symbol.

    Each symbol sequence is encoded most significant bit first and padded to a byte boundary. A
    checkpoint is the bit offset of a ``block_size``-symbol block, so blocks decode independently.
    """

    def __init__(self, lengths: np.ndarray, block_size: int):
        self.lengths = lengths.astype(np.uint8)
        self.block_size = block_size
        self._longest = int(lengths.max(initial=1))
        self._ranked = np.argsort(lengths, kind="stable")[
            np.count_nonzero(lengths == 0) :
        ]
        self._spans = 1 << self._longest - lengths[self._ranked].astype(np.int64)
        # Codes are stored left-aligned in 64 bits.
        self._codes = np.zeros(len(lengths), np.uint64)
        patterns = lengths_to_offsets(self._spans)[:-1].view(np.uint64)
        self._codes[self._ranked] = patterns << 64 - self._longest

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> tuple[tuple, tuple]:
        """Return the encoded bytes and the checkpoints of each sequence, as two ragged arrays."""
        sizes = np.diff(offsets)
        unpadded = lengths_to_offsets(self.lengths[symbols])
        byte_offsets = lengths_to_offsets((np.diff(unpadded[offsets]) + 7) // 8)
        bit_pos = unpadded[:-1] + np.repeat(
            8 * byte_offsets[:-1] - unpadded[offsets[:-1]], sizes
        )

        # Sum the codes that start in the same 32-bit word; they may overflow into the next word.
        word_idx = bit_pos >> 5
        starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
        word_pairs = np.add.reduceat(
            self._codes[symbols] >> (bit_pos & 31).view(np.uint64), starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_idx[starts]] = word_pairs >> 32
        words[word_idx[starts] + 1] |= word_pairs.astype(np.uint32)

        seq_idx, block_starts, block_offsets = self._blocks(sizes)
        checkpoints = (
            bit_pos[offsets[seq_idx] + block_starts] - 8 * byte_offsets[seq_idx]
        )
        return (words.astype(">u4").view(np.uint8), byte_offsets), (
            checkpoints,
            block_offsets,
        )

    def decode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        checkpoints: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Decode complete sequences from their bytes, checkpoints and symbol counts."""
        seq_idx, block_starts, _ = self._blocks(sizes)
        counts = np.minimum(sizes[seq_idx] - block_starts, self.block_size)
        return self.decode_blocks(data, 8 * offsets[seq_idx] + checkpoints, counts)

    def decode_blocks(
        self, data: np.ndarray, bit_offsets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode ``counts`` symbols from each of ``bit_offsets``, vectorized across blocks."""
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        order = np.argsort(-counts, kind="stable")
        bit_pos = bit_offsets[order].astype(np.int64)
        out_pos = lengths_to_offsets(counts)[order]
        n_active = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)))
        symbols = np.empty(counts.sum(), "<u4")
        for step, n in enumerate(n_active.tolist()):
            bit_pos = bit_pos[:n]
            window = windows[bit_pos >> 3] << (bit_pos & 7).astype(np.uint32)
            entry = self._table.take(window >> 32 - self._longest)
            symbols[out_pos[:n] + step] = entry >> _LENGTH_BITS
            bit_pos += entry & (1 << _LENGTH_BITS) - 1
        return symbols

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table from each maximum-length bit pattern to its first symbol and code length."""
        entries = self._ranked << _LENGTH_BITS | self.lengths[self._ranked]
        return np.repeat(entries.astype(np.uint32), self._spans)

    def _blocks(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each block's sequence index and start within it, and per-sequence block offsets."""
        n_blocks = -(-sizes // self.block_size)
        starts = span_indices(np.zeros_like(n_blocks), n_blocks) * self.block_size
        return (
            np.repeat(np.arange(len(sizes)), n_blocks),
            starts,
            lengths_to_offsets(n_blocks),
        )
