"""Batch tokenization using tokenizer files in the ``tokenizers`` library's format.

Words repeat often in natural text. When a tokenizer encodes words independently, the words of a
batch are deduplicated, each is encoded once, and each text's ids are gathered from the results.
"""

import json
import os
import re
import string
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from addressflow.llm.arrays import (
    as_binary,
    as_lists,
    bytes_of,
    lengths_to_offsets,
    span_indices,
    run_sums,
)
from addressflow.llm.shingles import is_between, is_space

TokenIds = tuple[np.ndarray, np.ndarray]

# Larger slices of text benefit more from word deduplication.
SLICE_BYTES = 3 << 20
MAX_CACHE_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 160

# Normalizers and pre-tokenizers of a tokenizer that lowercases text and drops whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# The only pre-tokenizer of a lossless tokenizer: each word keeps its leading space.
_LOSSLESS_SPLITTER = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
# A byte-level vocabulary maps printable bytes to themselves and the rest to U+0100 onward.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}
_MAX_LATIN_1_LEAD_BYTE = 0xC3


def spell(word: bytes) -> str:
    """Convert bytes to their string representation in a byte-level vocabulary."""
    return word.decode("latin-1").translate(_BYTE_TO_UNICODE)


class TokenizerFile:
    """A tokenizer definition. It is serialized as JSON text, so executors do not need the file."""

    def __init__(self, definition: str):
        self.definition = definition
        config = json.loads(definition)
        added_tokens = config["added_tokens"]
        self.added_ids = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        normalizer = config["normalizer"] or {}
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._lossless = (
            not normalizer and _LOSSLESS_SPLITTER.items() <= pre_tokenizer.items()
        )
        steps = normalizer.get("normalizers"), pre_tokenizer.get("pretokenizers")
        self.splits_words = (
            (self._lossless or steps == (_WORD_NORMALIZERS, _WORD_SPLITTERS))
            and not any(token[flag] for token in added_tokens for flag in flags)
            and all(
                re.fullmatch(r"[<\[]\S*[A-Za-z]\S*", token["content"])
                for token in added_tokens
            )
        )

    def __reduce__(self) -> tuple:
        return TokenizerFile, (self.definition,)

    @staticmethod
    def read(name: str, folder: str | None = None) -> "TokenizerFile":
        """Read the file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return TokenizerFile(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
        )

    @cached_property
    def library(self) -> Tokenizer:
        """The underlying ``tokenizers.Tokenizer``, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def tokens(self) -> pa.Array:
        """The vocabulary's token strings, indexed by token id."""
        id_to_token = {
            token_id: token for token, token_id in self.library.get_vocab().items()
        }
        return pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )

    def encode_by_word(
        self, texts: pa.Array, encode_words: Callable[[pa.Array], TokenIds]
    ) -> TokenIds:
        """Return each text's token ids, using ``encode_words`` to encode the distinct words."""
        words, chunk_words, text_chunks = self._split(texts)
        return _gather_runs(text_chunks, _gather_runs(chunk_words, encode_words(words)))

    def count_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words in the texts and their occurrence counts."""
        words, (word_indices, offsets), (chunk_indices, _) = self._split(texts)
        weights = np.repeat(
            np.bincount(chunk_indices, minlength=len(offsets) - 1), np.diff(offsets)
        )
        return words, np.bincount(word_indices, weights, len(words)).astype(np.int64)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, TokenIds, TokenIds]:
        """Return the distinct words, word indices per distinct chunk, and chunk indices per text.

        Chunks are delimited by whitespace, and words are the pre-tokens that BPE merges never cross.
        Most chunks take a fast path: at most one leading space, then Latin-1 letters, then
        punctuation. All others fall back to the library's pre-tokenizer.
        """
        chunked = (
            _split_before_whitespace(texts)
            if self._lossless
            else pc.ascii_split_whitespace(texts)
        )
        dict_encoded = chunked.flatten().dictionary_encode()
        chunks = dict_encoded.dictionary
        stems = pc.ascii_rtrim(chunks, string.punctuation)
        data, offsets = bytes_of(chunks)
        stem_lengths = pc.binary_length(stems).to_numpy()
        letters = (
            pc.replace_substring_regex(stems, "^ (.)", r"\1")
            if self._lossless
            else stems
        )
        is_simple = pc.utf8_is_alpha(letters).to_numpy(zero_copy_only=False) | (
            stem_lengths == 0
        )
        is_simple &= run_sums(data > _MAX_LATIN_1_LEAD_BYTE, offsets, np.int32) == 0
        with_stem = np.flatnonzero(is_simple & (stem_lengths > 0))
        with_suffix = np.flatnonzero(is_simple & (stem_lengths < np.diff(offsets)))
        fallback_indices = np.flatnonzero(~is_simple)

        suffix_starts = offsets[with_suffix] + stem_lengths[with_suffix]
        suffix_lengths = offsets[with_suffix + 1] - suffix_starts
        fallback_words = [
            self._words_of(chunk) for chunk in chunks.take(fallback_indices).to_pylist()
        ]
        stems = stems.take(with_stem)
        words = pa.concat_arrays(
            [
                (stems if self._lossless else pc.utf8_lower(stems)).cast(pa.binary()),
                as_binary(
                    data[span_indices(suffix_starts, suffix_lengths)],
                    lengths_to_offsets(suffix_lengths),
                ),
                pa.array(list(chain.from_iterable(fallback_words)), pa.binary()),
            ]
        ).dictionary_encode()
        fallback_counts = np.fromiter(
            map(len, fallback_words), np.int64, len(fallback_words)
        )
        chunk_indices = np.concatenate(
            [with_stem, with_suffix, np.repeat(fallback_indices, fallback_counts)]
        )
        word_indices = words.indices.to_numpy()[
            np.argsort(chunk_indices, kind="stable")
        ]
        return (
            words.dictionary,
            (
                word_indices,
                lengths_to_offsets(np.bincount(chunk_indices, minlength=len(chunks))),
            ),
            (
                dict_encoded.indices.to_numpy(),
                lengths_to_offsets(chunked.value_lengths().to_numpy()),
            ),
        )

    def _words_of(self, chunk: str) -> list[bytes]:
        words = []
        for position, part in enumerate(self._added_pattern.split(chunk)):
            if position % 2:
                words.append(part.encode())
            else:
                normalized = (
                    part
                    if self._lossless
                    else self.library.normalizer.normalize_str(part)
                )
                for pre_token, _ in self.library.pre_tokenizer.pre_tokenize_str(
                    normalized
                ):
                    words.append(
                        pre_token.translate(_UNICODE_TO_BYTE).encode("latin-1")
                    )
        return words

    @cached_property
    def _added_pattern(self) -> re.Pattern:
        longest_first = sorted(self.added_ids, key=len, reverse=True)
        return re.compile(
            f"({'|'.join(re.escape(t.decode()) for t in longest_first) or '(?!)'})"
        )


class LibraryEncoder:
    """Encodes texts with the ``tokenizers`` library, caching per-word ids until the cache is full.

    Any tokenizer is supported. Those that do not encode words independently receive whole texts.
    """

    def __init__(self, tokenizer: TokenizerFile):
        self._tokenizer = tokenizer
        self._known = {}
        self._room = MAX_CACHE_BYTES

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return each text's token ids, without adding special tokens."""
        if self._tokenizer.splits_words:
            return self._tokenizer.encode_by_word(texts, self._encode_words)
        encode = self._tokenizer.library.encode
        return _unpack(
            [_pack(encode(t, add_special_tokens=False).ids) for t in texts.to_pylist()]
        )

    def _encode_words(self, words: pa.Array) -> TokenIds:
        cache = self._known
        added_ids = self._tokenizer.added_ids
        model = self._tokenizer.library.model

        def encode_and_cache(word: bytes) -> bytes:
            ids = (
                [added_ids[word]]
                if word in added_ids
                else [t.id for t in model.tokenize(spell(word))]
            )
            packed = _pack(ids)
            if self._room > 0:
                cache[word] = packed
                self._room -= len(word) + len(packed) + _CACHE_ENTRY_BYTES
            return packed

        return _unpack(
            [
                cache.get(w) or encode_and_cache(w)
                for w in words.to_numpy(zero_copy_only=False)
            ]
        )


def _split_before_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split each text wherever whitespace follows a character known not to be whitespace."""
    data, offsets = bytes_of(texts)
    ends_non_space = is_between(data, "!", "~")
    # These UTF-8 lead bytes start the two-byte characters from U+00C0 onward; none is whitespace.
    ends_non_space[1:] |= is_between(data[:-1], "\xc3", "\xdf")
    boundaries = np.union1d(
        np.flatnonzero(ends_non_space[:-1] & is_space(data[1:])) + 1, offsets
    )
    return as_lists(
        as_binary(data, boundaries).cast(pa.string()),
        np.searchsorted(boundaries, offsets),
    )


def _pack(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _unpack(packed: list[bytes]) -> TokenIds:
    n_bytes = np.fromiter(map(len, packed), np.int64, len(packed))
    return np.frombuffer(b"".join(packed), "<u4"), lengths_to_offsets(n_bytes // 4)


def _gather_runs(outer: TokenIds, inner: TokenIds) -> TokenIds:
    """Replace each index in ``outer`` with the corresponding sequence of values in ``inner``."""
    (indices, outer_offsets), (values, offsets) = outer, inner
    lengths = np.diff(offsets)[indices]
    return (
        values[span_indices(offsets[indices], lengths)],
        lengths_to_offsets(lengths)[outer_offsets],
    )
