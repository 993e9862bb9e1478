"""Conversion of texts to ragged arrays of characters."""

import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from addressflow.llm.arrays import bytes_of, lengths_to_offsets

_BASIC_PLANE = 0x10000
_FIRST_SURROGATE, _N_SURROGATES = 0xD800, 0x800


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of each text as a ragged array."""
    utf32 = str(bytes_of(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, "<i4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def starts_character(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return data & 0xC0 != 0x80


class Alphabet:
    """A mapping from characters to 16-bit symbols.

    Letters are lowercased, combining marks and optionally digits are kept, and everything else maps
    to 0. The rare letters outside the Basic Multilingual Plane are hashed into the surrogate range,
    where they may collide.
    """

    def __init__(self, digits: bool):
        codes = np.arange(sys.maxunicode + 1, dtype="<u4")
        bmp_chars = [chr(code) for code in range(_BASIC_PLANE)]
        is_alpha = np.char.isalpha(codes.view("<U1"))
        in_alphabet = np.char.isalnum(codes.view("<U1")) if digits else is_alpha.copy()
        in_alphabet[:_BASIC_PLANE] |= [
            unicodedata.category(char)[0] == "M" for char in bmp_chars
        ]
        symbols = _FIRST_SURROGATE + codes % _N_SURROGATES
        symbols[:_BASIC_PLANE] = [ord(char.lower()[0]) for char in bmp_chars]
        self._symbols = np.where(in_alphabet, symbols, 0).astype(np.uint16)
        self.is_letter = np.zeros(_BASIC_PLANE, bool)
        self.is_letter[symbols[is_alpha]] = True

    def spell(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as a ragged array with one symbol per code point."""
        codes, offsets = code_points(texts)
        return self._symbols.take(codes), offsets
