"""Column expressions for free text."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import expr

# ``from_json`` options that enforce standard JSON and name the corrupt record column.
STRICT_JSON = {
    "columnNameOfCorruptRecord": "_unreadable",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Letters with a stroke, which Unicode does not decompose into a base letter and an accent.
_STROKED = {"Ł": "L", "Ø": "O", "Đ": "D"}
# No letter beyond the Letterlike Symbols block decomposes into A-Z.
_ACCENTED_RANGE = range(0x80, 0x2150)


def _accented_capitals() -> dict[str, str]:
    base_letters = {}
    for letter in map(chr, _ACCENTED_RANGE):
        base = unicodedata.normalize("NFD", letter)[0]
        base = _STROKED.get(base, base)
        if "A" <= base <= "Z":
            base_letters[letter] = base
    return base_letters


_ACCENTED, _PLAIN = map("".join, zip(*_accented_capitals().items(), strict=True))


def quoted(value: str) -> str:
    """Escape and quote ``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def normalize_text(text: str) -> Column:
    """Normalize to uppercase words separated by single spaces, stripping accents from A-Z.

    Other scripts are preserved, and ``12/3`` stays distinct from ``123``. Pure ASCII input skips
    accent stripping, which accounts for most of the cost.
    """
    unaccented = rf"""regexp_replace(
        translate(replace(upper({text}), 'ẞ', 'SS'), '{_ACCENTED}', '{_PLAIN}'),
        r'(?<=[A-Z])\p{{M}}+', '')"""
    uppercased = (
        f"if(octet_length({text}) = length({text}), upper({text}), {unaccented})"
    )
    return expr(
        rf"trim(regexp_replace({uppercased}, r'[^\p{{L}}\p{{M}}\p{{N}}]+', ' '))"
    )


def trigrams(text: str) -> Column:
    """Return the distinct trigrams, each packed into one integer at 21 bits per code point."""
    code_points = f"transform(split({text}, ''), letter -> bigint(ascii(letter)))"
    packed = """transform(slice(points, 3, size(points)),
        (third, i) -> shiftleft(points[i], 42) + shiftleft(points[i + 1], 21) + third)"""
    # The one-element array binds the code points to a lambda variable, so they are decoded once.
    return expr(
        f"transform(array({code_points}), points -> array_distinct({packed}))[0]"
    )


def jaccard(left: str, right: str) -> Column:
    """Return the Jaccard similarity of two arrays of distinct elements; null if both are empty."""
    overlap = f"size(array_intersect({left}, {right}))"
    return expr(f"try_divide({overlap}, size({left}) + size({right}) - {overlap})")


def is_one_json_value(text: str) -> Column:
    """Check that the first JSON value has no trailing content, which ``from_json`` ignores."""
    return expr(f"json_array_length(concat('[', {text}, ',0]')) <=> 2")
