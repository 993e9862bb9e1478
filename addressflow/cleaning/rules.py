"""Mine new replacement rules and apply rules to addresses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, countDistinct, expr, split

from addressflow.functions.address import address_key
from addressflow.operators.skew import SkewedGroups, pair_join, spread_join
from addressflow.schemas import ADDRESS_FIELDS
from addressflow.session import materialize

_BLOCK = ("house_no", "postcode", "city", "country")
# Skew threshold. If a blocking key (``frame``) has more full words than this, a short word is
# paired only with those that contain its prefix as a subsequence.
WORDS_PER_FRAME = 256
_OPENING_LETTERS = 4


def apply_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the addresses changed by ``rules``, with updated fields, ``old_key`` and ``new_key``.

    A street rule replaces a word in any position; a country rule replaces the whole value. Rules
    are not applied recursively. ``addresses`` is read several times.
    """
    changed = with_rule_fix(addresses, rules, "address_key").filter(
        "rule_fix IS NOT NULL"
    )
    updated = changed.withColumns(
        {name: col(f"rule_fix.{name}") for name in ("street", "country")}
    )
    key_columns = expr("address_key AS old_key"), address_key().alias("new_key")
    return updated.select(*key_columns, *ADDRESS_FIELDS)


def with_rule_fix(rows: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """Add ``rule_fix``: the street and country after applying ``rules``, or null if unchanged.

    The ``key`` column must be unique in ``rows``.
    """
    tokens = rows.selectExpr(
        key,
        "posexplode(array_prepend(split(street, ' '), country)) AS (part, spelling)",
    ).withColumn("applies_to", expr("if(part = 0, 'country', 'street')"))
    replacements = (
        spread_join(tokens, rules, ["applies_to", "spelling"])
        .groupBy(key)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(part, replacement))) AS replaced"
            )
        )
    )
    new_words = (
        "transform(split(street, ' '), (word, i) -> coalesce(replaced[i + 1], word))"
    )
    new_fields = f"struct(array_join({new_words}, ' ') AS street, coalesce(replaced[0], country) AS country)"
    fix_expr = f"if(replaced IS NULL, NULL, nullif({new_fields}, struct(street, country))) AS rule_fix"
    return rows.join(replacements, key, "left").selectExpr(*rows.columns, fix_expr)


def mine_abbreviations(
    addresses: DataFrame, gazetteer: DataFrame, rules: DataFrame
) -> DataFrame:
    """Find abbreviations in unmatched addresses that differ from a gazetteer entry by one word.

    An abbreviation is a subsequence of the full street word that keeps its first letter and drops
    at least two others.
    """
    places = materialize(gazetteer.select(*ADDRESS_FIELDS).dropna().distinct())
    (max_street_words,) = places.selectExpr(
        "coalesce(max(size(split(street, ' '))), 0)"
    ).first()
    unmatched = materialize(
        addresses.dropna(subset=_BLOCK)
        .filter(f"size(split(street, ' ')) <= {max_street_words}")
        .join(places, list(ADDRESS_FIELDS), "left_anti")
    )
    pairs = _candidate_pairs(
        _mask_each_street_word(unmatched).selectExpr(
            "address_key", "frame", "word AS short_word"
        ),
        _mask_each_street_word(places).selectExpr("frame", "word AS full_word"),
    )
    matched_length = """aggregate(split(full_word, ''), 0,
        (n, letter) -> if(letter = substring(short_word, n + 1, 1), n + 1, n))"""
    abbreviations = (
        pairs.filter("length(short_word) + 2 <= length(full_word)")
        .filter(f"{matched_length} >= length(short_word)")
        .groupBy("short_word", "full_word")
        .agg(countDistinct("address_key").alias("n_addresses"))
    )
    street_rules = rules.filter("applies_to = 'street'").selectExpr(
        "spelling AS short_word", "replacement AS full_word", "true AS has_rule"
    )
    return abbreviations.join(street_rules, ["short_word", "full_word"], "left").fillna(
        {"has_rule": False}
    )


def _mask_each_street_word(addresses: DataFrame) -> DataFrame:
    """Explode each street into one row per ``word``, with a blocking key in ``frame``.

    The blocking key is the address with that word truncated to its first letter.
    """
    masked_words = (
        "transform(words, (other, i) -> if(i = position, left(word, 1), other))"
    )
    blocking_key = (
        f"concat_ws('|', {', '.join(_BLOCK)}, string(position), {masked_words})"
    )
    return (
        addresses.withColumn("words", split("street", " "))
        .selectExpr("*", "posexplode(words) AS (position, word)")
        .withColumn("frame", expr(blocking_key))
    )


def _candidate_pairs(typed: DataFrame, listed: DataFrame) -> DataFrame:
    """Pair ``short_word`` with ``full_word`` by blocking key, without missing any abbreviation."""
    skewed = SkewedGroups(listed, ["frame"], WORDS_PER_FRAME)
    pairs = pair_join(skewed.outside(typed), skewed.outside(listed), ["frame"])
    if not skewed:
        return pairs
    prefixes = skewed.within(listed).selectExpr(
        "*", "left(full_word, 1) AS opening", "substring(full_word, 2) AS rest"
    )
    # Extend each prefix with any later letter of the full word, or '' to end the abbreviation.
    next_letter = expr("explode(array_union(split(rest, ''), array('')))")
    remainder = expr("if(letter = '', '', substring(rest, instr(rest, letter) + 1))")
    for _ in range(_OPENING_LETTERS - 1):
        prefixes = prefixes.withColumn("letter", next_letter).withColumns(
            {"opening": concat("opening", "letter"), "rest": remainder}
        )
    probes = skewed.within(typed).selectExpr(
        "*", f"left(short_word, {_OPENING_LETTERS}) opening"
    )
    prefix_pairs = pair_join(probes, prefixes, ["frame", "opening"])
    return pairs.unionByName(prefix_pairs.select(*pairs.columns))
