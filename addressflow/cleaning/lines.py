"""Parse address lines that contain more than a street and a house number."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from addressflow.cleaning.dedup import distinct_records
from addressflow.cleaning.steps import clean_addresses, standardize_addresses
from addressflow.functions.address import HOUSE_NUMBER
from addressflow.operators.rows import last_per_key
from addressflow.operators.skew import spread_join
from addressflow.schemas import ADDRESS_FIELDS
from addressflow.session import materialize

# Whole-word patterns that match a building unit or a PO box in a cleaned line.
UNIT_TYPES = "FLAT|APT|UNIT|SUITE"
UNIT = f"(?<![^ ])({UNIT_TYPES}) ({HOUSE_NUMBER})(?![^ ])"
PO_BOX = "(?<![^ ])P ?O BOX ([0-9]+)(?![^ ])"
MAX_POSTCODE_WORDS = 2
IS_ONE_LINE = "address_line IS NOT NULL AND coalesce(postcode, city, country) IS NULL"


def extract_units(cleaned: DataFrame) -> DataFrame:
    """Move the leftmost unit and PO box from ``address_line`` into three new columns."""
    remainder = "address_line"
    for pattern in (UNIT, PO_BOX):
        # Leave a "|" delimiter so the words around a removed unit cannot form a false PO box match.
        remainder = f"regexp_replace({remainder}, '^(.*?){pattern}', '$1|')"
    return cleaned.withColumns(
        {
            "unit_type": expr(f"nullif(regexp_extract(address_line, '{UNIT}', 1), '')"),
            "unit_no": expr(f"nullif(regexp_extract(address_line, '{UNIT}', 2), '')"),
            "po_box": expr(f"nullif(regexp_extract(address_line, '{PO_BOX}', 1), '')"),
            "address_line": expr(f"trim(regexp_replace({remainder}, '[ |]+', ' '))"),
        }
    )


def split_units_and_boxes(raw: DataFrame) -> DataFrame:
    """Parse the records that contain a unit or PO box into unit, box, house number and street."""
    lines = clean_addresses(raw.select("source_id", "address_line"))
    matched = lines.filter(f"address_line RLIKE '{UNIT}|{PO_BOX}'").distinct()
    return standardize_addresses(extract_units(matched)).select(
        "source_id", "unit_type", "unit_no", "po_box", "house_no", "street"
    )


def split_one_line_addresses(raw: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Parse addresses entered entirely in ``address_line`` into the five address fields.

    Match the longest ``city country`` suffix in the gazetteer, breaking ties by longest country.
    One of that city's postcodes may precede the suffix. If no suffix matches, all five are null.
    """
    lines = materialize(
        clean_addresses(distinct_records(raw))
        .filter(IS_ONE_LINE)
        .selectExpr("source_id", "split(address_line, ' ') AS words")
    )
    suffixes = materialize(
        gazetteer.filter("city IS NOT NULL AND country IS NOT NULL")
        .selectExpr(
            "city",
            "country",
            "concat(city, ' ', country) AS ending",
            "explode(array('', coalesce(postcode, ''))) AS postcode",
        )
        .distinct()
    )
    (max_suffix_words,) = suffixes.selectExpr(
        "coalesce(max(size(split(ending, ' '))), 1)"
    ).first()
    candidates = spread_join(
        _candidate_parses(lines, max_suffix_words),
        suffixes,
        ["ending", "postcode"],
        "left",
    )
    best_parses = last_per_key(
        candidates,
        ["source_id"],
        ["city IS NOT NULL", "n_ending", "length(country)", "n_postcode"],
    )
    remainder = "array_join(slice(words, 1, size(words) - n_ending - n_postcode), ' ')"
    parsed = best_parses.selectExpr(
        "source_id",
        f"if(city IS NULL, NULL, {remainder}) AS address_line",
        "if(city IS NULL, NULL, nullif(postcode, '')) AS postcode",
        "city",
        "country",
    )
    return standardize_addresses(parsed).select("source_id", *ADDRESS_FIELDS)


def _candidate_parses(lines: DataFrame, max_suffix_words: int) -> DataFrame:
    """Enumerate the splits of each line's trailing words into an optional postcode and a suffix."""
    suffix_lengths = f"sequence(1, least({max_suffix_words}, size(words)))"
    postcode_lengths = (
        f"sequence(0, least({MAX_POSTCODE_WORDS}, size(words) - n_ending))"
    )
    return (
        lines.selectExpr("*", f"explode({suffix_lengths}) AS n_ending")
        .selectExpr("*", f"explode({postcode_lengths}) AS n_postcode")
        .selectExpr(
            "*",
            "array_join(slice(words, -n_ending, n_ending), ' ') AS ending",
            "array_join(slice(words, -n_ending - n_postcode, n_postcode), '') AS postcode",
        )
    )
