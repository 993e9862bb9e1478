"""Cleaning steps. Each takes and returns a DataFrame, passing unused columns through."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from addressflow.functions.address import HOUSE_NUMBER, address_key
from addressflow.functions.text import normalize_text, quoted
from addressflow.operators.rows import with_columns_once
from addressflow.schemas import TEXT_FIELDS


@dataclass(frozen=True)
class CleaningRules:
    """Missing-value placeholders and street type expansions, given as normalized text.

    Address keys depend on these rules, so all runs on a result table must use the same rules.
    """

    placeholders: tuple[str, ...] = ("N A", "NULL", "UNKNOWN", "TBD")
    street_types: Mapping[str, str] = field(
        default_factory=lambda: {
            "ST": "STREET",
            "RD": "ROAD",
            "AVE": "AVENUE",
            "LN": "LANE",
        }
    )


DEFAULT_RULES = CleaningRules()


def clean_addresses(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Normalize case, accents, punctuation and whitespace, and convert placeholders to null.

    Applies to whichever of address_line, postcode, city and country are present in ``records``.
    """
    text_columns = [name for name in TEXT_FIELDS if name in records.columns]
    normalized = with_columns_once(
        records, {name: normalize_text(name) for name in text_columns}
    )
    null_values = ", ".join(map(quoted, ("", *rules.placeholders)))

    def build_clean_expr(name: str) -> str:
        value = "replace(postcode, ' ', '')" if name == "postcode" else name
        return f"if({name} IN ({null_values}), NULL, {value}) AS {name}"

    return normalized.selectExpr(
        *(
            build_clean_expr(name) if name in text_columns else f"`{name}`"
            for name in records.columns
        )
    )


def standardize_addresses(
    cleaned: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Split the cleaned ``address_line`` into ``house_no`` and ``street``.

    The house number is taken from the first word, falling back to the last. Only the street's last
    word is expanded, so ``ST JOHN ST`` becomes ``ST JOHN STREET``.
    """
    first_word, last_word = (
        f"substring_index(address_line, ' ', {index})" for index in (1, -1)
    )
    house_no = f"""
        CASE WHEN {first_word} RLIKE '^{HOUSE_NUMBER}$' THEN {first_word}
             WHEN {last_word} RLIKE '^{HOUSE_NUMBER}$' THEN {last_word}
        END"""
    remainder = f"""
        CASE WHEN house_no IS NULL THEN address_line
             WHEN house_no = {first_word} THEN substring(address_line, length(house_no) + 2)
             ELSE left(address_line, length(address_line) - length(house_no) - 1)
        END"""
    expansions = " ".join(
        f"""WHEN substring_index(street, ' ', -1) = {quoted(abbreviation)}
            THEN concat(left(street, length(street) - {len(abbreviation)}), {quoted(full_word)})"""
        for abbreviation, full_word in rules.street_types.items()
    )
    street = f"CASE WHEN street = '' THEN NULL {expansions} ELSE street END"
    parsed = cleaned.withColumn("house_no", expr(house_no)).withColumn(
        "street", expr(remainder)
    )
    return with_columns_once(
        parsed, {"house_no": col("house_no"), "street": expr(street)}
    )


def validate_addresses(standardized: DataFrame) -> DataFrame:
    """Add ``reject_reason``, null for a valid address. House number and postcode are optional."""
    reject_reason = """
        CASE WHEN street IS NULL THEN 'missing_street'
             WHEN city IS NULL THEN 'missing_city'
             WHEN country IS NULL THEN 'missing_country'
        END"""
    return standardized.withColumn("reject_reason", expr(reject_reason))


def key_addresses(validated: DataFrame) -> DataFrame:
    """Add ``address_key``, null for a rejected record."""
    return validated.withColumn(
        "address_key", when(isnull("reject_reason"), address_key())
    )


def prepare_addresses(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean, standardize, validate and key the records without dropping or shuffling any rows."""
    standardized = standardize_addresses(clean_addresses(records, rules), rules)
    return key_addresses(validate_addresses(standardized))
