"""Deduplicate redelivered records and spelling variants of the same address.

Hot keys are partially aggregated first, so no single task processes all of their records.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from addressflow.cleaning.steps import DEFAULT_RULES, CleaningRules, prepare_addresses
from addressflow.functions.address import with_address_key
from addressflow.operators.skew import salted_aggregate, spread_join
from addressflow.schemas import ADDRESS_FIELDS, TEXT_FIELDS
from addressflow.session import materialize

IS_VALID = "reject_reason IS NULL"
_RAW_TEXT_STRUCT = f"struct({', '.join(TEXT_FIELDS)}) AS typed"
# collect_list drops nulls, so count them and append them to the result.
_SOURCE_IDS = """
    collect_list(source_id) || array_repeat(NULL, int(count_if(source_id IS NULL))) AS source_ids"""


class DedupResult(NamedTuple):
    """The deduplicated valid addresses and the rejected records of a source."""

    addresses: DataFrame
    rejected: DataFrame


def distinct_records(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct rows of ``source_id``, the raw text fields and ``extra_columns``."""
    return raw.select("source_id", *TEXT_FIELDS, *extra_columns).distinct()


def group_records_by_spelling(raw: DataFrame) -> DataFrame:
    """Group by raw text (``typed``), collecting ``source_ids`` and their minimum as ``source_id``.

    The aggregation is salted, so a very frequent spelling has its IDs split across several rows.
    """
    id_aggs = expr("min(source_id) AS source_id"), expr(_SOURCE_IDS)
    groups = salted_aggregate(
        raw.select("source_id", *TEXT_FIELDS), TEXT_FIELDS, *id_aggs
    )
    return groups.selectExpr(_RAW_TEXT_STRUCT, "source_id", "source_ids")


def validated_records(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return distinct records with raw text, ``reject_reason``, key and cleaned ``address``."""
    prepared = prepare_addresses(
        distinct_records(raw).selectExpr("*", _RAW_TEXT_STRUCT), rules
    )
    address = struct(*ADDRESS_FIELDS).alias("address")
    return prepared.select(
        "source_id", "typed.*", "reject_reason", "address_key", address
    )


def prepared_records(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate, clean, validate and key the records, retaining ``extra_columns``."""
    return prepare_addresses(distinct_records(raw, *extra_columns))


def count_records_by_spelling(raw: DataFrame, by: str) -> DataFrame:
    """Count distinct records per spelling and ``by`` column, then prepare each group once."""
    return prepare_addresses(
        distinct_records(raw, by).groupBy(by, *TEXT_FIELDS).count()
    )


def join_prepared_records(
    df: DataFrame, raw: DataFrame, how: str = "inner", gauge: DataFrame | None = None
) -> DataFrame:
    """Join ``df`` to the raw records on ``source_id`` and prepare only the joined rows."""
    records = raw.select("source_id", *TEXT_FIELDS).dropDuplicates(["source_id"])
    return prepare_addresses(spread_join(df, records, ["source_id"], how, gauge))


def distinct_addresses(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the key and fields of each distinct valid address, cleaning each spelling once."""
    spellings = prepare_addresses(raw.select(*TEXT_FIELDS).distinct(), rules)
    return with_address_key(
        spellings.filter(IS_VALID).select(*ADDRESS_FIELDS).distinct()
    )


def dedup_addresses(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per valid address with its min source_id, latest seen_at and ``n_records``."""
    valid = prepare_addresses(_partially_aggregate_spellings(raw), rules).filter(
        IS_VALID
    )
    return with_address_key(
        valid.groupBy(*ADDRESS_FIELDS).agg(*_usage_aggregates("sum(n_records)"))
    )


def dedup_with_rejects(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DedupResult:
    """Like ``dedup_addresses``, but also return rejected records. Shuffles the source only once."""
    spellings = _partially_aggregate_spellings(raw, expr(_SOURCE_IDS)).selectExpr(
        "*", _RAW_TEXT_STRUCT
    )
    rejection = f"if({IS_VALID}, NULL, struct(rejected_id AS source_id, typed.*, reject_reason))"
    groups = materialize(
        prepare_addresses(spellings, rules)
        .withColumn(
            "rejected_id", expr(f"explode_outer(if({IS_VALID}, NULL, source_ids))")
        )
        .withColumn("rejection", expr(rejection))
        .groupBy(*ADDRESS_FIELDS, "rejection")
        .agg(*_usage_aggregates("sum(n_records)"))
    )
    return DedupResult(
        addresses=with_address_key(
            groups.filter("rejection IS NULL").drop("rejection")
        ),
        rejected=groups.filter("rejection IS NOT NULL").select("rejection.*"),
    )


def most_common_spellings(raw: DataFrame) -> DataFrame:
    """Return the most frequent spelling of each address, breaking ties by smallest source_id."""
    spellings = prepare_addresses(
        _aggregate_spellings(raw).selectExpr("*", _RAW_TEXT_STRUCT)
    ).filter(IS_VALID)
    most_common = spellings.groupBy("address_key").agg(
        expr("min_by(typed, struct(-n_records, source_id)) AS typed"),
        expr("max(n_records) AS n_chosen"),
        expr("count(*) AS n_spellings"),
        expr("sum(n_records) AS n_records"),
    )
    return most_common.select(
        "address_key", "typed.*", "n_chosen", "n_spellings", "n_records"
    )


def _aggregate_spellings(raw: DataFrame) -> DataFrame:
    return (
        distinct_records(raw, "seen_at")
        .groupBy(*TEXT_FIELDS)
        .agg(*_usage_aggregates("count(*)"))
    )


def _partially_aggregate_spellings(raw: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Like ``_aggregate_spellings``, but saves a shuffle by allowing several rows per hot key."""
    records = raw.select("source_id", *TEXT_FIELDS, "seen_at")
    return salted_aggregate(
        records, TEXT_FIELDS, *_usage_aggregates("count(*)"), *extra_aggs
    )


def _usage_aggregates(count_expr: str) -> list[Column]:
    return [
        expr("min(source_id) AS source_id"),
        expr("max(seen_at) AS seen_at"),
        expr(f"{count_expr} AS n_records"),
    ]
