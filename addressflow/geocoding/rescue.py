"""Repair and retry records that remain rejected or unmatched after standard cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, struct

from addressflow.cleaning.dedup import IS_VALID, group_records_by_spelling
from addressflow.cleaning.lines import (
    IS_ONE_LINE,
    extract_units,
    split_one_line_addresses,
)
from addressflow.cleaning.repairs import postal_areas, with_area_fixes, with_swap_fix
from addressflow.cleaning.rules import with_rule_fix
from addressflow.cleaning.steps import (
    key_addresses,
    prepare_addresses,
    standardize_addresses,
    validate_addresses,
)
from addressflow.functions.address import key_digest
from addressflow.geocoding.gazetteer import GazetteerGeocoder
from addressflow.geocoding.results import (
    ACCEPTED_PLACE,
    IS_ACCEPTED,
    with_geocode_results,
)
from addressflow.operators.skew import spread_join
from addressflow.schemas import ADDRESS_FIELDS
from addressflow.session import materialize, stage


def geocode_with_repairs(
    raw: DataFrame, gazetteer: DataFrame, rules: DataFrame
) -> DataFrame:
    """Repair each rejected or unmatched record as far as possible, and geocode it again.

    Returns its ``old_state`` and new ``state``, the ``repairs`` applied, in order, and the place if
    it is now accepted. Each distinct spelling is repaired once.
    """
    geocoder = GazetteerGeocoder(gazetteer)
    spellings, prepared = _prepare_by_spelling(raw)
    first_pass = with_geocode_results(prepared, geocoder)
    failed = first_pass.filter(f"NOT {IS_VALID} OR state = 'no_match'").selectExpr(
        "source_id",
        "spelling_no",
        "address_line",
        *ADDRESS_FIELDS,
        "state AS old_state",
    )
    retried = with_geocode_results(repair_records(failed, gazetteer, rules), geocoder)
    return retried.join(spellings, "spelling_no").selectExpr(
        "explode(source_ids) AS source_id",
        "old_state",
        "state",
        "repairs",
        *ACCEPTED_PLACE,
    )


def repair_unaccepted(
    raw: DataFrame, results: DataFrame, gazetteer: DataFrame, rules: DataFrame
) -> DataFrame:
    """Prepare each distinct spelling, and repair it unless its key is accepted in ``results``.

    Each row keeps the raw input in ``typed`` and lists the records it represents in ``source_ids``.
    """
    spellings, prepared = _prepare_by_spelling(raw)
    cleaned = materialize(prepared.drop("address_key", "reject_reason"))
    keyed = key_addresses(validate_addresses(cleaned)).select(
        *cleaned.columns, key_digest()
    )
    accepted = results.filter(IS_ACCEPTED).select(
        key_digest(), expr("true AS accepted")
    )
    flagged = materialize(
        spread_join(keyed, accepted, ["digest"], "left").drop("digest")
    )
    unaccepted = flagged.filter("accepted IS NULL").drop("accepted")
    columns = ["spelling_no", *ADDRESS_FIELDS]
    repaired = repair_records(unaccepted, gazetteer, rules)[columns]
    combined = repaired.union(flagged.filter("accepted")[columns])
    return key_addresses(validate_addresses(spellings.join(combined, "spelling_no")))


def repair_records(
    prepared: DataFrame, gazetteer: DataFrame, rules: DataFrame
) -> DataFrame:
    """Repair, revalidate and rekey prepared records, listing the applied fixes in ``repairs``.

    Repairs run sequentially, since each may let the next recognise the address. They are lookups
    on the record's own fields, so the records are not shuffled when the lookup table is small.
    """
    records = materialize(_without_units(prepared))
    areas = stage(postal_areas(gazetteer))
    records = _with_lines_split(records, areas)
    records = materialize(
        _apply_fix(with_rule_fix(records, rules, "source_id"), "rule")
    )
    records = materialize(_apply_fix(with_swap_fix(records, areas), "swap"))
    records = _apply_fix(
        _apply_fix(with_area_fixes(records, gazetteer, areas), "postcode"), "city"
    )
    repaired = records.withColumn("repairs", expr("nullif(ltrim(repairs), '')"))
    return key_addresses(validate_addresses(repaired))


def _prepare_by_spelling(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct ``typed`` spellings with their ``source_ids``, and the prepared records.

    Each spelling is prepared once, under a representative ``source_id``. The two DataFrames join on
    ``spelling_no``, so the repairs do not have to carry the raw text or the id lists.
    """
    row_id = monotonically_increasing_id()
    spellings = materialize(
        group_records_by_spelling(raw).withColumn("spelling_no", row_id)
    )
    prepared = prepare_addresses(
        spellings.select("spelling_no", "source_id", "typed.*")
    )
    return spellings.drop("source_id"), prepared


def _without_units(records: DataFrame) -> DataFrame:
    """Strip units and PO boxes, including from the address line, which later repairs reparse."""
    repairs = "if(coalesce(unit_no, po_box) IS NULL, '', 'unit') AS repairs"
    return standardize_addresses(extract_units(records)).selectExpr(
        *records.columns, repairs
    )


def _with_lines_split(records: DataFrame, areas: DataFrame) -> DataFrame:
    """Split single-line addresses into fields. Only those records are shuffled."""
    lines = records.filter(IS_ONE_LINE)
    parsed = split_one_line_addresses(lines, areas).filter("city IS NOT NULL")
    fixes = parsed.select("source_id", struct(*ADDRESS_FIELDS).alias("one_line_fix"))
    split = materialize(_apply_fix(lines.join(fixes, "source_id", "left"), "one_line"))
    return records.filter(f"NOT ({IS_ONE_LINE})").unionByName(split)


def _apply_fix(records: DataFrame, repair: str) -> DataFrame:
    """Overwrite fields from ``<repair>_fix`` where it is not null, and record the repair."""
    fix = f"{repair}_fix"
    updates = {name: f"{fix}.{name}" for name in records.schema[fix].dataType.names}
    updates["repairs"] = f"concat(repairs, ' {repair}')"
    patched = {
        name: expr(f"if({fix} IS NULL, {name}, {new})") for name, new in updates.items()
    }
    return records.withColumns(patched).drop(fix)
