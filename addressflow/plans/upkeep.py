"""Maintenance jobs that remove wrong, duplicate and unused rows from the result and final tables.

Each job derives its changes from the current table state, and the table it derives them from is
written last. After a partial failure, a rerun therefore computes the same changes and finishes
applying them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from addressflow import schemas
from addressflow.cleaning.dedup import (
    IS_VALID,
    distinct_addresses,
    join_prepared_records,
)
from addressflow.functions.address import formatted_address
from addressflow.functions.geo import valid_position
from addressflow.geocoding.results import IS_ACCEPTED
from addressflow.operators.incremental import prefilter_for_join
from addressflow.operators.rows import first_per_key
from addressflow.operators.skew import spread_join
from addressflow.plans.load import append_final
from addressflow.plans.refresh import change_effect
from addressflow.session import materialize
from addressflow.sources.change_feeds import get_latest_changes
from addressflow.sources.tables import Table
from addressflow.spatial.places import duplicate_groups

RETIRED_RESULTS = f"{schemas.GEOCODE_RESULTS}, reason STRING"
SURVIVORS = "place_id STRING, survivor_id STRING"


def retire_withdrawn_places(
    changes: DataFrame, results: Table, final: Table, archive_path: str
) -> DataFrame:
    """Archive the accepted results of places that were ``deleted`` or ``degraded``.

    The places are deleted from the final table. Their results are deleted too, so later loads do
    not republish them and the next load re-geocodes their addresses. Returns the archive.
    """
    withdrawn = materialize(
        get_latest_changes(changes)
        .selectExpr("place_id", "struct(*) AS change")
        .filter(change_effect() == "removed")
        .selectExpr(
            "place_id", "if(change.op = 'delete', 'deleted', 'degraded') AS reason"
        )
    )
    retired = materialize(
        spread_join(results.read().filter(IS_ACCEPTED), withdrawn, ["place_id"])
    )
    archive = Table(results.spark, archive_path, RETIRED_RESULTS)
    archive.insert_absent(retired, "address_key", "place_id", "run_id")
    results.delete(retired, "address_key")
    final.delete(withdrawn.join(final.read(), "place_id", "left_semi"), "place_id")
    return archive.read()


def apply_review_decisions(
    reviews: DataFrame,
    raw: DataFrame,
    gazetteer: DataFrame,
    results: Table,
    final: Table,
    run_id: str,
) -> DataFrame:
    """Apply review labels to both tables; return each address's ``effect`` and ``old_place_id``.

    Each address is assigned the accurate place that reviewers approved by the largest vote margin,
    and its result is ``confirmed``, ``corrected`` or ``added``. If there is no such place, an
    accepted result with more rejections than approvals is ``revoked``. Places that lose their last
    accepted result are removed.
    """
    labels = reviews.select("review_id", "source_id", "place_id", "is_match").dropna()
    raw, labels = prefilter_for_join(raw, labels, ["source_id"])
    gazetteer, labels = prefilter_for_join(gazetteer, labels, ["place_id"])
    vote_margins = materialize(
        join_prepared_records(labels.distinct(), raw, gauge=labels)
        .filter(IS_VALID)
        .groupBy("address_key", "place_id")
        .agg(expr("sum(if(is_match, 1, -1)) AS margin"))
    )
    accurate = gazetteer.filter("match_level = 'address'").filter(valid_position())
    places = accurate.withColumn("formatted", formatted_address()).select(
        *schemas.PLACE_FIELDS
    )
    approved = spread_join(vote_margins.filter("margin > 0"), places, ["place_id"])
    stored = results.read()
    rejected = vote_margins.filter("margin < 0").join(
        stored.filter(IS_ACCEPTED), ["address_key", "place_id"], "left_semi"
    )
    candidates = approved.unionByName(
        rejected.drop("place_id"), allowMissingColumns=True
    )
    effect_sql = """
        CASE WHEN margin < 0 THEN 'revoked'
             WHEN old IS NULL THEN 'added'
             WHEN old.outcome = 'accepted' AND old.place_id = place_id THEN 'confirmed'
             ELSE 'corrected'
        END AS effect"""
    decisions = materialize(
        first_per_key(candidates, ["address_key"], ["-margin", "place_id"])
        .join(
            stored.selectExpr("address_key", "struct(*) AS old"), "address_key", "left"
        )
        .selectExpr(
            "*", effect_sql, "if(margin < 0, 'no_match', 'accepted') AS outcome"
        )
        .withColumn("run_id", lit(run_id))
    )
    changed = decisions.filter("effect <> 'confirmed'").select(*stored.columns)
    updated_results = stored.join(changed, "address_key", "left_anti").union(changed)
    superseded_results = decisions.filter("effect IN ('corrected', 'revoked')").select(
        "old.*"
    )
    _remove_orphaned_places(superseded_results, updated_results, final)
    append_final(decisions, final, run_id)
    results.update(changed, "address_key")
    return decisions.selectExpr("address_key", "effect", "old.place_id AS old_place_id")


def collapse_duplicate_places(
    results: Table, final: Table, mapping_path: str, radius_m: float = 5
) -> DataFrame:
    """Merge each group from ``duplicate_groups`` into its place with the most accepted results.

    Ties are broken by smallest id. The mapping from removed ids to survivors is stored at
    ``mapping_path``. Returns every place originally in the final table, with its ``survivor_id``
    and ``group_size``.
    """
    members = materialize(
        duplicate_groups(final.read(), radius_m)
        .join(count_accepted_per_place(results.read()), "place_id", "left")
        .fillna({"n_accepted": 0})
    )
    groups = members.groupBy("group_id").agg(
        expr("min_by(place_id, struct(-n_accepted, place_id)) AS survivor_id"),
        expr("count(*) AS group_size"),
    )
    mapping = materialize(
        spread_join(members, groups, ["group_id"]).drop("group_id", "n_accepted")
    )
    removed = mapping.filter("place_id <> survivor_id")
    Table(results.spark, mapping_path, SURVIVORS).insert_absent(
        removed, "place_id", "survivor_id"
    )
    remapped_results = materialize(spread_join(results.read(), removed, ["place_id"]))
    results.update(
        remapped_results.withColumn("place_id", col("survivor_id")), "address_key"
    )
    final.delete(removed, "place_id")
    return mapping


def purge_unused_addresses(
    raw: DataFrame, results: Table, responses: Table, final: Table
) -> None:
    """Delete the results and responses of addresses that no valid record in ``raw`` references.

    A place is deleted along with its last accepted result; places that never had one are kept.
    Deletion becomes permanent once the tables' superseded folders are expired.
    """
    used_keys = materialize(distinct_addresses(raw).select("address_key"))
    stored = results.read()
    unused = materialize(stored.join(used_keys, "address_key", "left_anti"))
    _remove_orphaned_places(
        unused, stored.join(used_keys, "address_key", "left_semi"), final
    )
    responses.replace(
        spread_join(responses.read(), used_keys, ["address_key"], "left_semi")
    )
    results.delete(unused, "address_key")


def roll_back_runs(
    run_ids: Sequence[str], results: Table, final: Table, archive_path: str
) -> None:
    """Roll back faulty runs so that the next load re-geocodes their addresses.

    Their rows are moved to the ``results`` and ``final`` tables under ``archive_path``. If a place
    they published has accepted results from other runs, it is republished from the result with the
    smallest key and takes that result's ``run_id``. Unknown run ids are ignored.
    """
    is_bad_run = col("run_id").isin(list(run_ids))
    bad_results, bad_places = (
        materialize(table.read().filter(is_bad_run)) for table in (results, final)
    )
    for name, df, key in (
        ("results", bad_results, "address_key"),
        ("final", bad_places, "place_id"),
    ):
        archive = Table(results.spark, f"{archive_path}/{name}", df.schema.toDDL())
        archive.insert_absent(df, key, "run_id")
    remaining = results.delete(bad_results, "address_key").filter(IS_ACCEPTED)
    candidates = spread_join(
        remaining, bad_places.select("place_id"), ["place_id"], "left_semi"
    )
    republished = materialize(first_per_key(candidates, ["place_id"], ["address_key"]))
    final.merge(updates=republished, deletes=bad_places, key="place_id")


def count_accepted_per_place(results: DataFrame) -> DataFrame:
    """Count accepted results per ``place_id`` as ``n_accepted``, omitting places with none."""
    return (
        results.filter(IS_ACCEPTED)
        .groupBy("place_id")
        .agg(expr("count(*) AS n_accepted"))
    )


def _remove_orphaned_places(
    removed: DataFrame, remaining: DataFrame, final: Table
) -> None:
    """Delete places that have an accepted result in ``removed`` but none in ``remaining``."""
    candidates = count_accepted_per_place(removed).join(
        final.read(), "place_id", "left_semi"
    )
    remaining, candidates = prefilter_for_join(remaining, candidates, ["place_id"])
    orphans = candidates.join(
        count_accepted_per_place(remaining), "place_id", "left_anti"
    )
    final.delete(materialize(orphans), "place_id")
