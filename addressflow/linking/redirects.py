"""Redirect resolution for merged place IDs."""

from pyspark.sql import DataFrame

from addressflow.operators.graph import resolve_pointers
from addressflow.operators.skew import spread_join
from addressflow.session import materialize
from addressflow.sources.change_feeds import get_latest_changes


def resolve_place_redirects(changes: DataFrame) -> DataFrame:
    """Return the current ID of each merged place and the number of hops needed to reach it.

    ``state`` is ``resolved``, ``deleted`` if the final target was deleted, or ``loop`` if the
    redirect chain ends in a cycle.
    """
    latest = materialize(
        get_latest_changes(changes).select("place_id", "op", "merged_into")
    )
    merges = latest.filter("op = 'merge' AND merged_into IS NOT NULL")
    paths = resolve_pointers(
        merges.selectExpr("place_id AS node", "merged_into AS target")
    )
    target_ops = latest.selectExpr("place_id AS target", "op")
    return spread_join(paths, target_ops, ["target"], "left").selectExpr(
        "node AS place_id",
        "target AS current_id",
        "int(n_hops) AS n_hops",
        """CASE WHEN target IS NULL THEN 'loop'
                WHEN op = 'delete' THEN 'deleted'
                ELSE 'resolved'
           END AS state""",
    )
