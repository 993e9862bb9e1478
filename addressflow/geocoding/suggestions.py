"""Suggest candidate places for manual review of unmatched or ambiguous addresses."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from addressflow.functions.text import jaccard, trigrams
from addressflow.geocoding.gazetteer import GazetteerGeocoder
from addressflow.operators.rows import first_n_per_key, with_columns_once
from addressflow.operators.similarity import best_jaccard_pairs
from addressflow.operators.skew import SkewedGroups, pair_join
from addressflow.session import materialize

# Areas with up to this many places are compared exhaustively; larger ones use similarity search.
SMALL_AREA = 1_000
_BEST_FIRST = ("similarity DESC", "place_id")


def suggest_places(
    addresses: DataFrame,
    gazetteer: DataFrame,
    n_choices: int = 3,
    min_similarity: float = 0.25,
) -> DataFrame:
    """Return the most similar places for each address whose outcome is no_match or ambiguous.

    Candidates must match on country and on either postcode or both city and street. They are
    ranked by trigram Jaccard similarity of house number and street, then by smallest place_id.
    """
    addresses = materialize(addresses)
    failed = GazetteerGeocoder(gazetteer)(addresses).filter(
        "outcome IN ('no_match', 'ambiguous')"
    )
    unresolved = _explode_by_area(
        addresses.join(failed, "address_key", "left_semi"), "address_key"
    )
    # Places with the same area and label always tie, so only the first n_choices IDs can be chosen.
    places = first_n_per_key(
        _explode_by_area(gazetteer, "place_id"),
        ["area", "label"],
        ["place_id"],
        n_choices,
    )
    queries = materialize(
        unresolved.select("address_key", "area", trigrams("label").alias("typed"))
    )
    candidates = materialize(
        places.select("place_id", "area", trigrams("label").alias("listed"))
    )

    large_areas = SkewedGroups(candidates, ["area"], SMALL_AREA)
    pairs = pair_join(
        large_areas.outside(queries), large_areas.outside(candidates), ["area"]
    )
    scored = [with_columns_once(pairs, {"similarity": jaccard("typed", "listed")})]
    if large_areas:
        join_args = (
            large_areas.within(queries),
            large_areas.within(candidates),
            ["area"],
            ("typed", "listed"),
        )
        scored.append(
            best_jaccard_pairs(*join_args, min_similarity, n_choices, "place_id")
        )
    similar = reduce(DataFrame.unionByName, scored).filter(
        col("similarity") >= min_similarity
    )
    top_per_area = first_n_per_key(
        similar, ["address_key", "area"], _BEST_FIRST, n_choices
    )
    deduplicated = top_per_area.select(
        "address_key", "place_id", "similarity"
    ).distinct()
    choices = first_n_per_key(deduplicated, ["address_key"], _BEST_FIRST, n_choices)
    return choices.selectExpr(
        "address_key", "rank AS choice_no", "place_id", "similarity"
    )


def _explode_by_area(rows: DataFrame, id_col: str) -> DataFrame:
    areas = """array_compact(array(
        if(postcode IS NULL, NULL, array(country, postcode)),
        if(city IS NULL, NULL, array(country, city, street))))"""
    return rows.dropna(subset=["street", "country"]).selectExpr(
        id_col,
        f"explode({areas}) AS area",
        "concat_ws(' ', '', house_no, street, '') AS label",
    )
