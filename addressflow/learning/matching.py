"""Classify whether a raw address matches a known place, using clerk reviews as training data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from addressflow.cleaning.dedup import join_prepared_records
from addressflow.cleaning.lines import extract_units
from addressflow.cleaning.steps import standardize_addresses
from addressflow.functions.text import trigrams
from addressflow.learning.forest import feature_array, with_probability
from addressflow.operators.skew import spread_join
from addressflow.schemas import TEXT_FIELDS

# Features on the concatenated ``text`` still work when fields are swapped or entered on one line.
_FEATURES = (
    "house_no = place.house_no",
    "contains(text, concat(' ', place.house_no, ' '))",
    "place.house_no IS NULL",
    "levenshtein(street, place.street)",
    "try_divide(size(array_intersect(street_trigrams, text_trigrams)), size(street_trigrams))",
    "contains(text, concat(' ', substring_index(place.street, ' ', 1), ' '))",
    "length(street) - length(place.street)",
    "levenshtein(postcode, place.postcode)",
    "contains(replace(text, ' ', ''), trim(LEADING '0' FROM place.postcode))",
    "levenshtein(city, place.city)",
    "contains(text, place.city)",
    "contains(text, place.country)",
    "po_box IS NOT NULL",
    "place.match_level = 'address'",
    """size(array_remove(array_compact(array(house_no = place.house_no, street = place.street,
                                             postcode = place.postcode)), false))""",
)


def score_matches(
    labels: DataFrame, raw: DataFrame, gazetteer: DataFrame, held_out_from: date
) -> DataFrame:
    """Predict the match probability of each record-place pair queued for review.

    The model is trained on the labelled pairs queued before ``held_out_from``, using only the
    text of the record and the place.
    """
    places = gazetteer.selectExpr("place_id", "struct(*) AS place")
    pairs = join_prepared_records(
        spread_join(labels, places, ["place_id"]), raw, gauge=labels
    ).withColumn("text", expr(f"concat_ws(' ', '', {', '.join(TEXT_FIELDS)}, '')"))
    enriched = standardize_addresses(extract_units(pairs)).withColumns(
        {
            "text_trigrams": trigrams("text"),
            "street_trigrams": trigrams("place.street"),
            "held_out": expr(f"queued_at >= TIMESTAMP_NTZ '{held_out_from}'"),
        }
    )
    label = expr("if(held_out, NULL, is_match) AS label")
    examples = enriched.select("review_id", "held_out", label, feature_array(_FEATURES))
    return with_probability(examples, "review_id", "score", min_leaf=5).selectExpr(
        "review_id", "held_out", "score", "score >= 0.5 AS predicted"
    )
