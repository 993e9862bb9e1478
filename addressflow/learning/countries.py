"""Predict an address's country with a model trained on the gazetteer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from addressflow.cleaning.dedup import group_records_by_spelling
from addressflow.cleaning.steps import clean_addresses
from addressflow.learning.bayes import fit_weights, predict_labels
from addressflow.operators.skew import spread_join
from addressflow.session import stage


def infer_missing_country(raw: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return each record's predicted country, and its stated country if found in the gazetteer.

    The prediction uses the cleaned line, postcode and city, never the record's own country. It runs
    once per distinct spelling and carries the source IDs through to avoid joining them back.
    """
    places = gazetteer.filter("country IS NOT NULL")
    streets = places.selectExpr(
        "street AS address_line", "postcode", "city", "country"
    ).distinct()
    weights = fit_weights(streets.select(_tokens(), expr("country AS label")))

    spellings = clean_addresses(
        group_records_by_spelling(raw).select("source_ids", "typed.*")
    )
    non_empty = spellings.filter("coalesce(address_line, postcode, city) IS NOT NULL")
    predictions = predict_labels(
        non_empty.select("*", _tokens()), ["source_ids", "country"], weights
    )
    countries = stage(
        places.selectExpr("country", "country AS stated_country").distinct()
    )
    return spread_join(
        predictions, countries, ["country"], "left", gauge=non_empty
    ).selectExpr(
        "explode(source_ids) AS source_id",
        *("stated_country", "label AS predicted_country", "confidence"),
    )


def _tokens() -> Column:
    """Pool words across fields to tolerate swaps; add city and postcode tokens for unseen names."""
    return expr("""
        concat(
            split(concat_ws(' ', address_line, postcode, city), ' '),
            array('city:' || city,
                  'zone:' || left(postcode, 2),
                  'district:' || left(postcode, 3),
                  'shape:' || regexp_replace(regexp_replace(postcode, '[^0-9]', 'A'), '[0-9]', '9'))
        ) AS tokens""")
