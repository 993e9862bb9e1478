"""Predict geocoding failures with a model trained on stored outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from addressflow.learning.forest import feature_array, with_probability
from addressflow.operators.skew import spread_join
from addressflow.schemas import ADDRESS_FIELDS
from addressflow.session import materialize

# Grouping keys for frequency features: a typo produces a rare combination of related fields.
_CONTEXTS = {
    "country": ("country",),
    "city": ("country", "city"),
    "postcode": ("country", "city", "postcode"),
    "street": ("country", "city", "street"),
    "stretch": ("country", "city", "postcode", "street"),
    "number": ("country", "city", "postcode", "house_no"),
}
_FEATURES = (
    "n_records",
    "house_no RLIKE '[A-Z]'",
    "length(house_no)",
    "length(postcode)",
    "size(split(street, ' '))",
    "street RLIKE '(^| )[0-9]+[A-Z]?( |$)'",
    *(f"addresses_in_{context}" for context in _CONTEXTS),
    "n_records / records_in_number",
    "records_in_stretch / records_in_street",
)


def predict_lookup_failure(addresses: DataFrame, results: DataFrame) -> DataFrame:
    """Return each address's predicted ``risk`` of not being accepted, and its ``subset``.

    A quarter of the stored addresses, those whose key starts with 0 to 3, are held out as ``test``.
    The other stored addresses are ``train``, and those with no stored outcome are ``new``.
    """
    addresses = materialize(
        addresses.select("address_key", *ADDRESS_FIELDS, "n_records")
    )
    subset = """
        CASE WHEN outcome IS NULL THEN 'new'
             WHEN address_key RLIKE '^[0-3]' THEN 'test'
             ELSE 'train'
        END"""
    examples = (
        addresses.join(_context_frequencies(addresses), "address_key")
        .join(results.select("address_key", "outcome"), "address_key", "left")
        .withColumn("subset", expr(subset))
        .withColumn("label", expr("if(subset = 'train', outcome <> 'accepted', NULL)"))
        .select("address_key", "subset", "label", feature_array(_FEATURES))
    )
    scored = with_probability(examples, "address_key", "risk", min_leaf=15)
    return scored.select("address_key", "subset", "risk")


def _context_frequencies(addresses: DataFrame) -> DataFrame:
    """For each address, count the addresses and records that share each of its contexts."""
    hashes = ", ".join(
        f"'{name}', xxhash64({', '.join(fields)})" for name, fields in _CONTEXTS.items()
    )
    address_contexts = addresses.selectExpr(
        "address_key",
        "n_records",
        f"stack({len(_CONTEXTS)}, {hashes}) AS (context, value)",
    )
    context_counts = address_contexts.groupBy("context", "value").agg(
        expr("count(*) AS addresses"), expr("sum(n_records) AS records")
    )
    pivot_cols = (
        expr(
            f"max(if(context = '{context}', {measure}, NULL)) AS {measure}_in_{context}"
        )
        for context in _CONTEXTS
        for measure in ("addresses", "records")
    )
    with_counts = spread_join(address_contexts, context_counts, ["context", "value"])
    return with_counts.groupBy("address_key").agg(*pivot_cols)
