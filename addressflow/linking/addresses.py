"""Fuzzy matching of near-duplicate addresses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from addressflow.functions.text import trigrams
from addressflow.operators.graph import connected_components
from addressflow.operators.similarity import EditDistanceIndex, jaccard_self_join
from addressflow.operators.skew import spread_join
from addressflow.schemas import ADDRESS_FIELDS
from addressflow.session import materialize


def cluster_address_variants(addresses: DataFrame, max_distance: int = 2) -> DataFrame:
    """Cluster addresses that are transitively linked by typos or missing postcodes.

    Every address gets its cluster's size and ``leader_key``, the member with the most records.
    """
    # Edges use row IDs, which are an eighth the size of address keys.
    node = monotonically_increasing_id().alias("node")
    addresses = materialize(
        addresses.select(node, "address_key", *ADDRESS_FIELDS, "n_records")
    )
    with_house_no = addresses.filter("house_no IS NOT NULL")
    edges = _typo_links(with_house_no, max_distance).unionByName(
        _missing_postcode_links(with_house_no)
    )
    members = materialize(
        addresses.join(connected_components(edges), "node", "left").selectExpr(
            "address_key", "n_records", "coalesce(component, node) AS component"
        )
    )
    clusters = members.groupBy("component").agg(
        expr("min_by(address_key, struct(-n_records, address_key)) AS leader_key"),
        expr("count(*) AS cluster_size"),
    )
    return spread_join(members, clusters, ["component"]).drop("component", "n_records")


def similar_address_pairs(
    addresses: DataFrame, min_similarity: float = 0.8
) -> DataFrame:
    """Find address pairs with the same house number and similar other text, by trigram Jaccard."""
    texts = addresses.filter("house_no IS NOT NULL").selectExpr(
        "address_key AS key",
        "house_no",
        "concat_ws(' ', street, postcode, city, country) AS text",
    )
    trigram_sets = materialize(
        texts.select("key", "house_no", trigrams("text").alias("trigrams"))
    )
    return jaccard_self_join(
        trigram_sets, ["house_no"], "trigrams", min_similarity
    ).selectExpr(
        "least(key_a, key_b) AS key_a", "greatest(key_a, key_b) AS key_b", "similarity"
    )


def _typo_links(addresses: DataFrame, max_distance: int) -> DataFrame:
    """Find pairs that differ only in street or only in city, by at most ``max_distance`` edits."""
    unpivoted = addresses.filter("postcode IS NOT NULL").selectExpr(
        "node",
        "country",
        "house_no",
        "postcode",
        "stack(2, 'street', city, street, 'city', street, city) AS (varies, fixed, text)",
    )
    left, right = (
        unpivoted.withColumnsRenamed({"node": side, "text": f"text_{side}"})
        for side in "ab"
    )
    blocking_keys = ["country", "house_no", "postcode", "varies", "fixed"]
    pairs = EditDistanceIndex(right, blocking_keys, "text_b", max_distance).search(
        left, "text_a"
    )
    return pairs.filter("a < b").select("a", "b")


def _missing_postcode_links(addresses: DataFrame) -> DataFrame:
    """Link each address with a postcode to an otherwise identical address without one."""
    join_keys = ["country", "city", "street", "house_no"]
    with_postcode = addresses.filter("postcode IS NOT NULL").selectExpr(
        "node AS a", *join_keys
    )
    without_postcode = addresses.filter("postcode IS NULL").selectExpr(
        "node AS b", *join_keys
    )
    return spread_join(with_postcode, without_postcode, join_keys).select("a", "b")
