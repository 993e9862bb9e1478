"""Cluster address variants by building, including buildings missing from the gazetteer.

Addresses are blocked on house number, postcode or city, and a character n-gram of the street, then
compared with the top-ranked addresses in each block. This tolerates an error in the street,
postcode or city, and keeps the number of comparisons linear rather than quadratic. Each field adds
to or subtracts from a pair's match weight, and correlation clustering forms the groups.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    unhex,
    when,
)

from addressflow.cleaning.dedup import IS_VALID, dedup_addresses, join_prepared_records
from addressflow.cleaning.lines import UNIT_TYPES, extract_units
from addressflow.cleaning.steps import standardize_addresses
from addressflow.functions.address import HOUSE_NUMBER, address_key
from addressflow.functions.text import trigrams
from addressflow.linking.addresses import cluster_address_variants
from addressflow.operators.clustering import correlation_clusters
from addressflow.operators.rows import first_n_per_key, with_columns_once
from addressflow.operators.skew import SkewedGroups, spread_join
from addressflow.schemas import ADDRESS_FIELDS
from addressflow.session import materialize, stage, compute_num_tasks
from addressflow.sources.tables import Table

BUILDING_GROUPS = "address_key STRING, leader_key STRING, group_size BIGINT"
GROUPING_REPORT = "method STRING, n_place_pairs BIGINT, recall DOUBLE, precision DOUBLE"
# Each task sorts the street n-grams of about this many addresses.
ADDRESSES_PER_TASK = 50_000

_RUN = 5
_STRETCH = ("country", "city", "postcode", "street")
# Edit distance handles typos; trigram overlap handles abbreviations, notes and reordered words.
_SIMILARITY = """greatest(
    1 - levenshtein(a.street, b.street) / greatest(length(a.street), length(b.street)),
    size(array_intersect(a_runs, b_runs)) / least(size(a_runs), size(b_runs)) - 0.05)"""
# Match weight of a pair, as log-odds scaled by 10. Differing values that are both in the gazetteer
# indicate a different street or street segment rather than a typo.
_EVIDENCE = f"""-25
    + CASE WHEN a.street = b.street THEN 30
           WHEN a.on_known_street AND b.on_known_street THEN -60
           ELSE int(30 - 140 * (1 - {_SIMILARITY})) END
    + CASE WHEN a.postcode = b.postcode OR a.postcode = b.city THEN 20
           WHEN a.postcode IS NULL OR b.postcode IS NULL THEN 5
           WHEN a.on_known_street AND b.on_known_street THEN -80
           WHEN levenshtein(a.postcode, b.postcode, 2) >= 0 THEN 0
           ELSE -10 END
    + CASE WHEN a.city = b.city OR a.city = b.postcode THEN 10
           WHEN levenshtein(a.city, b.city, 2) >= 0 THEN 5
           ELSE -20 END
    + if(a.country = b.country, 0, -4)"""


def building_groups(
    addresses: DataFrame, gazetteer: DataFrame, n_candidates: int = 2
) -> DataFrame:
    """Compute ``BUILDING_GROUPS`` via ``with_buildings``; a group's leader has the most records."""
    projected = addresses.select("address_key", *ADDRESS_FIELDS, "n_records")
    members = materialize(
        with_buildings(projected, gazetteer, n_candidates).drop(*ADDRESS_FIELDS)
    )
    groups = members.groupBy("building").agg(
        expr("min_by(address_key, struct(-n_records, address_key)) AS leader_key"),
        expr("count(*) AS group_size"),
    )
    return spread_join(members, groups, ["building"]).drop("building", "n_records")


def with_buildings(
    addresses: DataFrame, gazetteer: DataFrame, n_candidates: int = 2
) -> DataFrame:
    """Add a ``building`` cluster ID to deduplicated addresses.

    An address with a postcode and an exact gazetteer match is a confirmed building, and no cluster
    contains two of these. Confirmed addresses rank first, then those with the most records. Each
    unconfirmed address is compared with the top ``n_candidates`` per blocking signature. An address
    without any number remains a singleton.
    """
    known_places = gazetteer.dropna(subset=list(_STRETCH))
    ranked = _ranked(addresses, known_places)
    buildings = _with_building_fields(ranked, known_places)
    candidates = id_pairs = stage(_candidate_pairs(buildings, n_candidates))
    fields_struct = f"struct({', '.join(_STRETCH)}, on_known_street)"
    trigram_columns = {}
    for join_key, side in (("node", "a"), ("senior", "b")):
        fields = buildings.selectExpr(
            f"node AS {join_key}", f"{fields_struct} AS {side}"
        )
        candidates = spread_join(candidates, fields, [join_key], gauge=id_pairs)
        padded = f"concat(' ', {side}.street, ' ')"
        trigram_columns[f"{side}_runs"] = when(
            expr("a.street <> b.street"), trigrams(padded)
        )
    pairs = with_columns_once(candidates, trigram_columns).selectExpr(
        "node", "senior", "senior AS seniority", f"{_EVIDENCE} AS weight"
    )
    return (
        ranked.join(correlation_clusters(pairs), "node", "left")
        .selectExpr(
            "*", "lower(hex(key)) AS address_key", "coalesce(pivot, node) AS building"
        )
        .select(*addresses.columns, "building")
    )


def evaluate_groupings(
    groupings: Mapping[str, DataFrame], reviews: DataFrame, raw: DataFrame
) -> DataFrame:
    """Compute the ``GROUPING_REPORT`` for named mappings of ``address_key`` to ``leader_key``.

    An address is evaluated if exactly one of its places has more clerk approvals than rejections.
    Recall is the fraction of same-place pairs that share a group; precision is the fraction of
    same-group pairs that share a place. Pairs are counted from group sizes, never enumerated.
    """
    labels = reviews.select("review_id", "source_id", "place_id", "is_match").dropna()
    ground_truth = materialize(
        join_prepared_records(labels.distinct(), raw, gauge=labels)
        .filter(IS_VALID)
        .groupBy("address_key", "place_id")
        .agg(expr("sum(if(is_match, 1, -1)) AS margin"))
        .filter("margin > 0")
        .groupBy("address_key")
        .agg(expr("min(place_id) AS place_id"), expr("count(*) AS n_places"))
        .filter("n_places = 1")
    )
    predictions = (
        groups.select(lit(method).alias("method"), "address_key", "leader_key")
        for method, groups in groupings.items()
    )
    labelled = reduce(DataFrame.union, predictions).join(ground_truth, "address_key")
    group_keys = ("place_id", "method", "leader_key")
    sizes = labelled.groupingSets(
        [group_keys[:2], group_keys[1:], group_keys], *group_keys
    ).count()

    def pair_count_sql(condition: str) -> str:
        return f"sum(1BD * count * (count - 1) / 2) FILTER (WHERE {condition})"

    true_positives = pair_count_sql("place_id IS NOT NULL AND leader_key IS NOT NULL")
    return sizes.groupBy("method").agg(
        expr(f"bigint({pair_count_sql('leader_key IS NULL')}) AS n_place_pairs"),
        expr(
            f"try_divide(double({true_positives}), {pair_count_sql('leader_key IS NULL')}) AS recall"
        ),
        expr(
            f"try_divide(double({true_positives}), {pair_count_sql('place_id IS NULL')}) AS precision"
        ),
    )


def group_by_building(
    raw: DataFrame,
    gazetteer: DataFrame,
    reviews: DataFrame,
    mapping_path: str,
    report_path: str,
) -> DataFrame:
    """Write and return the ``building_groups`` of the raw addresses.

    Clerk labels are used only for the report, which compares the groups with a typo-based baseline.
    """
    spark = raw.sparkSession
    addresses = stage(dedup_addresses(raw))
    mapping = Table(spark, mapping_path, BUILDING_GROUPS)
    groups = mapping.replace(building_groups(addresses, gazetteer))
    groupings = {
        "buildings": groups,
        "typo chains": cluster_address_variants(addresses),
    }
    Table(spark, report_path, GROUPING_REPORT).replace(
        evaluate_groupings(groupings, reviews, raw)
    )
    return groups


def _ranked(addresses: DataFrame, known_places: DataFrame) -> DataFrame:
    """Rank confirmed addresses first, then by record count; ``node`` serves as both ID and rank."""
    confirmed = known_places.select(unhex(address_key()).alias("key")).distinct()
    flagged = (
        addresses.withColumn("key", unhex("address_key"))
        .join(confirmed.withColumn("confirmed", lit(True)), "key", "left")
        .withColumn("unconfirmed", isnull("confirmed"))
        .drop("address_key", "confirmed")
    )
    ordered = flagged.orderBy("unconfirmed", -col("n_records"), "key")
    return stage(ordered.withColumn("node", monotonically_increasing_id()))


def _with_building_fields(ranked: DataFrame, known_places: DataFrame) -> DataFrame:
    """Extract each address's building-level house number and street, and flag known streets."""
    # If a line ends in a unit, cleaning has parsed the unit number as the house number.
    line_sql = f"""if(street RLIKE '(^| )({UNIT_TYPES}|BOX)$',
                  concat_ws(' ', street, house_no), concat_ws(' ', house_no, street))"""
    lines = ranked.withColumn("address_line", expr(line_sql))
    buildings = standardize_addresses(extract_units(lines))
    house_no_sql = (
        f"coalesce(house_no, regexp_substr(street, '(?<![^ ]){HOUSE_NUMBER}(?![^ ])'))"
    )
    buildings = with_columns_once(buildings, {"house_no": expr(house_no_sql)})
    buildings = buildings.dropna(subset=["house_no", "street"]).fillna({"postcode": ""})

    optional_postcode = known_places.withColumn(
        "postcode", explode(array("postcode", lit("")))
    )
    streets = (
        optional_postcode.select(*_STRETCH)
        .distinct()
        .withColumn("on_known_street", lit(True))
    )
    return stage(
        spread_join(buildings, streets, _STRETCH, "left", gauge=ranked).selectExpr(
            "replace(city, ' ', '') AS city",
            "nullif(postcode, '') AS postcode",
            *(
                "node",
                "unconfirmed",
                "house_no",
                "street",
                "country",
                "on_known_street",
            ),
        )
    )


def _candidate_pairs(buildings: DataFrame, n_candidates: int) -> DataFrame:
    """Pair each unconfirmed ``node`` with the top-ranked nodes (``senior``) sharing a signature.

    Addresses are partitioned by house number and area before their streets are exploded into
    n-grams. The n-grams themselves are shuffled only for skewed blocks too large for one task.
    """
    areas = buildings.selectExpr(
        "*", "explode(array_compact(array(postcode, city))) AS area"
    )
    blocks = areas.selectExpr(
        "node", "unconfirmed", "street", "xxhash64(house_no, area) AS block"
    )
    skewed_blocks = SkewedGroups(blocks, ["block"], ADDRESSES_PER_TASK)
    n_partitions = compute_num_tasks(buildings, ADDRESSES_PER_TASK)
    window = "PARTITION BY sign, block ORDER BY node ROWS UNBOUNDED PRECEDING"
    top_n_sql = ", ".join(
        f"nth_value(node, {n + 1}) OVER ({window})" for n in range(n_candidates)
    )
    pairs = (
        _blocking_signatures(
            skewed_blocks.outside(blocks).repartition(n_partitions, "block")
        )
        .selectExpr("*", f"array({top_n_sql}) AS seniors")
        .filter("unconfirmed")
        .selectExpr("node", "explode(seniors) AS senior")
    )
    if skewed_blocks:
        signatures = _blocking_signatures(skewed_blocks.within(blocks))
        candidates = signatures.selectExpr("sign", "node AS senior")
        candidates = first_n_per_key(candidates, ["sign"], ["senior"], n_candidates)
        pairs = pairs.union(
            spread_join(signatures.filter("unconfirmed"), candidates, ["sign"])[
                pairs.columns
            ]
        )
    return pairs.filter("senior < node").distinct()


def _blocking_signatures(blocks: DataFrame) -> DataFrame:
    ngram_starts = (
        f"explode(sequence(1, greatest(length(street) - {_RUN - 1}, 1))) AS start"
    )
    signature = f"xxhash64(block, substring(street, start, {_RUN})) AS sign"
    return blocks.selectExpr("*", ngram_starts).selectExpr(
        "node", "unconfirmed", "block", signature
    )
