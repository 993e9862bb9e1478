"""DuckDB reference SQL for the expected results of the linking queries."""

from addressflow.cleaning.expected_sql import RECORDS, UNIQUE_ADDRESSES
from addressflow.duckdb_sql import (
    connected_components,
    edits,
    jaccard,
    trigrams,
    with_views,
)
from addressflow.sources.expected_sql import LATEST_CHANGES

CLUSTER_ADDRESS_VARIANTS = with_views(
    f"""SELECT node AS address_key,
               first(node) OVER (family ORDER BY n_records DESC, node) AS leader_key,
               count(*) OVER family AS cluster_size
        FROM addresses JOIN ({connected_components("addresses", "links")}) USING (node)
        WINDOW family AS (PARTITION BY component)""",
    addresses=f"SELECT *, address_key AS node FROM ({UNIQUE_ADDRESSES})",
    links=f"""
        SELECT x.node AS a, y.node AS b FROM addresses x JOIN addresses y USING (country, house_no)
        WHERE CASE WHEN x.street = y.street AND x.city = y.city THEN x.postcode IS NULL
                   WHEN x.postcode = y.postcode AND x.city = y.city
                   THEN {edits("x.street", "y.street")} <= 2
                   WHEN x.postcode = y.postcode AND x.street = y.street
                   THEN {edits("x.city", "y.city")} <= 2 END""",
)

SIMILAR_ADDRESS_PAIRS = with_views(
    f"""SELECT a.address_key AS key_a, b.address_key AS key_b,
               {jaccard("a.runs", "b.runs")} AS similarity
        FROM texts a JOIN texts b USING (house_no) WHERE key_a < key_b AND similarity >= 0.8""",
    texts=f"""
        SELECT *, {trigrams("concat_ws(' ', street, postcode, city, country)")} AS runs
        FROM ({UNIQUE_ADDRESSES})""",
)

LINK_ACCOUNTS_BY_ADDRESS = with_views(
    f"""SELECT DISTINCT node AS account_id, component AS group_id,
               count(DISTINCT node) OVER family AS n_accounts,
               count(DISTINCT address_key) OVER family AS n_addresses
        FROM uses JOIN ({connected_components("uses", "links")}) USING (node)
        WINDOW family AS (PARTITION BY component)""",
    uses=f"""
        SELECT DISTINCT account_id AS node, address_key FROM ({RECORDS}) WHERE node IS NOT NULL""",
    links="SELECT x.node AS a, y.node AS b FROM uses x JOIN uses y USING (address_key)",
)

ACCOUNT_ADDRESS_HISTORY = with_views(
    """SELECT account_id, period_no, address_key, min(seen_at) AS valid_from,
              lead(valid_from) OVER (PARTITION BY account_id ORDER BY period_no) AS valid_to,
              count(*) AS n_records
       FROM numbered GROUP BY account_id, period_no, address_key""",
    flagged=f"""
        SELECT *, address_key IS DISTINCT FROM lag(address_key) OVER (
                      PARTITION BY account_id ORDER BY seen_at, source_id) AS moved
        FROM ({RECORDS})
        WHERE reject_reason IS NULL AND account_id IS NOT NULL AND seen_at IS NOT NULL""",
    numbered="""
        SELECT *, count(*) FILTER (moved) OVER (
                      PARTITION BY account_id ORDER BY seen_at, source_id) AS period_no
        FROM flagged""",
)

RESOLVE_PLACE_REDIRECTS = with_views(
    f"""SELECT r.place_id, current_id, n_hops,
               CASE WHEN current_id IS NULL THEN 'loop'
                    WHEN last.op = 'delete' THEN 'deleted' ELSE 'resolved' END AS state
        FROM redirects r LEFT JOIN paths USING (place_id)
        LEFT JOIN {LATEST_CHANGES} last ON last.place_id = current_id""",
    redirects=f"FROM {LATEST_CHANGES} WHERE op = 'merge' AND merged_into IS NOT NULL",
    paths="""
        SELECT place_id, merged_into AS current_id, 1 AS n_hops
        FROM redirects WHERE merged_into NOT IN (SELECT place_id FROM redirects)
        UNION ALL
        SELECT r.place_id, current_id, n_hops + 1
        FROM redirects r JOIN paths ON paths.place_id = r.merged_into""",
)
