"""Link customer accounts by shared addresses and build their address histories."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from addressflow.cleaning.dedup import IS_VALID, prepared_records
from addressflow.cleaning.steps import prepare_addresses
from addressflow.operators.graph import connected_components
from addressflow.operators.ordered import (
    next_non_null,
    group_sum,
    ordered_scan,
    previous_non_null,
    running_sum,
)
from addressflow.operators.skew import spread_join
from addressflow.schemas import TEXT_FIELDS
from addressflow.session import materialize


def link_accounts_by_address(raw: DataFrame) -> DataFrame:
    """Group accounts that share addresses, directly or transitively.

    Each account at an address is linked only to the lowest account ID there, not to all the others.
    """
    variants = (
        raw.filter("account_id IS NOT NULL")
        .select("account_id", *TEXT_FIELDS)
        .distinct()
    )
    account_addresses = materialize(
        prepare_addresses(variants).select("account_id", "address_key").distinct()
    )
    valid = account_addresses.filter("address_key IS NOT NULL")
    min_accounts = valid.groupBy("address_key").agg(
        expr("min(account_id) AS first_user")
    )
    edges = spread_join(valid, min_accounts, ["address_key"])
    components = connected_components(
        edges.selectExpr("account_id AS a", "first_user AS b")
    )

    # Attribute each address to its lowest account ID so it is counted once per group.
    members = materialize(
        account_addresses.selectExpr("account_id", "0 AS n_addresses")
        .unionByName(
            min_accounts.selectExpr("first_user AS account_id", "1 AS n_addresses")
        )
        .groupBy("account_id")
        .agg(expr("sum(n_addresses) AS n_first"))
        .join(components.withColumnRenamed("node", "account_id"), "account_id", "left")
        .withColumn("component", coalesce("component", "account_id"))
    )
    groups = members.groupBy("component").agg(
        expr("min(account_id) AS group_id"),
        expr("count(*) AS n_accounts"),
        expr("sum(n_first) AS n_addresses"),
    )
    return spread_join(members, groups, ["component"]).drop("component", "n_first")


def account_address_history(raw: DataFrame) -> DataFrame:
    """Build each account's SCD Type 2 address history; a period ends when the next one begins."""
    dated = raw.filter("account_id IS NOT NULL AND seen_at IS NOT NULL")
    records = materialize(
        prepared_records(dated, "account_id", "seen_at")
        .filter(IS_VALID)
        .select("account_id", "seen_at", "source_id", "address_key")
    )
    sequenced = ordered_scan(
        records,
        ["account_id"],
        ["seen_at", "source_id"],
        key_before=previous_non_null("address_key"),
        position=running_sum("1"),
        n_in_account=group_sum("1"),
    )
    period_starts = materialize(
        sequenced.filter("address_key IS DISTINCT FROM key_before").selectExpr(
            "account_id",
            "address_key",
            "n_in_account",
            "struct(position, seen_at) AS start",
        )
    )
    periods = ordered_scan(
        period_starts,
        ["account_id"],
        ["start"],
        period_no=running_sum("1"),
        next=next_non_null("start"),
    )
    return periods.selectExpr(
        "account_id",
        "period_no",
        "address_key",
        "start.seen_at AS valid_from",
        "next.seen_at AS valid_to",
        "coalesce(next.position, n_in_account + 1) - start.position AS n_records",
    )
