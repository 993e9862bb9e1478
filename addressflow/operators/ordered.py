"""Window functions and exact percentiles that scale to groups too large for one task.

A skewed group is range-partitioned into equal-sized slices. Windows run within each slice, and one
summary row per slice propagates values across slice boundaries, so no task sees more than one slice
or the summaries. Normal-sized groups use a regular window or aggregation.

Detecting skewed groups takes an extra pass, so materialize inputs that are expensive to compute.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id, struct

from addressflow.operators.skew import SkewedGroups
from addressflow.session import materialize

ROWS_PER_TASK_GROUP = 20_000


class WindowScan(NamedTuple):
    """SQL templates for a window function: its ``plain`` form and its three-step sliced form."""

    plain: str
    summary: str
    carry: str
    sliced: str


def running_sum(amount: str) -> WindowScan:
    """Build a scan for the inclusive cumulative sum. ``running_sum("1")`` numbers the rows."""
    plain = f"sum({amount}) OVER ({{rows}} ROWS UNBOUNDED PRECEDING)"
    return WindowScan(
        plain,
        summary=f"sum({amount})",
        carry="sum({summary}) OVER ({slices} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        sliced=f"coalesce({{carry}}, 0) + {plain}",
    )


def group_sum(amount: str) -> WindowScan:
    """Build a scan for the sum over each row's entire group."""
    return WindowScan(
        plain=f"sum({amount}) OVER (PARTITION BY _group)",
        summary=f"sum({amount})",
        carry="sum({summary}) OVER (PARTITION BY _group)",
        sliced="{carry}",
    )


def previous_non_null(column: str) -> WindowScan:
    """Build a scan for the nearest non-null value before each row."""
    return _nearest_non_null(column, "max_by", "lag")


def next_non_null(column: str) -> WindowScan:
    """Build a scan for the nearest non-null value after each row."""
    return _nearest_non_null(column, "min_by", "lead")


def _nearest_non_null(column: str, agg_func: str, offset_func: str) -> WindowScan:
    plain = f"{offset_func}({column}) IGNORE NULLS OVER ({{rows}})"
    return WindowScan(
        plain,
        summary=f"{agg_func}({column}, if({column} IS NULL, NULL, struct({{order}})))",
        carry=f"{offset_func}({{summary}}) IGNORE NULLS OVER ({{slices}})",
        sliced=f"coalesce({plain}, {{carry}})",
    )


def ordered_scan(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    gauge: DataFrame | None = None,
    **scans: WindowScan,
) -> DataFrame:
    """Add one column per scan, over a window partitioned by ``group_cols`` and sorted by ``order``.

    ``order`` is ascending and must be unique within a group. If ``group_cols`` is empty, the scan
    runs over the whole table. ``gauge`` is an optional, cheaper DataFrame with the same groups,
    used for skew detection.
    """
    grouped = rows.selectExpr("*", f"struct({', '.join(group_cols) or '0'}) AS _group")
    if not group_cols:
        return _scan_slices(grouped, order, scans).drop("_group")
    skewed = SkewedGroups(
        rows if gauge is None else gauge, group_cols, ROWS_PER_TASK_GROUP
    )
    window = f"PARTITION BY _group ORDER BY {', '.join(order)}"
    scanned = skewed.outside(grouped).selectExpr(
        "*",
        *(
            f"{scan.plain.format(rows=window)} AS {name}"
            for name, scan in scans.items()
        ),
    )
    if skewed:
        scanned = scanned.unionByName(
            _scan_slices(skewed.within(grouped), order, scans)
        )
    return scanned.drop("_group")


def exact_percentiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``column`` per group.

    Percentile p is the smallest value greater than or equal to at least p percent of the values.
    Nulls are ignored, and ``n_values`` is the non-null count. For an even count, the 50th
    percentile is the lower of the two middle values.
    """
    values = rows.select(*group_cols, column).filter(f"{column} IS NOT NULL")
    ranks = {
        name: f"(n_values * {percent} + 99) div 100"
        for name, percent in percentiles.items()
    }
    skewed = SkewedGroups(values, group_cols, ROWS_PER_TASK_GROUP)
    result = (
        skewed.outside(values)
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS n_values"),
            expr(f"sort_array(collect_list({column})) AS list"),
        )
        .selectExpr(
            *group_cols,
            "n_values",
            *(f"list[{ranks[name]} - 1] AS {name}" for name in ranks),
        )
    )
    if not skewed:
        return result
    value_counts = (
        skewed.within(values)
        .groupBy(struct(*group_cols).alias("_group"), column)
        .count()
    )
    scans = {"reached": running_sum("count"), "n_values": group_sum("count")}
    agg_exprs = (
        expr(f"min(if(reached >= {ranks[name]}, {column}, NULL)) {name}")
        for name in ranks
    )
    skewed_result = (
        _scan_slices(value_counts, [column], scans)
        .groupBy("_group", "n_values")
        .agg(*agg_exprs)
    )
    return result.unionByName(skewed_result.select("_group.*", "n_values", *ranks))


def median_positions(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``n_places`` and the exact ``median_lat`` and ``median_lon`` per group."""
    values = rows.selectExpr(
        *group_cols, "stack(2, true, lat, false, lon) AS (is_lat, degrees)"
    )
    medians = exact_percentiles(
        values, [*group_cols, "is_lat"], "degrees", {"middle": 50}
    )
    return medians.groupBy(*group_cols).agg(
        expr("max(n_values) AS n_places"),
        expr("max(if(is_lat, middle, NULL)) AS median_lat"),
        expr("max(if(is_lat, NULL, middle)) AS median_lon"),
    )


def _scan_slices(
    grouped: DataFrame, order: Sequence[str], scans: Mapping[str, WindowScan]
) -> DataFrame:
    # Range boundaries come from a random sample, so checkpoint to keep the slices stable.
    partitioned = grouped.repartitionByRange("_group", *order)
    sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))
    clauses = {
        "order": ", ".join(order),
        "slices": "PARTITION BY _group ORDER BY _slice",
        "rows": f"PARTITION BY _group, _slice ORDER BY {', '.join(order)}",
    }
    summary_exprs = []
    carry_exprs = []
    output_exprs = []
    for name, scan in scans.items():
        format_args = {
            "summary": f"_summary_{name}",
            "carry": f"_carry_{name}",
            **clauses,
        }
        summary_exprs.append(
            expr(f"{scan.summary.format(**format_args)} AS _summary_{name}")
        )
        carry_exprs.append(f"{scan.carry.format(**format_args)} AS _carry_{name}")
        output_exprs.append(f"{scan.sliced.format(**format_args)} AS {name}")

    keys = ["_group", "_slice"]
    carry_values = (
        sliced.groupBy(*keys).agg(*summary_exprs).selectExpr(*keys, *carry_exprs)
    )
    return sliced.join(carry_values.hint("merge"), keys).selectExpr(
        *grouped.columns, *output_exprs
    )
