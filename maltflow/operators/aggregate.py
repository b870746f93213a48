"""Counting and reporting operators: group counts, pivots, totals, rankings, segments.

Counts are partial/final hash aggregates.  Rankings over states run on the
aggregated table, which has one row per state (a small dimension), so the
single ordered task they need holds at most a few thousand rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_count(df: DataFrame, keys=("state", "brewery_type"), name: str = "brewery_count") -> DataFrame:
    """Rows per observed key combination; duplicates count, NULL keys form groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_sum(df: DataFrame, keys, value: str) -> DataFrame:
    """Sums a measure per key, leaving out groups with a NULL key."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond).groupBy(*keys).agg(F.sum(value).alias(value))


def pivot_matrix(df: DataFrame, row: str, column: str, value: str, values=None, reserved=()) -> DataFrame:
    """Long to wide: one column per value of ``column`` in ascending order.

    Absent cells stay NULL.  The column values are read first when not given
    (a small distinct set), which also lets names that would clash be refused
    up front."""
    if values is None:
        values = sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect())
    seen = {str(r).lower() for r in reserved} | {row.lower()}
    for v in values:
        if str(v).lower() in seen:
            raise ValueError(f"pivot column {v!r} clashes with another column name")
        seen.add(str(v).lower())
    return df.groupBy(row).pivot(column, list(values)).agg(F.sum(value))


def row_totals(df: DataFrame, columns, name: str = "total") -> DataFrame:
    """Adds the total of the listed columns, skipping missing cells."""
    total = F.lit(0).cast("bigint")
    for c in columns:
        total = total + F.coalesce(F.col(f"`{c}`"), F.lit(0))
    return df.withColumn(name, total)


def order_by_total(df: DataFrame, total: str = "total", key: str = "state") -> DataFrame:
    """Orders by total, largest first; ties by key ascending."""
    return df.orderBy(F.desc(total), F.asc(key))


def ranked(df: DataFrame, total: str, key: str, name: str = "position") -> DataFrame:
    """Adds the 1-based position by total descending, ties by key ascending."""
    w = Window.orderBy(F.desc(total), F.asc(key))
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def stacked_series(df: DataFrame, row: str = "state", column: str = "brewery_type",
                   value: str = "brewery_count") -> DataFrame:
    """Start and end of each segment of a stacked bar: running totals within a row."""
    w = Window.partitionBy(row).orderBy(column).rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(value).over(w)
    return df.withColumn("y_end", end).withColumn("y_start", F.col("y_end") - F.col(value)).select(
        row, column, value, "y_start", "y_end"
    )


def layer_preview(df: DataFrame, order_by=("id",), n: int = 20) -> DataFrame:
    """A bounded, ordered sample of a table (planned as a top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def top_per_group(df: DataFrame, group: str, measure: str, tie: str, n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows per group by measure descending, ties by ``tie`` ascending."""
    w = Window.partitionBy(group).orderBy(F.desc(measure), F.asc(tie))
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= n)


def distribution_report(gold: DataFrame, row: str = "state", column: str = "brewery_type",
                        value: str = "brewery_count", values=None) -> DataFrame:
    """The row by column matrix of a count table, with row totals, largest row first.

    Groups with a NULL key are left out, absent cells stay NULL, and ties are
    broken by the row key; nothing is collected except the column values."""
    summed = group_sum(gold, [row, column], value)
    wide = pivot_matrix(summed, row, column, value, values, reserved=("total",))
    columns = [c for c in wide.columns if c != row]
    return order_by_total(row_totals(wide, columns, "total"), "total", row)
