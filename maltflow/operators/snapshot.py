"""Snapshots of the landed feed: newest rows per key, active breweries, history.

A brewery id is landed once per feed run (sometimes on several pages, and a
page may be landed twice).  Representative rows are picked with a top-1
``row_number`` window: Spark inserts a partial top-1 per key before the
shuffle, so even a key holding a third of all rows reaches the shuffle as at
most one row per map task, and the rows are sorted once on each side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maltflow.functions.columns import non_null_array
from maltflow.sources.tables import TRACKED_FIELDS


def latest_rows(df: DataFrame, keys, order) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Rows that tie on the whole tuple must be copies of each other."""
    w = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_run_id(feed: DataFrame):
    """The greatest landed run_id (one scalar; only the run_id column is read)."""
    return feed.agg(F.max("run_id")).first()[0]


def run_representatives(feed: DataFrame) -> DataFrame:
    """For each (id, run_id) the row with the latest fetched_at, then the greatest page."""
    return latest_rows(feed, ["id", "run_id"], ["fetched_at", "page"])


def active_breweries(feed: DataFrame) -> DataFrame:
    """The breweries of the newest run, one row each (latest fetched_at, then page).

    The newest run_id is read first so the run filter reaches the Parquet scan
    as a literal and row groups of older runs can be skipped."""
    newest = latest_run_id(feed)
    latest = feed.where(F.col("run_id") == F.lit(newest))
    return latest_rows(latest, ["id"], ["fetched_at", "page"])


def current_rows(feed: DataFrame) -> DataFrame:
    """One row per id across all runs: greatest run_id, then fetched_at, then page,
    with first_run_id and runs_seen (from a hash aggregate on two small columns)."""
    seen = feed.groupBy("id").agg(F.min("run_id").alias("first_run_id"), F.count_distinct("run_id").alias("runs_seen"))
    return latest_rows(feed, ["id"], ["run_id", "fetched_at", "page"]).join(seen, "id")


def run_sequence(feed: DataFrame) -> DataFrame:
    """Each run_id present with the previous and the next run_id present.

    Runs are few (one per feed period), so this small table is computed in one task."""
    w = Window.orderBy("run_id")
    return (
        feed.select("run_id").distinct()
        .withColumn("prev_run_id", F.lag("run_id").over(w))
        .withColumn("next_run_id", F.lead("run_id").over(w))
    )


def changed_fields(left: str, right: str, fields=TRACKED_FIELDS) -> Column:
    """Names of the fields that differ between two aliased sides, NULL equal to NULL."""
    return non_null_array([
        F.when(~F.col(f"{left}.{f}").eqNullSafe(F.col(f"{right}.{f}")), F.lit(f)) for f in fields
    ])


def history_versions(feed: DataFrame, fields=TRACKED_FIELDS) -> DataFrame:
    """Change history per id as versions with validity ranges over runs.

    A version is a maximal stretch of consecutive appearances with equal
    fields.  The windows run per id over one row per run, so a group never
    holds more rows than there are runs."""
    fields = list(fields)
    reps = run_representatives(feed.select("id", "run_id", "fetched_at", "page", *fields))
    w = Window.partitionBy("id").orderBy("run_id")
    prev = [F.lag(f).over(w).alias(f"_prev_{f}") for f in fields]
    with_prev = reps.select("id", "run_id", *fields, F.lag("run_id").over(w).alias("_prev_run"), *prev)
    same = reduce(lambda a, b: a & b, [F.col(f).eqNullSafe(F.col(f"_prev_{f}")) for f in fields])
    starts = with_prev.withColumn("_start", F.when(F.col("_prev_run").isNull() | ~same, 1).otherwise(0))
    numbered = starts.withColumn(
        "version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    versions = numbered.groupBy("id", "version").agg(
        F.min("run_id").alias("valid_from_run"),
        F.max("run_id").alias("last_seen_run"),
        F.min_by(F.struct(*fields), F.col("run_id")).alias("_v"),
    )
    wv = Window.partitionBy("id").orderBy("version")
    return versions.select(
        "id", "version", "valid_from_run",
        F.lead("valid_from_run").over(wv).alias("valid_to_run"),
        "last_seen_run",
        F.lead("valid_from_run").over(wv).isNull().alias("is_current"),
        *[F.col(f"_v.{f}").alias(f) for f in fields],
    )


def snapshot_diff(feed: DataFrame, run_a, run_b, fields=TRACKED_FIELDS) -> DataFrame:
    """Breweries added, removed or changed between two runs, naming changed fields."""
    fields = list(fields)
    two = feed.where(F.col("run_id").isin(run_a, run_b)).select("id", "run_id", "fetched_at", "page", *fields)
    reps = run_representatives(two)
    a = reps.where(F.col("run_id") == run_a).alias("a")
    b = reps.where(F.col("run_id") == run_b).alias("b")
    joined = a.join(b, F.col("a.id") == F.col("b.id"), "full_outer")
    diff = changed_fields("a", "b", fields)
    change = (
        F.when(F.col("a.id").isNull(), F.lit("added"))
        .when(F.col("b.id").isNull(), F.lit("removed"))
        .when(F.size(diff) > 0, F.lit("changed"))
    )
    return (
        joined.select(
            F.coalesce(F.col("a.id"), F.col("b.id")).alias("id"),
            change.alias("change"),
            F.when(change == "changed", diff).alias("changed_fields"),
        )
        .where(F.col("change").isNotNull())
    )
