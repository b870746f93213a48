"""Keeping Silver and Gold current without rebuilding them from nothing.

* ``upsert_latest_run`` merges the newest feed run into Silver by brewery id
  and commits the result as one new table version.
* ``upsert_with_gold`` does the same and updates Gold by the difference the
  merge makes (rows removed from and added to Silver), not by recounting; both
  layers change in one commit.
* ``full_refresh`` replaces a partitioned Silver whole, so partitions of
  states absent from the new data disappear.
* ``state_slice`` reads one state's partition only.
* ``build_incrementally`` refines feed runs one at a time with a durable
  record of committed runs, so a stopped job restarts where it left off.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maltflow.operators.aggregate import group_count
from maltflow.operators.clean import blank_to_null, refine
from maltflow.operators.snapshot import latest_rows, latest_run_id
from maltflow.session import fresh_folder
from maltflow.sources.snapshots import LayerSnapshots, SnapshotTable
from maltflow.sources.tables import BREWERY_FEED_SCHEMA, FEED_FIELDS, brewery_feed

log = logging.getLogger("maltflow.merges")

# Silver rows as the refined table stores them: feed fields without the
# partition key, the flag, the stamp, then the key.
SILVER_SCHEMA = T.StructType(
    [f for f in BREWERY_FEED_SCHEMA.fields if f.name in FEED_FIELDS and f.name != "state"]
    + [
        T.StructField("missing_critical_fields", T.BooleanType()),
        T.StructField("ingestion_date", T.TimestampType()),
        T.StructField("state", T.StringType()),
    ]
)


def _now() -> datetime:
    return datetime.now(timezone.utc)


def latest_run_source(feed: DataFrame) -> DataFrame:
    """Rows of the newest run with a state, one per id (latest fetched_at, then page)."""
    newest = latest_run_id(feed)
    rows = feed.where((F.col("run_id") == F.lit(newest)) & F.col("state").isNotNull())
    return latest_rows(rows, ["id"], ["fetched_at", "page"])


def as_silver(rows: DataFrame, at, columns=SILVER_SCHEMA.fieldNames()) -> DataFrame:
    """Feed rows built as Silver builds them; a state of '' is stored as NULL."""
    refined = refine(rows, at=at).withColumn("state", blank_to_null("state"))
    return refined.select(*columns)


def merge_latest_run(target: DataFrame, source: DataFrame) -> DataFrame:
    """The target without the ids of the source, and the source; ``_origin`` tells where a row comes from."""
    seen = target.select("id").distinct().withColumn("_seen", F.lit(True))
    kept = target.join(source.select("id"), "id", "left_anti").withColumn("_origin", F.lit("kept"))
    added = source.join(seen, "id", "left").withColumn(
        "_origin", F.when(F.col("_seen"), F.lit("replaced")).otherwise(F.lit("inserted")))
    columns = [*SILVER_SCHEMA.fieldNames(), "_origin"]
    return kept.select(*columns).unionByName(added.select(*columns))


def _observed(merged: DataFrame, observation: Observation) -> DataFrame:
    return merged.observe(
        observation, *(F.count_if(F.col("_origin") == o).alias(o) for o in ("kept", "replaced", "inserted"))).drop("_origin")


def upsert_latest_run(table: SnapshotTable, feed: DataFrame, at=None) -> dict:
    """Merges the newest run into the Silver table by id and commits a new version.

    Target rows of ids in the source are replaced by one row each; other rows,
    repeats included, are kept.  Returns the counts of inserted, replaced,
    removed and kept rows."""
    t_obs, m_obs = Observation("target"), Observation("merge")
    target = table.read(SILVER_SCHEMA)
    source = as_silver(latest_run_source(feed), at or _now())
    merged = merge_latest_run(target.observe(t_obs, F.count(F.lit(1)).alias("rows")), source)
    version = table.commit(_observed(merged, m_obs), ["state"])
    counts = dict(m_obs.get)
    counts["removed"] = t_obs.get["rows"] - counts["kept"]
    counts["version"] = version
    log.info("silver merge committed: %s", counts)
    return counts


def upsert_with_gold(lake: LayerSnapshots, feed: DataFrame, at=None) -> dict:
    """Merges the newest run into the layer ``silver`` and moves ``gold`` by the merge's difference.

    The difference is the counts of the source rows minus those of the target
    rows they replace.  One commit switches both layers, so Gold always counts
    the Silver beside it, wherever a job stops; merging again changes neither."""
    before = lake.read_layer("silver", SILVER_SCHEMA)
    source = as_silver(latest_run_source(feed), at or _now())
    draft, observation = lake.draft(), Observation("merge")
    draft.write("silver", _observed(merge_latest_run(before, source), observation), ["state"])
    removed = group_count(before.join(source.select("id"), "id", "left_semi")).withColumn("brewery_count", -F.col("brewery_count"))
    moved = lake.read_layer("gold", GOLD_SCHEMA).unionByName(removed).unionByName(group_count(source))
    draft.write("gold", moved.groupBy("state", "brewery_type").agg(F.sum("brewery_count").alias("brewery_count")).where(
        F.col("brewery_count") != 0))
    return dict(observation.get) | {"version": draft.publish()}


GOLD_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("brewery_type", T.StringType()),
    T.StructField("brewery_count", T.LongType()),
])


def full_refresh(table: SnapshotTable, rows: DataFrame, at=None) -> DataFrame:
    """Replaces the whole partitioned Silver table with the given feed rows as its
    next version, so partitions the new data lacks are gone; returns rows per
    partition read back from storage."""
    new = as_silver(rows.where(F.col("state").isNotNull()), at or _now())
    version = table.commit(new, ["state"])
    back = table.read(SILVER_SCHEMA, version)
    return back.groupBy("state").agg(F.count(F.lit(1)).alias("rows"))


def state_slice(table: SnapshotTable, state: str, schema: T.StructType = SILVER_SCHEMA) -> DataFrame:
    """Rows of one state from a Silver table partitioned by state.

    The equality filter on the partition key is a partition filter: only the
    matching folder is listed and read."""
    return table.read(schema).where(F.col("state") == F.lit(state))


INCREMENTAL_COLUMNS = [
    *[f for f in FEED_FIELDS if f != "state"], "run_id", "page", "fetched_at",
    "missing_critical_fields", "ingestion_date", "state",
]

INCREMENTAL_SCHEMA = T.StructType(
    [f for f in BREWERY_FEED_SCHEMA.fields if f.name != "state"]
    + [T.StructField("missing_critical_fields", T.BooleanType()),
       T.StructField("ingestion_date", T.TimestampType()),
       T.StructField("state", T.StringType())]
)


class StopAfter(Exception):
    """Raised to stop an incremental build early (used to rehearse restarts)."""


def build_incrementally(spark: SparkSession, feed: DataFrame, path: str, stop_after: int | None = None) -> DataFrame:
    """Refines the feed into Silver one run at a time, ascending, and returns the table.

    The table at ``path`` holds one committed version per run (its version
    number is the run id), each partitioned by state.  A run is recorded by
    its commit; a restart skips recorded runs and writes a stopped run again
    in a new folder, and rerunning a recorded run is a no-op."""
    table = SnapshotTable(spark, path)
    runs = sorted(r[0] for r in feed.select("run_id").distinct().collect())
    done = set(table.versions())
    processed = 0
    for run_id in runs:
        if run_id in done:
            continue
        if stop_after is not None and processed >= stop_after:
            raise StopAfter(f"stopped before run {run_id}")
        rows = refine(feed.where(F.col("run_id") == F.lit(run_id)), at=_now())
        table.commit(rows.select(*INCREMENTAL_COLUMNS), ["state"], version=run_id)
        processed += 1
    return table.read_all(INCREMENTAL_SCHEMA)


def silver_incremental_restartable(spark: SparkSession, root: str) -> DataFrame:
    """Silver built run by run from brewery_feed, restartable at any point."""
    return build_incrementally(spark, brewery_feed(spark, root), fresh_folder(spark, "silver-incremental"))

