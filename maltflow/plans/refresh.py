"""The daily refresh: every successful fetch of the feed replaces Bronze, Silver and Gold together."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltflow.operators.aggregate import group_count
from maltflow.operators.clean import refine
from maltflow.operators.snapshot import latest_run_id
from maltflow.plans.layers import GOLD_SCHEMA, stage_pages
from maltflow.session import fresh_folder
from maltflow.sources.snapshots import LayerSnapshots
from maltflow.sources.tables import FEED_FIELDS, brewery_feed, feed_pages

log = logging.getLogger("maltflow.refresh")


def replace_layers(lake: LayerSnapshots, records: DataFrame, at=None) -> int:
    """Builds Bronze, Silver and Gold from the records and switches to all three at once.

    Each layer is built from the one before as read back from storage."""
    draft = lake.draft()
    bronze = draft.write("bronze", records)
    silver = draft.write("silver", refine(bronze, at=at or datetime.now(timezone.utc)), ["state"])
    draft.write("gold", group_count(silver))
    return draft.publish()


def refresh_from_pages(lake: LayerSnapshots, pages: DataFrame, at=None) -> list[int]:
    """Takes over the fetched runs in ascending order; returns the runs that succeeded.

    A run with a bad page changes nothing.  Pages are parsed once, whatever the
    number of runs.  A refresh that stopped leaves the layers of the last whole
    run, and starting it again goes through the runs anew."""
    staged, bad_pages = stage_pages(pages, f"{lake.path}/_staging/{fresh_folder(lake.spark, 'pages').rsplit('/', 1)[-1]}")
    done = []
    for run_id, bad in sorted(bad_pages.items()):
        if bad:
            log.warning("run %s not taken over: %s bad pages", run_id, bad)
            continue
        records = staged.where((F.col("run_id") == run_id) & F.col("_pos").isNotNull())
        replace_layers(lake, records.select(*FEED_FIELDS, "run_id", "page"), at)
        done.append(run_id)
    return done


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Gold counts before and after the fetched runs are taken over, from 0 where a pair is new or gone."""
    lake = LayerSnapshots(spark, fresh_folder(spark, "lake"), json_layers=["bronze"])
    feed = brewery_feed(spark, root)
    first = replace_layers(lake, feed.where(F.col("run_id") == latest_run_id(feed)).select(*FEED_FIELDS, "run_id", "page"))
    refresh_from_pages(lake, feed_pages(spark, root))

    def counts(version: int | None, old: int) -> DataFrame:
        n = F.col("brewery_count")
        return lake.read_layer("gold", GOLD_SCHEMA, version).select(
            "state", "brewery_type", (n * old).alias("old_count"), (n * (1 - old)).alias("new_count"))

    return counts(first, 1).unionByName(counts(None, 0)).groupBy("state", "brewery_type").agg(
        F.sum("old_count").alias("old_count"), F.sum("new_count").alias("new_count"))


DAILY_REFRESH_SQL = """
WITH counted AS (
  SELECT * FROM feed_pages QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY requested_at DESC, page_id DESC) = 1
), judged AS (
  SELECT run_id, CASE WHEN http_status = 200 AND json_valid(body) THEN CAST(body AS JSON) END AS doc FROM counted
), records AS (
  SELECT run_id, CASE json_type(doc) WHEN 'OBJECT' THEN [doc] WHEN 'ARRAY' THEN CAST(doc AS JSON[]) END AS items FROM judged
), runs AS (
  SELECT run_id FROM records GROUP BY run_id
  HAVING bool_and(items IS NOT NULL AND len(list_filter(items, lambda x: json_type(x) <> 'OBJECT')) = 0)
), fetched AS (
  SELECT unnest(items) AS item FROM records WHERE run_id = (SELECT max(run_id) FROM runs)
), old AS (
  SELECT state, brewery_type FROM brewery_feed WHERE run_id = (SELECT max(run_id) FROM brewery_feed)
), new AS (
  SELECT item ->> 'state' AS state, item ->> 'brewery_type' AS brewery_type FROM fetched
  UNION ALL SELECT * FROM old WHERE NOT EXISTS (SELECT * FROM runs)
), both_ AS (SELECT *, 1 AS old FROM old UNION ALL SELECT *, 0 FROM new)
SELECT nullif(state, '') AS state, coalesce(brewery_type, 'unknown') AS brewery_type,
       CAST(sum(old) AS BIGINT) AS old_count, CAST(sum(1 - old) AS BIGINT) AS new_count
FROM both_ WHERE state IS NOT NULL GROUP BY 1, 2
"""
