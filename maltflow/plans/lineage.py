"""Where Gold's counts come from, and how late pages changed them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maltflow.operators.clean import blank_to_null
from maltflow.operators.pages import counted_attempts, parse_attempts
from maltflow.operators.snapshot import run_sequence
from maltflow.sources.tables import brewery_feed, feed_pages


def _type() -> Column:
    return F.coalesce("brewery_type", F.lit("unknown")).alias("brewery_type")


def gold_lineage(spark: SparkSession, root: str) -> DataFrame:
    """For every Gold pair of the landed runs, the page requests that carried its records, and how many each did.

    Every counted page is parsed once and reduced to its counts before runs
    with a bad page are taken out, so no page body is shuffled again."""
    judged = parse_attempts(counted_attempts(feed_pages(spark, root)))
    records = judged.select("run_id", "page_id", "good", F.explode_outer("records").alias("_record"))

    def field(name: str) -> Column:
        return F.try_variant_get("_record", f"$.{name}", "string").alias(name)

    counts = records.select("run_id", "page_id", "good", F.col("_record").isNotNull().alias("_held"), field("state"), field("brewery_type")).groupBy(
        "run_id", "page_id", "good", "_held", "state", "brewery_type").agg(F.count(F.lit(1)).alias("records"))
    refused = counts.where(~F.col("good")).select("run_id").distinct()
    landed = counts.where(F.col("_held") & F.col("state").isNotNull()).join(refused, "run_id", "left_anti")
    return landed.groupBy(blank_to_null("state").alias("state"), _type(), "page_id").agg(F.sum("records").alias("records"))


GOLD_LINEAGE_SQL = """
WITH counted AS (
  SELECT * FROM feed_pages QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY requested_at DESC, page_id DESC) = 1
), judged AS (
  SELECT run_id, page_id, CASE WHEN http_status = 200 AND json_valid(body) THEN CAST(body AS JSON) END AS doc FROM counted
), records AS (
  SELECT run_id, page_id, CASE json_type(doc) WHEN 'OBJECT' THEN [doc] WHEN 'ARRAY' THEN CAST(doc AS JSON[]) END AS items FROM judged
), runs AS (
  SELECT run_id FROM records GROUP BY run_id
  HAVING bool_and(items IS NOT NULL AND len(list_filter(items, lambda x: json_type(x) <> 'OBJECT')) = 0)
), items AS (SELECT page_id, unnest(items) AS item FROM records WHERE run_id IN (SELECT run_id FROM runs))
SELECT nullif(item ->> 'state', '') AS state, coalesce(item ->> 'brewery_type', 'unknown') AS brewery_type, page_id,
       CAST(count(*) AS BIGINT) AS records
FROM items WHERE item ->> 'state' IS NOT NULL GROUP BY 1, 2, 3
"""


def gold_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Gold counts of each run as published when the next run began, and as they are now, where these differ."""
    feed = brewery_feed(spark, root)
    starts = feed.groupBy("run_id").agg(F.min("fetched_at").alias("published_at"))
    following = run_sequence(feed).select("run_id", F.col("next_run_id").alias("_next")).join(
        starts.withColumnRenamed("run_id", "_next"), "_next").drop("_next")
    rows = feed.where(F.col("state").isNotNull()).select(
        "run_id", blank_to_null("state").alias("state"), _type(), "fetched_at").join(following, "run_id")
    return rows.groupBy("run_id", "state", "brewery_type").agg(
        F.count_if(F.col("fetched_at") < F.col("published_at")).alias("first_count"), F.count(F.lit(1)).alias("final_count"),
    ).where(F.col("first_count") < F.col("final_count"))


GOLD_RESTATEMENTS_SQL = """
WITH starts AS (SELECT run_id, min(fetched_at) AS began FROM brewery_feed GROUP BY run_id),
published AS (SELECT run_id, lead(began) OVER (ORDER BY run_id) AS published_at FROM starts)
SELECT run_id, nullif(state, '') AS state, coalesce(brewery_type, 'unknown') AS brewery_type,
       CAST(count(*) FILTER (WHERE fetched_at < published_at) AS BIGINT) AS first_count, CAST(count(*) AS BIGINT) AS final_count
FROM brewery_feed JOIN published USING (run_id)
WHERE state IS NOT NULL AND published_at IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE fetched_at < published_at) < count(*)
"""
