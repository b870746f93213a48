"""Feed page jobs over ``feed_pages``: run status, quarantine, retries, layout drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltflow.functions.times import seconds_between
from maltflow.operators.pages import counted_attempts, parse_attempts, read_lines, record_keys, run_status
from maltflow.session import fresh_folder
from maltflow.sources.files import parquet_scan, parquet_sink
from maltflow.sources.tables import feed_pages


def feed_run_status(spark: SparkSession, root: str) -> DataFrame:
    """Whether each feed run can land, with counts of pages, attempts, failures and records."""
    return run_status(parse_attempts(feed_pages(spark, root))).select(
        "run_id", "pages", "attempts", "failed_attempts", "bad_pages", "records", "lands"
    )


def quarantine_pages(attempts: DataFrame) -> DataFrame:
    """Attempts that are not good, with the reason and whether a later good attempt
    for the same page replaced them; the body is kept."""
    later_good = attempts.where("good").groupBy("run_id", "page").agg(
        F.max(F.struct("requested_at", "page_id")).alias("_last_good")
    )
    bad = attempts.where(~F.col("good"))
    joined = bad.join(later_good, ["run_id", "page"], "left")
    superseded = F.coalesce(F.struct("requested_at", "page_id") < F.col("_last_good"), F.lit(False))
    return joined.select(
        "page_id", "run_id", "page", "http_status", "reason", superseded.alias("superseded"),
        "url", "requested_at", "content_type", "body",
    )


def feed_page_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every page response that cannot be landed, kept with its body in a separate table."""
    path = fresh_folder(spark, "page-quarantine")
    parquet_sink(quarantine_pages(parse_attempts(feed_pages(spark, root))), path)
    return parquet_scan(spark, path).select("page_id", "run_id", "page", "http_status", "reason", "superseded")


def page_retry_latency(spark: SparkSession, root: str) -> DataFrame:
    """For pages requested more than once: attempts, first request, first good response, wait."""
    attempts = parse_attempts(feed_pages(spark, root))
    per_page = attempts.groupBy("run_id", "page").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("requested_at").alias("first_at"),
        F.min(F.when(F.col("good"), F.col("requested_at"))).alias("good_at"),
    )
    return per_page.where(F.col("attempts") >= 2).withColumn(
        "wait_seconds", seconds_between("good_at", "first_at")
    )


PAGE_RETRY_LATENCY_SQL = """
WITH a AS (
  SELECT *, CASE WHEN http_status = 200 AND coalesce(json_valid(body), false) THEN
      json_type(body) = 'OBJECT'
      OR (json_type(body) = 'ARRAY'
          AND coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]),
                                                    lambda x: json_type(x) = 'OBJECT')), true))
    ELSE false END AS good
  FROM feed_pages
)
SELECT run_id, page, CAST(count(*) AS BIGINT) AS attempts, min(requested_at) AS first_at,
       min(requested_at) FILTER (WHERE good) AS good_at,
       (epoch_us(min(requested_at) FILTER (WHERE good)) - epoch_us(min(requested_at))) / 1e6 AS wait_seconds
FROM a GROUP BY run_id, page HAVING count(*) >= 2
"""


def feed_schema_drift_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Which top-level keys the records of each run carry, with which JSON kinds."""
    counted = parse_attempts(counted_attempts(feed_pages(spark, root))).where("good")
    return record_keys(counted).groupBy("run_id", "field").agg(
        F.array_sort(F.collect_set("kind")).alias("kinds"), F.count(F.lit(1)).alias("records")
    )


# Attempts in DuckDB: good when status 200 and the body is one object or an
# array of objects; n is the number of records a good body carries.
ATTEMPTS_SQL = """
WITH a AS (
  SELECT *,
    CASE WHEN http_status = 200 AND coalesce(json_valid(body), false) THEN
      json_type(body) = 'OBJECT'
      OR (json_type(body) = 'ARRAY'
          AND coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]),
                                                    lambda x: json_type(x) = 'OBJECT')), true))
    ELSE false END AS good,
    CASE WHEN http_status <> 200 THEN 'http_error'
         WHEN NOT coalesce(json_valid(body), false) THEN 'malformed_body' END AS reason0
  FROM feed_pages
), attempts AS (
  SELECT *, CASE WHEN good THEN (CASE WHEN json_type(body) = 'OBJECT' THEN 1 ELSE json_array_length(body) END) END AS n,
         CASE WHEN good THEN NULL ELSE coalesce(reason0, 'not_records') END AS reason
  FROM a
), counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, page ORDER BY requested_at DESC, page_id DESC) AS rn FROM attempts
  ) WHERE rn = 1
)
"""

FEED_RUN_STATUS_SQL = ATTEMPTS_SQL + """
, per_run AS (
  SELECT run_id, count(DISTINCT page) AS pages, count(*) AS attempts, count(*) FILTER (WHERE NOT good) AS failed
  FROM attempts GROUP BY run_id
), per_counted AS (
  SELECT run_id, count(*) FILTER (WHERE NOT good) AS bad_pages, coalesce(sum(n) FILTER (WHERE good), 0) AS records
  FROM counted GROUP BY run_id
)
SELECT run_id, CAST(pages AS BIGINT) AS pages, CAST(attempts AS BIGINT) AS attempts,
       CAST(failed AS BIGINT) AS failed_attempts, CAST(bad_pages AS BIGINT) AS bad_pages,
       CAST(records AS BIGINT) AS records, bad_pages = 0 AS lands
FROM per_run JOIN per_counted USING (run_id)
"""

FEED_PAGE_QUARANTINE_SQL = ATTEMPTS_SQL + """
SELECT b.page_id, b.run_id, b.page, b.http_status, b.reason,
       EXISTS (SELECT 1 FROM attempts g WHERE g.good AND g.run_id = b.run_id AND g.page = b.page
               AND (g.requested_at > b.requested_at OR (g.requested_at = b.requested_at AND g.page_id > b.page_id)))
         AS superseded
FROM attempts b WHERE NOT b.good
"""

FEED_SCHEMA_DRIFT_BY_RUN_SQL = ATTEMPTS_SQL + """
, recs AS (
  SELECT run_id, unnest(CASE WHEN json_type(body) = 'OBJECT' THEN [CAST(body AS JSON)]
                             ELSE CAST(json_extract(body, '$[*]') AS JSON[]) END) AS r
  FROM counted WHERE good
), keyed AS (
  SELECT run_id, r, unnest(json_keys(r)) AS field FROM recs
), kinds AS (
  SELECT run_id, field,
         CASE json_type(json_extract(r, '$."' || field || '"'))
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string' ELSE 'number' END AS kind
  FROM keyed
)
SELECT run_id, field, list_sort(list(DISTINCT kind)) AS kinds, CAST(count(*) AS BIGINT) AS records
FROM kinds GROUP BY run_id, field
"""


def json_read_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every page body read as one line of stored JSON: its records, or the line itself where it cannot be read."""
    return read_lines(feed_pages(spark, root), "body")


JSON_READ_BAD_LINES_SQL = """
WITH lines AS (SELECT body AS line, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM feed_pages
               WHERE body IS NOT NULL AND NOT regexp_full_match(body, '\\s*')),
found AS (SELECT line, CASE json_type(doc) WHEN 'OBJECT' THEN [doc] WHEN 'ARRAY' THEN CAST(doc AS JSON[]) END AS items FROM lines),
judged AS (SELECT line, items, coalesce(len(list_filter(items, lambda x: json_type(x) <> 'OBJECT')) > 0, true) AS bad FROM found),
records AS (
  SELECT unnest(items) AS r, CAST(NULL AS VARCHAR) AS bad_line FROM judged WHERE NOT bad
  UNION ALL SELECT NULL, line FROM judged WHERE bad
)
SELECT r ->> 'id' AS id, r ->> 'name' AS name, r ->> 'brewery_type' AS brewery_type, r ->> 'address_1' AS address_1,
       r ->> 'address_2' AS address_2, r ->> 'address_3' AS address_3, r ->> 'city' AS city,
       r ->> 'state_province' AS state_province, r ->> 'postal_code' AS postal_code, r ->> 'country' AS country,
       TRY_CAST(r ->> 'longitude' AS DOUBLE) AS longitude, TRY_CAST(r ->> 'latitude' AS DOUBLE) AS latitude,
       r ->> 'phone' AS phone, r ->> 'website_url' AS website_url, r ->> 'state' AS state, r ->> 'street' AS street,
       r ->> 'updated_at' AS updated_at, bad_line
FROM records
"""
